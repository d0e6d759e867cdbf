"""Secret scan that links the parts of a credential.

Three patterns with little doubt are reported wherever they match: labelled
assignments, cloud access keys and long hexadecimal runs. A credential often
comes in parts, though: an access identifier, a secret without any label, and
the endpoint both belong to. An unlabelled secret or an endpoint alone is
ordinary text, so those weak candidates are reported only where the
complementary parts lie in the same scope, a stretch of neighbouring text.
Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.staging import read_documents

#: kind: (pattern, group that holds the value, least length of the value).
#: Runs are greedy, so a least length inside a pattern of one run finds the
#: same matches; the labelled value is measured afterwards.
BASE = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12
    ),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}

#: Weak candidates: a run of 20 or more secret-like characters with upper
#: case, lower case and digits, and the address of a service.
WEAK = {
    "key": r"(?<![A-Za-z0-9+/=_-])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{20,}={0,2}(?![A-Za-z0-9+/=_-])",
    "endpoint": r"(?<![A-Za-z0-9])(?:https?|wss?|jdbc:[a-z]+|amqps?|redis|mongodb|postgres(?:ql)?|mysql|s3)://[^\x20\x09-\x0D\"'<>]+",
}
KINDS = [*BASE, *WEAK]


def _matches(text: Column, kind: str, pattern: str, group: int) -> Column:
    """Every match of one kind as ``(kind, order, gap, length, value)``: the
    code points since the match before, and its own. SQL has no function for
    the places of all matches, but splitting at them gives the gaps."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    rows = F.transform(
        F.arrays_zip(found.alias("m"), value.alias("v"), F.slice(F.split(text, pattern), 1, F.size(found)).alias("g")),
        lambda x, i: F.struct(
            F.lit(kind).alias("kind"), i.alias("order"), F.length(x["g"]).alias("gap"),
            F.length(x["m"]).alias("length"), F.length(x["v"]).alias("value"),
        ),
    )
    return F.when(text.rlike(pattern), rows).otherwise(F.slice(rows, 1, 0))


def find_parts(docs: DataFrame) -> DataFrame:
    """``(_row, kind, start, end)`` of every base finding and weak candidate in
    ``docs(_row, text)``, in code points with ``end`` exclusive.

    Weak candidates are looked for only in texts with a base finding, since
    alone they are never reported. Repeated rows give their parts once.
    """
    base = [_matches(F.col("text"), k, p, g) for k, (p, g, _) in BASE.items()]
    weak = [_matches(F.col("text"), k, p, 0) for k, p in WEAK.items()]
    any_base = F.greatest(*[F.col("text").rlike(p) for p, _, _ in BASE.values()])
    found = docs.where(any_base).select("_row", F.explode(F.concat(*base, *weak)).alias("m")).select("_row", "m.*").distinct()
    so_far = Window.partitionBy("_row", "kind").orderBy("order").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.col("length")).over(so_far)
    least = F.coalesce(*[F.when(F.col("kind") == k, F.lit(n)) for k, (_, _, n) in BASE.items()], F.lit(0))
    return (
        found.withColumn("end", end)
        .where(F.col("value") >= least)
        .select("_row", "kind", (F.col("end") - F.col("length")).alias("start"), "end")
    )


def link_parts(parts: DataFrame, scope: int) -> DataFrame:
    """The parts to report: base findings, and weak candidates whose
    complements lie within ``scope`` code points.

    A weak key needs an access identifier; an endpoint needs both an access
    identifier and a secret, labelled or weak. It is an interval join, solved
    by one sweep over the sorted parts of a text that remembers the nearest
    part of each role on either side, so many parts make no pairs.
    """
    before = Window.partitionBy("_row").orderBy("start", "end", "kind").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("_row").orderBy("start", "end", "kind").rowsBetween(1, Window.unboundedFollowing)

    def near(kinds: list[str]) -> Column:
        own = F.col("kind").isin(kinds)
        left = F.max(F.when(own, F.col("end"))).over(before)
        right = F.min(F.when(own, F.col("start"))).over(after)
        return F.coalesce(F.col("start") - left <= scope, F.lit(False)) | F.coalesce(right - F.col("end") <= scope, F.lit(False))

    swept = parts.withColumns({"_id": near(["access"]), "_secret": near(["assign", "key", "hex"])})
    linked = (F.col("kind") == "key") & F.col("_id") | (F.col("kind") == "endpoint") & F.col("_id") & F.col("_secret")
    return swept.where(F.col("kind").isin(list(BASE)) | linked).drop("_id", "_secret")


def scan_secrets(docs: DataFrame, scope: int = 400) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: the base findings counted by
    kind (``n_assign, n_access, n_hex``), ``n_linked`` weak parts, the spans of
    all (``kind:start:end`` by start, comma-joined), ``base_sha256`` of the base
    spans joined likewise, and ``found``, the spans as an array of structs.

    A null or empty text has no findings. Rows that repeat a ``doc_id`` are
    scanned each on its own when their texts differ.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "_row", F.struct("doc_id", F.xxhash64("text").alias("text"))
    )
    rank = F.coalesce(*[F.when(F.col("kind") == k, F.lit(i)) for i, k in enumerate(KINDS)])
    parts = link_parts(find_parts(rows), scope)
    spans = parts.groupBy("_row").agg(
        F.sort_array(F.collect_list(F.struct("start", rank.alias("rank"), "end", "kind"))).alias("found")
    )
    none = F.array().cast("array<struct<start:bigint,rank:int,end:bigint,kind:string>>")
    out = rows.select("doc_id", "_row").join(spans, "_row", "left").withColumn("found", F.coalesce("found", none))
    count = lambda *kinds: F.size(F.filter("found", lambda x: x["kind"].isin(list(kinds)))).cast("long")
    joined = lambda found: F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    return out.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        count(*WEAK).alias("n_linked"),
        F.sha2(joined(F.filter("found", lambda x: x["kind"].isin(list(BASE)))), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"), "found",
    )


def credential_scan(spark: SparkSession, table_dir: str) -> DataFrame:
    """The secrets found in every document."""
    return scan_secrets(read_documents(spark, table_dir, "doc_id", "text")).drop("found")
