"""Line dedup that can be undone.

An exact table counts the documents that hold each long line and knows the
last of them. A line in many documents stays only there. In front of the table
stand cuckoo filters, one for each shard of the keys, that hold the keys to be
dropped: nearly all lines end there, and only the few that pass are compared
with the table itself. Counts and filters take in new documents and give up
deleted ones, so that a line comes back when too few documents hold it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.cuckoo import CuckooFilter
from larder.llm.staging import let, read_documents, stage

SPACES = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Keys in one filter shard, and lines that one task probes against it.
SHARD_KEYS, TASK_LINES = 1_000_000, 2_000_000


def line_keys(text: Column, least_length: int) -> Column:
    """For each line its key, 16 bytes that stand for the line without outer
    white space and ASCII case, or null if that is shorter than
    ``least_length`` code points."""

    def key(line: Column) -> Column:
        plain = F.translate(F.btrim(line, F.lit(SPACES)), UPPER, LOWER)
        return let(plain, lambda x: F.when(F.length(x) >= least_length, F.unhex(F.md5(x))))

    return F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), key)


def line_references(docs: DataFrame, least_length: int = 40) -> DataFrame:
    """The exact reference table: one ``(key, doc_id)`` for each document and long line in it."""
    keys = F.array_distinct(F.array_compact(line_keys(F.col("text"), least_length)))
    return docs.select("doc_id", F.explode(keys).alias("key"))


def add_documents(references: DataFrame, docs: DataFrame, least_length: int = 40) -> DataFrame:
    """``references`` with those of new documents; adding one twice changes nothing."""
    return references.select("doc_id", "key").unionByName(line_references(docs, least_length)).distinct()


def delete_documents(references: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """``references`` without those of the documents in ``doc_ids(doc_id)``."""
    return references.join(doc_ids.select("doc_id").distinct(), "doc_id", "left_anti")


def shared_lines(references: DataFrame, least_docs: int = 5) -> DataFrame:
    """``(key, n_docs, last_doc)`` of the keys that at least ``least_docs`` documents hold.

    Tasks count before the shuffle, so a line in a third of all documents
    sends one row a task. ``references`` must hold each pair once.
    """
    counts = references.groupBy("key").agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("last_doc"))
    return counts.where(F.col("n_docs") >= least_docs)


def _hash(keys: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(keys), np.uint64)[::2]


def _shard(shards: int) -> Column:
    return F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int")


def build_filters(shared: DataFrame, shards: int) -> DataFrame:
    """``(shard, filter)``: a cuckoo filter of the keys in each shard."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        data = CuckooFilter.build(_hash(rows["key"])).to_bytes()
        return pd.DataFrame({"shard": rows["shard"][:1], "filter": [data]})

    keyed = shared.select(_shard(shards).alias("shard"), "key")
    return keyed.groupBy("shard").applyInPandas(build, "shard int, filter binary")


def update_filters(filters: DataFrame, shards: int, gained: DataFrame, lost: DataFrame) -> DataFrame:
    """``filters`` after keys became shared (``gained(key)``) or ceased to be
    (``lost(key)``). A shard that runs full needs ``build_filters``."""

    def update(old: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
        shard = int(pd.concat([old["shard"], changes["shard"]]).iloc[0])
        new = _hash(changes["key"][changes["gained"]])
        if not len(old):
            return pd.DataFrame({"shard": [shard], "filter": [CuckooFilter.build(new).to_bytes()]})
        cuckoo = CuckooFilter.from_bytes(old["filter"].iloc[0])
        cuckoo.remove(_hash(changes["key"][~changes["gained"]]))
        if not cuckoo.insert(new):
            raise ValueError(f"line filter shard {shard} is full; build the filters anew")
        return pd.DataFrame({"shard": [shard], "filter": [cuckoo.to_bytes()]})

    changes = gained.select("key", F.lit(True).alias("gained")).unionAll(lost.select("key", F.lit(False).alias("gained")))
    changes = changes.withColumn("shard", _shard(shards))
    return filters.groupBy("shard").cogroup(changes.groupBy("shard")).applyInPandas(update, "shard int, filter binary")


def probe_filters(lines: DataFrame, filters: DataFrame, shards: int, salts: int) -> DataFrame:
    """The rows of ``lines(doc_id, version, line, key)`` whose key may be in its shard's
    filter. Rows of a shard spread over ``salts`` tasks, each with a copy of
    the filter, so a very common line does not fill one task."""

    names = ["doc_id", "version", "line", "key"]

    def probe(rows: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        if not len(own) or not len(rows):
            return rows[:0][names]
        return rows[CuckooFilter.from_bytes(own["filter"].iloc[0]).contains(_hash(rows["key"]))][names]

    dealt = lines.withColumns({"shard": _shard(shards), "salt": F.pmod(F.xxhash64("doc_id", "line"), F.lit(salts)).cast("int")})
    copies = filters.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return dealt.groupBy("shard", "salt").cogroup(copies.groupBy("shard", "salt")).applyInPandas(probe, lines.select(names).schema)


def lines_to_drop(docs: DataFrame, shared: DataFrame, least_length: int = 40) -> DataFrame:
    """``(doc_id, version, dropped)``: places of the lines, from 0, that documents
    lose to the last document with the line. ``version`` is a hash of the text,
    which tells rows with one ``doc_id`` apart."""
    shared = stage(shared, "shared-lines")
    lines = stage(
        docs.select(
            "doc_id", F.xxhash64("text").alias("version"), F.posexplode(line_keys(F.col("text"), least_length)).alias("line", "key")
        ).where("doc_id is not null and key is not null"),
        "line-keys",
    )
    shards = max(1, -(-shared.count() // SHARD_KEYS))
    salts = max(1, -(-lines.count() // (shards * TASK_LINES)), -(-docs.sparkSession.sparkContext.defaultParallelism // shards))
    passed = probe_filters(lines, build_filters(shared, shards), shards, salts)
    lost = passed.join(shared, "key").where("doc_id <> last_doc")
    return lost.groupBy("doc_id", "version").agg(F.collect_set("line").alias("dropped"))


def drop_shared_lines(docs: DataFrame, least_length: int = 40, least_docs: int = 5) -> DataFrame:
    """``docs(doc_id, text, ...)`` without the long lines that at least
    ``least_docs`` documents share, except in the largest ``doc_id`` with the
    line; adds ``n_lines`` (before) and ``n_dropped``.

    A null or empty text is one empty line and stays as it is. Rows with one
    ``doc_id`` count as one document, and so do all without any; the latter
    keep their lines. Other columns pass through, whatever their names.
    """
    shared = shared_lines(line_references(docs, least_length).distinct(), least_docs)
    dropped = lines_to_drop(docs.select("doc_id", "text"), shared, least_length)
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", F.xxhash64("text").alias("version"))
    text = F.col("row.text")
    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "dropped")
    rest = let(lines, lambda x: F.array_join(F.transform(left, lambda i: F.get(x, i)), "\n"))
    done = rows.join(dropped, ["doc_id", "version"], "left").select(
        "row",
        F.when(F.col("dropped").isNull(), text).otherwise(rest).alias("kept"),
        F.size(lines).cast("long").alias("before"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("fewer"),
    )
    names = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    return done.select(
        *[F.col("row")[c].alias(c) for c in names],
        F.col("kept").alias("text"), F.col("before").alias("n_lines"), F.col("fewer").alias("n_dropped"),
    )


def line_dedup(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per document its lines, those dropped, and the SHA-256 of the text that stays."""
    done = drop_shared_lines(read_documents(spark, table_dir, "doc_id", "text"))
    return done.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
