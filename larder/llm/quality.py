"""Quality rules with robust multivariate outlier detection.

Simple counts reject documents that are too short or repeat themselves. The
rest are judged against their own kind: for every language and source the
minimum-covariance-determinant estimate finds the centre and spread of the
tightest three quarters of the documents, and a document whose Mahalanobis
distance from that centre is too large is rejected. Junk cannot widen the
estimate, because it lies outside the tight part. Small groups lean on their
language and on the whole corpus. Everything is a DataFrame expression.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.staging import let, read_documents, stage

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

#: Copies of each centre, one for every part that a large group is cut into.
SALTS = 64

#: Transformed statistics, each with the smallest standard deviation that the
#: estimate may give it. Without that floor a source whose documents all have
#: no repeated line would reject the first one that has one.
STATISTICS = {"word_length": 0.15, "symbol_rate": 0.05, "dup_line_rate": 0.15, "repeat_rate": 0.1}


def text_counts(text: Column) -> Column:
    """Word, symbol and repetition counts of one text as a struct.

    Words are runs of characters other than ASCII white space. A null text
    counts as an empty one.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    return F.struct(
        F.length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup"))).alias("lines"),
        let(words, lambda w: F.struct(F.size(w).cast("long").alias("n"), _repeated_words(w).alias("repeated"))).alias("words"),
    )


def _repeated_words(words: Column) -> Column:
    """Words inside a three-word window that the text holds at least twice.

    Windows are compared by 64-bit hash. Sorting the hashes with their places
    puts equal windows side by side; the places found are then merged, so a
    word under several windows counts once.
    """
    windows = F.slice(
        F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))),
        1, F.greatest(F.size(words) - 2, F.lit(0)),
    )

    def places(found: Column) -> Column:
        same = lambda s, x, i: F.coalesce(F.get(s, i)["h"] == x["h"], F.lit(False))
        return let(
            F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
            lambda s: F.sort_array(F.array_compact(
                F.transform(s, lambda x, i: F.when(same(s, x, i - 1) | same(s, x, i + 1), x["i"]))
            )),
        )

    def covered(at: Column) -> Column:
        step = F.transform(at, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - p, F.lit(3))))
        return F.aggregate(step, F.lit(0).cast("long"), lambda total, x: total + x)

    return let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(
        let(places(h), covered)
    ))


def document_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with its counts, the base verdict and the transformed
    statistics. Columns of the same names in ``docs`` are replaced."""
    found = docs.withColumn("_c", text_counts(F.col("text")))
    out = found.withColumns({
        "n_words": F.col("_c.words.n"),
        "word_chars": F.col("_c.word_chars"),
        "n_symbols": F.col("_c.n_symbols"),
        "n_dup_lines": F.col("_c.lines.dup").cast("long"),
        "n_repeat_words": F.col("_c.words.repeated"),
        "n_text_lines": F.col("_c.lines.n").cast("long"),
    }).drop("_c")
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return out.withColumns({
        "base_failed": (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
        "word_length": F.log(chars / words),
        "symbol_rate": F.sqrt(F.col("n_symbols") / chars),
        "dup_line_rate": F.sqrt(F.col("n_dup_lines") / F.greatest("n_text_lines", F.lit(1))),
        "repeat_rate": F.sqrt(F.col("n_repeat_words") / words),
    })


def _with_inverse(rows: DataFrame, d: int) -> DataFrame:
    """``rows`` of covariances ``s_i_j`` (``j <= i < d``) with the entries ``p_i_j``
    of the inverse and ``log_det``, through a Cholesky factor."""
    out, c = rows, F.col
    for j in range(d):
        out = out.withColumn(f"l_{j}_{j}", F.sqrt(F.greatest(
            c(f"s_{j}_{j}") - sum((c(f"l_{j}_{k}") ** 2 for k in range(j)), F.lit(0.0)), F.lit(1e-12)
        )))
        for i in range(j + 1, d):
            inner = sum((c(f"l_{i}_{k}") * c(f"l_{j}_{k}") for k in range(j)), F.lit(0.0))
            out = out.withColumn(f"l_{i}_{j}", (c(f"s_{i}_{j}") - inner) / c(f"l_{j}_{j}"))
    for j in range(d):  # column j of the factor's inverse
        out = out.withColumn(f"v_{j}_{j}", 1 / c(f"l_{j}_{j}"))
        for i in range(j + 1, d):
            inner = sum((c(f"l_{i}_{k}") * c(f"v_{k}_{j}") for k in range(j, i)), F.lit(0.0))
            out = out.withColumn(f"v_{i}_{j}", -inner / c(f"l_{i}_{i}"))
    entries = [
        sum((c(f"v_{k}_{i}") * c(f"v_{k}_{j}") for k in range(i, d)), F.lit(0.0)).alias(f"p_{i}_{j}")
        for i, j in _lower(d)
    ]
    return out.select(*rows.columns, *entries, (2 * sum(F.log(f"l_{i}_{i}") for i in range(d))).alias("log_det"))


def _lower(d: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(d) for j in range(i + 1)]


def _distance2(names: list[str]) -> Column:
    """The squared Mahalanobis distance of a row joined with its group's centre."""
    gap = [F.col(n) - F.col(f"m_{i}") for i, n in enumerate(names)]
    terms = [(1 if i == j else 2) * F.col(f"p_{i}_{j}") * gap[i] * gap[j] for i, j in _lower(len(names))]
    return sum(terms, F.lit(0.0))


def _salted(centres: DataFrame) -> DataFrame:
    """A copy of every centre for each salt, so that a group with a third of
    all documents meets its centre in many tasks."""
    return centres.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))


def minimum_covariance(rows: DataFrame, floors: dict[str, float], share: float = 0.75, settled: float = 0.01) -> DataFrame:
    """Per ``_group`` of ``rows(_group, _salt, ...)``: its size ``n`` and the
    minimum-covariance-determinant mean ``m_i`` and covariance ``s_i_j`` of the
    columns in ``floors``, scaled to what normal data would show.

    The search starts from the lower quartiles, the medians and the upper
    quartiles. A concentration step keeps the ``share`` of rows nearest to the
    centre and takes their mean and covariance. Steps go on until the logarithm
    of the determinant falls by less than ``settled``; the start that ends with
    the smallest determinant wins. ``floors`` squared are added to the variances.
    """
    names, d, key = list(floors), len(floors), ["_group", "start"]
    quartiles = rows.groupBy("_group").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.percentile_approx(n, [0.25, 0.5, 0.75], 1000).alias(f"q_{i}") for i, n in enumerate(names)],
    )
    spread = lambda i: F.greatest((F.col(f"q_{i}")[2] - F.col(f"q_{i}")[0]) / 1.349, F.lit(floors[names[i]])) ** 2
    starts = quartiles.withColumn("start", F.explode(F.sequence(F.lit(0), F.lit(2)))).select(
        *key, "n",
        *[F.get(f"q_{i}", F.col("start")).alias(f"m_{i}") for i in range(d)],
        *[(spread(i) if i == j else F.lit(0.0)).alias(f"s_{i}_{j}") for i, j in _lower(d)],
    )
    moving = stage(_with_inverse(starts, d).withColumn("log_det", F.lit(float("inf"))), "centres")
    done = []
    while not moving.isEmpty():
        near = rows.join(_salted(moving), ["_group", "_salt"])
        edges = stage(near.groupBy(key).agg(F.percentile_approx(_distance2(names), share, 1000).alias("edge")), "edges")
        near = rows.join(_salted(moving.join(edges, key)), ["_group", "_salt"]).where(_distance2(names) <= F.col("edge"))
        moments = near.groupBy(key).agg(
            F.first("n").alias("n"), F.first("log_det").alias("before"),
            *[F.avg(n).alias(f"m_{i}") for i, n in enumerate(names)],
            *[(F.covar_pop(names[i], names[j]) + (floors[names[i]] ** 2 if i == j else 0.0)).alias(f"s_{i}_{j}") for i, j in _lower(d)],
        )
        step = stage(_with_inverse(moments, d).withColumn("moved", F.col("before") - F.col("log_det") >= settled), "centres")
        done.append(step.where("not moved").drop("moved", "before"))
        moving = step.where("moved").drop("moved", "before")
    ends = reduce(DataFrame.unionByName, done) if done else moving
    best = F.min_by(F.struct(*[c for c in ends.columns if c != "_group"]), F.struct("log_det", "start"))
    centre = stage(ends.groupBy("_group").agg(best.alias("best")).select("_group", "best.*"), "centres")
    # The median of a squared distance over as many normal variables.
    median = d * (1 - 2 / (9 * d)) ** 3
    scale = rows.join(_salted(centre), ["_group", "_salt"]).groupBy("_group").agg(
        F.greatest(F.percentile_approx(_distance2(names), 0.5, 1000) / median, F.lit(1.0)).alias("scale")
    )
    return centre.join(scale, "_group").select(
        "_group", "n", *[f"m_{i}" for i in range(d)], *[(F.col(f"s_{i}_{j}") * F.col("scale")).alias(f"s_{i}_{j}") for i, j in _lower(d)]
    )


def _lean(groups: DataFrame, wider: DataFrame, d: int, strength: float) -> DataFrame:
    """The estimates of ``groups(_group, _wider, n, ...)`` mixed with those of the
    wider groups they belong to, which count as ``strength`` documents. What
    the two means differ by goes into the mixture's covariance."""
    up = wider.select(F.col("_group").alias("_wider"), *[F.col(c).alias(f"w{c}") for c in wider.columns if c[:2] in ("m_", "s_")])
    own, c = F.col("n") / (F.col("n") + strength), F.col
    gap = [c(f"m_{i}") - c(f"wm_{i}") for i in range(d)]
    return groups.join(up, "_wider").select(
        "_group",
        *[(c(f"wm_{i}") + own * gap[i]).alias(f"m_{i}") for i in range(d)],
        *[(own * c(f"s_{i}_{j}") + (1 - own) * c(f"ws_{i}_{j}") + own * (1 - own) * gap[i] * gap[j]).alias(f"s_{i}_{j}") for i, j in _lower(d)],
    )


def score_quality(
    docs: DataFrame, share: float = 0.75, cutoff: float = 40.0, source_strength: float = 100.0, language_strength: float = 30.0
) -> DataFrame:
    """One row per row of ``docs`` (``doc_id, text, lang, source``): its counts,
    ``base_failed``, ``distance2`` (squared robust Mahalanobis distance; null
    where the base rules failed) and ``kept``.

    Every document is judged against its language and source. The estimate of a
    source leans on that of its language, which counts as ``source_strength``
    documents, and that of a language on the whole corpus, which counts as
    ``language_strength``: large groups speak for themselves, small ones hardly.
    ``n`` like documents lie at most ``strength / n`` from a centre only for being
    unlike the wider group. So a single document of a new language stays, since
    nothing tells its habits from junk, and three of a new source do.

    A null language or source is a value of its own. Null and empty texts have
    no words and fail. ``cutoff`` is far in the tail of the chi-squared
    distribution for four statistics (a chance of about 1e-7), since real text
    has longer tails than the normal.
    """
    names, d = list(STATISTICS), len(STATISTICS)
    own = F.concat(F.lit("source "), F.to_json(F.struct("lang", "source")))
    language = F.concat(F.lit("language "), F.to_json(F.struct("lang")))
    stats = document_statistics(docs.select("doc_id", "text", "lang", "source")).drop("text").withColumns({
        "_own": own, "_language": language, "_salt": F.pmod(F.monotonically_increasing_id(), F.lit(SALTS)).cast("int"),
    })
    stats = stage(stats, "statistics")
    usable = stats.where(~F.col("base_failed"))
    levels = F.array("_own", "_language", F.lit("all"))
    found = stage(minimum_covariance(usable.select(F.explode(levels).alias("_group"), "_salt", *names), STATISTICS, share), "estimates")

    groups = usable.select("_own", "_language").distinct()
    inside = lambda group, wider: found.join(groups.select(group.alias("_group"), wider.alias("_wider")).distinct(), "_group")
    languages = _lean(inside(F.col("_language"), F.lit("all")), found, d, language_strength)
    sources = _lean(inside(F.col("_own"), F.col("_language")), languages, d, source_strength)
    centres = stage(_with_inverse(sources, d), "centres").withColumnRenamed("_group", "_own")
    distance = F.when(~F.col("base_failed"), _distance2(names))
    return stats.join(_salted(centres), ["_own", "_salt"], "left").select(
        "doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        *names, distance.alias("distance2"), (~F.col("base_failed") & (distance <= cutoff)).alias("kept"),
    )


def quality_outliers(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document with its counts and whether the quality rules keep it."""
    return score_quality(read_documents(spark, table_dir, "doc_id", "text", "lang", "source"))
