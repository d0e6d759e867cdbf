"""Drawing the documents that look most like a target text collection.

Texts are bags of hashed word runs. An array with one entry a bucket holds how
much more frequent the bucket is in the target than in the corpus; a document's
weight is the sum over its features. Random noise of the right shape is added
to every weight, so that taking the largest scores draws documents without
replacement with probabilities that follow their weights.

The draw finds its exact cutoff by weighted medians of medians: each task
reports the median of what it still holds, the median of these weighted by how
much each task holds splits the rest, and one side falls away. Only the drawn
documents are ever sorted.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.staging import read_documents, stage
from larder.operators.numbering import number_rows
from larder.sources.tables import table_path

BUCKETS = 10_000

#: Bytes that end a word become spaces, A-Z lose their case, and the rest stay.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)
)


def feature_buckets(text: bytes | None, buckets: int = BUCKETS) -> tuple[int, np.ndarray]:
    """How many words a UTF-8 text has, and the bucket of each run of one to
    three words in it. The checksum of a run goes on from that of its start."""
    words = (text or b"").translate(_WORD_BYTES).split()
    after = [b" " + w for w in words]
    one = list(map(crc32, words))
    two = list(map(crc32, after[1:], one))
    three = list(map(crc32, after[2:], two))
    n = len(words)
    sums = np.fromiter(itertools.chain(one, two, three), np.uint32, len(one) + len(two) + len(three))
    return n, (sums % buckets).astype(np.int64)


def _texts(batch: pa.RecordBatch) -> list[bytes | None]:
    return batch.column("text").cast(pa.binary()).to_pylist()


def count_features(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Features of all ``texts(text)`` by bucket. Each task sends its sums, and
    the result has one number a bucket whatever the input's size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in _texts(batch):
                total += np.bincount(feature_buckets(text, buckets)[1], minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    sums = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, np.int64)
    for bucket, n in sums.collect():
        out[bucket] = n
    return out


def bucket_gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Per bucket 1000 times the log of how much more frequent it is in the
    target, with one feature added to every bucket, rounded down."""
    t, s = int(target.sum()) + len(target), int(corpus.sum()) + len(corpus)
    return np.array(
        [math.floor(1000 * math.log((a + 1.0) * s / ((b + 1.0) * t))) for a, b in zip(target.tolist(), corpus.tolist())], np.int64
    )


def weigh_documents(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of ``docs(doc_id, text)``."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.empty((3, batch.num_rows), np.int64)
            for i, text in enumerate(_texts(batch)):
                n, found = feature_buckets(text, len(gains))
                rows[:, i] = n, len(found), gains[found].sum()
            columns = [batch.column("doc_id"), *map(pa.array, rows)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def draw_noise(doc_id: Column, seed: int) -> Column:
    """1000 times a standard Gumbel number, rounded down, that depends on the
    seed and the id alone. A null id counts as an empty one."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def _weighted_median(medians: list[tuple[tuple[int, int], int]]) -> tuple[int, int]:
    half, seen = sum(n for _, n in medians) / 2, 0
    for key, n in sorted(medians):
        seen += n
        if seen >= half:
            return key
    raise ValueError("no medians")


def cutoff_key(keys: DataFrame, k: int) -> tuple[int, int] | None:
    """The ``k``-th smallest ``(a, b)`` of ``keys(a long, b long)``, from 1;
    null if ``k`` is 0. ``keys`` is read once a pass, so stage it.

    In each pass at least a quarter of the rest falls away, mostly half. A task
    sends back two medians and three counts and keeps nothing between passes.
    """
    if k < 1:
        return None
    low, pivot, high = (-(2**63), -(2**63)), None, (2**63 - 1, 2**63 - 1)

    while True:

        def split(batches: Iterator[pa.RecordBatch], low=low, pivot=pivot, high=high) -> Iterator[pa.RecordBatch]:
            parts = []
            for batch in batches:
                a, b = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(2))
                inside = ((a > low[0]) | ((a == low[0]) & (b > low[1]))) & ((a < high[0]) | ((a == high[0]) & (b < high[1])))
                parts.append(np.stack([a[inside], b[inside]]))
            a, b = np.concatenate(parts, axis=1) if parts else np.empty((2, 0), np.int64)
            below = (a < pivot[0]) | ((a == pivot[0]) & (b < pivot[1])) if pivot else np.zeros(len(a), bool)
            equal = (a == pivot[0]) & (b == pivot[1]) if pivot else below
            rows = []
            for side, chosen in enumerate((below, equal, ~below & ~equal)):
                x, y, n = a[chosen], b[chosen], int(chosen.sum())
                if n:
                    first = np.partition(x, (n - 1) // 2)[(n - 1) // 2]
                    place = (n - 1) // 2 - int((x < first).sum())
                    rows.append((side, n, int(first), int(np.partition(y[x == first], place)[place])))
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(4)], ["side", "n", "a", "b"])

        found = keys.select("a", "b").mapInArrow(split, "side long, n long, a long, b long").collect()
        sizes = [sum(r["n"] for r in found if r["side"] == side) for side in range(3)]
        if pivot and sizes[0] < k <= sizes[0] + sizes[1]:
            return pivot
        side = 0 if k <= sizes[0] else 2
        if side == 2:
            k -= sizes[0] + sizes[1]
            low = pivot or low
        else:
            high = pivot
        pivot = _weighted_median([((r["a"], r["b"]), r["n"]) for r in found if r["side"] == side])


def draw_documents(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Draw ``percent`` of the documents with enough words, those most like the
    texts of ``target(text)`` with the best chances.

    Returns every row of ``docs(doc_id, text)`` as ``doc_id, n_words,
    n_features, weight, score, rank``; ``rank`` is 1 for the highest score and
    null for rows not drawn. Equal scores go by the smaller ``doc_id``, null
    last. A null text has no words. Rows that repeat a ``doc_id`` have the same
    noise and are drawn one by one.
    """
    gains = bucket_gains(count_features(target), count_features(docs))
    score = F.col("weight") + draw_noise(F.col("doc_id"), seed)
    scored = stage(weigh_documents(docs, gains).withColumn("score", score), "scores")
    enough = F.col("n_words") >= least_words
    a, b = -F.col("score"), F.coalesce("doc_id", F.lit(2**63 - 1))
    keys = scored.where(enough).select(a.alias("a"), b.alias("b"))
    k = percent * keys.count() // 100
    last = cutoff_key(keys, k)
    if last is None:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    drawn = enough & ((a < last[0]) | ((a == last[0]) & (b <= last[1])))
    ranked = number_rows(scored.where(drawn), [a, b], "rank")
    # Rows that share the very last key may be more than are left to draw.
    rank = F.when(F.col("rank") < k, F.col("rank") + 1)
    return ranked.withColumn("rank", rank).unionByName(scored.where(~drawn).withColumn("rank", F.lit(None).cast("long")))


def benchmark_like_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """5 % of the documents, drawn by their likeness to the ``benchmark``
    texts, with the weight, score and rank of every document."""
    target = spark.read.parquet(table_path(table_dir, "benchmark"))
    drawn = draw_documents(read_documents(spark, table_dir, "doc_id", "text"), target)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
