"""Length buckets that waste the least padding.

A batch is padded to its longest sequence, so sequences are batched with others
of like length. Where the bucket bounds lie decides the waste. The exact
histogram of lengths over the whole corpus is small, since sequences longer
than the model's context are cut, and a dynamic program over it finds the
bounds with the least padding of all. Inside a bucket every batch takes as many
sequences as the token budget allows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.staging import read_documents, stage

#: Sequences that one task numbers.
BLOCK = 250_000


def word_count(text: Column) -> Column:
    """Words between ASCII white space."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), ""))


def bucket_bounds(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """The padded lengths of at most ``buckets`` buckets, rising, for which the
    padding is least. ``lengths`` rise; ``counts`` says how often each occurs.

    ``best[j]`` is the fewest padded tokens for the ``j`` shortest lengths with
    the buckets so far; one more bucket takes the lengths after some ``i``.
    """
    if not len(lengths):
        return []
    total = np.concatenate([[0], np.cumsum(counts)]).astype(np.float64)
    best = np.concatenate([[0.0], lengths * total[1:]])
    cuts = [np.zeros(len(best), np.int64)]
    for _ in range(1, min(buckets, len(lengths))):
        new, cut = np.zeros(len(best)), np.zeros(len(best), np.int64)
        for j in range(1, len(best)):
            cost = best[:j] + lengths[j - 1] * (total[j] - total[:j])
            cut[j] = cost.argmin()
            new[j] = cost[cut[j]]
        best = new
        cuts.append(cut)
    bounds, j = [], len(lengths)
    for cut in reversed(cuts):
        if j:
            bounds.append(int(lengths[j - 1]))
            j = int(cut[j])
    return bounds[::-1]


def pack_sequences(
    docs: DataFrame, length: Column, buckets: int = 16, context: int = 4096, batch_tokens: int = 65_536, block: int = BLOCK
) -> DataFrame:
    """One row per sequence of ``docs(doc_id, ...)``: ``doc_id, piece, start,
    n_tokens, bucket`` (the padded length), ``batch_id``.

    ``length`` gives the tokens of a document. Documents longer than
    ``context`` become several pieces, from ``start`` each, so nothing is cut
    off; the histogram then has at most ``context`` entries at any size of
    the corpus. A batch holds ``batch_tokens // bucket`` sequences; only the
    last of a bucket can hold fewer. Documents without tokens get one row
    without bucket and batch. Repeated documents are packed as often as they
    occur. ``batch_id`` is unique, with the bucket in its upper half.
    """
    if batch_tokens < context:
        raise ValueError("a batch must hold a sequence of the whole context")
    sized = docs.select("doc_id", length.cast("long").alias("total"))
    pieces = F.sequence(F.lit(0), F.greatest(F.ceil(F.col("total") / context) - 1, F.lit(0)).cast("int"))
    cut = stage(
        sized.select("doc_id", "total", F.explode(pieces).alias("piece")).select(
            "doc_id", "piece", (F.col("piece").cast("long") * context).alias("start"),
            F.least(F.col("total") - F.col("piece").cast("long") * context, F.lit(context)).cast("int").alias("n_tokens"),
        ),
        "sequences",
    )
    rows = cut.where("n_tokens > 0").groupBy("n_tokens").count().orderBy("n_tokens").collect()  # at most `context` rows
    counts = np.array([r["count"] for r in rows], np.int64)
    bounds = bucket_bounds(np.array([r["n_tokens"] for r in rows], np.int64), counts, buckets)
    bucket = F.coalesce(*[F.when(F.col("n_tokens").between(1, b), F.lit(b)) for b in bounds], F.lit(None).cast("int"))

    # Number the sequences of a bucket in hashed blocks, then shift each block
    # by the sizes of those before it, so no task sees a whole bucket.
    blocks = max(1, -(-int(counts.sum()) // block))
    placed = cut.withColumn("bucket", bucket).withColumn("block", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(blocks)))
    before = Window.partitionBy("bucket").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    shift = placed.groupBy("bucket", "block").count().select(
        "bucket", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("shift")
    )
    order = Window.partitionBy("bucket", "block").orderBy(F.xxhash64("piece", "doc_id"), "doc_id", "piece")
    place = F.col("shift") + F.row_number().over(order) - 1
    batch = F.shiftleft(F.col("bucket").cast("long"), 32) + F.floor(place / F.floor(F.lit(batch_tokens) / F.col("bucket")))
    numbered = placed.where("bucket is not null").join(shift, ["bucket", "block"]).withColumn("batch_id", batch.cast("long"))
    names = ["doc_id", "piece", "start", "n_tokens", "bucket", "batch_id"]
    empty = placed.where("bucket is null").withColumn("batch_id", F.lit(None).cast("long"))
    return numbered.select(*names).unionAll(empty.select(*names))


def length_buckets(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document packed by its words into batches of like length."""
    return pack_sequences(read_documents(spark, table_dir, "doc_id", "text"), word_count(F.col("text")))
