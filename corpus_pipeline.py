"""From raw documents to packed training batches.

Each stage takes the documents that the one before it kept and returns those
that go on, with the same columns; the last returns the packed sequences.
Between stages the documents are written as Parquet under the checkpoint
folder, so that a failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.lines import drop_shared_lines
from larder.llm.order_minhash import near_duplicate_classes
from larder.llm.packing import pack_sequences, word_count
from larder.llm.quality import score_quality
from larder.llm.secrets import scan_secrets
from larder.llm.staging import stage
from larder.sources.tables import table_path


def row_id() -> Column:
    """What tells a row from others with its ``doc_id``, which may be null or
    repeated: rows that agree in it have the same text."""
    return F.struct("doc_id", F.xxhash64("text").alias("text"))


def keep_good(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), row_id().alias("id"))
    scored = score_quality(docs.select(row_id().alias("doc_id"), "text", "lang", "source"))
    good = scored.where("kept").select(F.col("doc_id").alias("id"))
    return rows.join(good, "id", "left_semi").select("row.*")


def drop_lines(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Documents without the long lines that many of them share."""
    done = drop_shared_lines(docs)
    if "n_chars" in docs.columns:
        done = done.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return done.select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return docs.join(near_duplicate_classes(docs).where("kept").select("doc_id"), "doc_id", "left_semi")


def mask_secrets(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Documents with every secret found replaced by ``[secret]``."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), row_id().alias("id"))
    found = scan_secrets(docs.select(row_id().alias("doc_id"), "text")).where("spans <> ''")
    found = found.select(F.col("doc_id").alias("id"), "found").dropDuplicates(["id"])
    text = F.col("row.text")
    # The text between findings: from the furthest end so far to the next start.
    ends = F.aggregate(
        "found", F.struct(F.lit(0).cast("long").alias("end"), F.lit("").alias("text")),
        lambda done, x: F.struct(
            F.greatest(done["end"], x["end"]).alias("end"),
            F.when(x["start"] < done["end"], done["text"]).otherwise(F.concat(
                done["text"], F.substr(text, done["end"] + 1, x["start"] - done["end"]), F.lit("[secret]")
            )).alias("text"),
        ),
    )
    masked = F.when(F.col("found").isNull(), text).otherwise(F.concat(ends["text"], F.substr(text, ends["end"] + 1)))
    out = rows.join(found, "id", "left").select("row", masked.alias("masked"))
    fresh = {"text": F.col("masked")}
    if "n_chars" in docs.columns:
        fresh["n_chars"] = F.length("masked").cast(docs.schema["n_chars"].dataType)
    return out.select(*[fresh.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """The documents as sequences in batches of like length."""
    return pack_sequences(docs, word_count(F.col("text")))


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_lines),
    ("near-duplicates", keep_one_copy),
    ("secret scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = spark.read.parquet(table_path(table_dir, "documents"))
    for name, step in STAGES:
        docs = stage(step(spark, docs, table_dir), name.replace(" ", "-"))
    return docs
