"""Folders of plain-text files, with lines numbered in file order.

LF, CR and CRLF end a line, and blank lines are lines. Spark reads a large file
in blocks and deals blocks out by size, so a line first gets a place: its file,
its block and its row there. Numbers come from counting the lines of each block
and adding up the counts in the order of the files' paths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.operators.numbering import running_totals
from larder.session import stage


def read_placed_lines(spark: SparkSession, path: str) -> DataFrame:
    """``value`` and ``place`` of every line in the file or folder ``path``.

    Places are only comparable within one read: write the lines, or what is
    parsed from them, before using the places twice.
    """
    place = F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )
    return spark.read.text(path).select("value", place.alias("place"))


def number_lines(some: DataFrame, every: DataFrame) -> DataFrame:
    """``some`` placed lines with ``line_id``, counted from 1 over all files in
    the order of their paths, ``file``, and ``line``, counted from 1 in the file.

    ``every`` has the place of every line of the same read. It is reduced to a
    row for each block before anything is ordered.
    """
    blocks = every.groupBy("place.file", "place.block").agg(F.count(F.lit(1)).alias("lines"), F.min("place.row").alias("first"))
    blocks = running_totals(blocks, [F.col("file"), F.col("block")], "lines", "before")
    blocks = blocks.withColumn("earlier", F.min("before").over(Window.partitionBy("file")))
    at = F.col("place.row") - F.col("first") + F.col("before") + 1
    own = [F.col(c) for c in some.columns if c != "place"]
    return some.join(blocks, (F.col("place.file") == F.col("file")) & (F.col("place.block") == F.col("block"))).select(
        at.alias("line_id"), "file", (at - F.col("earlier")).alias("line"), *own
    )


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """``line_id, value`` of every line, numbered from 1 in file order. The
    lines are written once to the checkpoint folder."""
    lines = stage(read_placed_lines(spark, path), "lines")
    return number_lines(lines, lines).select("line_id", "value")
