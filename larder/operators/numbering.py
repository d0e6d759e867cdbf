"""Consecutive row numbers and running totals over a table of any size.

The rows are cut into sorted runs, one a task. What a run adds up to is one row
a task, and only these rows are summed in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.session import stage


def _before(runs: DataFrame, size: Column) -> DataFrame:
    """``(run, before)``: what the runs before each one hold. There is a row
    for each task that wrote, which bounds the broadcast."""
    ahead = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    sizes = runs.groupBy("run").agg(size.alias("size"))
    return F.broadcast(sizes.select("run", F.coalesce(F.sum("size").over(ahead), F.lit(0)).alias("before")))


def number_rows(df: DataFrame, order: list[Column], number: str) -> DataFrame:
    """``df`` with a column ``number`` of 0, 1, 2, ... in the given order.

    Rows that are equal in all of ``order`` are numbered in any order and stay
    in one task, so name enough columns to tell rows apart.
    """
    rows = F.struct(*[F.col(f"`{c}`") for c in df.columns if c != number])
    # The id that Spark gives a row holds its task in the upper bits and its place there in the lower 33.
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).select(
        rows.alias("row"), F.monotonically_increasing_id().alias("id")
    )
    runs = stage(placed, "numbered").withColumn("run", F.shiftright("id", 33))
    place = F.col("id").bitwiseAND((1 << 33) - 1)
    return runs.join(_before(runs, F.count(F.lit(1))), "run").select("row.*", (F.col("before") + place).alias(number))


def running_totals(df: DataFrame, order: list[Column], amount: str, total: str) -> DataFrame:
    """``df`` with a column ``total``: the sum of ``amount`` over all rows that
    come before a row in the given order, which must tell rows apart."""
    rows = F.struct(*[F.col(f"`{c}`") for c in df.columns if c != total])
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).select(
        rows.alias("row"), F.monotonically_increasing_id().alias("id")
    )
    runs = stage(placed, "totals").withColumn("run", F.shiftright("id", 33))
    ahead = Window.partitionBy("run").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    own = F.coalesce(F.sum(F.col("row")[amount]).over(ahead), F.lit(0))
    return runs.withColumn("own", own).join(_before(runs, F.sum(F.col("row")[amount])), "run").select(
        "row.*", (F.col("before") + F.col("own")).alias(total)
    )
