"""Keyed counts and ranked top-k reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, key: Column, name: str, n: str = "n") -> DataFrame:
    """Rows per value of ``key`` (named ``name``), as a BIGINT column ``n``.

    Spark aggregates partially in every map task before the shuffle, so a
    hot key costs one row per task, not one row per record.
    """
    return df.groupBy(key.alias(name)).agg(F.count(F.lit(1)).alias(n))


def rank_top(df: DataFrame, order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based ``rank`` column.

    ``orderBy().limit()`` runs as a per-task top-k followed by one merge of at
    most ``k`` rows per task, so nothing but the winners reaches one task.
    """
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn(rank, F.row_number().over(w).cast("int"))


def rank_top_per_group(
    df: DataFrame, group: list[str], order: list[Column], k: int, rank: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of every group by ``order``, ranked from 1.

    A rank filter over ``row_number`` lets Spark insert a map-side group
    limit before the shuffle, so each task ships at most ``k`` rows per
    group and a hot group is trimmed before it reaches its reducer.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w).cast("int")).where(F.col(rank) <= k)
