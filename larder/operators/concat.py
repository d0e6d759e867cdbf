"""Ordered string concatenation per key, safe for very large groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_concat_sorted(df: DataFrame, key: str, value: str, out: str | None = None) -> DataFrame:
    """One row per ``key``: the group's ``value`` strings sorted ascending by
    code point and joined with no separator, duplicates kept.

    A single key may hold a large share of all rows, so the group is never
    collected whole. The rows are range-partitioned on ``(key, value)``, which
    cuts a hot key's sorted run into contiguous slices across tasks; each
    task concatenates its slice, and the final step only joins the few
    ordered slices of a key.
    """
    out = out or value
    slices = (
        df.select(key, value)
        .repartitionByRange(F.col(key).asc_nulls_first(), F.col(value).asc_nulls_first())
        .withColumn("_slice", F.spark_partition_id())
        .groupBy(key, "_slice")
        .agg(F.array_join(F.sort_array(F.collect_list(value)), "").alias("_text"))
    )
    return slices.groupBy(key).agg(
        F.array_join(
            F.transform(F.sort_array(F.collect_list(F.struct("_slice", "_text"))), lambda s: s["_text"]),
            "",
        ).alias(out)
    )
