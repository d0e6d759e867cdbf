"""Running maxima within ordered groups, split so a hot group spans many tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_max(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    chunk: Column,
    value: Column,
    out: str,
    inclusive: bool = False,
) -> DataFrame:
    """Adds ``out``: the maximum of ``value`` over the rows of the same
    ``group`` that come before each row in ``order`` (and the row itself when
    ``inclusive``); null when there are none.

    A plain window over ``group`` would put a whole group, however large,
    into one task. Here ``chunk`` (a column that never decreases along
    ``order``, such as a time bucket or a block of line ids) cuts each group
    into pieces: the window runs within ``(group, chunk)``, the earlier
    chunks contribute their maxima through a much smaller window over one
    row per chunk, and the two are combined.
    """
    d = df.withColumn("_rm_chunk", chunk).withColumn("_rm_val", value)
    frame = (Window.unboundedPreceding, 0 if inclusive else -1)
    within = Window.partitionBy(*group, "_rm_chunk").orderBy(*order).rowsBetween(*frame)
    d = d.withColumn("_rm_in", F.max("_rm_val").over(within))
    per_chunk = d.groupBy(*group, "_rm_chunk").agg(F.max("_rm_val").alias("_rm_cmax"))
    earlier = Window.partitionBy(*group).orderBy("_rm_chunk").rowsBetween(Window.unboundedPreceding, -1)
    per_chunk = per_chunk.select(*group, "_rm_chunk", F.max("_rm_cmax").over(earlier).alias("_rm_prev"))
    return (
        d.join(per_chunk, [*group, "_rm_chunk"])
        .withColumn(out, F.greatest("_rm_in", "_rm_prev"))
        .drop("_rm_chunk", "_rm_val", "_rm_in", "_rm_prev")
    )
