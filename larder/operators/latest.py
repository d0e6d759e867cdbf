"""Latest version per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    payload: list[str],
    extra_aggs: list[Column] | None = None,
) -> DataFrame:
    """One row per ``keys``: the ``payload`` of the row with the greatest
    ``order`` tuple (compared left to right).

    Implemented as ``max`` over a struct led by the order columns: a plain
    aggregate that Spark combines map-side, so a key with millions of
    versions ships one candidate per task instead of every version. Order
    columns must be non-null (wrap nullable ones, e.g. ``isNotNull()`` then
    ``coalesce``).
    """
    names = [f"_o{i}" for i in range(len(order))]
    packed = F.struct(*[o.alias(n) for o, n in zip(order, names)], *payload)
    aggs = [F.max(packed).alias("_best")] + list(extra_aggs or [])
    agg = df.groupBy(*keys).agg(*aggs)
    extra = [c for c in agg.columns if c not in keys and c != "_best"]
    return agg.select(*keys, *[F.col("_best")[p].alias(p) for p in payload], *extra)
