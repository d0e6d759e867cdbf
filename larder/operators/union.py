"""Multi-input union with provenance."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tagged_union(sources: list[tuple[str, DataFrame]], value: str = "value") -> DataFrame:
    """UNION ALL of several line tables, each row tagged with its source.

    Returns ``tag`` and ``line`` = tag, '::', then the value unchanged; blank
    and repeated lines are kept. No shuffle: the inputs are only concatenated.
    """
    parts = [
        df.select(F.lit(tag).alias("tag"), F.concat(F.lit(tag + "::"), F.col(value)).alias("line"))
        for tag, df in sources
    ]
    return reduce(DataFrame.unionAll, parts)
