"""Connected components of a large sparse graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.session import stage


def _relink(edges: DataFrame, larger: bool) -> DataFrame:
    """One star step over ``(u, v)`` rows with ``v < u``.

    ``larger``: every node hands its larger neighbours to the smallest node
    it knows; otherwise it hands over itself and its smaller neighbours.
    """
    if larger:
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        out = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        low = edges.groupBy("u").agg(F.min("v").alias("m"))
        out = edges.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).unionAll(
            low.select("u", F.col("m").alias("v"))
        )
    return out.where("u <> v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the undirected edges ``(a, b)``;
    ``component`` is the smallest node that can be reached.

    Alternating star steps turn every component into a star around its
    smallest node in a logarithmic number of passes. A pass groups and joins
    edges only, so nothing holds a whole component. Each pass is staged, and
    the passes end when one changes nothing.
    """
    tidy = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    current, before = stage(tidy.distinct(), "edges"), None
    while True:
        mark = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == before:
            return current.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(
                current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        before = mark
        current = stage(_relink(_relink(current, True), False), "edges")
