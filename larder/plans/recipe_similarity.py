"""Near-duplicate recipes: pairs of recipe ids whose ingredient sets are
nearly the same (Jaccard similarity at least a threshold).

Equal sets are collapsed first, so copies of one recipe are compared once. Sets
meet through groups of their rarest ingredients, which misses no similar pair
(:mod:`larder.operators.similar_sets`).

Pairs of recipe ids with one identical set go through the skew-aware pair join of
:mod:`larder.operators.sparse`, so a set shared by a large share
of all lines is spread over many tasks. The fan-out of similar sets to their
recipe ids is a plain join, which Spark splits when it is skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.text import ingredient_lines
from larder.operators.similar_sets import similar_set_pairs
from larder.operators.sparse import sparse_partial_products
from larder.session import stage
from larder.sources.recipes import read_recipes

PERCENT = 80
MIN_INGREDIENTS = 3


def ingredient_sets(spark: SparkSession, table_dir: str, min_size: int = MIN_INGREDIENTS) -> DataFrame:
    """``(oid, set_id, ings)`` per good line with an oid and at least
    ``min_size`` distinct ingredients; ``set_id`` is a SHA-256 of the sorted set."""
    r = read_recipes(spark, table_dir).where(F.col("oid").isNotNull())
    s = r.select("oid", F.array_sort(F.array_distinct(ingredient_lines(F.col("ingredients")))).alias("ings"))
    s = s.where(F.size("ings") >= min_size)
    return s.withColumn("set_id", F.sha2(F.to_json("ings"), 256))


def _pairs_through(key_left: DataFrame, key_right: DataFrame) -> DataFrame:
    """All ``(i, k)`` pairs sharing a key ``j`` (skew-aware)."""
    return sparse_partial_products(key_left.withColumn("v", F.lit(1)), key_right.withColumn("v", F.lit(1))).select(
        "i", "k"
    )


def similar_sets(sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``(a, b, jaccard)`` for the different ingredient sets that are similar."""
    distinct_sets = sets.groupBy("set_id").agg(F.first("ings").alias("items"))
    # Numbers are shorter than set ids; once written, they stay the same.
    distinct_sets = stage(distinct_sets.withColumn("id", F.monotonically_increasing_id()), "distinct-sets")
    pairs = similar_set_pairs(distinct_sets, percent)
    sa = distinct_sets.select(F.col("id").alias("ia"), F.col("set_id").alias("a"), F.col("items").alias("items_a"))
    sb = distinct_sets.select(F.col("id").alias("ib"), F.col("set_id").alias("b"), F.col("items").alias("items_b"))
    jac = F.size(F.array_intersect("items_a", "items_b")) / F.size(F.array_union("items_a", "items_b"))
    near = pairs.select(F.col("a").alias("ia"), F.col("b").alias("ib"))
    return near.join(sa, "ia").join(sb, "ib").select("a", "b", jac.alias("jaccard"))


def recipe_near_duplicates(spark: SparkSession, table_dir: str, percent: int = PERCENT) -> DataFrame:
    """``(oid_a, oid_b, jaccard)`` for distinct recipe ids with a line each
    whose ingredient sets have ``percent`` of their ingredients in common; ``jaccard`` is the largest."""
    # Both the comparison and the id fan-out read the sets: stage them once.
    sets = stage(ingredient_sets(spark, table_dir), "ingredient-sets")
    members = sets.select("set_id", "oid").distinct()
    set_pairs = similar_sets(sets, percent)
    # Fan out each similar set pair to the ids carrying each set.
    ma = members.select(F.col("set_id").alias("a"), F.col("oid").alias("oa"))
    mb = members.select(F.col("set_id").alias("b"), F.col("oid").alias("ob"))
    across = set_pairs.join(ma, "a").join(mb, "b").select("oa", "ob", "jaccard")
    # Ids sharing one identical set are similar with Jaccard 1.
    same = _pairs_through(
        members.select(F.col("oid").alias("i"), F.col("set_id").alias("j")),
        members.select(F.col("set_id").alias("j"), F.col("oid").alias("k")),
    ).where(F.col("i") < F.col("k")).select(F.col("i").alias("oa"), F.col("k").alias("ob"), F.lit(1.0).alias("jaccard"))
    pairs = across.unionByName(same).where(F.col("oa") != F.col("ob"))
    return pairs.groupBy(
        F.least("oa", "ob").alias("oid_a"), F.greatest("oa", "ob").alias("oid_b")
    ).agg(F.max("jaccard").alias("jaccard"))
