"""Which ingredients call for which others: association rules over the
ingredient sets of all recipes.

Frequent sets come from Spark's parallel FP-growth, which finds sets of any size
without listing candidates. An ingredient in a share ``s`` of the recipes at
least can only be one of ``mean set size / s``, so what each task knows about
single ingredients stays small however many recipes there are.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.text import ingredient_lines
from larder.session import stage
from larder.sources.recipes import read_recipes

#: Least support and confidence, in percent.
SUPPORT, CONFIDENCE = 1, 30


def frequent_sets(baskets: DataFrame, percent: int = SUPPORT) -> tuple[DataFrame, int]:
    """``items, n``: every set that at least ``percent`` of the rows of
    ``baskets(items)`` hold, with the number of rows, and the number of all rows.

    The number of such sets has no bound but the data: if one list of 40 items
    fills that share, all its subsets are frequent too.
    """
    total = baskets.count()
    if not total:
        return baskets.select("items", F.lit(0).cast("long").alias("n")).limit(0), 0
    least = max(1, -(-percent * total // 100))
    # Half a row less than the least count, so that rounding cannot move the limit.
    model = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / total).fit(baskets)
    found = model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").alias("n"))
    return stage(found, "frequent-sets"), total


def rules(sets: DataFrame, total: int, percent: int = CONFIDENCE) -> DataFrame:
    """``antecedent, consequent, recipes, confidence, lift`` for each frequent
    set of two or more and each member that at least ``percent`` of the rows
    with the others hold. Every part of a frequent set is a frequent set, so
    all counts are there."""
    parts = sets.where(F.size("items") > 1).select(F.explode("items").alias("consequent"), "items", F.col("n").alias("recipes"))
    parts = parts.withColumn("others", F.array_remove("items", F.col("consequent")))
    before = sets.select(F.col("items").alias("others"), F.col("n").alias("n_others"))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("n").alias("n_consequent"))
    confidence = F.col("recipes") / F.col("n_others")
    return (
        parts.join(before, "others")
        .where(F.col("recipes") * 100 >= F.col("n_others") * percent)
        .join(single, "consequent")
        .select(
            F.array_join("others", "\n").alias("antecedent"),
            "consequent",
            "recipes",
            confidence.alias("confidence"),
            (confidence / (F.col("n_consequent") / F.lit(total))).alias("lift"),
        )
    )


def ingredient_rules(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rules between ingredients that 1 % of the recipes use together, with a
    confidence of 0.3 or more. Each repeated line is a recipe of its own."""
    recipes = read_recipes(spark, table_dir).where(F.col("ingredients").isNotNull())
    baskets = recipes.select(F.array_distinct(ingredient_lines(F.col("ingredients"))).alias("items"))
    return rules(*frequent_sets(stage(baskets, "baskets")))
