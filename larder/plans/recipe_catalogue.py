"""One catalogue of the crawl's and the partner sites' recipes, in which copies
of a recipe form a group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.text import ingredient_lines
from larder.operators.latest import latest_per_key
from larder.operators.similar_sets import similar_set_components
from larder.session import scratch_path, stage
from larder.sources.recipes import good_recipes, read_parsed_recipes, rejected_lines
from larder.sources.sinks import write_rejects

#: In order of precedence when two versions of a recipe have the same date.
TABLES = ("recipe_json", "recipe_partners")

LEAST_INGREDIENTS = 3


def current_recipes(recipes: DataFrame) -> DataFrame:
    """``oid, name, ingredients`` of each recipe id's newest version: the latest
    ``ts_date``, then the smallest ``source_rank``, then the last line."""
    order = [F.coalesce("ts_date", F.lit(-(2**63))), F.col("ts_date").isNotNull(), -F.col("source_rank"), F.col("line_id")]
    return latest_per_key(recipes.where(F.col("oid").isNotNull()), ["oid"], order, ["name", "ingredients"])


def group_copies(recipes: DataFrame, percent: int = 80, least: int = LEAST_INGREDIENTS) -> DataFrame:
    """``oid, name, group_id, group_size`` of ``recipes(oid, name, ingredients)``.

    Two recipes are copies if both have ``least`` different ingredients or more
    and share ``percent`` of all that either has. Chains of copies are one group,
    named after its smallest id. Equal ingredient lists are compared once.
    """
    items = F.array_sort(F.array_distinct(F.coalesce(ingredient_lines(F.col("ingredients")), F.array())))
    listed = recipes.select("oid", "name", items.alias("items"))
    # A recipe with too few ingredients is a group of its own, under its own id.
    group = F.when(F.size("items") >= least, F.md5(F.to_json("items"))).otherwise(F.concat(F.lit("oid:"), F.col("oid")))
    listed = stage(listed.withColumn("id", group), "ingredient-sets")
    sets = listed.where(F.size("items") >= least).groupBy(F.col("id").alias("group")).agg(F.first("items").alias("items"), F.count(F.lit(1)).alias("n"))
    # Numbers are shorter than hashes; once written, they stay the same.
    sets = stage(sets.withColumn("id", F.monotonically_increasing_id()), "distinct-sets")
    linked = similar_set_components(sets.select("id", "items", "n"), percent).withColumnRenamed("node", "id")
    linked = linked.join(sets.select("id", "group"), "id").select(F.col("group").alias("id"), F.col("component").cast("string"))
    placed = stage(
        listed.select("oid", "name", "id").join(linked, "id", "left").select("oid", "name", F.coalesce("component", "id").alias("component")),
        "catalogue-groups",
    )
    groups = placed.groupBy("component").agg(F.min("oid").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
    return placed.join(groups, "component").select("oid", "name", "group_id", "group_size")


def run_recipe_catalogue(spark: SparkSession, table_dir: str, catalogue_out: str, reject_out: str) -> DataFrame:
    """Write the catalogue as a table and the bad lines of both inputs, with
    their table's name; returns the catalogue. An existing folder is an error."""
    parsed = None
    for rank, table in enumerate(TABLES):
        lines = read_parsed_recipes(spark, table_dir, table).withColumns({"table_name": F.lit(table), "source_rank": F.lit(rank)})
        parsed = lines if parsed is None else parsed.unionByName(lines)
    kept = ["table_name", "source_rank", "line_id", "status", "reason", "oid", "name", "ingredients", "ts_date"]
    text = F.when(F.col("status") == "bad", F.col("value")).alias("value")
    parsed = stage(parsed.where("status <> 'blank'").select(*kept, text), "parsed-recipes")
    write_rejects(rejected_lines(parsed), reject_out)
    group_copies(current_recipes(good_recipes(parsed))).write.parquet(catalogue_out)
    return spark.read.parquet(catalogue_out)


def recipe_catalogue_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """The catalogue of both recipe tables, written to a new folder under the checkpoint root."""
    return run_recipe_catalogue(spark, table_dir, scratch_path(spark, "catalogue"), scratch_path(spark, "catalogue-rejects"))
