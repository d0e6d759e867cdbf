"""The seven recipe report jobs and the entry point that runs them all.

Each job reads the recipe crawl (``recipe_json``), keeps good lines, and
derives one report:

* ``dish_search_job``        recipes whose ingredients contain tomato, onion
  and salt (case-sensitive substrings), printed as name, two spaces,
  description;
* ``ingredient_search_job``  five-line ingredient lists mentioning mango,
  merged per recipe name;
* ``long_recipes_job``       recipes with more than 100 ingredient lines,
  merged per "name  count " label;
* ``cook_time_job`` / ``prep_time_job``  recipes per raw duration string,
  null becoming 'none';
* ``year_count_job``         recipes per first four characters of the
  publication date;
* ``ingredient_count_job``   recipes per number of ingredient lines.

Bad lines go to a reject folder; reports are written as ``key<TAB>value``
text lines, sorted by key.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.text import line_count
from larder.operators.concat import group_concat_sorted
from larder.operators.counting import count_by
from larder.session import scratch_path
from larder.sources.recipes import good_recipes, read_parsed_recipes, read_recipes, rejected_lines
from larder.sources.sinks import as_text, key_value_lines, write_once, write_rejects, write_text
from larder.plans.oracle_views import LINE_COUNT_SQL, RECIPES_CTE

DISH_TERMS = ("tomato", "onion", "salt")
SEARCH_TERM = "mango"
SEARCH_LINES = 5
LONG_MORE_THAN = 100


# ---------------------------------------------------------------- operators


def ingredient_features(recipes: DataFrame) -> DataFrame:
    """Adds ``n_ingredients`` (line count) and ``ingredient_list`` (newlines
    turned into ';', trailing ones included)."""
    return recipes.withColumns(
        {
            "n_ingredients": line_count(F.col("ingredients")),
            "ingredient_list": F.translate(F.col("ingredients"), "\n", ";"),
        }
    )


def cook_time_counts(recipes: DataFrame) -> DataFrame:
    return count_by(recipes, F.coalesce(F.col("cookTime"), F.lit("none")), "cook_time")


def prep_time_counts(recipes: DataFrame) -> DataFrame:
    return count_by(recipes, F.coalesce(F.col("prepTime"), F.lit("none")), "prep_time")


def year_counts(recipes: DataFrame) -> DataFrame:
    d = F.col("datePublished")
    return count_by(recipes.where(F.length(d) >= 4), F.substring(d, 1, 4), "year")


def ingredient_count_histogram(recipes: DataFrame) -> DataFrame:
    kept = recipes.where(F.col("ingredients").isNotNull())
    return count_by(kept, line_count(F.col("ingredients")), "n_ingredients")


def dish_search(recipes: DataFrame, terms: tuple[str, ...] = DISH_TERMS) -> DataFrame:
    """``dish`` = name, two spaces, description (null printed 'null'), one
    row per matching line, duplicates kept."""
    ing = F.col("ingredients")
    match = reduce(and_, [ing.contains(t) for t in terms])
    return recipes.where(match).select(
        F.format_string("%s  %s", F.col("name"), F.col("description")).alias("dish")
    )


def ingredient_search(recipes: DataFrame, term: str = SEARCH_TERM, n: int = SEARCH_LINES) -> DataFrame:
    kept = ingredient_features(recipes.where(F.col("ingredients").isNotNull())).where(
        (F.col("n_ingredients") == n) & F.col("ingredients").contains(term)
    )
    return group_concat_sorted(kept, "name", "ingredient_list")


def long_recipes(recipes: DataFrame, more_than: int = LONG_MORE_THAN) -> DataFrame:
    kept = ingredient_features(recipes.where(F.col("ingredients").isNotNull())).where(
        F.col("n_ingredients") > more_than
    )
    labelled = kept.withColumn("label", F.format_string("%s  %d ", F.col("name"), F.col("n_ingredients")))
    return group_concat_sorted(labelled, "label", "ingredient_list")


# ---------------------------------------------------------------- reports


@dataclass(frozen=True)
class Report:
    """How a report is derived from good recipes and printed as text lines."""

    build: Callable[[DataFrame], DataFrame]
    key: Callable[[], Column | None]
    value: Callable[[], Column]
    order: Callable[[], list[Column]]


REPORTS: dict[str, Report] = {
    "dish_search_job": Report(
        dish_search, lambda: F.lit(""), lambda: F.col("dish"), lambda: []
    ),
    "ingredient_search_job": Report(
        ingredient_search,
        lambda: as_text(F.col("name")),
        lambda: F.col("ingredient_list"),
        lambda: [F.col("name").asc_nulls_first()],
    ),
    "long_recipes_job": Report(
        long_recipes, lambda: F.col("label"), lambda: F.col("ingredient_list"), lambda: [F.col("label")]
    ),
    "cook_time_job": Report(
        cook_time_counts, lambda: F.col("cook_time"), lambda: as_text(F.col("n")), lambda: [F.col("cook_time")]
    ),
    "prep_time_job": Report(
        prep_time_counts, lambda: F.col("prep_time"), lambda: as_text(F.col("n")), lambda: [F.col("prep_time")]
    ),
    "year_count_job": Report(
        year_counts, lambda: F.col("year"), lambda: as_text(F.col("n")), lambda: [F.col("year")]
    ),
    "ingredient_count_job": Report(
        ingredient_count_histogram,
        lambda: as_text(F.col("n_ingredients")),
        lambda: as_text(F.col("n")),
        # Sorted as text, so 1, 10, 2.
        lambda: [F.col("n_ingredients").cast("string")],
    ),
}


def report_lines(name: str, recipes: DataFrame) -> DataFrame:
    spec = REPORTS[name]
    return key_value_lines(spec.build(recipes), spec.key(), spec.value(), spec.order())


def run_report_job(spark: SparkSession, name: str, table_dir: str, out_dir: str, reject_dir: str) -> None:
    """Run one recipe job: bad lines to ``reject_dir``, report lines to
    ``out_dir``. Either folder existing already is an error."""
    parsed = read_parsed_recipes(spark, table_dir)
    write_rejects(rejected_lines(parsed), reject_dir)
    write_text(report_lines(name, good_recipes(parsed)), out_dir)


# ---------------------------------------------------------------- queries


def dish_search_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Good lines whose ingredients hold 'tomato', 'onion' and 'salt' as case-sensitive substrings: ``dish`` = name, two spaces, description."""
    return dish_search(read_recipes(spark, table_dir))


def ingredient_search_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Five-line ingredient lists mentioning 'mango', ';'-joined and merged per recipe name in code-point order."""
    return ingredient_search(read_recipes(spark, table_dir))


def long_recipes_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Recipes with more than 100 ingredient lines, merged per 'name  count ' label in code-point order."""
    return long_recipes(read_recipes(spark, table_dir))


def cook_time_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Good lines per raw cook-time string (null as 'none')."""
    return cook_time_counts(read_recipes(spark, table_dir))


def prep_time_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Good lines per raw preparation-time string (null as 'none')."""
    return prep_time_counts(read_recipes(spark, table_dir))


def year_count_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Good lines per first four characters of the publication date (shorter dates left out)."""
    return year_counts(read_recipes(spark, table_dir))


def ingredient_count_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Good lines per number of ingredient lines (null ingredients left out)."""
    return ingredient_count_histogram(read_recipes(spark, table_dir))


def recipe_ingredient_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per good line with ingredients: its line count and ';'-joined list."""
    recipes = read_recipes(spark, table_dir).where(F.col("ingredients").isNotNull())
    return ingredient_features(recipes).select("line_id", "n_ingredients", "ingredient_list")


# ---------------------------------------------------------------- entry point


def run_recipe_reports(spark: SparkSession, table_dir: str, out_dir: str) -> DataFrame:
    """Run all seven recipe jobs from one read of ``recipe_json``.

    Layout under ``out_dir``: ``staged`` (the parsed crawl, written once),
    ``rejects`` (bad lines, shared by all reports) and one folder per job.
    Every folder is committed atomically by Spark; a restarted run skips
    committed folders and rewrites the rest, so a stop at any point leaves
    the same result as one clean run. Returns ``(report, rows)``.
    """
    base = out_dir.rstrip("/")
    staged_path = f"{base}/staged"

    def stage(path: str) -> None:
        parsed = read_parsed_recipes(spark, table_dir)
        # Only rejected lines need their raw text downstream.
        slim = parsed.withColumn("value", F.when(F.col("status") == "bad", F.col("value")))
        slim.where(F.col("status") != "blank").write.mode("overwrite").parquet(path)

    write_once(spark, staged_path, stage)
    staged = spark.read.parquet(staged_path)
    write_once(spark, f"{base}/rejects", lambda p: write_rejects(rejected_lines(staged), p, mode="overwrite"))
    recipes = good_recipes(staged)
    counts = []
    for name in REPORTS:
        write_once(spark, f"{base}/{name}", lambda p, n=name: write_text(report_lines(n, recipes), p, mode="overwrite"))
        counts.append((name, REPORTS[name].build(recipes).count()))
    return spark.createDataFrame(counts, "report STRING, rows BIGINT")


def recipe_reports_entry(spark: SparkSession, table_dir: str) -> DataFrame:
    """All seven reports into a fresh folder under the checkpoint root."""
    return run_recipe_reports(spark, table_dir, scratch_path(spark, "recipe-reports"))


# ---------------------------------------------------------------- DuckDB statements of the reports


_LC = LINE_COUNT_SQL.format(s="ingredients")

COOK_TIME_COUNTS_SQL = RECIPES_CTE + "SELECT coalesce(cookTime, 'none') AS cook_time, count(*) AS n FROM recipes GROUP BY 1"
PREP_TIME_COUNTS_SQL = RECIPES_CTE + "SELECT coalesce(prepTime, 'none') AS prep_time, count(*) AS n FROM recipes GROUP BY 1"
YEAR_COUNTS_SQL = (
    RECIPES_CTE
    + "SELECT substring(datePublished, 1, 4) AS year, count(*) AS n FROM recipes "
    "WHERE length(datePublished) >= 4 GROUP BY 1"
)
INGREDIENT_COUNT_HISTOGRAM_SQL = (
    RECIPES_CTE
    + f"SELECT CAST({_LC} AS INTEGER) AS n_ingredients, count(*) AS n FROM recipes "
    "WHERE ingredients IS NOT NULL GROUP BY 1"
)
DISH_SEARCH_SQL = (
    RECIPES_CTE
    + "SELECT coalesce(name, 'null') || '  ' || coalesce(description, 'null') AS dish FROM recipes "
    "WHERE contains(ingredients, 'tomato') AND contains(ingredients, 'onion') AND contains(ingredients, 'salt')"
)
INGREDIENT_SEARCH_SQL = (
    RECIPES_CTE
    + "SELECT name, string_agg(replace(ingredients, chr(10), ';'), '' ORDER BY replace(ingredients, chr(10), ';')) "
    "AS ingredient_list FROM recipes "
    f"WHERE ingredients IS NOT NULL AND {_LC} = 5 AND contains(ingredients, 'mango') GROUP BY name"
)
LONG_RECIPES_SQL = (
    RECIPES_CTE
    + f", kept AS (SELECT coalesce(name, 'null') || '  ' || CAST({_LC} AS VARCHAR) || ' ' AS label, "
    "replace(ingredients, chr(10), ';') AS l FROM recipes "
    f"WHERE ingredients IS NOT NULL AND {_LC} > 100) "
    "SELECT label, string_agg(l, '' ORDER BY l) AS ingredient_list FROM kept GROUP BY label"
)
INGREDIENT_FEATURES_SQL = (
    RECIPES_CTE
    + f"SELECT line_id, CAST({_LC} AS INTEGER) AS n_ingredients, replace(ingredients, chr(10), ';') AS ingredient_list "
    "FROM recipes WHERE ingredients IS NOT NULL"
)
