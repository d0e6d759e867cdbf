"""Recipe versions across the crawl (``recipe_json``) and the update feed
(``recipe_updates``), keyed by ``_id.oid``.

Version order within an id is ``ts.date`` (a null date loses to any date),
then crawl before update, then ``arrived_at``, then ``line_id``. "Newest
wins" is a ``max`` over that order, which Spark combines map-side; applying
it to any split of the lines into batches, or to a replayed batch, gives the
same result, which is what makes the upsert safe to run incrementally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.latest import latest_per_key
from larder.operators.running import running_max
from larder.plans.oracle_views import RECIPE_VERSIONS_CTE, RECIPES_CTE
from larder.sources.recipes import parse_recipe_lines, read_recipes, rejected_lines
from larder.session import stage
from larder.sources.stored_table import add_batch, read_stored
from larder.sources.tables import read_table

UPSERT_COLUMNS = ["ts_date", "name", "ingredients", "cookTime", "prepTime", "datePublished", "description"]


def _epoch() -> Column:
    """Stand-in arrival time for crawl lines, which have none."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp")


def _version_order() -> list[Column]:
    return [
        F.col("ts_date").isNotNull(),
        F.coalesce(F.col("ts_date"), F.lit(0).cast("long")),
        F.col("from_updates"),
        F.coalesce(F.col("arrived_at"), _epoch()),
        F.col("line_id"),
    ]


def _candidates(spark: SparkSession, table_dir: str) -> DataFrame:
    crawl = read_recipes(spark, table_dir, "recipe_json").select(
        "*", F.lit(False).alias("from_updates"), F.lit(None).cast("timestamp").alias("arrived_at")
    )
    updates = read_recipes(spark, table_dir, "recipe_updates").withColumn("from_updates", F.lit(True))
    common = ["line_id", "oid", "arrived_at", "from_updates", *UPSERT_COLUMNS]
    both = crawl.select(*common).unionByName(updates.select(*common))
    return both.where(F.col("oid").isNotNull())


def recipe_current_versions(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per oid of the crawl: its newest version and how many good
    lines carry the oid."""
    r = read_recipes(spark, table_dir).where(F.col("oid").isNotNull())
    order = [F.col("ts_date").isNotNull(), F.coalesce(F.col("ts_date"), F.lit(0).cast("long")), F.col("line_id")]
    payload = ["line_id", "ts_date", "name", "ingredients", "cookTime", "prepTime", "datePublished"]
    latest = latest_per_key(r, ["oid"], order, payload, [F.count(F.lit(1)).alias("versions")])
    return latest.select("oid", *payload, "versions")


def merge_versions(versions: DataFrame) -> DataFrame:
    """Newest candidate per oid: ``oid`` + :data:`UPSERT_COLUMNS` +
    ``from_updates`` (plus its ``line_id`` and ``arrived_at``)."""
    payload = [*UPSERT_COLUMNS, "from_updates", "line_id", "arrived_at"]
    return latest_per_key(versions, ["oid"], _version_order(), payload)


def recipe_upsert(spark: SparkSession, table_dir: str) -> DataFrame:
    """The recipe store after merging the update feed into the crawl."""
    return merge_versions(_candidates(spark, table_dir)).select("oid", *UPSERT_COLUMNS, "from_updates")


_STORED = ["line_id", "oid", "arrived_at", "from_updates", *UPSERT_COLUMNS]


def _folded(parts: DataFrame) -> DataFrame:
    return merge_versions(parts).select(*_STORED)


def _add_versions(spark: SparkSession, store_dir: str, versions: DataFrame) -> None:
    add_batch(spark, store_dir, {"recipes": _folded(versions.select(*_STORED))}, {"recipes": _folded})


def upsert_batch(spark: SparkSession, store_dir: str, lines: DataFrame, reject_dir: str) -> None:
    """Merge one batch of update lines into the store at ``store_dir``.

    The newest version per oid wins whatever came first, so a batch that is
    merged again, or in another order, changes nothing. Applied batches are
    folded into the store as they add up. Bad lines go to a stored table of
    their own, which :func:`read_rejected` reads.
    """
    parsed = stage(parse_recipe_lines(lines), "recipe-batch")
    good = parsed.where((F.col("status") == "good") & F.col("oid").isNotNull())
    add_batch(spark, reject_dir, {"rejects": rejected_lines(parsed)}, {"rejects": _each_line_once})
    _add_versions(spark, store_dir, good.withColumn("from_updates", F.lit(True)))


def _each_line_once(rejects: DataFrame) -> DataFrame:
    return rejects.dropDuplicates(["line_id"])


def read_rejected(spark: SparkSession, reject_dir: str) -> DataFrame:
    """The bad update lines met so far, each once."""
    return _each_line_once(read_stored(spark, reject_dir, "rejects"))


def init_store(spark: SparkSession, table_dir: str, store_dir: str) -> None:
    """Seed the store with the newest crawl version per oid."""
    crawl = read_recipes(spark, table_dir, "recipe_json").where(F.col("oid").isNotNull())
    _add_versions(
        spark, store_dir, crawl.withColumns({"arrived_at": F.lit(None).cast("timestamp"), "from_updates": F.lit(False)})
    )


def read_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """The current store: the newest version per oid."""
    return merge_versions(read_stored(spark, store_dir, "recipes")).select("oid", *UPSERT_COLUMNS, "from_updates")


def recipe_version_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """Type-2 history: every distinct version with its validity interval.

    Lines equal in (oid, ts.date, raw value) are one version, represented by
    the first of them in version order. ``valid_to`` is the next version's
    ``valid_from``; only the last version of an oid is current.
    """
    def with_value(table: str, from_updates: bool) -> DataFrame:
        lines = read_table(spark, table_dir, table)
        parsed = parse_recipe_lines(lines)
        good = parsed.where((F.col("status") == "good") & F.col("oid").isNotNull() & F.col("ts_date").isNotNull())
        arrived = F.col("arrived_at") if from_updates else F.lit(None).cast("timestamp")
        return good.select(
            "oid", "ts_date", "line_id", "name", "cookTime", "value",
            F.lit(from_updates).alias("from_updates"), arrived.alias("arrived_at"),
        )

    versions = with_value("recipe_json", False).unionByName(with_value("recipe_updates", True))
    first = versions.groupBy("oid", "ts_date", "value").agg(
        F.min(
            F.struct(
                F.col("from_updates"), F.coalesce("arrived_at", _epoch()).alias("_a"), F.col("line_id"),
                F.col("arrived_at"), F.col("name"), F.col("cookTime"),
            )
        ).alias("f")
    ).select("oid", "ts_date", "f.*").drop("_a")
    # valid_to is the next version's date. Dates never decrease along the
    # version order, so it is the smallest date among later versions: a
    # running maximum of the negated date in reverse order, cut into daily
    # buckets so a recipe with very many versions spans many tasks.
    rev = [
        F.col("ts_date").desc(), F.col("from_updates").desc(),
        F.coalesce("arrived_at", _epoch()).desc(), F.col("line_id").desc(),
    ]
    day = -F.floor(F.col("ts_date") / 86_400_000)
    chained = running_max(first, ["oid"], rev, day, -F.col("ts_date"), "_neg_next")
    nxt = F.timestamp_millis(-F.col("_neg_next"))
    return chained.select(
        "oid",
        "line_id",
        F.when(F.col("from_updates"), "recipe_updates").otherwise("recipe_json").alias("source_table"),
        F.timestamp_millis("ts_date").alias("valid_from"),
        nxt.alias("valid_to"),
        F.col("_neg_next").isNull().alias("is_current"),
        "name",
        "cookTime",
    )


def late_updates_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Update lines older than a version already known for their oid: from
    the crawl, or from an update that arrived earlier."""
    crawl_max = (
        read_recipes(spark, table_dir, "recipe_json")
        .where(F.col("oid").isNotNull())
        .groupBy("oid")
        .agg(F.max("ts_date").alias("_crawl_max"))
    )
    up = read_recipes(spark, table_dir, "recipe_updates").where(
        F.col("oid").isNotNull() & F.col("ts_date").isNotNull()
    )
    # Running maximum per recipe in arrival order, cut into hours of arrival
    # so a very hot recipe is spread over many tasks.
    hour = F.floor(F.unix_micros("arrived_at") / 3_600_000_000)
    seen = running_max(
        up, ["oid"], [F.col("arrived_at"), F.col("line_id")], hour, F.col("ts_date"), "_prev_max"
    ).join(crawl_max, "oid", "left")
    newest = F.greatest(F.col("_prev_max"), F.col("_crawl_max"))
    return seen.where(newest > F.col("ts_date")).select(
        "line_id", "oid", "ts_date", newest.alias("newest_seen"), (newest - F.col("ts_date")).alias("lag_ms")
    )


# ---------------------------------------------------------------- DuckDB statements of the reports

CURRENT_VERSIONS_SQL = (
    RECIPES_CTE
    + "SELECT oid, line_id, ts_date, name, ingredients, cookTime, prepTime, datePublished, versions FROM ("
    "SELECT *, row_number() OVER (PARTITION BY oid ORDER BY ts_date DESC NULLS LAST, line_id DESC) AS rn, "
    "count(*) OVER (PARTITION BY oid) AS versions FROM recipes WHERE oid IS NOT NULL) WHERE rn = 1"
)
UPSERT_SQL = (
    RECIPE_VERSIONS_CTE
    + "SELECT oid, ts_date, name, ingredients, cookTime, prepTime, datePublished, description, from_updates FROM ("
    "SELECT *, row_number() OVER (PARTITION BY oid ORDER BY ts_date DESC NULLS LAST, from_updates DESC, "
    "arrived_at DESC NULLS LAST, line_id DESC) AS rn FROM candidates) WHERE rn = 1"
)
LATE_UPDATES_SQL = (
    RECIPE_VERSIONS_CTE
    + ", u AS (SELECT line_id, oid, ts_date, arrived_at FROM updates WHERE oid IS NOT NULL AND ts_date IS NOT NULL), "
    "s AS (SELECT u.*, max(ts_date) OVER (PARTITION BY oid ORDER BY arrived_at, line_id "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max, "
    "(SELECT max(c.ts_date) FROM crawl c WHERE c.oid = u.oid) AS crawl_max FROM u), "
    "n AS (SELECT *, CASE WHEN prev_max IS NULL THEN crawl_max WHEN crawl_max IS NULL THEN prev_max "
    "ELSE greatest(prev_max, crawl_max) END AS newest FROM s) "
    "SELECT line_id, oid, ts_date, newest AS newest_seen, newest - ts_date AS lag_ms FROM n WHERE newest > ts_date"
)
VERSION_HISTORY_SQL = (
    RECIPE_VERSIONS_CTE
    + ", firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY oid, ts_date, value "
    "ORDER BY from_updates, arrived_at NULLS FIRST, line_id) AS rn FROM candidates WHERE ts_date IS NOT NULL) "
    "WHERE rn = 1), "
    "o AS (SELECT *, make_timestamp(ts_date * 1000) AS valid_from, lead(make_timestamp(ts_date * 1000)) OVER ("
    "PARTITION BY oid ORDER BY ts_date, from_updates, arrived_at NULLS FIRST, line_id) AS valid_to FROM firsts) "
    "SELECT oid, line_id, CASE WHEN from_updates THEN 'recipe_updates' ELSE 'recipe_json' END AS source_table, "
    "valid_from, valid_to, valid_to IS NULL AS is_current, name, cookTime FROM o"
)
