"""The incremental jobs: running counts and windowed summaries over feeds
of recipe updates, text lines and ratings, and a streaming rating load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions.durations import utc_date, utc_hour_start
from larder.functions.text import space_tokens, utf16_length
from larder.plans.movie_jobs import distinct_rating_lines, sessions_of
from larder.plans.oracle_views import RATINGS_CTE
from larder.plans.recipe_jobs import COOK_TIME_COUNTS_SQL
from larder.plans.recipe_versions import init_store, read_store, upsert_batch
from larder.plans.text_jobs import WORD_LENGTH_HISTOGRAM_SQL
from larder.session import scratch_path
from larder.sources.movielens import bad_lines, parse_ratings, ratings_table
from larder.sources.recipes import parse_recipe_lines
from larder.streaming.runner import read_latest, read_published, run_complete, run_partials, stream_table

LINES = T.StructType([T.StructField("line_id", T.LongType()), T.StructField("value", T.StringType())])
UPDATES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)


# ---------------------------------------------------------------- cook times


def cook_time_counts_stream(source: DataFrame) -> DataFrame:
    good = parse_recipe_lines(source).where(F.col("status") == "good")
    return good.groupBy(F.coalesce(F.col("cookTime"), F.lit("none")).alias("cook_time")).agg(
        F.count(F.lit(1)).alias("n")
    )


def run_cook_time_stream(spark: SparkSession, feed_dir: str, out_dir: str, checkpoint_dir: str, name: str = "recipe_updates") -> None:
    run_complete(cook_time_counts_stream(stream_table(spark, feed_dir, name, UPDATES)), out_dir, checkpoint_dir)


def cook_time_stream(spark: SparkSession, table_dir: str) -> DataFrame:
    """Running recipe-update counts per raw cook time, streamed to the end
    of the feed."""
    out, ck = scratch_path(spark, "cook-time-stream"), scratch_path(spark, "cook-time-stream-ck")
    run_cook_time_stream(spark, table_dir, out, ck)
    return read_latest(spark, out)


# ---------------------------------------------------------------- word lengths


def word_length_counts_stream(source: DataFrame) -> DataFrame:
    words = source.select(F.explode(space_tokens(F.col("value"))).alias("w"))
    return words.groupBy(utf16_length(F.col("w")).alias("word_length")).agg(F.count(F.lit(1)).alias("n"))


def run_word_length_stream(spark: SparkSession, feed_dir: str, out_dir: str, checkpoint_dir: str, name: str = "text_lines") -> None:
    run_complete(word_length_counts_stream(stream_table(spark, feed_dir, name, LINES)), out_dir, checkpoint_dir)


def word_length_stream(spark: SparkSession, table_dir: str) -> DataFrame:
    """Running word-length histogram over the text lines, streamed to the end."""
    out, ck = scratch_path(spark, "word-length-stream"), scratch_path(spark, "word-length-stream-ck")
    run_word_length_stream(spark, table_dir, out, ck)
    return read_latest(spark, out)


# ---------------------------------------------------------------- arrival windows


def arrival_partials(batch: DataFrame) -> DataFrame:
    """Per (arrival hour, recipe id) of one batch: lines and bad lines.
    Lines without a good id are kept under a null id."""
    p = parse_recipe_lines(batch)
    good_oid = F.when(F.col("status") == "good", F.col("oid"))
    hour = utc_hour_start(F.col("arrived_at"))
    return p.groupBy(utc_date(hour).alias("day"), hour.alias("window_start"), good_oid.alias("oid")).agg(
        F.count(F.lit(1)).alias("lines"), F.count(F.when(F.col("status") == "bad", 1)).alias("bad")
    )


def combine_arrivals(partials: DataFrame) -> DataFrame:
    per_oid = partials.groupBy("day", "window_start", "oid").agg(F.sum("lines").alias("lines"), F.sum("bad").alias("bad"))
    return per_oid.groupBy("day", "window_start").agg(
        F.sum("lines").cast("long").alias("lines"),
        F.sum("bad").cast("long").alias("bad"),
        F.count("oid").alias("recipes"),
    )


def run_update_arrival_windows(
    spark: SparkSession, feed_dir: str, out_dir: str, state_dir: str, checkpoint_dir: str, name: str = "recipe_updates"
) -> None:
    run_partials(
        stream_table(spark, feed_dir, name, UPDATES), arrival_partials, combine_arrivals, state_dir, out_dir, checkpoint_dir, "day"
    )


def update_arrival_windows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per hour of arrival: update lines, bad lines and distinct recipes."""
    out = scratch_path(spark, "arrival-windows")
    run_update_arrival_windows(spark, table_dir, out, out + "-state", out + "-ck")
    return read_published(spark, out, "day")


# ---------------------------------------------------------------- daily ratings


def daily_partials(batch: DataFrame) -> DataFrame:
    r = ratings_table(parse_ratings(batch))
    return r.groupBy(F.year(utc_date(F.col("ts"))).alias("year"), utc_date(F.col("ts")).alias("day"), "user_id").agg(
        F.count(F.lit(1)).alias("c"), F.sum("rating").alias("s")
    )


def combine_daily(partials: DataFrame) -> DataFrame:
    per_user = partials.groupBy("year", "day", "user_id").agg(F.sum("c").alias("c"), F.sum("s").alias("s"))
    return per_user.groupBy("year", "day").agg(
        F.sum("c").cast("long").alias("ratings"),
        (F.sum("s") / F.sum("c")).alias("mean_rating"),
        F.count(F.lit(1)).alias("users"),
    )


def run_ratings_daily_stream(
    spark: SparkSession, feed_dir: str, out_dir: str, state_dir: str, checkpoint_dir: str, name: str = "ratings_dat"
) -> None:
    run_partials(
        stream_table(spark, feed_dir, name, LINES), daily_partials, combine_daily, state_dir, out_dir, checkpoint_dir, "year"
    )


def ratings_daily_stream(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per UTC day of rating time: ratings, mean rating and distinct users."""
    out = scratch_path(spark, "ratings-daily")
    run_ratings_daily_stream(spark, table_dir, out, out + "-state", out + "-ck")
    return read_published(spark, out, "year")


# ---------------------------------------------------------------- sessions


def session_partials(batch: DataFrame) -> DataFrame:
    """The good rating lines of one batch, as needed to rebuild sessions."""
    good = parse_ratings(batch).where("good")
    return good.select(
        F.pmod(F.col("user_id"), F.lit(USER_BUCKETS)).alias("user_bucket"), "line_id", "value", "user_id", "rating", "ts"
    )


def combine_sessions(partials: DataFrame) -> DataFrame:
    """Sessions of the users in the given state rows (one or more buckets)."""
    sessions = sessions_of(distinct_rating_lines(partials))
    return sessions.withColumn("user_bucket", F.pmod(F.col("user_id"), F.lit(USER_BUCKETS)))


USER_BUCKETS = 64


def run_rating_sessions_stream(
    spark: SparkSession, feed_dir: str, out_dir: str, state_dir: str, checkpoint_dir: str, name: str = "ratings_dat"
) -> None:
    """Rating sessions over a rating feed, republished after every batch.

    A late line can join or split sessions already published, so sessions
    are rebuilt from every good line kept in the state; the result is the
    same as the batch job over the lines seen so far.
    """
    run_partials(
        stream_table(spark, feed_dir, name, LINES), session_partials, combine_sessions, state_dir, out_dir, checkpoint_dir,
        "user_bucket",
    )


def rating_sessions_stream(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rating sessions per user after the rating feed was streamed to its end."""
    out = scratch_path(spark, "rating-sessions")
    run_rating_sessions_stream(spark, table_dir, out, out + "-state", out + "-ck")
    return read_published(spark, out, "user_bucket")


# ---------------------------------------------------------------- loads and upserts


def run_ratings_load_stream(
    spark: SparkSession, feed_dir: str, table_out: str, reject_out: str, checkpoint_dir: str, name: str = "ratings_dat"
) -> None:
    """Load rating lines as they land: good rows to ``table_out``, bad lines
    to ``reject_out``, one folder per micro-batch (replays overwrite it)."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_ratings(batch).persist()
        ratings_table(parsed).write.mode("overwrite").parquet(f"{table_out}/batch={batch_id}")
        bad_lines(parsed).write.mode("overwrite").parquet(f"{reject_out}/batch={batch_id}")
        parsed.unpersist()

    q = (
        stream_table(spark, feed_dir, name, LINES)
        .writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def run_recipe_upsert_stream(
    spark: SparkSession, feed_dir: str, store_dir: str, reject_dir: str, checkpoint_dir: str, name: str = "recipe_updates"
) -> None:
    """Merge update files into the recipe store as they land."""
    q = (
        stream_table(spark, feed_dir, name, UPDATES)
        .writeStream.foreachBatch(lambda lines, _: upsert_batch(spark, store_dir, lines, reject_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def recipe_upsert_stream(spark: SparkSession, table_dir: str) -> DataFrame:
    """The recipe store, seeded from the crawl, after the update feed was
    streamed into it."""
    store, rejects = scratch_path(spark, "recipe-store"), scratch_path(spark, "recipe-store-rejects")
    init_store(spark, table_dir, store)
    run_recipe_upsert_stream(spark, table_dir, store, rejects, scratch_path(spark, "recipe-store-checkpoint"))
    return read_store(spark, store)


# ---------------------------------------------------------------- DuckDB statements of the final results

# Each stream ends equal to the batch computation over the whole feed.
COOK_TIME_STREAM_SQL = COOK_TIME_COUNTS_SQL.replace("recipe_json", "recipe_updates")
WORD_LENGTH_STREAM_SQL = WORD_LENGTH_HISTOGRAM_SQL
RATINGS_DAILY_SQL = (
    RATINGS_CTE
    + "SELECT CAST(ts AS DATE) AS day, count(*) AS ratings, avg(rating) AS mean_rating, "
    "count(DISTINCT user_id) AS users FROM ratings GROUP BY 1"
)
