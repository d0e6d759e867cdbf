"""The movie, rating and user files: ``::``-separated lines.

* movies:  ``movie_id::title::genre|genre|...`` (exactly three fields)
* ratings: ``user_id::movie_id::rating::timestamp`` (exactly four fields)
* users:   ``user_id::gender::age::occupation::zip`` (exactly five fields)

Each parser returns every input line with its typed fields and a ``good``
flag; ``*_table`` functions keep good lines and, for movies and users, one
row per id (the largest ``line_id`` wins).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.sources.tables import read_table

_DIGITS = r"^[0-9]+$"
# Unix seconds of 2100-01-01T00:00:00Z: later rating times are bad.
_MAX_RATING_SECONDS = 4102444800


def _with_fields(lines: DataFrame) -> DataFrame:
    """Adds ``_p``, the '::'-separated fields. The split sits in a
    one-element explode so that filters on the parsed fields cannot be
    pushed below it and re-split the line once per field they touch."""
    return lines.select("*", F.explode(F.array(F.split(F.col("value"), "::", -1))).alias("_p"))


def _id32(s: Column) -> Column:
    return F.when(s.rlike(_DIGITS), s.try_cast("int"))


def parse_movies(lines: DataFrame) -> DataFrame:
    lines = _with_fields(lines)
    p = F.col("_p")
    movie_id = _id32(F.get(p, 0))
    good = (F.size(p) == 3) & movie_id.isNotNull()
    genres = F.filter(F.split(F.get(p, 2), r"\|", -1), lambda g: g != "")
    return lines.select(
        "line_id",
        "value",
        good.alias("good"),
        F.when(good, movie_id).alias("movie_id"),
        F.when(good, F.get(p, 1)).alias("title"),
        F.when(good, genres).alias("genres"),
    )


def parse_ratings(lines: DataFrame) -> DataFrame:
    lines = _with_fields(lines)
    p = F.col("_p")
    user_id, movie_id = _id32(F.get(p, 0)), _id32(F.get(p, 1))
    rating = F.when(F.get(p, 2).rlike(r"^[0-9]+$"), F.get(p, 2).try_cast("int"))
    seconds = F.when(F.get(p, 3).rlike(r"^[0-9]+$"), F.get(p, 3).try_cast("long"))
    good = (
        (F.size(p) == 4)
        & user_id.isNotNull()
        & movie_id.isNotNull()
        & rating.between(1, 5)
        & (seconds <= _MAX_RATING_SECONDS)
    )
    good = F.coalesce(good, F.lit(False))
    return lines.select(
        "line_id",
        "value",
        good.alias("good"),
        F.when(good, user_id).alias("user_id"),
        F.when(good, movie_id).alias("movie_id"),
        F.when(good, rating).alias("rating"),
        F.when(good, F.timestamp_seconds(seconds)).alias("ts"),
    )


def parse_users(lines: DataFrame) -> DataFrame:
    lines = _with_fields(lines)
    p = F.col("_p")
    user_id = _id32(F.get(p, 0))
    age = F.when(F.get(p, 2).rlike(_DIGITS), F.get(p, 2).try_cast("int"))
    occupation = F.when(F.get(p, 3).rlike(_DIGITS), F.get(p, 3).try_cast("int"))
    good = (F.size(p) == 5) & user_id.isNotNull() & age.isNotNull() & occupation.isNotNull()
    good = F.coalesce(good, F.lit(False))
    zip_code = F.get(p, 4)
    return lines.select(
        "line_id",
        "value",
        good.alias("good"),
        F.when(good, user_id).alias("user_id"),
        F.when(good, F.upper(F.get(p, 1))).alias("gender"),
        F.when(good, age).alias("age"),
        F.when(good, occupation).alias("occupation"),
        F.when(good & (zip_code != ""), zip_code).alias("zip"),
    )


def _latest_per_id(parsed: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """One row per ``key``: the good line with the largest line_id.

    ``max`` over a struct led by line_id is a plain aggregate, so Spark
    pre-aggregates it map-side before the shuffle on ``key``.
    """
    best = F.max(F.struct("line_id", *cols)).alias("_best")
    return (
        parsed.where("good")
        .groupBy(key)
        .agg(best)
        .select(key, *[F.col("_best")[c].alias(c) for c in cols])
    )


def movies_table(parsed: DataFrame) -> DataFrame:
    """``movie_id, title, genres``: one row per movie id."""
    return _latest_per_id(parsed, "movie_id", ["title", "genres"])


def users_table(parsed: DataFrame) -> DataFrame:
    """``user_id, gender, age, occupation, zip``: one row per user id."""
    return _latest_per_id(parsed, "user_id", ["gender", "age", "occupation", "zip"])


def ratings_table(parsed: DataFrame) -> DataFrame:
    """``line_id, user_id, movie_id, rating, ts`` for every good line, repeats included."""
    return parsed.where("good").select("line_id", "user_id", "movie_id", "rating", "ts")


def bad_lines(parsed: DataFrame) -> DataFrame:
    """Lines that fail their parser, blank lines included."""
    return parsed.where(~F.col("good")).select(
        "line_id", "value", F.lit("wrong field count or a field that fails its type").alias("reason")
    )


def read_movies(spark: SparkSession, table_dir: str) -> DataFrame:
    return movies_table(parse_movies(read_table(spark, table_dir, "movies_dat")))


def read_users(spark: SparkSession, table_dir: str) -> DataFrame:
    return users_table(parse_users(read_table(spark, table_dir, "users_dat")))


def read_ratings(spark: SparkSession, table_dir: str) -> DataFrame:
    return ratings_table(parse_ratings(read_table(spark, table_dir, "ratings_dat")))
