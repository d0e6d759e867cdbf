"""Movie, rating and user reports.

Inputs are parsed by :mod:`larder.sources.movielens`. *Current ratings* keep,
per ``(user_id, movie_id)``, the good line with the latest timestamp (ties to
the larger ``line_id``), so exact repeats and re-ratings count once.

Joins against the movie and user tables are many-to-one; the rating side is
pre-aggregated to the join key first wherever the report allows it, so a
movie with a large share of all ratings reaches the join as a few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.operators.counting import rank_top_per_group
from larder.operators.latest import latest_per_key
from larder.operators.partners import best_partners
from larder.operators.running import running_max
from larder.operators.union import tagged_union
from larder.functions.durations import utc_date
from larder.functions.text import blank
from larder.session import stage
from larder.sources.movielens import (
    bad_lines,
    movies_table,
    parse_movies,
    parse_ratings,
    parse_users,
    ratings_table,
    read_movies,
    read_ratings,
    read_users,
    users_table,
)
from larder.sources.sinks import write_rejects, write_text
from larder.sources.stored_table import add_batch, read_stored
from larder.sources.tables import read_table
from larder.plans.oracle_views import RATINGS_CTE

MOVIE_SOURCES = (("1", "movies_dat"), ("2", "ratings_dat"), ("3", "users_dat"))


# ---------------------------------------------------------------- loads


def movies_load(spark: SparkSession, table_dir: str) -> DataFrame:
    """Typed movies: one row per movie id (largest line id wins) with its genre list."""
    return read_movies(spark, table_dir)


def users_load(spark: SparkSession, table_dir: str) -> DataFrame:
    """Typed users: one row per user id (largest line id wins), zip codes kept as text."""
    return read_users(spark, table_dir)


def ratings_load(spark: SparkSession, table_dir: str) -> DataFrame:
    """Typed ratings: every good rating line, repeats included."""
    return read_ratings(spark, table_dir)


def run_load(spark: SparkSession, table_dir: str, which: str, table_out: str, reject_out: str) -> None:
    """Write the typed table (``movies``, ``ratings`` or ``users``) and its
    bad lines."""
    parse, build, src = {
        "movies": (parse_movies, movies_table, "movies_dat"),
        "ratings": (parse_ratings, ratings_table, "ratings_dat"),
        "users": (parse_users, users_table, "users_dat"),
    }[which]
    parsed = parse(read_table(spark, table_dir, src)).checkpoint()
    build(parsed).write.parquet(table_out)
    write_rejects(bad_lines(parsed), reject_out)


# ---------------------------------------------------------------- union and profile


def reviews_tagged_union_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every line of the three files tagged '1', '2' or '3', none dropped."""
    return tagged_union([(tag, read_table(spark, table_dir, name, "value")) for tag, name in MOVIE_SOURCES])


def run_reviews_tagged_union_job(spark: SparkSession, table_dir: str, out_dir: str) -> None:
    """Write ``tag<TAB>line`` lines grouped by tag in order 1, 2, 3.

    A union keeps its inputs' partitions in order and the writer numbers
    part files by partition, so the grouping needs no sort or shuffle.
    """
    parts = [spark.read.parquet(f"{table_dir.rstrip('/')}/{name}.parquet").select("value") for _, name in MOVIE_SOURCES]
    union = tagged_union(list(zip([t for t, _ in MOVIE_SOURCES], parts)))
    write_text(union.select(F.concat_ws("\t", "tag", "line").alias("value")), out_dir)


def join_reviews(ratings: DataFrame, movies: DataFrame, users: DataFrame) -> DataFrame:
    """Each rating with its movie and its user; a side that is unknown is null.

    Both joins find one row at most, so every rating stays exactly once.
    Ratings of a very popular movie are split by Spark's handling of skewed
    joins, which may divide the left side of a left join.
    """
    return ratings.join(movies, "movie_id", "left").join(users, "user_id", "left").select(
        "line_id", "user_id", "movie_id", "rating", "ts", "title", "genres", "gender", "age", "occupation", "zip"
    )


def reviews_join_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """One review table: every good rating line with its movie and its user."""
    return join_reviews(read_ratings(spark, table_dir), read_movies(spark, table_dir), read_users(spark, table_dir))


def run_reviews_join_job(spark: SparkSession, table_dir: str, table_out: str, reject_out: str) -> None:
    """Write the review table, and the bad lines of all three files with their tag."""
    parsers = {"movies_dat": parse_movies, "ratings_dat": parse_ratings, "users_dat": parse_users}
    parsed = {name: parsers[name](read_table(spark, table_dir, name)) for _, name in MOVIE_SOURCES}
    join_reviews(
        ratings_table(parsed["ratings_dat"]), movies_table(parsed["movies_dat"]), users_table(parsed["users_dat"])
    ).write.parquet(table_out)
    bad = [bad_lines(parsed[name]).withColumn("tag", F.lit(tag)) for tag, name in MOVIE_SOURCES]
    write_rejects(bad[0].unionByName(bad[1]).unionByName(bad[2]), reject_out)


def reviews_source_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per source: lines, blank lines, repeated lines and bad lines."""
    parsers = {"movies_dat": parse_movies, "ratings_dat": parse_ratings, "users_dat": parse_users}
    parts = []
    for tag, name in MOVIE_SOURCES:
        parsed = parsers[name](read_table(spark, table_dir, name))
        parts.append(parsed.select(F.lit(tag).alias("tag"), "value", "good"))
    allp = parts[0].unionAll(parts[1]).unionAll(parts[2])
    per_value = allp.groupBy("tag", "value").agg(
        F.count(F.lit(1)).alias("m"), F.first("good").alias("good")
    )
    return per_value.groupBy("tag").agg(
        F.sum("m").cast("long").alias("lines"),
        F.sum(F.when(blank(F.col("value")), F.col("m")).otherwise(0)).cast("long").alias("blank"),
        (F.sum("m") - F.count(F.lit(1))).cast("long").alias("repeated"),
        F.sum(F.when(~blank(F.col("value")) & ~F.col("good"), F.col("m")).otherwise(0)).cast("long").alias("bad"),
    )


# ---------------------------------------------------------------- current ratings


def current_of(ratings: DataFrame) -> DataFrame:
    """Current rating per (user_id, movie_id) with ``lines`` (good lines for
    the pair) and the pair's first and last timestamps."""
    return latest_per_key(
        ratings,
        ["user_id", "movie_id"],
        [F.col("ts"), F.col("line_id")],
        ["rating", "ts", "line_id"],
        [F.count(F.lit(1)).alias("lines"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")],
    )


def _current(spark: SparkSession, table_dir: str) -> DataFrame:
    return current_of(read_ratings(spark, table_dir))


def current_ratings(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current rating per (user, movie) with how many good lines the pair has."""
    return _current(spark, table_dir).select("user_id", "movie_id", "rating", "ts", "line_id", "lines")


RATING_COLUMNS = ["user_id", "movie_id", "rating", "ts", "line_id", "lines"]


def newest_ratings(parts: DataFrame) -> DataFrame:
    """One row per pair from several tables of current ratings: the newest
    line wins and ``lines`` adds up."""
    merged = latest_per_key(
        parts,
        ["user_id", "movie_id"],
        [F.col("ts"), F.col("line_id")],
        ["rating", "ts", "line_id"],
        [F.sum("lines").alias("lines")],
    )
    return merged.withColumn("lines", F.col("lines").cast("long")).select(*RATING_COLUMNS)


def merge_current_ratings(stored: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Merge a batch of good rating lines into a stored current-ratings
    table. The newest line wins per pair and ``lines`` adds up, so merging
    batches in any grouping equals a full recompute (each line merged once)."""
    return newest_ratings(stored.select(*RATING_COLUMNS).unionByName(current_of(new_lines).select(*RATING_COLUMNS)))


def merge_rating_lines(spark: SparkSession, store: str, lines: DataFrame) -> None:
    """Merge a batch of rating lines ``(line_id, value)`` into the table of
    current ratings stored at ``store``, which need not exist yet.

    The store remembers the ids of all lines merged, bad ones included, and
    skips those it has, so a batch that comes again, whole or in part, changes
    nothing. Batches may come in any order. A merge that stops part way leaves
    the table as it was. Bad lines are kept beside it.
    """
    parsed = stage(parse_ratings(lines.dropDuplicates(["line_id"])), "rating-batch")
    low, high = parsed.agg(F.min("line_id"), F.max("line_id")).first()
    merged = read_stored(spark, store, "merged")
    if low is None:
        return
    if merged is not None:
        # The ids are stored in order, so this reads only files that may hold the batch's.
        parsed = parsed.join(merged.where(F.col("line_id").between(low, high)), "line_id", "left_anti")
    parsed = stage(parsed, "new-lines")
    tables = {
        "ratings": current_of(ratings_table(parsed)).select(*RATING_COLUMNS),
        "merged": parsed.select("line_id").orderBy("line_id"),
        "rejects": bad_lines(parsed),
    }
    add_batch(spark, store, tables, {"ratings": newest_ratings, "merged": lambda ids: ids.orderBy("line_id"), "rejects": lambda bad: bad})


def stored_ratings(spark: SparkSession, store: str) -> DataFrame:
    """The stored table of current ratings."""
    return newest_ratings(read_stored(spark, store, "ratings"))


def run_current_ratings(spark: SparkSession, table_dir: str, out: str) -> None:
    """Write current ratings as a table bucketed by user and movie."""
    current_ratings(spark, table_dir).repartition("user_id", "movie_id").write.parquet(out)


def rating_histogram(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current ratings per star value."""
    return _current(spark, table_dir).groupBy("rating").agg(F.count(F.lit(1)).alias("n"))


def _per_movie(current: DataFrame) -> DataFrame:
    return current.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("ratings"), F.sum("rating").alias("_sum")
    )


def movie_rating_stats(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per rated movie: title (null if unknown), ratings, mean and users.
    ``users`` equals ``ratings`` since current ratings are one per user."""
    per = _per_movie(_current(spark, table_dir))
    movies = read_movies(spark, table_dir).select("movie_id", "title")
    return per.join(movies, "movie_id", "left").select(
        "movie_id", "title", "ratings", (F.col("_sum") / F.col("ratings")).alias("mean_rating"), F.col("ratings").alias("users")
    )


def top_movies_by_genre(spark: SparkSession, table_dir: str, min_ratings: int = 20, k: int = 10) -> DataFrame:
    """Per genre, the ten best-rated movies among those with at least ``min_ratings`` current ratings."""
    per = _per_movie(_current(spark, table_dir)).where(F.col("ratings") >= min_ratings)
    movies = read_movies(spark, table_dir).select("movie_id", "title", F.explode(F.array_distinct("genres")).alias("genre"))
    stats = per.join(movies, "movie_id").withColumn("mean_rating", F.col("_sum") / F.col("ratings"))
    top = rank_top_per_group(
        stats, ["genre"], [F.col("mean_rating").desc(), F.col("ratings").desc(), F.col("movie_id")], k
    )
    return top.select("genre", "rank", "movie_id", "title", "ratings", "mean_rating")


def genre_ratings_by_demographics(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mean current rating per genre, gender and age decade.

    Ratings are joined to users, then summed per (movie, gender, age band)
    before the join to movies, so that join sees a handful of rows per
    movie however many ratings it has.
    """
    cur = _current(spark, table_dir)
    users = read_users(spark, table_dir).select(
        "user_id", "gender", (F.floor(F.col("age") / 10) * 10).cast("int").alias("age_band")
    )
    per = (
        cur.join(users, "user_id")
        .groupBy("movie_id", "gender", "age_band")
        .agg(F.count(F.lit(1)).alias("c"), F.sum("rating").alias("s"))
    )
    movies = read_movies(spark, table_dir).select("movie_id", F.explode(F.array_distinct("genres")).alias("genre"))
    return (
        per.join(movies, "movie_id")
        .groupBy("genre", "gender", "age_band")
        .agg(F.sum("c").cast("long").alias("ratings"), (F.sum("s") / F.sum("c")).alias("mean_rating"))
    )


def user_activity(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per user: good lines, distinct movies, first and last rating time, and mean current rating."""
    cur = _current(spark, table_dir)
    return cur.groupBy("user_id").agg(
        F.sum("lines").cast("long").alias("lines"),
        F.count(F.lit(1)).alias("movies"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.avg("rating").alias("mean_rating"),
    )


def orphan_ratings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Good rating lines whose movie or user is in neither good movie nor
    good user lines."""
    ratings = read_ratings(spark, table_dir)
    movies = parse_movies(read_table(spark, table_dir, "movies_dat")).where("good").select("movie_id").distinct()
    users = parse_users(read_table(spark, table_dir, "users_dat")).where("good").select("user_id").distinct()
    flagged = (
        ratings.join(movies.withColumn("_m", F.lit(True)), "movie_id", "left")
        .join(users.withColumn("_u", F.lit(True)), "user_id", "left")
    )
    no_m, no_u = F.col("_m").isNull(), F.col("_u").isNull()
    missing = F.when(no_m & no_u, "both").when(no_m, "movie").otherwise("user")
    return flagged.where(no_m | no_u).select("line_id", "user_id", "movie_id", missing.alias("missing"))


def movies_per_genre(spark: SparkSession, table_dir: str) -> DataFrame:
    """Movies listed under each genre."""
    movies = read_movies(spark, table_dir).select("movie_id", F.explode(F.array_distinct("genres")).alias("genre"))
    return movies.groupBy("genre").agg(F.count(F.lit(1)).alias("movies"))


def ratings_by_release_year(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mean current rating by the '(YYYY)' year ending a movie's title."""
    per = _per_movie(_current(spark, table_dir))
    title = F.regexp_replace(F.col("title"), r"^\s+|\s+$", "")
    movies = read_movies(spark, table_dir).select(
        "movie_id", F.regexp_extract(title, r"\((\d{4})\)$", 1).alias("y")
    ).where(F.col("y") != "")
    joined = per.join(movies, "movie_id")
    return joined.groupBy(F.col("y").cast("int").alias("release_year")).agg(
        F.count(F.lit(1)).alias("movies"),
        F.sum("ratings").cast("long").alias("ratings"),
        (F.sum("_sum") / F.sum("ratings")).alias("mean_rating"),
    )


def genre_monthly_trend(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per genre and UTC month: ratings, mean, and the trailing mean over
    that month and the two before it."""
    cur = _current(spark, table_dir).withColumn("month", F.trunc(utc_date(F.col("ts")), "month"))
    per = cur.groupBy("movie_id", "month").agg(F.count(F.lit(1)).alias("c"), F.sum("rating").alias("s"))
    movies = read_movies(spark, table_dir).select("movie_id", F.explode(F.array_distinct("genres")).alias("genre"))
    g = per.join(movies, "movie_id").groupBy("genre", "month").agg(
        F.sum("c").cast("long").alias("ratings"), F.sum("s").alias("s")
    )
    idx = (F.year("month") * 12 + F.month("month")).cast("long")
    w = Window.partitionBy("genre").orderBy(idx).rangeBetween(-2, 0)
    return g.select(
        "genre",
        "month",
        "ratings",
        (F.col("s") / F.col("ratings")).alias("mean_rating"),
        (F.sum("s").over(w) / F.sum("ratings").over(w)).alias("trailing_mean"),
    )


def user_genre_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per user and genre: current ratings of known movies in the genre, their share of the user's total, and their mean."""
    cur = _current(spark, table_dir).select("user_id", "movie_id", "rating")
    movies = read_movies(spark, table_dir).select("movie_id", F.array_distinct("genres").alias("genres"))
    known = cur.join(movies, "movie_id")
    totals = known.groupBy("user_id").agg(F.count(F.lit(1)).alias("total"))
    per = known.select("user_id", "rating", F.explode("genres").alias("genre")).groupBy("user_id", "genre").agg(
        F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("mean_rating")
    )
    return per.join(totals, "user_id").select(
        "user_id", "genre", "ratings", (F.col("ratings") / F.col("total")).alias("share"), "mean_rating"
    )


def movie_rating_distribution_approx(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rated movies, approximate median and 90th percentile of ratings per movie, and approximate distinct raters."""
    cur = _current(spark, table_dir)
    raters = cur.agg(F.approx_count_distinct("user_id", 0.005)).scalar()
    per = cur.groupBy("movie_id").agg(F.count(F.lit(1)).alias("c"))
    q = per.agg(F.count(F.lit(1)).alias("movies"), F.percentile_approx("c", [0.5, 0.9], 10000).alias("p"))
    return q.select(
        "movies",
        F.col("p")[0].cast("long").alias("median_count"),
        F.col("p")[1].cast("long").alias("p90_count"),
        raters.cast("long").alias("raters"),
    )


# ---------------------------------------------------------------- co-rating


def _entries(spark: SparkSession, table_dir: str) -> DataFrame:
    return _current(spark, table_dir).select(F.col("movie_id").alias("item"), F.col("user_id").alias("user"), F.col("rating").alias("value"))


def movie_cooccurrence_top(spark: SparkSession, table_dir: str, k: int = 10) -> DataFrame:
    """Per movie, the ten movies most often rated by the same users (ties by movie id)."""
    return best_partners(_entries(spark, table_dir), k).select(
        F.col("item").alias("movie_id"), "rank", F.col("other").alias("other_id"), F.col("score").cast("long").alias("together")
    )


def movie_similarity_cosine(spark: SparkSession, table_dir: str, k: int = 10) -> DataFrame:
    """Per movie, the ten most similar movies by cosine similarity of their rating vectors."""
    return best_partners(_entries(spark, table_dir), k, cosine=True).select(
        F.col("item").alias("movie_id"), "rank", F.col("other").alias("other_id"), F.col("score").alias("cosine")
    )


# ---------------------------------------------------------------- time order


def late_rating_lines(spark: SparkSession, table_dir: str, slack_seconds: int = 86400) -> DataFrame:
    """Good lines older than the newest earlier line of the same user by
    more than ``slack_seconds``. The running maximum is cut into blocks of
    line ids, so one very active user is spread over many tasks."""
    r = read_ratings(spark, table_dir)
    secs = F.unix_timestamp("ts")
    with_prev = running_max(
        r, ["user_id"], [F.col("line_id")], F.floor(F.col("line_id") / LINE_BLOCK), secs, "_before"
    )
    lag = F.col("_before") - secs
    return with_prev.where(lag > slack_seconds).select(
        "line_id", "user_id", "ts", F.timestamp_seconds("_before").alias("newest_before"), lag.cast("long").alias("lag_seconds")
    )


LINE_BLOCK = 1 << 16
SESSION_BUCKET_SECONDS = 7 * 86400


def sessions_of(ratings: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Per user, runs of ratings whose gaps stay within ``gap_seconds``.

    A rating opens a session when the newest earlier rating of its user is
    more than ``gap_seconds`` older (or there is none); every rating then
    belongs to the latest session opened at or before it. Both steps are
    running maxima over time, cut into weekly buckets so that a user with a
    very long history is spread over many tasks.
    """
    secs = F.unix_timestamp("ts")
    order = [F.col("ts"), F.col("line_id")]
    bucket = F.floor(secs / SESSION_BUCKET_SECONDS)
    prev = running_max(ratings, ["user_id"], order, bucket, secs, "_prev")
    opens = F.col("_prev").isNull() | ((secs - F.col("_prev")) > gap_seconds)
    flagged = prev.withColumn("_open", F.when(opens, secs))
    owned = running_max(flagged, ["user_id"], order, bucket, F.col("_open"), "_start", inclusive=True)
    return owned.groupBy("user_id", "_start").agg(
        F.min("ts").alias("session_start"),
        F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("ratings"),
        F.avg("rating").alias("mean_rating"),
    ).drop("_start")


def distinct_rating_lines(good_lines: DataFrame) -> DataFrame:
    """Good rating lines with exact repeats removed (the first line kept)."""
    return good_lines.groupBy("value").agg(
        F.min("line_id").alias("line_id"), F.first("user_id").alias("user_id"),
        F.first("rating").alias("rating"), F.first("ts").alias("ts"),
    )


def rating_sessions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rating sessions per user, exact repeated lines counted once."""
    parsed = parse_ratings(read_table(spark, table_dir, "ratings_dat")).where("good")
    return sessions_of(distinct_rating_lines(parsed))


# ---------------------------------------------------------------- DuckDB statements of the reports


RATING_TABLE_SQL = RATINGS_CTE + "SELECT line_id, user_id, movie_id, rating, ts FROM ratings"
MOVIE_TABLE_SQL = RATINGS_CTE + "SELECT movie_id, title, genres FROM movies"
USER_TABLE_SQL = RATINGS_CTE + "SELECT user_id, gender, age, occupation, zip FROM users"
CURRENT_RATINGS_SQL = RATINGS_CTE + "SELECT user_id, movie_id, rating, ts, line_id, lines FROM current"
RATING_HISTOGRAM_SQL = RATINGS_CTE + "SELECT rating, count(*) AS n FROM current GROUP BY rating"
MOVIE_RATING_STATS_SQL = (
    RATINGS_CTE
    + "SELECT c.movie_id, m.title, count(*) AS ratings, avg(c.rating) AS mean_rating, count(DISTINCT c.user_id) AS users "
    "FROM current c LEFT JOIN movies m USING (movie_id) GROUP BY c.movie_id, m.title"
)
USER_ACTIVITY_SQL = (
    RATINGS_CTE
    + ", g AS (SELECT user_id, count(*) AS lines, count(DISTINCT movie_id) AS movies, min(ts) AS first_ts, "
    "max(ts) AS last_ts FROM ratings GROUP BY user_id), "
    "m AS (SELECT user_id, avg(rating) AS mean_rating FROM current GROUP BY user_id) "
    "SELECT user_id, lines, movies, first_ts, last_ts, mean_rating FROM g JOIN m USING (user_id)"
)
ORPHAN_RATINGS_SQL = (
    RATINGS_CTE
    + "SELECT line_id, user_id, movie_id, CASE WHEN mm IS NULL AND uu IS NULL THEN 'both' "
    "WHEN mm IS NULL THEN 'movie' ELSE 'user' END AS missing FROM ("
    "SELECT r.*, (SELECT 1 FROM movie_lines ml WHERE ml.movie_id = r.movie_id LIMIT 1) AS mm, "
    "(SELECT 1 FROM user_lines ul WHERE ul.user_id = r.user_id LIMIT 1) AS uu FROM ratings r) "
    "WHERE mm IS NULL OR uu IS NULL"
)
MOVIES_PER_GENRE_SQL = (
    RATINGS_CTE
    + "SELECT genre, count(DISTINCT movie_id) AS movies FROM (SELECT movie_id, unnest(genres) AS genre FROM movies) "
    "GROUP BY genre"
)
GENRE_RATINGS_BY_DEMOGRAPHICS_SQL = (
    RATINGS_CTE
    + ", mg AS (SELECT DISTINCT movie_id, unnest(genres) AS genre FROM movies) "
    "SELECT genre, gender, CAST(floor(age / 10) * 10 AS INTEGER) AS age_band, count(*) AS ratings, "
    "avg(rating) AS mean_rating FROM current JOIN users USING (user_id) JOIN mg USING (movie_id) GROUP BY 1, 2, 3"
)
RATINGS_BY_RELEASE_YEAR_SQL = (
    RATINGS_CTE
    + ", my AS (SELECT movie_id, regexp_extract(regexp_replace(title, '^\\s+|\\s+$', '', 'g'), '\\((\\d{4})\\)$', 1) AS y "
    "FROM movies) SELECT CAST(y AS INTEGER) AS release_year, count(DISTINCT movie_id) AS movies, count(*) AS ratings, "
    "avg(rating) AS mean_rating FROM current JOIN my USING (movie_id) WHERE y <> '' GROUP BY 1"
)
REVIEWS_TAGGED_UNION_SQL = """
SELECT '1' AS tag, '1::' || value AS line FROM movies_dat
UNION ALL SELECT '2', '2::' || value FROM ratings_dat
UNION ALL SELECT '3', '3::' || value FROM users_dat
"""
USER_GENRE_PROFILE_SQL = (
    RATINGS_CTE
    + ", known AS (SELECT c.user_id, c.rating, list_distinct(m.genres) AS genres FROM current c JOIN movies m USING (movie_id)), "
    "tot AS (SELECT user_id, count(*) AS total FROM known GROUP BY user_id), "
    "g AS (SELECT user_id, unnest(genres) AS genre, rating FROM known) "
    "SELECT user_id, genre, count(*) AS ratings, count(*) / any_value(total) AS share, avg(rating) AS mean_rating "
    "FROM g JOIN tot USING (user_id) GROUP BY user_id, genre"
)
LATE_RATING_LINES_SQL = (
    RATINGS_CTE
    + ", w AS (SELECT line_id, user_id, ts, max(ts) OVER (PARTITION BY user_id ORDER BY line_id "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before FROM ratings) "
    "SELECT line_id, user_id, ts, newest_before, CAST(epoch(newest_before) - epoch(ts) AS BIGINT) AS lag_seconds "
    "FROM w WHERE epoch(newest_before) - epoch(ts) > 86400"
)
TOP_MOVIES_BY_GENRE_SQL = (
    RATINGS_CTE
    + ", s AS (SELECT movie_id, count(*) AS ratings, avg(rating) AS mean_rating FROM current GROUP BY movie_id "
    "HAVING count(*) >= 20), g AS (SELECT DISTINCT movie_id, title, unnest(genres) AS genre FROM movies) "
    "SELECT genre, CAST(rank AS INTEGER) AS rank, movie_id, title, ratings, mean_rating FROM ("
    "SELECT g.genre, s.movie_id, g.title, s.ratings, s.mean_rating, row_number() OVER (PARTITION BY g.genre "
    "ORDER BY s.mean_rating DESC, s.ratings DESC, s.movie_id) AS rank FROM s JOIN g USING (movie_id)) WHERE rank <= 10"
)
GENRE_MONTHLY_TREND_SQL = (
    RATINGS_CTE
    + ", g AS (SELECT DISTINCT movie_id, unnest(genres) AS genre FROM movies), "
    "m AS (SELECT genre, CAST(date_trunc('month', ts) AS DATE) AS month, count(*) AS ratings, sum(rating) AS s "
    "FROM current JOIN g USING (movie_id) GROUP BY 1, 2) "
    "SELECT genre, month, ratings, s / ratings AS mean_rating, "
    "(SELECT sum(x.s) / sum(x.ratings) FROM m x WHERE x.genre = m.genre AND x.month <= m.month "
    "AND x.month >= m.month - INTERVAL 2 MONTH) AS trailing_mean FROM m"
)
RATING_SESSIONS_SQL = (
    RATINGS_CTE
    + ", raw AS (SELECT line_id, value, string_split(value, '::') AS f FROM ratings_dat), "
    "d AS (SELECT r.* FROM ratings r JOIN (SELECT min(line_id) AS line_id FROM raw GROUP BY value) USING (line_id)), "
    "g AS (SELECT *, CASE WHEN epoch(ts) - epoch(lag(ts) OVER (PARTITION BY user_id ORDER BY ts, line_id)) <= 1800 "
    "THEN 0 ELSE 1 END AS new FROM d), "
    "s AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY ts, line_id ROWS UNBOUNDED PRECEDING) AS sid FROM g) "
    "SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS ratings, avg(rating) AS mean_rating "
    "FROM s GROUP BY user_id, sid"
)
SOURCE_PROFILE_SQL = (
    RATINGS_CTE
    + " , src AS (SELECT '1' AS tag, line_id, value FROM movies_dat UNION ALL SELECT '2', line_id, value FROM ratings_dat "
    "UNION ALL SELECT '3', line_id, value FROM users_dat), "
    "good AS (SELECT '1' AS tag, line_id FROM movie_lines UNION ALL SELECT '2', line_id FROM ratings "
    "UNION ALL SELECT '3', line_id FROM user_lines) "
    "SELECT s.tag, count(*) AS lines, count(*) FILTER (WHERE regexp_matches(s.value, '^\\s*$')) AS blank, "
    "count(*) - count(DISTINCT s.value) AS repeated, "
    "count(*) FILTER (WHERE NOT regexp_matches(s.value, '^\\s*$') AND g.line_id IS NULL) AS bad "
    "FROM src s LEFT JOIN good g ON s.tag = g.tag AND s.line_id = g.line_id GROUP BY s.tag"
)
