"""Ratings, co-rating and recipe versions on hand-made rows and brute force."""

from __future__ import annotations

import collections
import itertools
import math

from pyspark.sql import functions as F

from larder.plans import movie_jobs as M
from larder.plans import recipe_versions as V
from larder.sources.movielens import read_ratings
from larder.sources.tables import read_table
from tests.compare import assert_same_bag
from tests.conftest import write_tables

# Made-up rating lines: an exact repeat, a re-rating, a tie on time, bad
# values (rating 6, decimal rating, a word, milliseconds, three fields, a
# space) and a blank line.
RATINGS = [
    "1::10::4::1000000000", "1::10::4::1000000000", "1::10::2::1000000500", "1::11::3::1000000100",
    "2::10::5::1000000000", "2::10::1::1000000000", "2::12::4::1000003000",
    "3::10::6::1000000000", "3::10::4.5::1000000000", "3::10::five::1000000000",
    "3::11::4::1000000000000", "3::11::4", " 3::11::4::1000000000", "",
]
MOVIES = ["10::Alpha (1999)::Drama|Comedy", "11::Beta::", "10::Alpha, The (1999)::Drama", "bad::x::y", "13::Gamma (2001)::Drama"]
USERS = ["1::f::25::4::01234", "2::M::37::1::", "2::M::38::1::98107-1234", "x::M::1::1::1"]


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_reviews_join(spark, tmp_tables):
    folder = write_tables(spark, tmp_tables, {"ratings_dat": RATINGS, "movies_dat": MOVIES, "users_dat": USERS[1:]})
    M.run_reviews_join_job(spark, folder, f"{folder}/reviews", f"{folder}/rejects")
    got = {r.line_id: r for r in spark.read.parquet(f"{folder}/reviews").collect()}
    assert sorted(got) == [0, 1, 2, 3, 4, 5, 6]
    assert (got[0].title, got[0].genres, got[0].gender) == ("Alpha, The (1999)", ["Drama"], None)
    assert (got[3].title, got[3].genres) == ("Beta", [])
    assert (got[6].title, got[6].genres, got[6].gender, got[6].age, got[6].zip) == (None, None, "M", 38, "98107-1234")
    rejects = [(r.tag, r.line_id) for r in spark.read.parquet(f"{folder}/rejects").collect()]
    assert sorted(rejects) == [("1", 3), *[("2", i) for i in range(7, 14)], ("3", 2)]  # a blank line too
    assert rows(M.reviews_join_job(spark, folder)) == rows(spark.read.parquet(f"{folder}/reviews"))


def test_loads_and_current(spark, tmp_tables):
    folder = write_tables(spark, tmp_tables, {"ratings_dat": RATINGS, "movies_dat": MOVIES, "users_dat": USERS})
    assert [r.line_id for r in M.ratings_load(spark, folder).orderBy("line_id").collect()] == [0, 1, 2, 3, 4, 5, 6]
    assert rows(M.movies_load(spark, folder)) == [(10, "Alpha, The (1999)", ["Drama"]), (11, "Beta", []), (13, "Gamma (2001)", ["Drama"])]
    assert rows(M.users_load(spark, folder)) == [(1, "F", 25, 4, "01234"), (2, "M", 38, 1, "98107-1234")]
    cur = {(r.user_id, r.movie_id): (r.rating, r.line_id, r.lines) for r in M.current_ratings(spark, folder).collect()}
    assert cur == {(1, 10): (2, 2, 3), (1, 11): (3, 3, 1), (2, 10): (1, 5, 2), (2, 12): (4, 6, 1)}
    prof = {r.tag: (r.lines, r.blank, r.repeated, r.bad) for r in M.reviews_source_profile(spark, folder).collect()}
    assert prof == {"1": (5, 0, 0, 1), "2": (14, 1, 1, 6), "3": (4, 0, 0, 1)}
    orphans = rows(M.orphan_ratings(spark, folder))
    assert (6, 2, 12, "movie") in orphans and len(orphans) == 1


def test_merge_equals_recompute(spark, sf001):
    ratings = read_ratings(spark, sf001)
    full = M.current_ratings(spark, sf001)
    first = ratings.where(F.col("line_id") % 3 == 0)
    stored = M.current_of(first).select("user_id", "movie_id", "rating", "ts", "line_id", "lines")
    merged = M.merge_current_ratings(stored, ratings.where(F.col("line_id") % 3 != 0))
    assert_same_bag(merged.collect(), full.collect())


def test_co_rating_against_brute_force(spark, sf0001):
    cur = M._current(spark, sf0001).select("user_id", "movie_id", "rating").collect()
    by_user = collections.defaultdict(dict)
    for r in cur:
        by_user[r.user_id][r.movie_id] = r.rating
    together, dot = collections.Counter(), collections.Counter()
    for movies in by_user.values():
        for a, b in itertools.permutations(movies, 2):
            together[(a, b)] += 1
            dot[(a, b)] += movies[a] * movies[b]
    norm = collections.Counter()
    for movies in by_user.values():
        for m, r in movies.items():
            norm[m] += r * r
    per = collections.defaultdict(list)
    for (a, b), n in together.items():
        per[a].append((-n, b))
    want = sorted((a, i + 1, b, -n) for a, l in per.items() for i, (n, b) in enumerate(sorted(l)[:10]))
    assert rows(M.movie_cooccurrence_top(spark, sf0001)) == want
    got = {(r.movie_id, r.other_id): r.cosine for r in M.movie_similarity_cosine(spark, sf0001).collect()}
    for (a, b), c in got.items():
        assert math.isclose(c, dot[(a, b)] / math.sqrt(norm[a] * norm[b]), rel_tol=1e-9)


def test_upsert_in_batches_equals_full_merge(spark, sf001, tmp_path):
    store, rej = str(tmp_path / "store"), str(tmp_path / "rej")
    V.init_store(spark, sf001, store)
    updates = read_table(spark, sf001, "recipe_updates")
    for b in range(3):
        V.upsert_batch(spark, store, updates.where(F.col("line_id") % 3 == b), rej)
    V.upsert_batch(spark, store, updates.where(F.col("line_id") % 3 == 1), rej)  # a replayed batch
    assert_same_bag(V.read_store(spark, store).collect(), V.recipe_upsert(spark, sf001).collect())


def test_history_intervals_chain(spark, sf001):
    h = V.recipe_version_history(spark, sf001).collect()
    by_oid = collections.defaultdict(list)
    for r in h:
        by_oid[r.oid].append(r)
    for versions in by_oid.values():
        assert sum(1 for v in versions if v.is_current) == 1
        cur = [v for v in versions if v.is_current][0]
        assert cur.valid_to is None
        assert all(v.valid_to is not None and v.valid_to >= v.valid_from for v in versions if not v.is_current)


def test_calendar_units_ignore_session_time_zone(spark, sf001):
    from larder.sources.tables import read_table
    from larder.streaming import jobs as S

    def run():
        trend = sorted(tuple(r) for r in M.genre_monthly_trend(spark, sf001).select("genre", "month", "ratings").collect())
        daily = sorted(
            tuple(r)
            for r in S.combine_daily(S.daily_partials(read_table(spark, sf001, "ratings_dat"))).select("day", "ratings").collect()
        )
        hours = S.combine_arrivals(S.arrival_partials(read_table(spark, sf001, "recipe_updates")))
        hours = sorted(
            (r[0], r[1]) for r in hours.select(F.unix_seconds("window_start") % 3600, "lines").collect()
        )
        return trend, daily, hours

    base = run()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        shifted = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert shifted == base
    assert all(offset == 0 for offset, _ in base[2])
