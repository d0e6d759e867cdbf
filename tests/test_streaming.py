"""Streams stop and resume from their checkpoints without losing or
double-counting a line, and end equal to the batch computation."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from larder.plans import recipe_jobs, text_jobs
from larder.sources.recipes import read_recipes
from larder.sources.tables import read_table
from larder.streaming import jobs as S
from larder.streaming.runner import read_latest
from tests.compare import assert_same_bag


def land(source: str, feed: str, name: str, parts: range, n_parts: int = 4) -> None:
    """Copy slices ``parts`` of a table into the feed folder as new files."""
    table = pq.read_table(source).sort_by("line_id")
    size = -(-table.num_rows // n_parts)
    for i in parts:
        pq.write_table(table.slice(i * size, size), f"{feed}/{name}-{i:03d}.parquet")


@pytest.fixture()
def feed(tmp_path):
    d = tmp_path / "feed"
    d.mkdir()
    return str(d)


def test_cook_time_stream_resumes(spark, sf001, feed, tmp_path):
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    src = f"{sf001}/recipe_updates.parquet"
    land(src, feed, "recipe_updates", range(0, 2))
    S.run_cook_time_stream(spark, feed, out, ck)
    partial = read_latest(spark, out).collect()
    land(src, feed, "recipe_updates", range(2, 4))
    S.run_cook_time_stream(spark, feed, out, ck)
    S.run_cook_time_stream(spark, feed, out, ck)  # nothing new: nothing counted twice
    expected = recipe_jobs.cook_time_counts(read_recipes(spark, sf001, "recipe_updates")).collect()
    assert_same_bag(read_latest(spark, out).collect(), expected)
    assert sum(r.n for r in partial) < sum(r.n for r in expected)
    # Earlier snapshots are kept alongside the newest.
    assert spark.read.parquet(out).select("batch").distinct().count() >= 2


def test_word_length_stream_equals_batch(spark, sf001, feed, tmp_path):
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    src = f"{sf001}/text_lines.parquet"
    land(src, feed, "text_lines", range(0, 3))
    S.run_word_length_stream(spark, feed, out, ck)
    land(src, feed, "text_lines", range(3, 4))
    S.run_word_length_stream(spark, feed, out, ck)
    assert_same_bag(read_latest(spark, out).collect(), text_jobs.word_length_job(spark, sf001).collect())


def test_arrival_windows_resume(spark, sf001, feed, tmp_path):
    out, state, ck = str(tmp_path / "out"), str(tmp_path / "state"), str(tmp_path / "ck")
    src = f"{sf001}/recipe_updates.parquet"
    land(src, feed, "recipe_updates", range(0, 1))
    S.run_update_arrival_windows(spark, feed, out, state, ck)
    land(src, feed, "recipe_updates", range(1, 4))
    S.run_update_arrival_windows(spark, feed, out, state, ck)
    expected = S.combine_arrivals(S.arrival_partials(read_table(spark, sf001, "recipe_updates")))
    got = spark.read.parquet(out)
    assert_same_bag(got.select(*expected.columns).collect(), expected.collect())
    assert got.agg({"lines": "sum"}).first()[0] == 400


def test_ratings_daily_stream_resume(spark, sf001, feed, tmp_path):
    out, state, ck = str(tmp_path / "out"), str(tmp_path / "state"), str(tmp_path / "ck")
    src = f"{sf001}/ratings_dat.parquet"
    land(src, feed, "ratings_dat", range(0, 2))
    S.run_ratings_daily_stream(spark, feed, out, state, ck)
    land(src, feed, "ratings_dat", range(2, 4))
    S.run_ratings_daily_stream(spark, feed, out, state, ck)
    expected = S.combine_daily(S.daily_partials(read_table(spark, sf001, "ratings_dat")))
    got = spark.read.parquet(out)
    assert_same_bag(got.select(*expected.columns).collect(), expected.collect())


def test_ratings_load_stream_loads_each_line_once(spark, sf001, feed, tmp_path):
    table, rej, ck = str(tmp_path / "t"), str(tmp_path / "r"), str(tmp_path / "ck")
    src = f"{sf001}/ratings_dat.parquet"
    land(src, feed, "ratings_dat", range(0, 2))
    S.run_ratings_load_stream(spark, feed, table, rej, ck)
    land(src, feed, "ratings_dat", range(2, 4))
    S.run_ratings_load_stream(spark, feed, table, rej, ck)
    loaded = spark.read.parquet(table)
    total = spark.read.parquet(src).count()
    assert loaded.count() + spark.read.parquet(rej).count() == total
    assert loaded.select("line_id").distinct().count() == loaded.count()


def test_rating_sessions_stream_equals_batch(spark, sf001, feed, tmp_path):
    from larder.plans.movie_jobs import rating_sessions

    out, state, ck = str(tmp_path / "out"), str(tmp_path / "state"), str(tmp_path / "ck")
    src = f"{sf001}/ratings_dat.parquet"
    land(src, feed, "ratings_dat", range(0, 3))
    S.run_rating_sessions_stream(spark, feed, out, state, ck)
    land(src, feed, "ratings_dat", range(3, 4))
    S.run_rating_sessions_stream(spark, feed, out, state, ck)
    expected = rating_sessions(spark, sf001)
    got = spark.read.parquet(out)
    assert_same_bag(got.select(*expected.columns).collect(), expected.collect())


def test_stream_reads_a_folder_of_part_files(spark, sf0001, tmp_path):
    """A table stored as part files gives the same result as one file."""
    from larder.streaming.jobs import word_length_stream

    spark.read.parquet(f"{sf0001}/text_lines.parquet").repartition(3).write.parquet(f"{tmp_path}/text_lines.parquet")
    assert sorted(word_length_stream(spark, str(tmp_path)).collect()) == sorted(word_length_stream(spark, sf0001).collect())
