"""Stored tables: replays, other orders, stopped merges, and folding."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from larder.plans import movie_jobs as M
from larder.plans import recipe_versions as V
from larder.sources import stored_table
from larder.sources.stored_table import add_batch, read_stored
from larder.sources.tables import read_table
from larder.streaming import jobs
from tests.compare import assert_same_bag
from tests.conftest import write_tables


def test_ratings_in_any_order_and_again(spark, odd, tmp_path):
    store, lines = str(tmp_path / "store"), read_table(spark, odd, "ratings_dat").cache()
    part = F.pmod(F.xxhash64("line_id"), F.lit(4))
    for some in (part == 2, part < 2, part == 2, part >= 1, part < 0):
        M.merge_rating_lines(spark, store, lines.where(some))
    assert_same_bag(M.stored_ratings(spark, store).collect(), M.current_ratings(spark, odd).collect())
    bad = M.bad_lines(M.parse_ratings(lines))
    assert_same_bag(read_stored(spark, store, "rejects").collect(), bad.collect())


def test_a_merge_that_stops_leaves_the_table_whole(spark, tmp_tables, monkeypatch):
    """Ratings made up for the test."""
    folder = write_tables(spark, tmp_tables, {"ratings_dat": ["1::1::5::10", "1::1::4::20", "2::1::3::5", "x"]})
    store, lines = f"{folder}/store", read_table(spark, folder, "ratings_dat")
    M.merge_rating_lines(spark, store, lines.where("line_id <> 1"))
    before = M.stored_ratings(spark, store).collect()
    with monkeypatch.context() as stop:
        stop.setattr(stored_table, "_publish", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            M.merge_rating_lines(spark, store, lines)
    assert_same_bag(M.stored_ratings(spark, store).collect(), before)
    M.merge_rating_lines(spark, store, lines)
    got = M.stored_ratings(spark, store).collect()
    assert {(r["user_id"], r["rating"], r["line_id"], r["lines"]) for r in got} == {(1, 4, 1, 2), (2, 3, 2, 1)}


def test_parts_do_not_add_up(spark, tmp_path):
    store = str(tmp_path / "store")
    for i in range(20):
        add_batch(spark, store, {"n": spark.range(i, i + 1).coalesce(1)}, {"n": lambda parts: parts.coalesce(1)})
        assert len(stored_table._parts(spark, store)[1]) <= 5
    assert sorted(r["id"] for r in read_stored(spark, store, "n").collect()) == list(range(20))
    assert read_stored(spark, str(tmp_path / "none"), "n") is None


def test_recipe_stream_file_by_file(spark, odd, tmp_path):
    """The feed arrives in four files, latest first, with a stop and a file that comes twice."""
    feed, store, bad, checkpoint = (str(tmp_path / x) for x in ("feed", "store", "bad", "checkpoint"))
    os.mkdir(feed)
    V.init_store(spark, odd, store)
    updates = read_table(spark, odd, "recipe_updates").withColumn("part", F.ntile(4).over(Window.orderBy("line_id")))
    for n, part in enumerate((4, 3, 4, 1, 2)):
        updates.where(F.col("part") == part).drop("part").coalesce(1).write.parquet(f"{feed}/recipe_updates{n}.parquet")
        jobs.run_recipe_upsert_stream(spark, feed, store, bad, checkpoint)
    assert_same_bag(V.read_store(spark, store).collect(), V.recipe_upsert(spark, odd).collect())
    expected = V.rejected_lines(V.parse_recipe_lines(updates)).select("line_id").collect()
    assert_same_bag(V.read_rejected(spark, bad).select("line_id").collect(), expected)
