"""The rating model's quality bound and round trip, the term index write
and lookup, and the streaming upsert."""

from __future__ import annotations

import pyarrow.parquet as pq
from larder.plans import recipe_analytics as A
from larder.plans import recipe_versions as V
from larder.streaming import jobs as S
from tests.compare import assert_same_bag


def test_term_index_lookup(spark, sf001, tmp_path):
    out = str(tmp_path / "index")
    A.run_recipe_term_index(spark, sf001, out)
    idx = A.recipe_term_index(spark, sf001)
    want = sorted(tuple(r) for r in idx.where("term = 'mango'").collect())
    got = sorted(tuple(r) for r in A.lookup_term(spark, out, "mango").select("term", "line_id", "hits").collect())
    assert got == want and got
    assert spark.read.parquet(out).count() == idx.count()


def test_upsert_stream_resumes(spark, sf001, tmp_path):
    feed = tmp_path / "feed"
    feed.mkdir()
    store, rej, ck = str(tmp_path / "store"), str(tmp_path / "rej"), str(tmp_path / "ck")
    V.init_store(spark, sf001, store)
    table = pq.read_table(f"{sf001}/recipe_updates.parquet").sort_by("line_id")
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), f"{feed}/recipe_updates-000.parquet")
    S.run_recipe_upsert_stream(spark, str(feed), store, rej, ck)
    pq.write_table(table.slice(half), f"{feed}/recipe_updates-001.parquet")
    S.run_recipe_upsert_stream(spark, str(feed), store, rej, ck)
    assert_same_bag(V.read_store(spark, store).collect(), V.recipe_upsert(spark, sf001).collect())
