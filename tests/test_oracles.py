"""Every query with a DuckDB statement returns the same rows as that
statement, over the sf0.01 tables and over the deliberately dirty copy."""

from __future__ import annotations

import pytest

from larder.plans import (
    movie_jobs,
    recipe_analytics,
    recipe_jobs,
    recipe_versions,
    text_jobs,
)
from larder.plans.oracles import oracle_queries
from larder.streaming import jobs as streaming_jobs
from tests.compare import assert_same_bag, duck

SPARK_QUERIES = {
    name: getattr(mod, name)
    for mod in (recipe_jobs, recipe_analytics, text_jobs, movie_jobs, recipe_versions, streaming_jobs)
    for name in dir(mod)
    if name in oracle_queries()
}


@pytest.mark.parametrize("name", sorted(oracle_queries()))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, name, folder):
    table_dir = f"{data_root}/{folder}"
    got = SPARK_QUERIES[name](spark, table_dir)
    con = duck(table_dir)
    rel = con.sql(oracle_queries()[name])
    assert sorted(got.columns) == sorted(rel.columns)
    expected = rel.fetchall()
    actual = got.select(*rel.columns).collect()
    assert_same_bag(actual, expected)
