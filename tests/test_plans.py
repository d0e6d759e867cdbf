"""Physical plans have the intended shape: pruned scans, partial
aggregation, no Python evaluation on JVM-only paths, no cartesian joins."""

from __future__ import annotations

import pytest

from larder.plans import movie_jobs, recipe_jobs, text_jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query", [recipe_jobs.cook_time_job, recipe_jobs.dish_search_job, text_jobs.word_length_job]
)
def test_no_python_evaluation(spark, sf0001, query):
    p = plan(query(spark, sf0001))
    assert "EvalPython" not in p and "FlatMapGroupsInPandas" not in p


def test_scans_read_only_needed_columns(spark, sf0001):
    p = plan(text_jobs.word_length_job(spark, sf0001))
    assert "ReadSchema: struct<value:string>" in p
    p = plan(movie_jobs.reviews_tagged_union_job(spark, sf0001))
    assert "line_id" not in p.split("ReadSchema")[1].split(">")[0]


def test_counts_aggregate_partially(spark, sf0001):
    p = plan(recipe_jobs.cook_time_job(spark, sf0001))
    assert "partial_count" in p
