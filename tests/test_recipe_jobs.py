"""The seven recipe report jobs on small hand-made crawls with odd rows."""

from __future__ import annotations

import os

import pytest

from larder.plans import recipe_jobs as R
from larder.sources.recipes import read_parsed_recipes
from tests.conftest import read_text_parts, write_tables

# Made-up recipe lines for the test: a complete record, missing and null
# fields, trailing and only newlines, wrong-case text, and a repeated name.
RECIPES = [
    '{"_id":{"oid":"r1"},"name":"Salsa","ingredients":"2 tomatoes\\n1 onion\\nsea salt","url":"http://example.com/1",'
    '"image":"1.jpg","ts":{"date":1},"cookTime":"PT10M","source":"s","recipeYield":"4","datePublished":"2013-04-01",'
    '"prepTime":"PT5M","description":"Fresh"}',
    '{"name":"Sauce","ingredients":"tomato\\nonion\\nunsalted butter\\n","cookTime":"","datePublished":"2013"}',
    '{"name":"Caps","ingredients":"Tomato\\nonion\\nsalt","cookTime":"none","datePublished":"99"}',
    '{"name":"Lassi","ingredients":"mango\\nmilk\\nice\\nsugar\\nmint\\n","prepTime":"PT5M","datePublished":""}',
    '{"name":"Lassi","ingredients":"2 mangoes\\n\\ncurd\\nice\\nhoney","cookTime":"PT10M","datePublished":"May 2011"}',
    '{"name":"Empty","ingredients":"","cookTime":null,"extra":1}',
    '{"name":"Newlines","ingredients":"\\n\\n","cookTime":"PT600S","prepTime":"","datePublished":"2011-01-01"}',
]

# Made-up bad lines: truncated, unquoted key, a quoted ts.date, JSON null,
# a top-level array; and two blank lines.
BAD = ['{"name":"x"', '{name:"y"}', '{"ts":{"date":"12"}}', "null", '[{"name":"a"},{"name":"b"}]']
BLANK = ["", "   "]


@pytest.fixture()
def crawl(spark, tmp_tables):
    return write_tables(spark, tmp_tables, {"recipe_json": RECIPES + BAD + BLANK})


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_parser_statuses(spark, crawl):
    p = read_parsed_recipes(spark, crawl)
    got = {r.line_id: (r.status, r.reason is not None) for r in p.collect()}
    assert [got[i][0] for i in range(7)] == ["good"] * 7
    assert [got[i] for i in range(7, 12)] == [("bad", True)] * 5
    assert [got[i][0] for i in range(12, 14)] == ["blank", "blank"]


def test_cook_and_prep_time(spark, crawl):
    assert rows(R.cook_time_job(spark, crawl)) == [("", 1), ("PT10M", 2), ("PT600S", 1), ("none", 3)]
    assert rows(R.prep_time_job(spark, crawl)) == [("", 1), ("PT5M", 2), ("none", 4)]


def test_year_counts(spark, crawl):
    assert rows(R.year_count_job(spark, crawl)) == [("2011", 1), ("2013", 2), ("May ", 1)]


def test_ingredient_count_histogram(spark, crawl):
    assert rows(R.ingredient_count_job(spark, crawl)) == [(0, 1), (1, 1), (3, 3), (5, 2)]


def test_dish_search(spark, crawl):
    assert rows(R.dish_search_job(spark, crawl)) == [("Salsa  Fresh",), ("Sauce  null",)]


def test_ingredient_search(spark, crawl):
    assert rows(R.ingredient_search_job(spark, crawl)) == [
        ("Lassi", "2 mangoes;;curd;ice;honeymango;milk;ice;sugar;mint;")
    ]


def test_long_recipes_boundary(spark, tmp_tables):
    # Made-up recipes at the 100/101 boundary, one without a name.
    lines = [
        '{"name":"Edge","ingredients":"' + "\\n".join(["x"] * 100) + '"}',
        '{"name":"Big","ingredients":"' + "\\n".join(["y"] * 101) + '"}',
        '{"ingredients":"' + "\\n".join(["z"] * 101) + '"}',
        '{"name":"Big","ingredients":"' + "\\n".join(["a"] * 101) + '"}',
    ]
    folder = write_tables(spark, tmp_tables, {"recipe_json": lines})
    got = dict(rows(R.long_recipes_job(spark, folder)))
    assert set(got) == {"Big  101 ", "null  101 "}
    assert got["Big  101 "] == ";".join(["a"] * 101) + ";".join(["y"] * 101)


def test_group_concat_survives_range_split(spark):
    """A single hot key whose values span many tasks still concatenates in
    code-point order, duplicates kept."""
    from larder.operators.concat import group_concat_sorted

    vals = [f"{i % 97:03d}" for i in range(3000)] + ["é", "z", "Z"]
    df = spark.createDataFrame([("hot", v) for v in vals] + [("cold", "b"), ("cold", "a")], "k STRING, v STRING")
    got = dict(rows(group_concat_sorted(df.repartition(16), "k", "v")))
    assert got == {"hot": "".join(sorted(vals)), "cold": "ab"}


def test_reports_write_text_and_rejects(spark, crawl, tmp_path):
    out, rej = str(tmp_path / "out"), str(tmp_path / "rej")
    R.run_report_job(spark, "ingredient_count_job", crawl, out, rej)
    assert read_text_parts(out) == ["0\t1", "1\t1", "3\t3", "5\t2"]
    assert spark.read.parquet(rej).count() == 5
    with pytest.raises(Exception):
        R.run_report_job(spark, "ingredient_count_job", crawl, out, str(tmp_path / "rej2"))


def test_count_sorted_as_text(spark, tmp_tables, tmp_path):
    # Made-up recipes with 1, 2 and 10 ingredient lines.
    lines = ['{"ingredients":"a"}', '{"ingredients":"a\\nb"}', '{"ingredients":"' + "\\n".join("abcdefghij") + '"}']
    folder = write_tables(spark, tmp_tables, {"recipe_json": lines})
    out = str(tmp_path / "out")
    R.run_report_job(spark, "ingredient_count_job", folder, out, str(tmp_path / "rej"))
    assert read_text_parts(out) == ["1\t1", "10\t1", "2\t1"]


def test_dish_lines_have_empty_key(spark, crawl, tmp_path):
    out = str(tmp_path / "out")
    R.run_report_job(spark, "dish_search_job", crawl, out, str(tmp_path / "rej"))
    assert sorted(r.value for r in spark.read.text(out).collect()) == ["\tSalsa  Fresh", "\tSauce  null"]


def test_reports_entry_restarts_cleanly(spark, crawl, tmp_path):
    out = str(tmp_path / "reports")
    first = dict(rows(R.run_recipe_reports(spark, crawl, out)))
    assert first == {
        "dish_search_job": 2, "ingredient_search_job": 1, "long_recipes_job": 0, "cook_time_job": 4,
        "prep_time_job": 3, "year_count_job": 3, "ingredient_count_job": 4,
    }
    # Simulate a stop part way: one report lost its commit marker, another
    # folder is gone. A rerun rebuilds exactly those and keeps the rest.
    os.remove(os.path.join(out, "cook_time_job", "_SUCCESS"))
    kept = os.path.getmtime(os.path.join(out, "prep_time_job", "_SUCCESS"))
    import shutil

    shutil.rmtree(os.path.join(out, "year_count_job"))
    again = dict(rows(R.run_recipe_reports(spark, crawl, out)))
    assert again == first
    assert os.path.getmtime(os.path.join(out, "prep_time_job", "_SUCCESS")) == kept
    cook = sorted(r.value for r in spark.read.text(os.path.join(out, "cook_time_job")).collect())
    assert cook == ["\t1", "PT10M\t2", "PT600S\t1", "none\t3"]
    assert spark.read.parquet(os.path.join(out, "rejects")).count() == 5
