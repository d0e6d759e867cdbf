"""Lines that JSON readers differ on, loosely written amounts and long lines.
All inputs are made up for these tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from larder.functions.text import item_counts
from larder.plans.recipe_analytics import ingredient_quantities, publication_month_counts, recipe_unknown_keys
from larder.sources.recipes import parse_recipe_lines
from tests.conftest import write_tables

GOOD = {
    '{"name":"a"}': ("a", None, None),
    ' {"name":"a"}  ': ("a", None, None),
    '{"_id":"abc","name":"a"}': ("a", None, None),
    '{"_id":{"oid":"f0"},"name":"a"}': ("a", "f0", None),
    '{"_id":{"$oid":"f0"},"name":"a"}': ("a", None, None),
    '{"ts":5,"name":"a"}': ("a", None, None),
    '{"ts":{"date":7},"name":4}': ("4", None, 7),
    '{"ts":{"date":null}}': (None, None, None),
    '{"name":"a","name":"b"}': ("b", None, None),
    '{"ts":{"date":1,"date":2}}': (None, None, 2),
    '{"ts":{"a":1,"a":1,"date":3}}': (None, None, 3),
    '{"name":1.50,"url":"say \\"1.70\\", 2.00"}': ("1.50", None, None),
    '{"url":[2.50, "3.10"],"name":1e400}': ("1e400", None, None),
    '{"name":-0}': ("-0", None, None),
    '{"name":"1.50"}': ("1.50", None, None),
}
BAD = [
    '{"name":"a"} {"name":"b"}', '{"name":"a"}, {"name":"b"}', '{"name":"a"} more', "{'name':'a'}", '{"name":NaN}',
    '{"name":"a"', '[{"name":"a"}]', "null", "5", '{"ts":{"date":"7"}}', '{"ts":{"date":1.5}}',
    '{"name":"x"}] junk', '{"name":"x"}],[{"name":"y"}', '{"ts":{"a":1,"a":1,"date":"x"}}', '{"name":01}',
]


def test_a_good_line_is_exactly_one_json_object(spark):
    lines = spark.createDataFrame([(x,) for x in [*GOOD, *BAD, "", "  "]], "value string")
    got = {r.value: r for r in parse_recipe_lines(lines).collect()}
    assert {v for v, r in got.items() if r.status == "blank"} == {"", "  "}
    assert {v for v, r in got.items() if r.status == "bad"} == set(BAD)
    assert all(got[v].reason for v in BAD)
    assert {v: (got[v].name, got[v].oid, got[v].ts_date) for v in GOOD} == GOOD


def test_unknown_keys_come_from_single_objects(spark, tmp_tables):
    lines = ['{"a":1}', '{"a":1,"name":2,"A":3}', '{"b":1} junk', '{"b":1},{"c":1}', '{"b":1}] x', '[{"b":1}]', '{"d":1,"ts":{"date":"x"}}', ""]
    feed = [(i, None, x) for i, x in enumerate(lines[:1])]
    folder = write_tables(spark, tmp_tables, {"recipe_json": lines, "recipe_updates": feed})
    got = {tuple(r) for r in recipe_unknown_keys(spark, folder).collect()}
    assert got == {("recipe_json", "a", 2), ("recipe_json", "A", 1), ("recipe_json", "d", 1), ("recipe_updates", "a", 1)}


@pytest.mark.parametrize(
    ("line", "expected"),
    [
        ("½ cup milk", ("½", 0.5, None, None, "cup", "milk")),
        ("1½ cups sugar", ("1½", 1.5, None, None, "cups", "sugar")),
        ("2-3 cups flour", ("2-3", 2.0, 3.0, None, "cups", "flour")),
        ("2 to 3 eggs", ("2 to 3", 2.0, 3.0, None, None, "eggs")),
        ("2 tomatoes", ("2", 2.0, None, None, None, "tomatoes")),
        ("1 (14 ounce) can tomatoes", ("1", 1.0, None, "14 ounce", "can", "tomatoes")),
        ("1/0 cup water", ("1/0", None, None, None, "cup", "water")),
        ("100g butter", ("100", 100.0, None, None, "g", "butter")),
        ("a pinch of saffron", (None, None, None, None, None, "a pinch of saffron")),
    ],
)
def test_loose_amounts(spark, line, expected):
    row = ingredient_quantities(spark.createDataFrame([(1, line)], "line_id long, ingredients string")).first()
    assert (row.quantity, row.amount, row.amount_to, row.size, row.unit, row.food) == expected


def test_item_counts(spark):
    rows = [(["b", "a", "b", "", "b"],), ([],), (None,), (["x"] * 20_000 + [str(i) for i in range(20_000)],)]
    got = [r.c for r in spark.createDataFrame(rows, "w array<string>").select(item_counts(F.col("w")).alias("c")).collect()]
    assert [tuple(x) for x in got[0]] == [("", 1), ("a", 1), ("b", 3)]
    assert got[1] == [] and got[2] is None
    assert len(got[3]) == 20_001 and {x.item: x.n for x in got[3]}["x"] == 20_000


def test_publication_months_take_a_time_after_t(spark, tmp_tables):
    dates = ["2012-05-03", "2012-05-03T10:00:00Z", "2012-05-03Tea", "2012-13-01", "2012"]
    folder = write_tables(spark, tmp_tables, {"recipe_json": ['{"datePublished":"%s"}' % d for d in dates]})
    assert {str(r.month): r.n for r in publication_month_counts(spark, folder).collect()} == {"2012-05-01": 2, "None": 3}
