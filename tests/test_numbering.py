"""Row numbers and running totals against plain Python."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from larder.operators.numbering import number_rows, running_totals


def test_numbers_follow_the_order(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice(["same"] * 4 + ["a", "", None, "z"])) for i in range(3000)]
    df = spark.createDataFrame(rows, "id int, word string").repartition(7)
    got = number_rows(df, [F.col("word").desc_nulls_last(), F.col("id").asc()], "at").collect()
    expected = sorted((r for r in rows if r[1] is not None), key=lambda r: r[0])
    expected.sort(key=lambda r: r[1], reverse=True)
    expected += [r for r in rows if r[1] is None]
    assert [(r["id"], r["word"]) for r in sorted(got, key=lambda r: r["at"])] == expected
    assert sorted(r["at"] for r in got) == list(range(3000))


def test_an_own_column_of_that_name_is_replaced(spark):
    df = spark.createDataFrame([(5, 9, 1), (4, 9, 1)], "at int, run int, row int")
    assert sorted(map(tuple, number_rows(df, [F.col("at")], "at").select("run", "row", "at").collect())) == [(9, 1, 0), (9, 1, 1)]


def test_running_totals(spark):
    df = spark.createDataFrame([(i, i % 5) for i in range(500)], "id int, n int").repartition(5)
    got = {r["id"]: r["ahead"] for r in running_totals(df, [F.col("id")], "n", "ahead").collect()}
    assert got == {i: sum(j % 5 for j in range(i)) for i in range(500)}


def test_empty(spark):
    df = spark.createDataFrame([], "id int, n int")
    assert number_rows(df, [F.col("id")], "at").count() == running_totals(df, [F.col("id")], "n", "t").count() == 0
