"""Operators against brute force on small built inputs with a hot group."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from larder.operators.counting import rank_top, rank_top_per_group
from larder.operators.latest import latest_per_key
from larder.operators.running import running_max


def test_running_max_across_chunks(spark):
    rnd = random.Random(1)
    rows = [(("hot" if rnd.random() < 0.6 else f"g{rnd.randrange(5)}"), i, rnd.choice([None, rnd.randrange(100)])) for i in range(2000)]
    df = spark.createDataFrame(rows, "g STRING, pos LONG, x LONG").repartition(7)
    for inclusive in (False, True):
        got = {
            r.pos: r.m
            for r in running_max(df, ["g"], [F.col("pos")], F.floor(F.col("pos") / 37), F.col("x"), "m", inclusive).collect()
        }
        best = {}
        for g, pos, x in rows:
            before = best.get(g)
            now = before if x is None else (x if before is None else max(before, x))
            assert got[pos] == (now if inclusive else before)
            best[g] = now


def test_latest_and_top_k(spark):
    rows = [("a", 1, 5, "x"), ("a", 2, 5, "y"), ("a", 3, 1, "z"), ("b", 1, 2, "w")]
    df = spark.createDataFrame(rows, "k STRING, line LONG, ts LONG, p STRING")
    got = {r.k: r.p for r in latest_per_key(df, ["k"], [F.col("ts"), F.col("line")], ["p"]).collect()}
    assert got == {"a": "y", "b": "w"}
    nums = spark.createDataFrame([(i % 3, i) for i in range(30)], "g INT, v INT")
    top = rank_top(nums, [F.col("v").desc()], 4).orderBy("rank").collect()
    assert [(r.rank, r.v) for r in top] == [(1, 29), (2, 28), (3, 27), (4, 26)]
    per = rank_top_per_group(nums, ["g"], [F.col("v").desc()], 2).collect()
    assert sorted((r.g, r.rank, r.v) for r in per) == [(0, 1, 27), (0, 2, 24), (1, 1, 28), (1, 2, 25), (2, 1, 29), (2, 2, 26)]
