"""Curve shards: the curve itself, equal sizes, and ranges that let files be skipped."""

from __future__ import annotations

import itertools
import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from larder.llm import sharding


@pytest.mark.parametrize("axes, bits", [(2, 4), (3, 3), (4, 2), (1, 4), (3, 1)])
def test_the_curve_visits_every_cell_and_steps_to_a_neighbour(spark, axes, bits):
    names = [f"c{i}" for i in range(axes)]
    cells = list(itertools.product(range(1 << bits), repeat=axes))
    df = spark.createDataFrame(cells, ", ".join(f"{c} int" for c in names))
    got = df.select(*names, sharding.hilbert_index([F.col(c) for c in names], bits).alias("at")).collect()
    path = [r[:axes] for r in sorted(got, key=lambda r: r["at"])]
    assert sorted(r["at"] for r in got) == list(range(len(cells)))
    assert all(sum(abs(a - b) for a, b in zip(x, y)) == 1 for x, y in zip(path, path[1:]))


def rows(n):
    rng = random.Random(3)
    return [
        (i, rng.choice(["en", "en", "de", None]), f"site{min(rng.randrange(60), 20)}", rng.choice([None, "", "x" * rng.randrange(900)]), 7)
        for i in range(n)
    ]


DOCS = "doc_id long, lang string, source string, text string, shard int"


@pytest.mark.parametrize("n", [0, 1, 5, 16, 1003])
def test_counts_and_slots(spark, n):
    df = spark.createDataFrame(rows(n), DOCS)
    got = sharding.curve_shards(df, ["lang", "source"], 16, ["doc_id"]).collect()
    slots = defaultdict(list)
    for r in got:
        slots[r["shard"]].append(r["slot"])
    assert sorted(r["doc_id"] for r in got) == list(range(n))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    counts = [len(slots[s]) for s in range(16)]
    assert max(counts) - min(counts) <= 1 and set(slots) <= set(range(16))


def test_rows_without_ids_and_repeated_rows(spark):
    df = spark.createDataFrame([(None, None, None, None, 0)] * 20 + rows(4) * 2, DOCS)
    got = sharding.curve_shards(df, ["lang", "source", "text"], 4, ["doc_id"]).collect()
    assert Counter(r["shard"] for r in got) == {0: 7, 1: 7, 2: 7, 3: 7}


def test_a_filter_on_any_column_skips_shards(spark, tmp_path):
    rng = random.Random(5)
    data = [(i, rng.randrange(10_000), rng.randrange(10_000)) for i in range(8000)]
    df = spark.createDataFrame(data, "id int, a int, b int")
    path = str(tmp_path / "shards")
    sharding.write_shards(df, ["a", "b"], 64, ["id"], path)
    back = spark.read.parquet(path)
    assert sorted(map(tuple, back.select("id", "a", "b").collect())) == data
    for column in "ab":
        ranges = back.groupBy("shard").agg(F.min(column), F.max(column)).collect()
        assert sum(low <= 5000 <= high for _, low, high in ranges) <= 16


def test_cut_points(spark):
    df = spark.createDataFrame([(v,) for v in [3] * 60 + [1] * 10 + [9] * 30 + [None] * 9], "v int")
    assert sharding.cut_points(df, "v", 10) == [1] + [3] * 6 + [9] * 2


def test_the_query(spark, odd):
    got = sharding.document_shards(spark, odd).collect()
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    assert len(got) == len(texts)
    for r in got:
        assert (r["size"], r["text_crc32"]) == (len(texts[r["doc_id"]]) + 1, zlib.crc32(texts[r["doc_id"]]))
