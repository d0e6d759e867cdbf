"""Word lengths, sparse products and the tagged union on hand-made rows,
with brute-force checks for the skew-aware join and the power iteration."""

from __future__ import annotations

import itertools
import random

import numpy as np
from pyspark.sql import functions as F
import pytest

from larder.operators.sparse import sparse_multiply, sparse_partial_products
from larder.plans import movie_jobs, text_jobs
from tests.compare import assert_same_bag
from tests.conftest import read_text_parts, write_tables


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_word_lengths_count_utf16_units(spark, tmp_tables):
    # Made-up lines: double spaces, a tab inside a word, a blank line, an emoji.
    folder = write_tables(spark, tmp_tables, {"text_lines": ["a bb  ccc", " a\tb end.", "", "😀 é"]})
    assert rows(text_jobs.word_length_job(spark, folder)) == [(1, 2), (2, 2), (3, 2), (4, 1)]
    toks = rows(text_jobs.text_tokens(spark, folder).select("line_id", "pos", "token", "len16"))
    assert toks[:3] == [(0, 1, "a", 1), (0, 2, "bb", 2), (0, 3, "ccc", 3)]
    assert (3, 1, "😀", 2) in toks
    bigrams = dict(((a, b), n) for a, b, n in rows(text_jobs.word_bigram_counts(spark, folder)))
    assert bigrams == {("a", "bb"): 1, ("bb", "ccc"): 1, ("a\tb", "end."): 1, ("😀", "é"): 1}


def test_word_length_job_writes_sorted_lines(spark, tmp_tables, tmp_path):
    words = ["x" * n for n in (1, 10, 2, 2)]
    folder = write_tables(spark, tmp_tables, {"text_lines": [" ".join(words)]})
    out = str(tmp_path / "out")
    text_jobs.run_word_length_job(spark, folder, out)
    assert read_text_parts(out) == ["1\t1", "2\t2", "10\t1"]


def test_script_of_first_letter(spark, tmp_tables):
    folder = write_tables(spark, tmp_tables, {"text_lines": ["word слово λόγος 漢字 ひら 123 😀x"]})
    got = rows(text_jobs.word_length_by_script(spark, folder))
    assert got == [
        ("Cyrillic", 5, 1), ("Greek", 5, 1), ("Han", 2, 1), ("Hiragana", 2, 1),
        ("Latin", 3, 1), ("Latin", 4, 1), ("None", 3, 1),
    ]


MATRIX = ["A,0,0,1", "A,0,1,2", "A,1,1,0.5", "A,1,7,9", "B,0,0,3,extra", "B,1,0,4", "a,1,1,-2", "B,01,0,100", "A,1,2"]


def _random_sparse(seed: int, hot: int):
    rnd = random.Random(seed)
    a = [(rnd.randrange(30), str(rnd.randrange(12)), float(rnd.randint(-16, 16)) / 8) for _ in range(400)]
    a += [(rnd.randrange(30), "hot", float(rnd.randint(-16, 16)) / 8) for _ in range(hot)]
    b = [(str(rnd.randrange(12)), rnd.randrange(25), float(rnd.randint(-16, 16)) / 8) for _ in range(300)]
    b += [("hot", rnd.randrange(25), float(rnd.randint(-16, 16)) / 8) for _ in range(hot // 2)]
    return a, b


@pytest.mark.parametrize("pairs_per_task", [10**9, 50])
def test_sparse_product_matches_brute_force(spark, pairs_per_task):
    """With a tiny threshold every key is spread over a grid of tasks; the
    products must be the same as with no spreading and as a nested loop."""
    a, b = _random_sparse(3, 200)
    adf = spark.createDataFrame(a, "i INT, j STRING, v FLOAT")
    bdf = spark.createDataFrame(b, "j STRING, k INT, v FLOAT")
    want = [(i, k, np.float32(x) * np.float32(y)) for (i, j, x), (j2, k, y) in itertools.product(a, b) if j == j2]
    got = sparse_partial_products(adf, bdf, pairs_per_task).collect()
    assert_same_bag(got, [(i, k, float(v)) for i, k, v in want])
    sums = {}
    for i, k, v in want:
        sums[(i, k)] = sums.get((i, k), 0.0) + float(v)
    prod = sparse_multiply(adf, bdf, pairs_per_task).select("i", "k", "v").collect()
    assert_same_bag(prod, [(i, k, v) for (i, k), v in sums.items()])


def test_repeated_entries_of_a_hot_key_are_spread(spark):
    """400 equal entries on each side, 1,000 pairs a task at most."""
    left = spark.range(400).selectExpr("1 AS i", "'x' AS j", "2F AS v", "id AS entry")
    right = spark.range(400).selectExpr("'x' AS j", "5 AS k", "3F AS v", "id AS entry")
    products = sparse_partial_products(left, right, pairs_per_task=1000)
    assert products.groupBy("i", "k", "v").count().collect() == [(1, 5, 6.0, 160_000)]
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    tasks = sparse_partial_products(left, right, pairs_per_task=1000).groupBy(F.spark_partition_id()).count().collect()
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(tasks) == 8 and max(r[1] for r in tasks) < 80_000


def test_tagged_union_keeps_every_line(spark, tmp_tables, tmp_path):
    # Made-up movie, rating and user lines, with a repeat and a blank line.
    folder = write_tables(
        spark,
        tmp_tables,
        {
            "movies_dat": ["1::Alpha: Part 2 (1999)::Drama|Comedy"],
            "ratings_dat": ["7::1::5::946684800", "7::1::5::946684800"],
            "users_dat": ["7::F::25::4::01234", ""],
        },
    )
    assert rows(movie_jobs.reviews_tagged_union_job(spark, folder)) == [
        ("1", "1::1::Alpha: Part 2 (1999)::Drama|Comedy"),
        ("2", "2::7::1::5::946684800"),
        ("2", "2::7::1::5::946684800"),
        ("3", "3::"),
        ("3", "3::7::F::25::4::01234"),
    ]
    out = str(tmp_path / "out")
    movie_jobs.run_reviews_tagged_union_job(spark, folder, out)
    import glob

    lines = [ln for f in sorted(glob.glob(f"{out}/part-*")) for ln in open(f, encoding="utf-8").read().splitlines()]
    tags = [ln.split("\t")[0] for ln in lines]
    assert tags == ["1", "2", "2", "3", "3"]


def test_very_long_duration_parses(spark):
    from larder.functions import duration_minutes

    df = spark.createDataFrame([("PT9000000000000000000H",), ("PT90M",)], "d STRING")
    assert [r[0] for r in df.select(duration_minutes(F.col("d"))).collect()] == [5.4e20, 90.0]
