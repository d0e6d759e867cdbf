"""The target-like draw against a plain version with real strings and a full sort."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from larder.llm import resampling

WORDS = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
ASCII_LOWER = {c: c + 32 for c in range(65, 91)}


def features(text):
    words = WORDS.findall((text or "").translate(ASCII_LOWER))
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]


def plain_draw(docs, target):
    s, t = (Counter(b for text in texts for b in features(text)[1]) for texts in ([d[1] for d in docs], target))
    total_s, total_t = sum(s.values()), sum(t.values())
    out, enough = {}, []
    for i, text in docs:
        n, found = features(text)
        weight = sum(
            math.floor(1000 * math.log((t[b] + 1) * (total_s + 10000) / ((s[b] + 1) * (total_t + 10000)))) for b in found
        )
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[i] = [len(found), weight, score, None]
        if n >= 20:
            enough.append(i)
    order = sorted(enough, key=lambda i: (-out[i][2], i))
    for rank, i in enumerate(order[: 5 * len(enough) // 100], 1):
        out[i][3] = rank
    return out


def test_equals_the_plain_version(spark, odd):
    docs = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{odd}/documents.parquet").collect()]
    target = [r["text"] for r in spark.read.parquet(f"{odd}/benchmark.parquet").collect()]
    got = resampling.benchmark_like_documents(spark, odd).collect()
    assert {r["doc_id"]: [r["n_features"], r["weight"], r["score"], r["rank"]] for r in got} == plain_draw(docs, target)


def test_odd_words():
    text = "Ärger, ÄRGER x1 A-B\x7fc\x00d {e} 東京  nbsp word"
    n, found = resampling.feature_buckets(text.encode())
    assert (n, sorted(found.tolist())) == (features(text)[0], sorted(features(text)[1]))
    assert resampling.feature_buckets(None)[0] == resampling.feature_buckets(b"")[0] == 0


@pytest.mark.parametrize("values", [[5] * 40, list(range(40)), [1, 1, 2, 2, 2, 9] * 8, [-(2**40), 0, 2**40]])
def test_the_cutoff_is_exact(spark, values):
    keys = [(v, i % 7) for i, v in enumerate(values)]
    random.Random(1).shuffle(keys)
    df = spark.createDataFrame(keys, "a long, b long").repartition(5).checkpoint()
    for k in {1, len(keys) // 3 + 1, len(keys)}:
        assert resampling.cutoff_key(df, k) == sorted(keys)[k - 1]


def test_null_and_repeated_ids_and_empty_tables(spark):
    text = "word " * 25
    rows = [(None, text)] * 30 + [(1, text)] * 30 + [(2, None), (3, ""), (4, "too few")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    target = df.select("text")
    got = resampling.draw_documents(df, target).collect()
    assert len(got) == 63 and sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3]
    assert resampling.draw_documents(df.limit(0), target.limit(0)).collect() == []
