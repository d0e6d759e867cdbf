"""Robust estimates of the quality rules against plain numpy. All texts are made up."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from larder.llm import quality
from tests.llm.test_corpus import DOCS, sentence

FLOORS = np.array(list(quality.STATISTICS.values()))


def rank(values, share):
    """The smallest value that at least ``share`` of all do not exceed."""
    return np.sort(values)[max(0, math.ceil(share * len(values)) - 1)]


def distances(x, mean, cov):
    gap = x - mean
    return np.einsum("ni,ij,nj->n", gap, np.linalg.inv(cov), gap)


def tightest(x, share=0.75):
    """The minimum-covariance-determinant mean and scaled covariance of ``x``."""
    quarters = np.array([[rank(c, s) for c in x.T] for s in (0.25, 0.5, 0.75)])
    ends = []
    for mean in quarters:
        cov, before = np.diag(np.maximum((quarters[2] - quarters[0]) / 1.349, FLOORS) ** 2), np.inf
        while True:
            d = distances(x, mean, cov)
            near = x[d <= rank(d, share)]
            mean, cov = near.mean(0), np.cov(near.T, bias=True) + np.diag(FLOORS**2)
            after = np.linalg.slogdet(cov)[1]
            if before - after < 0.01:
                break
            before = after
        ends.append((after, mean, cov))
    _, mean, cov = min(ends, key=lambda e: e[0])
    median = 4 * (1 - 2 / 36) ** 3
    return mean, cov * max(1.0, rank(distances(x, mean, cov), 0.5) / median)


def mixed(own, n, wider, strength):
    w, gap = n / (n + strength), own[0] - wider[0]
    return wider[0] + w * gap, w * own[1] + (1 - w) * wider[1] + w * (1 - w) * np.outer(gap, gap)


def test_distances_equal_numpy(spark):
    rng = random.Random(12)
    rows = []
    for i in range(160):
        lang, source = rng.choice([("en", "web"), ("en", "web"), ("en", "news"), ("fr", "web"), (None, None)])
        words = sentence(rng, rng.randrange(55, 120), "a on tree river clouds lamplight")
        for _ in range(rng.randrange(6)):
            words = words.replace(" ", rng.choice([" # ", "\n", " $", " one two three "]), rng.randrange(12))
        rows.append((i, words, lang, source, 0))
    got = quality.score_quality(spark.createDataFrame(rows, DOCS)).collect()
    usable = [r for r in got if not r["base_failed"]]
    assert len(usable) > 100 and all(r["distance2"] is None for r in got if r["base_failed"])

    x = lambda keep: np.array([[r[c] for c in quality.STATISTICS] for r in usable if keep(r)])
    whole = tightest(x(lambda r: True))
    for lang, source in {(r["lang"], r["source"]) for r in usable}:
        same = x(lambda r: r["lang"] == lang)
        own = x(lambda r: (r["lang"], r["source"]) == (lang, source))
        centre = mixed(tightest(own), len(own), mixed(tightest(same), len(same), whole, 30), 100)
        found = [r["distance2"] for r in usable if (r["lang"], r["source"]) == (lang, source)]
        assert found == pytest.approx(list(distances(own, *centre)), rel=1e-6, abs=1e-9)


@pytest.mark.parametrize("n", [50, 5000])
def test_junk_is_rejected_in_tables_of_any_size(spark, n):
    rng = random.Random(n)
    rows = [(i, sentence(rng, 80), "en", f"site{i % 10}", 0) for i in range(n)]
    rows.append((n, sentence(random.Random(1), 80).replace(" ", "### "), "en", "site3", 0))
    got = quality.score_quality(spark.createDataFrame(rows, DOCS)).where("not kept").collect()
    assert [r["doc_id"] for r in got] == [n]


def test_no_documents_and_none_that_pass(spark):
    assert quality.score_quality(spark.createDataFrame([], DOCS)).count() == 0
    short = spark.createDataFrame([(1, "few words", None, None, 0), (None, None, "en", "web", 0)], DOCS)
    assert [(r["base_failed"], r["kept"], r["distance2"]) for r in quality.score_quality(short).collect()] == [(True, False, None)] * 2
