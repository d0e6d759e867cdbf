"""Clusters against a plain version that computes every distance."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from larder.llm import clusters


def plain_clusters(rows, k=16, rounds=3, size=64):
    """``vec_id -> (cluster, distance)`` and the centroids, in Python integers."""
    kept = {
        i: [math.floor(64 * float(x)) for x in v]
        for i, v in rows
        if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)
    }
    ids = sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centroids = [kept[i] for i in ids[:k]]

    def assigned():
        x, c = np.array(list(kept.values()), dtype=object), np.array(centroids, dtype=object)
        d = ((x[:, None] - c[None]) ** 2).sum(2)
        return {i: min((int(v), j) for j, v in enumerate(row))[::-1] for i, row in zip(kept, d)}

    for _ in range(rounds):
        groups = {}
        for i, (c, _) in assigned().items():
            groups.setdefault(c, []).append(kept[i])
        for c, members in groups.items():
            centroids[c] = [sum(v) // len(v) for v in zip(*members)]
    return assigned(), centroids


def test_the_query_equals_the_plain_version(spark, odd):
    rows = [(r["vec_id"], r["embedding"]) for r in spark.read.parquet(f"{odd}/embeddings.parquet").collect()]
    expected, centroids = plain_clusters(rows)
    got = clusters.vector_clusters(spark, odd).collect()
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in got} == expected and len(got) == len(expected)
    assert {r["inertia"] for r in got} == {sum(d for _, d in expected.values())}
    for r in got:
        assert r["cluster_inertia"] == sum(d for c, d in expected.values() if c == r["cluster"])
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, centroids[r["cluster"]])).encode()).hexdigest()


@pytest.mark.parametrize("spread", [1, 40, 100_000])
def test_bounds_never_lose_the_nearest_and_rule_others_out(spread):
    rng = np.random.default_rng(2)
    centres = rng.integers(-1000 * spread, 1000 * spread, (12, 20))
    vectors = centres[rng.integers(0, 12, 3000)] + rng.integers(-150 * spread, 150 * spread, (3000, 20))
    simplex = clusters.PivotSimplex(centres, 6)
    apexes = simplex.apexes(vectors)
    left = clusters.possible_nearest(apexes, simplex.apexes(centres))
    every = ((vectors[:, None] - centres[None]) ** 2).sum(2)
    best, distance = clusters.nearest(vectors, apexes, centres, simplex)
    assert (best == every.argmin(1)).all() and (distance == every.min(1)).all()
    assert left.mean() < 0.5


def test_repeated_and_unusable_vectors(spark):
    rows = [(i, [1.0, 2.0]) for i in range(9)] + [(9, None), (10, [1.0]), (11, [1.0, None]), (12, [1.0, float("nan")]), (13, [float("inf"), 0.0]), (None, [5.0, -0.01])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found, centroids = clusters.cluster_vectors(df, k=16, size=2)
    got = {r["vec_id"]: (r["cluster"], r["distance"]) for r in found.collect()}
    assert got == {**{i: (0, 0) for i in range(9)}, None: (9, 0)} and len(centroids) == 10
    found, centroids = clusters.cluster_vectors(df.limit(0), size=2)
    assert found.collect() == [] and len(centroids) == 0
