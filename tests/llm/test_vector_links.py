"""Links and components of vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from larder.llm import embeddings

COLUMNS = "vec_id long, embedding array<float>, label int"


def compare_all(data: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unit = data.astype(np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    root = np.arange(len(data))
    while True:
        low = np.where(linked, root, len(root)).min(1)
        if (low == root).all():
            return linked.sum(1) - 1, root
        root = low


@pytest.mark.parametrize("region", [10_000, 150])
def test_links_and_components_of_many_groups(spark, region):
    """Groups of two to hundreds, chains among them, in one region and in several."""
    rng = np.random.default_rng(8)
    sizes = [2] * 150 + [7] * 40 + [300]
    parts = [rng.normal(size=(1, 32)) + 0.2 * rng.normal(size=(n, 32)) for n in sizes] + [rng.normal(size=(400, 32))]
    data = np.concatenate(parts)
    rng.shuffle(data)
    labels = rng.integers(2, size=len(data))
    rows = [(i, [float(x) for x in v], int(k)) for i, (v, k) in enumerate(zip(data, labels))]
    out, audit = embeddings.link_vectors(spark.createDataFrame(rows, COLUMNS), region=region)
    got = sorted(out.collect())
    links, roots = compare_all(data, labels)
    found = np.array([r["n_links"] for r in got])
    assert (found <= links).all() and found.sum() >= 0.98 * links.sum()
    assert np.mean([r["component_id"] for r in got] == roots) >= 0.99
    total = audit.first()
    assert 0.98 * total["audited"] <= total["recalled"] <= total["audited"]


def test_no_vectors(spark):
    assert embeddings.link_vectors(spark.createDataFrame([], COLUMNS))[0].count() == 0
