"""Clusters around centroids, with most distances ruled out by projection.

The distances from a vector to a few pivots fix its place relative to them: the
pivots span a simplex, and the vector is the apex on top of it, whose height is
what the pivots do not explain. The apexes of two vectors are never further
apart than the vectors, and mirroring one height gives a distance that is never
smaller. A centroid whose lower bound exceeds another's upper bound is not the
nearest; the few that remain are compared exactly, in integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.staging import stage
from larder.sources.tables import table_path

#: Largest integer component: squared distances of 64 of them fit a long.
LARGEST = 1 << 27


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between integer vectors, row by row."""
    gap = a - b
    return np.einsum("ij,ij->i", gap, gap)


class PivotSimplex:
    """Apex coordinates over pivots chosen among ``points``, up to ``most``.

    The next pivot is the point that stands highest above the simplex so far.
    One that hardly rises above it adds rounding errors and no knowledge, so
    the choice ends there.
    """

    def __init__(self, points: np.ndarray, most: int) -> None:
        self.pivots = points[:1]
        self.inverse = np.zeros((0, 0))
        heights = self.apexes(points)[:, -1]
        least = 0.1 * heights.max()
        while len(self.pivots) < most and heights.max() > least:
            top = int(heights.argmax())
            base = np.zeros((len(self.pivots), len(self.pivots)))
            if len(base) > 1:
                base[:-1, :-1] = np.linalg.inv(self.inverse)
            base[-1] = self.apexes(points[top : top + 1])[0]
            self.pivots = np.concatenate([self.pivots, points[top : top + 1]])
            self.inverse = np.linalg.inv(base)
            heights = self.apexes(points)[:, -1]

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """One coordinate for each pivot; the last is the height."""
        squares = np.stack([squared_distances(vectors, p).astype(np.float64) for p in self.pivots], axis=1)
        sides = squared_distances(self.pivots[1:], self.pivots[:1]).astype(np.float64)
        flat = (squares[:, :1] + sides - squares[:, 1:]) / 2 @ self.inverse.T
        height = np.sqrt(np.maximum(squares[:, 0] - (flat * flat).sum(1), 0))
        return np.concatenate([flat, height[:, None]], axis=1)


def possible_nearest(apexes: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """For each vector, which centroids its bounds leave as the nearest."""
    flat = ((apexes[:, None, :-1] - centres[None, :, :-1]) ** 2).sum(2)
    own, other = apexes[:, None, -1], centres[None, :, -1]
    lower, upper = np.sqrt(flat + (own - other) ** 2), np.sqrt(flat + (own + other) ** 2)
    slack = 1e-6 * (1 + np.abs(apexes).max(1) + np.abs(centres).max())
    return lower <= upper.min(1, keepdims=True) + slack[:, None]


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, simplex: PivotSimplex) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the first of equally near ones, and its squared distance."""
    best, found = np.zeros(len(vectors), np.int32), np.full(len(vectors), np.iinfo(np.int64).max)
    for i, left in enumerate(possible_nearest(apexes, simplex.apexes(centroids)).T):
        rows = np.flatnonzero(left)
        distance = squared_distances(vectors[rows], centroids[i])
        closer = distance < found[rows]
        best[rows[closer]], found[rows[closer]] = i, distance[closer]
    return best, found


def _rows(batch: pa.RecordBatch, column: str) -> np.ndarray:
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def integer_vectors(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """``vec_id, cells``: the vectors of ``size`` components, all finite, each
    component times ``scale`` and rounded down. Others are left out."""
    x = F.transform("embedding", lambda v: v.cast("double"))
    finite = F.forall(x, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    kept = vectors.where((F.size("embedding") == size) & finite)
    return kept.select(F.col("vec_id").cast("long"), F.transform(x, lambda v: F.floor(v * scale)).alias("cells"))


def first_centroids(cells: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose id hashes lowest, or all if there are fewer; vectors without an id come last."""
    lot = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return np.array([r["cells"] for r in cells.orderBy(lot.asc_nulls_last(), "cells").limit(k).collect()], np.int64)


def project(cells: DataFrame, simplex: PivotSimplex) -> DataFrame:
    """``cells`` with the apex of each vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _rows(batch, "cells")
            if len(vectors) and np.abs(vectors).max() > LARGEST:
                raise ValueError(f"a scaled component is larger than {LARGEST}; use a smaller scale")
            apexes = simplex.apexes(vectors)
            apex = pa.ListArray.from_arrays(np.arange(len(apexes) + 1, dtype=np.int32) * apexes.shape[1], apexes.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, apex], ["vec_id", "cells", "apex"])

    return cells.mapInArrow(run, "vec_id long, cells array<long>, apex array<double>")


def move_centroids(projected: DataFrame, centroids: np.ndarray, simplex: PivotSimplex) -> np.ndarray:
    """Each centroid's vectors averaged and rounded down; one without vectors stays."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), 1 + centroids.shape[1]), np.int64)
        for batch in batches:
            vectors = _rows(batch, "cells")
            cluster, _ = nearest(vectors, _rows(batch, "apex"), centroids, simplex)
            np.add.at(sums[:, 0], cluster, 1)
            np.add.at(sums[:, 1:], cluster, vectors)
        at = np.indices(sums.shape)
        yield pa.RecordBatch.from_arrays([pa.array(x.ravel().astype(np.int64)) for x in (*at, sums)], ["cluster", "place", "part"])

    parts = projected.mapInArrow(add, "cluster long, place long, part long")
    # A row for each centroid and component, whatever the number of vectors.
    totals = parts.groupBy("cluster", "place").agg(F.sum(F.col("part").cast("decimal(28,0)")).alias("total")).collect()
    total = {(r["cluster"], r["place"]): int(r["total"]) for r in totals}
    return np.array(
        [[total[i, j + 1] // total[i, 0] if total.get((i, 0)) else int(c) for j, c in enumerate(old)] for i, old in enumerate(centroids)],
        np.int64,
    )


def assign(projected: DataFrame, centroids: np.ndarray, simplex: PivotSimplex) -> DataFrame:
    """``vec_id, cluster, distance`` with the squared distance."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = nearest(_rows(batch, "cells"), _rows(batch, "apex"), centroids, simplex)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), *map(pa.array, found)], ["vec_id", "cluster", "distance"])

    return projected.mapInArrow(run, "vec_id long, cluster int, distance long")


def cluster_vectors(
    vectors: DataFrame, k: int = 16, rounds: int = 3, size: int = 64, scale: int = 64, pivots: int = 8, seed: int = 1
) -> tuple[DataFrame, np.ndarray]:
    """Cluster ``vectors(vec_id, embedding)`` and return ``vec_id, cluster,
    distance`` for each vector used, and the centroids.

    Vectors that are null, of another size, or hold null or non-finite
    components are left out. Everything is computed in integers, so the result
    does not depend on how the rows are dealt out. Only the centroids and their
    sums pass through the driver.
    """
    cells = stage(integer_vectors(vectors, size, scale), "cells")
    centroids = first_centroids(cells, k, seed)
    if not len(centroids):
        return cells.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    simplex = PivotSimplex(centroids, pivots)
    projected = stage(project(cells, simplex), "apexes")
    for _ in range(rounds):
        centroids = move_centroids(projected, centroids, simplex)
    return stage(assign(projected, centroids, simplex), "clusters"), centroids


def vector_clusters(spark: SparkSession, table_dir: str) -> DataFrame:
    """All usable vectors of ``embeddings`` in 16 clusters, with the summed
    squared distances and a digest of each centroid."""
    vectors = spark.read.parquet(table_path(table_dir, "embeddings")).select("vec_id", "embedding")
    found, centroids = cluster_vectors(vectors)
    # One row for each centroid from here on, on the driver and in the join.
    sums = {r["cluster"]: r["own"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("own")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = [(i, own, sum(sums.values()), digests[i]) for i, own in sums.items()]
    columns = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    return found.join(F.broadcast(spark.createDataFrame(about, columns)), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
