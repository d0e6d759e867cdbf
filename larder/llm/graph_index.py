"""A pruned neighbour graph over unit vectors, and range search on it."""

from __future__ import annotations

import numpy as np

#: Vectors in a cluster, candidates for a link, links kept in any case and made
#: at random, how much nearer a stand-in must be, and searches run together.
SHARD, NEAREST, CLOSEST, SLACK, BLOCK = 1024, 32, 4, 1.2, 512


class NeighbourGraph:
    """Every vector lies in the two clusters nearest to it. Each cluster links its
    members to a few neighbours in different directions and to some at random,
    which lead out of dense groups. A vector's lists from both clusters are
    united, which joins the clusters into one graph; links go both ways.
    Searches start at the medoids, the members nearest to the cluster means."""

    def __init__(self, unit: np.ndarray, seed: int = 5):
        self.unit, n = unit, len(unit)
        pivots = unit[np.random.default_rng(seed).choice(n, -(-n // SHARD), replace=False)]
        near = np.concatenate([np.argsort(-(unit[i : i + 4096] @ pivots.T), axis=1)[:, :2] for i in range(0, n, 4096)])
        links, medoids = [np.zeros(0, np.int64)], []
        for shard in range(len(pivots)):
            members = np.flatnonzero((near == shard).any(1))
            for begin in range(0, len(members), 4 * SHARD):  # a crowded cluster is cut
                own = members[begin : begin + 4 * SHARD]
                medoids.append(own[(unit[own] @ unit[own].mean(0)).argmax()])
                a, b = self._prune(unit[own], seed + shard)
                links += [own[a] * n + own[b], own[b] * n + own[a]]
        both = np.unique(np.concatenate(links))
        self.ends = both % n
        self.begins = np.searchsorted(both, np.arange(n + 1) * n)
        self.medoids = np.unique(medoids)

    @staticmethod
    def _prune(unit: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
        """Links from each vector to the near ones that no nearer one stands in for:
        one that is closer to it, by ``SLACK``, than the vector itself is."""
        size = min(NEAREST, len(unit) - 1)
        if size < 1:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        close = unit @ unit.T
        np.fill_diagonal(close, -2)
        near = np.argpartition(-close, size - 1, axis=1)[:, :size]
        near = np.take_along_axis(near, np.argsort(-np.take_along_axis(close, near, 1), axis=1), 1)
        away = np.sqrt(np.maximum(2 - 2 * np.take_along_axis(close, near, 1), 0))
        kept = np.ones(near.shape, bool)
        for j in range(size - 1):
            between = np.sqrt(np.maximum(2 - 2 * close[near[:, j, None], near[:, j + 1 :]], 0))
            kept[:, j + 1 :] &= ~(kept[:, j, None] & (SLACK * between <= away[:, j + 1 :]))
        kept[:, :CLOSEST] = True  # so that dense groups hold together
        far = np.random.default_rng(seed).integers(len(unit), size=(len(unit), CLOSEST))
        begin = np.concatenate([np.nonzero(kept)[0], np.repeat(np.arange(len(unit)), CLOSEST)])
        return begin, np.concatenate([near[kept], far.ravel()])

    def within(self, queries: np.ndarray, least: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs ``(query, vector)`` with a cosine of at least ``least``. From the
        medoids the search follows the ``beam`` best vectors of each query; it
        goes on from every vector in range, so that whole groups are found."""
        m, n = len(queries), len(self.unit)
        seen, best = np.zeros((m, n), bool), np.full((m, beam), -2, np.float32)
        q = np.repeat(np.arange(m), len(self.medoids))
        v = np.tile(self.medoids, m)
        hits = []
        while len(q):
            new = np.unique(q * n + v)
            new = new[~seen.ravel()[new]]
            q, v = new // n, new % n
            seen[q, v] = True
            close = np.concatenate([
                np.einsum("ij,ij->i", queries[q[i : i + 65536]], self.unit[v[i : i + 65536]]) for i in range(0, len(q), 65536)
            ] or [np.zeros(0, np.float32)])
            order = np.lexsort([-close, q])
            q, v, close = q[order], v[order], close[order]
            place = np.arange(len(q)) - np.searchsorted(q, q)
            fresh = np.full((m, beam), -2, np.float32)
            top = place < beam
            fresh[q[top], place[top]] = close[top]
            best = -np.sort(-np.concatenate([best, fresh], axis=1), axis=1)[:, :beam]
            inside = close >= least
            hits.append((q[inside], v[inside]))
            go = inside | (top & (close >= best[q, -1]))
            q, v = q[go], v[go]
            count = self.begins[v + 1] - self.begins[v]
            at = np.arange(count.sum()) + np.repeat(self.begins[v] - (np.cumsum(count) - count), count)
            q, v = np.repeat(q, count), self.ends[at]
        return np.concatenate([h[0] for h in hits]), np.concatenate([h[1] for h in hits])
