"""The best partners of every item among those that share users with it.

Items are dealt into blocks, and each two blocks meet once, with all their
entries. A meeting adds up the products of a few items with all others at a
time and passes on the best of each, so neither the pairs of a user nor the
sums of all items are ever shuffled or kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.counting import rank_top_per_group
from larder.session import stage

#: Most entries in a block, pairs of entries in a meeting, and blocks for the sake of the latter.
ENTRIES, MEETING, SPREAD = 4_000_000, 50_000_000, 16
#: Entries packed into one row, and sums and pairs held at a time.
PACKED, SUMS, PAIRS = 50_000, 250_000, 250_000
#: A user with one in so many of a block's items is active.
DENSE = 8


def _first(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's ``k`` largest scores above zero, the first
    columns where scores are equal.

    They lie in the ``k`` runs of columns with the largest maxima, the first
    ones where maxima are equal.
    """
    rows, width = scores.shape
    run = max(1, int((width / k) ** 0.5))
    runs = -(-width // run)
    if runs > k:
        padded = np.zeros((rows, runs * run), scores.dtype)
        padded[:, :width] = scores
        padded = padded.reshape(rows, runs, run)
        best = np.sort(np.argsort(-padded.max(axis=2), axis=1, kind="stable")[:, :k], axis=1)
        scores = np.take_along_axis(padded, best[:, :, None], axis=1).reshape(rows, -1)
        columns = (best[:, :, None] * run + np.arange(run)).reshape(rows, -1)
    else:
        columns = np.broadcast_to(np.arange(width), scores.shape)
    order = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    found, columns = np.take_along_axis(scores, order, axis=1), np.take_along_axis(columns, order, axis=1)
    row, place = np.nonzero(found > 0)
    return row, columns[row, place]


def _partners(own: pd.DataFrame, others: pd.DataFrame, k: int, cosine: bool) -> Iterator[pd.DataFrame]:
    """The ``k`` best of ``others`` for each item of ``own``; both hold all entries of their items."""
    items, row = np.unique(own["item"], return_inverse=True)
    names, column = np.unique(others["item"], return_inverse=True)
    by_row, by_user = np.argsort(row, kind="stable"), np.argsort(others["user"], kind="stable")
    row, users, values = row[by_row], own["user"][by_row], own["value"][by_row].astype(float)
    column, theirs, weights = column[by_user], others["user"][by_user], others["value"][by_user].astype(float)
    low, high = np.searchsorted(theirs, users), np.searchsorted(theirs, users, "right")
    if cosine:
        length, lengths = np.sqrt(np.bincount(row, values**2)), np.sqrt(np.bincount(column, weights**2))
    else:
        values, weights = np.ones(len(values)), np.ones(len(weights))
    # Users with many of the others are added up as rows of a matrix.
    active, rated = np.unique(theirs, return_counts=True)
    active = active[rated * DENSE >= len(names)]
    line, mine = np.searchsorted(active, theirs), np.searchsorted(active, users)
    full = np.append(active, -1)[line] == theirs if len(active) else np.zeros(len(theirs), bool)
    matrix = np.zeros((len(active), len(names)))
    matrix[line[full], column[full]] = weights[full]
    dense = np.append(active, -1)[mine] == users if len(active) else np.zeros(len(users), bool)
    ends = np.concatenate([[0], np.cumsum(np.where(dense, 0, high - low))])
    high = np.where(dense, low, high)
    step = max(1, SUMS // len(names))
    for top in range(0, len(items), step):
        count = min(step, len(items) - top)
        begin, last = np.searchsorted(row, [top, top + count])
        some = np.flatnonzero(dense[begin:last]) + begin
        factor = np.zeros((count, len(active)))
        factor[row[some] - top, mine[some]] = values[some]
        sums = (factor @ matrix).ravel()
        while begin < last:
            end = min(last, max(begin + 1, int(np.searchsorted(ends, ends[begin] + PAIRS, "right")) - 1))
            pairs = high[begin:end] - low[begin:end]
            at = np.arange(ends[end] - ends[begin]) + np.repeat(low[begin:end] - ends[begin:end] + ends[begin], pairs)
            cell = np.repeat((row[begin:end] - top) * len(names), pairs) + column[at]
            sums += np.bincount(cell, np.repeat(values[begin:end], pairs) * weights[at] if cosine else None, len(sums))
            begin = end
        scores = sums.reshape(count, -1)
        place = np.searchsorted(names, items[top : top + count]).clip(max=len(names) - 1)
        same = np.flatnonzero(names[place] == items[top : top + count])
        scores[same, place[same]] = 0
        if cosine:
            scores /= length[top : top + count, None] * lengths
        at, other = _first(scores, k)
        yield pd.DataFrame({"item": items[top + at], "other": names[other], "score": scores[at, other]})


def best_partners(entries: DataFrame, k: int, cosine: bool = False) -> DataFrame:
    """``item, rank, other, score``: for each item of ``entries(item, user, value)``
    the ``k`` others with the highest score above zero, ties by ``other``.

    The score is the number of users that two items share or, with ``cosine``, the
    cosine of their values over all users. Items and users are integers, values
    positive ones below 128, and a user has one entry for an item at most.
    """
    entries = stage(entries.select("item", "user", F.col("value").cast("tinyint").alias("value")), "entries")
    sizes = entries.groupBy("user").agg(F.count(F.lit(1)).alias("n")).agg(F.sum("n"), F.sum(F.col("n") * F.col("n"))).first()
    total, pairs = (int(x or 0) for x in sizes)
    blocks = max(1, -(-total // ENTRIES), min(SPREAD, round((pairs / MEETING) ** 0.5)))
    parts = max(1, total // (blocks * PACKED))

    block = F.pmod(F.xxhash64("item"), F.lit(blocks)).cast("int").alias("block")
    entry = F.struct("user", "item", "value")
    packed = entries.groupBy(block, F.pmod(F.xxhash64("user"), F.lit(parts)).alias("part")).agg(F.collect_list(entry).alias("e"))
    packed = packed.select("block", *[F.col("e")[c].alias(c) for c in ("user", "item", "value")])
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    met = packed.withColumn("other", other).withColumns({"a": F.least("block", "other"), "b": F.greatest("block", "other")})

    def meet(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        def side(number: int) -> dict[str, np.ndarray]:
            own = rows[rows["block"] == number]
            return {c: np.concatenate(own[c].to_list()) if len(own) else np.zeros(0, int) for c in ("user", "item", "value")}

        a, b = side(key[0]), side(key[1])
        found = []
        if len(a["item"]) and len(b["item"]):
            found += _partners(a, b, k, cosine)
            if key[0] != key[1]:
                found += _partners(b, a, k, cosine)
        return pd.concat(found) if found else pd.DataFrame({"item": [], "other": [], "score": []})

    kinds = dict(entries.dtypes)
    best = met.groupBy("a", "b").applyInPandas(meet, f"item {kinds['item']}, other {kinds['item']}, score double")
    return rank_top_per_group(best, ["item"], [F.col("score").desc(), F.col("other")], k).select("item", "rank", "other", "score")
