"""Sets that are nearly the same, as pairs or linked through chains of similar ones.

The sizes of two sets say how many members they must have in common to be similar,
and so how many each may have for itself. Small sets meet in groups of just so
many members: whoever shares one is similar, and need not be compared. Larger sets would have too many such groups. If
both list their members from the rarest on, the first few of each have some in
common, and these are their groups. No similar pair is missed, and each of these
is verified with its exact similarity.

Many sets may be variants of one popular set. To join them into components, they are
first linked to one set of each group: the smallest where sharing the group is
enough, else the most frequent. Only sets of the other groups that still lie
outside the component of that set are compared with the others one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.operators.components import connected_components
from larder.operators.sparse import sparse_partial_products
from larder.session import stage

#: Sets that need no more members than this in common meet in groups of all of them.
WHOLE = 8
#: Members in the other groups, by the size of both sets together; in the last step all sizes share their groups.
GROUPED = ((28, 5), (40, 4), (80, 3), (None, 2))
#: Groups made at a time, which bounds a task's memory.
AT_ONCE = 500_000


@lru_cache(maxsize=1000)
def _groups(size: int, percent: int) -> list[tuple[int, int, np.ndarray]]:
    """For a set of ``size`` members, rarest first, the groups by which it meets
    similar ones: a label, the places of each group's members, and before them the
    size that two sets may have together to be similar if they share it (0: unknown)."""
    found, spare, whole = [], {}, set()
    for other in range(-(-size * percent // 100), size * 100 // percent + 1):
        total = size + other
        common = -(-total * percent // (100 + percent))
        if common > min(size, other) or 2 * common == total:
            continue  # too different in size, or similar only if equal
        if common <= WHOLE:
            whole.add(common)
            continue
        last, count = next(step for step in GROUPED if step[0] is None or total <= step[0])
        label = total if last else 0
        count = min(count, common)
        spare[label, count] = max(spare.get((label, count), 0), size - common)
    for common in sorted(whole):
        found.append((common, common * (100 + percent) // percent, np.array(list(combinations(range(size), common)))))
    for (label, count), missing in spare.items():
        found.append((WHOLE + label + 1, 0, np.array(list(combinations(range(missing + count), count)))))
    return found


def _group_batches(percent: int):
    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known, lists = batch.select(["id", "n"]), batch.column("members")
            sizes = np.asarray(lists.value_lengths()).astype(np.int64)
            starts = np.cumsum(sizes) - sizes
            members = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            for size in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == size)
                for label, most, places in _groups(size, percent):
                    step = max(1, AT_ONCE // len(places))
                    for at in range(0, len(rows), step):
                        some = rows[at : at + step]
                        own = members[starts[some][:, None] + np.arange(places.max() + 1)]
                        keys = np.full((len(some), len(places)), label, np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                        checks = np.zeros(keys.shape, np.uint64)
                        for column in places.T:
                            keys += own[:, column]
                            checks += (own[:, column] ^ (own[:, column] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
                        taken = known.take(pa.array(np.repeat(some, len(places))))
                        sized = [pa.array(np.full(keys.size, x, np.int32)) for x in (size, most)]
                        hashes = [pa.array(keys.ravel().view(np.int64)), pa.array((checks >> np.uint64(32)).astype(np.uint32).ravel().view(np.int32))]
                        yield pa.RecordBatch.from_arrays([*taken.columns, *sized, *hashes], ["id", "n", "size", "most", "pair", "check"])

    return group


def rare_groups(sets: DataFrame, percent: int) -> DataFrame:
    """``(id, n, size, most, pair, check)``: groups of members of each of
    ``sets(id, items, n)``, as two hashes. Different sets with a Jaccard similarity of ``percent``
    share one. Those that share one with a ``most`` above 0 are similar if their
    sizes add up to no more than that."""
    members = sets.select("id", "n", F.explode("items").alias("item")).select("id", "n", F.xxhash64("item").alias("item"))
    # Written first, so that Spark can split a common item's rows in the join.
    counts = stage(members.groupBy("item").agg(F.count(F.lit(1)).alias("sets")), "item-counts")
    listed = F.array_sort(F.collect_list(F.struct("sets", "item")))
    ordered = members.join(counts, "item").groupBy("id").agg(F.first("n").cast("long").alias("n"), listed.alias("m"))
    kind = dict(sets.dtypes)["id"]
    columns = f"id {kind}, n long, size int, most int, pair long, check int"
    return ordered.select("id", "n", F.col("m.item").alias("members")).mapInArrow(_group_batches(percent), columns)


def shared_groups(sets: DataFrame, percent: int) -> DataFrame:
    """``(id, size, hub, hub_size, pair, most)``: the :func:`rare_groups` that several sets have,
    with one of these sets, the hub, and a row for each other one. Most groups have
    one set, and end here; so do sets that are too large to be similar to a hub
    that is the smallest set of its group."""
    first = Window.partitionBy("pair", "check").orderBy(F.when(F.col("most") > 0, F.col("size")).otherwise(-F.col("n")), "id")
    hub = F.first(F.struct("id", "size")).over(first)
    sets = sets if "n" in sets.columns else sets.withColumn("n", F.lit(1))
    found = rare_groups(sets, percent).withColumn("hub", hub).where("id <> hub.id and (most = 0 or size + hub.size <= most)")
    return stage(found.select("id", "size", F.col("hub.id").alias("hub"), F.col("hub.size").alias("hub_size"), "pair", "most"), "shared-groups")


def _near_in_size(a: str, b: str, percent: int) -> Column:
    return F.least(a, b) * 100 >= F.greatest(a, b) * percent


def _similar(a: Column, b: Column, percent: int) -> Column:
    return F.size(F.array_intersect(a, b)) * 100 >= F.size(F.array_union(a, b)) * percent


def _verified(links: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``(a, b)`` of ``links`` that are similar."""
    # Hashes of the members are shorter, and leave few pairs whose members must be moved.
    hashed = sets.select("id", F.transform("items", lambda item: F.xxhash64(item)).alias("items"))
    for members in (hashed, sets):
        a = members.select(F.col("id").alias("a"), F.col("items").alias("items_a"))
        b = members.select(F.col("id").alias("b"), F.col("items").alias("items_b"))
        similar = links.join(a, "a").join(b, "b").where(_similar(F.col("items_a"), F.col("items_b"), percent))
        links = stage(similar.select("a", "b"), "similar")
    return links


def similar_set_pairs(sets: DataFrame, percent: int = 80) -> DataFrame:
    """``(a, b)``, ``a < b``, for all similar ones among ``sets(id, items)``, which
    have unique ids and differ from each other."""
    groups = shared_groups(sets, percent)
    groups = groups.select("id", "pair").unionAll(groups.select(F.col("hub").alias("id"), "pair").distinct())
    left = groups.select(F.col("id").alias("i"), F.col("pair").alias("j"), F.lit(1).alias("v"))
    right = groups.select(F.col("pair").alias("j"), F.col("id").alias("k"), F.lit(1).alias("v"))
    near = sparse_partial_products(left, right, upper_only=True).select(F.col("i").alias("a"), F.col("k").alias("b"))
    return _verified(near.distinct(), sets, percent)


def similar_set_components(sets: DataFrame, percent: int = 80) -> DataFrame:
    """``(id, component)`` for each of ``sets(id, items, n)`` that has a similar
    one; ``component`` is the smallest id that a chain of similar sets reaches.

    ``items`` are distinct and not null, two at least, ids are unique, and ``n``
    says how often a set occurs, which only decides where its variants are
    linked first.
    """
    groups = shared_groups(sets, percent)
    ends = F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")
    sure = groups.where("most > 0").select(*ends).distinct()
    near = groups.where((F.col("most") == 0) & _near_in_size("size", "hub_size", percent)).select(*ends).distinct()
    links = stage(sure.unionByName(_verified(near, sets, percent)), "links")
    known = stage(connected_components(links), "components")

    def placed(df: DataFrame, column: str, name: str) -> DataFrame:
        at = known.select(F.col("node").alias(column), F.col("component").alias(name))
        return df.join(at, column, "left").withColumn(name, F.coalesce(name, column))

    members = stage(placed(placed(groups.where("most = 0"), "id", "own"), "hub", "main"), "candidates")
    outside = members.where("own <> main")
    left = outside.select(F.struct("id", "own", "size").alias("i"), F.col("pair").alias("j"), F.lit(1).alias("v"))
    right = members.join(outside.select("pair").distinct(), "pair", "left_semi").select(
        F.col("pair").alias("j"), F.struct("id", "own", "size").alias("k"), F.lit(1).alias("v")
    )
    rest = sparse_partial_products(left, right).where((F.col("i.own") != F.col("k.own")) & _near_in_size("i.size", "k.size", percent))
    rest = rest.select(F.col("i.id").alias("a"), F.col("k.id").alias("b"))
    rest = rest.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    return connected_components(links.unionByName(_verified(rest, sets, percent)))
