"""The best partners of items that share users."""

from __future__ import annotations

import collections
import itertools
import math
import random

import pytest

from larder.operators import partners


@pytest.fixture(scope="module")
def baskets() -> dict[int, dict[int, int]]:
    """Users with few items, and some with most of them."""
    draw = random.Random(5)
    sizes = [3] * 60 + [12] * 20 + [70] * 4
    return {user: {item * 7: draw.randint(1, 5) for item in draw.sample(range(90), n)} for user, n in enumerate(sizes)}


def best(baskets: dict[int, dict[int, int]], k: int, cosine: bool) -> dict[tuple[int, int], tuple[int, float]]:
    sums, squares = collections.Counter(), collections.Counter()
    for items in baskets.values():
        for a, b in itertools.permutations(items, 2):
            sums[a, b] += items[a] * items[b] if cosine else 1
        for item, value in items.items():
            squares[item] += value * value
    ranked = collections.defaultdict(list)
    for (a, b), total in sums.items():
        ranked[a].append((-total / (math.sqrt(squares[a]) * math.sqrt(squares[b])) if cosine else -total, b))
    return {(a, rank): (b, -s) for a, found in ranked.items() for rank, (s, b) in enumerate(sorted(found)[:k], 1)}


@pytest.mark.parametrize("most", [partners.ENTRIES, 150])
def test_shared_users_are_counted_in_any_number_of_blocks(spark, baskets, monkeypatch, most):
    monkeypatch.setattr(partners, "ENTRIES", most)
    entries = spark.createDataFrame([(i, u, v) for u, items in baskets.items() for i, v in items.items()], "item int, user int, value int")
    found = {(r.item, r.rank): (r.other, r.score) for r in partners.best_partners(entries, 10).collect()}
    assert found == best(baskets, 10, cosine=False)


@pytest.mark.parametrize("most", [partners.ENTRIES, 150])
def test_cosine_is_over_all_users_of_both_items(spark, baskets, monkeypatch, most):
    monkeypatch.setattr(partners, "ENTRIES", most)
    entries = spark.createDataFrame([(i, u, v) for u, items in baskets.items() for i, v in items.items()], "item int, user int, value int")
    found = {(r.item, r.rank): r.score for r in partners.best_partners(entries, 10, cosine=True).collect()}
    assert found == pytest.approx({place: score for place, (_, score) in best(baskets, 10, cosine=True).items()}, rel=1e-12)
