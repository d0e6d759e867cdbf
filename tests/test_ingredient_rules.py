"""Association rules against a count of every subset. Recipes are made up."""

from __future__ import annotations

import itertools
import json
import random
from collections import Counter

import pytest

from larder.plans.ingredient_rules import frequent_sets, ingredient_rules
from tests.conftest import write_tables


def plain_rules(baskets):
    n = Counter(s for b in baskets for k in range(1, len(b) + 1) for s in itertools.combinations(sorted(b), k))
    total, out = len(baskets), {}
    for s, count in n.items():
        for c in s if len(s) > 1 and 100 * count >= total else ():
            rest = tuple(x for x in s if x != c)
            if 10 * count >= 3 * n[rest]:
                out["\n".join(rest), c] = (count, count / n[rest], count / n[rest] * total / n[(c,)])
    return out


def test_equals_brute_force(spark, tmp_tables):
    rng = random.Random(8)
    foods = ["salt", "sugar", "flour", "eggs", "milk", "Öl", "rice", "beans", "lime", "mint", "thyme"]
    lists = [rng.sample(foods, rng.randrange(1, 6)) for _ in range(380)] + [foods[:5]] * 15 + [[]] * 5
    lines = [json.dumps({"ingredients": "\n".join(rng.choice([x, x.upper(), f" {x}  "]) for x in b + b[:1])}) for b in lists]
    folder = write_tables(spark, tmp_tables, {"recipe_json": lines + ['{"name":"no list"}', "broken"]})
    got = {(r[0], r[1]): tuple(r[2:]) for r in ingredient_rules(spark, folder).collect()}
    expected = plain_rules([{x.lower() for x in b} for b in lists])
    assert max(a.count("\n") for a, _ in got) >= 3
    assert got.keys() == expected.keys()
    assert all(got[k] == pytest.approx(expected[k]) for k in got)


def test_the_limit_is_inclusive_whatever_the_rounding(spark):
    """0.01 * 2900 is a little over 29 in floating point."""
    rows = [(["a", "b"],)] * 29 + [(["c"],)] * 28 + [(["d"],)] * 2843
    sets, total = frequent_sets(spark.createDataFrame(rows, "items array<string>"))
    assert total == 2900
    assert {tuple(r["items"]): r["n"] for r in sets.collect()} == {("a",): 29, ("b",): 29, ("a", "b"): 29, ("d",): 2843}


def test_no_recipes(spark, tmp_tables):
    assert ingredient_rules(spark, write_tables(spark, tmp_tables, {"recipe_json": ["{}", "x"]})).collect() == []
