"""Groups of copied recipes against a comparison of all pairs. Recipes are made up."""

from __future__ import annotations

import itertools
import json
import random

from pyspark.sql import functions as F

from larder.operators.similar_sets import shared_groups, similar_set_components, similar_set_pairs
from larder.plans.recipe_catalogue import run_recipe_catalogue
from tests.conftest import write_tables


def plain_components(sets, percent=80):
    root = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    return root


def made_up_sets(rng):
    """Chains of variants, one popular list with many variants, long lists, and lists of common items only."""
    items = [f"i{int(rng.paretovariate(0.6)) % 400}" for _ in range(4000)]
    found = [frozenset(rng.sample(items, rng.choice([3, 4, 5, 9, 12, 30, 90]))) for _ in range(250)]
    popular = frozenset(f"p{i}" for i in range(14))
    found += [popular] + [popular - {rng.choice(sorted(popular))} | {f"x{rng.randrange(60)}"} for _ in range(80)]
    for _ in range(350):
        old = sorted(rng.choice(found))
        rng.shuffle(old)
        found.append(frozenset(old[: max(3, len(old) - rng.randrange(0, 2 + len(old) // 10))] + rng.sample(items, rng.randrange(2))))
    return {f"{i:04}": s for i, s in enumerate(sorted(set(found), key=sorted)) if len(s) > 2}


def test_components_equal_all_pairs(spark):
    rng = random.Random(6)
    sets = made_up_sets(rng)
    df = spark.createDataFrame([(i, sorted(s), rng.randrange(9)) for i, s in sets.items()], "id string, items array<string>, n int")
    got = {r["node"]: r["component"] for r in similar_set_components(df).collect()}
    expected = plain_components(sets)
    shared = {r for r in expected.values() if list(expected.values()).count(r) > 1}
    assert got == {i: r for i, r in expected.items() if r in shared}


def test_no_similar_pair_is_missed(spark):
    sets = made_up_sets(random.Random(6))
    df = spark.createDataFrame([(i, sorted(s)) for i, s in sets.items()], "id string, items array<string>")
    found = [tuple(r) for r in similar_set_pairs(df).collect()]
    near = itertools.combinations(sorted(sets), 2)
    assert sorted(found) == [(a, b) for a, b in near if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]


def test_sets_of_common_items_do_not_meet(spark):
    """Each two of these sets share items, but too few: none is a candidate, however many there are."""
    sets = [(i, ["salt", "water", "oil"] + [f"{i}-{k}" for k in range(9)]) for i in range(300)]
    assert shared_groups(spark.createDataFrame(sets, "id long, items array<string>"), 80).count() == 0


def test_small_sets_of_few_items_do_not_meet(spark):
    """Sets of seven out of 14 items share rare ones with most others, but no two are similar."""
    sets = [(i, list(s)) for i, s in enumerate(itertools.combinations("abcdefghijklmn", 7))]
    assert shared_groups(spark.createDataFrame(sets, "id long, items array<string>"), 80).count() == 0


def recipe(oid, date, name, ingredients):
    return json.dumps({"_id": {"oid": oid}, "ts": {"date": date}, "name": name, "ingredients": ingredients})


def test_catalogue(spark, tmp_tables):
    base = "a\nb\nc\nd\ne\nf\ng\nh\ni"
    crawl = [
        recipe("r1", 5, "old", "x"), recipe("r1", 9, "Soup", base), recipe("r2", None, "undated", "q"), "", "{bad",
        recipe("r5", 1, "two", "a\nb"), recipe("r6", 1, "two again", "b\na"), recipe("r7", 1, "none", None), recipe(None, 1, "no id", base),
    ]
    partners = [
        recipe("r0", 1, "Copy", base.upper().replace("A\n", "")), recipe("r9", 1, "Copy of the copy", base[4:]), recipe("r8", 1, "other", "k\nl\nm"),
        recipe("r1", 9, "same date", "z\ny\nx"), recipe("r2", -3, "dated", "k\nl\n m \n\nl"), "null",
    ]
    folder = write_tables(spark, tmp_tables, {"recipe_json": crawl, "recipe_partners": partners})
    got = {tuple(r) for r in run_recipe_catalogue(spark, folder, f"{folder}/out", f"{folder}/bad").collect()}
    assert got == {
        ("r1", "Soup", "r0", 3), ("r0", "Copy", "r0", 3), ("r9", "Copy of the copy", "r0", 3),
        ("r2", "dated", "r2", 2), ("r8", "other", "r2", 2),
        ("r5", "two", "r5", 1), ("r6", "two again", "r6", 1), ("r7", "none", "r7", 1),
    }
    bad = spark.read.parquet(f"{folder}/bad").select("table_name", "line_id", "value").collect()
    assert {tuple(r) for r in bad} == {("recipe_json", 4, "{bad"), ("recipe_partners", 5, "null")}


def test_groups_of_the_tables(spark, sf0001):
    """All pairs of current recipes are compared."""
    from larder.functions.text import ingredient_lines
    from larder.plans.recipe_catalogue import TABLES, current_recipes, recipe_catalogue_job
    from larder.sources.recipes import read_recipes

    parts = [read_recipes(spark, sf0001, t).withColumn("source_rank", F.lit(i)) for i, t in enumerate(TABLES)]
    current = current_recipes(parts[0].unionByName(parts[1])).select("oid", ingredient_lines(F.col("ingredients")).alias("items")).collect()
    sets = {r["oid"]: frozenset(r["items"] or []) for r in current}
    expected = {i: i for i in sets} | plain_components({i: s for i, s in sets.items() if len(s) > 2})
    assert {r["oid"]: r["group_id"] for r in recipe_catalogue_job(spark, sf0001).collect()} == expected
