"""Ingredient, sketch and sampling reports against exact computations in
plain Python over the same good lines."""

from __future__ import annotations

import collections
import itertools
import math
import re
import unicodedata

import pytest

from larder.plans import recipe_analytics as A
from larder.plans import recipe_similarity as SIM
from larder.sources.recipes import read_recipes
from tests.conftest import write_tables


def norm_lines(ingredients: str | None) -> list[str]:
    if ingredients is None:
        return []
    out = []
    for ln in unicodedata.normalize("NFC", ingredients).lower().split("\n"):
        ln = re.sub(r"\s+", " ", ln).strip()
        if ln:
            out.append(ln)
    return out


@pytest.fixture(scope="module")
def good(spark, sf001):
    return read_recipes(spark, sf001).collect()


def test_ingredient_frequency_and_top(spark, sf001, good):
    recipes, mentions = collections.Counter(), collections.Counter()
    for r in good:
        ls = norm_lines(r.ingredients)
        mentions.update(ls)
        recipes.update(set(ls))
    got = {r.ingredient: (r.recipes, r.mentions) for r in A.ingredient_frequency(spark, sf001).collect()}
    assert got == {k: (recipes[k], mentions[k]) for k in recipes}
    top = [(r.rank, r.ingredient, r.recipes) for r in A.top_ingredients(spark, sf001).orderBy("rank").collect()]
    want = sorted(recipes.items(), key=lambda kv: (-kv[1], kv[0]))[:25]
    assert top == [(i + 1, k, v) for i, (k, v) in enumerate(want)]


def test_ingredient_pairs_top(spark, sf001, good):
    pairs = collections.Counter()
    for r in good:
        s = sorted(set(norm_lines(r.ingredients)))
        pairs.update(itertools.combinations(s, 2))
    want = sorted(pairs.items(), key=lambda kv: (-kv[1], kv[0]))[:100]
    got = [(r.rank, r.first, r.second, r.recipes) for r in A.ingredient_pairs_top(spark, sf001).orderBy("rank").collect()]
    assert got == [(i + 1, a, b, n) for i, ((a, b), n) in enumerate(want)]


def test_sketches_within_bounds(spark, sf001, good):
    distinct = len({x for r in good for x in norm_lines(r.ingredients)})
    row = A.distinct_ingredients_approx(spark, sf001).first()
    assert row.recipes == len(good)
    assert abs(row.distinct_ingredients - distinct) <= 0.02 * distinct

    counts = sorted(
        (0 if r.ingredients.strip("\n") == "" and r.ingredients != "" else len(r.ingredients.rstrip("\n").split("\n")))
        for r in good
        if r.ingredients is not None
    )
    n = len(counts)
    for q, value in A.ingredient_count_quantiles_approx(spark, sf001).collect():
        lo = sum(1 for c in counts if c < value)
        hi = sum(1 for c in counts if c <= value)
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n

    mentions = collections.Counter(x for r in good for x in norm_lines(r.ingredients))
    m = sum(mentions.values())
    heavy = {r.ingredient: r.est for r in A.heavy_ingredients_approx(spark, sf001).collect()}
    assert {k for k, v in mentions.items() if v >= 0.01 * m} <= set(heavy)
    assert all(mentions[k] >= 0.009 * m and abs(v - mentions[k]) <= 0.001 * m for k, v in heavy.items())


def test_sample_is_stable_and_within_bounds(spark, sf001, good):
    first = A.recipe_sample_by_year(spark, sf001, fraction=0.2).collect()
    again = A.recipe_sample_by_year(spark, sf001, fraction=0.2).collect()
    assert sorted(first) == sorted(again)
    per_year = collections.Counter(
        (r.datePublished[:4] if r.datePublished is not None and len(r.datePublished) >= 4 else "none") for r in good
    )
    kept = collections.Counter(r.year for r in first)
    for year, n in per_year.items():
        assert abs(kept[year] - 0.2 * n) <= 4 * math.sqrt(0.16 * n) + 1


def test_field_profile_sums_to_good_lines(spark, sf001, good):
    for r in A.recipe_field_profile(spark, sf001).collect():
        assert r.missing + r.empty + r.blank + r.filled == len(good)


def test_exact_duplicate_groups(spark, sf001, good):
    groups = collections.defaultdict(list)
    for r in good:
        if r.name is None or r.ingredients is None:
            continue
        key = (re.sub(r"\s+", " ", unicodedata.normalize("NFC", r.name).lower()).strip(), tuple(sorted(norm_lines(r.ingredients))))
        groups[key].append(r)
    want = sorted(
        (k[0], min(x.line_id for x in g), len(g), len({x.oid for x in g if x.oid is not None}))
        for k, g in groups.items()
        if len(g) >= 2
    )
    got = sorted(tuple(r) for r in A.recipe_exact_duplicate_groups(spark, sf001).collect())
    assert got == want


def test_term_index_and_search(spark, sf001, good):
    idx = {(r.term, r.line_id): r.hits for r in A.recipe_term_index(spark, sf001).collect()}
    want = {}
    for r in good:
        if r.ingredients is None:
            continue
        for w in re.findall(r"[^\W\d_]+", unicodedata.normalize("NFC", r.ingredients).lower()):
            want[(w, r.line_id)] = want.get((w, r.line_id), 0) + 1
    assert idx == want
    terms = ("tomato", "onion", "salt")
    got = {r.line_id: r.matched for r in A.recipe_search_terms(spark, sf001, terms).collect()}
    expect = {}
    for r in good:
        if r.ingredients is None:
            continue
        lines = [set(re.findall(r"[^\W\d_]+", ln)) for ln in unicodedata.normalize("NFC", r.ingredients).lower().split("\n")]
        if all(any(t in ws for ws in lines) for t in terms):
            expect[r.line_id] = sum(1 for ws in lines if ws & set(terms))
    assert got == expect


def test_near_duplicates_on_made_up_copies(spark, tmp_tables):
    """Made-up recipes: three copies of one ingredient set under different
    ids, one near copy (Jaccard 0.8), one unrelated recipe, and a line with
    too few ingredients."""
    base = [f"item {i}" for i in range(9)]

    def line(oid, items):
        return '{"_id":{"oid":"%s"},"ingredients":"%s"}' % (oid, "\\n".join(items))

    lines = [
        line("a", base), line("b", base), line("c", [x.upper() for x in base]),
        line("d", base[:8] + ["other"]),          # 8 shared of 10: 0.8
        line("e", [f"thing {i}" for i in range(9)]),
        line("f", base[:2]),
        line("a", base),                          # a repeated line, same id
    ]
    folder = write_tables(spark, tmp_tables, {"recipe_json": lines})
    got = {(r.oid_a, r.oid_b): round(r.jaccard, 6) for r in SIM.recipe_near_duplicates(spark, folder).collect()}
    assert got == {
        ("a", "b"): 1.0, ("a", "c"): 1.0, ("b", "c"): 1.0,
        ("a", "d"): 0.8, ("b", "d"): 0.8, ("c", "d"): 0.8,
    }


def test_quantity_parse(spark, tmp_tables):
    # A made-up ingredient list: mixed fraction, bare count, note only, fraction.
    lines = ['{"ingredients":"1 1/2 cups flour, sifted\\n2 eggs\\nsalt (optional)\\n3/4 teaspoon salt"}']
    folder = write_tables(spark, tmp_tables, {"recipe_json": lines})
    got = [
        (r.quantity, r.amount, r.unit, r.food, r.note)
        for r in A.ingredient_quantities_parse(spark, folder).orderBy("position").collect()
    ]
    assert got == [
        ("1 1/2", 1.5, "cups", "flour", "sifted"),
        ("2", 2.0, None, "eggs", None),
        (None, None, None, "salt", "optional"),
        ("3/4", 0.75, "teaspoon", "salt", None),
    ]


def test_text_and_rating_sketches_within_bounds(spark, sf001):
    from larder.plans import movie_jobs, text_jobs
    from larder.functions.text import space_tokens, utf16_length
    from pyspark.sql import functions as F

    words = spark.read.parquet(f"{sf001}/text_lines.parquet").select(F.explode(space_tokens(F.col("value"))).alias("w"))
    exact = words.agg(F.count(F.lit(1)), F.countDistinct("w")).first()
    got = text_jobs.distinct_words_approx(spark, sf001).first()
    assert got.words == exact[0] and abs(got.distinct_words - exact[1]) <= 0.02 * exact[1]
    lens = sorted(r[0] for r in words.select(utf16_length(F.col("w"))).collect())
    n = len(lens)
    for q, value in text_jobs.word_length_quantiles_approx(spark, sf001).collect():
        lo = sum(1 for x in lens if x < value)
        hi = sum(1 for x in lens if x <= value)
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
    cur = movie_jobs._current(spark, sf001)
    counts = sorted(r[1] for r in cur.groupBy("movie_id").count().collect())
    users = cur.select("user_id").distinct().count()
    d = movie_jobs.movie_rating_distribution_approx(spark, sf001).first()
    m = len(counts)
    assert d.movies == m and abs(d.raters - users) <= 0.02 * users
    for q, value in ((0.5, d.median_count), (0.9, d.p90_count)):
        lo = sum(1 for x in counts if x < value)
        hi = sum(1 for x in counts if x <= value)
        assert lo - 0.01 * m <= q * m <= hi + 0.01 * m


def test_distinct_names_per_year(spark, sf001, good):
    names = collections.defaultdict(set)
    lines = collections.Counter()
    for r in good:
        if r.datePublished is not None and len(r.datePublished) >= 4:
            y = r.datePublished[:4]
            lines[y] += 1
            if r.name is not None:
                names[y].add(r.name)
    for r in A.distinct_names_per_year_approx(spark, sf001).collect():
        assert r.recipes == lines[r.year]
        assert abs(r.names - len(names[r.year])) <= 0.03 * len(names[r.year])
