"""Reports over the good lines of the recipe crawl.

Good lines follow :mod:`larder.sources.recipes`; bad and blank lines are
ignored and repeated lines count each time. An *ingredient* is one
newline-separated line of ``ingredients`` after NFC, lower case, white-space
collapsing and trimming, with empty results dropped
(:func:`larder.functions.text.ingredient_lines`).
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.durations import duration_minutes
from larder.functions.text import ingredient_lines, item_counts, letter_words, line_count, nfc, normalise_text
from larder.operators.counting import count_by, rank_top
from larder.sources.recipes import (
    RECIPE_COLUMNS,
    RECIPE_SCHEMA,
    lines_with_one_object,
    read_parsed_recipes,
    read_recipes,
    rejected_lines,
    good_recipes,
)
from larder.sources.sinks import write_rejects
from larder.sources.tables import read_table
from larder.plans.oracle_views import INGREDIENTS_CTE, RECIPES_CTE, WHITESPACE_RUN

SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20130701

# A calendar date, alone or followed by a time of day with an optional zone.
_FULL_DATE = r"^\d{4}-\d{2}-\d{2}(T\d{2}(:?\d{2}(:?\d{2}([.,]\d+)?)?)?(Z|[+-]\d{2}(:?\d{2})?)?)?$"


def _year(c: Column) -> Column:
    """First four characters of a publication date; null when shorter."""
    return F.when(F.length(c) >= 4, F.substring(c, 1, 4))


def _with_ingredients(recipes: DataFrame) -> DataFrame:
    return recipes.withColumn("_ings", ingredient_lines(F.col("ingredients")))


# ---------------------------------------------------------------- ingest


def recipe_ingest(spark: SparkSession, table_dir: str) -> DataFrame:
    """The typed recipe table: one row per good line."""
    return read_recipes(spark, table_dir).select("line_id", *RECIPE_COLUMNS)


def run_recipe_ingest(spark: SparkSession, table_dir: str, table_out: str, reject_out: str) -> None:
    """Write the typed recipe table and the bad lines (with line_id and a
    reason). The parse runs once: the parsed lines are staged and both
    outputs read the stage."""
    parsed = read_parsed_recipes(spark, table_dir).where(F.col("status") != "blank")
    staged = parsed.withColumn("value", F.when(F.col("status") == "bad", F.col("value"))).checkpoint()
    good_recipes(staged).select("line_id", *RECIPE_COLUMNS).write.parquet(table_out)
    write_rejects(rejected_lines(staged), reject_out)


# ---------------------------------------------------------------- durations and dates


def cook_time_minutes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Recipes per parsed cook time in minutes; unparseable ones under null."""
    recipes = read_recipes(spark, table_dir)
    return count_by(recipes, duration_minutes(F.col("cookTime")), "minutes")


def time_profile_by_year(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per publication year: recipes and mean parsed cook, prep and total minutes."""
    r = read_recipes(spark, table_dir).select(
        _year(F.col("datePublished")).alias("year"),
        duration_minutes(F.col("cookTime")).alias("cook"),
        duration_minutes(F.col("prepTime")).alias("prep"),
    )
    return (
        r.where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("recipes"),
            F.avg("cook").alias("avg_cook"),
            F.avg("prep").alias("avg_prep"),
            F.avg(F.col("cook") + F.col("prep")).alias("avg_total"),
        )
    )


def publication_month_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Recipes per month of a full YYYY-MM-DD publication date (optionally
    followed by 'T' and a time); all other values under a null month."""
    d = F.col("datePublished")
    day = F.when(d.rlike(_FULL_DATE), F.try_to_date(F.substring(d, 1, 10), "yyyy-MM-dd"))
    return count_by(read_recipes(spark, table_dir), F.trunc(day, "month"), "month")


def year_cook_time_rollup(spark: SparkSession, table_dir: str) -> DataFrame:
    """Recipes per (year, raw cook time), with per-year subtotals (level 1)
    and a grand total (level 0) from one ROLLUP aggregation."""
    r = read_recipes(spark, table_dir).select(
        F.coalesce(_year(F.col("datePublished")), F.lit("none")).alias("year"),
        F.coalesce(F.col("cookTime"), F.lit("none")).alias("cook_time"),
    )
    g = r.rollup("year", "cook_time").agg(F.count(F.lit(1)).alias("n"), F.grouping_id().alias("_g"))
    level = F.when(F.col("_g") == 0, 2).when(F.col("_g") == 1, 1).otherwise(0).cast("int")
    return g.select("year", "cook_time", level.alias("level"), "n")


# ---------------------------------------------------------------- ingredients


def ingredient_frequency(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per ingredient: recipes using it at least once, and all mentions.

    Each recipe emits one row per distinct ingredient with its local count,
    so the shuffle carries (ingredient, 1, mentions) partial sums only.
    """
    r = read_recipes(spark, table_dir)
    per_recipe = r.select(F.explode(item_counts(ingredient_lines(F.col("ingredients")))).alias("e"))
    return per_recipe.groupBy(F.col("e.item").alias("ingredient")).agg(
        F.count(F.lit(1)).alias("recipes"), F.sum("e.n").cast("long").alias("mentions")
    )


def top_ingredients(spark: SparkSession, table_dir: str) -> DataFrame:
    """The 25 normalised ingredients used by the most recipes, ranked (ties by ingredient)."""
    freq = ingredient_frequency(spark, table_dir)
    ranked = rank_top(freq, [F.col("recipes").desc(), F.col("ingredient").asc()], 25)
    return ranked.select("rank", "ingredient", "recipes")


def ingredient_pairs_top(spark: SparkSession, table_dir: str) -> DataFrame:
    """The 100 ingredient pairs found together in the most recipes.

    Pairs are generated inside each recipe from its sorted distinct set
    (bounded by that recipe's size) and counted with map-side partial sums.
    """
    r = read_recipes(spark, table_dir).select(F.array_sort(F.array_distinct(ingredient_lines(F.col("ingredients")))).alias("s"))
    pairs = r.select(
        F.explode(
            F.flatten(
                F.transform(
                    "s",
                    lambda x, i: F.transform(
                        F.slice("s", i + 2, F.greatest(F.size("s") - i - 1, F.lit(0))),
                        lambda y: F.struct(x.alias("first"), y.alias("second")),
                    ),
                )
            )
        ).alias("p")
    ).select("p.first", "p.second")
    counts = pairs.groupBy("first", "second").agg(F.count(F.lit(1)).alias("recipes"))
    ranked = rank_top(counts, [F.col("recipes").desc(), F.col("first"), F.col("second")], 100)
    return ranked.select("rank", "first", "second", "recipes")


def heavy_ingredients_approx(spark: SparkSession, table_dir: str, share: float = 0.01) -> DataFrame:
    """Ingredients making up at least ``share`` of all ingredient mentions.

    Counts are exact (a distributed keyed count with map-side combining), so
    every heavy ingredient is reported with its true count; the total is a
    scalar subquery over the counts, whose shuffle both readers share.
    """
    ings = _with_ingredients(read_recipes(spark, table_dir)).select(F.explode("_ings").alias("ingredient"))
    counts = ings.groupBy("ingredient").agg(F.count(F.lit(1)).alias("est"))
    total = counts.agg(F.sum("est")).scalar()
    return counts.where(F.col("est") >= F.lit(share) * total)


def distinct_ingredients_approx(spark: SparkSession, table_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct ingredients (0.5% standard error),
    and the exact number of good lines, in one pass."""
    r = _with_ingredients(read_recipes(spark, table_dir))
    e = r.select(F.posexplode_outer("_ings").alias("pos", "ingredient"))
    return e.agg(
        F.approx_count_distinct("ingredient", 0.005).cast("long").alias("distinct_ingredients"),
        F.sum(F.when(F.col("pos").isNull() | (F.col("pos") == 0), 1).otherwise(0)).cast("long").alias("recipes"),
    )


def ingredient_count_quantiles_approx(spark: SparkSession, table_dir: str) -> DataFrame:
    """Approximate quantiles of ingredient line counts (Greenwald-Khanna
    sketches merged across tasks)."""
    qs = [0.5, 0.9, 0.99, 0.999]
    r = read_recipes(spark, table_dir).where(F.col("ingredients").isNotNull())
    vals = r.agg(F.percentile_approx(line_count(F.col("ingredients")), qs, 10000).alias("v"))
    return vals.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("value"))).alias("z")
    ).select(F.col("z.q").cast("double").alias("q"), F.col("z.value").cast("int").alias("value"))


# ---------------------------------------------------------------- names and sources


def name_counts_top(spark: SparkSession, table_dir: str) -> DataFrame:
    """The 20 most frequent names with their share of named good lines."""
    named = read_recipes(spark, table_dir).where(F.col("name").isNotNull())
    # The total comes from the counts, whose shuffle both readers share.
    counts = count_by(named, F.col("name"), "name")
    total = counts.agg(F.sum("n")).scalar()
    ranked = rank_top(counts, [F.col("n").desc(), F.col("name")], 20)
    return ranked.select("rank", "name", "n", (F.col("n") / total).alias("share"))


def distinct_names_per_year_approx(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per publication year: exact good lines and a HyperLogLog++ estimate of distinct names."""
    r = read_recipes(spark, table_dir).withColumn("year", _year(F.col("datePublished")))
    return (
        r.where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("recipes"),
            F.approx_count_distinct("name", 0.01).cast("long").alias("names"),
        )
    )


def recipes_per_source(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per source site ('none' when absent): good lines, distinct recipe ids and lines with a cook time."""
    r = read_recipes(spark, table_dir)
    cook = F.col("cookTime")
    return r.groupBy(F.coalesce(F.col("source"), F.lit("none")).alias("source")).agg(
        F.count(F.lit(1)).alias("recipes"),
        F.countDistinct("oid").alias("oids"),
        F.count(F.when(cook.isNotNull() & (cook != ""), 1)).alias("with_cook_time"),
    )


def recipe_field_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per schema field: missing (absent or null), empty (''), blank (only
    white space) and filled counts, from one aggregation over the crawl."""
    r = read_recipes(spark, table_dir)
    fields = [("_id.oid", "oid")] + [
        ("ts.date" if c == "ts_date" else c, c) for c in RECIPE_COLUMNS if c != "oid"
    ]
    aggs = []
    for label, c in fields:
        col = F.col(c)
        s = col.cast("string")
        is_missing = col.isNull()
        is_empty = s == ""
        is_blank = (s != "") & s.rlike(r"(?U)^\s+$")
        for kind, cond in (("missing", is_missing), ("empty", is_empty), ("blank", is_blank)):
            aggs.append(F.count(F.when(cond, 1)).alias(f"{kind}|{label}"))
        aggs.append(F.count(F.lit(1)).alias(f"total|{label}"))
    wide = r.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(label).alias("field"),
                F.col(f"`missing|{label}`").alias("missing"),
                F.col(f"`empty|{label}`").alias("empty"),
                F.col(f"`blank|{label}`").alias("blank"),
                (
                    F.col(f"`total|{label}`")
                    - F.col(f"`missing|{label}`")
                    - F.col(f"`empty|{label}`")
                    - F.col(f"`blank|{label}`")
                ).alias("filled"),
            )
            for label, _ in fields
        ]
    )
    return wide.select(F.inline(rows))


def recipe_unknown_keys(spark: SparkSession, table_dir: str) -> DataFrame:
    """Top-level JSON keys the recipe schema does not know, per table, with
    the number of lines carrying each (names compared case-sensitively)."""
    known = [f.name for f in RECIPE_SCHEMA.fields]
    parts = []
    for table in ("recipe_json", "recipe_updates"):
        lines = lines_with_one_object(read_table(spark, table_dir, table, "value"))
        keys = F.array_distinct(F.json_object_keys(F.col("value")))
        parts.append(lines.select(F.lit(table).alias("table_name"), F.explode(keys).alias("json_key")))
    union = parts[0].unionAll(parts[1])
    return (
        union.where(~F.col("json_key").isin(known))
        .groupBy("table_name", "json_key")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


# ---------------------------------------------------------------- sampling and duplicates


def recipe_sample_by_year(
    spark: SparkSession, table_dir: str, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Bernoulli sample of good lines with the same probability in every
    publication year. The draw is a hash of ``(seed, line_id)``, so a seed
    gives the same sample however the data is partitioned or retried."""
    r = read_recipes(spark, table_dir)
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("line_id")), F.lit(1_000_000))
    kept = r.where(draw < int(round(fraction * 1_000_000)))
    return kept.select(
        "line_id", F.coalesce(_year(F.col("datePublished")), F.lit("none")).alias("year"), "name"
    )


def recipe_exact_duplicate_groups(spark: SparkSession, table_dir: str) -> DataFrame:
    """Groups of two or more lines that are the same recipe after
    normalising the name and the sorted ingredient list."""
    r = read_recipes(spark, table_dir).where(F.col("name").isNotNull() & F.col("ingredients").isNotNull())
    keyed = r.select(
        normalise_text(F.col("name")).alias("name_key"),
        F.array_sort(ingredient_lines(F.col("ingredients"))).alias("ing_key"),
        "oid",
        "line_id",
    )
    g = keyed.groupBy("name_key", "ing_key").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("oid").alias("oids"),
        F.min("line_id").alias("first_line_id"),
    )
    return g.where(F.col("lines") >= 2).select("name_key", "first_line_id", "lines", "oids")


# ---------------------------------------------------------------- search


def recipe_term_index(spark: SparkSession, table_dir: str) -> DataFrame:
    """Inverted index ``(term, line_id, hits)`` over ingredient words.

    ``(term, line_id)`` is unique within one recipe, so the index is built
    per row with no shuffle.
    """
    r = read_recipes(spark, table_dir).where(F.col("ingredients").isNotNull())
    w = r.select("line_id", F.explode(item_counts(letter_words(F.col("ingredients")))).alias("e"))
    return w.select(F.col("e.item").alias("term"), "line_id", F.col("e.n").alias("hits"))


TERM_BUCKETS = 64


def run_recipe_term_index(spark: SparkSession, table_dir: str, out: str, buckets: int = TERM_BUCKETS) -> None:
    """Write the index hash-partitioned by term (``term_bucket`` folders,
    files sorted by term), so a lookup reads one bucket."""
    idx = recipe_term_index(spark, table_dir).withColumn(
        "term_bucket", F.pmod(F.xxhash64("term"), F.lit(buckets)).cast("int")
    )
    (
        idx.repartition("term_bucket")
        .sortWithinPartitions("term", "line_id")
        .write.partitionBy("term_bucket")
        .parquet(out)
    )


def lookup_term(spark: SparkSession, index_path: str, term: str, buckets: int = TERM_BUCKETS) -> DataFrame:
    """Recipes containing ``term`` from a written index (reads one bucket)."""
    idx = spark.read.parquet(index_path)
    bucket = spark.range(1).select(F.pmod(F.xxhash64(F.lit(term)), F.lit(buckets))).first()[0]
    return idx.where((F.col("term_bucket") == bucket) & (F.col("term") == term)).drop("term_bucket")


def fold_term(term: str) -> str:
    return unicodedata.normalize("NFC", term).lower()


def recipe_search_terms(
    spark: SparkSession, table_dir: str, terms: tuple[str, ...] = ("tomato", "onion", "salt")
) -> DataFrame:
    """Good lines whose ingredients hold every term as a whole word (Unicode
    letters, case-folded); ``matched`` = ingredient lines holding any term."""
    folded = [fold_term(t) for t in terms]
    tl = F.array(*[F.lit(t) for t in folded])
    r = read_recipes(spark, table_dir).where(F.col("ingredients").isNotNull())
    lines = r.select(
        "line_id",
        "name",
        F.transform(
            F.split(F.lower(nfc(F.col("ingredients"))), "\n", -1),
            lambda ln: F.regexp_extract_all(ln, F.lit(r"\p{L}+"), 0),
        ).alias("lw"),
    )
    words = F.flatten("lw")
    every = F.forall(tl, lambda t: F.array_contains(words, t))
    matched = F.size(F.filter("lw", lambda ws: F.arrays_overlap(ws, tl)))
    return lines.where(every).select("line_id", "name", matched.cast("int").alias("matched"))


# ---------------------------------------------------------------- ingredient parsing

# Units of measure recognised after the quantity, singular and plural forms.
UNITS = (
    "teaspoon", "teaspoons", "tsp", "tablespoon", "tablespoons", "tbsp", "cup", "cups",
    "ounce", "ounces", "oz", "pound", "pounds", "lb", "lbs", "g", "gram", "grams", "kg",
    "ml", "l", "liter", "liters", "litre", "litres", "clove", "cloves", "pinch", "pinches",
    "can", "cans", "bunch", "bunches", "slice", "slices", "dash", "dashes", "package", "packages",
    "stick", "sticks", "sprig", "sprigs", "quart", "quarts", "pint", "pints",
)

# Single-character fractions and what they stand for.
FRACTIONS = {"½": "1/2", "⅓": "1/3", "⅔": "2/3", "¼": "1/4", "¾": "3/4", "⅛": "1/8", "⅜": "3/8", "⅝": "5/8", "⅞": "7/8"}

_ONE = "[" + "".join(FRACTIONS) + "]"
_NUMBER = rf"(?:\d+\s+\d+/\d+|\d+/\d+|\d+\s*{_ONE}|{_ONE}|\d+(?:\.\d+)?)"


def _number_value(written: Column) -> Column:
    """The value of a number such as '2', '1.5', '1 1/2' or '1½'; null for none and for '1/0'."""
    for sign, plain in FRACTIONS.items():
        written = F.replace(written, F.lit(sign), F.lit(f" {plain}"))
    written = F.trim(written)
    whole = F.regexp_extract(written, r"^(\d+(?:\.\d+)?)(?:\s|$)", 1).try_cast("double")
    over = [F.regexp_extract(written, r"(\d+)/(\d+)$", i).try_cast("double") for i in (1, 2)]
    part = F.when(written.contains("/"), F.try_divide(*over)).otherwise(0.0)
    return F.when(written != "", F.coalesce(whole, F.lit(0.0)) + part)


def ingredient_quantities(recipes: DataFrame) -> DataFrame:
    """Split every ingredient line of ``recipes(line_id, ingredients)``.

    One row per raw ingredient line that is not blank (``position`` from 1):
    ``quantity`` as written ('1 1/2', '2-3'), ``amount`` its numeric value and
    ``amount_to`` the upper end of a range, ``size`` a bracketed size after it
    ('14 ounce'), ``unit`` when the next word is a known unit, ``food`` the
    rest up to a comma or parenthesis, and ``note`` what follows ('chopped').
    """
    unit_alt = "|".join(sorted(UNITS, key=len, reverse=True))
    pattern = (
        rf"^\s*(?:(({_NUMBER})(?:\s*(?:-|–|to\b)\s*({_NUMBER}))?)\s*(?:\(([^)]*)\)\s*)?)?"
        rf"(?:(?i)({unit_alt})\b\.?\s+)?([^,(]*?)\s*(?:[,(]\s*(.*?)\)?\s*)?$"
    )
    lines = recipes.where(F.col("ingredients").isNotNull()).select(
        "line_id", F.posexplode(F.split(F.col("ingredients"), "\n", -1)).alias("pos", "raw")
    )
    lines = lines.where(F.trim(F.col("raw")) != "")

    def part(i: int) -> Column:
        found = F.trim(F.regexp_extract("raw", pattern, i))
        return F.when(found != "", found)

    return lines.select(
        "line_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        "raw",
        part(1).alias("quantity"),
        _number_value(part(2)).alias("amount"),
        _number_value(part(3)).alias("amount_to"),
        part(4).alias("size"),
        F.lower(part(5)).alias("unit"),
        part(6).alias("food"),
        part(7).alias("note"),
    )


def ingredient_quantities_parse(spark: SparkSession, table_dir: str) -> DataFrame:
    """Quantity, unit, food and note of every ingredient line of the crawl."""
    return ingredient_quantities(read_recipes(spark, table_dir))


# ---------------------------------------------------------------- DuckDB statements of the reports


RECIPE_TABLE_SQL = (
    RECIPES_CTE
    + "SELECT line_id, oid, name, ingredients, url, image, ts_date, cookTime, source, recipeYield, "
    "datePublished, prepTime, description FROM recipes"
)

_DURATION_RE = "'^P(?:(\\d+)D)?T(?:(\\d+)H)?(?:(\\d+)M)?(?:(\\d+)S)?$'"


def _minutes_sql(field: str) -> str:
    s = f"upper(regexp_replace({field}, '^\\s+|\\s+$', '', 'g'))"
    part = lambda i: f"coalesce(TRY_CAST(regexp_extract({s}, {_DURATION_RE}, {i}) AS BIGINT), 0)"
    return (
        f"CASE WHEN regexp_matches({s}, {_DURATION_RE}) AND regexp_matches({s}, '\\d') "
        f"THEN ({part(1)} * 86400 + {part(2)} * 3600 + {part(3)} * 60 + {part(4)}) / 60.0 END"
    )


COOK_TIME_MINUTES_SQL = (
    RECIPES_CTE + f"SELECT CAST({_minutes_sql('cookTime')} AS DOUBLE) AS minutes, count(*) AS n FROM recipes GROUP BY 1"
)
TIME_PROFILE_BY_YEAR_SQL = (
    RECIPES_CTE
    + f", t AS (SELECT substring(datePublished, 1, 4) AS year, {_minutes_sql('cookTime')} AS cook, "
    f"{_minutes_sql('prepTime')} AS prep FROM recipes WHERE length(datePublished) >= 4) "
    "SELECT year, count(*) AS recipes, avg(cook) AS avg_cook, avg(prep) AS avg_prep, avg(cook + prep) AS avg_total "
    "FROM t GROUP BY year"
)
PUBLICATION_MONTH_COUNTS_SQL = (
    RECIPES_CTE
    + f", m AS (SELECT CASE WHEN regexp_matches(datePublished, '{_FULL_DATE}') "
    "THEN date_trunc('month', CAST(try_strptime(substring(datePublished, 1, 10), '%Y-%m-%d') AS DATE)) END AS month "
    "FROM recipes) SELECT CAST(month AS DATE) AS month, count(*) AS n FROM m GROUP BY 1"
)
YEAR_COOK_TIME_ROLLUP_SQL = (
    RECIPES_CTE
    + ", t AS (SELECT CASE WHEN length(datePublished) >= 4 THEN substring(datePublished, 1, 4) ELSE 'none' END AS year, "
    "coalesce(cookTime, 'none') AS cook_time FROM recipes) "
    "SELECT year, cook_time, CAST(2 - grouping(year) - grouping(cook_time) AS INTEGER) AS level, count(*) AS n "
    "FROM t GROUP BY ROLLUP (year, cook_time)"
)
RECIPES_PER_SOURCE_SQL = (
    RECIPES_CTE
    + "SELECT coalesce(source, 'none') AS source, count(*) AS recipes, count(DISTINCT oid) AS oids, "
    "count(*) FILTER (WHERE cookTime IS NOT NULL AND cookTime <> '') AS with_cook_time FROM recipes GROUP BY 1"
)
NAME_COUNTS_TOP_SQL = (
    RECIPES_CTE
    + ", c AS (SELECT name, count(*) AS n FROM recipes WHERE name IS NOT NULL GROUP BY name), "
    "t AS (SELECT sum(n) AS total FROM c) "
    "SELECT CAST(row_number() OVER (ORDER BY n DESC, name) AS INTEGER) AS rank, name, n, n / total AS share "
    "FROM c, t ORDER BY n DESC, name LIMIT 20"
)
RECIPE_UNKNOWN_KEYS_SQL = """
WITH k AS (
  SELECT 'recipe_json' AS table_name, line_id, unnest(list_distinct(json_keys(value))) AS json_key
  FROM recipe_json WHERE json_valid(value) AND json_type(value) = 'OBJECT'
  UNION ALL
  SELECT 'recipe_updates', line_id, unnest(list_distinct(json_keys(value)))
  FROM recipe_updates WHERE json_valid(value) AND json_type(value) = 'OBJECT'
)
SELECT table_name, json_key, count(*) AS lines FROM k
WHERE json_key NOT IN ('_id', 'name', 'ingredients', 'url', 'image', 'ts', 'cookTime', 'source',
                       'recipeYield', 'datePublished', 'prepTime', 'description')
GROUP BY table_name, json_key
"""

INGREDIENT_FREQUENCY_SQL = (
    RECIPES_CTE
    + INGREDIENTS_CTE
    + "SELECT ingredient, count(DISTINCT line_id) AS recipes, count(*) AS mentions FROM ingr GROUP BY 1"
)
TOP_INGREDIENTS_SQL = (
    RECIPES_CTE
    + INGREDIENTS_CTE
    + ", c AS (SELECT ingredient, count(DISTINCT line_id) AS recipes FROM ingr GROUP BY 1) "
    "SELECT CAST(row_number() OVER (ORDER BY recipes DESC, ingredient) AS INTEGER) AS rank, ingredient, recipes "
    "FROM c ORDER BY recipes DESC, ingredient LIMIT 25"
)
EXACT_DUPLICATE_GROUPS_SQL = (
    RECIPES_CTE
    + INGREDIENTS_CTE
    + ", k AS (SELECT r.line_id, r.oid, "
    f"trim(regexp_replace(lower(nfc_normalize(r.name)), '{WHITESPACE_RUN}', ' ', 'g')) AS name_key, "
    "(SELECT list_sort(list(i.ingredient)) FROM ingr i WHERE i.line_id = r.line_id) AS ing_key "
    "FROM recipes r WHERE r.name IS NOT NULL AND r.ingredients IS NOT NULL) "
    "SELECT name_key, min(line_id) AS first_line_id, count(*) AS lines, count(DISTINCT oid) AS oids FROM k "
    "GROUP BY name_key, coalesce(ing_key, []) HAVING count(*) >= 2"
)
# Recipe fields by report label and parsed column.
_PROFILE_FIELDS = [
    ("_id.oid", "oid"), ("name", "name"), ("ingredients", "ingredients"), ("url", "url"), ("image", "image"),
    ("ts.date", "ts_date"), ("cookTime", "cookTime"), ("source", "source"), ("recipeYield", "recipeYield"),
    ("datePublished", "datePublished"), ("prepTime", "prepTime"), ("description", "description"),
]
FIELD_PROFILE_SQL = (
    RECIPES_CTE
    + " , f AS ("
    + " UNION ALL ".join(f"SELECT '{label}' AS field, CAST({col} AS VARCHAR) AS v FROM recipes" for label, col in _PROFILE_FIELDS)
    + ") SELECT field, count(*) FILTER (WHERE v IS NULL) AS missing, count(*) FILTER (WHERE v = '') AS empty, "
    f"count(*) FILTER (WHERE v <> '' AND regexp_matches(v, '^{WHITESPACE_RUN}$')) AS blank, "
    f"count(*) FILTER (WHERE v IS NOT NULL AND v <> '' AND NOT regexp_matches(v, '^{WHITESPACE_RUN}$')) AS filled "
    "FROM f GROUP BY field"
)
