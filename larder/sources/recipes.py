"""Recipe JSON lines: parsing, validation and the reject side.

A good line holds one JSON object whose keys bind by exact name to
:data:`RECIPE_SCHEMA` (unknown keys ignored, wrong-case keys not bound, a
non-text value in a text field read as its JSON text). A line is *blank* when
it is empty or only white space, and *bad* when it is neither blank nor good:
not one JSON object, or a ``ts.date`` present but not an integer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions.text import blank
from larder.sources.tables import read_table

# The recipe record: every field nullable.
RECIPE_SCHEMA = T.StructType(
    [
        T.StructField("_id", T.StructType([T.StructField("oid", T.StringType())])),
        T.StructField("name", T.StringType()),
        T.StructField("ingredients", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("image", T.StringType()),
        T.StructField("ts", T.StructType([T.StructField("date", T.LongType())])),
        T.StructField("cookTime", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("recipeYield", T.StringType()),
        T.StructField("datePublished", T.StringType()),
        T.StructField("prepTime", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)

# Flat column names of a parsed recipe, in schema order.
RECIPE_COLUMNS = [
    "oid", "name", "ingredients", "url", "image", "ts_date", "cookTime", "source",
    "recipeYield", "datePublished", "prepTime", "description",
]

# Passing options also keeps the optimiser from pruning the parse schema, so
# every line is validated in full whichever fields a report reads.
_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# How the JSON reader prints a number whose text may have been another one.
_REPRINTED = r'^(0|-?[0-9]+[.][0-9]+(E-?[0-9]+)?|"-?Infinity")$'
# The next number of a JSON text. What lies before it, whole strings included, is skipped.
_NEXT_NUMBER = r'\G((?:[^"0-9-]|"(?:[^"\\]|\\.)*+")*+)(-?(?:0|[1-9][0-9]*+)(?:[.][0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=[\s,}\]])'


def _number_as_written(field: str, parsed: Column) -> Column:
    """A number in a text field keeps its text, such as ``1.50``: the few lines
    that may have one are read again with every number in quotes."""
    quoted = F.regexp_replace("value", _NEXT_NUMBER, '$1"$2"')
    again = F.from_json(quoted, T.StructType([RECIPE_SCHEMA[field]]), _OPTIONS)
    return F.when(parsed.rlike(_REPRINTED), again[field]).otherwise(parsed)


def _with_objects(lines: DataFrame, fields: T.StructType) -> DataFrame:
    """``lines`` with ``_all``, the JSON objects in ``value`` and its hash.

    A line is read as the first of two elements of an array; the second holds
    the line's hash. Only a line that is one whole object leaves both in their
    places: text after it breaks the array or ends it early, and a second
    object is a third element. The parse sits in a one-element explode: filters
    on its result cannot be pushed below a generator, so it is done exactly once
    per line instead of once per filter and once per projection.
    """
    value = F.col("value")
    end = F.concat(F.lit(',{"ts":{"date":'), F.xxhash64(value).cast("string"), F.lit("}}]"))
    whole = F.from_json(F.concat(F.lit("["), value, end), T.ArrayType(fields), _OPTIONS)
    return lines.select("*", F.explode(F.array(whole)).alias("_all"))


def _is_single() -> Column:
    """Whether ``_all`` is one object and the hash that closes the line."""
    last = F.get("_all", F.size("_all") - 1)
    closed = last["ts"]["date"] == F.xxhash64("value")
    return F.coalesce((F.size("_all") == 2) & F.get("_all", F.lit(0)).isNotNull() & closed, F.lit(False))


def lines_with_one_object(lines: DataFrame) -> DataFrame:
    """The lines that hold exactly one JSON object, whatever its keys and types."""
    return _with_objects(lines, T.StructType([RECIPE_SCHEMA["ts"]])).where(_is_single()).drop("_all")


def parse_recipe_lines(lines: DataFrame) -> DataFrame:
    """Parse a ``value`` column of recipe JSON lines.

    Keeps every input column and adds ``status`` ('good', 'blank' or 'bad'),
    ``reason`` (bad lines only) and the flat recipe fields of
    :data:`RECIPE_COLUMNS` (null unless good). Of a key given twice the last
    value counts.
    """
    value = F.col("value")
    parsed = _with_objects(lines, RECIPE_SCHEMA)
    r, single = F.get("_all", F.lit(0)), _is_single()
    # A date that is no integer reads as null, like one that is null or absent.
    date_text = F.from_json(value, "ts STRUCT<date: STRING>", _OPTIONS)["ts"]["date"]
    dated = F.when(r["ts"].isNotNull() & r["ts"]["date"].isNull(), date_text.isNull()).otherwise(True)
    text = F.trim(value)
    reason = (
        F.when(text == "null", F.lit("JSON null instead of an object"))
        .when(text.startswith("["), F.lit("JSON array instead of an object"))
        .when(~text.startswith("{"), F.lit("not a JSON object"))
        .when(single, F.lit("ts.date is not an integer"))
        .when(F.size("_all") > 2, F.lit("more than one JSON object"))
        .otherwise(F.lit("malformed JSON object"))
    )
    status = F.when(single & dated, F.lit("good")).when(blank(value), F.lit("blank")).otherwise(F.lit("bad"))
    parsed = parsed.withColumn("status", status)
    good = F.col("status") == "good"
    fields = {
        "oid": r["_id"]["oid"],
        "ts_date": r["ts"]["date"],
        **{c: _number_as_written(c, r[c]) for c in RECIPE_COLUMNS if c not in ("oid", "ts_date")},
    }
    return parsed.select(
        *[c for c in lines.columns],
        "status",
        F.when(F.col("status") == "bad", reason).alias("reason"),
        *[F.when(good, fields[c]).alias(c) for c in RECIPE_COLUMNS],
    )


def good_recipes(parsed: DataFrame) -> DataFrame:
    """Good lines of a parsed recipe table, without the status columns."""
    return parsed.where(F.col("status") == "good").drop("status", "reason", "value")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Bad lines with their line id, raw text and reason."""
    cols = [c for c in ("table_name", "line_id", "arrived_at", "place") if c in parsed.columns]
    return parsed.where(F.col("status") == "bad").select(*cols, "value", "reason")


def read_parsed_recipes(spark: SparkSession, table_dir: str, table: str = "recipe_json") -> DataFrame:
    return parse_recipe_lines(read_table(spark, table_dir, table))


def read_recipes(spark: SparkSession, table_dir: str, table: str = "recipe_json") -> DataFrame:
    """Typed good recipes: ``line_id`` plus :data:`RECIPE_COLUMNS`
    (and ``arrived_at`` for the update feed)."""
    return good_recipes(read_parsed_recipes(spark, table_dir, table))
