"""Word statistics over plain-text lines (``text_lines``).

Words are the pieces of a line split on U+0020 only, empty pieces dropped:
tabs, no-break spaces and punctuation stay inside words, and nothing is
case-folded unless a report says so. Lengths are UTF-16 code units, so a
character outside the basic plane counts 2.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.text import item_counts, nfc, script_of_first_letter, space_tokens, utf16_length
from larder.operators.counting import count_by, rank_top
from larder.sources.sinks import as_text, key_value_lines, write_text
from larder.sources.tables import read_table
from larder.plans.oracle_views import UTF16_LENGTH_SQL, WORDS_CTE


def _lines(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "text_lines", "line_id", "value")


def tokenize(lines: DataFrame) -> DataFrame:
    """One row per word occurrence: ``line_id, pos`` (1-based), ``token``."""
    return lines.select("line_id", F.posexplode(space_tokens(F.col("value"))).alias("pos", "token")).select(
        "line_id", (F.col("pos") + 1).cast("int").alias("pos"), "token"
    )


def _words(spark: SparkSession, table_dir: str) -> DataFrame:
    return _lines(spark, table_dir).select(F.explode(space_tokens(F.col("value"))).alias("word"))


def word_length_histogram(lines: DataFrame) -> DataFrame:
    words = lines.select(F.explode(space_tokens(F.col("value"))).alias("w"))
    return count_by(words, utf16_length(F.col("w")), "word_length")


def word_length_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Word occurrences per word length."""
    return word_length_histogram(_lines(spark, table_dir))


def run_word_length_job(spark: SparkSession, table_dir: str, out_dir: str) -> None:
    """Write ``word_length<TAB>n`` lines sorted numerically."""
    hist = word_length_job(spark, table_dir)
    write_text(key_value_lines(hist, as_text(F.col("word_length")), as_text(F.col("n")), [F.col("word_length")]), out_dir)


def text_tokens(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per word occurrence: line, 1-based position, word and its UTF-16 length."""
    t = tokenize(_lines(spark, table_dir))
    return t.withColumn("len16", utf16_length(F.col("token")))


def word_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Occurrences and distinct lines per word (compared by code points).

    Each line contributes one row per distinct word with its local count, so
    the distinct-line count needs no second shuffle.
    """
    per_line = _lines(spark, table_dir).select(F.explode(item_counts(space_tokens(F.col("value")))).alias("e"))
    return per_line.groupBy(F.col("e.item").alias("word")).agg(
        F.sum("e.n").cast("long").alias("n"), F.count(F.lit(1)).alias("lines")
    )


def top_words(spark: SparkSession, table_dir: str) -> DataFrame:
    """The 100 most frequent words after NFC and full lower case. Words are
    counted as written first, so that each spelling is normalised once."""
    written = count_by(_words(spark, table_dir), F.col("word"), "word")
    counts = written.groupBy(F.lower(nfc(F.col("word"))).alias("word")).agg(F.sum("n").alias("n"))
    return rank_top(counts, [F.col("n").desc(), F.col("word")], 100).select("rank", "word", "n")


def longest_words(spark: SparkSession, table_dir: str) -> DataFrame:
    """The 20 longest distinct words by UTF-16 length, ties by word."""
    counts = count_by(_words(spark, table_dir), F.col("word"), "word").withColumn(
        "len16", utf16_length(F.col("word"))
    )
    return rank_top(counts, [F.col("len16").desc(), F.col("word")], 20).select("rank", "word", "len16", "n")


def word_bigram_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Adjacent word pairs within a line and their counts."""
    w = _lines(spark, table_dir).select(space_tokens(F.col("value")).alias("w"))
    pairs = w.select(
        F.explode(F.arrays_zip(F.slice("w", 1, F.greatest(F.size("w") - 1, F.lit(0))), F.slice("w", 2, F.greatest(F.size("w"), F.lit(1))))).alias("p")
    )
    pairs = pairs.select(F.col("p")["0"].alias("first"), F.col("p")["1"].alias("second")).where(
        F.col("second").isNotNull()
    )
    return pairs.groupBy("first", "second").agg(F.count(F.lit(1)).alias("n"))


def distinct_words_approx(spark: SparkSession, table_dir: str) -> DataFrame:
    """Exact word occurrences and a HyperLogLog++ distinct-word estimate."""
    return _words(spark, table_dir).agg(
        F.count(F.lit(1)).alias("words"),
        F.approx_count_distinct("word", 0.005).cast("long").alias("distinct_words"),
    )


def word_length_quantiles_approx(spark: SparkSession, table_dir: str) -> DataFrame:
    """Approximate quartiles and 99th percentile of word length in UTF-16 units."""
    qs = [0.25, 0.5, 0.75, 0.99]
    lens = _words(spark, table_dir).select(utf16_length(F.col("word")).alias("l"))
    v = lens.agg(F.percentile_approx("l", qs, 10000).alias("v"))
    return v.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("value"))).alias("z")
    ).select(F.col("z.q").cast("double").alias("q"), F.col("z.value").cast("int").alias("value"))


def text_line_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """Lines, blank lines, words, UTF-16 characters, most words in a line
    and distinct lines of the corpus."""
    lines = _lines(spark, table_dir).select(
        "value", F.size(space_tokens(F.col("value"))).alias("nw"), utf16_length(F.col("value")).alias("c16")
    )
    return lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("value").rlike("^[ \t\u00a0]*$"), 1)).alias("blank"),
        F.sum("nw").cast("long").alias("words"),
        F.sum("c16").cast("long").alias("chars16"),
        F.max("nw").cast("int").alias("max_words"),
        F.countDistinct("value").alias("distinct_lines"),
    )


def word_length_by_script(spark: SparkSession, table_dir: str) -> DataFrame:
    """Word occurrences per (script of the first letter, UTF-16 length). The
    script is looked up after counting, once per letter and length."""
    letter = F.regexp_extract("word", r"\p{L}", 0)
    counts = _words(spark, table_dir).groupBy(letter.alias("letter"), utf16_length(F.col("word")).alias("word_length")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return counts.groupBy(script_of_first_letter(F.col("letter")).alias("script"), "word_length").agg(F.sum("n").alias("n"))


# ---------------------------------------------------------------- DuckDB statements of the reports


_LEN16 = UTF16_LENGTH_SQL.format(s="w")

WORD_LENGTH_HISTOGRAM_SQL = WORDS_CTE + f"SELECT CAST({_LEN16} AS INTEGER) AS word_length, count(*) AS n FROM words GROUP BY 1"
WORD_COUNTS_SQL = WORDS_CTE + "SELECT w AS word, count(*) AS n, count(DISTINCT line_id) AS lines FROM words GROUP BY w"
LONGEST_WORDS_SQL = (
    WORDS_CTE
    + f", c AS (SELECT w AS word, CAST({_LEN16} AS INTEGER) AS len16, count(*) AS n FROM words GROUP BY w) "
    "SELECT CAST(row_number() OVER (ORDER BY len16 DESC, word) AS INTEGER) AS rank, word, len16, n "
    "FROM c ORDER BY len16 DESC, word LIMIT 20"
)
TEXT_TOKENS_SQL = f"""
WITH pieces AS (
  SELECT line_id, unnest(list_filter(string_split(value, ' '), lambda x: x <> '')) AS w,
         unnest(range(1, len(list_filter(string_split(value, ' '), lambda x: x <> '')) + 1)) AS pos
  FROM text_lines
)
SELECT line_id, CAST(pos AS INTEGER) AS pos, w AS token, CAST({_LEN16} AS INTEGER) AS len16 FROM pieces
"""
WORD_BIGRAM_COUNTS_SQL = """
WITH l AS (SELECT list_filter(string_split(value, ' '), lambda x: x <> '') AS w FROM text_lines),
p AS (SELECT unnest(list_zip(w[1:len(w) - 1], w[2:])) AS z FROM l WHERE len(w) >= 2)
SELECT z[1] AS first, z[2] AS second, count(*) AS n FROM p GROUP BY 1, 2
"""
TEXT_LINE_PROFILE_SQL = f"""
WITH l AS (
  SELECT value, len(list_filter(string_split(value, ' '), lambda x: x <> '')) AS nw,
         {UTF16_LENGTH_SQL.format(s="value")} AS c16
  FROM text_lines
)
SELECT count(*) AS lines,
       count(*) FILTER (WHERE regexp_matches(value, '^[ \\t\\x{{00A0}}]*$')) AS blank,
       CAST(sum(nw) AS BIGINT) AS words, CAST(sum(c16) AS BIGINT) AS chars16,
       CAST(max(nw) AS INTEGER) AS max_words, count(DISTINCT value) AS distinct_lines
FROM l
"""
TOP_WORDS_SQL = (
    WORDS_CTE
    + ", c AS (SELECT lower(nfc_normalize(w)) AS word, count(*) AS n FROM words GROUP BY 1) "
    "SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n FROM c "
    "ORDER BY n DESC, word LIMIT 100"
)
