"""String and array expressions over text columns.

Everything here is a Spark SQL built-in except :func:`nfc`, because Spark SQL
has no Unicode normalisation function.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# One or more Unicode white-space characters (Java regex, Unicode classes on).
_WHITESPACE_RUN = r"(?U)\s+"
# Trailing newlines at the very end of a value.
_TRAILING_NEWLINES = r"\n+\z"


def utf16_length(c: Column) -> Column:
    """Length in UTF-16 code units: a character outside the basic plane counts 2."""
    return F.shiftright(F.octet_length(F.encode(c, "UTF-16BE")), 1).cast("int")


def space_tokens(c: Column) -> Column:
    """Words of a line: pieces split on U+0020 only, empty pieces dropped.

    Tabs, no-break spaces and punctuation stay inside words.
    """
    return F.filter(F.split(c, " ", -1), lambda t: t != "")


def line_count(c: Column) -> Column:
    """Number of newline-separated lines, as a line splitter that drops trailing
    empty pieces counts them: '' gives 1, a value of only newlines gives 0,
    otherwise trailing newlines are dropped and every remaining piece counts,
    empty inner pieces included."""
    trimmed = F.regexp_replace(c, _TRAILING_NEWLINES, "")
    return (
        F.when(c == "", F.lit(1))
        .when(trimmed == "", F.lit(0))
        .otherwise(F.size(F.split(trimmed, "\n", -1)))
        .cast("int")
    )


def blank(c: Column) -> Column:
    """True for an empty value or one holding only white space."""
    return c.rlike(r"^\s*$")


@F.pandas_udf(StringType())
def _nfc_batch(s: pd.Series) -> pd.Series:
    return s.map(lambda x: x if x is None or x.isascii() else unicodedata.normalize("NFC", x))


def nfc(c: Column) -> Column:
    """Unicode NFC normalisation (vectorised; pure-ASCII values pass through)."""
    return _nfc_batch(c)


def normalise_text(c: Column) -> Column:
    """NFC, lower case, white-space runs made one space, then trimmed."""
    return F.trim(F.regexp_replace(F.lower(nfc(c)), _WHITESPACE_RUN, " "))


def ingredient_lines(c: Column) -> Column:
    """The normalised ingredient lines of an ingredients value.

    Each newline-separated line is NFC-normalised, lower-cased, has its white
    space runs collapsed to one space and is trimmed; empty results are
    dropped. Normalising the whole value before splitting is equivalent, as
    neither NFC nor lower-casing crosses a newline, and it keeps the Python
    round trip at one value per recipe.
    """
    lines = F.split(F.lower(nfc(c)), "\n", -1)
    cleaned = F.transform(lines, lambda x: F.trim(F.regexp_replace(x, _WHITESPACE_RUN, " ")))
    return F.filter(cleaned, lambda x: x != "")


def letter_words(c: Column) -> Column:
    """Maximal runs of Unicode letters after NFC and lower case."""
    return F.regexp_extract_all(F.lower(nfc(c)), F.lit(r"\p{L}+"), 0)


def item_counts(items: Column) -> Column:
    """Each distinct item of an array with its occurrences, as ``(item, n)``.

    The array is sorted once and its runs are measured, so that a long array
    costs no more per item than a short one. Arrays are bound to lambda
    variables, which keeps them from being computed again for every item.
    """

    def counts(runs: Column, size: Column) -> Column:
        end = lambda k: F.coalesce(F.get(runs, k + 1)["at"], size)
        return F.transform(runs, lambda run, k: F.struct(run["item"].alias("item"), (end(k) - run["at"]).alias("n")))

    def measured(s: Column) -> Column:
        places = F.transform(s, lambda x, i: F.struct(x.alias("item"), i.alias("at")))
        runs = F.filter(places, lambda p: (p["at"] == 0) | (p["item"] != F.get(s, p["at"] - 1)))
        return F.flatten(F.transform(F.array(runs), lambda r: counts(r, F.size(s))))

    return F.flatten(F.transform(F.array(F.sort_array(items)), measured))


def script_of_first_letter(word: Column) -> Column:
    """Unicode script name (e.g. 'Latin', 'Han') of the word's first letter,
    or 'None' when the word holds no letter.

    The JVM's Unicode tables answer the lookup; names come back upper case
    with underscores ('OLD_ITALIC') and are title-cased ('Old_Italic').
    """
    first = F.regexp_extract(word, r"\p{L}", 0)
    raw = F.reflect(F.lit("java.lang.Character$UnicodeScript"), F.lit("of"), F.ascii(first))
    titled = F.regexp_replace(F.initcap(F.regexp_replace(raw, "_", " ")), " ", "_")
    return F.when(first == "", F.lit("None")).otherwise(titled)
