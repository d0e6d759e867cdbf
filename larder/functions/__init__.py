"""Column expressions shared by the jobs. All are built from Spark SQL
built-ins except Unicode NFC, which Spark SQL lacks and which runs as a
vectorised Arrow UDF."""

from larder.functions.text import (
    blank,
    ingredient_lines,
    letter_words,
    line_count,
    nfc,
    normalise_text,
    script_of_first_letter,
    space_tokens,
    utf16_length,
)
from larder.functions.durations import duration_minutes, utc_date, utc_hour_start

__all__ = [
    "blank",
    "duration_minutes",
    "ingredient_lines",
    "letter_words",
    "line_count",
    "nfc",
    "normalise_text",
    "script_of_first_letter",
    "space_tokens",
    "utc_date",
    "utc_hour_start",
    "utf16_length",
]
