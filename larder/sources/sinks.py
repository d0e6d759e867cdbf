"""Writers: key/value text reports, reject tables and restartable folders."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.session import is_committed


def as_text(c: Column) -> Column:
    """Printed form of a value; null prints as 'null'."""
    return F.coalesce(c.cast("string"), F.lit("null"))


def key_value_lines(df: DataFrame, key: Column | None, value: Column, order: list[Column] | None) -> DataFrame:
    """One ``value`` column of ``key<TAB>value`` lines (just ``value`` when
    ``key`` is None), globally ordered by ``order`` when given."""
    line = value if key is None else F.concat(key, F.lit("\t"), value)
    if order:
        df = df.orderBy(*order)
    return df.select(line.alias("value"))


def write_text(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a one-column DataFrame as text lines, no quoting, no header.

    By default an existing output folder is an error, so a finished report
    is never overwritten by accident.
    """
    lines.write.mode(mode).text(path)


def write_rejects(rejects: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write bad lines (with ``line_id`` and a reason) as a Parquet table."""
    rejects.write.mode(mode).parquet(path)


def write_once(spark: SparkSession, path: str, write: Callable[[str], None]) -> bool:
    """Run ``write(path)`` unless a previous run already committed ``path``.

    Spark commits a folder only when its job finishes (``_SUCCESS``); a
    folder left by a stopped run is replaced, since ``write`` is expected to
    overwrite. Returns True when it wrote.
    """
    if is_committed(spark, path):
        return False
    write(path)
    return True
