"""Reading the raw line tables.

Each input is a table of ``(line_id BIGINT, value STRING)`` holding the lines
of a text file (``recipe_updates`` adds ``arrived_at``). Tables are Parquet, one
folder or file per name under a table directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(table_dir: str, name: str) -> str:
    return f"{table_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, table_dir: str, name: str, *columns: str) -> DataFrame:
    """Read table ``name`` from ``table_dir``; only ``columns`` when given,
    so the Parquet scan reads no other column."""
    df = spark.read.parquet(table_path(table_dir, name))
    return df.select(*columns) if columns else df
