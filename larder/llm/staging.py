"""Helpers the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.session import stage
from larder.sources.tables import table_path

__all__ = ["let", "read_documents", "stage"]


def read_documents(spark: SparkSession, table_dir: str, *columns: str) -> DataFrame:
    """The ``documents`` table, reading only ``columns``."""
    return spark.read.parquet(table_path(table_dir, "documents")).select(*columns)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    Inside a higher-order function an expression that is not bound to a
    lambda variable may be evaluated again for every element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))
