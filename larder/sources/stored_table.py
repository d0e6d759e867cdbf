"""Tables that take in batches and stay readable while they do.

A stored table is a list of parts. Each batch is written as a new part, which
counts only once a new list names it: a run that stops before leaves the table
as it was. Parts of like size are folded into one, so that their number grows
with the logarithm of the rows and not with the batches. Lists and parts are
never changed or removed; what no list of interest names may be deleted by hand.
One run at a time may write to a table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.session import path_exists

Fold = Callable[[DataFrame], DataFrame]


def _parts(spark: SparkSession, store: str) -> tuple[int, list[tuple[str, int]]]:
    """The newest list's number and its parts with their rows, oldest first. It
    has a row for each part."""
    if not path_exists(spark, f"{store}/lists"):
        return 0, []
    lists = spark.read.schema("place int, part string, n long, list int").parquet(f"{store}/lists")
    newest = lists.agg(F.max("list")).first()[0]
    if newest is None:
        return 0, []
    return newest, [(r["part"], r["n"]) for r in lists.where(F.col("list") == newest).orderBy("place").collect()]


def _publish(spark: SparkSession, store: str, number: int, parts: list[tuple[str, int]]) -> None:
    rows = spark.createDataFrame([(i, p, n) for i, (p, n) in enumerate(parts)], "place int, part string, n long")
    # One file, so that the list appears at once.
    rows.coalesce(1).write.parquet(f"{store}/lists/list={number}")


def _read(spark: SparkSession, store: str, name: str, parts: list[tuple[str, int]]) -> DataFrame:
    return spark.read.parquet(*[f"{store}/parts/{part}/{name}" for part, _ in parts])


def read_stored(spark: SparkSession, store: str, name: str) -> DataFrame | None:
    """The rows of table ``name`` in all current parts, or None before the first batch."""
    _, parts = _parts(spark, store)
    return _read(spark, store, name, parts) if parts else None


def add_batch(spark: SparkSession, store: str, tables: dict[str, DataFrame], folds: dict[str, Fold]) -> None:
    """Add a batch: a part with one or more ``tables``.

    ``folds`` names for each table what turns the rows of several parts into
    those of one; any grouping and order of parts must give the same in the end.
    While the newest parts together are at least half as large as the one
    before them, they take it in.
    """

    def write(made: dict[str, DataFrame]) -> tuple[str, int]:
        part, rows = uuid.uuid4().hex, 0
        for name, table in made.items():
            table.write.parquet(f"{store}/parts/{part}/{name}")
            rows += spark.read.parquet(f"{store}/parts/{part}/{name}").count()
        return part, rows

    number, parts = _parts(spark, store)
    parts = [*parts, write(tables)]
    _publish(spark, store, number + 1, parts)
    first, total = len(parts) - 1, parts[-1][1]
    while first and parts[first - 1][1] <= 2 * total:
        first -= 1
        total += parts[first][1]
    if first < len(parts) - 1:
        folded = write({name: fold(_read(spark, store, name, parts[first:])) for name, fold in folds.items()})
        _publish(spark, store, number + 2, [*parts[:first], folded])
