"""Shards whose files can be skipped by several columns at once.

Rows are sorted along a Hilbert curve through the space of their metadata and
the sorted run is cut into shards with equally many rows. Neighbours on the
curve are neighbours in every column, so each shard, and each row group in it,
covers a small range of all of them, and a filter on any column skips most files.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.staging import let, read_documents
from larder.operators.numbering import number_rows, running_totals


def hilbert_index(cells: list[Column], bits: int) -> Column:
    """The place of a cell on the Hilbert curve through a cube with a side of
    ``2 ** bits`` cells, of 62 bits at most.

    From the highest bit down, each coordinate tells whether the curve inside
    its half is mirrored or has two axes swapped. A Gray code then puts the
    halves in order, and the bits of all coordinates are woven into one number.
    """
    n = len(cells)

    def turn(x: Column, step: Column) -> Column:
        own, low = F.get(x, step["axis"]), step["low"]
        upper = own.bitwiseAND(low + 1) != 0
        change = F.when(upper, low).otherwise(F.get(x, F.lit(0)).bitwiseXOR(own).bitwiseAND(low))
        return let(
            F.struct(change.alias("bits"), F.when(upper, F.lit(0)).otherwise(step["axis"]).alias("axis")),
            lambda c: F.transform(x, lambda v, i: F.when((i == 0) | (i == c["axis"]), v.bitwiseXOR(c["bits"])).otherwise(v)),
        )

    def gray(x: Column) -> Column:
        return F.array(*[reduce(Column.bitwiseXOR, [x[j] for j in range(i + 1)]) for i in range(n)])

    def mirrored(x: Column) -> Column:
        lows = [F.when(x[n - 1].bitwiseAND(F.lit(low + 1)) != 0, F.lit(low)).otherwise(F.lit(0)) for low in halves]
        return let(reduce(Column.bitwiseXOR, lows, F.lit(0)), lambda low: F.transform(x, lambda v: v.bitwiseXOR(low)))

    def woven(x: Column) -> Column:
        digits = [F.shiftright(x[i], b).bitwiseAND(F.lit(1)).cast("long") for b in reversed(range(bits)) for i in range(n)]
        return reduce(lambda whole, digit: F.shiftleft(whole, 1).bitwiseOR(digit), digits)

    halves = [(1 << b) - 1 for b in reversed(range(1, bits))]
    steps = [F.struct(F.lit(low).alias("low"), F.lit(i).alias("axis")) for low in halves for i in range(n)]
    start = F.array(*[c.cast("int") for c in cells])
    turned = F.aggregate(F.array(*steps), start, turn) if steps else start
    return let(let(let(turned, gray), mirrored), woven)


def cut_points(rows: DataFrame, column: str, cells: int) -> list:
    """The values of ``column`` that cut its rows into ``cells`` parts of like
    size: ``cells - 1`` values, or none if all are null.

    Rows are counted by value first, so a value that a third of them has is one
    row from there on. A value that spans several parts is listed for each.
    """
    counts = rows.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    counts = running_totals(counts, [F.col("value")], "n", "before")
    whole = counts.agg(F.sum("n")).first()[0] or 1
    first, last = _divided(F.col("before") * cells, whole), _divided((F.col("before") + F.col("n")) * cells, whole)
    spanned = counts.where(first < last).select("value", F.explode(F.sequence(first + 1, last)).alias("part"))
    return [r["value"] for r in spanned.where(F.col("part") < cells).orderBy("part").collect()]


def _divided(a: Column, b: int) -> Column:
    return F.call_function("div", a, F.lit(b).cast("long"))


def curve_shards(rows: DataFrame, columns: list[str], shards: int, ties: list[str], bits: int = 6) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``, its place there from 0.

    ``columns`` are the metadata to skip files by, of any type with an order;
    each is cut into ``2 ** bits`` parts with like numbers of rows. Nulls lie in
    the first part. Rows of one cell are ordered by ``ties``, which should tell
    rows apart. Shard sizes differ by one row at most; with fewer rows than
    shards some stay empty. Columns of these two names are replaced.
    """
    total = max(rows.count(), 1)

    def cell(column: str) -> Column:
        cuts = cut_points(rows, column, 1 << bits)
        below = [F.when(F.col(f"`{column}`") > F.lit(cut), times).otherwise(0) for cut, times in sorted(Counter(cuts).items())]
        return reduce(Column.__add__, below, F.lit(0))

    curve = hilbert_index([cell(c) for c in columns], bits)
    packed = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns if c not in ("shard", "slot")]).alias("row"), curve.alias("curve"))
    order = [F.col("curve"), *[F.col("row")[c].asc_nulls_first() for c in ties]]
    placed = number_rows(packed, order, "slot").select("row.*", "slot")
    shard = _divided(F.col("slot") * shards, total)
    begins = _divided(shard.cast("long") * total + (shards - 1), shards)
    return placed.withColumns({"shard": shard.cast("int"), "slot": F.col("slot") - begins})


def write_shards(rows: DataFrame, columns: list[str], shards: int, ties: list[str], path: str) -> None:
    """Write ``rows`` as Parquet, a folder ``shard=N`` for each shard, with its
    rows in order of ``slot``, so that the ranges kept in the files' footers are
    narrow in every one of ``columns``."""
    placed = curve_shards(rows, columns, shards, ties)
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, table_dir: str) -> DataFrame:
    """All documents in 16 shards along a curve through language, source and
    size, whose counts differ by one at most. Equal texts of one cell lie side
    by side. ``size`` is the text's UTF-8 bytes plus 1."""
    text = F.coalesce("text", F.lit(""))
    docs = read_documents(spark, table_dir, "doc_id", "lang", "source", "text").select(
        "doc_id", "lang", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = curve_shards(docs, ["lang", "source", "size"], 16, ["text_crc32", "doc_id"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
