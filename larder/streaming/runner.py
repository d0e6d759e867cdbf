"""Running streams to completion and keeping exactly-once state in tables.

Two patterns are used:

* Spark's own stateful aggregation (``complete`` mode), for results with a
  small key space such as counts per cook time or per word length. Each
  micro-batch publishes the whole result as a new snapshot, so a replayed
  batch rewrites only its own snapshot and readers take the newest.
* Per-batch partial aggregates kept as a partitioned state table, for
  results that need exact distinct counts per window or a rebuild of a
  user's history. A replayed batch overwrites its own state partitions, so
  every line counts once; each batch republishes only the result parts it
  touched, and state for any window stays as long as the table does, so
  late lines still count.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def stream_table(spark: SparkSession, folder: str, name: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """A streaming read of the Parquet tables named ``name*.parquet`` (each one
    file or a folder of parts) under ``folder``; new files are picked up as
    they land."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def run_complete(
    query: DataFrame, publish_dir: str, checkpoint_dir: str, available_now: bool = True
) -> None:
    """Run a streaming aggregation in complete mode and publish the full
    result of every micro-batch as snapshot ``publish_dir/batch=<id>``.

    Earlier snapshots are kept, never replaced; a replayed batch rewrites
    only its own snapshot (dynamic partition overwrite). Readers take the
    newest snapshot with :func:`read_latest`.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch")
            .parquet(publish_dir)
        )

    writer = query.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint_dir)
    _run(writer, available_now)


def run_partials(
    source: DataFrame,
    partial: Callable[[DataFrame], DataFrame],
    combine: Callable[[DataFrame], DataFrame],
    state_dir: str,
    publish_dir: str,
    checkpoint_dir: str,
    part: str,
    available_now: bool = True,
) -> None:
    """Keep ``partial(batch)`` of every micro-batch as state and republish
    ``combine`` for the parts of the result the batch touched.

    ``partial`` must return a column ``part`` (a day, or a bucket of users)
    such that ``combine`` over the state rows of one part gives that part's
    result rows. State lives in ``state_dir/<part>=v/batch=<id>`` and the
    result in ``publish_dir/<part>=v``; both are written with dynamic
    partition overwrite, so a replayed batch replaces only its own state and
    each batch rewrites only the result parts it touched. Work per batch is
    bounded by the state of those parts, not by the whole history.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = partial(batch).withColumn("batch", F.lit(batch_id)).persist()
        touched = [r[0] for r in rows.select(part).distinct().collect()]
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(part, "batch")
            .parquet(state_dir)
        )
        rows.unpersist()
        if not touched:
            return
        state = spark.read.parquet(state_dir).where(F.col(part).isin(touched)).drop("batch")
        (
            combine(state).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(part)
            .parquet(publish_dir)
        )

    writer = source.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint_dir)
    _run(writer, available_now)


def read_latest(spark: SparkSession, publish_dir: str) -> DataFrame:
    """The newest snapshot published by :func:`run_complete`."""
    snapshots = spark.read.parquet(publish_dir)
    newest = snapshots.agg(F.max("batch")).first()[0]
    return snapshots.where(F.col("batch") == newest).drop("batch")


def read_published(spark: SparkSession, publish_dir: str, part: str) -> DataFrame:
    """The published result of a partial-state stream, without its part column."""
    return spark.read.parquet(publish_dir).drop(part)


def _run(writer, available_now: bool) -> None:
    if available_now:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    else:
        writer.start()
