"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="larder-test-checkpoints-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("larder-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", checkpoints)
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(checkpoints)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture()
def tmp_tables(tmp_path):
    """A fresh folder for tables a test builds itself."""
    return str(tmp_path)


def write_tables(spark, folder: str, tables: dict) -> str:
    """Write ``{name: [line, ...]}`` as line tables ``(line_id, value)`` (or
    ``{name: [(line_id, arrived_at, value), ...]}`` for an update feed)
    under ``folder``; returns the folder."""
    for name, rows in tables.items():
        if rows and isinstance(rows[0], tuple):
            df = spark.createDataFrame(rows, "line_id BIGINT, arrived_at TIMESTAMP, value STRING")
        else:
            df = spark.createDataFrame(list(enumerate(rows)), "line_id BIGINT, value STRING")
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def read_text_parts(folder: str) -> list[str]:
    """Lines of a text output folder in part-file order (the written order)."""
    import glob

    return [
        line
        for f in sorted(glob.glob(f"{folder}/part-*"))
        for line in open(f, encoding="utf-8").read().splitlines()
    ]
