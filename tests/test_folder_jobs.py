"""Jobs over folders of text files: line numbers, line ends and output lines.
All inputs are made up for these tests."""

from __future__ import annotations

import json
import os

import pytest

from larder.plans.folder_jobs import run_folder_jobs
from larder.sources.text_files import read_text_lines


@pytest.fixture()
def small_blocks(spark):
    """Files are cut into blocks of about 2 kB, as large files are."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


@pytest.mark.parametrize("end", ["\n", "\r", "\r\n"])
def test_lines_are_numbered_in_file_order(spark, small_blocks, tmp_path, end):
    expected = []
    for name, n in (("a", 3), ("b c", 900), ("d", 0), ("e", 40)):
        lines = [f"{name} {i} " + "x" * (i % 50) if i % 7 else "" for i in range(n)]
        (tmp_path / f"{name}.txt").write_bytes("".join(x + end for x in lines).encode())
        expected += lines
    got = sorted(map(tuple, read_text_lines(spark, str(tmp_path)).collect()))
    assert got == list(enumerate(expected, 1))


RECIPES = [
    {"name": "Salsa", "ingredients": "tomato\nonion\nsalt\nmango\nlime", "description": "two\nlines", "cookTime": "PT5M"},
    {"name": "Salsa", "ingredients": "mango\nb\nc\nd\ne", "datePublished": "2012-01-01", "prepTime": "PT5M"},
    {"name": "Feast", "ingredients": "\n".join(f"i{i}" for i in range(101)), "datePublished": "12"},
]


def lay_down(folder, files):
    for name, text in files.items():
        os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
        with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as f:
            f.write(text)
