"""The ten report jobs over folders of plain-text files.

Every job reads lines from its input folders, writes its result as lines of
text to a folder of its own, and writes the lines it cannot use, numbered in
file order, to a reject folder of its own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from larder.operators.sparse import sparse_partial_products
from larder.operators.union import tagged_union
from larder.plans.movie_jobs import MOVIE_SOURCES
from larder.plans.recipe_jobs import REPORTS, report_lines
from larder.plans.text_jobs import word_length_histogram
from larder.session import stage
from larder.sources.matrix import left_matrix, matrix_rejects, parse_matrix_lines, right_matrix
from larder.sources.recipes import good_recipes, parse_recipe_lines, rejected_lines
from larder.sources.sinks import as_text, key_value_lines, write_rejects, write_text
from larder.sources.text_files import number_lines, read_placed_lines


def _write_counted(lines: DataFrame, path: str) -> int:
    """Write text lines and return how many records they are. The records are
    counted on their way into the files; one may hold line ends itself."""
    seen = Observation()
    write_text(lines.observe(seen, F.count(F.lit(1)).alias("n")), path)
    return seen.get["n"]


def _parsed_once(spark: SparkSession, folder: str, parse: Callable[[DataFrame], DataFrame], bad: str) -> DataFrame:
    """The folder's lines parsed and written once, for all that read them. Only
    lines where ``bad`` holds keep their text."""
    parsed = parse(read_placed_lines(spark, folder))
    return stage(parsed.withColumn("value", F.when(F.expr(bad), F.col("value"))), "parsed-lines")


def run_folder_jobs(spark: SparkSession, in_dir: str, out_dir: str) -> DataFrame:
    """Run all ten jobs and return ``job, lines, rejected, records``: the lines
    read, those set aside, and the records written.

    ``in_dir`` holds the input folders ``recipe_json``, ``text_lines``,
    ``matrix_lines``, ``movies_dat``, ``ratings_dat`` and ``users_dat``, each
    with any number of text files. A job writes to ``out_dir/<job>`` and
    ``out_dir/rejects/<job>``; a folder that exists already is an error.
    """
    source, out = in_dir.rstrip("/"), out_dir.rstrip("/")
    done = []

    recipes = _parsed_once(spark, f"{source}/recipe_json", parse_recipe_lines, "status = 'bad'")
    bad = stage(number_lines(rejected_lines(recipes), recipes), "rejects")
    lines, rejected = recipes.count(), bad.count()
    for job in REPORTS:
        write_rejects(bad.orderBy("line_id"), f"{out}/rejects/{job}")
        done.append((job, lines, rejected, _write_counted(report_lines(job, good_recipes(recipes)), f"{out}/{job}")))

    text = spark.read.text(f"{source}/text_lines")
    lengths = key_value_lines(
        word_length_histogram(text), as_text(F.col("word_length")), as_text(F.col("n")), [F.col("word_length")]
    )
    done.append(("word_length_job", text.count(), 0, _write_counted(lengths, f"{out}/word_length_job")))

    # A union keeps its inputs in order, so the sources follow one another.
    tagged = tagged_union([(tag, spark.read.text(f"{source}/{name}")) for tag, name in MOVIE_SOURCES])
    written = _write_counted(tagged.select(F.concat_ws("\t", "tag", "line").alias("value")), f"{out}/reviews_tagged_union_job")
    done.append(("reviews_tagged_union_job", written, 0, written))

    entries = _parsed_once(spark, f"{source}/matrix_lines", parse_matrix_lines, "side IS NULL")
    bad = stage(number_lines(matrix_rejects(entries), entries), "rejects")
    write_rejects(bad.orderBy("line_id"), f"{out}/rejects/matrix_partial_products_job")
    products = sparse_partial_products(left_matrix(entries), right_matrix(entries))
    cells = products.select(F.concat_ws(",", "i", "k", F.col("v").cast("string")).alias("value"))
    records = _write_counted(cells, f"{out}/matrix_partial_products_job")
    done.append(("matrix_partial_products_job", entries.count(), bad.count(), records))

    return spark.createDataFrame(done, "job STRING, lines BIGINT, rejected BIGINT, records BIGINT")
