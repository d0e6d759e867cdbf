"""Jobs started from the command line with one output folder."""

from __future__ import annotations

from larder.__main__ import JOBS
from tests.conftest import read_text_parts, write_tables


class Arguments:
    def __init__(self, folder: str) -> None:
        self.tables, self.out, self.feed = folder, f"{folder}/out", folder


def test_jobs_share_an_output_folder(spark, tmp_tables):
    args = Arguments(write_tables(spark, tmp_tables, {"recipe_json": ['{"cookTime":"PT5M"}', "bad"], "ratings_dat": ["1::2::3::4", "x"]}))
    for job in ("cook_time_job", "prep_time_job", "recipe_ingest", "ratings_load"):
        JOBS[job](spark, args)
        assert spark.read.parquet(f"{args.out}/rejects/{job}").count() == 1
    assert read_text_parts(f"{args.out}/cook_time_job") == ["PT5M\t1"]
