"""Command-line entry: run a job that writes its outputs.

    spark-submit --py-files larder.zip larder/__main__.py <job> --tables DIR --out DIR
    python -m larder <job> --tables DIR --out DIR

``--tables`` is the folder holding the raw line tables
(``recipe_json.parquet``, ``matrix_lines.parquet`` ...); for
``text_folder_jobs`` it holds folders of text files instead. Outputs go to
sub-folders of ``--out``; ``--feed`` names the folder new files land in for
the streaming jobs.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from larder.plans import folder_jobs, matrix_jobs, movie_jobs, recipe_analytics, recipe_catalogue, recipe_jobs, recipe_versions, recommendations, text_jobs
from larder.streaming import jobs as streaming


def _recipe_job(name):
    return lambda s, a: recipe_jobs.run_report_job(s, name, a.tables, f"{a.out}/{name}", f"{a.out}/rejects/{name}")


JOBS = {
    **{name: _recipe_job(name) for name in recipe_jobs.REPORTS},
    "recipe_reports": lambda s, a: recipe_jobs.run_recipe_reports(s, a.tables, a.out).show(truncate=False),
    "text_folder_jobs": lambda s, a: folder_jobs.run_folder_jobs(s, a.tables, a.out).show(truncate=False),
    "recipe_ingest": lambda s, a: recipe_analytics.run_recipe_ingest(s, a.tables, f"{a.out}/recipes", f"{a.out}/rejects/recipe_ingest"),
    "recipe_catalogue_job": lambda s, a: recipe_catalogue.run_recipe_catalogue(s, a.tables, f"{a.out}/catalogue", f"{a.out}/rejects/recipe_catalogue_job"),
    "recipe_term_index": lambda s, a: recipe_analytics.run_recipe_term_index(s, a.tables, f"{a.out}/term_index"),
    "word_length_job": lambda s, a: text_jobs.run_word_length_job(s, a.tables, f"{a.out}/word_length"),
    "matrix_partial_products_job": lambda s, a: matrix_jobs.run_matrix_job(
        s, a.tables, f"{a.out}/partial_products", f"{a.out}/rejects/matrix_partial_products_job", summed=False
    ),
    "matrix_multiply_job": lambda s, a: matrix_jobs.run_matrix_job(s, a.tables, f"{a.out}/product", f"{a.out}/rejects/matrix_multiply_job", summed=True),
    "matrix_product_factors": lambda s, a: matrix_jobs.run_matrix_product_factors(s, a.tables, f"{a.out}/factors"),
    "matrix_lines_load": lambda s, a: matrix_jobs.run_matrix_lines_load(
        s, a.tables, f"{a.out}/left", f"{a.out}/right", f"{a.out}/rejects/matrix_lines_load"
    ),
    "reviews_tagged_union_job": lambda s, a: movie_jobs.run_reviews_tagged_union_job(s, a.tables, f"{a.out}/reviews"),
    "movies_load": lambda s, a: movie_jobs.run_load(s, a.tables, "movies", f"{a.out}/movies", f"{a.out}/rejects/movies_load"),
    "ratings_load": lambda s, a: movie_jobs.run_load(s, a.tables, "ratings", f"{a.out}/ratings", f"{a.out}/rejects/ratings_load"),
    "users_load": lambda s, a: movie_jobs.run_load(s, a.tables, "users", f"{a.out}/users", f"{a.out}/rejects/users_load"),
    "current_ratings": lambda s, a: movie_jobs.run_current_ratings(s, a.tables, f"{a.out}/current_ratings"),
    "movie_recommendations_job": lambda s, a: recommendations.run_movie_recommendations(s, a.tables, f"{a.out}/model", f"{a.out}/movies"),
    "cook_time_stream": lambda s, a: streaming.run_cook_time_stream(s, a.feed, f"{a.out}/counts", f"{a.out}/_checkpoint"),
    "word_length_stream": lambda s, a: streaming.run_word_length_stream(s, a.feed, f"{a.out}/counts", f"{a.out}/_checkpoint"),
    "update_arrival_windows": lambda s, a: streaming.run_update_arrival_windows(
        s, a.feed, f"{a.out}/windows", f"{a.out}/_state", f"{a.out}/_checkpoint"
    ),
    "ratings_daily_stream": lambda s, a: streaming.run_ratings_daily_stream(
        s, a.feed, f"{a.out}/days", f"{a.out}/_state", f"{a.out}/_checkpoint"
    ),
    "rating_sessions_stream": lambda s, a: streaming.run_rating_sessions_stream(
        s, a.feed, f"{a.out}/sessions", f"{a.out}/_state", f"{a.out}/_checkpoint"
    ),
    "ratings_load_stream": lambda s, a: streaming.run_ratings_load_stream(
        s, a.feed, f"{a.out}/ratings", f"{a.out}/rejects/ratings_load_stream", f"{a.out}/_checkpoint"
    ),
    "recipe_store_init": lambda s, a: recipe_versions.init_store(s, a.tables, f"{a.out}/store"),
    "recipe_upsert_stream": lambda s, a: streaming.run_recipe_upsert_stream(
        s, a.feed, f"{a.out}/store", f"{a.out}/rejects/recipe_upsert_stream", f"{a.out}/_checkpoint"
    ),
}


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="larder", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    ap.add_argument("job", choices=sorted(JOBS))
    ap.add_argument("--tables", help="folder of the raw line tables")
    ap.add_argument("--out", required=True, help="output folder")
    ap.add_argument("--feed", help="folder new files land in (streaming jobs)")
    args = ap.parse_args(argv)
    spark = SparkSession.builder.appName(f"larder-{args.job}").getOrCreate()
    JOBS[args.job](spark, args)


if __name__ == "__main__":
    main()
