"""Named DuckDB statements of what the jobs return, for checking them.

Each statement runs over the raw tables registered as DuckDB views under
their own names (``recipe_json``, ``text_lines``, ``matrix_lines``,
``movies_dat``, ``ratings_dat``, ``users_dat``, ...).
"""

from __future__ import annotations

from larder.plans import (
    movie_jobs,
    recipe_analytics,
    recipe_jobs,
    recipe_versions,
    text_jobs,
)
from larder.streaming import jobs as streaming_jobs


def oracle_queries() -> dict[str, str]:
    return {
        "cook_time_job": recipe_jobs.COOK_TIME_COUNTS_SQL,
        "prep_time_job": recipe_jobs.PREP_TIME_COUNTS_SQL,
        "year_count_job": recipe_jobs.YEAR_COUNTS_SQL,
        "ingredient_count_job": recipe_jobs.INGREDIENT_COUNT_HISTOGRAM_SQL,
        "dish_search_job": recipe_jobs.DISH_SEARCH_SQL,
        "ingredient_search_job": recipe_jobs.INGREDIENT_SEARCH_SQL,
        "long_recipes_job": recipe_jobs.LONG_RECIPES_SQL,
        "recipe_ingredient_features": recipe_jobs.INGREDIENT_FEATURES_SQL,
        "recipe_ingest": recipe_analytics.RECIPE_TABLE_SQL,
        "cook_time_minutes": recipe_analytics.COOK_TIME_MINUTES_SQL,
        "time_profile_by_year": recipe_analytics.TIME_PROFILE_BY_YEAR_SQL,
        "publication_month_counts": recipe_analytics.PUBLICATION_MONTH_COUNTS_SQL,
        "year_cook_time_rollup": recipe_analytics.YEAR_COOK_TIME_ROLLUP_SQL,
        "recipes_per_source": recipe_analytics.RECIPES_PER_SOURCE_SQL,
        "name_counts_top": recipe_analytics.NAME_COUNTS_TOP_SQL,
        "recipe_unknown_keys": recipe_analytics.RECIPE_UNKNOWN_KEYS_SQL,
        "word_length_job": text_jobs.WORD_LENGTH_HISTOGRAM_SQL,
        "word_counts": text_jobs.WORD_COUNTS_SQL,
        "longest_words": text_jobs.LONGEST_WORDS_SQL,
        "text_tokens": text_jobs.TEXT_TOKENS_SQL,
        "word_bigram_counts": text_jobs.WORD_BIGRAM_COUNTS_SQL,
        "text_line_profile": text_jobs.TEXT_LINE_PROFILE_SQL,
        "ratings_load": movie_jobs.RATING_TABLE_SQL,
        "movies_load": movie_jobs.MOVIE_TABLE_SQL,
        "users_load": movie_jobs.USER_TABLE_SQL,
        "current_ratings": movie_jobs.CURRENT_RATINGS_SQL,
        "rating_histogram": movie_jobs.RATING_HISTOGRAM_SQL,
        "movie_rating_stats": movie_jobs.MOVIE_RATING_STATS_SQL,
        "user_activity": movie_jobs.USER_ACTIVITY_SQL,
        "orphan_ratings": movie_jobs.ORPHAN_RATINGS_SQL,
        "movies_per_genre": movie_jobs.MOVIES_PER_GENRE_SQL,
        "genre_ratings_by_demographics": movie_jobs.GENRE_RATINGS_BY_DEMOGRAPHICS_SQL,
        "ratings_by_release_year": movie_jobs.RATINGS_BY_RELEASE_YEAR_SQL,
        "reviews_tagged_union_job": movie_jobs.REVIEWS_TAGGED_UNION_SQL,
        "user_genre_profile": movie_jobs.USER_GENRE_PROFILE_SQL,
        "late_rating_lines": movie_jobs.LATE_RATING_LINES_SQL,
        "top_movies_by_genre": movie_jobs.TOP_MOVIES_BY_GENRE_SQL,
        "genre_monthly_trend": movie_jobs.GENRE_MONTHLY_TREND_SQL,
        "rating_sessions": movie_jobs.RATING_SESSIONS_SQL,
        "ratings_daily_stream": streaming_jobs.RATINGS_DAILY_SQL,
        "top_words": text_jobs.TOP_WORDS_SQL,
        "word_length_stream": streaming_jobs.WORD_LENGTH_STREAM_SQL,
        "cook_time_stream": streaming_jobs.COOK_TIME_STREAM_SQL,
        "recipe_current_versions": recipe_versions.CURRENT_VERSIONS_SQL,
        "recipe_upsert": recipe_versions.UPSERT_SQL,
        "late_updates_report": recipe_versions.LATE_UPDATES_SQL,
        "recipe_version_history": recipe_versions.VERSION_HISTORY_SQL,
        "ingredient_frequency": recipe_analytics.INGREDIENT_FREQUENCY_SQL,
        "top_ingredients": recipe_analytics.TOP_INGREDIENTS_SQL,
        "recipe_exact_duplicate_groups": recipe_analytics.EXACT_DUPLICATE_GROUPS_SQL,
        "recipe_field_profile": recipe_analytics.FIELD_PROFILE_SQL,
        "reviews_source_profile": movie_jobs.SOURCE_PROFILE_SQL,
    }
