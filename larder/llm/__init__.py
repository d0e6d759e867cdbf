"""Operators that prepare text corpora for training language models.

Each module holds one operator: a function from DataFrames to a DataFrame with
its own parameters, and a thin job ``(spark, table_dir) -> DataFrame`` that
applies it to a whole table. ``corpus_pipeline.py`` chains five of them.
"""
