"""larder: batch and streaming analytics over recipe crawls, plain text,
sparse matrices and movie ratings, written as Spark DataFrame jobs.

Sub-packages:

* ``functions`` - column expressions (line counts, UTF-16 lengths,
  ingredient normalisation, ISO-8601 durations, Unicode scripts).
* ``sources``   - parsers that turn raw text lines into typed tables with
  a reject side, and the text/table sinks.
* ``operators`` - reusable DataFrame -> DataFrame building blocks
  (keyed counts, ordered group concatenation, tagged union, sparse
  matrix products, latest-version selection, ranked top-k).
* ``plans``     - the named jobs and reports, each a function of
  ``(spark, table_dir)`` returning a DataFrame.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
