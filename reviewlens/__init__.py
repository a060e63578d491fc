"""Spark-native analytics for app-store reviews.

The package turns landed store records, stored review pages and CSV exports into
one canonical review table, derives labelled noun tables from part-of-speech
analyses, trains TF-IDF sentiment models with MLlib, and audits each app's star
rating by removing reviews whose wording contradicts their stars.

Layout:

* ``functions`` - Column expressions (text cleaning, URLs, dates, labels).
* ``sources``   - readers and writers for the raw tables and file formats.
* ``operators`` - DataFrame-to-DataFrame operators (dedupe, statistics,
  features, models, evaluation, the rating audit).
* ``plans``     - whole jobs of the form ``job(spark, tables_dir)`` that read
  the raw tables from a directory and compose the operators.
* ``streaming`` - Structured Streaming and incremental variants of the jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
