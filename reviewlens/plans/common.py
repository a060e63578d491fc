"""Inputs shared by the jobs: stopwords, current records, prepared reviews.

Jobs take the folder holding the landed tables. Intermediate tables that are
read more than once are written under the session's shared work folder and
read back, which cuts their lineage and survives executor loss.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators.prepare import prepare_reviews
from reviewlens.operators.records import current_records, newest_values, nouns_from_tags
from reviewlens.session import run_folder
from reviewlens.sources.stopwords import collect_stopwords, stopword_entries
from reviewlens.sources.tables import Tables

log = logging.getLogger("reviewlens")


def stopword_list(tables: Tables) -> list[str]:
    return collect_stopwords(stopword_entries(tables.stopword_lines))


def current_values(records: DataFrame, *columns: str) -> DataFrame:
    """``review_id`` and ``columns`` of each review's current record.

    Review text only decides between records that tie on all times and votes. So the
    records are compared without it, and only reviews whose tied records differ in
    ``columns`` are looked up in full; mostly there are none, and no text is read.
    """
    folder = run_folder(records.sparkSession, "current_values")
    newest = materialize(newest_values(records, *columns), folder, "newest")
    settled = newest.where("NOT tied").select("review_id", "value.*")
    tied = newest.where("tied").select("review_id")
    if tied.isEmpty():
        return settled
    looked_up = current_records(records.join(tied, "review_id", "left_semi"))
    return settled.union(looked_up.select("review_id", *columns))


def prepared(tables: Tables, app_id: str | None = None) -> DataFrame:
    """The prepared training table of every current review, or of one app's.

    For one app, records and analyses are first narrowed to the ids of
    reviews ever landed for that app (the app filter reaches the scan), so
    the dedupe windows only see that app's reviews; the current record must
    still name the app.
    """
    records, tags = tables.store_reviews, tables.review_tags
    if app_id is not None:
        ids = records.where(F.col("app_id") == F.lit(app_id)).select("review_id").distinct()
        records = records.join(ids, "review_id", "left_semi")
        tags = tags.join(ids, "review_id", "left_semi")
    current_rows = current_values(records, "app_id", "score")
    if app_id is not None:
        current_rows = current_rows.where(F.col("app_id") == F.lit(app_id))
    return prepare_reviews(current_rows, nouns_from_tags(tags), stopword_list(tables))


def materialize(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as Parquet under ``folder`` and return the table read back."""
    path = f"{folder}/{name}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def job_folder(spark: SparkSession, job: str) -> str:
    return run_folder(spark, job)
