"""Streaming and incremental jobs over the landed tables.

The stream jobs treat the landed table as an append-only file source, run the
stream until the input present at start is processed, and return the table
the stream maintains. The incremental jobs replay the landed rows as two
batches split at a cut-over time: the table is built from the first and the
second is merged into it by ``review_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators.prepare import prepare_from_tags
from reviewlens.operators.records import current_records
from reviewlens.plans.common import job_folder, materialize, stopword_list
from reviewlens.sources.tables import Tables
from reviewlens.streaming import jobs as J

# 2024-01-01T00:00:00Z in microseconds since the epoch: the cut-over between
# the first and second batch of the incremental jobs.
CUTOVER_MICROS = 1_704_067_200_000_000


def stream_source(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str | None]:
    """Folder and file-name pattern a stream reads a landed table from: the
    table's own folder when it is a folder of part files, else the tables
    folder filtered to the table's single file."""
    path = f"{tables_dir}/{name}.parquet"
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory():
        return path, None
    return tables_dir, f"{name}.parquet"


def _cutover():
    return F.timestamp_micros(F.lit(CUTOVER_MICROS))


def stream_ingest_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed store records streamed into the canonical current-record table."""
    stream = J.ReviewStream(spark, job_folder(spark, "stream_ingest_reviews"))
    stream.run(*stream_source(spark, tables_dir, "store_reviews"))
    return stream.reviews()


def stream_score_counts_by_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A live per-app star histogram kept by the review stream."""
    stream = J.ReviewStream(spark, job_folder(spark, "stream_score_counts_by_app"))
    stream.run(*stream_source(spark, tables_dir, "store_reviews"))
    return stream.score_counts()


def stream_noun_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running noun counts over the analyser stream, latest analysis only."""
    stream = J.NounStream(spark, job_folder(spark, "stream_noun_counts"))
    stream.run(*stream_source(spark, tables_dir, "review_tags"))
    return stream.noun_counts()


def upsert_refetched_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the review table from records fetched before the cut-over, then
    merge the later re-fetches into it by ``review_id``."""
    records = Tables(spark, tables_dir).store_reviews
    folder = job_folder(spark, "upsert_refetched_reviews")
    table = materialize(J.upsert_records(None, records.where(F.col("fetched_at") < _cutover())), folder, "before")
    table = materialize(J.upsert_records(table, records.where(F.col("fetched_at") >= _cutover())), folder, "reviews")
    return table.select("review_id", "app_id", "score", "thumbs_up_count", "content",
                        "first_fetched_at", "last_fetched_at")


def incremental_prepare_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the prepared table from the first batch of records and analyses,
    then prepare only the reviews anew that the second batch changes."""
    t = Tables(spark, tables_dir)
    stopwords = stopword_list(t)
    folder = job_folder(spark, "incremental_prepare_reviews")
    records, tags = t.store_reviews, t.review_tags
    old_records = records.where(F.col("fetched_at") < _cutover())
    old_tags = tags.where(F.col("analyzed_at") < _cutover())
    table = materialize(prepare_from_tags(current_records(old_records), old_tags, stopwords), folder, "before")
    new_ids = (records.where(F.col("fetched_at") >= _cutover()).select("review_id")
               .unionByName(tags.where(F.col("analyzed_at") >= _cutover()).select("review_id")))
    table = materialize(J.refresh_prepared(table, records, tags, stopwords, new_ids), folder, "prepared")
    return table.select("review_id", "app_id", "score", "filtered_nouns_str", "label")
