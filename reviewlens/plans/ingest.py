"""Ingest jobs: URLs to targets, landed records to the canonical table,
CSV exports and stored pages to review records, and the union of all three.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.plans.common import job_folder
from reviewlens.sources import exports as X
from reviewlens.sources import store as ST
from reviewlens.sources.files import DAILY_HEADER, export_by_app, write_table
from reviewlens.sources.pages import reviews_from_pages as pages_to_reviews
from reviewlens.sources.tables import Tables


def app_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """App id, language and country of each submitted store URL."""
    return ST.app_targets(Tables(spark, tables_dir).store_urls)


def validate_store_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine landed records that break the record rules, with reasons.

    Quarantined rows (with their reasons) are written under the run folder. The rows
    that pass are ingested: ``reviews`` beside them is their canonical table.
    """
    t = Tables(spark, tables_dir)
    targets = ST.target_apps(t.store_urls)
    checked = ST.check_records(t.store_reviews, targets)
    folder = job_folder(spark, "validate_store_records")
    checked.write.mode("overwrite").parquet(f"{folder}/checked")
    checked = spark.read.parquet(f"{folder}/checked")
    checked.where(F.size("reasons") > 0).write.mode("overwrite").parquet(f"{folder}/quarantine")
    ST.write_canonical(ST.ingest_reviews(ST.passed_records(checked), targets), f"{folder}/reviews")
    return ST.quarantine_summary(checked)


def ingest_store_reviews(spark: SparkSession, tables_dir: str,
                         out_path: str | None = None) -> DataFrame:
    """The canonical review table of the target apps, written partitioned by
    app (overwriting any previous run at ``out_path``) and read back."""
    t = Tables(spark, tables_dir)
    reviews = ST.ingest_reviews(t.store_reviews, ST.target_apps(t.store_urls))
    path = out_path or f"{job_folder(spark, 'ingest_store_reviews')}/reviews"
    ST.write_canonical(reviews, path)
    return ST.read_canonical(spark, path)


def _parsed_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.parse_exports(Tables(spark, tables_dir).export_lines)


def raw_export_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-string records of the CSV exports; the number of bad ones
    of every file is written as table ``bad_records`` under the run folder."""
    parsed = _parsed_exports(spark, tables_dir)
    folder = job_folder(spark, "raw_export_records")
    parsed.write.mode("overwrite").parquet(f"{folder}/parsed")
    parsed = spark.read.parquet(f"{folder}/parsed")
    X.bad_record_counts(parsed).write.mode("overwrite").parquet(f"{folder}/bad_records")
    return X.raw_records(parsed)


def typed_export_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export records with integer score and thumbs-up and a split date."""
    return X.typed_records(_parsed_exports(spark, tables_dir))


def clean_review_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed export records whose text keeps only Hangul and spaces, also
    written as CSV with a header."""
    cleaned = X.clean_records(_parsed_exports(spark, tables_dir))
    path = f"{job_folder(spark, 'clean_review_exports')}/cleaned"
    cleaned.write.mode("overwrite").parquet(path + "_parquet")
    cleaned = spark.read.parquet(path + "_parquet")
    write_table(cleaned, path)
    return cleaned


def four_field_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines naively split on commas; other field counts are quarantined."""
    split = X.four_field_split(Tables(spark, tables_dir).export_lines)
    folder = job_folder(spark, "four_field_lines")
    X.four_field_quarantine(split).write.mode("overwrite").parquet(f"{folder}/quarantine")
    return X.four_field_lines(split)


def reviews_from_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews recovered from stored pages; also exported per app as daily CSV."""
    reviews = pages_to_reviews(Tables(spark, tables_dir).review_pages)
    folder = job_folder(spark, "reviews_from_pages")
    reviews.write.mode("overwrite").parquet(f"{folder}/reviews")
    reviews = spark.read.parquet(f"{folder}/reviews")
    daily = reviews.select("page_id", "position", "app_id", "review_date", "score",
                           F.lit(None).cast("long").alias("thumbs_up"), "content")
    export_by_app(daily, f"{folder}/daily_exports", order_cols=("page_id", "position"), header=DAILY_HEADER)
    return reviews


def union_review_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews of the store feed, stored pages and CSV exports in one table."""
    t = Tables(spark, tables_dir)
    store = ST.ingest_reviews(t.store_reviews, ST.target_apps(t.store_urls)).select(
        F.lit("store").alias("source"), "app_id", "review_date", "score", "thumbs_up", "content")
    pages = pages_to_reviews(t.review_pages).select(
        F.lit("page").alias("source"), "app_id", "review_date", "score", "content")
    typed = X.typed_records(X.parse_exports(t.export_lines))
    exports = typed.select(
        F.lit("export").alias("source"), "app_id",
        F.make_date(F.col("year"), F.col("month"), F.col("day")).alias("review_date"),
        "score", "thumbs_up", "content")
    return ST.union_reviews(store, pages, exports).select(
        "source", "app_id", "review_date", "score", "thumbs_up", "content")


def export_reviews_by_app(spark: SparkSession, tables_dir: str,
                          out_path: str | None = None) -> DataFrame:
    """Write the canonical reviews as one CSV output per app and report them."""
    t = Tables(spark, tables_dir)
    reviews = ST.ingest_reviews(t.store_reviews, ST.target_apps(t.store_urls))
    path = out_path or f"{job_folder(spark, 'export_reviews_by_app')}/csv"
    return export_by_app(reviews, path)
