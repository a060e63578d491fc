"""Streaming and incremental maintenance of the review tables.

Landed store records and analyses arrive as append-only files. Structured Streaming copies them
into a Parquet table of all landed rows; its file sink logs what each batch wrote, so a restart or a
repeated batch leaves no row out and none twice. What readers want is taken from this table by
ordinary jobs: the current record or the latest analysis of each review. So the result does not depend
on arrival order or batch sizes, a late record with an older fetch never wins, and a review whose score
or analysis changes leaves nothing behind under the old one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.functions.common import utc_date
from reviewlens.operators.prepare import prepare_from_tags
from reviewlens.operators.records import current_records, latest_analysis, noun_words
from reviewlens.schema import REVIEW_TAGS, STORE_REVIEWS


class LandedStream:
    """Landed Parquet files of one schema, streamed into a table of all their rows.

    Folder layout under ``root``: ``landed`` (the table) and ``checkpoint`` (stream progress). The
    two belong together: remove both or neither.
    """

    schema = None

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = os.path.join(root, "landed")
        self.checkpoint = os.path.join(root, "checkpoint")

    def run(self, source: str, pattern: str | None = None, max_files_per_trigger: int | None = None,
            available_now: bool = True):
        """Stream the Parquet files of folder ``source`` (only names matching ``pattern`` when given)
        until those present at start are processed, or forever when ``available_now`` is false."""
        reader = self.spark.readStream.schema(self.schema)
        if pattern:
            reader = reader.option("pathGlobFilter", pattern)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        writer = (reader.parquet(source).writeStream.format("parquet").option("path", self.path)
                  .option("checkpointLocation", self.checkpoint))
        query = (writer.trigger(availableNow=True) if available_now else writer).start()
        if available_now:
            query.awaitTermination()
        return query

    def rows(self) -> DataFrame:
        """All rows landed so far; none before the first run."""
        context = self.spark.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(self.path)
        if not path.getFileSystem(context._jsc.hadoopConfiguration()).exists(path):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)


class ReviewStream(LandedStream):
    """Landed store records, read as current reviews."""

    schema = STORE_REVIEWS

    def reviews(self) -> DataFrame:
        """``review_id, app_id, review_date, score, thumbs_up, content, fetched_at``."""
        return current_records(self.rows()).select(
            "review_id", "app_id", utc_date("at").alias("review_date"), "score",
            F.col("thumbs_up_count").cast("long").alias("thumbs_up"), "content", "fetched_at")

    def score_counts(self) -> DataFrame:
        """``app_id, score, n``: current reviews per app and score."""
        return (current_records(self.rows()).where(F.col("score").isNotNull())
                .groupBy("app_id", "score").agg(F.count("*").alias("n")))


class NounStream(LandedStream):
    """Landed analyses, read as noun counts over each review's latest one."""

    schema = REVIEW_TAGS

    def noun_counts(self, min_len: int = 2) -> DataFrame:
        """``term, n``: occurrences of nouns of at least ``min_len`` characters."""
        return (latest_analysis(self.rows()).select(F.explode(noun_words()).alias("term"))
                .where(F.length("term") >= min_len)
                .groupBy("term").agg(F.count("*").alias("n")))


# Batch upserts.

def upsert_records(table: DataFrame | None, fresh: DataFrame) -> DataFrame:
    """``table`` with ``fresh`` landed records merged into it by ``review_id``.

    A table has the current record of each review, and the times of its first and last fetch. Merging
    a batch twice changes nothing. Without a table, the records make a new one.
    """
    rows = fresh.withColumns({"first_fetched_at": F.col("fetched_at"), "last_fetched_at": F.col("fetched_at")})
    if table is not None:
        rows = table.unionByName(rows)
    review = Window.partitionBy("review_id")
    return current_records(rows.withColumns({
        "first_fetched_at": F.min("first_fetched_at").over(review),
        "last_fetched_at": F.max("last_fetched_at").over(review)}))


def refresh_prepared(table: DataFrame, records: DataFrame, tags: DataFrame, stopwords: list[str],
                     changed: DataFrame) -> DataFrame:
    """The prepared ``table`` with the reviews in ``changed`` prepared anew from all their records and
    analyses; all others stay as they are."""
    ids = changed.select("review_id").distinct()
    fresh = prepare_from_tags(current_records(records.join(ids, "review_id", "left_semi")),
                              tags.join(ids, "review_id", "left_semi"), stopwords)
    return table.join(ids, "review_id", "left_anti").unionByName(fresh)
