"""Jobs that collect reviews by submitted target, and the numeric form of raw exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.functions.common import utc_date
from reviewlens.operators.ordering import global_position
from reviewlens.operators.records import whole_order
from reviewlens.operators.tables import coerce_numeric, drop_incomplete
from reviewlens.plans.common import job_folder, materialize
from reviewlens.sources.exports import parse_exports, raw_records
from reviewlens.sources.store import app_targets
from reviewlens.sources.tables import Tables

TARGET = ["app_id", "language", "country"]


def reviews_by_target(records: DataFrame, targets: DataFrame, folder: str, score: int | None = None) -> DataFrame:
    """Every review of each target in the store's relevance order, optionally for one ``score``.

    ``targets`` has distinct ``app_id, language, country`` in lower case; an empty language or country
    accepts any. A review's current record is chosen among the target's own records. Records
    are put in order once, with their texts; all that follows compares places in this order, and
    texts are fetched for the records chosen. Positions come from one global order, so a target of
    any size is dealt to many tasks.
    """
    newest = Window.partitionBy("review_id").orderBy(*whole_order(records))
    placed = materialize(records.withColumn("place", F.row_number().over(newest)), folder, "placed")
    wanted = targets.select("app_id", *(F.col(c).alias(f"_{c}") for c in TARGET[1:]))
    accepted = [F.col(f"_{c}").isin("") | (F.lower(c) == F.col(f"_{c}")) for c in TARGET[1:]]
    own = (placed.select("review_id", *TARGET, "fetch_rank", "score", "place").join(wanted, "app_id")
           .where(accepted[0] & accepted[1])
           .groupBy("app_id", *(F.col(f"_{c}").alias(c) for c in TARGET[1:]), "review_id")
           .agg(F.min(F.struct("place", "fetch_rank", "score")).alias("chosen"))
           .select(*TARGET, "review_id", "chosen.*"))
    if score is not None:
        own = own.where(F.col("score") == score)
    own = materialize(global_position(own.drop("score"), [*TARGET, "fetch_rank", "review_id"], "at_all"), folder, "own")
    starts = own.groupBy(*TARGET).agg(F.min("at_all").alias("start"))
    ranked = own.join(starts, TARGET).select(
        *TARGET, "review_id", "place", (F.col("at_all") - F.col("start") + 1).cast("int").alias("position"))
    texts = placed.select("review_id", "place", utc_date("at").alias("review_date"), "score",
                          F.col("thumbs_up_count").cast("long").alias("thumbs_up"), "content")
    return ranked.join(texts, ["review_id", "place"]).select(
        *TARGET, "review_id", "position", "review_date", "score", "thumbs_up", "content")


def ingest_reviews_by_target(spark: SparkSession, tables_dir: str, score: int | None = None) -> DataFrame:
    """Every review of each submitted app, language and country, in relevance order."""
    t = Tables(spark, tables_dir)
    targets = app_targets(t.store_urls).where("app_id != ''").select(
        "app_id", F.lower("language").alias("language"), F.lower("country").alias("country")).distinct()
    return reviews_by_target(t.store_reviews.unionByName(t.country_reviews), targets,
                             job_folder(spark, "reviews_by_target"), score)


def numeric_export_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the daily exports with numbers for score and votes, incomplete ones dropped.

    Exports without a column of votes have no complete record.
    """
    numbers = ["score", "thumbs_up_count"]
    records = coerce_numeric(raw_records(parse_exports(Tables(spark, tables_dir).export_lines)), numbers)
    return drop_incomplete(records, ["row_index", "at", *numbers, "content"]).select(
        "first_line_id", "at", *numbers, "content")


#: Reviews of each target in DuckDB's SQL; ``{param}`` gives the value of a URL parameter.
REVIEWS_BY_TARGET_SQL = """
WITH targets AS (
    SELECT DISTINCT {id} AS app_id, lower({hl}) AS language, lower({gl}) AS country FROM store_urls WHERE {id} <> ''
), records AS (SELECT * FROM store_reviews UNION ALL BY NAME SELECT * FROM country_reviews),
own AS (
    SELECT t.app_id, t.language, t.country, r.* EXCLUDE (app_id, language, country), row_number() OVER (
        PARTITION BY t.app_id, t.language, t.country, review_id
        ORDER BY fetched_at DESC, thumbs_up_count DESC NULLS LAST, "at" DESC NULLS LAST, content ASC NULLS FIRST,
                 r.language, r.country, fetch_rank, score, app_version) AS rn
    FROM records r JOIN targets t ON r.app_id = t.app_id
        AND (t.language = '' OR lower(r.language) = t.language) AND (t.country = '' OR lower(r.country) = t.country)
)
SELECT app_id, language, country, review_id,
       (row_number() OVER (PARTITION BY app_id, language, country ORDER BY fetch_rank, review_id))::INT AS position,
       CAST("at" AS DATE) AS review_date, score, thumbs_up_count::BIGINT AS thumbs_up, content
FROM own WHERE rn = 1
"""
