"""Store sources: fetch targets from submitted URLs, record checks, ingest.

Landed store records are turned into the canonical review table here: only the
apps named by submitted URLs, one current record per review, written
partitioned by app so that per-app jobs prune to their own folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.urls import app_id_param, country_param, language_param
from reviewlens.operators.joins import bounded_broadcast
from reviewlens.operators.records import canonical_reviews, current_records
from reviewlens.schema import CANONICAL

REASONS = ("null_score", "score_out_of_range", "null_at", "at_after_fetch",
           "null_content", "unknown_app", "repeated_landing")


def app_targets(urls: DataFrame) -> DataFrame:
    """``url_id, app_id, language, country`` from each URL's query parameters."""
    return urls.select("url_id", app_id_param("url").alias("app_id"),
                       language_param("url").alias("language"),
                       country_param("url").alias("country"))


def target_apps(urls: DataFrame) -> DataFrame:
    """Distinct non-empty app ids named by the URLs."""
    return (urls.select(app_id_param("url").alias("app_id"))
            .where(F.col("app_id") != "").distinct())


def check_records(records: DataFrame, targets: DataFrame) -> DataFrame:
    """Each distinct landed row with ``copies`` (how often it landed) and
    ``reasons``: the record rules it breaks.

    Identical copies are grouped by an aggregate rather than a window, so a
    group of copies, however large, is combined map-side. A row that landed
    more than once is a repeated landing (every copy counts); an app not
    named by any target is unknown.
    """
    cols = records.columns
    distinct = records.groupBy(*cols).agg(F.count("*").alias("copies"))
    known = bounded_broadcast(targets.select(F.col("app_id").alias("_known")))
    flagged = distinct.join(known, F.col("app_id") == F.col("_known"), "left")
    checks = [
        (F.col("score").isNull(), "null_score"),
        (F.col("score").isNotNull() & ~F.col("score").between(1, 5), "score_out_of_range"),
        (F.col("at").isNull(), "null_at"),
        (F.col("at") > F.col("fetched_at"), "at_after_fetch"),
        (F.col("content").isNull(), "null_content"),
        (F.col("_known").isNull(), "unknown_app"),
        (F.col("copies") > 1, "repeated_landing"),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for cond, name in checks]),
                       lambda r: r.isNotNull())
    return flagged.withColumn("reasons", reasons).drop("_known")


def quarantine_summary(checked: DataFrame) -> DataFrame:
    """``review_id, reason, n_rows``: landed rows per review and reason."""
    return (checked.select("review_id", "copies", F.explode("reasons").alias("reason"))
            .groupBy("review_id", "reason").agg(F.sum("copies").cast("long").alias("n_rows")))


def passed_records(checked: DataFrame) -> DataFrame:
    """Records that break no rule (each landed once), in their landed columns."""
    return checked.where(F.size("reasons") == 0).drop("reasons", "copies")


def ingest_reviews(records: DataFrame, targets: DataFrame) -> DataFrame:
    """The canonical review table: current records of reviews of target apps."""
    apps = bounded_broadcast(targets.select("app_id"))
    current = current_records(records)
    return canonical_reviews(current.join(apps, "app_id", "left_semi"))


def write_canonical(reviews: DataFrame, path: str, partitions: int | None = None) -> str:
    """Overwrite the canonical table at ``path``, partitioned by ``app_id``.

    Rows are first range-partitioned on ``(app_id, review_id)``: small apps
    share a range, a large app spreads over as many ranges as its size needs,
    so each app folder gets few, evenly sized files sorted by review id,
    instead of one small file per writing task and app.
    """
    n = partitions or int(reviews.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (reviews.repartitionByRange(n, "app_id", "review_id")
     .sortWithinPartitions("app_id", "review_id")
     .write.mode("overwrite").partitionBy("app_id").parquet(path))
    return path


def read_canonical(spark: SparkSession, path: str) -> DataFrame:
    """Read the canonical table back in its declared column order."""
    df = spark.read.schema(CANONICAL).parquet(path)
    return df.select(*[f.name for f in CANONICAL.fields])


def union_reviews(*dfs: DataFrame) -> DataFrame:
    """UNION ALL by column name; missing columns become null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
