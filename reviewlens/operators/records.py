"""Row-level record operators: current records, latest analyses, canonical rows.

Store records are landed more than once: exact duplicate landings, and
re-fetches with more thumbs-up, a new score or edited text. Every review-level
job works on one *current* record per review. Part-of-speech analyses are also
delivered more than once; jobs use each review's latest analysis.

Both are ``row_number() == 1`` windows partitioned by ``review_id``. Spark plans
them with a partial ``WindowGroupLimit`` before the shuffle, so repeated
landings are dropped map-side, and the output stays hash-partitioned by
``review_id`` so later joins on the id reuse that shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.common import utc_date

# Order that picks a review's current record: the latest fetch, then more
# thumbs-up, then a later review time, then smaller text; nulls rank least.
def current_order():
    return [
        F.col("fetched_at").desc_nulls_last(),
        F.col("thumbs_up_count").desc_nulls_last(),
        F.col("at").desc_nulls_last(),
        F.col("content").asc_nulls_first(),
    ]

# Order that picks a review's latest analysis.
def latest_analysis_order():
    return [
        F.col("analyzed_at").desc_nulls_last(),
        F.col("analyzer").desc_nulls_last(),
    ]


def first_per_key(df: DataFrame, key, order) -> DataFrame:
    """The first row per ``key`` in ``order``; a total order makes it stable."""
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def whole_order(store_reviews: DataFrame) -> list:
    """The current order, and for rows that tie on it the remaining columns.

    Non-null values come first, so the more complete copy survives and the choice
    does not depend on partitioning.
    """
    return current_order() + [F.col(c).asc_nulls_last() for c in store_reviews.columns
                              if c not in ("review_id", "fetched_at", "thumbs_up_count", "at", "content")]


def current_records(store_reviews: DataFrame) -> DataFrame:
    """One row per ``review_id``: its current record, all columns kept."""
    return first_per_key(store_reviews, "review_id", whole_order(store_reviews))


def current_texts(store_reviews: DataFrame) -> DataFrame:
    """``review_id, content`` of each review's current record.

    Records that tie on the current order have the same text, so no other columns are shuffled.
    """
    narrow = store_reviews.select("review_id", "fetched_at", "thumbs_up_count", "at", "content")
    return current_records(narrow).select("review_id", "content")


def newest_values(store_reviews: DataFrame, *columns: str) -> DataFrame:
    """``review_id, value, tied``: ``columns`` of each review's newest record as a struct.

    Records are ordered by fetch time, thumbs-up and review time only. ``tied`` marks
    reviews whose first records in this order differ in ``columns``.
    """
    narrow = dict.fromkeys(("review_id", "fetched_at", "thumbs_up_count", "at", *columns))
    w = Window.partitionBy("review_id").orderBy(*current_order()[:3])
    first = store_reviews.select(*narrow).withColumn("_rank", F.rank().over(w)).where("_rank = 1")
    value = F.struct(*columns)
    return first.groupBy("review_id").agg(F.min(value).alias("value"), F.max(value).alias("_most")).select(
        "review_id", "value", (~F.col("value").eqNullSafe(F.col("_most"))).alias("tied"))


def canonical_reviews(current: DataFrame) -> DataFrame:
    """Project current records onto the canonical review table."""
    return current.select(
        "review_id",
        "app_id",
        utc_date("at").alias("review_date"),
        "score",
        F.col("thumbs_up_count").cast("long").alias("thumbs_up"),
        "content",
    )


def latest_analysis(review_tags: DataFrame) -> DataFrame:
    """One row per ``review_id``: its latest analysis.

    Identical repeated rows collapse; rows that still tie are ordered by their
    tokens so that the choice is stable.
    """
    return first_per_key(review_tags, "review_id",
                         latest_analysis_order() + [F.col("tokens").asc_nulls_first()])


def noun_words(tokens_col="tokens", pos: str = "Noun"):
    """Words of the tokens tagged exactly ``pos``, in order; null gives []."""
    t = F.col(tokens_col) if isinstance(tokens_col, str) else tokens_col
    words = F.transform(F.filter(t, lambda x: x["pos"] == F.lit(pos)), lambda x: x["word"])
    return F.coalesce(words, F.array().cast("array<string>"))


def nouns_from_tags(review_tags: DataFrame) -> DataFrame:
    """``review_id, nouns``: nouns of each review's latest analysis."""
    return latest_analysis(review_tags).select("review_id", noun_words().alias("nouns"))


def filter_by_pos(tagged: DataFrame, tags=("Noun",), tokens_col: str = "tokens",
                  out: str = "words") -> DataFrame:
    """Keep the words of tokens whose tag is one of ``tags``, in order."""
    wanted = F.array(*[F.lit(t) for t in tags])
    words = F.transform(
        F.filter(F.col(tokens_col), lambda x: F.array_contains(wanted, x["pos"])),
        lambda x: x["word"])
    return tagged.withColumn(out, F.coalesce(words, F.array().cast("array<string>")))
