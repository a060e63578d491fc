"""Rating and term statistics over current reviews and analyses.

Every aggregate here is partial-aggregated before its shuffle, so a hot app,
score or term is combined map-side instead of landing whole in one task.
Top-k per group uses ``row_number() <= k``, which Spark runs as a partial
window group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.common import utc_month
from reviewlens.functions.text import word_tokens
from reviewlens.operators.joins import bounded_broadcast
from reviewlens.operators.ordering import global_position


def score_distribution(reviews: DataFrame, by=("app_id",)) -> DataFrame:
    """``by..., score, n, share``: reviews per score among non-null scores;
    ``share`` is the fraction of the group's rated reviews."""
    by = list(by)
    counts = (reviews.where(F.col("score").isNotNull())
              .groupBy(*by, "score").agg(F.count("*").alias("n")))
    total = F.sum("n").over(Window.partitionBy(*by)) if by else F.sum("n").over(Window.partitionBy())
    return counts.withColumn("share", F.col("n") / total)


def average_rating(reviews: DataFrame, group: str = "app_id") -> DataFrame:
    """Per ``group`` plus an all-groups row (``group`` null): reviews, rated
    reviews and the mean of non-null scores."""
    return reviews.rollup(group).agg(
        F.count("*").alias("n_reviews"),
        F.count("score").alias("n_rated"),
        F.avg("score").alias("mean_score"))


def monthly_rating(reviews: DataFrame, ts: str = "at") -> DataFrame:
    """``app_id, month, n, mean_score`` by UTC month of writing; null times
    are left out."""
    return (reviews.withColumn("month", utc_month(ts)).where(F.col("month").isNotNull())
            .groupBy("app_id", "month")
            .agg(F.count("*").alias("n"), F.avg("score").alias("mean_score")))


def rating_by_version(reviews: DataFrame) -> DataFrame:
    """``app_id, app_version, n, mean_score``; a null version is its own group."""
    return reviews.groupBy("app_id", "app_version").agg(
        F.count("*").alias("n"), F.avg("score").alias("mean_score"))


def top_per_group(df: DataFrame, group, order, k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows per group in ``order`` with a 1-based ``rank``."""
    groups = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*groups).orderBy(*order)
    return (df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)
            .withColumn(rank, F.col(rank).cast("int")))


def most_helpful(reviews: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` reviews with most thumbs-up per app (nulls last, ties by id)."""
    return top_per_group(reviews, "app_id",
                         [F.col("thumbs_up_count").desc_nulls_last(), F.col("review_id")], k)


def capped_by_relevance(reviews: DataFrame, cap: int = 1000, score: int | None = None) -> DataFrame:
    """At most ``cap`` reviews per app in relevance order, optionally for one score."""
    if score is not None:
        reviews = reviews.where(F.col("score") == score)
    return top_per_group(reviews, "app_id", [F.col("fetch_rank"), F.col("review_id")], cap)


def dedupe_content(reviews: DataFrame,
                   subset=("content", "thumbs_up_count", "score")) -> DataFrame:
    """One row per group of equal ``subset`` values (nulls equal nulls):
    the smallest ``review_id`` and the group's size."""
    return reviews.groupBy(*subset).agg(F.min("review_id").alias("review_id"),
                                        F.count("*").alias("n_copies"))


def dense_ids(reviews: DataFrame) -> DataFrame:
    """``review_id, seq``: 1..N in review-time order (nulls last), ties by id."""
    keyed = reviews.select("review_id", "at")
    ranked = global_position(keyed, [F.col("at").asc_nulls_last(), F.col("review_id")], out="seq")
    return ranked.select("review_id", "seq")


def content_terms(reviews: DataFrame, text_col: str = "content") -> DataFrame:
    """``term, n, n_reviews``: word tokens of the text, occurrences and the
    number of reviews holding each term, from one aggregation by term."""
    from reviewlens.operators.features import first_occurrences

    occ = first_occurrences(reviews.select(word_tokens(text_col).alias("terms")))
    return occ.groupBy("term").agg(F.count("*").alias("n"),
                                   F.count_if("first").cast("long").alias("n_reviews"))


def length_quantiles(reviews: DataFrame, text_col: str = "content",
                     accuracy: int = 10_000) -> DataFrame:
    """``app_id, n, p50, p90, p99`` of text length in code points; null text is
    left out. ``percentile_approx`` keeps a mergeable sketch per app, so its
    rank error is about ``n / accuracy``."""
    lengths = reviews.where(F.col(text_col).isNotNull()).select(
        "app_id", F.length(text_col).alias("len"))
    q = F.percentile_approx("len", [0.5, 0.9, 0.99], accuracy)
    out = lengths.groupBy("app_id").agg(F.count("*").alias("n"), q.alias("q"))
    return out.select("app_id", "n", F.col("q")[0].cast("int").alias("p50"),
                      F.col("q")[1].cast("int").alias("p90"),
                      F.col("q")[2].cast("int").alias("p99"))


def noun_occurrences(nouns: DataFrame, min_len: int = 2, nouns_col: str = "nouns",
                     keep=()) -> DataFrame:
    """Explode nouns of at least ``min_len`` code points into ``term`` rows."""
    return (nouns.select("review_id", *keep, F.explode(nouns_col).alias("term"))
            .where(F.length("term") >= min_len))


def rank_terms(counts: DataFrame, n_col: str = "n", rank: str = "rank") -> DataFrame:
    """Add the 1-based rank by count descending, then term ascending.

    Terms can be many, so the rank is computed on range partitions rather than
    in one window task.
    """
    ranked = global_position(counts, [F.col(n_col).desc(), F.col("term")], out=rank)
    return ranked.withColumn(rank, F.col(rank).cast("int"))


def term_counts(nouns: DataFrame, min_len: int = 2) -> DataFrame:
    """``term, n``: occurrences of nouns of two or more code points."""
    return noun_occurrences(nouns, min_len).groupBy("term").agg(F.count("*").alias("n"))


def term_counts_by_band(nouns_scored: DataFrame, max_score: int = 3,
                        min_len: int = 2) -> DataFrame:
    """``term, n_all, n_low``: occurrences over rated reviews and over those
    with ``score <= max_score``, from one aggregate."""
    occ = noun_occurrences(nouns_scored.where(F.col("score").isNotNull()), min_len, keep=("score",))
    return occ.groupBy("term").agg(
        F.count("*").alias("n_all"),
        F.count_if(F.col("score") <= max_score).cast("long").alias("n_low"))


def stopword_candidates(counts: DataFrame, stopwords: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` most frequent terms not on the list (compared ignoring case)."""
    listed = bounded_broadcast(stopwords.select(F.lower("term").alias("_lt")).distinct())
    unlisted = counts.join(listed, F.lower(counts["term"]) == listed["_lt"], "left_anti")
    top = unlisted.orderBy(F.desc("n"), F.asc("term")).limit(k)
    w = Window.orderBy(F.desc("n"), F.asc("term"))
    return top.select("term", "n", F.row_number().over(w).cast("int").alias("rank"))


def approx_distinct_terms(occurrences: DataFrame, group: str = "app_id",
                          rsd: float = 0.01) -> DataFrame:
    """``group, approx_distinct``: HyperLogLog++ estimate per group; the sketch
    is combined map-side, so a hot group costs no more than a cold one."""
    return occurrences.groupBy(group).agg(
        F.approx_count_distinct("term", rsd).alias("approx_distinct"))


def approx_top_terms(occurrences: DataFrame, k: int = 100,
                     max_items_tracked: int = 100_000) -> DataFrame:
    """``term, approx_n``: the ``k`` most frequent terms from one pass of a
    mergeable frequent-items sketch (``approx_top_k``)."""
    top = occurrences.agg(F.call_function("approx_top_k", F.col("term"), F.lit(k),
                                          F.lit(max_items_tracked)).alias("top"))
    return top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("term"), F.col("t.count").cast("long").alias("approx_n"))


def version_changes(reviews: DataFrame) -> DataFrame:
    """``app_id, app_version, n, mean_score, first_at, prev_version, prev_mean,
    change``: per app and version (null versions left out), the mean rating and
    its change from the version before it, versions ordered by their first
    review time (ties by version). The window runs over the per-version
    aggregate, one row per version."""
    per_version = (reviews.where(F.col("app_version").isNotNull())
                   .groupBy("app_id", "app_version")
                   .agg(F.count("*").alias("n"), F.avg("score").alias("mean_score"),
                        F.min("at").alias("first_at")))
    w = Window.partitionBy("app_id").orderBy(F.col("first_at").asc_nulls_last(), "app_version")
    return (per_version
            .withColumn("prev_version", F.lag("app_version").over(w))
            .withColumn("prev_mean", F.lag("mean_score").over(w))
            .withColumn("change", F.col("mean_score") - F.col("prev_mean")))


def helpful_weighted_rating(reviews: DataFrame, group: str = "app_id") -> DataFrame:
    """Per ``group`` and overall: rated reviews, the plain mean score and the
    mean weighted by ``1 + thumbs_up_count`` (a review nobody voted on still
    counts once)."""
    rated = reviews.where(F.col("score").isNotNull())
    weight = F.lit(1) + F.coalesce(F.col("thumbs_up_count"), F.lit(0)).cast("long")
    return rated.rollup(group).agg(
        F.count("*").alias("n_rated"), F.avg("score").alias("mean_score"),
        (F.sum(F.col("score") * weight) / F.sum(weight)).alias("weighted_mean"))
