"""Report jobs over the landed store records, analyses and classifier scores.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame; nothing is
collected. Jobs that must leave files behind write them under the session's
shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.text import blank_non_script, snippet
from reviewlens.operators import neural as N
from reviewlens.operators import stats as S
from reviewlens.operators.model import seeded_split as seeded
from reviewlens.operators.records import current_records, nouns_from_tags
from reviewlens.plans.common import current_values, job_folder
from reviewlens.sources.files import write_term_counts
from reviewlens.sources.stopwords import stopword_entries, stopword_set as distinct_stopwords
from reviewlens.sources.tables import Tables

NEURAL_MODEL = "clf-tuned"


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_records(Tables(spark, tables_dir).store_reviews)


def _values(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return current_values(Tables(spark, tables_dir).store_reviews, *columns)


def rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current reviews per app and star score, with each score's share."""
    return S.score_distribution(_values(spark, tables_dir, "app_id", "score")).select(
        "app_id", "score", "n", "share")


def average_rating_by_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rating and review counts per app, plus an all-apps row."""
    return S.average_rating(_values(spark, tables_dir, "app_id", "score"))


def monthly_rating_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews and mean rating per app and UTC month of writing."""
    return S.monthly_rating(_values(spark, tables_dir, "app_id", "at", "score"))


def rating_by_app_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews and mean rating per app and app version."""
    return S.rating_by_version(_values(spark, tables_dir, "app_id", "app_version", "score"))


def most_helpful_reviews(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k current reviews with most thumbs-up per app."""
    return S.most_helpful(_current(spark, tables_dir), k).select(
        "app_id", "rank", "review_id", "thumbs_up_count", "score", "content")


def capped_reviews_by_relevance(spark: SparkSession, tables_dir: str, cap: int = 1000,
                                score: int | None = None) -> DataFrame:
    """At most ``cap`` current reviews per app in the store's relevance order."""
    return S.capped_by_relevance(_current(spark, tables_dir), cap, score).select(
        "app_id", "review_id", "fetch_rank", "score", "content")


def filter_reviews_by_score(spark: SparkSession, tables_dir: str, scores=(1, 2)) -> DataFrame:
    """Current reviews whose score is in ``scores``."""
    return (_current(spark, tables_dir).where(F.col("score").isin(*scores))
            .select("review_id", "app_id", "score", "content"))


def first_review_snippets(spark: SparkSession, tables_dir: str, n: int = 20,
                          width: int = 30) -> DataFrame:
    """The first ``n`` current reviews by id with a ``width``-character snippet."""
    return (_current(spark, tables_dir).orderBy("review_id").limit(n)
            .select("review_id", "score", snippet("content", width).alias("snippet")))


def blank_non_hangul(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current review's text with every non-syllable replaced by a space."""
    return _current(spark, tables_dir).select(
        "review_id", blank_non_script("content").alias("blanked"))


def drop_incomplete_reviews(spark: SparkSession, tables_dir: str,
                            subset=("score", "content")) -> DataFrame:
    """Current reviews with no null in ``subset``; empty text stays."""
    return (_current(spark, tables_dir).na.drop(subset=list(subset))
            .select("review_id", "app_id", "score", "content"))


def dedupe_review_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per repeated (text, thumbs-up, score), keeping the lowest id."""
    return S.dedupe_content(_current(spark, tables_dir)).select(
        "review_id", "content", "thumbs_up_count", "score", "n_copies")


def dense_review_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A dense 1..N sequence over current reviews in review-time order."""
    return S.dense_ids(_current(spark, tables_dir))


def seeded_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training or test for each review id, by a seeded hash of the id."""
    ids = Tables(spark, tables_dir).store_reviews.select("review_id").distinct()
    return seeded(ids)


def content_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word-token occurrences and review counts over current review texts."""
    return S.content_terms(_current(spark, tables_dir))


def approx_review_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of text length per app."""
    return S.length_quantiles(_current(spark, tables_dir))


def nouns_from_tags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nouns of each review's latest analysis."""
    return nouns_from_tags(Tables(spark, tables_dir).review_tags)


def _noun_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.term_counts(nouns_from_tags(Tables(spark, tables_dir).review_tags))


def ranked_noun_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Noun occurrences ranked by count, also written as a tab-separated file."""
    ranked = S.rank_terms(_noun_counts(spark, tables_dir))
    folder = job_folder(spark, "ranked_noun_counts")
    write_term_counts(ranked, f"{folder}/term_counts.tsv")
    return spark.read.parquet(_save(ranked, f"{folder}/ranked")).select("term", "n", "rank")


def _save(df: DataFrame, path: str) -> str:
    df.write.mode("overwrite").parquet(path)
    return path


def term_counts_by_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Noun occurrences over rated reviews beside those of three stars or fewer."""
    t = Tables(spark, tables_dir)
    scored = nouns_from_tags(t.review_tags).join(
        current_values(t.store_reviews, "score"), "review_id")
    return S.term_counts_by_band(scored)


def stopword_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated stopword file as distinct entries."""
    return distinct_stopwords(Tables(spark, tables_dir).stopword_lines)


def stopword_candidates(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """The most frequent nouns not yet on the stopword list."""
    t = Tables(spark, tables_dir)
    return S.stopword_candidates(_noun_counts(spark, tables_dir),
                                 stopword_entries(t.stopword_lines), k)


def _nouns_by_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    apps = current_values(t.store_reviews, "app_id")
    occ = nouns_from_tags(t.review_tags).join(apps, "review_id")
    return occ.select("app_id", F.explode("nouns").alias("term"))


def approx_distinct_nouns_by_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct nouns per app."""
    return S.approx_distinct_terms(_nouns_by_app(spark, tables_dir))


def approx_top_nouns(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """Estimated hundred most frequent nouns from one sketch pass."""
    nouns = nouns_from_tags(Tables(spark, tables_dir).review_tags)
    return S.approx_top_terms(S.noun_occurrences(nouns), k)


# Classifier scores.

def _predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.latest_predictions(Tables(spark, tables_dir).neural_scores)


def _labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.labelled_predictions(_predictions(spark, tables_dir),
                                  N.review_labels(_values(spark, tables_dir, "score")))


def neural_sentiment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classifier accuracy per model against star labels."""
    return N.sentiment_report(_labelled(spark, tables_dir))


def precision_recall_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class-1 precision, recall and F1 per classifier model."""
    return N.precision_recall_f1(_labelled(spark, tables_dir))


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area under the ROC curve of each model's logit margin."""
    return N.roc_auc(_labelled(spark, tables_dir))


def attach_predictions(spark: SparkSession, tables_dir: str,
                       model: str = NEURAL_MODEL) -> DataFrame:
    """Every current review with its latest prediction from ``model``."""
    return N.attach_predictions(_current(spark, tables_dir), _predictions(spark, tables_dir), model)


def neural_corrected_rating(spark: SparkSession, tables_dir: str,
                            model: str = NEURAL_MODEL) -> DataFrame:
    """Per-app rating before and after dropping classifier contradictions."""
    return N.neural_corrected_rating(_values(spark, tables_dir, "app_id", "score"),
                                     _predictions(spark, tables_dir), model)


def top_repeated_texts_by_sentiment(spark: SparkSession, tables_dir: str,
                                    k: int = 10) -> DataFrame:
    """The most repeated whole texts per model and predicted sentiment."""
    return N.top_texts_by_sentiment(_predictions(spark, tables_dir),
                                    _current(spark, tables_dir), k)


def top_terms_by_sentiment(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The most frequent nouns per model and predicted sentiment."""
    t = Tables(spark, tables_dir)
    return N.top_terms_by_sentiment(_predictions(spark, tables_dir),
                                    nouns_from_tags(t.review_tags), k)


def version_rating_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per app and version, the mean rating and its change from the previous
    version, to spot releases that hurt ratings."""
    return S.version_changes(_values(spark, tables_dir, "app_id", "app_version", "at", "score"))


def helpful_weighted_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per app and overall, the plain and the thumbs-up-weighted mean rating."""
    return S.helpful_weighted_rating(_values(spark, tables_dir, "app_id", "score", "thumbs_up_count"))
