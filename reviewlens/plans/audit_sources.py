"""The rating audit over other inputs: raw texts, CSV exports, several countries and new reviews.

All of them train one sentiment model (on their own rows, or on earlier ones for new reviews), flag the reviews whose words
contradict their stars, and report ratings with and without these.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import audit as A
from reviewlens.operators.nouns import known_terms, tagged_words
from reviewlens.operators.prepare import prepare_reviews
from reviewlens.operators.records import current_records, nouns_from_tags
from reviewlens.plans.audit import audit_prepared, learned_coefficients, train_sentiment
from reviewlens.plans.common import current_values, job_folder, materialize, stopword_list
from reviewlens.sources import exports as X
from reviewlens.sources.files import write_prepared, write_table
from reviewlens.sources.tables import Tables


def _audit_texts(tables: Tables, reviews: DataFrame, folder: str) -> DataFrame:
    """Audit ``reviews`` (``review_id, app_id, score, content``) on the nouns of their text."""
    words = materialize(tagged_words(tables.review_tags), folder, "tagged_words")
    prep = materialize(prepare_reviews(reviews, known_terms(reviews, words), stopword_list(tables)),
                       folder, "prepared")
    write_prepared(prep, f"{folder}/prepared_csv")
    run = train_sentiment(tables.spark, prep, folder, report=print)
    return audit_prepared(prep, run.coefficients, folder)


def audit_reviews_from_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit every app from review text alone, so that reviews without a delivered
    analysis count with their nouns too."""
    tables = Tables(spark, tables_dir)
    folder = job_folder(spark, "audit_reviews_from_text")
    reviews = current_records(tables.store_reviews).select("review_id", "app_id", "score", "content")
    return _audit_texts(tables, materialize(reviews, folder, "reviews"), folder)


def audit_review_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole flow from raw CSV exports: parse, clean, extract nouns, train and audit.

    Every record counts, also those with equal text. The cleaned reviews are written as
    CSV with a header beside the prepared table.
    """
    tables = Tables(spark, tables_dir)
    folder = job_folder(spark, "audit_review_exports")
    parsed = materialize(X.parse_exports(tables.export_lines), folder, "parsed")
    write_table(X.clean_records(parsed), f"{folder}/cleaned_csv")
    reviews = X.typed_records(parsed).select(F.col("first_line_id").alias("review_id"), "app_id", "score", "content")
    return _audit_texts(tables, reviews, folder)


def audit_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per app and fetch country, the mean rating before and after removing contradictions.

    A review fetched for several countries counts once, under its current record. One
    model is trained on the reviews of all countries.
    """
    tables = Tables(spark, tables_dir)
    folder = job_folder(spark, "audit_by_country")
    records = tables.store_reviews.unionByName(tables.country_reviews)
    tags = tables.review_tags.unionByName(tables.country_review_tags)
    keep = ("app_id", "country", "score")
    prep = materialize(prepare_reviews(current_values(records, *keep), nouns_from_tags(tags),
                                       stopword_list(tables), keep), folder, "prepared")
    lexicon = materialize(A.polarity_lexicon(train_sentiment(spark, prep, folder).coefficients),
                          folder, "lexicon")
    flags = A.flag_contradictions(A.polarity_counts(prep, lexicon, keep=keep))
    return flags.groupBy("app_id", "country").agg(*A.before_after("split")).select(
        "app_id", "country", "n_reviews", "mean_before", "n_inflated", "n_deflated", "mean_after")


def audit_new_reviews(spark: SparkSession, tables_dir: str,
                      cutoff: datetime = datetime(2024, 1, 1, tzinfo=timezone.utc)) -> DataFrame:
    """Judge newly landed reviews with a lexicon learned from what was known before ``cutoff``.

    Only records fetched and analyses made before it train the model, so new reviews never change
    the lexicon that judges them. A review fetched before is not new when it is fetched again.
    """
    tables, keep = Tables(spark, tables_dir), ("app_id", "score")
    folder, stopwords = job_folder(spark, "audit_new_reviews"), stopword_list(tables)
    records, tags = tables.store_reviews, tables.review_tags
    before = records.where(F.col("fetched_at") < F.lit(cutoff))
    earlier = prepare_reviews(current_values(before, *keep),
                              nouns_from_tags(tags.where(F.col("analyzed_at") < F.lit(cutoff))), stopwords)
    coefficients = learned_coefficients(materialize(earlier, folder, "earlier"), folder)
    landed = records.join(before.select("review_id").distinct(), "review_id", "left_anti")
    new = materialize(prepare_reviews(current_values(landed, *keep), nouns_from_tags(tags), stopwords), folder, "new")
    return audit_prepared(new, coefficients, folder, show_examples=False)
