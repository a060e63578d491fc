"""The labelled training table: each review's nouns minus stopwords.

Nouns come from the latest part-of-speech analysis of each review (or, where no
analysis exists, from the text itself, see ``extract_terms``). Stopwords are
removed case-insensitively with MLlib's ``StopWordsRemover``, which keeps token
order and repeats and runs as a map-side JVM function, so the whole preparation
adds no shuffle beyond the joins on ``review_id``.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.labels import label_from_score
from reviewlens.functions.text import join_tokens
from reviewlens.operators.records import nouns_from_tags

EMPTY_WORDS = "array<string>"


def remove_stopwords(df: DataFrame, col: str, stopwords: list[str], out: str,
                     case_sensitive: bool = False) -> DataFrame:
    """Remove whole tokens equal to a stopword, ignoring case by default.

    Null arrays become empty and null tokens are dropped first, because the
    remover accepts neither.
    """
    safe = F.filter(F.coalesce(F.col(col), F.array().cast(EMPTY_WORDS)), lambda t: t.isNotNull())
    staged = df.withColumn("_sw_in", safe)
    remover = StopWordsRemover(inputCol="_sw_in", outputCol=out, stopWords=list(stopwords),
                               caseSensitive=case_sensitive)
    return remover.transform(staged).drop("_sw_in")


def prepare_reviews(current: DataFrame, nouns: DataFrame, stopwords: list[str],
                    keep=("app_id", "score")) -> DataFrame:
    """``review_id, app_id, score, filtered_nouns, filtered_nouns_str, label``.

    ``current`` holds one current record per review; ``nouns`` holds
    ``review_id, nouns``. Every current review is kept, including those without
    an analysis or without nouns (they get an empty list and ''). ``keep`` names the
    columns of ``current`` to carry along; ``score`` must be among them.
    """
    joined = (current.select("review_id", *keep)
              .join(nouns, "review_id", "left"))
    filtered = remove_stopwords(joined, "nouns", stopwords, "filtered_nouns")
    return filtered.select(
        "review_id", *keep, "filtered_nouns",
        join_tokens("filtered_nouns").alias("filtered_nouns_str"),
        label_from_score("score").alias("label"),
    )


def prepare_from_tags(current: DataFrame, review_tags: DataFrame,
                      stopwords: list[str]) -> DataFrame:
    """``prepare_reviews`` with nouns taken from the latest analyses."""
    return prepare_reviews(current, nouns_from_tags(review_tags), stopwords)
