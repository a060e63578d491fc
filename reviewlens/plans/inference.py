"""Jobs that stand in for per-row libraries: nouns from raw text, and batch
scoring with a caller-supplied text classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators.features import VOCAB_SIZE
from reviewlens.operators.inference import batch_classify as classify, lexicon_classifier
from reviewlens.operators.nouns import extract_terms, tagged_words
from reviewlens.operators.records import current_records
from reviewlens.plans.training import _closed_form
from reviewlens.sources.tables import Tables

# The lexicon is cut from the vocabulary, so it never holds more terms than
# the vocabulary size; the classifier ships it to every task.
MAX_LEXICON_TERMS = VOCAB_SIZE


def extract_nouns_from_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``review_id, nouns`` of every current review, read from its raw text
    with the noun vocabulary learned from the existing analyses."""
    t = Tables(spark, tables_dir)
    return extract_terms(current_records(t.store_reviews), tagged_words(t.review_tags))


def batch_classify(spark: SparkSession, tables_dir: str, batch_size: int = 256) -> DataFrame:
    """``review_id, logits, label`` of every current review, scored in Arrow
    batches by a linear bag-of-words classifier whose weights are the
    closed-form lexicon's log-odds coefficients."""
    _, _, lexicon, _ = _closed_form(spark, tables_dir, "batch_classify")
    rows = lexicon.select("term", "coefficient").limit(MAX_LEXICON_TERMS + 1).collect()
    if len(rows) > MAX_LEXICON_TERMS:
        raise ValueError("lexicon larger than a classifier should carry")
    weights = {r["term"]: float(r["coefficient"]) for r in rows}
    current = current_records(Tables(spark, tables_dir).store_reviews)
    return classify(current, lexicon_classifier(weights), "content", batch_size)
