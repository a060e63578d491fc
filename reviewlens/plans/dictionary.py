"""Jobs that read raw review text with a dictionary learned from the analyses, or with a
model that the caller brings along."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.text import SCRIPTS, keep_script, split_tokens
from reviewlens.operators import dictionary as D
from reviewlens.operators.ordering import global_position
from reviewlens.operators.records import current_texts
from reviewlens.sources.tables import Tables

#: Spaces, tabs and line breaks part the words of a raw text.
GAPS = r"[ \t\r\n]+"


def _tagged(tables: Tables) -> DataFrame:
    """``term, pos`` of every token of every analysis."""
    return tables.review_tags.select(F.explode("tokens").alias("t")).select(F.col("t.word").alias("term"), "t.pos")


def tagged_dictionary(tables: Tables) -> DataFrame:
    """``term, times, noun``: every Hangul word of the analyses with its number of occurrences.

    ``noun`` is the word itself if it is tagged as a noun most often, else null.
    """
    hangul = F.col("term").rlike("^[" + SCRIPTS["hangul"].replace(r"\x{20}", "") + "]+$")
    by_pos = _tagged(tables).where(hangul).groupBy("term", "pos").agg(F.count("*").alias("n"))
    most = F.min(F.when(F.col("pos").isNotNull(), F.struct(-F.col("n"), "pos")))["pos"]
    return by_pos.groupBy("term").agg(F.sum("n").alias("times"), most.alias("pos")).select(
        "term", "times", F.when(F.col("pos") == "Noun", F.col("term")).alias("noun"))


def ranked_dictionary(tables: Tables, first_id: int = 2) -> DataFrame:
    """``term, id``: every word of the analyses, the most frequent first; ties by code point."""
    counts = _tagged(tables).where("term != ''").groupBy("term").agg(F.count("*").alias("n"))
    return global_position(counts, [F.desc("n"), "term"]).select(
        "term", (F.col("pos") + (first_id - 1)).cast("int").alias("id"))


def nouns_in_texts(reviews: DataFrame, tables: Tables, landed: DataFrame | None = None) -> DataFrame:
    """``review_id, nouns`` of ``reviews`` (``review_id, content``), cut into words of the analyses.

    ``landed`` is as in ``reviewlens.operators.dictionary.read_words``.
    """
    return D.read_words(reviews, split_tokens(keep_script("content")), tagged_dictionary(tables), D.nouns_in_cut,
                        "nouns", "string", landed)


def segment_review_nouns(spark: SparkSession, tables_dir: str, make_analyzer: Callable | None = None) -> DataFrame:
    """``review_id, nouns`` of every current review, from its raw text, in order with repeats.

    Words are cut into known words, so that compounds and words run together give their
    parts. ``make_analyzer`` puts an analyzer of the caller's own in place of this: see
    ``reviewlens.operators.dictionary.apply_model``; it returns the nouns of each text as stored.
    """
    t = Tables(spark, tables_dir)
    current = current_texts(t.store_reviews)
    if make_analyzer is not None:
        return D.apply_model(current, make_analyzer, "content", "nouns", "string")
    return nouns_in_texts(current, t, t.store_reviews)


def encode_review_text(spark: SparkSession, tables_dir: str, max_len: int = 64,
                       make_encoder: Callable | None = None) -> DataFrame:
    """``review_id, window_no, input_ids, attention_mask``: whole review texts as subword ids.

    Ids are cut into windows of ``max_len``; none is dropped. Id 0 is padding, 1 an unknown
    character. ``make_encoder`` puts an encoder of the caller's own in place of this: see
    ``reviewlens.operators.dictionary.apply_model``; it returns the ids of each text.
    """
    t = Tables(spark, tables_dir)
    current = current_texts(t.store_reviews)
    if make_encoder is not None:
        encoded = D.apply_model(current, make_encoder, "content", "ids", "int")
    else:
        words = F.filter(F.split(F.coalesce("content", F.lit("")), GAPS), lambda w: w != "")
        encoded = D.read_words(current, words, ranked_dictionary(t), D.longest_first, "ids", "int", t.store_reviews)
    return D.in_windows(encoded, "ids", max_len)
