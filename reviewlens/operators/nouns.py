"""Nouns straight from review text, for reviews without an analysis.

A morphological analyzer is a per-row, dictionary-driven library; this job
replaces it with corpus-level Spark work. Known nouns and particles are learned
from the analyses that do exist (every word ever tagged as one), so the extractor
improves as more analyses land. Each distinct word of the texts is split into a
stem and a particle once, however often it occurs, and the answer is joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.text import keep_script, split_tokens

HANGUL_RUN = "[\\x{AC00}-\\x{D7A3}]+"


def _resolved(words: DataFrame, known_words: DataFrame, unknown: bool) -> DataFrame:
    """``word, noun`` of the distinct ``words`` that hold a noun."""
    particles = known_words.where("is_particle").select(F.col("word").alias("tail"))
    longest = particles.agg(F.max(F.length("tail"))).first()[0] or 0
    word = F.col("word")
    cuts = F.sequence(F.lit(0), F.least(F.lit(longest), F.length(word) - 1))
    parts = words.select("word", F.explode(cuts).alias("cut")).select(
        "word", F.substr(word, F.lit(1), F.length(word) - F.col("cut")).alias("stem"),
        F.substr(word, F.length(word) - F.col("cut") + 1).alias("tail"))
    parts = parts.where("tail = ''").union(parts.where("tail != ''").join(particles, "tail", "left_semi")
                                           .select("word", "stem", "tail"))
    tagged = parts.join(known_words.select(F.col("word").alias("stem"), "is_noun"), "stem", "left")
    stem = F.struct(F.length("stem").alias("n"), "stem")
    best = tagged.groupBy("word").agg(
        F.max(F.when(F.col("is_noun"), stem)).alias("known"), F.min(stem).alias("shortest"),
        F.max((F.col("tail") == "") & ~F.col("is_noun")).alias("other"))
    guess = F.when(F.lit(unknown) & ~F.coalesce("other", F.lit(False)), F.col("shortest.stem"))
    return best.select("word", F.coalesce("known.stem", guess).alias("noun")).where("noun IS NOT NULL")


def _nouns_of(df: DataFrame, words, known_words: DataFrame, unknown: bool, out: str) -> DataFrame:
    # The outer explode keeps reviews without any word (as one row with no word), so every
    # review reaches the grouping and no join back to the input is needed.
    toks = df.select("review_id", F.posexplode_outer(words).alias("pos", "word"))
    some = toks.where("word IS NOT NULL")
    nouns = _resolved(some.select("word").distinct(), known_words, unknown)
    # Rows without a word skip the join: a null key would send them all to one task.
    found = some.join(nouns, "word", "left").select("review_id", "pos", "noun").union(
        toks.where("word IS NULL").select("review_id", "pos", F.lit(None).cast("string")))
    kept = F.when(F.col("noun").isNotNull(), F.struct("pos", "noun"))
    return found.groupBy("review_id").agg(F.array_sort(F.collect_list(kept)).alias("_s")).select(
        "review_id", F.transform("_s", lambda s: s["noun"]).alias(out))


def extract_terms(df: DataFrame, known_words: DataFrame, text_col: str = "content",
                  out: str = "nouns") -> DataFrame:
    """``review_id, nouns``: nouns of each row's text in order, repeats kept;
    null or empty text gives [].

    Words are runs of Hangul syllables; ``known_words`` is what ``tagged_words`` returns.
    A word gives the longest known noun that it is, alone or before one particle. Other
    words that an analyzer has tagged (verb or adjective forms) give nothing. A word never
    seen gives itself without its longest particle.
    """
    runs = F.regexp_extract_all(F.coalesce(F.col(text_col), F.lit("")), F.lit(HANGUL_RUN), 0)
    return _nouns_of(df, runs, known_words, True, out)


def known_terms(df: DataFrame, known_words: DataFrame, text_col: str = "content",
                out: str = "nouns") -> DataFrame:
    """As ``extract_terms``, but for known nouns only, in words parted by spaces.

    All characters other than Hangul and the space are deleted first, so punctuation,
    digits and emoji inside a word do not hide its noun.
    """
    return _nouns_of(df, split_tokens(keep_script(text_col)), known_words, False, out)


def tagged_words(review_tags: DataFrame) -> DataFrame:
    """``word, is_noun, is_particle``: every tagged word and what it was ever tagged as."""
    return (review_tags.select(F.explode("tokens").alias("t")).where("t.word != ''")
            .groupBy(F.col("t.word").alias("word"))
            .agg(F.coalesce(F.max(F.col("t.pos") == "Noun"), F.lit(False)).alias("is_noun"),
                 F.coalesce(F.max(F.col("t.pos") == "Josa"), F.lit(False)).alias("is_particle")))


def agreement(extracted: DataFrame, reference: DataFrame, col: str = "nouns") -> DataFrame:
    """Token-level precision and recall of extracted nouns against a reference
    analysis, over reviews present in both (multiset overlap per review)."""
    def counts(d, name):
        return (d.select("review_id", F.explode(col).alias("w"))
                .groupBy("review_id", "w").agg(F.count("*").alias(name)))
    both = extracted.select("review_id").join(reference.select("review_id"), "review_id")
    e = counts(extracted.join(both, "review_id", "left_semi"), "ne")
    r = counts(reference.join(both, "review_id", "left_semi"), "nr")
    m = e.join(r, ["review_id", "w"], "full").fillna(0, subset=["ne", "nr"])
    agg = m.agg(F.sum(F.least("ne", "nr")).alias("hit"), F.sum("ne").alias("ne"),
                F.sum("nr").alias("nr"))
    return agg.select((F.col("hit") / F.col("ne")).alias("precision"),
                      (F.col("hit") / F.col("nr")).alias("recall"))
