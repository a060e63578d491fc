"""Term features of prepared reviews: vocabulary, counts, TF-IDF, hashing.

The long-form tables (``review_id, term, ...``) serve SQL-style reporting; the
vector forms feed MLlib. Only vocabulary-sized data reaches the driver: the
vocabulary is capped by ``size`` and its cap is what bounds every broadcast of
it.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.feature import (CountVectorizerModel, ElementwiseProduct, HashingTF,
                                Normalizer)
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.text import word_tokens

VOCAB_SIZE = 10_000


def with_terms(prepared: DataFrame, text_col: str = "filtered_nouns_str",
               out: str = "terms") -> DataFrame:
    """Add the word tokens of the joined nouns (lowercased, two or more chars)."""
    return prepared.withColumn(out, word_tokens(text_col))


def first_occurrences(df: DataFrame, terms_col: str = "terms", keep=()) -> DataFrame:
    """One row per token: ``keep..., term, first`` where ``first`` marks one
    occurrence of each term in its row (so it counts towards document frequency).

    Tokens are sorted inside the row, and each change of value is marked."""
    tokens = F.sort_array(terms_col)
    before = F.concat(F.array(F.lit(None).cast("string")), tokens)
    pairs = F.explode(F.arrays_zip(tokens.alias("term"), before.alias("before")))
    return (df.select(*keep, pairs.alias("_p")).where("_p.term IS NOT NULL")
            .select(*keep, "_p.term", (~F.col("_p.term").eqNullSafe(F.col("_p.before"))).alias("first")))


def token_statistics(df: DataFrame, terms_col: str = "terms", by=()) -> DataFrame:
    """``term, by..., n, doc_freq[, n_pos, n_neg]`` straight from the token arrays.

    One aggregation by term and the columns ``by``, combined map-side, with no
    shuffle of (review, term) pairs.
    """
    keep = ["label"] if "label" in df.columns else []
    occ = first_occurrences(df, terms_col, [*keep, *by])
    aggs = [F.count("*").alias("n"), F.count_if("first").cast("long").alias("doc_freq")]
    if keep:
        aggs += [F.count_if(F.col("label") == 1).cast("long").alias("n_pos"),
                 F.count_if(F.col("label") == 0).cast("long").alias("n_neg")]
    return occ.groupBy("term", *by).agg(*aggs)


def top_terms(stats: DataFrame, size: int = VOCAB_SIZE) -> DataFrame:
    """Keep the ``size`` most frequent terms, ties by term; add ``term_index``.

    The top-k runs as a bounded per-partition top-k and merge, and the index
    window sees at most ``size`` rows.
    """
    kept = stats.orderBy(F.desc("n"), F.asc("term")).limit(size)
    w = Window.orderBy(F.desc("n"), F.asc("term"))
    return kept.withColumn("term_index", (F.row_number().over(w) - 1).cast("int"))


def build_vocabulary(prepared: DataFrame, size: int = VOCAB_SIZE) -> DataFrame:
    """``term, term_index, n, doc_freq`` of the ``size`` most frequent terms."""
    stats = token_statistics(with_terms(prepared).select("terms"))
    return top_terms(stats, size).select("term", "term_index", "n", "doc_freq")


def _named(entries: DataFrame, vocab: DataFrame) -> DataFrame:
    return entries.join(F.broadcast(vocab.select("term", "term_index")), "term_index")


def count_vectors_long(df: DataFrame, vocab: DataFrame, size: int = VOCAB_SIZE) -> DataFrame:
    """``review_id, term_index, term, tf`` for vocabulary terms only.

    ``df`` holds ``review_id`` and ``terms``. Terms are counted inside each row, so
    nothing is shuffled.
    """
    counts = _counter(collect_vocabulary(vocab, size)[0], "terms", "_tf_vec").transform(df)
    return _named(vector_entries(counts, "_tf_vec", "term_index", "tf"), vocab).select(
        "review_id", "term_index", "term", F.col("tf").cast("long").alias("tf"))


def idf_weights_long(counts: DataFrame, vocab: DataFrame, n_docs: int) -> DataFrame:
    """``review_id, term, weight = tf * ln((N+1)/(df+1))``; no normalisation."""
    v = F.broadcast(vocab.select("term", "doc_freq"))
    idf = F.log((F.lit(n_docs) + 1) / (F.col("doc_freq") + 1))
    return counts.join(v, "term").select("review_id", "term", (F.col("tf") * idf).alias("weight"))


def tfidf_weights_long(df: DataFrame, vocab: DataFrame, n_docs: int,
                       size: int = VOCAB_SIZE) -> DataFrame:
    """``review_id, term, weight``: smoothed TF-IDF scaled to unit length.

    Raw weight is ``tf * (ln((N+1)/(df+1)) + 1)``; each review's weights are divided by
    their Euclidean norm. Both happen inside the row, as in ``tfidf_vectors``.
    """
    vectors = tfidf_vectors(df, *collect_vocabulary(vocab, size), n_docs)
    return _named(vector_entries(vectors, "features", "term_index", "weight"), vocab).select(
        "review_id", "term", "weight")


def collect_vocabulary(vocab: DataFrame, size: int = VOCAB_SIZE):
    """Terms (in index order) and document frequencies, on the driver.

    The vocabulary was cut to ``size`` rows, which bounds what is collected.
    """
    rows = vocab.select("term", "term_index", "doc_freq").limit(size).collect()
    rows.sort(key=lambda r: r["term_index"])
    return [r["term"] for r in rows], np.array([r["doc_freq"] for r in rows], dtype=float)


def _counter(terms: list[str], terms_col: str, out: str) -> CountVectorizerModel:
    # A model needs a term; no token is empty, so this one matches nothing.
    return CountVectorizerModel.from_vocabulary(terms or [""], inputCol=terms_col, outputCol=out)


def count_terms(df: DataFrame, terms: list[str], terms_col: str = "terms", out: str = "tf") -> DataFrame:
    """Add ``out``: how often each of ``terms`` occurs in a row, as a sparse vector."""
    return _counter(terms, terms_col, out).transform(df)


def tfidf_vectors(df: DataFrame, terms: list[str], doc_freq: np.ndarray, n_docs: int,
                  terms_col: str = "terms", out: str = "features") -> DataFrame:
    """Sparse smoothed TF-IDF vectors with unit L2 norm (empty rows stay zero).

    ``terms_col`` holds tokens, or their counts from ``count_terms``, which several weightings
    can share. A term with a ``doc_freq`` of 0 weighs nothing.
    """
    counted = isinstance(df.schema[terms_col].dataType, VectorUDT)
    counts = df if counted else count_terms(df, terms, terms_col, "_tf_vec")
    idf = np.where(doc_freq > 0, np.log((n_docs + 1.0) / (doc_freq + 1.0)) + 1.0, 0.0) if terms else np.ones(1)
    scale = ElementwiseProduct(scalingVec=Vectors.dense(idf.tolist()),
                               inputCol=terms_col if counted else "_tf_vec", outputCol="_tfidf_vec")
    norm = Normalizer(p=2.0, inputCol="_tfidf_vec", outputCol=out)
    return norm.transform(scale.transform(counts)).drop("_tf_vec", "_tfidf_vec")


def hashed_frequencies(df: DataFrame, n_buckets: int = VOCAB_SIZE,
                       text_col: str = "filtered_nouns_str", out: str = "tf_vec") -> DataFrame:
    """Term counts in ``n_buckets`` hash buckets, as MLlib's ``HashingTF`` gives
    them: the lowercased text split at each single space, each token bucketed
    by 32-bit MurmurHash3 (seed 42) of its UTF-8 bytes."""
    tokens = F.split(F.lower(F.col(text_col)), " ")
    staged = df.withColumn("_tokens", tokens)
    return HashingTF(numFeatures=n_buckets, inputCol="_tokens", outputCol=out).transform(
        staged).drop("_tokens")


def vector_entries(df: DataFrame, vec_col: str, index_col: str, value_col: str,
                   keep=("review_id",)) -> DataFrame:
    """Long form of the stored entries of a sparse vector column.

    Its stored indices and values are read as arrays, so the work is proportional to
    the non-zeros, never the size.
    """
    stored = F.unwrap_udt(vec_col)
    pairs = F.arrays_zip(stored["indices"].alias("i"), stored["values"].alias("x"))
    exploded = df.select(*keep, F.explode(pairs).alias("_e"))
    return (exploded.select(*keep, F.col("_e.i").alias(index_col), F.col("_e.x").alias(value_col))
            .where(F.col(value_col) != 0))


def smoothed_idf(n_docs: int, doc_freq: int) -> float:
    """``ln((N+1)/(df+1)) + 1``, for documentation and tests."""
    return math.log((n_docs + 1) / (doc_freq + 1)) + 1
