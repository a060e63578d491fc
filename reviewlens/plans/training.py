"""Feature and lexicon jobs over the prepared training table.

The closed-form lexicon here needs no model: a term is positive when its
smoothed share of high-rated occurrences beats its share of low-rated ones.
It gives the audit an exact, checkable lexicon; the trained lexicon of
``plans.audit`` replaces it in the flagship job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.functions.common import utc_month
from reviewlens.functions.labels import label_from_score
from reviewlens.operators import audit as A
from reviewlens.operators import features as FT
from reviewlens.operators import model as M
from reviewlens.operators.ordering import global_position
from reviewlens.operators.stats import top_per_group
from reviewlens.plans.common import current_values, job_folder, materialize, prepared
from reviewlens.sources.files import read_prepared, write_prepared
from reviewlens.sources.tables import Tables

ENCODE_MAX_LEN = 64


def _prepared(spark: SparkSession, tables_dir: str, job: str):
    folder = job_folder(spark, job)
    return folder, materialize(prepared(Tables(spark, tables_dir)), folder, "prepared")


def prepare_training_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current review's nouns minus stopwords, joined, with its label;
    also written as a directory of CSV parts with a header."""
    folder, prep = _prepared(spark, tables_dir, "prepare_training_reviews")
    write_prepared(prep, f"{folder}/prepared_csv")
    return prep


def read_prepared_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the prepared table as CSV parts and read the directory back."""
    folder, prep = _prepared(spark, tables_dir, "read_prepared_reviews")
    path = write_prepared(prep, f"{folder}/prepared_csv")
    return read_prepared(spark, path).select("review_id", "score", "filtered_nouns_str", "label")


def _with_vocabulary(spark: SparkSession, tables_dir: str, job: str):
    """Prepared rows with their terms, and the vocabulary with label-split occurrences."""
    folder, prep = _prepared(spark, tables_dir, job)
    stats = FT.token_statistics(FT.with_terms(prep).select("terms", "label"))
    vocab = materialize(FT.top_terms(stats).select("term", "term_index", "n", "doc_freq",
                                                   "n_pos", "n_neg"), folder, "vocabulary")
    return folder, FT.with_terms(prep), vocab


def build_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10,000 most frequent terms with index, occurrences and document frequency."""
    return FT.build_vocabulary(_prepared(spark, tables_dir, "build_vocabulary")[1])


def count_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per review and vocabulary term, its count (long form)."""
    _, prep, vocab = _with_vocabulary(spark, tables_dir, "count_vectors")
    return FT.count_vectors_long(prep, vocab)


def count_vector_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column sums of the count matrix, named by term and ranked."""
    # A column's sum is the term's number of occurrences, which the vocabulary already holds.
    totals = _with_vocabulary(spark, tables_dir, "count_vector_totals")[2].withColumnRenamed("n", "total")
    w = Window.orderBy(F.desc("total"), F.asc("term"))
    return totals.select("term", "total", F.row_number().over(w).cast("int").alias("rank"))


def idf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unnormalised TF-IDF weights per review and vocabulary term."""
    _, prep, vocab = _with_vocabulary(spark, tables_dir, "idf_weights")
    return FT.idf_weights_long(FT.count_vectors_long(prep, vocab), vocab, prep.count())


def tfidf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smoothed TF-IDF weights with unit length per review."""
    _, prep, vocab = _with_vocabulary(spark, tables_dir, "tfidf_weights")
    return FT.tfidf_weights_long(prep, vocab, prep.count())


def hashed_term_frequencies(spark: SparkSession, tables_dir: str,
                            n_buckets: int = FT.VOCAB_SIZE) -> DataFrame:
    """Per review and non-empty hash bucket, its term count."""
    _, prep = _prepared(spark, tables_dir, "hashed_term_frequencies")
    rows = prep.where((F.col("filtered_nouns_str") != "") & F.col("label").isNotNull())
    hashed = FT.hashed_frequencies(rows, n_buckets)
    return FT.vector_entries(hashed, "tf_vec", "bucket", "tf")


def _labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``review_id, label`` of current reviews with a score; no text or analysis is read."""
    scores = current_values(Tables(spark, tables_dir).store_reviews, "score")
    return scores.select("review_id", label_from_score("score").alias("label")).where("label IS NOT NULL")


def index_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label values and their indices, most frequent first."""
    return M.index_labels(_labels(spark, tables_dir))


def exact_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly ceil(0.2 N) seeded test rows among labelled prepared reviews."""
    return M.exact_split(_labels(spark, tables_dir).select("review_id"))


# The closed-form lexicon and what is derived from it.

def _closed_form(spark: SparkSession, tables_dir: str, job: str):
    folder, prep, vocab = _with_vocabulary(spark, tables_dir, job)
    lexicon = materialize(A.closed_form_lexicon(vocab), folder, "lexicon")
    # Hit counts are a map-only projection of the stored prepared table, so
    # they are recomputed where used rather than stored.
    counts = A.polarity_counts(prep, lexicon)
    return folder, prep, lexicon, counts


def polarity_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed-form positive and negative terms with their log-odds coefficient."""
    return _closed_form(spark, tables_dir, "polarity_lexicon")[2]


def polarity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive and negative lexicon hits per prepared review."""
    return _closed_form(spark, tables_dir, "polarity_counts")[3].select(
        "review_id", "app_id", "score", "pos", "neg")


def flag_contradictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews flagged inflated or deflated by their word balance."""
    counts = _closed_form(spark, tables_dir, "flag_contradictions")[3]
    return A.flag_contradictions(counts).select("review_id", "score", "pos", "neg", "flag")


def flag_by_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews flagged by the presence rule."""
    counts = _closed_form(spark, tables_dir, "flag_by_presence")[3]
    return A.flag_by_presence(counts).select("review_id", "score", "flag")


def contradiction_examples(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """The first reviews of each contradiction kind, with their nouns."""
    _, prep, _, counts = _closed_form(spark, tables_dir, "contradiction_examples")
    flags = A.flag_contradictions(counts).join(
        prep.select("review_id", "filtered_nouns_str"), "review_id")
    return A.contradiction_examples(flags, n).select(
        "flag", "rank", "review_id", "score", "filtered_nouns_str")


def remove_contradictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared reviews that are not flagged, null scores included."""
    counts = _closed_form(spark, tables_dir, "remove_contradictions")[3]
    return A.remove_contradictions(A.flag_contradictions(counts)).select(
        "review_id", "app_id", "score")


def corrected_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per app and overall, the mean rating before and after removing flags."""
    counts = _closed_form(spark, tables_dir, "corrected_rating")[3]
    return A.rating_before_after(A.flag_contradictions(counts)).select(
        "app_id", "n_reviews", "n_flagged", "mean_before", "mean_after")


def presence_corrected_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``corrected_rating`` with flags from the presence rule."""
    counts = _closed_form(spark, tables_dir, "presence_corrected_rating")[3]
    return A.rating_before_after(A.flag_by_presence(counts)).select(
        "app_id", "n_reviews", "n_flagged", "mean_before", "mean_after")


def contradiction_rate_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per app and UTC month of writing, the share of flagged reviews."""
    counts = _closed_form(spark, tables_dir, "contradiction_rate_by_month")[3]
    months = (current_values(Tables(spark, tables_dir).store_reviews, "at")
              .select("review_id", utc_month("at").alias("month"))
              .where(F.col("month").isNotNull()))
    flags = A.flag_contradictions(counts).join(months, "review_id")
    out = flags.groupBy("app_id", "month").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("flag") == A.INFLATED).cast("long").alias("n_inflated"),
        F.count_if(F.col("flag") == A.DEFLATED).cast("long").alias("n_deflated"))
    return out.withColumn("flagged_share",
                          (F.col("n_inflated") + F.col("n_deflated")) / F.col("n"))


def corrected_rating_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per app and fetch country (of the current record), the mean rating
    before and after removing flagged contradictions, with row counts, to see
    whether contradictions cluster in one store."""
    counts = _closed_form(spark, tables_dir, "corrected_rating_by_country")[3]
    countries = current_values(Tables(spark, tables_dir).store_reviews, "country")
    flags = A.flag_contradictions(counts).join(countries, "review_id")
    kept = F.when(F.col("flag").isNull(), F.col("score"))
    return flags.groupBy("app_id", "country").agg(
        F.count("*").alias("n_reviews"),
        F.count_if(F.col("flag").isNotNull()).cast("long").alias("n_flagged"),
        F.avg("score").alias("mean_before"), F.avg(kept).alias("mean_after"))


def encode_prepared(prep: DataFrame, max_len: int = ENCODE_MAX_LEN) -> DataFrame:
    """``review_id, input_ids, attention_mask``: the first ``max_len`` nouns as
    ids (rank by occurrences + 1; 0 pads), then padding to ``max_len``.

    The vocabulary is every noun, so it is ranked on range partitions and
    joined by a shuffle (AQE splits a hot term's partition), never broadcast.
    """
    occ = prep.select("review_id", F.explode("filtered_nouns").alias("term"))
    counts = occ.groupBy("term").agg(F.count("*").alias("n"))
    ids = global_position(counts, [F.col("n").desc(), F.col("term")], out="_rank").select(
        "term", (F.col("_rank") + 1).cast("int").alias("id"))
    # Outer explode keeps reviews without nouns (one row, no term), so every
    # review reaches the regrouping without a join back to the prepared rows.
    head = prep.select("review_id", F.posexplode_outer(F.slice("filtered_nouns", 1, max_len))
                       .alias("pos", "term"))
    # Rows without a term skip the join: a null key would send them all to
    # one join task.
    looked_up = head.where(F.col("term").isNotNull()).join(ids, "term", "left").unionByName(
        head.where(F.col("term").isNull()).withColumn("id", F.lit(None).cast("int")))
    coded = looked_up.groupBy("review_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("id").isNotNull(), F.struct("pos", "id"))))
        .alias("_ids"))
    real = F.coalesce(F.transform("_ids", lambda x: x["id"]), F.array().cast("array<int>"))
    out = coded.withColumn("_real", real)
    pad = F.array_repeat(F.lit(0), F.lit(max_len) - F.size("_real"))
    return out.select(
        "review_id",
        F.concat("_real", pad).alias("input_ids"),
        F.concat(F.array_repeat(F.lit(1), F.size("_real")), pad).alias("attention_mask"))


def encode_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixed-length token ids and attention masks of each prepared review."""
    return encode_prepared(_prepared(spark, tables_dir, "encode_reviews")[1])


def praise_and_complaints(prep: DataFrame, k: int = 10) -> DataFrame:
    """``app_id, side, rank, term, high_share, low_share``: per app, the ``k`` terms whose
    share of high-rated reviews most exceeds that of low-rated ones, and the reverse.

    A review counts once for each of its terms. Differences are compared as whole
    numbers (over a common denominator), so equal ones tie exactly and go by term.
    """
    rows = FT.with_terms(prep.where("label IS NOT NULL"))
    high, low = F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
    sizes = rows.groupBy("app_id").agg(high.alias("n_high"), low.alias("n_low"))
    counts = (rows.select("app_id", "label", F.explode(F.array_distinct("terms")).alias("term"))
              .groupBy("app_id", "term").agg(high.alias("high"), low.alias("low")))
    whole = lambda x: F.greatest(F.col(x), F.lit(1)).cast("decimal(19,0)")
    gap = F.col("high") * whole("n_low") - F.col("low") * whole("n_high")
    ranked = counts.join(sizes, "app_id").select(
        "app_id", F.when(gap > 0, F.lit("praise")).when(gap < 0, F.lit("complaint")).alias("side"), "term",
        F.abs(gap).alias("gap"), (F.col("high") / whole("n_high").cast("double")).alias("high_share"),
        (F.col("low") / whole("n_low").cast("double")).alias("low_share")).where("side IS NOT NULL")
    return top_per_group(ranked, ("app_id", "side"), [F.desc("gap"), F.col("term")], k).select(
        "app_id", "side", "rank", "term", "high_share", "low_share")


def app_praise_and_complaints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the users of each app praise and complain about, by its reviews' nouns."""
    return praise_and_complaints(_prepared(spark, tables_dir, "app_praise_and_complaints")[1])
