"""The rating audit jobs: train a TF-IDF sentiment model, derive a word
polarity lexicon from it, and report each app's rating with and without the
reviews whose words contradict their stars.

Each job takes ``(spark, tables_dir)``; the folder holds the landed tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.urls import app_id_param
from reviewlens.operators import audit as A
from reviewlens.operators import features as FT
from reviewlens.operators import model as M
from reviewlens.plans.common import job_folder, log, materialize, prepared
from reviewlens.sources.tables import Tables


@dataclass
class SentimentRun:
    """Everything one training run produces."""

    coefficients: DataFrame   # term, doc_freq, coefficient
    predictions: DataFrame    # review_id, label, margin, prediction (test rows)
    accuracy: float | None
    n_test: int
    model_path: str


def train_sentiment(spark: SparkSession, prepared_df: DataFrame, folder: str,
                    size: int = FT.VOCAB_SIZE, c: float = 1.0, report=log.info) -> SentimentRun:
    """Fit the L2-penalised logistic regression on smoothed, normalised TF-IDF.

    Rows are the prepared reviews with a label. Vocabulary, document
    frequencies and N are taken over all those rows; the test rows are the
    exact seeded split; the model is fitted on the rest, saved under
    ``folder``, and its coefficients are written next to it.
    """
    labeled = FT.with_terms(prepared_df.where(F.col("label").isNotNull())
                            .select("review_id", "label", "filtered_nouns_str"))
    labeled = materialize(labeled, folder, "labeled")
    n_docs = labeled.count()
    stats = FT.token_statistics(labeled.select("terms"))
    vocab = materialize(FT.top_terms(stats, size).select("term", "term_index", "n", "doc_freq"),
                        folder, "vocabulary")
    terms, doc_freq = FT.collect_vocabulary(vocab, size)
    split = M.exact_split(labeled, n_rows=n_docs)
    feats = FT.tfidf_vectors(split, terms, doc_freq, n_docs)
    train = feats.where(~F.col("is_test"))
    test = feats.where(F.col("is_test"))
    n_train = train.count()
    model = M.fit_logistic(train, c=c, n_train=n_train)
    model_path = M.save_model(model, f"{folder}/model")
    coefficients = materialize(M.term_coefficients(model, vocab, spark), folder, "coefficients")
    predictions = materialize(M.predict_margins(model, test), folder, "predictions")
    acc_row = predictions.agg(F.count("*").alias("n"),
                              F.avg((F.col("prediction") == F.col("label")).cast("double"))
                              .alias("acc")).first()
    report(f"hold-out accuracy {acc_row['acc']} on {acc_row['n']} test rows")
    return SentimentRun(coefficients, predictions, acc_row["acc"], int(acc_row["n"]), model_path)


def _run(spark: SparkSession, tables_dir: str, job: str, report=log.info):
    folder = job_folder(spark, job)
    prep = materialize(prepared(Tables(spark, tables_dir)), folder, "prepared")
    return folder, prep, train_sentiment(spark, prep, folder, report=report)


def train_tfidf_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``term, doc_freq, coefficient`` of the trained TF-IDF model."""
    _, prep, run = _run(spark, tables_dir, "train_tfidf_sentiment", report=print)
    return run.coefficients


def predict_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``review_id, label, margin, prediction`` for the held-out reviews."""
    _, _, run = _run(spark, tables_dir, "predict_sentiment")
    return run.predictions


def evaluate_sentiment_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: ``n_test, accuracy`` of the trained model on its test rows."""
    _, _, run = _run(spark, tables_dir, "evaluate_sentiment_holdout")
    return run.predictions.agg(
        F.count("*").alias("n_test"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"))


def top_polar_terms(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most positive and k most negative terms of the trained model."""
    _, _, run = _run(spark, tables_dir, "top_polar_terms")
    return M.top_polar_terms(run.coefficients, k)


def audit_prepared(prep: DataFrame, coefficients: DataFrame, folder: str,
                   show_examples: bool = True, report=print) -> DataFrame:
    """Flag contradictions with the trained lexicon and rate each app.

    The lexicon and the flags are written under ``folder``; two examples of
    each flag are passed to ``report`` (printed by default) for a reader to
    judge.
    """
    lexicon = materialize(A.polarity_lexicon(coefficients), folder, "lexicon")
    flags = materialize(A.flag_contradictions(A.polarity_counts(prep, lexicon)), folder, "flags")
    if show_examples:
        # Pick the few examples first, then fetch their nouns through a
        # broadcast of those ids, so the prepared table is not shuffled.
        picked = A.contradiction_examples(flags)
        examples = prep.select("review_id", "filtered_nouns_str").join(
            F.broadcast(picked), "review_id")
        for row in examples.orderBy("flag", "rank").collect():
            report(f"{row['flag']} example {row['rank']}: review {row['review_id']}, "
                   f"{row['score']} stars: {row['filtered_nouns_str']}")
    return A.rating_before_after(flags, flag_counts="split").select(
        "app_id", "n_reviews", "mean_before", "n_inflated", "n_deflated", "mean_after")


def audit_app_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: per app and overall, the mean star rating before and after
    removing reviews whose learned word polarity contradicts their stars."""
    folder, prep, run = _run(spark, tables_dir, "audit_app_ratings")
    return audit_prepared(prep, run.coefficients, folder)


def learned_coefficients(prep: DataFrame, folder: str) -> DataFrame:
    """``term, doc_freq, coefficient`` trained on ``prep``; no rows if it has too few rated reviews or nouns.

    One review leaves nothing to train on beside the test row, and without nouns there are no terms.
    """
    rated = prep.where(F.col("label").isNotNull())
    if rated.limit(2).count() > 1 and not rated.where("filtered_nouns_str != ''").isEmpty():
        return train_sentiment(prep.sparkSession, prep, folder).coefficients
    return prep.sparkSession.createDataFrame([], "term string, doc_freq bigint, coefficient double")


def first_target_url(tables: Tables) -> str | None:
    """The submitted URL with the smallest id that names an app."""
    row = (tables.store_urls.where(app_id_param("url") != "")
           .orderBy("url_id").select("url").first())
    return row["url"] if row else None


def audit_app_from_url(spark: SparkSession, tables_dir: str, url: str | None = None) -> DataFrame:
    """Audit one app named by a store URL, training its own lexicon.

    Without ``url`` the first submitted URL naming an app is used. An app
    without reviews gives ``n_reviews`` 0 and nulls. An app with too few rated
    reviews or nouns to train on has an empty lexicon, so nothing is flagged.
    """
    tables = Tables(spark, tables_dir)
    if url is None:
        url = first_target_url(tables)
    app = spark.range(1).select(app_id_param(F.lit(url)).alias("app_id")).first()["app_id"]
    folder = job_folder(spark, "audit_app_from_url")
    prep = materialize(prepared(tables, app_id=app), folder, "prepared")
    if prep.isEmpty():
        return spark.createDataFrame(
            [(app, 0, None, None, None, None)],
            "app_id string, n_reviews bigint, mean_before double, n_inflated bigint, "
            "n_deflated bigint, mean_after double")
    audited = audit_prepared(prep, learned_coefficients(prep, folder), folder, show_examples=False)
    return audited.where(F.col("app_id").isNotNull())


def train_hashed_sentiment(spark: SparkSession, tables_dir: str, k: int = 10,
                           n_features: int = FT.VOCAB_SIZE) -> DataFrame:
    """Fit the hashed pipeline (tokenise, hash, IDF, labels, unpenalised
    logistic regression) on the seeded training rows and report hold-out
    accuracy with the k most positive and k most negative terms.

    ``side, rank, term, bucket, weight, accuracy``. A term's weight is the
    coefficient of the bucket the term hashes to.
    """
    folder = job_folder(spark, "train_hashed_sentiment")
    prep = materialize(prepared(Tables(spark, tables_dir)), folder, "prepared")
    rows = prep.where((F.col("filtered_nouns_str") != "") & F.col("label").isNotNull())
    split = materialize(M.seeded_split(rows), folder, "split")
    train = split.where(~F.col("is_test")).withColumn("label", F.col("label").cast("string"))
    test = split.where(F.col("is_test")).withColumn("label", F.col("label").cast("string"))
    fitted = M.hashed_pipeline(n_features).fit(train)
    M.save_model(fitted, f"{folder}/model")
    scored = fitted.transform(test)
    accuracy = scored.agg(F.avg((F.col("prediction") == F.col("label_index")).cast("double"))
                          .alias("a")).first()["a"]
    log.info("hashed model hold-out accuracy %s", accuracy)
    terms = (rows.select(F.explode(F.split(F.lower("filtered_nouns_str"), " ")).alias("term"))
             .where("term != ''").distinct())
    hashed = FT.hashed_frequencies(terms.withColumn("review_id", F.xxhash64("term")),
                                   n_features, text_col="term")
    buckets = FT.vector_entries(hashed, "tf_vec", "bucket", "_tf", keep=("term",))
    coef = fitted.stages[-1].coefficients.toArray().tolist()
    weights = spark.createDataFrame([(i, float(w)) for i, w in enumerate(coef)],
                                    "bucket int, weight double")
    termed = buckets.join(F.broadcast(weights), "bucket").select(
        "term", "bucket", F.col("weight").alias("coefficient"))
    top = M.top_polar_terms(termed, k)
    return (top.join(termed.select("term", "bucket"), "term")
            .select("side", "rank", "term", "bucket", F.col("coefficient").alias("weight"),
                    F.lit(accuracy).cast("double").alias("accuracy")))
