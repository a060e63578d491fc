"""How good the trained sentiment model and the noun extraction are on reviews they have not seen."""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from reviewlens.operators import features as FT
from reviewlens.operators import model as M
from reviewlens.operators import neural as N
from reviewlens.operators.nouns import known_terms, tagged_words
from reviewlens.operators.prepare import prepare_reviews
from reviewlens.operators.records import current_records, latest_analysis, noun_words, nouns_from_tags
from reviewlens.plans.audit import predict_sentiment
from reviewlens.plans.common import current_values, job_folder, materialize, prepared, stopword_list
from reviewlens.plans.dictionary import nouns_in_texts
from reviewlens.sources.tables import Tables

TRAINING_TERMS = 5_000


def holdout_without_leakage(prep: DataFrame, folder: str, size: int = TRAINING_TERMS,
                            report=print) -> DataFrame:
    """``n_train, n_test, n_terms, accuracy`` of a model that has seen training rows only.

    The vocabulary, the number of reviews with each term and the coefficients all come
    from the training rows of ``prep``. Test rows take no part in any of them; terms that
    only they have are ignored.
    """
    labeled = FT.with_terms(prep.where("label IS NOT NULL").select("review_id", "label", "filtered_nouns_str"))
    split = materialize(M.exact_split(materialize(labeled, folder, "labeled")), folder, "split")
    train = split.where("NOT is_test")
    n_train = train.count()
    vocab = materialize(FT.top_terms(FT.token_statistics(train.select("terms")), size), folder, "vocabulary")
    terms, doc_freq = FT.collect_vocabulary(vocab, size)
    weigh = lambda rows: FT.tfidf_vectors(rows, terms, doc_freq, n_train)
    model = M.fit_logistic(weigh(train), n_train=n_train)
    coefficients = M.term_coefficients(model, vocab, prep.sparkSession)
    for row in M.top_polar_terms(coefficients).orderBy("side", "rank").collect():
        report(f"{row['side']} {row['rank']}: {row['term']} {row['coefficient']:.4f}")
    said = M.predict_margins(model, weigh(split.where("is_test")))
    return said.agg(F.lit(n_train).cast("long").alias("n_train"), F.count("*").alias("n_test"),
                    F.lit(len(terms)).cast("long").alias("n_terms"),
                    F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"))


def evaluate_holdout_without_leakage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Honest hold-out accuracy of the sentiment model on the current reviews."""
    folder = job_folder(spark, "evaluate_holdout_without_leakage")
    prep = materialize(prepared(Tables(spark, tables_dir)), folder, "prepared")
    return holdout_without_leakage(prep, folder)


def compare_predictions(linear: DataFrame, scores: DataFrame) -> DataFrame:
    """Accuracy of each classifier and of the linear model on the reviews both predict.

    ``linear`` has ``review_id, label, prediction``. A classifier's latest usable score
    of a review is its prediction.
    """
    usable = N.latest_predictions(scores).where("usable").select("review_id", "model_name", "predicted")
    both = linear.select("review_id", "label", "prediction").join(usable, "review_id")
    classifier, line = F.col("predicted") == F.col("label"), F.col("prediction") == F.col("label")
    return both.groupBy("model_name").agg(
        F.count("*").alias("n_reviews"),
        F.avg(classifier.cast("double")).alias("classifier_accuracy"),
        F.avg(line.cast("double")).alias("linear_accuracy"),
        F.count_if(classifier & ~line).cast("long").alias("n_only_classifier_right"),
        F.count_if(line & ~classifier).cast("long").alias("n_only_linear_right"))


def compare_sentiment_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each neural classifier beside the linear model, on the same held-out reviews."""
    return compare_predictions(predict_sentiment(spark, tables_dir), Tables(spark, tables_dir).neural_scores)


def fold_vocabularies(dealt: DataFrame, folder: str, folds: int, size: int) -> list[dict[str, float]]:
    """For each fold of ``dealt`` (``fold, terms``), the most frequent terms of all other folds, with
    the number of their rows that have the term.

    The rows are counted once, by term and fold; a fold's figures are sums over the others.
    """
    stats = materialize(FT.token_statistics(dealt.select("fold", "terms"), by=["fold"]), folder, "statistics")
    found = []
    for fold in range(folds):
        others = stats.where(F.col("fold") != fold).groupBy("term").agg(F.sum("n").alias("n"), F.sum("doc_freq").alias("doc_freq"))
        found.append(dict(zip(*FT.collect_vocabulary(FT.top_terms(others, size), size))))
    return found


def right_by_penalty(labeled: DataFrame, penalties: tuple, folder: str, folds: int = 3,
                     size: int = TRAINING_TERMS, parallelism: int = 9) -> dict[float, int]:
    """How many rows of ``labeled`` (``review_id, label, terms``) each penalty predicts right.

    Each fold is predicted by a model that has seen the other folds only, vocabulary and weights
    included. The terms of a row are looked up once for all folds, and its vectors are written once
    for all penalties. A small fit is a long row of short jobs, so up to ``parallelism`` of them run
    side by side. A large one keeps the cores busy and holds its rows in memory, so fewer do.
    """
    dealt = labeled.select("label", "terms", M.hash_bucket(folds).cast("int").alias("fold"))
    n_rows = {(r["fold"], r["label"]): r["count"] for r in dealt.groupBy("fold", "label").count().collect()}
    n_train = [sum(n for (other, _), n in n_rows.items() if other not in (None, fold)) for fold in range(folds)]
    vocabularies = fold_vocabularies(dealt, folder, folds, size)
    terms = sorted(set().union(*vocabularies))
    vectors = FT.count_terms(dealt, terms, out="counts")
    for fold, known in enumerate(vocabularies):
        doc_freq = np.array([known.get(term, 0.0) for term in terms])
        vectors = FT.tfidf_vectors(vectors, terms, doc_freq, n_train[fold], "counts", f"features_{fold}")
    vectors = materialize(vectors.drop("terms", "counts"), folder, "vectors")

    def tested(fit: tuple) -> int:
        fold, c = fit
        if n_train[fold] == 0:  # nothing to learn from: every row is predicted 0
            return n_rows.get((fold, 0), 0)
        rows = vectors.select("label", "fold", F.col(f"features_{fold}").alias("features"))
        # Predictions settle long before the last digits of the coefficients do.
        model = M.fit_logistic(rows.where(F.col("fold") != fold), c=c, n_train=n_train[fold], tol=1e-6)
        return M.predict_margins(model, rows.where(F.col("fold") == fold), keep=["label"]).where("prediction = label").count()

    spark, right = labeled.sparkSession, dict.fromkeys(penalties, 0)
    fits = [(fold, c) for fold in range(folds) for c in penalties]
    filling = 2 * spark.sparkContext.defaultParallelism * M.ROWS_PER_TRAINING_PARTITION // max(1, *n_train)
    with ThreadPool(min(parallelism, max(len(penalties), filling))) as pool:
        for (_, c), n in zip(fits, pool.map(inheritable_thread_target(spark)(tested), fits)):
            right[c] += n
    return right


def tune_sentiment_model(spark: SparkSession, tables_dir: str, penalties: tuple = (0.1, 1.0, 10.0)) -> DataFrame:
    """Choose the model's penalty, and whether to remove stopwords, by cross-validated accuracy.

    ``stopwords, c, n_reviews, accuracy, chosen``; equally good settings go to the smaller ``c``,
    then to removed stopwords.
    """
    tables, folder = Tables(spark, tables_dir), job_folder(spark, "tune_sentiment_model")
    current = materialize(current_values(tables.store_reviews, "app_id", "score"), folder, "current")
    nouns = materialize(nouns_from_tags(tables.review_tags), folder, "nouns")
    tried = []
    for stopwords, words in (("removed", stopword_list(tables)), ("kept", [])):
        prep = prepare_reviews(current, nouns, words).where("label IS NOT NULL")
        labeled = materialize(FT.with_terms(prep).select("review_id", "label", "terms"), folder, stopwords)
        n = labeled.count()
        right = right_by_penalty(labeled, penalties, f"{folder}/{stopwords}_folds")
        tried += [(stopwords, float(c), n, right[c]) for c in penalties]
    best = min(tried, key=lambda t: (-t[3], t[1], t[0] != "removed"))
    return spark.createDataFrame([(s, c, n, right / n if n else None, (s, c) == best[:2]) for s, c, n, right in tried],
                                 "stopwords string, c double, n_reviews bigint, accuracy double, chosen boolean")


def compare_nouns(given: DataFrame, found: dict[str, DataFrame]) -> DataFrame:
    """Precision and recall of the nouns that each method of ``found`` gives, against ``given``.

    All tables have ``review_id, nouns`` for the same reviews. A noun found as often in a review as
    it is given there is right each time; what is found beyond that is wrong. Null words do not count.
    """
    def counted(nouns: DataFrame, name: str) -> DataFrame:
        return nouns.select("review_id", F.explode("nouns").alias("noun"), F.lit(name).alias("by")).where("noun IS NOT NULL")

    every = counted(given, "given")
    for method, nouns in found.items():
        every = every.union(counted(nouns, method))
    times = every.groupBy("review_id", "noun").agg(*(F.count_if(F.col("by") == name).alias(name) for name in ("given", *found)))
    total = lambda column: F.coalesce(F.sum(column), F.lit(0)).cast("long")
    sums = times.agg(total("given").alias("n_given"), F.array(*(
        F.struct(F.lit(m).alias("method"), total(m).alias("n_found"), total(F.least("given", m)).alias("n_right")) for m in found)).alias("by"))
    share = lambda whole: F.coalesce(F.try_divide("n_right", whole), F.lit(0.0))
    return sums.select("n_given", F.inline("by")).select(
        "method", F.lit(given.count()).cast("long").alias("n_reviews"), "n_given", "n_found", "n_right",
        share(F.col("n_found")).alias("precision"), share(F.col("n_given")).alias("recall"))


def evaluate_noun_extraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nouns read from raw text beside delivered analyses, on reviews that the words were not learned from.

    ``longest`` takes the longest known noun of each word, ``segmented`` cuts words into known parts.
    """
    tables, folder = Tables(spark, tables_dir), job_folder(spark, "evaluate_noun_extraction")
    unseen = tables.country_reviews.join(tables.review_tags.select("review_id").distinct(), "review_id", "left_anti")
    given = latest_analysis(tables.country_review_tags).where("tokens IS NOT NULL").select("review_id", noun_words().alias("nouns"))
    both = materialize(current_records(unseen).select("review_id", "content").join(given, "review_id"), folder, "reviews")
    texts = both.select("review_id", "content")
    return compare_nouns(both.select("review_id", "nouns"), {
        "longest": known_terms(texts, materialize(tagged_words(tables.review_tags), folder, "tagged_words")),
        "segmented": nouns_in_texts(texts, tables)})
