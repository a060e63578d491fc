"""Classifier predictions: latest scores, attachment, reports and metrics.

A classifier scores reviews in batches and may score a review again later; a
review's prediction per model is its latest score. Predictions are joined to
reviews by ``review_id`` only, so each review gets exactly its own prediction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.labels import (binary_prediction, label_from_score, logit_margin,
                                         sentiment_name, usable_logits)
from reviewlens.operators.audit import DEFLATED, INFLATED, with_all_apps
from reviewlens.operators.joins import bounded_broadcast
from reviewlens.operators.ordering import global_position
from reviewlens.operators.records import first_per_key
from reviewlens.operators.stats import top_per_group


def latest_predictions(scores: DataFrame) -> DataFrame:
    """``review_id, model_name, usable, predicted, margin`` from each review's
    latest score per model (identical rows collapse; ties ordered by logits)."""
    latest = first_per_key(scores, ["review_id", "model_name"],
                           [F.col("scored_at").desc(), F.col("logits").asc_nulls_first()])
    return latest.select("review_id", "model_name",
                         usable_logits("logits").alias("usable"),
                         binary_prediction("logits").alias("predicted"),
                         logit_margin("logits").alias("margin"))


def review_labels(current: DataFrame) -> DataFrame:
    """``review_id, label`` of current reviews with a score."""
    return (current.where(F.col("score").isNotNull())
            .select("review_id", label_from_score("score").alias("label")))


def labelled_predictions(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Usable predictions of reviews that have a label."""
    return predictions.where(F.col("usable")).join(labels, "review_id")


def sentiment_report(labelled: DataFrame) -> DataFrame:
    """``model_name, n_scored, n_positive, accuracy``."""
    return labelled.groupBy("model_name").agg(
        F.count("*").alias("n_scored"),
        F.count_if(F.col("predicted") == 1).cast("long").alias("n_positive"),
        F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("accuracy"))


def precision_recall_f1(labelled: DataFrame, group: str = "model_name") -> DataFrame:
    """Class-1 ``tp, fp, fn, precision, recall, f1``; a zero denominator gives 0."""
    p, y = F.col("predicted"), F.col("label")
    counts = labelled.groupBy(group).agg(
        F.count_if((p == 1) & (y == 1)).cast("long").alias("tp"),
        F.count_if((p == 1) & (y == 0)).cast("long").alias("fp"),
        F.count_if((p == 0) & (y == 1)).cast("long").alias("fn"))
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")

    def ratio(num, den):
        return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))

    return counts.select(group, "tp", "fp", "fn",
                         ratio(tp, tp + fp).alias("precision"),
                         ratio(tp, tp + fn).alias("recall"),
                         ratio(2 * tp, 2 * tp + fp + fn).alias("f1"))


def roc_auc(labelled: DataFrame, group: str = "model_name", score: str = "margin") -> DataFrame:
    """``group, n_pos, n_neg, auc`` by the rank-sum (Mann-Whitney) statistic.

    AUC is the probability that a random positive outscores a random negative,
    ties counting one half. Rows get exact global positions on range
    partitions; each group of equal scores takes its mid-rank from the smallest
    position it holds, so no window ever spans a whole model.
    """
    rows = labelled.select(group, score, "label", "review_id")
    ranked = global_position(rows, [F.col(group), F.col(score), F.col("review_id")], out="_pos")
    starts = ranked.groupBy(group).agg(F.min("_pos").alias("_start"),
                                       F.count_if(F.col("label") == 1).cast("long").alias("n_pos"),
                                       F.count_if(F.col("label") == 0).cast("long").alias("n_neg"))
    ties = ranked.groupBy(group, score).agg(F.min("_pos").alias("_first"),
                                            F.count("*").alias("_cnt"),
                                            F.count_if(F.col("label") == 1).alias("_pos_cnt"))
    mid = (F.col("_first") - F.col("_start") + 1) + (F.col("_cnt") - 1) / 2.0
    rank_sum = ties.join(bounded_broadcast(starts.select(group, "_start")), group).groupBy(group).agg(
        F.sum(F.col("_pos_cnt") * mid).alias("_r"))
    out = starts.join(rank_sum, group)
    p, n = F.col("n_pos").cast("double"), F.col("n_neg").cast("double")
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 (F.col("_r") - p * (p + 1) / 2) / (p * n))
    return out.select(group, "n_pos", "n_neg", auc.alias("auc"))


def attach_predictions(current: DataFrame, predictions: DataFrame, model: str) -> DataFrame:
    """``review_id, score, predicted_label, sentiment`` for every current review."""
    preds = (predictions.where((F.col("model_name") == model) & F.col("usable"))
             .select("review_id", F.col("predicted").cast("double").alias("predicted_label")))
    joined = current.select("review_id", "score").join(preds, "review_id", "left")
    return joined.withColumn("sentiment", sentiment_name("predicted_label"))


def neural_flag():
    s, p = F.col("score"), F.col("predicted_label")
    return (F.when(s.isin(4, 5) & (p == 0), F.lit(INFLATED))
            .when(s.isin(1, 2, 3) & (p == 1), F.lit(DEFLATED))
            .otherwise(F.lit(None).cast("string")))


def neural_corrected_rating(current: DataFrame, predictions: DataFrame, model: str) -> DataFrame:
    """Per app and overall: reviews, predicted reviews, flags, and the mean
    score before and after removing reviews whose predicted sentiment
    contradicts their stars."""
    preds = (predictions.where((F.col("model_name") == model) & F.col("usable"))
             .select("review_id", F.col("predicted").cast("double").alias("predicted_label")))
    flags = (current.select("review_id", "app_id", "score").join(preds, "review_id", "left")
             .withColumn("flag", neural_flag()))
    kept = F.when(F.col("flag").isNull(), F.col("score"))
    return with_all_apps(flags, "app_id", [
        F.count("*").alias("n_reviews"),
        F.count("predicted_label").alias("n_predicted"),
        F.count_if(F.col("flag") == INFLATED).cast("long").alias("n_inflated"),
        F.count_if(F.col("flag") == DEFLATED).cast("long").alias("n_deflated"),
        F.avg("score").alias("mean_before"),
        F.avg(kept).alias("mean_after")])


def with_sentiment(predictions: DataFrame) -> DataFrame:
    """Sentiment name per prediction; unusable logits count as Negative."""
    return predictions.withColumn("sentiment", sentiment_name(F.coalesce("predicted", F.lit(0))))


def top_texts_by_sentiment(predictions: DataFrame, current: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most repeated whole texts per model and predicted sentiment."""
    texts = current.where(F.col("content").isNotNull()).select("review_id", "content")
    counted = (with_sentiment(predictions).join(texts, "review_id")
               .groupBy("model_name", "sentiment", "content").agg(F.count("*").alias("n")))
    return top_per_group(counted, ["model_name", "sentiment"],
                         [F.desc("n"), F.asc("content")], k).select(
        "model_name", "sentiment", "rank", "content", "n")


def top_terms_by_sentiment(predictions: DataFrame, nouns: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent nouns per model and predicted sentiment."""
    occ = nouns.select("review_id", F.explode("nouns").alias("term"))
    counted = (with_sentiment(predictions).select("review_id", "model_name", "sentiment")
               .join(occ, "review_id")
               .groupBy("model_name", "sentiment", "term").agg(F.count("*").alias("n")))
    return top_per_group(counted, ["model_name", "sentiment"],
                         [F.desc("n"), F.asc("term")], k).select(
        "model_name", "sentiment", "rank", "term", "n")
