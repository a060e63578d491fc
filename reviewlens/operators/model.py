"""Splits, sentiment models and what they expose.

Splits hash the review id instead of sampling rows, so they do not depend on
partitioning or row order. Models are MLlib estimators fitted on the whole
training table; only their coefficient vectors (vocabulary-sized) reach the
driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import IDF, HashingTF, StringIndexer, Tokenizer
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F



def split_key(review_id, seed: int = 42):
    """The text ``'<seed>:<review_id>'`` both splits hash."""
    rid = F.col(review_id) if isinstance(review_id, str) else review_id
    return F.concat(F.lit(f"{seed}:"), rid.cast("string"))


def hash_bucket(n: int, seed: int = 42, id_col: str = "review_id"):
    """A number from 0 to ``n - 1`` for each id: the first eight hex digits of
    ``md5('<seed>:<id>')``, as an unsigned integer, modulo ``n``."""
    return F.pmod(F.conv(F.substring(F.md5(split_key(id_col, seed)), 1, 8), 16, 10).cast("long"), F.lit(n))


def seeded_split(df: DataFrame, test: float = 0.2, seed: int = 42,
                 id_col: str = "review_id") -> DataFrame:
    """Add ``is_test``: true unless the id's ``hash_bucket`` of 100 is below
    ``100 * (1 - test)``. A per-row rule: no shuffle, no dependence on order."""
    return df.withColumn("is_test", ~(hash_bucket(100, seed, id_col) < F.lit(round(100 * (1 - test)))))


# Rows the boundary bucket of an exact split may hold; the prefix length of
# the hash histogram is chosen so that a bucket holds about this many.
SPLIT_BUCKET_ROWS = 1_000_000


def exact_split(df: DataFrame, test: float = 0.2, seed: int = 42,
                id_col: str = "review_id", n_rows: int | None = None) -> DataFrame:
    """Add ``is_test``: true for the first ``ceil(test * N)`` rows ordered by the
    hex md5 of ``'<seed>:<id>'``, ties by id (ids are unique per row).

    Only the boundary row is needed, not a sort: a histogram of the hash's
    first hex digits (about ``SPLIT_BUCKET_ROWS`` rows per bucket, so at most
    ``16 * N / SPLIT_BUCKET_ROWS`` buckets reach the driver) locates the
    bucket holding position k, a bounded top-k inside that bucket gives the
    exact boundary key, and the split is then a per-row comparison.
    """
    n = df.count() if n_rows is None else n_rows
    k = math.ceil(test * n - 1e-9)
    key = F.md5(split_key(id_col, seed))
    if k <= 0:
        return df.withColumn("is_test", F.lit(False))
    digits = 1
    while digits < 8 and n / (16 ** digits) > SPLIT_BUCKET_ROWS:
        digits += 1
    prefix = F.substring(key, 1, digits)
    hist = sorted((r[0], r[1]) for r in
                  df.select(prefix.alias("p")).groupBy("p").count().collect())
    before = 0
    for bucket, count in hist:
        if before + count >= k:
            break
        before += count
    rank_in_bucket = k - before
    boundary = (df.where(prefix == F.lit(bucket))
                .select(key.alias("k"), F.col(id_col).alias("i"))
                .orderBy("k", "i").limit(rank_in_bucket)
                .agg(F.max(F.struct("k", "i")).alias("b")).first()["b"])
    is_test = (key < F.lit(boundary["k"])) | (
        (key == F.lit(boundary["k"])) & (F.col(id_col) <= F.lit(boundary["i"])))
    return df.withColumn("is_test", is_test)


@dataclass
class TrainedModel:
    """A fitted linear model with its hold-out accuracy."""

    model: LogisticRegressionModel
    coefficients: DataFrame
    accuracy: float | None
    n_train: int
    n_test: int


# Sparse training rows per partition: each L-BFGS pass is one job over the
# partitions, so tiny partitions only add scheduling and aggregation rounds.
ROWS_PER_TRAINING_PARTITION = 1_000_000


def fit_logistic(train: DataFrame, c: float = 1.0, features: str = "features",
                 label: str = "label", tol: float = 1e-10, max_iter: int = 1000,
                 n_train: int | None = None,
                 rows_per_partition: int = ROWS_PER_TRAINING_PARTITION) -> LogisticRegressionModel:
    """Binary logistic regression minimising ``C * sum(log-loss) + ||w||^2 / 2``
    with an unpenalised intercept.

    MLlib minimises the mean loss plus ``regParam * ||w||^2 / 2``, so
    ``regParam = 1 / (C * n_train)`` gives the same optimum; features are not
    standardised, so the penalty applies to the raw weights. The tight
    tolerance is needed for coefficients within 1e-3 of the exact optimum.
    Training rows are coalesced to about ``rows_per_partition`` per partition
    (never more partitions than they already have), which keeps each pass
    cheap on small inputs and fully parallel on large ones.
    """
    if n_train is None:
        n_train = train.count()
    wanted = max(1, math.ceil(n_train / rows_per_partition))
    if train.rdd.getNumPartitions() > wanted:
        train = train.coalesce(wanted)
    lr = LogisticRegression(featuresCol=features, labelCol=label,
                            regParam=1.0 / (c * max(n_train, 1)), elasticNetParam=0.0,
                            standardization=False, fitIntercept=True,
                            tol=tol, maxIter=max_iter, family="binomial",
                            maxBlockSizeInMB=4.0)
    return lr.fit(train.withColumn(label, F.col(label).cast("double")))


def term_coefficients(model: LogisticRegressionModel, vocab: DataFrame,
                      spark: SparkSession) -> DataFrame:
    """``term, doc_freq, coefficient`` by joining coefficients to term indexes.

    The coefficient vector has one entry per vocabulary term, which bounds it.
    """
    coef = model.coefficients.toArray().tolist()
    weights = spark.createDataFrame([(i, float(w)) for i, w in enumerate(coef)],
                                    "term_index int, coefficient double")
    return (vocab.join(F.broadcast(weights), "term_index")
            .select("term", "doc_freq", "coefficient"))


def predict_margins(model: LogisticRegressionModel, df: DataFrame,
                    keep=("review_id", "label")) -> DataFrame:
    """``keep`` plus ``margin = w.x + b`` and ``prediction = margin > 0``."""
    scored = model.setRawPredictionCol("_raw").setProbabilityCol("_prob") \
        .setPredictionCol("_pred").transform(df)
    from pyspark.ml.functions import vector_to_array
    margin = vector_to_array(F.col("_raw"))[1]
    return scored.select(*keep, margin.alias("margin"),
                         (margin > 0).cast("int").alias("prediction"))


def top_polar_terms(coefficients: DataFrame, k: int = 10) -> DataFrame:
    """``side, rank, term, coefficient``: the k largest ('top') and k smallest
    ('bottom') coefficients, most extreme first, ties by term."""
    top = coefficients.orderBy(F.desc("coefficient"), F.asc("term")).limit(k)
    bottom = coefficients.orderBy(F.asc("coefficient"), F.asc("term")).limit(k)
    w_top = Window.orderBy(F.desc("coefficient"), F.asc("term"))
    w_bottom = Window.orderBy(F.asc("coefficient"), F.asc("term"))
    return (top.select(F.lit("top").alias("side"), F.row_number().over(w_top).alias("rank"),
                       "term", "coefficient")
            .unionByName(bottom.select(F.lit("bottom").alias("side"),
                                       F.row_number().over(w_bottom).alias("rank"),
                                       "term", "coefficient"))
            .withColumn("rank", F.col("rank").cast("int")))


def index_labels(df: DataFrame, label: str = "label") -> DataFrame:
    """``label, n, label_index``: MLlib's ``StringIndexer`` order, most frequent
    first, equal counts by the label's text."""
    labelled = df.where(F.col(label).isNotNull())
    indexer = StringIndexer(inputCol=label, outputCol="label_index",
                            stringOrderType="frequencyDesc").fit(labelled)
    labels = [(float(i), v) for i, v in enumerate(indexer.labels)]
    spark = df.sparkSession
    mapping = spark.createDataFrame(labels, "label_index double, label_text string")
    counts = labelled.groupBy(label).agg(F.count("*").alias("n"))
    return (counts.join(F.broadcast(mapping), counts[label].cast("string") == mapping["label_text"])
            .select(F.col(label).cast("int").alias("label"), "n", "label_index"))


def hashed_pipeline(n_features: int = 10_000, max_iter: int = 100) -> Pipeline:
    """Tokenise, hash, IDF, index labels, unpenalised logistic regression.

    Labels are indexed alphabetically so that index 1 always means label 1 and
    coefficient signs do not flip with the majority class.
    """
    return Pipeline(stages=[
        Tokenizer(inputCol="filtered_nouns_str", outputCol="_words"),
        HashingTF(numFeatures=n_features, inputCol="_words", outputCol="_tf"),
        IDF(inputCol="_tf", outputCol="features"),
        StringIndexer(inputCol="label", outputCol="label_index", stringOrderType="alphabetAsc"),
        LogisticRegression(featuresCol="features", labelCol="label_index", regParam=0.0,
                           maxIter=max_iter),
    ])


def save_model(model, path: str) -> str:
    model.write().overwrite().save(path)
    return path


def load_logistic(path: str) -> LogisticRegressionModel:
    return LogisticRegressionModel.load(path)


def load_pipeline(path: str) -> PipelineModel:
    return PipelineModel.load(path)
