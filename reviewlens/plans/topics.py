"""Topics of low-rated reviews, and how much of each app's complaints they make up."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import features as FT
from reviewlens.operators.allocation import fit_topics, topic_shares
from reviewlens.plans.common import job_folder, materialize, prepared
from reviewlens.sources.tables import Tables

OUT = "app_id string, topic int, share double, n_reviews bigint, terms array<string>"


def topics_by_app(prep: DataFrame, folder: str, n_topics: int = 10, vocabulary: int = 5_000,
                  passes: int = 30, n_terms: int = 10, seed: int = 42) -> DataFrame:
    """``app_id, topic, share, n_reviews, terms`` from prepared reviews of label 0.

    Topics are fitted by latent Dirichlet allocation on the nouns of all these reviews. ``share``
    is the mean share of the topic in the app's reviews, so an app's shares add up to 1; ``n_reviews``
    counts those mostly about it; ``terms`` are its most likely nouns. Reviews without a noun of the
    vocabulary have no topic and do not count.
    """
    spark = prep.sparkSession
    rows = materialize(FT.with_terms(prep.where("label = 0").select("app_id", "filtered_nouns_str")), folder, "low_rated")
    vocab = FT.top_terms(FT.token_statistics(rows.select("terms")), vocabulary)
    names, _ = FT.collect_vocabulary(vocab, vocabulary)
    if not names:
        return spark.createDataFrame([], OUT)
    stored = F.unwrap_udt("counts")
    counted = FT.count_terms(rows, names, out="counts").select(
        "app_id", stored["indices"].alias("terms"), stored["values"].alias("counts")).where(F.size("terms") > 0)
    counted = materialize(counted, folder, "counts")
    model = fit_topics(counted, len(names), n_topics, passes, seed)
    likeliest = np.argsort(-model.weights, axis=1, kind="stable")[:, :n_terms]
    topics = spark.createDataFrame([(k, [names[i] for i in terms]) for k, terms in enumerate(likeliest.tolist())],
                                   "topic int, terms array<string>")
    main = F.array_position("shares", F.array_max("shares")) - 1
    by_app = topic_shares(counted, model, "app_id").withColumn("main", main).groupBy("app_id").agg(F.array(*(
        F.struct(F.lit(k).alias("topic"), F.avg(F.col("shares")[k]).alias("share"),
                 F.count_if(F.col("main") == k).cast("long").alias("n_reviews")) for k in range(n_topics))).alias("topics"))
    return (by_app.select("app_id", F.inline("topics")).join(F.broadcast(topics), "topic")
            .select("app_id", "topic", "share", "n_reviews", "terms"))


def complaint_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the complaints about each app are about."""
    folder = job_folder(spark, "complaint_topics")
    return topics_by_app(prepared(Tables(spark, tables_dir)), folder)
