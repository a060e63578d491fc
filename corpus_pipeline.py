"""Prepare the documents table as training text, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it keeps, with the
columns of the documents table. Its result is written and read again as the next one's
input, so a stage starts from files and not from the work of all stages before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.decontamination import find_contamination
from reviewlens.llm.language import UNKNOWN, identify, learn_languages
from reviewlens.llm.mixture import label_domain, mix
from reviewlens.llm.near_duplicates import near_duplicates
from reviewlens.llm.personal_data import learn_spans, redact
from reviewlens.session import run_folder
from reviewlens.sources.tables import table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts without a language; the others get the predicted one as ``lang``."""
    said = identify(docs, learn_languages(docs)).where(F.col("lang_pred") != UNKNOWN)
    return said.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    kept = near_duplicates(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    found = find_contamination(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind; every document stays."""
    clean = redact(docs, learn_spans(docs))
    return clean.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def mix_domains(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add each document's ``rate`` and ``copies``, and drop those used no time at all.

    Poor and toxic texts are thinned out where they have more than their shares; good ones stay. Columns
    of the documents with one of the two names are replaced.
    """
    labels = label_domain(spark.read.parquet(table_path(tables_dir, "labels")))
    rates = mix(docs, docs.select("doc_id", "text").join(labels, "doc_id"), rest="good")
    return docs.drop("rate", "copies").join(rates.where("copies > 0").select("doc_id", "rate", "copies"), "doc_id")


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_passages),
    ("personal_data", redact_personal_data),
    ("mixture", mix_domains),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table, each written to the shared work folder."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    folder = run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
