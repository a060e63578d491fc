"""Typed scans of the landed tables stored as Parquet under one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from reviewlens.schema import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one landed table with its declared schema.

    Column pruning and filters reach the Parquet reader, so callers should
    select only what they need.
    """
    schema = TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessors for the landed tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.dir, name)
