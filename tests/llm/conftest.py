"""Fixtures for the text-preparation tests: a session and small made-up tables."""

from __future__ import annotations

import os

import pytest


@pytest.fixture
def small_docs(spark, data_root):
    """The smallest landed documents table as pandas."""
    return spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")).toPandas()
