"""The command-line entry point finds the jobs and writes a result."""

from __future__ import annotations

import os

from reviewlens.__main__ import jobs, main


def test_jobs_are_found():
    found = jobs()
    for name in ("audit_app_ratings", "rating_histogram", "nouns_from_tags",
                 "stream_ingest_reviews", "corrected_rating_by_country"):
        assert name in found
    assert "stream_source" not in found


def test_main_writes_csv(spark, small_dir, scratch):
    out = os.path.join(scratch, "hist")
    assert main(["rating_histogram", small_dir, "--out", out, "--format", "csv"]) == 0
    back = spark.read.option("header", "true").csv(out)
    assert back.columns == ["app_id", "score", "n", "share"] and back.count() > 0
