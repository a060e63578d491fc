"""Edge cases of parsing and of audits of small apps. All rows are made up for the test."""

from __future__ import annotations

import csv
import os
import random

import pytest
from pyspark.sql import functions as F

from reviewlens.functions.common import strict_int
from reviewlens.functions.dates import period_parts
from reviewlens.functions.urls import app_id_param
from reviewlens.plans.audit import audit_app_from_url
from reviewlens.sources import exports
from reviewlens.sources.exports import assemble_records
from reviewlens.sources.stopwords import stopword_entries


def test_ends_of_values(spark):
    row = spark.range(1).select(
        strict_int(F.lit("5\n")).alias("n"), period_parts(F.lit("2024-05\n"))["year"].alias("y"),
        app_id_param(F.lit("https://x.example.com/d?id=a+b%2Ec")).alias("id")).first()
    assert (row.n, row.y, row.id) == (None, None, "a+b.c")
    lines = spark.createDataFrame([(1, "a\r\r"), (2, "b\r"), (3, "c\n")], "line_no long, line string")
    assert [r.term for r in stopword_entries(lines).orderBy("line_no").collect()] == ["a\r", "b", "c\n"]


@pytest.mark.parametrize("chunk", [2, 3, 4096])
def test_records_with_stray_quotes(spark, monkeypatch, chunk):
    monkeypatch.setattr(exports, "CHUNK_LINES", chunk)
    rng = random.Random(chunk)
    texts = ['화면 5" 크기', '"', 'a"b"c', "line\nline", 'x, "y"\n"z"\n', "", "plain", '\n\n"']
    rows, want = [], set()
    for name in ("f1", "f2"):
        no = 0
        for _ in range(60):
            text = rng.choice(texts)
            stray = '"' in text and not text.startswith('"') and "," not in text and "\n" not in text
            field = text if stray else '"%s"' % text.replace('"', '""') if set(text) & set('",\n') else text
            want.add((name, no, f"1,{field},2"))
            for line in f"1,{field},2".split("\n"):
                rows.append((no, name, no, line))
                no += 1
        assert len(list(csv.reader("\n".join(r[3] for r in rows if r[1] == name).splitlines(True)))) == 60
    lines = spark.createDataFrame(rows, "line_id long, file_name string, line_no int, line string")
    assert {(r.file_name, r.start_line, r.text) for r in assemble_records(lines).collect()} == want


def test_audit_of_apps_too_small_to_train_on(spark, small_dir, scratch):
    reviews = spark.read.parquet(os.path.join(small_dir, "store_reviews.parquet"))
    one = reviews.where("score IS NOT NULL AND at IS NOT NULL").limit(1)
    made = one.withColumn("app_id", F.lit("one.rated")).union(
        one.withColumn("app_id", F.lit("un.rated")).withColumn("score", F.lit(None).cast("int"))
        .withColumn("review_id", F.lit(-1).cast("long")))
    made.write.parquet(f"{scratch}/store_reviews.parquet")
    for table in ("review_tags", "stopword_lines", "store_urls"):
        spark.read.parquet(f"{small_dir}/{table}.parquet").write.parquet(f"{scratch}/{table}.parquet")
    audit = lambda app: audit_app_from_url(spark, scratch, f"https://x.example.com/d?id={app}").first()
    rated, unrated, missing = audit("one.rated"), audit("un.rated"), audit("no.reviews")
    assert (rated.n_reviews, rated.n_inflated, rated.n_deflated) == (1, 0, 0)
    assert rated.mean_before == rated.mean_after is not None
    assert (unrated.n_inflated, unrated.n_deflated, unrated.mean_before) == (0, 0, None)
    assert (missing.n_reviews, missing.n_inflated) == (0, None)
