"""Batch classification and the hashed model against plain-Python checks.

Review texts and word weights here are made up for the tests.
"""

from __future__ import annotations

import regex

from reviewlens.operators.inference import batch_classify, lexicon_classifier
from test_features_model import murmur3_32


def test_batch_classify_matches_python(spark):
    weights = {"좋아요": 1.5, "별로": -2.0, "ok": 0.25}
    texts = [(1, "좋아요 좋아요 별로"), (2, "별로"), (3, None), (4, "OK ok 좋아요"), (5, "")]
    df = spark.createDataFrame(texts, "review_id long, content string")
    got = {r["review_id"]: r for r in
           batch_classify(df, lexicon_classifier(weights), batch_size=2).collect()}
    token = regex.compile(r"[\p{L}\p{N}_]{2,}")
    for rid, text in texts:
        m = sum(weights.get(t, 0.0) for t in token.findall((text or "").lower()))
        assert list(got[rid]["logits"]) == [-m / 2, m / 2]
        assert got[rid]["label"] == (1 if m > 0 else 0)


def test_hashed_model_reports_true_buckets(spark, small_dir):
    from reviewlens.plans.audit import train_hashed_sentiment

    out = train_hashed_sentiment(spark, small_dir).collect()
    assert {r["side"] for r in out} == {"top", "bottom"}
    assert 0.0 <= out[0]["accuracy"] <= 1.0
    for r in out:
        assert r["bucket"] == murmur3_32(r["term"].encode("utf-8")) % 10_000


def test_length_quantiles_within_rank_bound(spark, small_dir):
    from collections import defaultdict

    from reviewlens.operators.records import current_records
    from reviewlens.plans.reports import approx_review_length_quantiles
    from reviewlens.sources.tables import Tables

    lengths = defaultdict(list)
    for r in current_records(Tables(spark, small_dir).store_reviews).collect():
        if r["content"] is not None:
            lengths[r["app_id"]].append(len(r["content"]))
    for row in approx_review_length_quantiles(spark, small_dir).collect():
        values = sorted(lengths[row["app_id"]])
        n = len(values)
        assert row["n"] == n
        slack = max(1.0, 0.01 * n)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = sum(1 for v in values if v < row[col])
            hi = sum(1 for v in values if v <= row[col])
            assert row[col] in values
            assert lo - slack <= q * n <= hi + slack


def test_noun_sketches_within_bounds(spark, small_dir):
    from pyspark.sql import functions as F

    from reviewlens.operators.records import current_records, nouns_from_tags
    from reviewlens.plans.reports import (approx_distinct_nouns_by_app, approx_top_nouns,
                                          ranked_noun_counts)
    from reviewlens.sources.tables import Tables

    t = Tables(spark, small_dir)
    occ = (nouns_from_tags(t.review_tags)
           .join(current_records(t.store_reviews).select("review_id", "app_id"), "review_id")
           .select("app_id", F.explode("nouns").alias("w")))
    exact = {r["app_id"]: r["c"] for r in
             occ.groupBy("app_id").agg(F.countDistinct("w").alias("c")).collect()}
    for r in approx_distinct_nouns_by_app(spark, small_dir).collect():
        e = exact[r["app_id"]]
        assert abs(r["approx_distinct"] - e) <= (5 if e < 100 else 0.1 * e)
    counts = {r["term"]: r["n"] for r in ranked_noun_counts(spark, small_dir).collect()}
    total = sum(counts.values())
    kth = sorted(counts.values(), reverse=True)[min(100, len(counts)) - 1]
    approx = {r["term"]: r["approx_n"] for r in approx_top_nouns(spark, small_dir).collect()}
    assert len(approx) == min(100, len(counts))
    for term, n in approx.items():
        assert abs(n - counts.get(term, 0)) <= 0.001 * total
    for term, n in counts.items():
        if n - kth > 0.002 * total:
            assert term in approx
