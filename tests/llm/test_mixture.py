"""Rates meet the targets where they can, and odd rows change nothing."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from reviewlens.llm.mixture import document_mixture, fit_rates, mix, rates_after


def test_landed_documents_reach_their_targets(spark, small_dir):
    rows = document_mixture(spark, small_dir).collect()
    total = sum(r.tokens for r in rows)
    for domain, share in {"good": 0.95, "poor": 0.03, "toxic": 0.02}.items():
        assert abs(sum(r.rate * r.tokens * r.domains[domain] for r in rows) / total - share) < 0.01
    assert all(r.rate >= 0 and r.copies in (int(r.rate), int(r.rate) + 1) for r in rows)


def test_unreachable_target_is_met_as_closely_as_possible(spark):
    parts = spark.createDataFrame([(100, [0.9, 0.1]), (300, [0.5, 0.5])], "tokens long, shares array<double>")
    rates = rates_after(np.array([[0.9, 0.1], [0.5, 0.5]]), fit_rates(parts, np.array([1.0, 0.0])))
    # The least-squares answer over rates of at least zero uses the purer document alone.
    assert rates[1] == 0 and abs(rates[0] - 0.9 / 0.82 * 4) < 0.01


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "a b")], "doc_id long, text string").withColumn("rate", F.lit(9))
    labelled = docs.withColumn("domain", F.lit("good"))
    for rows in (labelled, labelled.limit(0)):
        got = {r.doc_id: r for r in mix(docs, rows).collect()}
        assert set(got) == {1, 2, 3} and got[1].tokens == got[2].tokens == 0
    assert mix(docs.limit(0), labelled.limit(0)).count() == 0


def test_rates_match_plain_projected_gradient(spark):
    rng = np.random.default_rng(6)
    shares, tokens = rng.dirichlet([0.3, 0.2, 0.1], 500), rng.integers(1, 900, 500)
    parts = spark.createDataFrame([(int(t), s.tolist()) for t, s in zip(tokens, shares)], "tokens long, shares array<double>")
    for targets in ([0.8, 0.15, 0.05], [0.1, 0.2, 0.7]):
        weight, rates = tokens / tokens.sum(), np.ones(500)
        for _ in range(20_000):
            rates = np.maximum(rates - shares @ ((rates * weight) @ shares - targets), 0)
        got = rates_after(shares, fit_rates(parts, np.array(targets)))
        assert np.abs((got * weight) @ shares - (rates * weight) @ shares).max() < 1e-4


def test_good_text_stays_where_others_are_rare(spark):
    # Made up: each text is plainly of one kind, and few are poor or toxic.
    kinds = {"good": "clear words", "poor": "buy buy", "toxic": "vile stuff"}
    named = ["toxic"] * 2 + ["poor"] * 2 + ["good"] * 196
    docs = spark.createDataFrame([(i, " ".join([kinds[k]] * 20), k) for i, k in enumerate(named)], "doc_id long, text string, domain string")
    rows = mix(docs, docs, rest="good").collect()
    assert all(r.copies >= 1 for r in rows if named[r.doc_id] == "good")
    assert sum(r.rate * r.tokens for r in rows) / sum(r.tokens for r in rows) < 1.01
