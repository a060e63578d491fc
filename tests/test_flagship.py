"""The flagship audit against a plain-Python recomputation from its own model."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest

from reviewlens.plans.audit import audit_prepared, train_sentiment
from reviewlens.plans.common import materialize, prepared
from reviewlens.session import run_folder
from reviewlens.sources.tables import Tables
from test_features_model import newton_logistic


@pytest.fixture(scope="module")
def trained(spark, data_root):
    folder = run_folder(spark, "flagship-test")
    prep = materialize(prepared(Tables(spark, f"{data_root}/sf0.001")), folder, "prepared")
    run = train_sentiment(spark, prep, folder)
    result = audit_prepared(prep, run.coefficients, folder, show_examples=False)
    return prep, run, result


def test_audit_matches_python_recomputation(trained):
    prep, run, result = trained
    weights = {r["term"]: r["coefficient"] for r in run.coefficients.collect()}
    by_app = defaultdict(lambda: {"n": 0, "scores": [], "kept": [], "inf": 0, "def": 0})
    for row in prep.select("app_id", "score", "filtered_nouns_str").collect():
        tokens = row["filtered_nouns_str"].split()
        pos = sum(1 for t in tokens if weights.get(t, 0.0) > 0)
        neg = sum(1 for t in tokens if weights.get(t, 0.0) < 0)
        score = row["score"]
        flag = None
        if score in (4, 5) and pos < neg:
            flag = "inf"
        elif score in (1, 2, 3) and pos > neg:
            flag = "def"
        for key in (row["app_id"], None):
            agg = by_app[key]
            agg["n"] += 1
            if flag:
                agg[flag] += 1
            if score is not None:
                agg["scores"].append(score)
                if flag is None:
                    agg["kept"].append(score)
    got = {r["app_id"]: r for r in result.collect()}
    assert set(got) == set(by_app)
    for app, agg in by_app.items():
        row = got[app]
        assert row["n_reviews"] == agg["n"]
        assert (row["n_inflated"], row["n_deflated"]) == (agg["inf"], agg["def"])
        mean_before = sum(agg["scores"]) / len(agg["scores"]) if agg["scores"] else None
        mean_after = sum(agg["kept"]) / len(agg["kept"]) if agg["kept"] else None
        assert row["mean_before"] == pytest.approx(mean_before)
        assert row["mean_after"] == pytest.approx(mean_after)


def test_model_is_the_exact_optimum(trained):
    prep, run, _ = trained
    rows = prep.where("label IS NOT NULL").select("review_id", "label",
                                                  "filtered_nouns_str").collect()
    import regex

    token = regex.compile(r"[\p{L}\p{N}_]{2,}")
    docs = [(r["review_id"], r["label"], token.findall(r["filtered_nouns_str"].lower()))
            for r in rows]
    counts: dict[str, int] = defaultdict(int)
    doc_freq: dict[str, int] = defaultdict(int)
    for _, _, terms in docs:
        for t in terms:
            counts[t] += 1
        for t in set(terms):
            doc_freq[t] += 1
    vocab = sorted(counts, key=lambda t: (-counts[t], t))[:10_000]
    index = {t: i for i, t in enumerate(vocab)}
    n = len(docs)
    order = sorted(docs, key=lambda d: (hashlib.md5(f"42:{d[0]}".encode()).hexdigest(), d[0]))
    test_ids = {d[0] for d in order[:math.ceil(0.2 * n)]}
    train = [d for d in docs if d[0] not in test_ids]
    x = np.zeros((len(train), len(vocab)))
    for i, (_, _, terms) in enumerate(train):
        for t in terms:
            if t in index:
                x[i, index[t]] += 1
    x *= np.array([math.log((n + 1) / (doc_freq[t] + 1)) + 1 for t in vocab])
    norms = np.linalg.norm(x, axis=1)
    x[norms > 0] /= norms[norms > 0, None]
    y = np.array([float(d[1]) for d in train])
    exact = newton_logistic(x, y)[:-1]
    got = {r["term"]: r["coefficient"] for r in run.coefficients.collect()}
    assert set(got) == set(vocab)
    fitted = np.array([got[t] for t in vocab])
    assert np.all((np.abs(fitted - exact) <= 1e-4) | (np.abs(fitted - exact) <= 1e-3 * np.abs(exact)))


def test_holdout_margins_match_python(trained):
    prep, run, _ = trained
    import regex

    from reviewlens.operators.model import load_logistic

    model = load_logistic(run.model_path)
    weights = {r["term"]: (r["coefficient"], r["doc_freq"]) for r in run.coefficients.collect()}
    rows = {r["review_id"]: r for r in prep.where("label IS NOT NULL").collect()}
    n = len(rows)
    token = regex.compile(r"[\p{L}\p{N}_]{2,}")
    got = run.predictions.collect()
    assert len(got) == math.ceil(0.2 * n) == run.n_test
    hits = 0
    for p in got:
        counts: dict[str, int] = defaultdict(int)
        for t in token.findall(rows[p["review_id"]]["filtered_nouns_str"].lower()):
            if t in weights:
                counts[t] += 1
        raw = {t: c * (math.log((n + 1) / (weights[t][1] + 1)) + 1) for t, c in counts.items()}
        norm = math.sqrt(sum(v * v for v in raw.values())) or 1.0
        margin = sum(weights[t][0] * v / norm for t, v in raw.items()) + model.intercept
        assert p["margin"] == pytest.approx(margin, abs=1e-9)
        assert p["prediction"] == (1 if margin > 0 else 0)
        hits += p["prediction"] == p["label"]
    assert run.accuracy == pytest.approx(hits / len(got))


def test_training_without_any_noun(spark, scratch):
    from reviewlens.plans.audit import train_sentiment

    rows = [(i, i % 2, "") for i in range(12)]
    run = train_sentiment(spark, spark.createDataFrame(rows, "review_id long, label int, filtered_nouns_str string"), scratch)
    assert run.coefficients.count() == 0 and run.predictions.count() == run.n_test == 3
