"""TF-IDF forms, hashing, splits and the logistic regression optimum."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens.operators import features as FT
from reviewlens.operators import model as M


@pytest.fixture
def three_reviews(spark):
    return spark.createDataFrame([(1, "aa aa bb", 1), (2, "aa cc", 0), (3, "aa", 1)],
                                 "review_id long, filtered_nouns_str string, label int")


def test_idf_and_tfidf_long_forms(three_reviews):
    vocab = FT.build_vocabulary(three_reviews)
    terms_df = FT.with_terms(three_reviews)
    counts = FT.count_vectors_long(terms_df, vocab)
    idf = {(r["review_id"], r["term"]): r["weight"]
           for r in FT.idf_weights_long(counts, vocab, 3).collect()}
    tfidf = {(r["review_id"], r["term"]): r["weight"]
             for r in FT.tfidf_weights_long(terms_df, vocab, 3).collect()}
    assert idf[(1, "aa")] == pytest.approx(0.0)
    assert idf[(1, "bb")] == pytest.approx(math.log(2))
    assert tfidf[(1, "aa")] == pytest.approx(0.763228, abs=1e-6)
    assert tfidf[(1, "bb")] == pytest.approx(0.646129, abs=1e-6)
    for rid in (1, 2, 3):
        assert sum(w * w for (r, _), w in tfidf.items() if r == rid) == pytest.approx(1.0)


def test_vector_form_matches_long_form(three_reviews):
    terms_df = FT.with_terms(three_reviews)
    vocab = FT.build_vocabulary(three_reviews)
    terms, dfreq = FT.collect_vocabulary(vocab)
    vec = FT.tfidf_vectors(terms_df, terms, dfreq, 3)
    long = FT.vector_entries(vec, "features", "term_index", "weight")
    got = {(r["review_id"], terms[r["term_index"]]): r["weight"] for r in long.collect()}
    assert got[(1, "aa")] == pytest.approx(0.763228, abs=1e-6)
    assert got[(1, "bb")] == pytest.approx(0.646129, abs=1e-6)


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Reference MurmurHash3 x86 32-bit, written out for the test."""
    c1, c2, h = 0xCC9E2D51, 0x1B873593, seed & 0xFFFFFFFF
    n = len(data) // 4
    for i in range(n):
        k = int.from_bytes(data[4 * i:4 * i + 4], "little")
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[4 * n:]
    k = 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def test_hashed_buckets_are_murmur3(spark):
    # Made-up nouns for the test, including odd lengths and a repeated token.
    text = "가나다 Ab ab 라 abcde 가나다"
    df = spark.createDataFrame([(1, text)], "review_id long, filtered_nouns_str string")
    got = {r["bucket"]: r["tf"] for r in FT.vector_entries(
        FT.hashed_frequencies(df), "tf_vec", "bucket", "tf").collect()}
    expected: dict[int, float] = {}
    for tok in text.lower().split(" "):
        b = murmur3_32(tok.encode("utf-8")) % 10_000
        expected[b] = expected.get(b, 0.0) + 1.0
    assert got == expected


def test_seeded_split_rule(spark):
    import hashlib

    ids = list(range(1, 400)) + [2**62 + 7]
    df = spark.createDataFrame([(i,) for i in ids], "review_id long")
    got = {r["review_id"]: r["is_test"] for r in M.seeded_split(df).collect()}
    for i in ids:
        bucket = int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) % 100
        assert got[i] == (bucket >= 80)


def test_exact_split_takes_ceil(spark):
    import hashlib

    ids = list(range(1, 103))
    df = spark.createDataFrame([(i,) for i in ids], "review_id long").repartition(5)
    got = M.exact_split(df)
    test_ids = sorted(r["review_id"] for r in got.where("is_test").collect())
    order = sorted(ids, key=lambda i: (hashlib.md5(f"42:{i}".encode()).hexdigest(), i))
    assert test_ids == sorted(order[:math.ceil(0.2 * len(ids))])
    assert got.count() == len(ids)


def newton_logistic(x: np.ndarray, y: np.ndarray, c: float = 1.0) -> np.ndarray:
    """Exact optimum of c * sum(log-loss) + ||w||^2 / 2, intercept unpenalised."""
    xa = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(xa.shape[1])
    reg = np.ones(xa.shape[1])
    reg[-1] = 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-(xa @ w)))
        g = c * xa.T @ (p - y) + reg * w
        h = c * (xa * (p * (1 - p))[:, None]).T @ xa + np.diag(reg)
        step = np.linalg.solve(h, g)
        w -= step
        if np.abs(step).max() < 1e-12:
            break
    return w


def test_logistic_matches_newton_and_planted_signs(spark):
    from pyspark.ml.linalg import Vectors

    rng = np.random.default_rng(7)
    n, d = 300, 6
    x = rng.random((n, d))
    # Feature 0 pushes towards label 1, feature 1 away; the rest are noise.
    logits = 3 * x[:, 0] - 3 * x[:, 1] + 0.2
    y = (rng.random(n) < 1 / (1 + np.exp(-logits))).astype(float)
    df = spark.createDataFrame([(Vectors.dense(x[i].tolist()), float(y[i])) for i in range(n)],
                               ["features", "label"])
    model = M.fit_logistic(df, n_train=n)
    exact = newton_logistic(x, y)
    assert np.allclose(model.coefficients.toArray(), exact[:-1], rtol=1e-4, atol=1e-5)
    assert model.intercept == pytest.approx(exact[-1], abs=1e-4)
    assert model.coefficients[0] > 0 > model.coefficients[1]


def test_index_labels_most_frequent_first(spark):
    df = spark.createDataFrame([(1,), (1,), (0,), (None,)], "label int")
    got = {r["label"]: (r["n"], r["label_index"]) for r in M.index_labels(df).collect()}
    assert got == {1: (2, 0.0), 0: (1, 1.0)}


def test_top_polar_terms(spark):
    coef = spark.createDataFrame([(t, float(v)) for t, v in
                                  [("a", 3), ("b", -2), ("c", 1), ("d", -5), ("e", 1)]],
                                 "term string, coefficient double")
    got = [(r["side"], r["rank"], r["term"]) for r in
           M.top_polar_terms(coef, 2).orderBy("side", "rank").collect()]
    assert got == [("bottom", 1, "d"), ("bottom", 2, "b"), ("top", 1, "a"), ("top", 2, "c")]


@pytest.mark.parametrize("bucket_rows", [3, 40])
def test_exact_split_with_fine_buckets(spark, monkeypatch, bucket_rows):
    import hashlib

    monkeypatch.setattr(M, "SPLIT_BUCKET_ROWS", bucket_rows)
    ids = list(range(5, 260, 3))
    df = spark.createDataFrame([(i,) for i in ids], "review_id long")
    got = sorted(r["review_id"] for r in M.exact_split(df).where("is_test").collect())
    order = sorted(ids, key=lambda i: (hashlib.md5(f"42:{i}".encode()).hexdigest(), i))
    assert got == sorted(order[:math.ceil(0.2 * len(ids))])
