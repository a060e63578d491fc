"""Whitening against NumPy's eigenvalues and against exact sums in plain Python."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from reviewlens.llm.spectrum import characteristic_polynomial, largest_roots
from reviewlens.llm.whitening import whiten, whitened_embeddings


def checked(rows, source):
    """Compare the result with a plain computation over the usable vectors of ``source``."""
    x = {i: [math.floor(256 * float(c)) for c in v] for i, v in source.items()}
    fitted = np.array(sorted({tuple(v) for v in x.values()}), object)
    n, sums = len(fitted), fitted.sum(axis=0)
    centred = (fitted - sums / n).astype(float)
    cov = centred.T @ centred / n
    values = np.linalg.eigvalsh(cov)[::-1]
    k = min(4, sum(values > 1e-9 * values[0]))
    assert {(r[0], r.component) for r in rows} == {(i, c) for i in x for c in range(1, k + 1)} and len(rows) == k * len(x)
    whitened = {}
    for r in rows:
        assert r.n == n and r.deviation == sum((n * a - s) ** 2 for a, s in zip(x[r[0]], sums))
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9)
        assert r.identity_error < 1e-9
        whitened.setdefault(tuple(x[r[0]]), [0] * k)[r.component - 1] = r.whitened
    w = np.array([whitened[tuple(v)] for v in fitted])
    assert np.abs(w.T @ w / n - np.eye(k)).max() < 1e-9
    # w = centred @ axes / sqrt(e), so covariance with the vectors gives back the axes.
    axes = centred.T @ w / n / np.sqrt(values[:k])
    assert np.abs(cov @ axes - axes * values[:k]).max() < 1e-9 * values[0]


def test_landed_embeddings(spark, data_root, small_dir):
    source = spark.read.parquet(os.path.join(small_dir, "embeddings.parquet")).toPandas()
    checked(whitened_embeddings(spark, small_dir).collect(), dict(zip(source.vec_id, source.embedding)))


def test_odd_rows_repeats_and_ties(spark):
    # The four signs of each axis give three equal eigenvalues.
    good = {i: v for i, v in enumerate((np.vstack([np.eye(3), -np.eye(3)] * 2)).tolist())}
    odd = {100: None, 101: [], 102: [1., None, 2.], 103: [float("nan")] * 3, 104: [float("inf"), 0., 0.], 105: [1., 2.],
           106: [1e300, 0., 0.]}
    df = spark.createDataFrame([(i, v, 1) for i, v in {**good, **odd}.items()], "vec_id long, embedding array<double>, n int")
    checked(whiten(df).collect(), good)


def test_large_entries_stay_exact(spark):
    rng = np.random.default_rng(2)
    source = {i: [float(c) for c in rng.normal(size=3) * 10.0 ** rng.integers(0, 5, 3)] for i in range(40)}
    df = spark.createDataFrame([(i, v) for i, v in source.items()], "vec_id long, embedding array<double>")
    checked(whiten(df).collect(), source)


def test_no_variance_gives_no_rows(spark):
    kind = "vec_id long, embedding array<float>"
    assert whiten(spark.createDataFrame([], kind)).count() == 0
    assert whiten(spark.createDataFrame([(1, [1., 2.]), (2, [1., 2.])], kind)).count() == 0


def test_polynomial_and_repeated_roots(spark):
    matrix = np.diag([3, 3, 2, 0, 0]).astype(object) * 10**30
    sums = characteristic_polynomial(spark, matrix)
    assert sums == [1, 8 * 10**30, 21 * 10**60, 18 * 10**90, 0, 0]
    found = [p / 2**s for p, s in largest_roots(sums, 5)]
    assert found == pytest.approx([3e30, 3e30, 2e30], rel=1e-15)
