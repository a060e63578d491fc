"""Latent Dirichlet allocation over term counts, many rows at a time.

The updates are those of MLlib's online optimiser with every row in each pass. A task works on
arrays of thousands of rows instead of row by row, which takes a small part of the time. Only sums
by term and topic leave the tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELLS = 16_384  # (row, term) places worked on at once; their arrays stay in the processor's cache


@dataclass
class Topics:
    """``weights[topic, term]`` of the terms, and the prior weight of each topic in a row."""

    weights: np.ndarray
    prior: np.ndarray

    def likely(self) -> np.ndarray:
        """Each topic's share in a term, up to a factor for each term, which no result depends on."""
        logs = digamma(self.weights) - digamma(self.weights.sum(1, keepdims=True))
        return np.exp(logs - logs.max(0)).astype(np.float32)


def digamma(x):
    """Derivative of the log of the gamma function, for positive ``x``."""
    y = x + 3
    s = 1 / (y * y)
    series = np.log(y) - 0.5 / y - s * (1 / 12 - s * (1 / 120 - s * (1 / 252 - s / 240)))
    return series - (3 * x * x + 6 * x + 2) / (x * (x + 1) * (x + 2))


def trigamma(x):
    """Derivative of ``digamma``."""
    y = x + 6
    return sum(1 / (x + i) ** 2 for i in range(6)) + 1 / y + 1 / (2 * y**2) + 1 / (6 * y**3) - 1 / (30 * y**5) + 1 / (42 * y**7)


def _blocks(batch: pa.RecordBatch):
    """``(rows, terms, counts)`` of rows about equally long; the last two have one column for each row."""
    starts = batch["terms"].offsets.to_numpy().astype(np.int64)
    terms, counts = (batch[c].values.to_numpy() for c in ("terms", "counts"))
    sizes = np.diff(starts)
    order = np.argsort(-sizes, kind="stable")
    order = order[:np.count_nonzero(sizes)]
    at = 0
    while at < len(order):
        longest = sizes[order[at]]
        rows = order[at:at + max(1, CELLS // longest)]
        at += len(rows)
        place = np.arange(longest)[:, None]
        held = place < sizes[rows]
        cells = np.where(held, starts[rows] + place, 0)
        yield rows, np.where(held, terms[cells], 0), np.where(held, counts[cells], 0).astype(np.float32)


def _topics_of(given: np.ndarray, counts: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Weight of each topic in each row, improved until it changes by less than a thousandth.

    A row's result does not depend on the rows beside it.
    """
    prior = prior.astype(np.float32)[:, None]
    now = prior + counts.sum(0) / np.float32(len(prior))
    found = np.empty_like(now)
    least = 1e-3 * np.maximum(len(prior), now.sum(0))
    left, going = np.arange(counts.shape[1]), np.ones(counts.shape[1], bool)
    while len(left):
        theta, ratio = _explained(given, counts, now)
        new = prior + theta * np.einsum("klb,lb->kb", given, ratio)
        ended = going & (np.abs(new - now).sum(0) <= least)
        now = new
        if ended.any():
            found[:, left[ended]] = now.compress(ended, axis=1)
            going &= ~ended
            if np.count_nonzero(going) <= 0.7 * len(left):
                left, now, least, given, counts, going = (
                    a.compress(going, axis=-1) for a in (left, now, least, given, counts, going))
    return found


def _explained(given: np.ndarray, counts: np.ndarray, topics: np.ndarray):
    theta = np.exp(digamma(topics))
    return theta, counts / (np.einsum("klb,kb->lb", given, theta) + np.float32(1e-30))


def _sums(counted: DataFrame, topics: Topics) -> DataFrame:
    """``term, sums``: what all rows add to each topic's weight of a term. Term -1 has the sums of the
    rows' expected log shares."""
    likely, prior = topics.likely(), topics.prior
    k, size = likely.shape

    def run(batches):
        total, logs = np.zeros((k, size)), np.zeros(k)
        for batch in batches:
            for _, terms, counts in _blocks(batch):
                given = likely.take(terms, axis=1)
                found = _topics_of(given, counts, prior)
                theta, ratio = _explained(given, counts, found)
                for i in range(k):
                    total[i] += np.bincount(terms.ravel(), (theta[i] * ratio).ravel(), size)
                logs += (digamma(found) - digamma(found.sum(0))).sum(1, dtype=float)
        rows = np.vstack([logs, (total * likely).T])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(-1, size, dtype=np.int32)),
             pa.ListArray.from_arrays(pa.array(np.arange(0, rows.size + 1, k, dtype=np.int32)), pa.array(rows.ravel()))],
            names=["term", "sums"])

    each = counted.select("terms", "counts").mapInArrow(run, "term int, sums array<double>")
    return each.groupBy("term").agg(F.array(*(F.sum(F.col("sums")[i]) for i in range(k))).alias("sums"))


def _next_prior(prior: np.ndarray, logs: np.ndarray, n: int, step: float) -> np.ndarray:
    """A Newton step towards the prior under which the rows' topics are likeliest."""
    slope = n * (digamma(prior.sum()) - digamma(prior)) + logs
    own, common = -n * trigamma(prior), n * trigamma(prior.sum())
    moved = prior - step * (slope - (slope / own).sum() / (1 / common + (1 / own).sum())) / own
    return moved if (moved > 0).all() else prior


def fit_topics(counted: DataFrame, size: int, n_topics: int, passes: int, seed: int) -> Topics:
    """Topics of ``counted``: ``terms`` (indexes below ``size``) and their ``counts`` in each row.

    Every pass reads all rows. Only ``size`` rows of sums reach the driver each time.
    """
    n = counted.count()
    topics = Topics(np.random.default_rng(seed).gamma(100, 0.01, (n_topics, size)), np.full(n_topics, 1 / n_topics))
    for done in range(1, passes + 1):
        step = (1024 + done) ** -0.51
        sums = np.array([r.sums for r in sorted(_sums(counted, topics).collect())])
        weights = (1 - step) * topics.weights + step * (sums[1:].T + 1 / n_topics)
        topics = Topics(weights, _next_prior(topics.prior, sums[0], n, step))
    return topics


def topic_shares(counted: DataFrame, topics: Topics, key: str) -> DataFrame:
    """``key, shares``: the share of each topic in each row that has a term; ``key`` is a text column."""
    likely, prior = topics.likely(), topics.prior

    def run(batches):
        for batch in batches:
            for rows, terms, counts in _blocks(batch):
                found = _topics_of(likely.take(terms, axis=1), counts, prior).astype(float)
                shares = (found / found.sum(0)).T
                yield pa.RecordBatch.from_arrays(
                    [batch[key].take(pa.array(rows)),
                     pa.ListArray.from_arrays(pa.array(np.arange(0, shares.size + 1, len(prior), dtype=np.int32)),
                                              pa.array(shares.ravel()))], names=[key, "shares"])

    return counted.select(key, "terms", "counts").mapInArrow(run, f"{key} string, shares array<double>")
