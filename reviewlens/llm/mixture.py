"""Mix documents so that domains get their wanted shares of all tokens.

A document need not belong to one domain. A classifier learned from a labelled table gives
each text its probabilities of the domains, and a document's tokens count towards them in
these shares. Each document then gets a rate: how often it is to be used. Rates start at
one and are fitted by least squares, by projected gradient steps: every step moves all rates
against the gradient and puts those below zero back to zero, until the expected tokens of each domain
match the targets. Documents of the same probabilities get the same rate, whatever their length.

A gradient is one number for each domain. So every pass over the corpus works out the rates anew
from the steps so far, and no rate is stored or shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.quality import WEIGHTS, hashed_features, list_rows, train
from reviewlens.llm.shared import fixed, in_batches, texts
from reviewlens.llm.words import hashed_words, small_batches
from reviewlens.sources.tables import table_path

LEARNED_TEXTS = 6000
#: Wanted shares of all tokens for the domains that ``label_domain`` names.
TARGETS = {"good": 0.95, "poor": 0.03, "toxic": 0.02}


def learn_domains(labelled: DataFrame, domains: list[str], learned: int = LEARNED_TEXTS) -> np.ndarray:
    """One row of weights for each domain, from about ``learned`` rows of ``(doc_id, text, domain)``.

    Rows are chosen by a hash of their id. A domain without rows gets zero weights and
    an intercept that makes it unlikely.
    """
    total = labelled.select("doc_id").count()
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30) < min(1.0, learned / max(total, 1))

    def run(batches):
        for batch in small_batches(batches):
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["domain"], pa.array(hashed_features(batch["text"]), pa.list_(pa.int32()))],
                names=["doc_id", "domain", "places"])

    rows = in_batches(labelled).where(drawn).select("doc_id", "domain", "text").mapInArrow(
        run, "doc_id long, domain string, places array<int>").toArrow().sort_by("doc_id")
    places, named = list_rows(rows["places"]), np.array(rows["domain"].to_pylist())
    weights = np.zeros((len(domains), WEIGHTS + 1), np.float32)
    for k, domain in enumerate(domains):
        if (named == domain).any():
            weights[k] = train(places, (named == domain).astype(float))
        else:
            weights[k, -1] = -10
    return weights


def posteriors(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``(doc_id, tokens, shares)``: words of each text and its domain probabilities."""
    shared = docs.sparkSession.sparkContext.broadcast(np.ascontiguousarray(weights.T))

    def run(batches):
        w = shared.value
        for batch in small_batches(batches):
            odds = np.array([w[at].sum(axis=0) + w[-1]
                             for at in hashed_features(batch["text"])]).reshape(-1, w.shape[1])
            each = 1 / (1 + np.exp(-np.clip(odds, -12, 12)))
            each /= each.sum(axis=1, keepdims=True)
            tokens = np.diff(hashed_words(batch["text"])[3])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(tokens, pa.int64()), pa.array(list(each), pa.list_(pa.float64()))],
                names=["doc_id", "tokens", "shares"])

    return in_batches(docs.select("doc_id", "text")).mapInArrow(run, "doc_id long, tokens long, shares array<double>")


def rates_after(shares: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Rates of documents with these domain probabilities after all steps, each followed by the projection."""
    rates = np.ones(len(shares))
    for step in steps:
        rates = np.maximum(rates - shares @ step, 0.0)
    return rates


def expected_tokens(parts: DataFrame, steps: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each domain's share of all tokens at the rates after ``steps``, and how it moves with each domain's step."""
    names = ["tokens", *(f"s{k}" for k in range(n)), *(f"c{k}" for k in range(n * n))]

    def run(batches):
        for batch in batches:
            shares = np.stack(batch["shares"].to_list()) if len(batch) else np.zeros((0, n))
            tokens, rates = batch["tokens"].to_numpy(float), rates_after(shares, steps)
            used = shares * (tokens * (rates > 0))[:, None]
            yield pd.DataFrame([[tokens.sum(), *(shares.T @ (tokens * rates)), *(shares.T @ used).ravel()]], columns=names)

    sums = parts.select("tokens", "shares").mapInPandas(run, ", ".join(f"{c} double" for c in names))
    sums = sums.agg(*[F.sum(c).alias(c) for c in names]).first()
    values = np.array(sums, float) / sums["tokens"] if sums["tokens"] else np.zeros(len(names))
    return values[1:n + 1], values[n + 1:].reshape(n, n)


def fit_rates(parts: DataFrame, targets: np.ndarray, most: int = 100, close: float = 1e-6) -> np.ndarray:
    """The gradient steps after which the expected tokens match ``targets`` (shares of all tokens).

    A step's length follows the curvature that the step before it met, so small domains settle
    about as fast as large ones. Where the targets are out of reach, the rates are those with the least
    sum of squared differences.
    """
    steps: list[np.ndarray] = []
    before = now = None
    safe = 0.0
    while len(steps) < most:
        before, (now, curve) = now, expected_tokens(parts, np.array(steps), len(targets))
        off = now - targets
        safe = safe or curve.sum(axis=1).max()  # of all documents, so it holds whichever are in use
        if not safe or np.abs(off if before is None else now - before).max() < close:
            break
        length = 1 / safe
        if steps and (met := steps[-1] @ (turn := before - now)) > 0:
            # Two estimates of the curvature by turns: the long steps and the short ones settle together.
            length = np.clip(steps[-1] @ steps[-1] / met if len(steps) % 2 else met / (turn @ turn), 1 / safe, 1000 / safe)
        steps.append(length * off)
    return np.array(steps)


def mix(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float] = TARGETS, rest: str | None = None) -> DataFrame:
    """``(doc_id, tokens, domains, rate, copies)`` for every document.

    ``domains`` maps each domain to its probability. ``copies`` is the rate rounded up or
    down by a hash of the id, so that sums stay right; 0 leaves a document out. Null and
    empty texts have no tokens and change no total. ``doc_id`` is unique. Where a domain ``rest`` is
    named, the targets of all others are upper limits: they keep smaller shares as they are, and ``rest``
    takes what they leave.
    """
    domains = sorted(targets)
    wanted = np.array([targets[d] for d in domains], float)
    parts = fixed(posteriors(docs, learn_domains(labelled, domains)))
    wanted /= wanted.sum()
    if rest is not None:
        wanted = np.minimum(wanted, expected_tokens(parts, np.zeros((0, len(domains))), len(domains))[0])
        wanted[domains.index(rest)] += 1 - wanted.sum()
    steps = fit_rates(parts, wanted)

    @F.pandas_udf("double")
    def rate(shares: pd.Series) -> pd.Series:
        return pd.Series(rates_after(np.stack(shares.to_list()), steps) if len(shares) else [], dtype=float)

    chance = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 30)) / float(1 << 30)
    return (parts.withColumn("rate", rate("shares"))
            .select("doc_id", "tokens", F.map_from_arrays(F.array(*map(F.lit, domains)), "shares").alias("domains"),
                    "rate", F.floor(F.col("rate") + chance).alias("copies")))


def label_domain(labels: DataFrame) -> DataFrame:
    """``(doc_id, domain)`` from quality and toxicity labels; rows without either are left out."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(
        (F.col("quality") == 1) & (F.col("toxic") == 0), "good")
    return labels.select("doc_id", domain.alias("domain")).where("domain IS NOT NULL")


def document_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rates that bring the documents to the default shares of good, poor and toxic text."""
    docs = texts(spark, tables_dir, "doc_id", "text")
    labels = label_domain(spark.read.parquet(table_path(tables_dir, "labels")))
    return mix(docs, docs.join(labels, "doc_id"))
