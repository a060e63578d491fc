"""Quality scores from hashed word n-grams.

A logistic regression over single words and pairs of adjacent words, hashed into a
fixed number of weights and trained with follow-the-regularised-leader updates
(FTRL-Proximal): each weight has its own step size, and weights that carry little stay
exactly zero. A text is scored as one sparse dot product of its distinct features.

A word's features are its letters without the marks at its edges, those marks, and its
shape, because text gone wrong shows in marks and capitals before it shows in words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.shared import in_batches, is_held_out, texts
from reviewlens.llm.words import hashed_words, mix, small_batches
from reviewlens.sources.tables import table_path

WEIGHTS = 1 << 18
LEARNED_TEXTS = 6000
LIKELY = 0.7


def hashed_features(column) -> list[np.ndarray]:
    """Distinct feature places of every text of an Arrow string column."""
    column = column.cast(pa.large_string())
    shape = pc.replace_substring_regex(column, r"\p{Lu}+", "A")
    shape = pc.replace_substring_regex(shape, r"\p{L}+", "a")
    shape = pc.replace_substring_regex(shape, r"\d+", "0")
    words, _, _, at = hashed_words(column)
    shapes, _, _, to = hashed_words(shape, fold=False)
    out = []
    for i in range(len(column)):
        w, s = words[at[i]:at[i + 1]], shapes[to[i]:to[i + 1]] + np.uint64(1)
        found = [w, s, w[:-1] * np.uint64(3) + w[1:], s[:-1] * np.uint64(3) + s[1:]]
        if len(w):
            # How much of the text repeats the word before, and any earlier word, in tenths.
            again = np.count_nonzero(w[1:] == w[:-1]), len(w) - len(np.unique(w))
            found.append(np.array([10 * n // len(w) + 11 * k for k, n in enumerate(again)], np.uint64))
        out.append(np.unique(mix(np.concatenate(found)) % np.uint64(WEIGHTS)).astype(np.int32))
    return out


def list_rows(column: pa.ChunkedArray) -> list[np.ndarray]:
    """The lists of an Arrow column as arrays, without one Python object for each number."""
    return [x.values.to_numpy() for x in column]


def train(rows: list[np.ndarray], labels: np.ndarray, updates: int = 20_000, alpha: float = 0.3,
          beta: float = 1.0, l1: float = 8.0, seed: int = 1) -> np.ndarray:
    """FTRL-Proximal over the rows in seeded random orders, as often as makes ``updates``; the last weight is the intercept."""
    z, n = np.zeros(WEIGHTS + 1), np.zeros(WEIGHTS + 1)

    def weights(at):
        size = np.maximum(np.abs(z[at]) - l1, 0)
        return -np.sign(z[at]) * size * alpha / (beta + np.sqrt(n[at]))

    for turn in range(max(1, round(updates / max(len(rows), 1)))):
        for i in np.random.default_rng(seed + turn).permutation(len(rows)):
            at = np.append(rows[i], WEIGHTS)
            w = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - labels[i]
            step = (np.sqrt(n[at] + slope * slope) - np.sqrt(n[at])) / alpha
            z[at] += slope - step * w
            n[at] += slope * slope
    return weights(np.arange(WEIGHTS + 1)).astype(np.float32)


def learn_quality(labelled: DataFrame, learned: int = LEARNED_TEXTS) -> np.ndarray:
    """Weights learned from about ``learned`` rows of ``(doc_id, text, label)``.

    Rows are chosen by a hash of their id. Features are made on the executors; the driver
    gets the sparse rows and makes the sequential updates. Without rows, all weights are 0.
    """
    total = labelled.select("doc_id").count()
    if not total:
        return np.zeros(WEIGHTS + 1, np.float32)
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30) < min(1.0, learned / total)

    def run(batches):
        for batch in small_batches(batches):
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["label"], pa.array(hashed_features(batch["text"]), pa.list_(pa.int32()))],
                names=["doc_id", "label", "places"])

    rows = in_batches(labelled).where(drawn).select("doc_id", F.col("label").cast("int").alias("label"), "text").mapInArrow(
        run, "doc_id long, label int, places array<int>").toArrow().sort_by("doc_id")
    return train(list_rows(rows["places"]),
                 rows["label"].to_numpy().astype(float))


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``(doc_id, score)``: how likely each text is good, from 0 to 1.

    Null and empty texts have no features and get the score of the intercept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches):
        w = shared.value
        for batch in small_batches(batches):
            sums = np.array([w[at].sum() + w[-1] for at in hashed_features(batch["text"])], float)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(1 / (1 + np.exp(-np.clip(sums, -30, 30))))], names=["doc_id", "score"])

    return in_batches(docs.select("doc_id", "text")).mapInArrow(run, "doc_id long, score double")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document, learning from the labels of those not held out."""
    labels = (spark.read.parquet(table_path(tables_dir, "labels")).where("quality IS NOT NULL")
              .where(~is_held_out()).select("doc_id", F.col("quality").alias("label")))
    docs = texts(spark, tables_dir, "doc_id", "text")
    weights = learn_quality(docs.join(labels, "doc_id"))
    return score_quality(docs, weights).select(
        "doc_id", is_held_out().alias("held_out"), "score",
        (F.col("score") >= LIKELY).cast("int").alias("predicted"))
