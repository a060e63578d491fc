"""Language identification with a string kernel.

Two texts are as alike as the sets of character n-grams (one to three characters)
that occur in them: the blended-spectrum presence kernel
``k(x, y) = |x & y| / sqrt(|x| |y|)``. A Nyström approximation replaces the kernel
matrix of all learned texts by their similarities to a few landmark texts, and one
kernel ridge regression for each language is fitted on these. Scoring is a product of
matrices for a whole batch: n-gram presence by landmarks, then by languages.

Whole texts are read. Their n-grams are hashed into ``BUCKETS`` places, so a set is a
row of bits whatever the length of the text.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.shared import in_batches, is_held_out, texts
from reviewlens.llm.words import mix

BUCKETS = 1 << 14
LANDMARKS = 128
LEARNED_TEXTS = 400  # expected number for each language
_PIECE = 1 << 15
_ROWS = 64
UNKNOWN = "und"


def presence(text: str) -> np.ndarray:
    """Which n-gram buckets occur in a text, as 0 and 1. Digits and marks do not count."""
    row = np.zeros(BUCKETS, np.float32)
    for at in range(0, len(text), _PIECE):
        # Pieces overlap by two characters, so that no n-gram is lost between them.
        piece = text[max(0, at - 2):at + _PIECE].lower()
        code = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        letter = (code >= 97) & (code <= 122) | (code > 170) & (code != 215) & (code != 247)
        code = np.where(letter, code, 32)
        gram = code
        row[mix(gram) % BUCKETS] = 1
        for k in (1, 2):
            gram = gram[:-1] * np.uint64(1 << 21) + code[k:]
            row[mix(gram) % BUCKETS] = 1
    return row


def _rows(column: pd.Series):
    """Presence rows of a batch in blocks of bounded size, each scaled to unit length."""
    for at in range(0, len(column), _ROWS):
        block = np.stack([presence(t or "") for t in column.iloc[at:at + _ROWS]])
        yield block / np.sqrt(np.maximum(block.sum(axis=1, keepdims=True), 1))


def _has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


class LanguageModel:
    """Landmark rows and one weight column for each language."""

    def __init__(self, languages: list[str], landmarks: np.ndarray, weights: np.ndarray):
        self.languages, self.landmarks, self.weights = languages, landmarks, weights

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Shares of the languages for presence rows; each row sums to one."""
        margins = np.clip((rows @ self.landmarks.T) @ self.weights, -1.0, 2.0)
        odds = np.exp(6.0 * margins)
        return odds / odds.sum(axis=1, keepdims=True)


def _unit(packed: np.ndarray) -> np.ndarray:
    """Packed presence bits as rows of unit length."""
    rows = np.unpackbits(packed, axis=1).astype(np.float32)
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


def fit(packed: np.ndarray, labels: list[str], landmarks: int = LANDMARKS, ridge: float = 1e-3,
        seed: int = 1) -> LanguageModel:
    """One-versus-rest kernel ridge regression on Nyström features.

    ``packed`` holds each text's presence bits, eight to a byte. They are unpacked a block at
    a time, so that only the landmarks take their full size.
    """
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((1, BUCKETS), np.float32), np.zeros((1, 1), np.float32))
    chosen = np.random.default_rng(seed).permutation(len(packed))[:landmarks]
    marks = _unit(packed[chosen])
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    keep = values > 1e-6 * values.max()
    root = vectors[:, keep] / np.sqrt(values[keep])  # kernel of the landmarks to the power -1/2
    alike = np.concatenate([_unit(packed[at:at + _ROWS]) @ marks.T for at in range(0, len(packed), _ROWS)])
    features = alike.astype(np.float64) @ root
    wanted = np.array([[float(x == y) for y in languages] for x in labels])
    system = features.T @ features + ridge * len(packed) * np.eye(features.shape[1])
    weights = root @ np.linalg.solve(system, features.T @ wanted)
    return LanguageModel(languages, marks, weights.astype(np.float32))


def learn_languages(docs: DataFrame, expected: int = LEARNED_TEXTS) -> LanguageModel:
    """Fit a model on about ``expected`` texts of each language.

    ``docs`` has ``doc_id``, ``text`` and ``lang``. Rows without text or language are
    not used. The texts are chosen by a hash of their id, and only their n-gram bits
    reach the driver: two kilobytes for each text.
    """
    known = docs.where(F.col("lang").isNotNull() & (F.col("lang") != UNKNOWN))
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return fit(np.zeros((0, BUCKETS // 8), np.uint8), [])
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, expected / n))])
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30) < F.element_at(share, F.col("lang"))

    def bits(batches):
        for batch in batches:
            for at in range(0, len(batch), _ROWS):
                part = batch.iloc[at:at + _ROWS]
                yield pd.DataFrame({"lang": part["lang"], "bits": [
                    np.packbits(presence(t) > 0).tobytes() for t in part["text"]]})

    sample = (in_batches(known).where(drawn & F.col("text").isNotNull()).select("lang", "text")
              .mapInPandas(bits, "lang string, bits binary").collect())
    sample = sorted((r["lang"], bytes(r["bits"])) for r in sample)
    packed = np.frombuffer(b"".join(b for _, b in sample), np.uint8).reshape(-1, BUCKETS // 8)
    return fit(packed, [lang for lang, _ in sample])


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` to ``docs``, from column ``text`` alone.

    A text that is null or has no letter is ``und`` with score 0, as is every text when
    the model has learned no language. Columns of these two names are replaced.
    """
    docs = in_batches(docs.drop("lang_pred", "lang_score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, lang_score double")
    def predict(text: pd.Series) -> pd.DataFrame:
        model = shared.value
        none = np.array([not _has_letter(t) for t in text], bool) | (not model.languages)
        if none.all():
            return pd.DataFrame({"lang_pred": [UNKNOWN] * len(text), "lang_score": 0.0})
        scores = np.concatenate([model.scores(rows) for rows in _rows(text)])
        best = scores.argmax(axis=1)
        return pd.DataFrame({
            "lang_pred": np.where(none, UNKNOWN, np.array(model.languages, object)[best]),
            "lang_score": np.where(none, 0.0, scores.max(axis=1)).astype(float)})

    return docs.withColumn("_said", predict("text")).select(
        *[docs[c] for c in docs.columns], "_said.lang_pred", "_said.lang_score")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document, learning from those not held out."""
    model = learn_languages(texts(spark, tables_dir, "doc_id", "text", "lang").where(~is_held_out()))
    return identify(texts(spark, tables_dir, "doc_id", "text"), model).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
