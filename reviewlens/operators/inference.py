"""Batch inference with a caller-supplied text classifier.

The classifier is loaded once per Python worker by ``make_predict_fn`` and
scores Arrow batches of texts through ``predict_batch_udf``; the label is the
argmax of its logits. Nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.functions.labels import argmax_label


def batch_classify(df: DataFrame, make_predict_fn: Callable, text_col: str = "content",
                   batch_size: int = 64, keep=("review_id",)) -> DataFrame:
    """``keep..., logits, label``: logits of every row's text and their argmax.

    ``make_predict_fn()`` returns a function from a NumPy array of texts to a
    2-D array of logits, one row per text. Null text is scored as ''.
    """
    classify = predict_batch_udf(make_predict_fn, return_type=T.ArrayType(T.FloatType()),
                                 batch_size=batch_size)
    scored = df.select(*keep, classify(F.coalesce(F.col(text_col), F.lit(""))).alias("logits"))
    return scored.withColumn("label", argmax_label("logits"))


def lexicon_classifier(weights: dict[str, float], bias: float = 0.0) -> Callable:
    """A linear bag-of-words text classifier as a ``make_predict_fn``.

    Tokens are lowercased runs of two or more letters, digits or underscores;
    the margin is ``bias`` plus the sum of token weights, and the logits are
    ``[-margin / 2, margin / 2]``.
    """
    frozen = dict(weights)

    def make():
        import regex

        pattern = regex.compile(r"[\p{L}\p{N}_]{2,}")

        def predict(texts: np.ndarray) -> np.ndarray:
            out = np.zeros((len(texts), 2), dtype=np.float32)
            for i, text in enumerate(texts):
                m = bias + sum(frozen.get(t, 0.0) for t in pattern.findall(str(text).lower()))
                out[i, 0], out[i, 1] = -m / 2.0, m / 2.0
            return out

        return predict

    return make
