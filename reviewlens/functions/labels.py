"""Label and sentiment Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewlens.functions.common import as_col


def label_from_score(col, threshold: int = 4, null_as=None) -> Column:
    """1 for ``score >= threshold`` (four or five stars), 0 below, so three stars
    is negative. A null score gives ``null_as`` (null by default)."""
    s = as_col(col)
    label = F.when(s >= threshold, F.lit(1)).when(s < threshold, F.lit(0))
    if null_as is not None:
        label = F.coalesce(label, F.lit(null_as))
    return label.cast("int")


def sentiment_name(col) -> Column:
    """'Positive' for 1, 'Negative' for anything else, null included."""
    return F.when(as_col(col) == 1, F.lit("Positive")).otherwise(F.lit("Negative"))


def usable_logits(col) -> Column:
    """True when the array holds exactly two non-null, non-NaN values."""
    a = as_col(col)
    return (
        a.isNotNull()
        & (F.size(a) == 2)
        & F.forall(a, lambda x: x.isNotNull() & ~F.isnan(x))
    )


def argmax_label(col) -> Column:
    """0-based index of the largest logit (the first one on ties)."""
    a = as_col(col)
    return (F.array_position(a, F.array_max(a)) - 1).cast("int")


def binary_prediction(col) -> Column:
    """1 when the second of two usable logits exceeds the first, else 0;
    null when the logits are not usable."""
    a = as_col(col)
    return F.when(usable_logits(a), F.when(a[1] > a[0], 1).otherwise(0)).cast("int")


def logit_margin(col) -> Column:
    """Second logit minus first, in double precision; null when not usable."""
    a = as_col(col)
    return F.when(usable_logits(a), a[1].cast("double") - a[0].cast("double"))
