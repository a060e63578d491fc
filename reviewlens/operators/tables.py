"""Small row-level operators on review tables: projection, nulls, casts,
filters and accuracy. Each is a single native DataFrame step."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.common import strict_double
from reviewlens.functions.labels import sentiment_name

# Landed store columns and their names in the canonical review table.
CANONICAL_NAMES = {
    "review_id": "review_id",
    "app_id": "app_id",
    "at": "review_date",
    "score": "score",
    "thumbs_up_count": "thumbs_up",
    "content": "content",
}


def project_reviews(df: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Keep the mapped columns, renamed (``source -> target``)."""
    mapping = mapping or CANONICAL_NAMES
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def fill_missing_text(df: DataFrame, col: str = "content") -> DataFrame:
    """Null text becomes ''; the row stays."""
    return df.na.fill("", subset=[col])


def drop_incomplete(df: DataFrame, subset=None) -> DataFrame:
    """Drop rows with a null in ``subset`` (or in any column)."""
    return df.na.drop(subset=list(subset) if subset else None)


def coerce_numeric(df: DataFrame, cols) -> DataFrame:
    """Turn columns into doubles; texts that are not plain numbers become null."""
    texts = {f.name for f in df.schema if f.dataType.simpleString() == "string"}
    return df.withColumns({c: strict_double(c) if c in texts else F.col(c).cast("double") for c in cols})


def filter_reviews(df: DataFrame, scores=None, sentiment: str | None = None,
                   prediction_col: str = "predicted_label") -> DataFrame:
    """Rows whose score is in ``scores`` and/or whose predicted sentiment is
    ``sentiment`` ('Positive' or 'Negative'). A null score is never in a set."""
    out = df
    if scores is not None:
        out = out.where(F.col("score").isin(*scores))
    if sentiment is not None:
        out = out.where(sentiment_name(prediction_col) == F.lit(sentiment))
    return out


def accuracy(predictions: DataFrame, by=(), prediction: str = "prediction",
             label: str = "label") -> DataFrame:
    """``by..., n, accuracy``: the share of rows whose prediction equals the
    label, over rows with both."""
    rows = predictions.where(F.col(prediction).isNotNull() & F.col(label).isNotNull())
    hit = (F.col(prediction).cast("double") == F.col(label).cast("double")).cast("double")
    grouped = rows.groupBy(*by) if by else rows.groupBy()
    return grouped.agg(F.count("*").alias("n"), F.avg(hit).alias("accuracy"))


def with_year_month(df: DataFrame, col: str = "period") -> DataFrame:
    """Integer ``year`` and ``month`` of a ``yyyy-MM`` or ``yyyy-MM-dd`` text."""
    from reviewlens.functions.dates import period_parts

    parts = period_parts(F.col(col))
    return df.withColumn("year", parts["year"]).withColumn("month", parts["month"])
