"""Join helpers: broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a small side may have and still be shipped to every task.
BROADCAST_MAX_ROWS = 2_000_000


def bounded_broadcast(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``small`` with a broadcast hint if it has at most ``max_rows`` rows.

    Counting a small side is one cheap job. Beyond the bound the hint is left
    out and Spark shuffles both sides (AQE may still broadcast at run time from
    measured sizes, and splits skewed partitions of the large side).
    """
    n = small.limit(max_rows + 1).count()
    return F.broadcast(small) if n <= max_rows else small
