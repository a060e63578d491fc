"""Exact global positions without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here rows are range-partitioned on the order instead, sorted within each
range, and written once to the shared checkpoint folder so that the ranges and
their row order are fixed even if an executor is lost. A second, tiny pass
counts the rows of each range; the running offsets (one per range, so their
number is bounded by the partition count) are broadcast back and added to the
position inside the range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.session import checkpoint_dir

_PARTITION_SHIFT = 33  # monotonically_increasing_id keeps the partition in bits 33+


def global_position(df: DataFrame, order, out: str = "pos",
                    partitions: int | None = None) -> DataFrame:
    """Add ``out``: the 1-based position of each row in ``order``.

    ``order`` must be total (end it with a unique key) for the result to be
    stable across runs.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = df.repartitionByRange(partitions, *cols).sortWithinPartitions(*cols)
    fixed = ranged.checkpoint(eager=True)
    local = fixed.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid"))
    counts = local.groupBy("_part").agg(F.count("*").alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    offsets = offsets.fillna(0, subset=["_offset"])
    joined = local.join(F.broadcast(offsets), "_part")
    position = (joined["_offset"]
                + (joined["_mid"] - F.shiftleft(joined["_part"].cast("long"), _PARTITION_SHIFT))
                + F.lit(1))
    return joined.withColumn(out, position.cast("long")).drop("_part", "_mid", "_offset")
