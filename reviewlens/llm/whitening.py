"""Whitening of embeddings by the exact spectrum of their scatter.

Vectors are rounded down to whole 256ths, so that every sum over them is exact, whatever
the order in which tasks add. Spark finds the distinct vectors and sums their products; what
reaches Spark's driver is one matrix, whose size depends on the number of dimensions only.
Its eigenvalues and eigenvectors come from ``reviewlens.llm.spectrum``. A last pass projects
every row.
"""

from __future__ import annotations

from decimal import Decimal, localcontext

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.shared import in_batches, stored
from reviewlens.llm.spectrum import characteristic_polynomial, eigenvectors, largest_roots
from reviewlens.sources.tables import table_path

GRID = 256
_LIMBS = 6  # sums travel as six longs of 31 bits each


def _matrix(column) -> np.ndarray:
    """The rows of an array column as one matrix."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1)


def _products(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` in exact whole numbers of any size."""
    largest = int(np.abs(x).max(initial=0))
    rows = 2**53 // max(largest**2, 1)
    if not rows:
        x = x.astype(object)
        return x.T @ x
    total = np.zeros((x.shape[1], x.shape[1]), object)
    for at in range(0, len(x), min(rows, 1 << 14)):
        part = x[at:at + min(rows, 1 << 14)].astype(np.float64)
        total += (part.T @ part).astype(np.int64).astype(object)
    return total


def scatter(vectors: DataFrame, dimensions: int) -> np.ndarray:
    """Sums of all products of two entries of ``x``, with a leading entry of 1 in each vector."""
    def run(batches):
        total = np.zeros((dimensions + 1, dimensions + 1), object)
        for batch in batches:
            if len(batch):
                x = _matrix(batch["x"])
                total += _products(np.hstack([np.ones((len(x), 1), np.int64), x]))
        i, j = np.triu_indices(dimensions + 1)
        rest, limbs = total[i, j], []
        for _ in range(_LIMBS - 1):
            limbs.append((rest & (2**31 - 1)).astype(np.int64))
            rest = rest >> 31
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (i, j, *limbs, rest.astype(np.int64))],
                                         names=["i", "j", *(f"l{k}" for k in range(_LIMBS))])

    limbs = [f"l{k}" for k in range(_LIMBS)]
    sums = (vectors.select("x").mapInArrow(run, ", ".join(f"{c} long" for c in ("i", "j", *limbs)))
            .groupBy("i", "j").agg(*(F.sum(c).alias(c) for c in limbs)))
    total = np.zeros((dimensions + 1, dimensions + 1), object)
    for row in sums.collect():
        total[row.i, row.j] = total[row.j, row.i] = sum(int(row[c]) << 31 * k for k, c in enumerate(limbs))
    return total


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``n * x - sums``, exact; as Python numbers where squares would not fit into a long."""
    most = n * int(np.abs(x).max(initial=0)) + max(abs(int(s)) for s in sums)
    if most**2 * x.shape[1] >= 2**63:
        return n * x.astype(object) - sums
    return n * x - sums.astype(np.int64)


def whiten(df: DataFrame, components: int = 4, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``(key, component, n, deviation, whitened, explained, identity_error)``, a row for each component.

    Rows are left out if their vector is null, holds null or non-finite entries or such beyond
    2**54, or has another length than most (the longer length if two are equally common).
    The spectrum is that of the ``n`` distinct vectors. Components have falling eigenvalues; those
    without variance are left out, so a table with one distinct vector gives no rows, as an empty
    one does. ``deviation`` is the sum of squares of ``n`` times the vector less the sum of all
    (null if it does not fit into a long), ``explained`` the component's share of the variance, and
    ``identity_error`` how far the covariance of the whitened distinct vectors is from the identity.
    """
    spark = df.sparkSession
    fine = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < 2.0**54, F.lit(False)))
    usable = df.where(F.size(vector) > 0).where(fine)
    length = usable.groupBy(F.size(vector).alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    none = spark.createDataFrame([], f"{df.select(key).schema.simpleString()[7:-1]}, component int, n long, deviation long, "
                                     "whitened double, explained double, identity_error double")
    if length is None:
        return none
    d = length.d
    rows = usable.where(F.size(vector) == d).select(
        F.col(key), F.transform(vector, lambda c: F.floor(c.cast("double") * GRID)).alias("x"))
    fitted = stored(rows.select("x").distinct(), "distinct_vectors")
    sums = scatter(in_batches(fitted), d)
    n, sums, products = int(sums[0, 0]), sums[0, 1:], sums[1:, 1:]
    matrix = n * products - np.outer(sums, sums)
    roots = largest_roots(characteristic_polynomial(spark, matrix), components)
    if not roots:
        return none
    values, vectors = eigenvectors(matrix, roots)
    with localcontext(prec=40):
        explained = [float(v / Decimal(int(np.trace(matrix)))) for v in values]
        # (x - S / n) / sqrt(e) is (n x - S) over the root of the scatter's eigenvalue.
        axes = np.array([[float(x / v.sqrt()) for x in row] for v, row in zip(values, vectors)]).T
    k = len(values)

    def spread(batches):
        total = np.zeros((k, k))
        for batch in batches:
            if len(batch):
                w = _centred(_matrix(batch["x"]), n, sums).astype(np.float64) @ axes
                total += w.T @ w
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(k * k)), pa.array(total.ravel())], names=["at", "sum"])

    spreads = fitted.mapInArrow(spread, "at long, sum double").groupBy("at").agg(F.sum("sum").alias("sum")).collect()
    error = max(abs(r["sum"] / n - (r["at"] % (k + 1) == 0)) for r in spreads)

    def project(batches):
        for batch in batches:
            if not len(batch):
                continue
            z = _centred(_matrix(batch["x"]), n, sums)
            far = (z * z).sum(axis=1)
            if far.dtype == object:
                far = [int(v) if v < 2**63 else None for v in far]
            w = z.astype(np.float64) @ axes
            each = np.repeat(np.arange(len(batch)), k)
            yield pa.RecordBatch.from_arrays(
                [batch[key].take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(batch))),
                 pa.array(far, pa.int64()).take(pa.array(each)), pa.array(w.ravel())],
                names=[key, "component", "deviation", "whitened"])

    kinds = f"{none.select(key).schema.simpleString()[7:-1]}, component int, deviation long, whitened double"
    return in_batches(rows).mapInArrow(project, kinds).select(
        key, "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.element_at(F.array(*map(F.lit, explained)), F.col("component")).alias("explained"),
        F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whiten every vector of the embeddings table on four components."""
    return whiten(spark.read.parquet(table_path(tables_dir, "embeddings")))
