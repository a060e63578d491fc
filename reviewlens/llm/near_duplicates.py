"""Near-duplicate documents by MinHash with tensored banding.

Two texts are linked when the Jaccard similarity of their sets of word shingles
reaches a threshold. Candidates come from tables of MinHash keys. Instead of
hashing for every table, two small collections of ``rows``-fold MinHash tuples
are computed and each table takes one tuple of either collection, so that
``2 * collection`` tuples serve ``collection ** 2`` tables.

The steps keep the work near the number of documents, whatever the size of a
group of copies:

1. one pass over the texts gives each document its set size, a 128-bit digest of
   its set, and its tuples; documents with equal sets become one representative;
2. only tuples that two representatives share are combined into table keys;
3. each bucket compares its members on their full sets with one centre, the member that
   meets most others anywhere, and what the verified links join is not compared
   again. Buckets that still hold several components go on with eight centres, then
   with all members, so no link between members of a bucket is missed.

In the last step most pairs are not similar enough. A parity sketch tells this without
their sets: each element flips one of 1024 bits, so two sketches never differ in more bits
than the sets differ in elements. A pair that differs in too many bits is ruled out for sure.

At the threshold of 0.8 a pair shares a bucket with probability
``(1 - (1 - 0.8 ** rows) ** collection) ** 2``: above 0.9997 with the defaults, and
higher for more similar pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.components import connected
from reviewlens.llm.shared import fixed, in_batches, texts
from reviewlens.llm.words import hashed_words, mix, shingles, small_batches

COLLECTION, ROWS = 9, 2
_PIECE = 1 << 12


def _distinct_shingles(column, width: int) -> Iterator[np.ndarray]:
    hashes, _, _, bounds = hashed_words(column)
    for i in range(len(column)):
        yield np.unique(shingles(hashes[bounds[i]:bounds[i + 1]], width))


def _smallest(values: np.ndarray, masks: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The smallest value of a set under each of several hash functions."""
    best = np.full(len(masks), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(values), _PIECE):
        part = values[None, at:at + _PIECE]
        np.minimum(best, ((part ^ masks) * factors).min(axis=1), out=best)
    return best


def _signed(batch, width: int, collection: int, rows: int) -> pa.RecordBatch:
    rng = np.random.Generator(np.random.PCG64(7))
    n = 2 * collection * rows
    masks = rng.integers(0, 2**63, (n, 1), dtype=np.uint64) * np.uint64(2)
    factors = rng.integers(0, 2**63, (n, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    place = np.arange(2 * collection, dtype=np.uint64)
    sizes, high, low, keys, parity = [], [], [], [], []
    for found in _distinct_shingles(batch["text"], width):
        sizes.append(len(found))
        high.append(found.sum(dtype=np.uint64))
        low.append(mix(found ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64))
        odd = np.bincount((found >> np.uint64(54)).astype(np.int64), minlength=1024) & 1
        parity.append(np.packbits(odd.astype(bool)).view(np.int64))
        if len(found):
            tuples = _smallest(found, masks, factors).reshape(2 * collection, rows)
            key = place.copy()
            for r in range(rows):
                key = mix(key ^ tuples[:, r]) + place
            keys.append(key.view(np.int64))
        else:
            keys.append(None)
    as_long = lambda x: pa.array(np.array(x, np.uint64).view(np.int64))
    return pa.RecordBatch.from_arrays(
        [batch["doc_id"], pa.array(sizes, pa.int64()), as_long(high), as_long(low),
         pa.array(keys, pa.list_(pa.int64())), pa.array(parity, pa.list_(pa.int64()))],
        names=["doc_id", "n", "high", "low", "tuples", "parity"])


def signatures(docs: DataFrame, width: int, collection: int, rows: int) -> DataFrame:
    """Per document: size, digest and parity sketch of its shingle set, and its MinHash tuples."""
    def run(batches):
        for batch in batches:
            yield _signed(batch, width, collection, rows)

    return in_batches(docs.select("doc_id", "text")).mapInArrow(
        run, "doc_id long, n long, high long, low long, tuples array<long>, parity array<long>")


def shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """Per document: all its distinct shingle hashes."""
    def run(batches):
        for batch in small_batches(batches):
            sets = [x.view(np.int64) for x in _distinct_shingles(batch["text"], width)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sets, pa.list_(pa.int64()))], names=["doc_id", "found"])

    return in_batches(docs.select("doc_id", "text")).mapInArrow(run, "doc_id long, found array<long>")


def _buckets(reps: DataFrame, collection: int) -> DataFrame:
    """``(bucket, doc_id, n, size)`` of every table bucket with two or more members.

    Buckets of different tables often hold the same members; one of them is kept.
    """
    tuples = reps.select("doc_id", "n", F.posexplode("tuples").alias("place", "key"))
    shared = tuples.groupBy("key").agg(F.count("*").alias("c")).where("c > 1").select("key")
    kept = tuples.join(shared, "key").groupBy("doc_id", "n").agg(
        F.collect_list(F.when(F.col("place") < collection, F.col("key"))).alias("left"),
        F.collect_list(F.when(F.col("place") >= collection, F.col("key"))).alias("right"))
    members = fixed(kept.select("doc_id", "n", "right", F.explode("left").alias("a"))
                    .select("doc_id", "n", "a", F.explode("right").alias("b"))
                    .select(F.xxhash64("a", "b").alias("bucket"), "doc_id", "n"))
    alike = members.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("doc_id").alias("least"), F.max("doc_id").alias("most"),
        F.expr("bit_xor(xxhash64(doc_id))").alias("print")).where("size > 1")
    one = alike.groupBy("size", "least", "most", "print").agg(F.min("bucket").alias("bucket"))
    return fixed(members.join(one.select("bucket", "size"), "bucket"))


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("found").alias("fa"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("found").alias("fb"))
    both = F.size(F.array_intersect("fa", "fb"))
    return (pairs.join(right, "b").join(left, "a")
            .select("a", "b", both.alias("both"), (F.size("fa") + F.size("fb")).alias("sum"))
            .where(100 * F.col("both") >= percent * (F.col("sum") - F.col("both")))
            .select("a", "b"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80,
                    collection: int = COLLECTION, rows: int = ROWS) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every document.

    ``docs`` needs a unique ``doc_id`` and ``text``; other columns are ignored.
    Documents are linked when their sets of ``width``-word shingles have a Jaccard
    similarity of at least ``percent`` hundredths. ``component_id`` is the smallest
    ``doc_id`` reachable over links, and ``kept`` marks that document. A text with
    fewer words than ``width`` is one shingle. Null, empty and blank texts have no
    shingles and stay alone. An empty table gives an empty result.
    """
    signed = fixed(signatures(docs, width, collection, rows))
    filled = signed.where("n > 0")
    classes = filled.groupBy("n", "high", "low").agg(F.min("doc_id").alias("rep"))
    reps = (signed.join(classes.select(F.col("rep").alias("doc_id")), "doc_id", "left_semi")
            .select("doc_id", "n", "tuples", "parity"))
    buckets = _buckets(reps, collection)
    needed = buckets.select("doc_id").distinct()
    sets = fixed(shingle_sets(docs.select("doc_id", "text").join(needed, "doc_id", "left_semi"), width))

    # First round: one centre for each bucket, and as far as possible the same one in all.
    met = buckets.groupBy("doc_id").agg(F.sum("size").alias("met"))
    order = F.struct("met", F.xxhash64("doc_id").alias("h"), "doc_id", "n")
    centres = buckets.join(met, "doc_id").groupBy("bucket").agg(F.max(order).alias("c"))
    pairs = (buckets.join(centres, "bucket")
             .select(F.col("c.doc_id").alias("a"), F.col("doc_id").alias("b"),
                     F.col("c.n").alias("na"), F.col("n").alias("nb")))
    close = ((F.col("a") != F.col("b"))
             & (100 * F.least("na", "nb") >= percent * F.greatest("na", "nb")))
    found = connected(_verified(pairs.where(close).select("a", "b").distinct(), sets, percent), "a", "b")

    # Sets of na and nb elements that are similar enough differ in at most so many elements.
    apart = (100 - percent) * (F.col("na") + F.col("nb")) / (100 + percent)
    bits = sum((F.bit_count(F.get("pa", F.lit(k)).bitwiseXOR(F.get("pb", F.lit(k)))) for k in range(16)), F.lit(0))
    sketches = reps.select("doc_id", "parity")
    for share in (8, None):
        placed = (buckets.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                  .withColumn("component", F.coalesce("component", "doc_id")))
        mixed = (placed.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y"))
                 .where("x != y").select("bucket"))
        left = fixed(placed.join(mixed, "bucket").join(sketches, "doc_id"))
        if left.isEmpty():
            break
        chosen = F.lit(True) if share is None else (
            F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1 << 30)) / float(1 << 30) * F.col("size") < share)
        def side(rows: DataFrame, x: str) -> DataFrame:
            return rows.select("bucket", F.col("doc_id").alias(x), F.col("n").alias(f"n{x}"),
                               F.col("component").alias(f"c{x}"), F.col("parity").alias(f"p{x}"))

        more = (side(left.where(chosen), "a").join(side(left, "b"), "bucket").where(close & (F.col("ca") != F.col("cb")) & (bits <= apart))
                .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
        new = fixed(_verified(more, sets, percent))
        if not new.isEmpty():
            # What is joined already goes on as one link from each node to its component.
            found = connected(found.union(new), "node", "component")

    groups = classes.join(found.withColumnRenamed("node", "rep"), "rep", "left").select(
        "n", "high", "low", F.coalesce("component", "rep").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return (signed.drop("tuples", "parity").join(groups, ["n", "high", "low"], "left")
            .select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"),
                    (component == F.col("doc_id")).alias("kept")))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the documents table by near-identical text, on shingles of four words."""
    return near_duplicates(texts(spark, tables_dir, "doc_id", "text"), width=4)
