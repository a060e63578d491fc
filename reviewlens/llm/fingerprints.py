"""Document fingerprints by one-permutation MinHash, in Spark expressions only.

Each word shingle is hashed once. The top bits of the hash choose one of ``BINS``
bins, and a bin keeps its smallest hash. An empty bin borrows the value of another
bin that it finds by probing bins in an order of its own (optimal densification),
so short texts fill all bins as well. Four low-order bits of each bin are stored, one
hexadecimal digit for each bin. Two different values share these bits by chance
once in sixteen times; ``likeness`` corrects for that.

Everything is a column expression evaluated row by row, so a fingerprint needs
no shuffle and a lost task is simply run again.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 128
_BIN_BITS = 7
_LOW = 16  # values of the stored four bits
# Try t of an empty bin i looks at bin _PROBES[t][i]: a drawn hash of (i, t).
_PROBES = [random.Random(t).choices(range(BINS), k=BINS) for t in range(12)]
_ALL = 2**31 - 1
_GAPS = r"[\x20\x09-\x0D]+"


def _bin(x: Column) -> Column:
    """The bin of a hash; bins ascend with the signed order of hashes."""
    return F.shiftright(x, 64 - _BIN_BITS)


def _longs(values) -> Column:
    return F.expr(f"array({', '.join(f'{v}L' for v in values)})")


def with_fingerprint(df: DataFrame, text: str, out: str, width: int = 5) -> DataFrame:
    """Add the fingerprint of column ``text`` as string column ``out``.

    Words are separated by white space and compared without regard to case. A text
    with fewer than ``width`` words counts as one shingle. A null text and a text
    without words have the empty fingerprint.
    """
    w, h, s, b, d = (f"_{out}_{x}" for x in ("words", "hashes", "sorted", "bins", "low"))
    words = F.filter(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), _GAPS), lambda x: x != "")
    # Runs grow by one word at a time: the hash of a run and that of the word after it.
    runs = F.col(h)
    for k in range(2, width + 1):
        runs = F.zip_with(runs, F.slice(F.col(h), k, _ALL), lambda x, y: F.xxhash64(x, y))
    whole = F.array(F.xxhash64(h))
    found = F.when(F.size(h) < width, whole).otherwise(
        F.slice(runs, F.lit(1), F.greatest(F.size(h) - (width - 1), F.lit(1))))
    # One value more for each bin, its largest, leaves no bin without a first element.
    vacant = _longs(((k + 1 - BINS // 2) << (64 - _BIN_BITS)) - 1 for k in range(BINS))
    probes = [_longs(bins).cast("array<int>") for bins in _PROBES]
    smallest = F.filter(F.col(s), lambda x, i: ~_bin(x).eqNullSafe(_bin(F.get(F.col(s), i - 1))))

    low = F.transform(F.col(b), lambda x, i: F.when(
        x != F.get(vacant, i), x.bitwiseAND(_LOW - 1).cast("int")))

    def fill(x: Column, i: Column) -> Column:
        tries = [F.get(F.col(d), F.get(bins, i)) for bins in probes]
        turns = F.transform(F.col(d), lambda y, j: F.when(
            y.isNotNull(), F.struct(F.xxhash64(i, j).alias("turn"), y.alias("low"))))
        return F.coalesce(x, *tries, F.array_min(turns)["low"])

    digits = F.when(F.exists(F.col(d), lambda x: x.isNull()),
                    F.transform(F.col(d), fill)).otherwise(F.col(d))
    return (df.withColumn(w, words)
            .withColumn(h, F.transform(F.col(w), lambda x: F.xxhash64(x)))
            .withColumn(s, F.when(F.size(h) > 0, F.sort_array(F.concat(found, vacant))))
            .withColumn(b, smallest)
            .withColumn(d, low)
            .withColumn(out, F.coalesce(F.array_join(F.transform(digits, lambda x: F.hex(x)), ""), F.lit("")))
            .drop(w, h, s, b, d))


def likeness(a: str, b: str) -> Column:
    """Estimated Jaccard similarity (0 to 1) of the texts behind two fingerprints.

    Two empty fingerprints are alike, an empty and a filled one are not.
    """
    same = F.lit(0)
    for at in range(1, BINS + 1, 16):
        x, y = (F.conv(F.substring(F.col(c), at, 16), 16, -10).cast("long") for c in (a, b))
        differ = x.bitwiseXOR(y)
        differ = differ.bitwiseOR(F.shiftrightunsigned(differ, 2))
        differ = differ.bitwiseOR(F.shiftrightunsigned(differ, 1))
        same = same + 16 - F.bit_count(differ.bitwiseAND(F.lit(0x1111111111111111)))
    chance = 1 / _LOW
    estimate = F.greatest((same / BINS - chance) / (1 - chance), F.lit(0.0))
    return (F.when(F.col(a) == F.col(b), 1.0)
            .when((F.col(a) == "") | (F.col(b) == ""), 0.0).otherwise(estimate))
