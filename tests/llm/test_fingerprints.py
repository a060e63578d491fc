"""Fingerprint likeness against exact Jaccard similarity."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from reviewlens.llm.fingerprints import BINS, likeness, with_fingerprint


def jaccard(a, b, width=5):
    x, y = ({tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))}
            for w in (a.lower().split(), b.lower().split()))
    return len(x & y) / len(x | y)


def test_likeness_estimates_jaccard(spark):
    rng = random.Random(3)
    rows = []
    for n in (6, 12, 40, 150, 600, 3000):
        for share in (0, 0.01, 0.05, 0.2, 1):
            for _ in range(6):
                words = ["w%d" % rng.randrange(10**5) for _ in range(n)]
                cut = round(n * share)
                rows.append((" ".join(words), " ".join(words[cut:] + ["x%d" % rng.randrange(10**5) for _ in range(cut)])))
    df = with_fingerprint(with_fingerprint(spark.createDataFrame(rows, "a string, b string"), "a", "fa"), "b", "fb")
    errors = [(len(r.a.split()), r.near - jaccard(r.a, r.b))
              for r in df.select("*", likeness("fa", "fb").alias("near")).collect()]
    # The standard error of a full set of bins is at most 0.05; few shingles fill fewer bins of their own.
    assert max(abs(e) for n, e in errors if n >= 600) < 0.2
    assert abs(sum(e for _, e in errors) / len(errors)) < 0.015


def test_odd_texts(spark):
    rows = [(0, None), (1, ""), (2, " \n "), (3, "one"), (4, "One "), (5, "a b c d e"), (6, "a b c d e f")]
    df = with_fingerprint(spark.createDataFrame(rows, "i int, text string"), "text", "fp")
    got = {r.i: r.fp for r in df.collect()}
    assert got[0] == got[1] == got[2] == ""
    assert got[3] == got[4] != got[5] and len({got[3], got[5], got[6]}) == 3
    assert all(len(got[i]) == BINS for i in (3, 4, 5, 6))
    near = df.alias("x").join(df.alias("y"), F.col("x.i") + 3 == F.col("y.i")).select(
        F.col("x.fp").alias("p"), F.col("y.fp").alias("q")).select(likeness("p", "q").alias("n"))
    assert {r.n for r in near.collect()} <= {0.0, 1.0} | {r.n for r in near.collect() if r.n < 0.2}
