"""Benchmark passages, whole and reworded, planted into texts made up for the test."""

from __future__ import annotations

import random

import numpy as np

from reviewlens.llm.decontamination import find_contamination, in_order


def test_longest_common_subsequence():
    rng = np.random.default_rng(4)
    for _ in range(200):
        a, b = (rng.integers(1, 6, rng.integers(1, 14)) for _ in range(2))
        best = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1, j + 1] = best[i, j] + 1 if x == y else max(best[i, j + 1], best[i + 1, j])
        assert in_order(a, b) == best[-1, -1]


def test_planted_passages(spark):
    rng = random.Random(8)
    common = ["c%d" % i for i in range(30)]
    word = lambda: rng.choice(common) if rng.random() < 0.5 else "w%d" % rng.randrange(20_000)
    items = [[word() for _ in range(rng.choice([12, 40, 90]))] for _ in range(40)]
    number = {w: n for n, w in enumerate({w for x in items for w in x})}
    code = lambda text: np.array([number.get(w, -1) for w in text])
    docs, want, planted_at = [], set(), set()
    for i in range(600):
        text = [word() for _ in range(rng.choice([0, 30, 400]))]
        if i % 3 == 0:
            k, at = rng.randrange(len(items)), rng.randrange(len(text) + 1)
            planted = [w if rng.random() > (0.15 if i % 2 else 0) else word() for w in items[k]]
            text[at:at] = planted
            planted_at.add((i, k))
            # A heavily reworded passage may be found or not.
            if in_order(code(items[k]), code(planted)) >= 0.75 * len(planted):
                want.add((i, k))
        docs.append((i, " ".join(text).upper(), "x"))
    docs += [(900, None, "x"), (901, "", "x"), (902, " ".join(items[0]) * 2000, "x")]
    table = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    bench = spark.createDataFrame([*((k, " ".join(x)) for k, x in enumerate(items)), (77, None), (78, " ")],
                                  "item_id long, text string")
    for block in (2000, 15):
        got = {(r.doc_id, r.item_id) for r in find_contamination(table, bench, block).collect()}
        assert want <= got and {x for x in got if x[0] < 900} <= planted_at and (902, 0) in got
    assert find_contamination(table.limit(0), bench).count() == find_contamination(table, bench.limit(0)).count() == 0


def test_every_copy_is_found_however_large_the_benchmark(spark):
    rng = random.Random(5)
    text = lambda n: ["w%d" % (20_000 * rng.random() ** 3) for _ in range(n)]
    items = [text(rng.randrange(15, 60)) for _ in range(2000)]
    docs = [(i, " ".join(w for k in range(i, 2000, 400) for w in text(60) + items[k])) for i in range(400)]
    found = find_contamination(spark.createDataFrame(docs, "doc_id long, text string"),
                               spark.createDataFrame([(k, " ".join(x)) for k, x in enumerate(items)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(k % 400, k) for k in range(2000)}


def test_short_items_and_items_without_spaces(spark):
    # Made up: questions of one to seven words, and two in a script without spaces.
    short = {n: " ".join("q%dw%d" % (n, k) for k in range(n)) for n in range(1, 8)}
    items = [*short.items(), (20, "天空为什么是蓝色的"), (21, "你好吗"), (22, "q3w0 q3w1 q3w2")]
    docs = [(n, "some words %s and more" % text.upper()) for n, text in short.items()]
    docs += [(20, "他问天空为什么是蓝色的。"), (21, "她说：你好吗？"), (30, "q3w0 q3w1 other q3w2"), (31, None), (32, "q4w0 q4w1 q4w2"),
             (33, "你 好 们"), (34, "q7w1 " * 30)]
    found = find_contamination(spark.createDataFrame(docs, "doc_id long, text string"),
                               spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(d, d) for d, _ in docs if d < 30} | {(3, 22)}
