"""Near-duplicate groups against brute force over all pairs."""

from __future__ import annotations

import random
import re

from reviewlens.llm.components import connected
from reviewlens.llm.near_duplicates import near_duplicate_documents, near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingle_set(text, width):
    words = WORD.findall((text or "").translate(LOWER))
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}


def brute_force(rows, width, percent=80):
    sets = {i: shingle_set(t, width) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            x, y = sets[a], sets[b]
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {(i, len(sets[i]), find(i), find(i) == i) for i in ids}


def edited(words, rng, share):
    return " ".join("w%d" % rng.randrange(10**6) if rng.random() < share else w for w in words)


def test_groups_match_brute_force_on_made_up_copies(spark):
    rng = random.Random(5)
    rows, at = [], 0
    for group in range(12):
        base = ["g%dw%d" % (group, rng.randrange(400)) for _ in range(rng.choice([3, 30, 200]))]
        for _ in range(rng.choice([1, 2, 25])):
            rows.append((at, edited(base, rng, rng.choice([0, 0.01, 0.02, 0.05]))))
            at += 1
    rows += [(at, None), (at + 1, ""), (at + 2, " \n\t"), (at + 3, "one two"), (at + 4, "ONE\ttwo "),
             (at + 5, "Émile zut un deux trois"), (at + 6, "émile zut un deux trois")]
    rng.shuffle(rows)
    # A column of the input may carry the name of an output column.
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, kept string")
    for width in (4, 5):
        got = {tuple(r) for r in near_duplicates(docs, width=width).collect()}
        assert got == brute_force(rows, width)


def test_landed_documents_match_brute_force(spark, small_dir, small_docs):
    got = {tuple(r) for r in near_duplicate_documents(spark, small_dir).collect()}
    assert got == brute_force(list(zip(small_docs.doc_id, small_docs.text)), 4)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (5, 5)], "a long, b long")
    got = {r.node: r.component for r in connected(links, "a", "b").collect()}
    assert got == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}
