"""Removal of repeated word sequences against brute force over all windows."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from reviewlens.llm import recompression, repeats
from reviewlens.llm.repeats import documents_without_repeats, remove_repeats
from reviewlens.llm.shared import fixed

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows, width=13):
    words = {i: WORD.findall(t or "") for i, t in rows}
    first = {}
    for i in sorted(words):
        for s in range(len(words[i]) - width + 1):
            first.setdefault(tuple(words[i][s:s + width]), i)
    out = set()
    for i, w in words.items():
        gone = set()
        for s in range(len(w) - width + 1):
            if first[tuple(w[s:s + width])] < i:
                gone.update(range(s, s + width))
        out.add((i, " ".join(x for k, x in enumerate(w) if k not in gone), len(w), len(gone)))
    return out


def made_up(rng):
    """Invented texts that share passages of all lengths, with runs and repeats inside."""
    passages = [[rng.choice("abcdefgh") + str(rng.randrange(30)) for _ in range(n)] for n in (12, 13, 14, 20, 60, 300)]
    passages += [["na"] * 13, ["na"] * 40, ["la", "le"] * 20, ["x"] * 6 + ["y"] * 7]
    rows = []
    for i in range(150):
        parts = [rng.choice(passages) if rng.random() < 0.5 else [str(rng.randrange(10**6)) for _ in range(rng.randrange(25))]
                 for _ in range(rng.randrange(6))]
        rows.append((i * 3 - 50, rng.choice([" ", "\n", " \t "]).join(w for p in parts for w in p)))
    rows += [(1000, None), (1001, ""), (1002, "\n \x0b"), (1003, rows[7][1]), (1004, rows[7][1]), (1005, "Na " * 30),
             (1006, "é\xa0ü " * 20), (1007, "é\xa0ü " * 13), (1008, " ".join(map(str, range(200_000))))]
    rng.shuffle(rows)
    return rows


def test_made_up_texts_match_brute_force(spark):
    rows = made_up(random.Random(8))
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, starts int")
    assert {tuple(r) for r in remove_repeats(docs).collect()} == brute_force(rows)
    assert {tuple(r) for r in remove_repeats(docs, width=5).collect()} == brute_force(rows, 5)


def test_passage_twice_in_the_first_document_that_has_it_whole(spark):
    rng = random.Random(2)
    words = lambda n: " ".join("w%d" % rng.randrange(10**6) for _ in range(n))
    rows = []
    for i in range(0, 200, 2):
        passage = words(60)
        rows += [(i, " ".join([words(5), *passage.split()[20:20 + rng.randrange(13, 25)], words(5)])), (i + 1, passage + " " + passage)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in remove_repeats(docs).collect()} == brute_force(rows)


def test_landed_documents_match_brute_force(spark, small_dir, small_docs):
    got = {tuple(r) for r in documents_without_repeats(spark, small_dir).collect()}
    assert got == {(i, n, gone, hashlib.sha256(kept.encode()).hexdigest())
                   for i, kept, n, gone in brute_force(list(zip(small_docs.doc_id, small_docs.text)))}


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_equal_windows_have_equal_marks(monkeypatch):
    rng = np.random.default_rng(4)
    words = recompression.mix(rng.integers(0, 3, 4000).astype(np.uint64))
    text = np.repeat(np.arange(40), 100)
    marks = recompression.marks(words, text, 8)
    seen = {}
    for s in range(len(words) - 7):
        if text[s] == text[s + 7]:
            assert seen.setdefault(words[s:s + 8].tobytes(), marks[s]) == marks[s]
    monkeypatch.setattr(recompression, "_PIECE", 50)
    inside = text[:-7] == text[7:]
    assert (recompression.marks(words, text, 8)[inside] == marks[inside]).all()


def test_shared_windows_are_known_before_windows_are_joined(spark, monkeypatch):
    """The disks would hold two shuffles of all windows at once otherwise."""
    kept = []
    monkeypatch.setattr(repeats, "fixed", lambda df: kept.append(df.columns) or fixed(df))
    docs = spark.createDataFrame([(1, "a b c d"), (2, "x b c d")], "doc_id long, text string")
    assert [(r.doc_id, r.repeats) for r in repeats.repeated_spans(docs, 3).collect()] == [(2, [(1, 1)])]
    assert kept == [["mark"], ["window", "first"], ["doc_id", "repeats"]]


def test_places_are_shuffled_as_numbers(spark, monkeypatch):
    """Lists of mostly one place take much more room in the joins."""
    plans = []
    monkeypatch.setattr(repeats, "fixed", lambda df: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or fixed(df))
    text = "a b c d e"
    docs = spark.createDataFrame([(1, text), (2, text), (3, "f " + text + " " + text)], "doc_id long, text string")
    repeated = {r.doc_id: {at + k for at, n in r.repeats for k in range(n)} for r in repeats.repeated_spans(docs, 3).collect()}
    assert repeated == {2: {0, 1, 2}, 3: {1, 2, 3, 6, 7, 8}}
    assert plans[-1].count("explode(at") == 2 and "explode(at" not in plans[-1][:plans[-1].index("Join Inner")]
