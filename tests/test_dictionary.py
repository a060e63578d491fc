"""Segmentation and encoding by a dictionary against plain Python, and with a caller's own model.

The words and dictionaries here are made up for the tests.
"""

from __future__ import annotations

import itertools
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from comparing import folders
from pyspark.sql import functions as F

from reviewlens.functions.text import split_tokens
from reviewlens.operators import dictionary
from reviewlens.operators.dictionary import (apply_model, best_cut, in_windows, known_parts, longest_first,
                                             read_words)
from reviewlens.operators.records import current_records, current_texts
from reviewlens.plans.dictionary import encode_review_text, segment_review_nouns
from reviewlens.sources.tables import Tables


def every_cut(word, known):
    if not word:
        yield []
    for n in range(1, len(word) + 1):
        if n == 1 or word[:n] in known:
            for rest in every_cut(word[n:], known):
                yield [word[:n], *rest]


def found_in(word, known):
    return [{"at": a, "n": n, "times": known[word[a:a + n]], "noun": word[a:a + n]}
            for a in range(len(word)) for n in range(1, len(word) - a + 1) if word[a:a + n] in known]


def test_best_cut_is_the_best_of_all():
    rng = random.Random(3)
    for _ in range(400):
        letters = "abc"[:rng.randrange(1, 4)]
        known = {"".join(rng.choices(letters, k=rng.randrange(1, 4))): rng.randrange(1, 4) for _ in range(rng.randrange(8))}
        word = "".join(rng.choices("abcx", k=rng.randrange(1, 9)))
        want = min(every_cut(word, known), key=lambda cut: (
            sum(p not in known for p in cut), len(cut), -sum(known.get(p, 0) for p in cut), [-len(p) for p in cut]))
        got = best_cut(len(word), found_in(word, known))
        assert [p and p["noun"] for p in got] == [p if p in known else None for p in want]


def test_longest_part_first():
    known = {"ab": 5, "abc": 6, "c": 7}
    found = [{"at": x["at"], "n": x["n"], "id": x["times"]} for x in found_in("abcxabab", known)]
    assert longest_first(8, found) == [6, 1, 5, 5]


def _current(spark, folder):
    return {r.review_id: r.content for r in current_records(Tables(spark, folder).store_reviews).collect()}


def _tokens(spark, folder):
    rows = Tables(spark, folder).review_tags.select(F.explode("tokens").alias("t")).select("t.*").collect()
    return [(r.word, r.pos) for r in rows if r.word is not None]


@pytest.mark.parametrize("which", [0, -1])
def test_segmented_reviews_match_python(spark, data_root, which):
    folder = folders(data_root)[which]
    times, tags = Counter(), defaultdict(Counter)
    for word, pos in _tokens(spark, folder):
        if re.fullmatch("[ㄱ-ㅣ가-힣]+", word):
            times[word] += 1
            if pos is not None:
                tags[word][pos] += 1
    nouns = {w for w, c in tags.items() if min(c, key=lambda p: (-c[p], p)) == "Noun"}
    read = {}

    def nouns_of(word):
        if word not in read:
            read[word] = [p["noun"] for p in best_cut(len(word), found_in(word, times)) if p and p["noun"] in nouns]
        return read[word]

    want = {i: list(itertools.chain(*map(nouns_of, re.sub("[^ ㄱ-ㅣ가-힣]", "", text or "").split())))
            for i, text in _current(spark, folder).items()}
    assert {r.review_id: r.nouns for r in segment_review_nouns(spark, folder).collect()} == want


def test_encoded_reviews_match_python(spark, small_dir):
    times = Counter(word for word, _ in _tokens(spark, small_dir) if word)
    ids = {w: k + 2 for k, w in enumerate(sorted(times, key=lambda w: (-times[w], w)))}
    longest = max(map(len, ids))

    def encode(text):
        out = []
        for word in re.split("[ \t\r\n]+", text or ""):
            at = 0
            while at < len(word):
                n = next((n for n in range(min(longest, len(word) - at), 0, -1) if word[at:at + n] in ids), 0)
                out.append(ids[word[at:at + n]] if n else 1)
                at += n or 1
        return out

    got = defaultdict(dict)
    for r in encode_review_text(spark, small_dir).collect():
        assert len(r.input_ids) == len(r.attention_mask) == 64
        assert r.attention_mask == sorted(r.attention_mask, reverse=True)
        assert not any(i for i, m in zip(r.input_ids, r.attention_mask) if not m)
        got[r.review_id][r.window_no] = r.input_ids[:sum(r.attention_mask)]
    want = {i: encode(text) for i, text in _current(spark, small_dir).items()}
    assert {i: [x for w in sorted(parts) for x in parts[w]] for i, parts in got.items()} == want
    assert all(len(got[i]) == max(1, -(-len(ids) // 64)) for i, ids in want.items())


def test_callers_models_are_loaded_once_a_task(spark, small_dir, scratch):
    def counted(model):
        def make():
            with open(os.path.join(scratch, f"{os.getpid()}-{os.urandom(4).hex()}"), "w"):
                return model
        return make

    df = spark.range(50_000).repartition(3).select(F.col("id").alias("review_id"), F.lit("a b").alias("text"))
    assert apply_model(df, counted(lambda texts: [t.split() for t in texts]), "text", "words", "string").where(
        F.size("words") == 2).count() == 50_000
    assert len(os.listdir(scratch)) == 3

    current = _current(spark, small_dir)
    shout = lambda: lambda texts: [[t[:3].upper()] for t in texts]
    got = segment_review_nouns(spark, small_dir, make_analyzer=shout)
    assert {r.review_id: r.nouns for r in got.collect()} == {i: [(t or "")[:3].upper()] for i, t in current.items()}
    points = lambda: lambda texts: [[ord(c) for c in t] for t in texts]
    rows = encode_review_text(spark, small_dir, max_len=16, make_encoder=points).collect()
    assert sum(sum(r.attention_mask) for r in rows) == sum(len(t or "") for t in current.values())


def test_windows_keep_every_id(spark):
    rows = [(1, []), (2, [5, 6]), (3, [5, 6, 7]), (4, [5, 6, 7, 8])]
    got = in_windows(spark.createDataFrame(rows, "review_id long, ids array<int>"), "ids", 3).collect()
    assert sorted(tuple(r) for r in got) == [
        (1, 0, [0, 0, 0], [0, 0, 0]), (2, 0, [5, 6, 0], [1, 1, 0]), (3, 0, [5, 6, 7], [1, 1, 1]),
        (4, 0, [5, 6, 7], [1, 1, 1]), (4, 1, [8, 0, 0], [1, 0, 0])]


@pytest.mark.parametrize("most_common", [0, 9, 10**6])
def test_common_and_rare_words_give_the_same_lists(spark, monkeypatch, most_common):
    monkeypatch.setattr(dictionary, "MOST_COMMON", most_common)
    texts = [(1, "ab ab xab"), (2, None), (3, ""), (4, "  "), (None, "c ab zz"), (5, "zz"), (5, "ab c"), (6, "c" * 60 + " ab ab")]
    df = spark.createDataFrame(texts, "review_id long, content string")
    known = spark.createDataFrame([("ab", 7), ("c", 8)], "term string, id int")
    words = split_tokens("content")
    want = {1: [7, 7, 1, 7], 2: [], 3: [], 4: [], None: [8, 7, 1, 1], 5: [1, 1, 7, 8], 6: [8] * 60 + [7, 7]}
    more = spark.createDataFrame([*texts, (9, "ab ab never again"), (None, None)], df.schema)
    for landed in (None, more):
        got = read_words(df, words, known, longest_first, "ids", "int", landed).collect()
        assert len(got) == len(want) and {r.review_id: r.ids for r in got} == want
    assert read_words(df, words, known.limit(0), longest_first, "ids", "int").where("review_id = 1").first().ids == [1] * 7
    assert read_words(df.limit(0), words, known, longest_first, "ids", "int").count() == 0


def test_common_words_stay_with_their_texts(spark):
    """Texts would be shuffled several times over if every word went to its answer and back."""
    df = spark.createDataFrame([(1, "ab c")], "review_id long, content string").repartition("review_id")
    known = spark.createDataFrame([("ab", 7)], "term string, id int")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        got = read_words(df, split_tokens("content"), known, longest_first, "ids", "int")
        plan = got._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan


def test_current_texts_read_no_other_columns(spark, data_root):
    for folder in folders(data_root):
        reviews = Tables(spark, folder).store_reviews
        got = current_texts(reviews)
        assert {(r.review_id, r.content) for r in got.collect()} == set(_current(spark, folder).items())
        assert "app_version" not in got._jdf.queryExecution().executedPlan().toString()


def test_parts_travel_with_a_short_key(spark):
    words = spark.createDataFrame([("ab" * 40, 2), ("x", 1)], "word string, times long")
    known = spark.createDataFrame([("ba", 5)], "term string, id int")
    got = known_parts(words, known)
    assert {r.word: (r.times, r.size, sorted((p.at, p.n, p.id) for p in r.found or [])) for r in got.collect()} == {
        "ab" * 40: (2, 80, [(at, 2, 5) for at in range(1, 79, 2)]), "x": (1, 1, [])}
    assert "unhex(md5" in got._jdf.queryExecution().executedPlan().toString()
