"""The rating audit on a hand-written lexicon and reviews (made up for the tests)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reviewlens.operators import audit as A
from reviewlens.operators.prepare import prepare_reviews, remove_stopwords

LEXICON = [("최고", 1), ("만족", 1), ("오류", -1), ("광고", -1)]

# review_id, score, nouns (a null means no analysis), majority flag, presence flag
CASES = [
    (1, 5, "최고 만족", None, None),
    (2, 5, "오류 오류 최고", "inflated", "inflated"),
    (3, 4, "최고 광고", None, "inflated"),
    (4, 3, "만족", "deflated", None),
    (5, 1, "오류 광고", None, None),
    (6, 2, "최고 만족 오류", "deflated", "deflated"),
    (7, 1, None, None, None),
    (8, 4, "날씨", None, None),
    (9, None, "오류", None, None),
]


@pytest.fixture
def prepared(spark):
    rows = [(rid, "app", score, text.split(" ") if text else None)
            for rid, score, text, _, _ in CASES]
    current = spark.createDataFrame([(r, a, s) for r, a, s, _ in rows],
                                    "review_id long, app_id string, score int")
    nouns = spark.createDataFrame([(r, n) for r, _, _, n in rows if n is not None],
                                  "review_id long, nouns array<string>")
    return prepare_reviews(current, nouns, [])


@pytest.fixture
def lexicon(spark):
    return spark.createDataFrame(LEXICON, "term string, polarity int")


def test_counts_and_flags(prepared, lexicon):
    counts = A.polarity_counts(prepared, lexicon)
    got = {r["review_id"]: (r["pos"], r["neg"]) for r in counts.collect()}
    assert got == {1: (2, 0), 2: (1, 2), 3: (1, 1), 4: (1, 0), 5: (0, 2), 6: (2, 1), 7: (0, 0),
                   8: (0, 0), 9: (0, 1)}
    majority = {r["review_id"]: r["flag"] for r in A.flag_contradictions(counts).collect()}
    presence = {r["review_id"]: r["flag"] for r in A.flag_by_presence(counts).collect()}
    assert majority == {c[0]: c[3] for c in CASES}
    assert presence == {c[0]: c[4] for c in CASES}


def test_means_before_and_after(prepared, lexicon):
    counts = A.polarity_counts(prepared, lexicon)
    for flags, n_kept, after in ((A.flag_contradictions(counts), 6, 3.0),
                                 (A.flag_by_presence(counts), 6, 2.8)):
        total = A.rating_before_after(flags).where(F.col("app_id").isNull()).first()
        assert total["mean_before"] == pytest.approx(3.125)
        assert total["mean_after"] == pytest.approx(after)
        assert A.remove_contradictions(flags).count() == n_kept
        assert A.remove_contradictions(flags).count() + total["n_flagged"] == len(CASES)


def test_labels_and_empty_text(prepared):
    rows = {r["review_id"]: r for r in prepared.collect()}
    assert rows[7]["filtered_nouns"] == [] and rows[7]["filtered_nouns_str"] == ""
    assert rows[9]["label"] is None and rows[4]["label"] == 0 and rows[8]["label"] == 1


def test_stopwords_ignore_case_keep_order_and_repeats(spark):
    df = spark.createDataFrame([(1, ["A", "b", "b", None]), (2, None)],
                               "review_id long, t array<string>")
    out = {r["review_id"]: r["k"] for r in remove_stopwords(df, "t", ["a"], "k").collect()}
    assert out == {1: ["b", "b"], 2: []}


def test_examples_take_smallest_ids(prepared, lexicon):
    flags = A.flag_contradictions(A.polarity_counts(prepared, lexicon))
    got = [(r["flag"], r["rank"], r["review_id"])
           for r in A.contradiction_examples(flags, 2).orderBy("flag", "rank").collect()]
    assert got == [("deflated", 1, 4), ("deflated", 2, 6), ("inflated", 1, 2)]


def test_closed_form_lexicon_is_exact(spark):
    stats = spark.createDataFrame([("a", 3, 0), ("b", 0, 3), ("c", 1, 1)],
                                  "term string, n_pos long, n_neg long")
    got = {r["term"]: r["polarity"] for r in A.closed_form_lexicon(stats).collect()}
    # P = N = 4, V = 3: a and b lean their way, c is an exact tie and is left out.
    assert got == {"a": 1, "b": -1}


def test_lexicon_drops_exact_zero(spark):
    coef = spark.createDataFrame([("a", 0.5), ("b", -1e-9), ("c", 0.0)],
                                 "term string, coefficient double")
    got = {r["term"]: r["polarity"] for r in A.polarity_lexicon(coef).collect()}
    assert got == {"a": 1, "b": -1}
