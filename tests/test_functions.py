"""Column functions on hand-written Korean fixtures (texts made up for the tests)."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from reviewlens.functions.common import strict_int, utc_date
from reviewlens.functions.dates import parse_review_date, period_parts
from reviewlens.functions.labels import binary_prediction, label_from_score, sentiment_name
from reviewlens.functions.text import (blank_non_script, drop_short_tokens, html_text,
                                       join_tokens, keep_script, snippet, split_tokens,
                                       word_tokens)
from reviewlens.functions.urls import query_param
from reviewlens.sources.pages import rating_from_label

SAMPLE = "앱 5개!\n좋다ㅋㅋ ok"


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_keep_script_deletes_and_fuses(spark):
    assert one(spark, keep_script(F.col("v")), SAMPLE) == "앱 개좋다ㅋㅋ "


def test_keep_script_is_idempotent(spark):
    once = one(spark, keep_script(F.col("v")), SAMPLE)
    assert one(spark, keep_script(F.col("v")), once) == once


def test_keep_script_letters(spark):
    assert one(spark, keep_script(F.col("v"), "letters"), "a1 b-c") == "a bc"


def test_blank_non_script_keeps_length(spark):
    out = one(spark, blank_non_script(F.col("v")), SAMPLE)
    assert out == "앱  개  좋다     "
    assert len(out) == len(SAMPLE)
    assert one(spark, blank_non_script(F.col("v")), "가😀나") == "가 나"
    assert one(spark, blank_non_script(F.col("v")), None) is None


def test_snippet_counts_code_points(spark):
    assert one(spark, snippet(F.col("v"), 3), "가😀나다") == "가😀나"


def test_rating_from_label(spark):
    assert one(spark, rating_from_label(F.col("v")), "별표 5개 만점에 3개를 받았습니다.") == 3
    assert one(spark, rating_from_label(F.col("v")), "별표 5개") is None


def test_parse_review_date(spark):
    assert one(spark, parse_review_date(F.col("v")), "2023년 1월 5일") == datetime.date(2023, 1, 5)
    assert one(spark, parse_review_date(F.col("v")), "2023년 13월 5일") is None


def test_period_parts(spark):
    df = spark.createDataFrame([("2023-11",), ("2023-02-30",), ("2023-13",), ("x",)], "v string")
    parts = period_parts(F.col("v"))
    rows = df.select(parts["year"], parts["month"], parts["day"]).collect()
    assert [tuple(r) for r in rows] == [(2023, 11, None), (2023, 2, None), (None, None, None),
                                       (None, None, None)]


def test_join_tokens_null_and_empty(spark):
    assert one(spark, join_tokens(F.col("v")), None, "v array<string>") == ""
    assert one(spark, join_tokens(F.col("v")), ["가", "나"], "v array<string>") == "가 나"


def test_strict_int(spark):
    for text, expected in (("x", None), (" 4", 4), ("5.0", None), ("", None), ("-2", -2)):
        assert one(spark, strict_int(F.col("v")), text) == expected


def test_word_tokens_any_script(spark):
    assert one(spark, word_tokens(F.col("v")), "가나 다 éa AB_1") == ["가나", "éa", "ab_1"]


def test_split_tokens_drops_empty(spark):
    assert one(spark, split_tokens(F.col("v")), "  a  b ") == ["a", "b"]
    assert one(spark, split_tokens(F.col("v")), None) == []


def test_drop_short_tokens(spark):
    assert one(spark, drop_short_tokens(F.col("v")), ["가", "가나", '""'],
               "v array<string>") == ["가나"]


def test_html_text(spark):
    assert one(spark, html_text(F.col("v")), "a<br>b &amp;lt; &quot;c&quot; &#39;") == \
        "a\nb &lt; \"c\" '"


def test_query_param(spark):
    url = "https://store.example/d?id=a%2Eb&hl=ko"
    assert one(spark, query_param(F.col("v"), "id"), url) == "a.b"
    assert one(spark, query_param(F.col("v"), "hl"), url) == "ko"
    assert one(spark, query_param(F.col("v"), "gl"), url) == ""
    assert one(spark, query_param(F.col("v"), "id"), " https://x/d?id=&id=KO#reviews ") == "KO"
    assert one(spark, query_param(F.col("v"), "id"), None) == ""
    assert one(spark, query_param(F.col("v"), "id"), "no query") == ""


def test_labels(spark):
    df = spark.createDataFrame([(5,), (3,), (None,)], "s int")
    got = [r[0] for r in df.select(label_from_score("s")).collect()]
    assert got == [1, 0, None]
    names = [r[0] for r in spark.createDataFrame([(1.0,), (0.0,), (None,)], "p double")
             .select(sentiment_name("p")).collect()]
    assert names == ["Positive", "Negative", "Negative"]


def test_binary_prediction_needs_usable_logits(spark):
    df = spark.createDataFrame([([0.1, 0.2],), ([0.3, 0.1],), ([float("nan"), 1.0],), (None,),
                                ([1.0],)], "l array<float>")
    assert [r[0] for r in df.select(binary_prediction("l")).collect()] == [1, 0, None, None, None]


def test_utc_date_ignores_session_zone(spark):
    df = spark.sql("SELECT TIMESTAMP '2024-01-01 23:30:00 UTC' AS ts")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Seoul")
    try:
        assert df.select(utc_date("ts")).first()[0] == datetime.date(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_cleaning_properties_on_random_text(spark):
    import random
    import re

    rng = random.Random(11)
    # Made-up mixed-script strings: syllables, compatibility and decomposed
    # jamo, Latin, full-width letters, digits, emoji and whitespace.
    alphabet = (["가", "힣", "ㄱ", "ㅣ", "ᄀ", "ᅡ", "a", "Z", "Ｗ", "7", "😀", " ", "\n", "\t", "!"])
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 30))) for _ in range(200)]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    once = keep_script(F.col("v"))
    rows = df.select("v", once.alias("k"), keep_script(once).alias("kk"),
                     blank_non_script(F.col("v")).alias("b")).collect()
    allowed = re.compile("^[ ㄱ-ㅣ가-힣]*$")
    for r in rows:
        assert r["k"] == r["kk"] and allowed.match(r["k"])
        assert len(r["b"]) == len(r["v"])
        assert all(c == " " or "가" <= c <= "힣" for c in r["b"])
        assert all(b == c for b, c in zip(r["b"], r["v"]) if "가" <= c <= "힣")
