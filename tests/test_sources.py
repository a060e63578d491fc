"""Exports, pages, files and ordering against brute-force Python versions.

All review texts, pages and file contents here are made up for the tests.
"""

from __future__ import annotations

import csv
import io
import math
import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reviewlens.operators.ordering import global_position
from reviewlens.sources import exports as X
from reviewlens.sources.files import (read_export_by_app, read_prepared, read_raw_export,
                                      read_review_lines, read_term_counts,
                                      write_prepared, write_term_counts, export_by_app, DAILY_HEADER)
from reviewlens.sources.pages import reviews_from_pages

BOM = "﻿"


def lines_of(files: dict[str, str]):
    out, line_id = [], 1000
    for name, text in files.items():
        for no, line in enumerate(text.split("\n")):
            out.append((line_id, name, no, line))
            line_id += 1
    return out


def python_records(text: str):
    rows = list(csv.reader(io.StringIO(text.lstrip(BOM)), strict=False))
    return rows[0], rows[1:]


EXPORTS = {
    "app.a-b000.csv": BOM + ",at,score,content\n"
    + '0,2024-10,5,좋아요 앱\n'
    + '1,2023-11,1,"쉼표, 있는 글"\n'
    + '2,2023-12,x,"두 줄\n이어진 ""인용"" 글"\n'
    + '3,2024-01, 4,\n'
    + '4,2024-02,5.0,"  앞뒤 공백  "',
    "app.b-b001-daily.csv": BOM + ",at,score,thumbsUpCount,content\n"
    + '0,2024-01-05,4,12,"세 줄\n\n끝"\n'
    + '1,2024-02-30,2,,빈 추천\n'
    + '2,2024-03-01,3,7,너무,많은,필드',
}


def test_parse_exports_matches_python_csv(spark):
    df = spark.createDataFrame(lines_of(EXPORTS), "line_id long, file_name string, "
                                                  "line_no int, line string")
    parsed = X.parse_exports(df)
    got = {(r["file_name"], r["row_index"]): r for r in parsed.collect()}
    for name, text in EXPORTS.items():
        header, records = python_records(text)
        for rec in records:
            row = got[(name, rec[0])]
            fields = dict(zip(header, rec))
            assert row["at"] == (fields["at"] or None)
            assert row["score"] == (fields["score"] or None)
            assert row["content"] == (fields.get("content") or None)
            if "thumbsUpCount" in header:
                assert row["thumbs_up_count"] == (fields["thumbsUpCount"] or None)
            else:
                assert row["thumbs_up_count"] is None
    assert len(got) == 8
    bad = {r["file_name"]: r["n_bad"] for r in X.bad_record_counts(parsed).collect()}
    assert bad == {"app.a-b000.csv": 0, "app.b-b001-daily.csv": 1}


def test_typed_and_clean_exports(spark):
    df = spark.createDataFrame(lines_of(EXPORTS), "line_id long, file_name string, "
                                                  "line_no int, line string")
    parsed = X.parse_exports(df)
    typed = {r["first_line_id"]: r for r in X.typed_records(parsed).collect()}
    by_text = {r["content"]: r for r in typed.values()}
    assert by_text["좋아요 앱"]["app_id"] == "app.a" and by_text["좋아요 앱"]["score"] == 5
    assert by_text["좋아요 앱"]["year"] == 2024 and by_text["좋아요 앱"]["day"] is None
    assert by_text["  앞뒤 공백  "]["score"] is None
    assert by_text["빈 추천"]["app_id"] == "app.b" and by_text["빈 추천"]["day"] is None
    assert by_text["빈 추천"]["month"] == 2
    cleaned = X.clean_records(parsed)
    texts = sorted(r["content"] for r in cleaned.collect())
    assert "쉼표 있는 글" in texts and "" in texts
    again = cleaned.select(X.keep_script(F.col("content")).alias("c"))
    assert sorted(r["c"] for r in again.collect()) == texts


def test_four_field_split(spark):
    df = spark.createDataFrame(lines_of(EXPORTS), "line_id long, file_name string, "
                                                  "line_no int, line string")
    split = X.four_field_split(df)
    kept, quarantined = X.four_field_lines(split).count(), X.four_field_quarantine(split).count()
    body = [ln for ln in lines_of(EXPORTS) if ln[2] != 0]
    assert kept == sum(1 for ln in body if len(ln[3].split(",")) == 4)
    assert kept + quarantined == len(body)


def page(blocks: list[tuple[str, str, str | None]]) -> str:
    parts = ['<html><body><div class="rv-list">']
    for date, body, stars in blocks:
        parts.append(f'<div class="rv"><span class="rv-date">{date}</span>'
                     f'<div class="rv-body">{body}</div>')
        if stars is not None:
            parts.append(f'<div class="rv-stars" role="img" aria-label="{stars}"></div>')
        parts.append("</div>")
    return "".join(parts) + "</div></body></html>"


def test_reviews_from_pages_pairs_by_position(spark):
    label = "별표 5개 만점에 {}개를 받았습니다."
    five = [(f"2023년 6월 {d}일", f"본문 {d}<br>둘째 줄 &amp; &lt;태그&gt;", label.format(d % 5 + 1))
            for d in range(1, 6)]
    missing = five[:4] + [("2023년 7월 1일", "별 없음", None)]
    pages = spark.createDataFrame(
        [(1, "app.a", page(five)), (2, "app.a", page([])), (3, "app.b", page(missing))],
        "page_id long, app_id string, html string")
    got = sorted((r["page_id"], r["position"], r["score"], r["content"])
                 for r in reviews_from_pages(pages).collect())
    assert got == [(1, 3, 5, "본문 4\n둘째 줄 & <태그>"), (1, 4, 1, "본문 5\n둘째 줄 & <태그>"),
                   (3, 3, 5, "본문 4\n둘째 줄 & <태그>")]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(0, 10**6)), min_size=1, max_size=60,
                unique_by=lambda t: t[1]))
def test_global_position_matches_sort(spark, rows):
    df = spark.createDataFrame(rows, "k int, id long").repartition(3)
    got = {r["id"]: r["pos"] for r in global_position(df, ["k", "id"], partitions=4).collect()}
    expected = {rid: i + 1 for i, (_, rid) in enumerate(sorted(rows))}
    assert got == expected


def test_prepared_csv_round_trip(spark, scratch):
    df = spark.createDataFrame(
        [(1, "a", 5, "가 나", 1), (2, "a", None, "", None), (3, "b", 2, ' "인용", 쉼표 ', 0)],
        "review_id long, app_id string, score int, filtered_nouns_str string, label int")
    path = write_prepared(df.repartition(2), os.path.join(scratch, "prepared"))
    back = {r["review_id"]: r for r in read_prepared(spark, path).collect()}
    assert back[2]["filtered_nouns_str"] == "" and back[2]["filtered_nouns"] == []
    assert back[3]["filtered_nouns_str"] == ' "인용", 쉼표 '
    assert back[1]["filtered_nouns"] == ["가", "나"] and back[2]["score"] is None


def test_export_by_app_round_trip(spark, scratch):
    texts = ["  앞뒤 공백 ", 'a "q", b', "두\n줄", "", "보통"]
    rows = [(i + 1, "app.a" if i % 2 else "app.b", None, 4, 1, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "review_id long, app_id string, review_date date, "
                                     "score int, thumbs_up long, content string")
    path = os.path.join(scratch, "export")
    report = {r["app_id"]: r for r in export_by_app(df, path).collect()}
    assert report["app.b"]["n_rows"] == 3 and report["app.a"]["min_review_id"] == 2
    back = read_export_by_app(spark, path).collect()
    assert sorted(r["content"] for r in back) == sorted(texts)
    assert sorted((r["app_id"], r["row_index"]) for r in back) == \
        [("app.a", 0), ("app.a", 1), ("app.b", 0), ("app.b", 1), ("app.b", 2)]


def test_term_counts_file_is_ranked(spark, scratch):
    df = spark.createDataFrame([("나", 5, 2), ("가", 9, 1), ("다", 1, 3)],
                               "term string, n long, rank int")
    path = write_term_counts(df, os.path.join(scratch, "tsv"))
    lines = []
    for name in sorted(os.listdir(path)):
        if name.startswith("part-"):
            with open(os.path.join(path, name), encoding="utf-8") as fh:
                lines += fh.read().splitlines()
    assert lines == ["가\t9", "나\t5", "다\t1"]
    assert read_term_counts(spark, path).count() == 3


def test_roc_auc_matches_pairs(spark):
    from reviewlens.operators.neural import roc_auc

    rng = random.Random(3)
    rows = [(i, "m", float(rng.choice([0.0, 0.5, 1.0, rng.random()])), rng.randint(0, 1))
            for i in range(200)]
    rows += [(1000 + i, "one_class", 0.1 * i, 1) for i in range(5)]
    df = spark.createDataFrame(rows, "review_id long, model_name string, margin double, label int")
    got = {r["model_name"]: r for r in roc_auc(df).collect()}
    pos = [m for _, g, m, y in rows if g == "m" and y == 1]
    neg = [m for _, g, m, y in rows if g == "m" and y == 0]
    pairs = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    assert got["m"]["auc"] == pytest.approx(pairs / (len(pos) * len(neg)))
    assert got["one_class"]["auc"] is None and got["one_class"]["n_neg"] == 0


def test_precision_recall_zero_denominators(spark):
    from reviewlens.operators.neural import precision_recall_f1

    df = spark.createDataFrame([("m", 0, 0), ("m", 0, 0)], "model_name string, predicted int, label int")
    row = precision_recall_f1(df).first()
    assert (row["precision"], row["recall"], row["f1"]) == (0.0, 0.0, 0.0)
    assert math.isclose(row["tp"] + row["fp"] + row["fn"], 0)


def test_read_raw_export_file(spark, scratch):
    path = os.path.join(scratch, "app.a-b000.csv")
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(EXPORTS["app.a-b000.csv"] + "\n")
    df = read_raw_export(spark, path)
    assert df.columns == ["file_name", "first_line_id", "row_index", "at", "score", "thumbs_up_count", "content"]
    rows = {r["row_index"]: r for r in df.collect()}
    assert rows["2"]["content"] == '두 줄\n이어진 "인용" 글'
    assert rows["1"]["content"] == "쉼표, 있는 글" and rows["3"]["content"] is None


def test_large_export_is_read_by_several_tasks(spark, scratch):
    """Made-up reviews with quoted line breaks, also where one task's part of the file ends."""
    texts = [f"{i} " + ('a "b"\n\n, c ' if i % 3 else "plain ") * (i % 40) for i in range(4000)]
    path = os.path.join(scratch, "app.big-b000.csv")
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("\ufeff")
        writer = csv.writer(fh, lineterminator="\r\n")
        writer.writerow(["", "at", "score", "thumbsUpCount", "content"])
        writer.writerows([i, "2024-01-02", i % 5 + 1, i, t] for i, t in enumerate(texts))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        assert spark.read.text(path).rdd.getNumPartitions() > 5
        got = sorted((int(r.row_index), r.thumbs_up_count, r.content) for r in read_raw_export(spark, path).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == [(i, str(i), t) for i, t in enumerate(texts)]


def test_daily_export_of_pages_reads_back(spark, scratch):
    df = spark.createDataFrame([(1, "app.a", 4, 'two\nlines, "q"'), (2, "app.a", None, "x"), (3, "app.b", 1, None)],
                               "review_id long, app_id string, score int, content string").selectExpr(
        "*", "DATE'2024-01-02' AS review_date", "CAST(NULL AS LONG) AS thumbs_up")
    path = os.path.join(scratch, "daily")
    export_by_app(df, path, header=DAILY_HEADER)
    part = next(os.path.join(at, f) for at, _, files in os.walk(path) for f in files if f.endswith(".csv"))
    with open(part, encoding="utf-8") as fh:
        assert fh.readline().replace('""', "") == ",at,score,thumbsUpCount,content\n"
    back = read_raw_export(spark, f"{path}/app_id=*")
    assert sorted((r.row_index, r.at, r.score or "", r.content or "") for r in back.collect()) == [
        ("0", "2024-01-02", "1", ""), ("0", "2024-01-02", "4", 'two\nlines, "q"'), ("1", "2024-01-02", "", "x")]


def test_nested_elements_stay_in_a_review_body(spark):
    from reviewlens.sources.pages import inner_html

    page = ('<div><div class="b">one<div>in <div>ner</div></div> end</div><div class="c"></div>'
            '<div class="b"></div><div class="b" id="x">two</div></div><div class="b">never closed')
    df = spark.createDataFrame([(page,), ("",), (None,)], "html string")
    got = [r[0] for r in df.select(inner_html("html", '<div class="b"[^>]*>')).collect()]
    assert got == [["one<div>in <div>ner</div></div> end", "", "two"], [], None]


def test_read_review_lines_file(spark, scratch):
    path = os.path.join(scratch, "lines.txt")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("0,2024-01,5,좋아요\n1,2024-02,3,쉼표, 많음\n2,2024-03\n")
    records, quarantine = read_review_lines(spark, path)
    assert [r["content"] for r in records.collect()] == ["좋아요"]
    assert sorted(r["n_fields"] for r in quarantine.collect()) == [2, 5]


def test_small_table_operators(spark):
    from reviewlens.operators.tables import (accuracy, coerce_numeric, drop_incomplete,
                                             fill_missing_text, filter_reviews, project_reviews)

    df = spark.createDataFrame([(1, 5, None, "x", 1.0, 1), (2, None, "글", "3.5", 0.0, 1)],
                               "review_id long, score int, content string, v string, "
                               "predicted_label double, label int")
    assert fill_missing_text(df).where("review_id = 1").first()["content"] == ""
    assert drop_incomplete(df, ["score"]).count() == 1
    assert [r["v"] for r in coerce_numeric(df, ["v"]).orderBy("review_id").collect()] == [None, 3.5]
    assert filter_reviews(df, scores=[5]).count() == 1
    assert filter_reviews(df, sentiment="Negative").first()["review_id"] == 2
    assert project_reviews(df, {"review_id": "id"}).columns == ["id"]
    acc = accuracy(df.withColumnRenamed("predicted_label", "prediction")).first()
    assert (acc["n"], acc["accuracy"]) == (2, 0.5)


TEXT = st.text(alphabet=st.sampled_from(list('가나 ,"\nab') + ["ㄱ"]), max_size=12)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["2024-01", "2023-12"]),
                          st.sampled_from(["1", "5", "", "x"]), TEXT), min_size=1, max_size=8))
def test_export_round_trip_matches_csv_writer(spark, rows):
    # Made-up review rows for the test: written the way a spreadsheet tool
    # writes them, split into physical lines, then parsed back.
    buf = io.StringIO()
    writer = csv.writer(buf, lineterminator="\n")
    writer.writerow(["", "at", "score", "content"])
    for i, (at, score, text) in enumerate(rows):
        writer.writerow([str(i), at, score, text])
    body = BOM + buf.getvalue().rstrip("\n")
    lines = [(100 + n, "app.p-b001.csv", n, ln) for n, ln in enumerate(body.split("\n"))]
    df = spark.createDataFrame(lines, "line_id long, file_name string, line_no int, line string")
    got = {r["row_index"]: r for r in X.parse_exports(df).collect()}
    assert len(got) == len(rows)
    for i, (at, score, text) in enumerate(rows):
        row = got[str(i)]
        assert (row["at"], row["score"]) == (at, score or None)
        assert (row["content"] or "") == text
