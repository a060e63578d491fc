"""Language and quality models on held-out documents and odd rows."""

from __future__ import annotations

import os

from reviewlens.llm.language import UNKNOWN, document_languages, identify, learn_languages
from reviewlens.llm.quality import document_quality, learn_quality, score_quality

ODD = [(1, None), (2, ""), (3, " 12 !? "), (4, "the and of " * 50_000), (5, "Nicht und die ungkeit schlich der"), (5, "Nicht und die ungkeit schlich der")]


def test_languages_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = document_languages(spark, folder).collect()
    assert len(got) == len(truth) and all(0 <= r.score <= 1 for r in got)
    held = [r for r in got if r.held_out]
    assert sum(r.lang_pred == truth[r.doc_id] for r in held) >= 0.97 * len(held)


def test_odd_texts_have_a_language_result(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    model = learn_languages(docs)
    odd = spark.createDataFrame([(*r, "x") for r in ODD], "doc_id long, text string, lang_pred string")
    got = [(r.doc_id, r.lang_pred) for r in identify(odd, model).orderBy("doc_id").collect()]
    assert got == [(1, UNKNOWN), (2, UNKNOWN), (3, UNKNOWN), (4, "en"), (5, "de"), (5, "de")]
    nothing = learn_languages(docs.limit(0))
    assert {r.lang_pred for r in identify(odd, nothing).collect()} == {UNKNOWN}


def test_quality_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    truth = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    got = {r.doc_id: r for r in document_quality(spark, folder).collect()}
    held = [r for i, r in got.items() if r.held_out and i in truth]
    assert sum(r.predicted == truth[r.doc_id] for r in held) >= 0.9 * len(held)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in got.values())


def test_odd_texts_have_a_quality_score(spark):
    odd = spark.createDataFrame([(*r, 1) for r in ODD], "doc_id long, text string, label int")
    for rows in (odd, odd.limit(0)):
        scores = score_quality(odd, learn_quality(rows)).collect()
        assert len(scores) == len(ODD) and all(0 <= r.score <= 1 for r in scores)
