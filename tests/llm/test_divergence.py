"""The audit of sources against SQL over every term, and level by level against one level."""

from __future__ import annotations

import os
import random

import duckdb
import pytest

from reviewlens.llm.divergence import SOURCE_DIVERGENCE_SQL, frequent_terms, source_divergence


def by_sql(docs):
    con = duckdb.connect()
    con.register("documents", docs)
    return sorted(tuple(r) for r in con.sql(SOURCE_DIVERGENCE_SQL).fetchall())


def made_up(rng):
    """Invented texts: long words that share beginnings, words of any script, odd rows."""
    stems = ["extra", "extraordinary", "extraordinarily", "Überraschung", "überraschungen", "слово", "словосочетание",
             "很长的没有空格的一句话在这里继续下去", "a", "I", "don't", "x1y2", "…", "naïve"]
    rows = []
    for i in range(300):
        words = [rng.choice(stems) + rng.choice(["", "", "s", "ly", str(i)]) for _ in range(rng.randrange(40))]
        rows.append((i, " ".join(words), rng.choice(["de", "en", None, ""]), rng.choice(["web", "book", "Wiki", None])))
    rows += [(300, None, "en", "web"), (301, "", "fr", "a"), (302, "peu", "fr", "b"), (303, "wort " * 3000, "de", "web")]
    return rows + [(304, rows[5][1], rows[5][2], rows[5][3])]


def test_made_up_texts_match_sql(spark):
    rows = made_up(random.Random(3))
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows],
                                 "doc_id long, text string, lang string, source string, part string, value int")
    got = sorted(tuple(r) for r in source_divergence(docs).collect())
    assert got == by_sql(docs.toPandas())
    assert {r[2] for r in got} == {"pair", "term"} and ("fr", "a", "pair", "b", 0, 1) in got


def test_landed_documents_match_sql(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    assert sorted(tuple(r) for r in source_divergence(docs).collect()) == by_sql(docs.toPandas())


@pytest.mark.parametrize("first", [1, 3])
def test_levels_do_not_change_the_terms(spark, first):
    docs = spark.createDataFrame(made_up(random.Random(4)), "doc_id long, text string, lang string, source string")

    def terms(level):
        return sorted((r.lang, r.term, sorted(tuple(x) for x in r.found)) for r in frequent_terms(docs, 10, level).collect())

    assert terms(first) == terms(4096) != []


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
