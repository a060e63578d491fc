"""Topics, tuning, noun agreement and the audit of new reviews. All rows are made up for the test."""

from __future__ import annotations

import datetime

import numpy as np
import pytest

from reviewlens.operators import features as FT
from reviewlens.operators.allocation import Topics, digamma, fit_topics, topic_shares, trigamma
from reviewlens.plans.audit_sources import audit_new_reviews
from reviewlens.plans.evaluation import compare_nouns, fold_vocabularies, right_by_penalty
from reviewlens.plans.topics import topics_by_app
from reviewlens.schema import TABLES

PREPARED = "review_id long, app_id string, label int, filtered_nouns_str string"


def test_topics_part_words_that_occur_apart(spark, scratch):
    words = {"pay": ["card", "refund", "price", "charge"], "slow": ["crash", "freeze", "loading", "battery"]}
    rows = [(i, app, 0, " ".join(words[app][(i + k) % 4] for k in range(3))) for i in range(80) for app in words]
    rows += [(900, "pay", 1, "praise"), (901, "pay", 0, ""), (902, "none", 0, "")]
    got = topics_by_app(spark.createDataFrame(rows, PREPARED), scratch, n_topics=2, n_terms=4).collect()
    assert {r.app_id for r in got} == {"pay", "slow"}
    for app in words:
        mine = [r for r in got if r.app_id == app]
        assert sum(r.share for r in mine) == pytest.approx(1)
        assert sum(r.n_reviews for r in mine) == 80
        assert set(max(mine, key=lambda r: r.share).terms) == set(words[app])
    assert topics_by_app(spark.createDataFrame([], PREPARED), f"{scratch}/none").count() == 0


def test_rows_worked_on_together_get_the_topics_they_get_alone(spark):
    draw = np.random.default_rng(5)
    topics = Topics(draw.gamma(2, 1, (3, 40)), np.array([0.1, 0.2, 0.3]))
    rows = [(str(i), sorted(draw.choice(40, size=i % 30, replace=False).tolist())) for i in range(3000)]
    rows = [(i, terms, [float(1 + t % 4) for t in terms]) for i, terms in rows]
    counted = spark.createDataFrame(rows, "app_id string, terms array<int>, counts array<double>")
    got = {r.app_id: r.shares for r in topic_shares(counted.coalesce(1), topics, "app_id").collect()}
    assert set(got) == {i for i, terms, _ in rows if terms}
    likely = np.exp(digamma(topics.weights) - digamma(topics.weights.sum(1, keepdims=True)))
    for i, terms, counts in rows[1:60]:
        if terms:
            found, before = topics.prior + sum(counts) / 3, np.full(3, np.inf)
            while np.abs(found - before).mean() > 1e-3 * max(1, found.mean()):
                before, theta = found, np.exp(digamma(found))
                found = topics.prior + theta * (likely[:, terms] @ (counts / (theta @ likely[:, terms])))
            assert got[i] == pytest.approx(found / found.sum(), abs=0.002)
    fitted = fit_topics(counted, 40, 3, 2, 42)
    again = fit_topics(counted.repartition(5), 40, 3, 2, 42)
    assert fitted.weights == pytest.approx(again.weights, rel=1e-4)
    assert fitted.prior == pytest.approx(again.prior, rel=1e-4)


def test_derivatives_of_the_log_of_gamma():
    assert digamma(np.array([0.1, 1.0, 10.0])) == pytest.approx([-10.4237549404, -0.5772156649, 2.2517525890], abs=1e-6)
    assert trigamma(np.array([0.1, 1.0, 10.0])) == pytest.approx([101.4332991508, 1.6449340668, 0.1051663357], abs=1e-6)


def test_penalties_are_judged_on_every_row_once(spark, scratch):
    rows = [(i, "app", i % 2, "good fine" if i % 2 else "bad poor") for i in range(60)]
    rows += [(100 + i, "app", 1, "bad poor") for i in range(3)]
    labeled = FT.with_terms(spark.createDataFrame(rows, PREPARED)).select("review_id", "label", "terms")
    assert right_by_penalty(labeled, (0.1, 1.0), scratch) == {0.1: 60, 1.0: 60}
    assert right_by_penalty(labeled.where("false"), (1.0,), f"{scratch}/none") == {1.0: 0}
    one = labeled.where("label = 1")
    assert right_by_penalty(one, (1.0,), f"{scratch}/one") == {1.0: one.count()}


def test_terms_are_looked_up_once_for_all_folds(spark, scratch, monkeypatch):
    calls = []
    for name in ("token_statistics", "count_terms"):
        monkeypatch.setattr(FT, name, lambda *a, _run=getattr(FT, name), _name=name, **k: calls.append(_name) or _run(*a, **k))
    rows = [(i, "app", i % 2, f"{'good' if i % 2 else 'bad'} word{i % 7}") for i in range(60)]
    labeled = FT.with_terms(spark.createDataFrame(rows, PREPARED)).select("review_id", "label", "terms")
    assert right_by_penalty(labeled, (1.0,), scratch, folds=4) == {1.0: 60}
    assert sorted(calls) == ["count_terms", "token_statistics"]


def test_a_fold_is_weighted_by_the_terms_of_the_others(spark, scratch):
    rows = [(i % 3, ["all", f"only{i % 3}", "all"]) for i in range(9)]
    dealt = spark.createDataFrame(rows, "fold int, terms array<string>")
    assert fold_vocabularies(dealt, scratch, 3, 10) == [
        {"all": 6, **{f"only{k}": 3 for k in range(3) if k != fold}} for fold in range(3)]
    terms, doc_freq = ["all", "only0", "only1", "only2"], np.array([6.0, 0, 3, 3])
    shared = FT.tfidf_vectors(FT.count_terms(dealt, terms, out="counts"), terms, doc_freq, 6, "counts")
    alone = FT.tfidf_vectors(dealt, terms[:1] + terms[2:], doc_freq[[0, 2, 3]], 6)
    for a, b in zip(shared.collect(), alone.collect()):
        assert a.features[1] == 0
        assert np.delete(a.features.toArray(), 1) == pytest.approx(b.features.toArray())


def test_nouns_agree_as_often_as_both_have_them(spark):
    table = lambda rows: spark.createDataFrame(rows, "review_id long, nouns array<string>")
    given = table([(1, ["a", "a", "b", None]), (2, []), (3, ["c"])])
    found = {"x": table([(1, ["a", "b", "b"]), (2, ["z"]), (3, [])]), "y": table([(1, []), (2, []), (3, [])])}
    got = {r.method: tuple(r)[1:] for r in compare_nouns(given, found).collect()}
    assert got == {"x": (3, 4, 4, 2, 0.5, 0.5), "y": (3, 4, 0, 0, 0.0, 0.0)}


def test_new_reviews_do_not_shape_their_lexicon(spark, scratch):
    at = lambda year: datetime.datetime(year, 5, 1, tzinfo=datetime.timezone.utc)

    def audit(name, new_word):
        texts = [(i, 2023, 5 if i % 2 else 1, "good" if i % 2 else "bad") for i in range(40)]
        texts += [(100, 2024, 5, "bad"), (101, 2024, 1, "good"), (102, 2024, 5, new_word), (0, 2024, 5, "bad")]
        reviews = [{"review_id": i, "app_id": "app", "country": "kr", "fetch_rank": i, "fetched_at": at(year), "score": score}
                   for i, year, score, _ in texts]
        tags = [{"review_id": i, "analyzer": "x", "analyzed_at": at(year), "tokens": [(word, "Noun")]}
                for i, year, _, word in texts]
        for table, rows in (("store_reviews", reviews), ("review_tags", tags), ("stopword_lines", [])):
            fields = TABLES[table].fieldNames()
            spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], TABLES[table]).write.parquet(
                f"{scratch}/{name}/{table}.parquet")
        return {r.app_id: tuple(r)[1:] for r in audit_new_reviews(spark, f"{scratch}/{name}").collect()}

    want = (3, pytest.approx(11 / 3), 1, 1, 5.0)
    assert audit("first", "good") == {"app": want, None: want}
    assert audit("second", "unseen") == {"app": want, None: want}
