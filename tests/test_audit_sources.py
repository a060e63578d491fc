"""Audits of texts and exports, and evaluations, against plain Python. All rows are made up."""

from __future__ import annotations

from collections import defaultdict
from fractions import Fraction

from reviewlens.plans.audit_sources import audit_by_country, audit_review_exports
from reviewlens.plans.evaluation import compare_predictions, holdout_without_leakage
from reviewlens.plans.training import praise_and_complaints
from reviewlens.schema import NEURAL_SCORES
from reviewlens.sources.exports import parse_exports, typed_records
from reviewlens.sources.tables import Tables

PREPARED = "review_id long, app_id string, label int, filtered_nouns_str string"


def test_praise_and_complaints_match_exact_shares(spark):
    words = ["ab", "cd", "ef", "gh", "ij", "AB"]
    rows = [(i, f"app{i % 3}", None if i % 11 == 0 else int(i % 7 < 3 or i % 3 == 2),
             " ".join(w for k, w in enumerate(words) if (i * (k + 3)) % 5 < 2) + " zz zz" * (i % 2))
            for i in range(90)]
    sizes, has = defaultdict(int), defaultdict(int)
    for _, app, label, text in rows:
        if label is not None:
            sizes[app, label] += 1
            for term in set(text.lower().split()):
                has[app, term, label] += 1
    expected = []
    for app in {r[1] for r in rows}:
        share = lambda term, label: Fraction(has[app, term, label], max(1, sizes[app, label]))
        for side, sign in (("praise", 1), ("complaint", -1)):
            gaps = sorted((-sign * (share(t, 1) - share(t, 0)), t) for t in {k[1] for k in has if k[0] == app})
            expected += [(app, side, n, t, float(share(t, 1)), float(share(t, 0)))
                         for n, (gap, t) in enumerate(gaps[:3], 1) if gap < 0]
    got = praise_and_complaints(spark.createDataFrame(rows, PREPARED), k=3).collect()
    assert sorted(map(tuple, got)) == sorted(expected)
    assert not sizes["app2", 0]  # an app without low-rated reviews


def test_test_reviews_do_not_shape_the_model(spark, scratch):
    from reviewlens.operators.model import exact_split

    rows = [(i, "app", i % 2, ("good fine" if i % 2 else "bad poor") + f" w{i % 4}") for i in range(60)]
    df = spark.createDataFrame(rows, PREPARED)
    held = {r.review_id for r in exact_split(df.select("review_id")).collect() if r.is_test}
    other = [(i, app, label, "unseen words" if i in held else text) for i, app, label, text in rows]
    said = [[], []]
    first = holdout_without_leakage(df, f"{scratch}/a", report=said[0].append).first()
    second = holdout_without_leakage(spark.createDataFrame(other, PREPARED), f"{scratch}/b",
                                     report=said[1].append).first()
    assert said[0] == said[1] and len(said[0]) == 16
    assert (first.n_train, first.n_test, first.n_terms, first.accuracy) == (48, 12, 8, 1.0)
    ones = sum(r[2] for r in rows if r[0] in held)  # the intercept alone gives all the same prediction
    assert second.n_terms == 8 and round(12 * second.accuracy) in (ones, 12 - ones)


def test_models_are_compared_on_shared_reviews(spark):
    import datetime

    day = datetime.datetime(2024, 1, 1)
    linear = spark.createDataFrame([(1, 1, 1), (2, 0, 1), (3, 1, 0), (4, 1, 1)],
                                   "review_id long, label int, prediction int")
    scores = [{"review_id": i, "model_name": "m", "scored_at": day, "logits": x}
              for i, x in ((1, [0.0, 1.0]), (2, [1.0, 0.0]), (3, [1.0, 0.0]), (4, None), (9, [0.0, 1.0]))]
    got = compare_predictions(linear, spark.createDataFrame(
        [tuple(s.get(f.name) for f in NEURAL_SCORES) for s in scores], NEURAL_SCORES)).collect()
    assert [tuple(r) for r in got] == [("m", 3, 2 / 3, 1 / 3, 1, 0)]


def test_audits_count_every_review(spark, small_dir):
    t = Tables(spark, small_dir)
    exports = {r.app_id: r.n_reviews for r in audit_review_exports(spark, small_dir).collect()}
    assert exports.pop(None) == sum(exports.values()) == typed_records(parse_exports(t.export_lines)).count()
    ids = t.store_reviews.select("review_id").union(t.country_reviews.select("review_id")).distinct().count()
    assert sum(r.n_reviews for r in audit_by_country(spark, small_dir).collect()) == ids
