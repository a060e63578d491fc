"""Streams survive restarts; default plans stay JVM-side and shuffle-lean."""

from __future__ import annotations

import datetime
import os
import shutil
import tempfile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from comparing import table
from reviewlens.operators.audit import polarity_counts
from reviewlens.operators.nouns import agreement, extract_terms, known_terms, tagged_words
from reviewlens.operators.records import (canonical_reviews, current_records, latest_analysis,
                                          newest_values, nouns_from_tags)
from reviewlens.operators.stats import most_helpful, term_counts
from reviewlens.schema import REVIEW_TAGS, STORE_REVIEWS
from reviewlens.sources.tables import Tables
from reviewlens.streaming.jobs import NounStream, ReviewStream, upsert_records

UTC = datetime.timezone.utc


def landed(spark, rows):
    return spark.createDataFrame(rows, STORE_REVIEWS)


def rec(rid, fetched_day, thumbs, score, text, at_day=1):
    # A made-up landed record: app, language, country, rank, times and text.
    return (rid, "app.x", "ko", "kr", rid, datetime.datetime(2023, 1, at_day, tzinfo=UTC),
            score, thumbs, text, None, datetime.datetime(2023, 2, fetched_day, tzinfo=UTC))


def write_part(df, folder, name):
    """Land ``df`` as one new Parquet file directly inside ``folder``."""
    staging = tempfile.mkdtemp(prefix="part-")
    df.coalesce(1).write.mode("overwrite").parquet(staging)
    os.makedirs(folder, exist_ok=True)
    for f in os.listdir(staging):
        if f.endswith(".parquet"):
            shutil.copy(os.path.join(staging, f), os.path.join(folder, f"{name}.parquet"))


def test_review_stream_restart_and_late_records(spark, scratch):
    newest = rec(1, 20, 5, 4, "새 글")
    older = rec(1, 10, 9, 1, "옛 글")          # arrives late with an older fetch
    same_fetch_more_thumbs = rec(2, 5, 3, 5, "b")
    same_fetch_fewer = rec(2, 5, 1, 2, "a")
    dup = rec(3, 7, 0, 3, "c")
    source = os.path.join(scratch, "landing")
    stream = ReviewStream(spark, os.path.join(scratch, "state"))
    write_part(landed(spark, [newest, same_fetch_fewer]), source, "part1")
    stream.run(source, max_files_per_trigger=1)
    write_part(landed(spark, [older, dup, dup]), source, "part2")
    write_part(landed(spark, [same_fetch_more_thumbs]), source, "part3")
    stream.run(source, max_files_per_trigger=1)     # restart from the checkpoint
    stream.run(source)                               # nothing new: no change
    all_rows = landed(spark, [newest, same_fetch_fewer, older, dup, dup, same_fetch_more_thumbs])
    expected = canonical_reviews(current_records(all_rows))
    got = stream.reviews().select(*expected.columns)
    assert table(got.collect()) == table(expected.collect())
    counts = {(r["app_id"], r["score"]): r["n"] for r in stream.score_counts().collect()}
    assert counts == {("app.x", 4): 1, ("app.x", 5): 1, ("app.x", 3): 1}


def test_changed_reviews_leave_no_old_counts(spark, scratch):
    source = os.path.join(scratch, "landing")
    stream = ReviewStream(spark, os.path.join(scratch, "state"))
    assert stream.score_counts().count() == 0
    write_part(landed(spark, [rec(1, 5, 0, 4, "a")]), source, "part1")
    stream.run(source)
    assert [r["n"] for r in stream.score_counts().collect()] == [1]
    write_part(landed(spark, [rec(1, 6, 0, None, "a")]), source, "part2")
    stream.run(source)
    assert stream.score_counts().count() == 0 and stream.reviews().count() == 1


def test_a_batch_that_is_repeated_counts_once(spark, scratch):
    source = os.path.join(scratch, "landing")
    stream = ReviewStream(spark, os.path.join(scratch, "state"))
    rows = [rec(1, 3, 0, 4, "a"), rec(2, 3, 0, 1, "b"), rec(1, 4, 0, 2, "c")]
    for number, row in enumerate(rows):
        write_part(landed(spark, [row]), source, f"part{number}")
        stream.run(source)
        # As if the job had stopped after writing the batch, before its progress was noted.
        commits = os.path.join(stream.checkpoint, "commits")
        for name in os.listdir(commits):
            if name.strip(".").split(".")[0] == str(number):
                os.remove(os.path.join(commits, name))
        stream.run(source)
        assert table(stream.rows().collect()) == table(landed(spark, rows[:number + 1]).collect())
    assert {r.review_id: r.content for r in stream.reviews().collect()} == {1: "c", 2: "b"}


def test_upserts_in_any_order_and_repeated(spark):
    batches = [[rec(1, 3, 0, 4, "a"), rec(2, 3, 0, 1, "b")], [rec(1, 4, 0, 2, "c")],
               [rec(3, 1, 0, 5, "d")], [rec(2, 1, 9, 3, "late")], [rec(3, 2, 0, None, "e")]]
    whole = table(upsert_records(None, landed(spark, [r for b in batches for r in b])).collect())
    for order in ([0, 1, 2, 3, 4], [4, 2, 2, 0, 3, 1, 0]):
        merged = None
        for number in order:
            merged = upsert_records(merged, landed(spark, batches[number]))
        assert table(merged.collect()) == whole


def test_noun_stream_keeps_latest_analysis(spark, scratch):
    def tags(rid, day, nouns):
        return (rid, "tagger-1", datetime.datetime(2024, 1, day, tzinfo=UTC),
                [{"word": w, "pos": "Noun"} for w in nouns] + [{"word": "을", "pos": "Josa"}])

    source = os.path.join(scratch, "tags")
    stream = NounStream(spark, os.path.join(scratch, "state"))
    write_part(spark.createDataFrame([tags(1, 5, ["가나", "가나"]), tags(2, 1, ["다라"])],
                                     REVIEW_TAGS), source, "p1")
    stream.run(source)
    write_part(spark.createDataFrame([tags(1, 9, ["마바"]), tags(2, 1, ["다라"]),
                                      tags(1, 2, ["가나"])], REVIEW_TAGS), source, "p2")
    stream.run(source)
    got = {r["term"]: r["n"] for r in stream.noun_counts().collect()}
    assert got == {"마바": 1, "다라": 1}


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_current_records_limits_before_shuffle(spark, small_dir):
    plan = plan_of(current_records(Tables(spark, small_dir).store_reviews))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_default_paths_have_no_python_or_cartesian(spark, small_dir):
    t = Tables(spark, small_dir)
    lexicon = spark.createDataFrame([("가", 1)], "term string, polarity int")
    nouns = nouns_from_tags(t.review_tags)
    prepared = current_records(t.store_reviews).join(nouns, "review_id").withColumn(
        "filtered_nouns_str", F.concat_ws(" ", "nouns"))
    for df in (polarity_counts(prepared, lexicon), term_counts(nouns),
               most_helpful(current_records(t.store_reviews))):
        plan = plan_of(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BroadcastHashJoin" in plan_of(polarity_counts(prepared, lexicon))


def test_ratings_do_not_read_texts(spark, small_dir):
    plan = plan_of(newest_values(Tables(spark, small_dir).store_reviews, "app_id", "score"))
    assert "ReadSchema" in plan and "content" not in plan


def test_text_nouns_agree_with_held_out_analyses(spark, small_dir):
    t = Tables(spark, small_dir)
    latest = latest_analysis(t.review_tags)
    held_out = F.pmod(F.xxhash64("review_id"), F.lit(2)) == 0
    learn = latest.where(~held_out)
    reference = nouns_from_tags(latest.where(held_out))
    current = current_records(t.store_reviews).join(reference.select("review_id"), "review_id")
    extracted = extract_terms(current, known_words=tagged_words(learn))
    scores = agreement(extracted, reference).first()
    assert scores["precision"] > 0.85 and scores["recall"] > 0.85


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 6), st.integers(1, 3), st.one_of(st.none(), st.integers(0, 2)),
                          st.one_of(st.none(), st.integers(1, 5)),
                          st.sampled_from([None, "", "가", "나"])), min_size=1, max_size=30))
def test_current_records_ignore_partitioning(spark, rows):
    # Made-up landed records with repeats and ties on every ordering column.
    landed_rows = [rec(rid, day, thumbs, score, text) for rid, day, thumbs, score, text in rows]
    df = landed(spark, landed_rows)
    one = table(current_records(df.repartition(1)).collect())
    many = table(current_records(df.repartition(7, "content")).collect())
    assert one == many
    assert len(one) == len({r[0] for r in rows})


def test_extract_terms_keeps_every_review(spark):
    # Made-up review texts and tagged words for the test.
    texts = spark.createDataFrame(
        [(1, None), (2, ""), (3, "abc 123"), (4, "쮸까한테 느리지만 ㅋㅋ 새툦"), (5, "느리지만")],
        "review_id long, content string")
    words = spark.createDataFrame([("쮸까", True, False), ("느리지만", False, False), ("한테", False, True)],
                                  "word string, is_noun boolean, is_particle boolean")
    got = {r["review_id"]: r["nouns"] for r in extract_terms(texts, known_words=words).collect()}
    assert got == {1: [], 2: [], 3: [], 4: ["쮸까", "새툦"], 5: []}
    known = {r["review_id"]: r["nouns"] for r in known_terms(texts, words).collect()}
    assert known == {1: [], 2: [], 3: [], 4: ["쮸까"], 5: []}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_review_stream_any_order_and_batches(spark, small_dir, scratch, seed):
    import random

    rows = Tables(spark, small_dir).store_reviews.collect()
    rng = random.Random(seed)
    rng.shuffle(rows)
    cuts = sorted(rng.sample(range(1, len(rows)), 4))
    parts = [rows[a:b] for a, b in zip([0] + cuts, cuts + [len(rows)])]
    source = os.path.join(scratch, "landing")
    stream = ReviewStream(spark, os.path.join(scratch, "state"))
    for i, part in enumerate(parts):
        write_part(landed(spark, part), source, f"part{i}")
        if i == 2:
            stream.run(source, max_files_per_trigger=1)   # stop midway, then resume
    stream.run(source, max_files_per_trigger=2)
    expected = canonical_reviews(current_records(Tables(spark, small_dir).store_reviews))
    got = stream.reviews().select(*expected.columns)
    assert table(got.collect()) == table(expected.collect())


def test_incremental_jobs_equal_batch_results(spark, small_dir):
    from reviewlens.plans import streams, training

    incremental = streams.incremental_prepare_reviews(spark, small_dir)
    batch = training.prepare_training_reviews(spark, small_dir).select(*incremental.columns)
    assert table(incremental.collect()) == table(batch.collect())

    merged = streams.upsert_refetched_reviews(spark, small_dir)
    records = Tables(spark, small_dir).store_reviews
    span = records.groupBy("review_id").agg(F.min("fetched_at").alias("first_fetched_at"),
                                            F.max("fetched_at").alias("last_fetched_at"))
    expected = current_records(records).join(span, "review_id").select(*merged.columns)
    assert table(merged.collect()) == table(expected.collect())


@pytest.mark.parametrize("seed", [4, 5])
def test_noun_stream_any_order_and_batches(spark, small_dir, scratch, seed):
    import random

    from reviewlens.operators.stats import term_counts

    rows = Tables(spark, small_dir).review_tags.collect()
    rng = random.Random(seed)
    rng.shuffle(rows)
    cuts = sorted(rng.sample(range(1, len(rows)), 3))
    source = os.path.join(scratch, "tags")
    stream = NounStream(spark, os.path.join(scratch, "state"))
    for i, (a, b) in enumerate(zip([0] + cuts, cuts + [len(rows)])):
        write_part(spark.createDataFrame(rows[a:b], REVIEW_TAGS), source, f"p{i}")
        if i == 1:
            stream.run(source, max_files_per_trigger=1)
    stream.run(source)
    expected = term_counts(nouns_from_tags(Tables(spark, small_dir).review_tags))
    assert table(stream.noun_counts().collect()) == table(expected.collect())


def test_bounded_broadcast_falls_back_to_shuffle(spark):
    from reviewlens.operators.joins import bounded_broadcast

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(100).withColumnRenamed("id", "k")
        small = spark.range(5).withColumnRenamed("id", "k")
        hinted = big.join(bounded_broadcast(small, max_rows=10), "k")
        unhinted = big.join(bounded_broadcast(small, max_rows=3), "k")
        assert "BroadcastHashJoin" in plan_of(hinted)
        assert "BroadcastHashJoin" not in plan_of(unhinted)
        assert hinted.count() == unhinted.count() == 5
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
