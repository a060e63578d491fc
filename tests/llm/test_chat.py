"""Conversations come back exactly from their formatted text. The turns are made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from reviewlens.llm.chat import format_conversations, read_turns


def test_round_trip_and_loss(spark):
    rng = random.Random(2)
    bits = ["<", "|", "\\", ">", "<|end|>", "<|more|>", "<|text|>", "<|role|>", "\n", "é", "a", "$1", "</turn>"]
    rows = [(conv, turn, rng.choice(["user", "assistant", "system", "<|text|>"]),
             "".join(rng.choices(bits, k=rng.randrange(12)))) for conv in range(80) for turn in range(rng.randrange(1, 9))]
    rows += [(100, 0, None, None), (101, None, "assistant", "x" * 200_000), (101, None, "assistant", "x" * 200_000)]
    shuffled = rng.sample(rows, len(rows))
    df = format_conversations(spark.createDataFrame(shuffled, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r for r in df.select("*", read_turns("formatted").alias("turns")).collect()}
    for conv in {r[0] for r in rows}:
        want = [(r[2] or "", r[3] or "") for r in rows if r[0] == conv]
        assert [tuple(t) for t in got[conv].turns] == want
        trained = [s.text for s in got[conv].segments if s.trained]
        assert len(trained) == sum(role == "assistant" for role, _ in want)
        assert got[conv].formatted == "".join(s.text for s in got[conv].segments)


def test_neighbours_of_one_role_share_a_header(spark):
    rows = [(1, 2, "user", "c"), (1, 0, "user", "a"), (1, 1, "user", "b"), (1, 3, "assistant", "d")]
    df = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert df.first().formatted == ("<|role|>user<|text|>a<|more|>b<|more|>c<|end|>"
                                    "<|role|>assistant<|text|>d<|end|>")
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert format_conversations(empty).select(F.col("formatted")).count() == 0
