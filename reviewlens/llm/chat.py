"""Training text from conversations, in Spark expressions only.

A conversation's turns are collected, sorted and written with one header for each run of
turns of the same role::

    <|role|>user<|text|>Hello.<|more|>Are you there?<|end|><|role|>assistant<|text|>Yes.<|end|>

Control strings start with ``<|``. Where a text holds ``<``, any number of backslashes and
``|``, one backslash more is put in, so a text can never pass for a control string and is
read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE, TEXT, MORE, END = "<|role|>", "<|text|>", "<|more|>", "<|end|>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """``(conv_id, formatted, segments)`` from ``(conv_id, turn, role, text)``.

    ``segments`` are the pieces of ``formatted`` in order, each with ``trained``: whether a
    model is to learn it. Only the texts of ``trained_role`` are. Turns are ordered by
    ``turn``, then role and text; repeated rows are kept. Null roles and texts are empty.
    """
    sorted_turns = F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))))

    def pieces(t: Column, i: Column) -> Column:
        before = F.get(F.col("turns"), i - 1)["role"]
        head = F.concat(F.lit(ROLE), escaped(t["role"]), F.lit(TEXT))
        mark = F.when(i == 0, head).when(before == t["role"], MORE).otherwise(F.concat(F.lit(END), head))
        return F.array(F.struct(mark.alias("text"), F.lit(False).alias("trained")),
                       F.struct(escaped(t["text"]).alias("text"), (t["role"] == trained_role).alias("trained")))

    last = F.array(F.struct(F.lit(END).alias("text"), F.lit(False).alias("trained")))
    return (turns.groupBy("conv_id").agg(sorted_turns.alias("turns"))
            .select("conv_id", F.concat(F.flatten(F.transform("turns", pieces)), last).alias("segments"))
            .select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments"))


def read_turns(formatted: str) -> Column:
    """The turns ``(role, text)`` written in a column made by ``format_conversations``."""
    def message(m: Column) -> Column:
        parts = F.split(F.substring(m, len(ROLE) + 1, 2**31 - 1), r"<\|text\|>", 2)
        return F.transform(F.split(parts[1], r"<\|more\|>", -1), lambda t: F.struct(
            unescaped(parts[0]).alias("role"), unescaped(t).alias("text")))

    whole = F.split(F.col(formatted), r"<\|end\|>", -1)
    return F.flatten(F.transform(F.slice(whole, F.lit(1), F.size(whole) - 1), message))
