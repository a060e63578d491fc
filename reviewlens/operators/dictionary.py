"""Texts cut up by a dictionary that Spark keeps as a table, or by a caller's own model.

The dictionary may be as large as the corpus makes it, so it is never sent to every task. Each
distinct word of the texts is looked up once, however often it occurs: its parts are joined with the
dictionary, a small function chooses among those that are known, and the answer is joined back to the
texts. Any word in very many texts costs one look-up, and its answer is brought to the texts instead of
sending each occurrence to the answer.

A model of the caller's own replaces all of this: it is loaded once in each task and sees the texts in
Arrow batches.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.session import run_folder

ARROW = {"string": pa.string(), "int": pa.int32()}

#: A word is common if at least one in so many words is this one. So there are no more common words than
#: this, however many texts there are.
MOST_COMMON = 100_000
#: Characters of a common word, so that a table of them stays small.
LONGEST_COMMON = 50


def apply_model(df: DataFrame, make_model: Callable, text_col: str, out: str, kind: str) -> DataFrame:
    """``review_id, out``: a list of ``kind`` for every text, from a model of the caller's own.

    ``make_model()`` runs once in each task. It returns a function from a list of texts to a list of
    results, one for each text, in order. A null text reaches it as ''.
    """
    def run(batches):
        model = make_model()
        for batch in batches:
            found = model([text or "" for text in batch["text"].to_pylist()])
            yield pa.RecordBatch.from_arrays([batch["review_id"], pa.array(found, pa.list_(ARROW[kind]))],
                                             names=["review_id", out])

    return df.select("review_id", F.col(text_col).alias("text")).mapInArrow(run, f"review_id long, {out} array<{kind}>")


def known_parts(words: DataFrame, known: DataFrame) -> DataFrame:
    """``words`` with ``size`` and ``found`` beside each ``word``. No word may come twice.

    ``found`` lists the parts of the word that are a ``term`` of ``known``: first character ``at``
    (from 0), number of characters ``n``, and the other columns of ``known``. ``size`` is the
    length of the word.
    """
    longest = known.agg(F.max(F.length("term"))).first()[0] or 0
    size = F.length("word")
    words = words.withColumn("key", F.unhex(F.md5("word")))  # short, as it goes along with every part

    def parts_from(at: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.least(F.lit(longest), size - at)), lambda n: F.struct(
            at.alias("at"), n.alias("n"), F.substr("word", at + 1, n).alias("term")))

    parts = F.flatten(F.transform(F.sequence(F.lit(0), size - 1), parts_from))
    values = [c for c in known.columns if c != "term"]
    found = (words.where(F.lit(longest > 0)).select("key", F.explode(parts).alias("part")).select("key", "part.*")
             .join(known, "term").groupBy("key").agg(F.collect_list(F.struct("at", "n", *values)).alias("found")))
    return words.withColumn("size", size).join(found, "key", "left").drop("key")


def _written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back, so that it is made only once."""
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def look_up(words: DataFrame, known: DataFrame, read: Callable, kind: str) -> DataFrame:
    """``word, times, read`` for the distinct words ``(word, times)``: what ``read`` makes of each.

    ``read(size, found)`` returns the list for one word; see ``known_parts``.
    """
    def run(batches):
        for batch in batches:
            found = [read(size, parts or []) for size, parts in zip(batch["size"].to_pylist(), batch["found"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["word"], batch["times"], pa.array(found, pa.list_(ARROW[kind]))],
                                             names=["word", "times", "read"])

    return known_parts(words, known).mapInArrow(run, f"word string, times long, read array<{kind}>")


def read_words(df: DataFrame, words: Column, known: DataFrame, read: Callable, out: str, kind: str,
               landed: DataFrame | None = None) -> DataFrame:
    """``review_id, out``: what ``read`` makes of each of a text's ``words``, in text order.

    ``read`` is as in ``look_up``. A text without words gives an empty list. ``landed`` may name a
    table with all texts of ``df``, and perhaps more, that is cheaper to read than ``df``: the
    distinct words are taken from there.

    Most words of a text are common ones. Their answers go to every task, and only the other words leave
    the task that holds their text.
    """
    counted = (df if landed is None else landed).select(F.explode(words).alias("word")).groupBy("word").agg(
        F.count("*").alias("times"))
    answers = _written(look_up(_written(counted, "counted_words"), known, read, kind), "read_words")
    total = answers.agg(F.sum("times")).first()[0] or 0
    common = answers.where((F.col("times") * MOST_COMMON >= total) & (F.length("word") <= LONGEST_COMMON))

    # The outer explode keeps texts without a word.
    placed = df.select("review_id", F.posexplode_outer(words).alias("pos", "word")).join(
        F.broadcast(common.select("word", "read")), "word", "left")
    part = F.when(F.size("read") > 0, F.struct("pos", "read"))
    near = placed.groupBy("review_id").agg(F.collect_list(part).alias("near"))
    # A null id finds no partner in the last join, so all words of such a text count as rare.
    rare = placed.where("word IS NOT NULL AND read IS NULL OR review_id IS NULL").drop("read")
    far = rare.join(answers.select("word", "read"), "word", "left").where(
        "size(read) > 0 OR review_id IS NULL").groupBy("review_id").agg(F.collect_list(part).alias("far"))
    both = F.coalesce(F.concat("near", "far"), "near", "far")
    return near.join(far, "review_id", "full").where("review_id IS NOT NULL OR far IS NOT NULL").select(
        "review_id", F.flatten(F.transform(F.array_sort(both), lambda x: x["read"])).alias(out))


def best_cut(size: int, found: list[dict]) -> list[dict | None]:
    """A word of ``size`` characters cut into parts of ``found`` and single unknown characters (None).

    The cut has the fewest unknown characters, then the fewest parts, then the greatest sum of
    ``times``; if cuts still tie, the one whose first differing part is longer.
    """
    starting: list[list[dict]] = [[] for _ in range(size)]
    for part in found:
        starting[part["at"]].append(part)
    best: list[tuple] = [(0, 0, 0, 0, None)] * (size + 1)
    for at in range(size - 1, -1, -1):
        unknown, parts, times, _, _ = best[at + 1]
        choices = [(unknown + 1, parts + 1, times, -1, None)]
        for part in starting[at]:
            unknown, parts, times, _, _ = best[at + part["n"]]
            choices.append((unknown, parts + 1, times - part["times"], -part["n"], part))
        best[at] = min(choices, key=lambda choice: choice[:4])
    cut, at = [], 0
    while at < size:
        part = best[at][4]
        cut.append(part)
        at += part["n"] if part else 1
    return cut


def nouns_in_cut(size: int, found: list[dict]) -> list[str]:
    """The nouns among the parts of a word's best cut."""
    return [part["noun"] for part in best_cut(size, found) if part and part["noun"]]


def longest_first(size: int, found: list[dict], unknown: int = 1) -> list[int]:
    """Ids of a word read from its start: always the longest known part, else one unknown character."""
    longest: dict[int, dict] = {}
    for part in found:
        if part["n"] > longest.get(part["at"], {"n": 0})["n"]:
            longest[part["at"]] = part
    ids, at = [], 0
    while at < size:
        part = longest.get(at)
        ids.append(part["id"] if part else unknown)
        at += part["n"] if part else 1
    return ids


def in_windows(encoded: DataFrame, ids: str, max_len: int) -> DataFrame:
    """``review_id, window_no, input_ids, attention_mask``: all ids, cut into windows of ``max_len``.

    The last window is filled up with 0, which the mask tells from ids of the text. A text
    without ids has one window of zeros.
    """
    last = F.greatest(F.ceil(F.size(ids) / max_len).cast("int") - 1, F.lit(0))
    windows = F.transform(F.sequence(F.lit(0), last), lambda w: F.slice(ids, w * max_len + 1, max_len))
    padding = F.array_repeat(F.lit(0), F.lit(max_len) - F.size("part"))
    return encoded.select("review_id", F.posexplode(windows).alias("window_no", "part")).select(
        "review_id", "window_no", F.concat("part", padding).alias("input_ids"),
        F.concat(F.transform("part", lambda x: F.lit(1)), padding).alias("attention_mask"))
