"""Removal of word sequences that stand in an earlier document already.

A window is a fixed number of neighbouring words. Every word goes that a window covers whose words
also start in a document with a smaller id. To shuffle every window of a corpus would take
several times its size. Instead each window is marked by its longest certain symbol of a
recompression (``reviewlens.llm.recompression``): equal windows have equal marks, and about five
neighbouring windows share one. The steps:

1. write down which windows have which mark, and find the marks that two documents or more hold;
   only they can lie in a repeat;
2. hash the spans of windows under these marks. A span that an earlier document has as a whole is
   repeated; of each different span, only the first goes on;
3. find the first document of each window in what is left;
4. join the repeated spans of each document with its text, and cut.

Nothing is gathered for a mark or window: counts are combined before the shuffle, and copies join
with one row for each window, so a passage in very many documents can be dealt to many tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.recompression import marks
from reviewlens.llm.shared import discard, fixed, in_batches, release, stored, texts
from reviewlens.llm.words import hashed_words, mix, shingles, small_batches

WIDTH = 13


def marked_windows(docs: DataFrame, width: int) -> DataFrame:
    """``(mark, doc_id, at, n)``: ``n`` neighbouring windows with one mark, the first from word ``at`` on."""
    def run(batches):
        for batch in small_batches(batches):
            words, _, _, bounds = hashed_words(batch["text"], fold=False)
            text = np.repeat(np.arange(len(batch)), np.diff(bounds))
            names = marks(words, text, width)
            inside = text[:len(names)] == text[len(text) - len(names):]
            new, end = inside.copy(), inside.copy()
            new[1:] &= (names[1:] != names[:-1]) | (text[1:len(names)] != text[:len(names)][:-1])
            end[:-1] &= new[1:] | ~inside[1:]
            first = np.flatnonzero(new)
            text = text[first]
            yield pa.RecordBatch.from_arrays(
                [pa.array(names[first].view(np.int64)), batch["doc_id"].take(pa.array(text)),
                 pa.array((first - bounds[text]).astype(np.int32)),
                 pa.array((np.flatnonzero(end) + 1 - first).astype(np.int32))], names=["mark", "doc_id", "at", "n"])

    return docs.mapInArrow(run, "mark long, doc_id long, at int, n int")


def _hashed_spans(docs: DataFrame, width: int) -> DataFrame:
    """``(span, doc_id, at, windows)`` for each different span that column ``spans`` names in a document.

    ``windows`` are the hashes of its windows, ``span`` is one hash of them all, and ``at`` lists
    where it starts.
    """
    def run(batches):
        for batch in small_batches(batches):
            words, _, _, bounds = hashed_words(batch["text"], fold=False)
            spans = batch["spans"].flatten()
            at, n = (spans.field(k).to_numpy().astype(np.int64) for k in range(2))
            text = np.repeat(np.arange(len(batch)), np.diff(batch["spans"].offsets.to_numpy()))
            ends = np.append(0, np.cumsum(n))
            place = np.arange(ends[-1]) - np.repeat(ends[:-1], n)
            windows = shingles(words, width)[np.repeat(at + bounds[text], n) + place]
            whole = np.add.reduceat(mix(windows + place.astype(np.uint64)), ends[:-1]) if len(n) else windows
            order = np.lexsort((whole, text))
            new = np.ones(len(order), bool)
            new[1:] = (whole[order][1:] != whole[order][:-1]) | (text[order][1:] != text[order][:-1])
            one = order[new]
            stops = np.append(0, np.cumsum(n[one]))
            held = windows[np.repeat(ends[one] - stops[:-1], n[one]) + np.arange(stops[-1])]
            lists = lambda stops, values: pa.ListArray.from_arrays(pa.array(stops.astype(np.int32)), pa.array(values))
            yield pa.RecordBatch.from_arrays(
                [pa.array(whole[one].view(np.int64)), batch["doc_id"].take(pa.array(text[one])),
                 lists(np.append(np.flatnonzero(new), len(order)), at[order].astype(np.int32)),
                 lists(stops, held.view(np.int64))], names=["span", "doc_id", "at", "windows"])

    return docs.mapInArrow(run, "span long, doc_id long, at array<int>, windows array<long>")


def _shared(rows: DataFrame, by: str) -> DataFrame:
    """Values of ``by`` in two documents or more, with the smallest id."""
    return (rows.groupBy(by).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
            .where("first < last").select(by, "first"))


def repeated_spans(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """``(doc_id, repeats)``: where windows start that a document with a smaller id has too.

    ``repeats`` lists the first window ``at`` and the number ``n`` of neighbouring ones.
    """
    spark, docs = docs.sparkSession, in_batches(docs.select("doc_id", "text"))
    marked = stored(marked_windows(docs, width), "marked_windows")
    known = fixed(_shared(marked, "mark").select("mark"))
    release(spark)
    held = stored(marked.join(known, "mark").groupBy("doc_id").agg(F.collect_list(F.struct("at", "n")).alias("spans")),
                  "marked_documents")
    discard(marked)
    release(spark)
    whole = stored(_hashed_spans(docs.join(held, "doc_id"), width), "shared_spans")
    discard(held)
    release(spark)
    firsts = stored(whole.groupBy("span").agg(F.min(F.struct("doc_id", "at", "windows")).alias("first"))
                    .select("span", "first.*"), "first_spans")
    spans = stored(whole.select("span", "doc_id", "at", F.size("windows").alias("n")), "placed_spans")
    discard(whole)
    release(spark)
    # Both joins shuffle places as plain numbers: a list of mostly one place takes several times the room.
    copies = (spans.select("span", "doc_id", F.explode("at").alias("at"), "n")
              .join(firsts.select("span", F.col("doc_id").alias("first")), "span").where("doc_id > first")
              .select("doc_id", "at", "n"))
    windows = firsts.select("doc_id", "at", F.posexplode("windows").alias("k", "window"))
    shared = fixed(_shared(windows, "window"))  # frees one shuffle of all windows before the join needs another
    release(spark)
    others = (windows.select("window", "doc_id", F.explode("at").alias("at"), "k")
              .select("window", "doc_id", (F.col("at") + F.col("k")).alias("at"))
              .join(shared, "window").where("doc_id > first").select("doc_id", "at", F.lit(1).alias("n")))
    repeats = fixed(copies.union(others).groupBy("doc_id").agg(F.collect_list(F.struct("at", "n")).alias("repeats")))
    discard(spans)
    discard(firsts)
    release(spark)
    return repeats


def _covered(repeats, width: int, n: int) -> np.ndarray:
    """True for each of ``n`` words that one of the repeated windows covers."""
    at, count = (repeats.values.field(k).to_numpy() for k in range(2))
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + count + (width - 1), -1)
    return np.cumsum(change[:-1]) > 0


def remove_repeats(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """``(doc_id, kept, n_words, n_removed)`` for every document.

    ``docs`` needs a unique ``doc_id`` and ``text``; other columns are ignored. Words are parted by
    white space and compared as they are. ``kept`` holds the other words, one space between
    them. Windows are judged on the texts as given, not on what is left of them. A repeat inside one
    document stays, as does the first copy of each. Null, empty and short texts lose nothing. An
    empty table gives an empty result.
    """
    def run(batches):
        for batch in small_batches(batches):
            kept, n_words, n_removed = [], [], []
            for text, repeats in zip(batch["text"], batch["repeats"]):
                words = (text.as_py() or "").encode().split()
                n_words.append(len(words))
                if repeats.is_valid:
                    gone = _covered(repeats, width, len(words))
                    words = [w for w, g in zip(words, gone.tolist()) if not g]
                kept.append(b" ".join(words))
                n_removed.append(n_words[-1] - len(words))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(kept, pa.binary()).cast(pa.string()), pa.array(n_words, pa.int64()),
                 pa.array(n_removed, pa.int64())], names=["doc_id", "kept", "n_words", "n_removed"])

    found = repeated_spans(docs, width)
    return in_batches(docs.select("doc_id", "text").join(found, "doc_id", "left")).mapInArrow(
        run, "doc_id long, kept string, n_words long, n_removed long")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut repeated passages of 13 words or more from the documents table; texts come as digests."""
    return remove_repeats(texts(spark, tables_dir, "doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
