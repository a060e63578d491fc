"""Token totals for every context limit, from one exact histogram of encoded lengths.

Each document is encoded once, whole. Spark counts the documents of each length, and sums
over all longer lengths then answer what a context limit does: how many documents fit, how
many tokens remain when longer ones are cut, and which share of documents a length covers.
"""

from __future__ import annotations

import base64
import os
import re

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.llm.shared import fixed, in_batches, texts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_multi_50k.tiktoken"
# The pattern's search for the end of white space has no depth for longer runs than about this.
_GAP = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{4096,}")
_BLOCK = 4096  # lengths whose sums are made together


def read_ranks(path: str) -> dict[bytes, int]:
    """The byte pairs of a tokenizer file and their ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, filter(bytes.strip, lines))}


class Counter:
    """Counts the tokens of texts."""

    def __init__(self, ranks: dict[bytes, int]):
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.gaps = tiktoken.Encoding("gaps", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})

    def __call__(self, text: str | None) -> int:
        """Tokens of a whole text. Long runs of white space are encoded by themselves.

        The pattern takes such a run as one piece, without its last character if a word follows.
        """
        if not text:
            return 0
        total, start = 0, 0
        for gap in _GAP.finditer(text):
            end = gap.end() - (gap.end() < len(text))
            total += len(self.encoding.encode_ordinary(text[start:gap.start()]))
            total += len(self.gaps.encode_ordinary(text[gap.start():end]))
            start = end
        return total + len(self.encoding.encode_ordinary(text[start:] if start else text))


def encoded_lengths(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``n_tokens`` of every row's ``text``; null and empty texts have none."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches):
        count = Counter(shared.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(
                [count(t) for t in batch["text"].to_pylist()], pa.int64())],
                names=["n_tokens"])

    return in_batches(docs.select("text")).mapInArrow(run, "n_tokens long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row for each length ``n_tokens`` that occurs, with sums for it as a context limit.

    ``n_documents`` have this length, ``n_longer`` a greater one. ``total_tokens`` is what the
    limit leaves of all documents when longer ones are cut to it, ``tokens_cut`` what it takes
    away, and ``share_within`` is the share of documents that fit: the least length with a
    share of q or more is the q-quantile. An empty table gives no rows.
    """
    counts = fixed(lengths.groupBy("n_tokens").agg(F.count("*").alias("n_documents"))
                   .withColumn("block", F.floor(F.col("n_tokens") / _BLOCK)))
    tokens = F.sum(F.col("n_documents") * F.col("n_tokens"))
    # Sums over longer documents: inside the block of lengths, and over the blocks above it.
    inside = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    above = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = counts.groupBy("block").agg(F.sum("n_documents").alias("docs"), tokens.alias("tokens"))
    blocks = blocks.select("block", F.coalesce(F.sum("docs").over(above), F.lit(0)).alias("docs_above"),
                           F.coalesce(F.sum("tokens").over(above), F.lit(0)).alias("tokens_above"))
    whole = counts.agg(F.sum("n_documents").alias("all_docs"), tokens.alias("all_tokens"))
    longer = F.coalesce(F.sum("n_documents").over(inside), F.lit(0)) + F.col("docs_above")
    over = F.coalesce(tokens.over(inside), F.lit(0)) + F.col("tokens_above")
    total = whole.first()
    cut = F.col("over") - F.col("n_longer") * F.col("n_tokens")
    return (counts.join(blocks, "block")
            .select("n_tokens", "n_documents", longer.alias("n_longer"), over.alias("over"))
            .select("n_tokens", "n_documents", "n_longer",
                    (F.lit(total.all_tokens or 0) - cut).alias("total_tokens"), cut.alias("tokens_cut"),
                    (1 - F.col("n_longer") / F.lit(total.all_docs or 1)).alias("share_within")))


def total_within(histogram: DataFrame, limit: int) -> int:
    """Tokens left of all documents when each is cut to ``limit``, for any limit."""
    short = F.least(F.col("n_tokens"), F.lit(limit))
    return histogram.agg(F.sum(F.col("n_documents") * short)).first()[0] or 0


def document_token_lengths(spark: SparkSession, tables_dir: str, ranks_file: str | None = None) -> DataFrame:
    """The histogram of all documents; ``ranks_file`` defaults to one in ``TOKENIZER_DIR``."""
    ranks = read_ranks(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    return length_histogram(encoded_lengths(texts(spark, tables_dir, "text"), ranks))
