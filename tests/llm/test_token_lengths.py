"""Sums of the length histogram against the plain list of lengths."""

from __future__ import annotations

import os
import random

import tiktoken

from reviewlens.llm.token_lengths import (PATTERN, RANKS, Counter, document_token_lengths, encoded_lengths,
                                          length_histogram, read_ranks, total_within)


def check(rows, lengths):
    assert sorted(r.n_tokens for r in rows) == sorted(set(lengths))
    for r in rows:
        assert r.n_documents == lengths.count(r.n_tokens)
        assert r.n_longer == sum(n > r.n_tokens for n in lengths)
        assert r.total_tokens == sum(min(n, r.n_tokens) for n in lengths)
        assert r.total_tokens + r.tokens_cut == sum(lengths)
        assert abs(r.share_within - sum(n <= r.n_tokens for n in lengths) / len(lengths)) < 1e-12


def test_sums_for_every_limit(spark):
    rng = random.Random(1)
    lengths = [rng.choice([0, 5, rng.randrange(300), rng.randrange(30_000)]) for _ in range(700)]
    hist = length_histogram(spark.createDataFrame([(n,) for n in lengths], "n_tokens long"))
    check(hist.collect(), lengths)
    assert total_within(hist, 1234) == sum(min(n, 1234) for n in lengths)
    assert length_histogram(spark.createDataFrame([], "n_tokens long")).count() == 0


def test_documents_and_odd_texts(spark, small_dir, small_docs):
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    plain = tiktoken.Encoding("x", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    check(document_token_lengths(spark, small_dir).collect(), [len(plain.encode_ordinary(t)) for t in small_docs.text])
    odd = spark.createDataFrame([(None,), ("",), ("a",), ("word " * 100_000,)], "text string")
    assert sorted(r.n_tokens for r in encoded_lengths(odd, ranks).collect())[:3] == [0, 0, 1]


def test_long_white_space():
    ranks = {bytes([b]): b for b in range(256)}
    ranks |= {b" " * 2 ** k: 255 + k for k in range(1, 6)} | {b"\n\n": 300, b" \n": 301, b" w": 302}
    count = Counter(ranks)
    plain = tiktoken.Encoding("x", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    for gap in (" " * 4096, " \n" * 2500, "\n" * 5000, "\u3000 " * 3000):
        for text in ("a%sw b" % gap, gap, gap + "w", "a " + gap, "a%sw%s." % (gap, gap), "\x1c" * 5 + gap):
            assert count(text) == len(plain.encode_ordinary(text))
    assert count(" " * 1_000_000 + "w") == 31_250 + 4 + 1
