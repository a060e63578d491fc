"""Personal data against plain regular expressions. All data in the texts are made up for the test."""

from __future__ import annotations

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from reviewlens.llm.personal_data import (base_spans, find_personal_data, learn_spans,
                                          personal_data_in_documents, redact)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, found):
    digits = [int(c) for c in found if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in found.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind != "phone" or 9 <= len(digits) <= 15


def plain(text):
    found = [(m.start(), m.end(), kind) for kind, p in PATTERNS.items()
             for m in re.finditer(p, text or "") if passes(kind, m[0])]
    return sorted(found, key=lambda x: (x[0], list(PATTERNS).index(x[2])))


@settings(max_examples=600, deadline=None)
@given(st.text(alphabet="a_%@..-1234567890+() é\n", max_size=60))
def test_base_spans_equal_plain_patterns(text):
    assert base_spans(text) == plain(text)


def test_landed_documents(spark, small_dir, small_docs):
    got = {r.doc_id: r for r in personal_data_in_documents(spark, small_dir).collect()}
    assert len(got) == len(small_docs)
    for doc_id, text in zip(small_docs.doc_id, small_docs.text):
        want, row = plain(text), got[doc_id]
        joined = ",".join(f"{k}:{a}:{b}" for a, b, k in want)
        assert row.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(k == x for *_, k in want) for x in PATTERNS]
        assert set(filter(None, joined.split(","))) <= set(row.spans.split(","))


def test_learned_spans_and_redaction(spark):
    secret = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
    rows = [(i, f"my token = \"{secret[i % 9:]}\" and call +1 (203) 555-01{i:02d} or a{i}@b.example.com") for i in range(40)]
    rows += [(90, "chapter 1111111 of the book"), (91, None), (92, ""), (93, "9" * 20_000 + "." * 20_000 + "a" * 20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    looks = learn_spans(docs)
    got = {r.doc_id: r for r in find_personal_data(docs, looks).collect()}
    assert all("secret:" in got[i].spans and got[i].n_phone == got[i].n_email == 1 for i in range(40))
    assert got[90].spans == got[91].spans == got[92].spans == ""
    clean = {r.doc_id: r.text for r in redact(docs, looks).collect()}
    assert clean[3] == "my token = \"<SECRET>\" and call <PHONE> or <EMAIL>"
    assert clean[90] == rows[40][1] and clean[91] is None and clean[92] == ""
    assert learn_spans(docs.limit(0)) == frozenset()
