"""Personal data in texts, by weak supervision.

Four kinds have exact rules and are always reported: ``email``, ``ip``, ``card`` (passes
the Luhn check) and ``phone`` (international form). Other spans only look like personal
data: ``number`` (seven or more digits in groups), ``secret`` (a long token of letters and
digits) and ``address`` (an e-mail address written out in words). For these, no labelled
examples exist. Instead, several labelers vote on every span, rule-based ones included:
patterns and checksums, word lists (gazetteers), and the words before the span.
Expectation-maximisation estimates how reliable each labeler is from how they agree over
the whole table. The resulting probabilities train a logistic classifier on the look and
surroundings of a span, which decides about the spans without an exact rule.

Votes and looks take few distinct values, so Spark counts them and only the counts reach
the driver. Texts are read whole, in two passes: one to count, one to report or redact.
"""

from __future__ import annotations

import hashlib
import re
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.shared import in_batches, texts

KINDS = ("email", "ip", "card", "phone", "number", "secret", "address")
_BASE = KINDS[:4]
_RANK = {k: i for i, k in enumerate(KINDS)}

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match always ends with its run of digits, so starts inside a run can be left out.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_GROUPS = re.compile(r"(?<![0-9])[0-9]++(?:[\x20().-]{1,3}[0-9]++)*+")
_TOKEN = re.compile(r"(?<![A-Za-z0-9_/+=-])[A-Za-z0-9_/+=-]{20,}+")
_WRITTEN = re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}(?: at |\x20?[\[(]at[\])]\x20?)"
                      r"[A-Za-z0-9-]{1,63}(?: dot |\x20?[\[(]dot[\])]\x20?)[A-Za-z]{2,24}")
_WORD = re.compile(r"[^\W\d_]+")

# Words that announce personal data, and words that announce other numbers and codes.
_PRIVATE = frozenset("""phone telephone tel mobile cell call fax contact email mail address card visa
 credit account iban ssn passport password passwd secret token key login user telefon handy konto
 kennwort telefono tarjeta cuenta clave correo telephone carte compte""".split())
_PUBLIC = frozenset("""version isbn issn page pages figure table chapter section year order item article
 price total license release build line lines seite jahr preis pagina precio prix annee""".split())


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str):
    end, at = 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        if domain:
            start = at
            while start > end and text[start - 1] in _LOCAL:
                start -= 1
            if start < at:
                end = domain.end()
                yield start, end
        at = text.find("@", max(end, at + 1))


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of the kinds with exact rules, by start and kind."""
    found = [(*x, "email") for x in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append((*m.span(), "ip"))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append((*m.span(), "card"))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                found.append((*m.span(), "phone"))
    return sorted(found, key=lambda x: (x[0], _RANK[x[2]]))


def _loose_spans(text: str, base: list) -> list[tuple[int, int, str]]:
    """Spans that only look like personal data and touch no span of ``base``."""
    found = [(*m.span(), "number") for m in _GROUPS.finditer(text)
             if m.end() - m.start() > 6 and sum(c.isdigit() for c in m[0]) > 6]
    found += [(*m.span(), "secret") for m in _TOKEN.finditer(text)
              if any(c.isdigit() for c in m[0]) and any(c.isalpha() for c in m[0])]
    if "dot" in text:
        found += [(*m.span(), "address") for m in _WRITTEN.finditer(text)]
    taken, at, out = sorted(base), 0, []
    for span in sorted(found, key=lambda x: (x[0], -x[1])):
        while at < len(taken) and taken[at][1] <= span[0]:
            at += 1
        free = at == len(taken) or taken[at][0] >= span[1]
        if free and (not out or out[-1][1] <= span[0]):
            out.append(span)
    return out


def _look(text: str, start: int, end: int, kind: str) -> tuple[str, str]:
    """The labelers' votes on a span (+, - or 0 each) and its look, as short strings."""
    span, digits = text[start:end], sum(c.isdigit() for c in text[start:end])
    before = [w.lower() for w in _WORD.findall(text[max(0, start - 40):start])[-3:]]
    private, public = not _PRIVATE.isdisjoint(before), not _PUBLIC.isdisjoint(before)
    quoted = text[start - 1:start] in ("'", '"') and start > 0
    groups = len(re.findall(r"\d+", span))
    spread = len(set(span.lower())) >= 10
    votes = [
        "+" if kind in _BASE else "0",                                       # an exact pattern matched
        "0" if kind not in ("card", "number") or not 12 <= digits <= 19      # checksum of a card number
        else "+" if kind == "card" or _luhn(re.sub(r"\D", "", span)) else "-",
        "+" if private else "0",                                             # word lists
        "-" if public else "0",
        "+" if spread and kind == "secret" else "-" if len(set(span)) < 4 else "0",  # variety of signs
        "-" if re.fullmatch(r"(19|20)\d\d[-. ]\d{1,2}[-. ]\d{1,2}|\d{1,3}([. ]000)+", span) else "0",
        "+" if 9 <= digits <= 19 and groups <= 5 or kind in ("email", "address") else "0",
    ]
    look = [kind if kind in ("secret", "address") else "digits" if kind != "email" else "address",
            str(min(len(span) // 6, 6)), str(min(groups, 5)), "q" if quoted else "",
            "p" if private else "", "n" if public else "", "s" if spread else ""]
    return "".join(votes), "|".join(look)


def reliabilities(votes: list[str], counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that spans with these votes are personal data.

    Expectation-maximisation with one hidden answer for each span; every labeler has
    its own rates of each vote for either answer.
    """
    signs = np.array([["-0+".index(v) for v in x] for x in votes])
    belief = np.clip(0.5 + 0.2 * (signs - 1).sum(axis=1), 0.05, 0.95)
    hot = np.eye(3)[signs]  # pattern, labeler, vote
    for _ in range(rounds):
        logs = []
        for share in (belief, 1 - belief):
            weight = counts * share
            # The prior keeps a labeler from voting against its own meaning.
            prior = np.array([0.2, 1.0, 2.0] if share is belief else [2.0, 1.0, 0.2]) * max(1.0, 0.01 * counts.sum())
            rates = np.einsum("p,plv->lv", weight, hot) + prior
            rates /= rates.sum(axis=1, keepdims=True)
            logs.append(np.log(weight.sum() + 1) + np.einsum("plv,lv->p", hot, np.log(rates)))
        belief = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -50, 50)))
    return belief


def _classifier(looks: list[str], counts: np.ndarray, belief: np.ndarray, steps: int = 300) -> np.ndarray:
    """Logistic regression of the beliefs on the parts of each look; its probabilities."""
    names = sorted({(i, v) for x in looks for i, v in enumerate(x.split("|"))})
    place = {n: i for i, n in enumerate(names)}
    x = np.zeros((len(looks), len(names)))
    for row, look in enumerate(looks):
        x[row, [place[i, v] for i, v in enumerate(look.split("|"))]] = 1
    share, w = counts / counts.sum(), np.zeros(len(names))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-x @ w))
        w -= 0.6 * (x.T @ (share * (p - belief)) + 1e-4 * w)
    return 1 / (1 + np.exp(-x @ w))


def learn_spans(docs: DataFrame) -> frozenset[str]:
    """The looks of personal data, learned from all spans of ``docs.text``."""
    def run(batches):
        for batch in batches:
            seen: dict[tuple[str, str], int] = {}
            for text in batch["text"]:
                if text:
                    base = base_spans(text)
                    for span in base + _loose_spans(text, base):
                        key = _look(text, *span)
                        seen[key] = seen.get(key, 0) + 1
            yield pd.DataFrame([(*k, n) for k, n in seen.items()], columns=["votes", "look", "n"])

    rows = (in_batches(docs.select("text")).mapInPandas(run, "votes string, look string, n long")
            .groupBy("votes", "look").agg(F.sum("n").alias("n")).orderBy("votes", "look").collect())
    if not rows:
        return frozenset()
    counts = np.array([r.n for r in rows], float)
    belief = reliabilities([r.votes for r in rows], counts)
    likely = _classifier([r.look for r in rows], counts, belief)
    return frozenset(r.look for r, p in zip(rows, likely, strict=True) if p >= 0.5)


def spans(text: str | None, looks: frozenset[str]) -> tuple[list, list]:
    """The base spans of a text, and all its spans: those and the learned ones."""
    base = base_spans(text) if text else []
    more = [s for s in _loose_spans(text, base) if _look(text, *s)[1] in looks] if text else []
    return base, sorted(base + more, key=lambda x: (x[0], _RANK[x[2]]))


def _written(found: list) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in found)


def find_personal_data(docs: DataFrame, looks: frozenset[str]) -> DataFrame:
    """Per document: counts and digest of the base spans, and all spans.

    Spans are written ``kind:start:end`` in code points, the end exclusive. A null or
    empty text has none. Every row gives one result row; other columns are ignored.
    """
    def run(batches):
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                base, found = spans(text, looks)
                kinds = [s[2] for s in base]
                rows.append((doc_id, *map(kinds.count, _BASE),
                             hashlib.sha256(_written(base).encode()).hexdigest(), _written(found)))
            yield pd.DataFrame(rows, columns=["doc_id", *(f"n_{k}" for k in _BASE), "base_sha256", "spans"])

    return in_batches(docs.select("doc_id", "text")).mapInPandas(
        run, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def redact(docs: DataFrame, looks: frozenset[str]) -> DataFrame:
    """``docs`` with each span in ``text`` replaced by its kind in angle brackets.

    Where spans overlap, the joined stretch takes the first one's kind. Nulls stay null.
    """
    @F.pandas_udf("string")
    def clean(column: pd.Series) -> pd.Series:
        def one(text):
            _, found = spans(text, looks)
            if not found:
                return text
            joined = []
            for start, end, kind in found:
                if joined and start < joined[-1][1]:
                    joined[-1][1] = max(end, joined[-1][1])
                else:
                    joined.append([start, end, kind])
            edges = [[0, 0, ""], *joined, [len(text), len(text), ""]]
            return "".join(text[a[1]:b[0]] + (f"<{b[2].upper()}>" if b[2] else "") for a, b in pairwise(edges))

        return column.map(one)

    return in_batches(docs).withColumn("text", clean("text"))


def personal_data_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find personal data in every document, learning the uncertain kinds from all of them."""
    docs = texts(spark, tables_dir, "doc_id", "text")
    return find_personal_data(docs, learn_spans(docs))
