"""Documents that hold passages of a benchmark, reworded ones included.

Search by latent semantics: benchmark items and documents are cut into passages, weighted by
TF-IDF, and compared in the space of the leading singular vectors of these passages. The
vectors come from a randomised SVD: every task multiplies its passages with a random
matrix and back, Spark adds the products up, and the small rest is done once. Passages whose
cosine with an item is high enough for their lengths are checked word by word: how much of the item is there in
order (longest common subsequence), and, for looser matches, whether the item's last
sentence, which holds the answer, is there too. Items of a few words have no such pattern: they are
found where all their words stand side by side.

Only words of the benchmark can tell its items apart, so texts are turned into numbers of
these words once, and all further passes read the numbers. Characters of scripts that do not part
words by spaces count as words. The benchmark is searched in blocks of bounded size, so its size
does not matter to a task's memory. The space has more dimensions than a block has items, as items
can only be told apart where each has room.

A few words make up most of a text. Their part of every sum over words is one matrix product for
many passages at once; only the others are added word by word.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.shared import fixed, in_batches, texts
from reviewlens.llm.words import hashed_words, small_batches
from reviewlens.sources.tables import table_path

STRIDE = 24  # a passage is two strides of words; the next one starts one stride later
SPARE = 32  # dimensions of the space besides one for each item
COSINE = 0.45  # of what an item wholly inside a passage, or a passage inside an item, would have
IN_ORDER, LOOSELY = 0.75, 0.5  # share of an item's words found in order, without and with its answer
ANSWER = 0.6
MIN_WORDS = 8  # items of fewer words are found as a whole only
BLOCK_CHARS = 1 << 20  # characters of a block's items
_COMMON = 256  # words whose sums are matrix products
_SPACELESS = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff"
_SLICE = 64  # documents whose passages are projected at a time
_BITS = 20
FOUND = "doc_id long, item_id long, share_in_order double, cosine double, first_word long"


class Items:
    """Benchmark items as numbers of their words: 1 and up; 0 is any other word.

    ``ids``, ``codes`` and ``answers`` are those of items to search for, ``short`` has
    ``(id, codes)`` of the items of fewer than ``MIN_WORDS`` words.
    """

    def __init__(self, ids: list[int], item_texts: list[str]):
        self.spaceless = any(re.search(f"[{_SPACELESS}]", t) for t in item_texts)
        hashes, _, _, bounds = self.hashed(pa.array(item_texts, pa.string()))
        self.terms = np.unique(hashes)
        codes = (np.searchsorted(self.terms, hashes) + 1).astype(np.int32)
        rows = [(i, codes[a:b], t) for i, a, b, t in zip(ids, bounds, bounds[1:], item_texts, strict=False)]
        self.short = [(i, c) for i, c, _ in rows if 0 < len(c) < MIN_WORDS]
        rows = [r for r in rows if len(r[1]) >= MIN_WORDS]
        self.ids = [i for i, _, _ in rows]
        self.codes = [c for _, c, _ in rows]
        self.answers = [c[-max(3, len((re.split(r"(?<=[.!?:])\s+", t.strip())[-1]).split())):] for _, c, t in rows]
        self.known = np.zeros(1 << _BITS, bool)
        self.known[self.terms >> np.uint64(64 - _BITS)] = True

    def hashed(self, column):
        """``hashed_words`` of a column; where items need it, with spaceless characters as words."""
        if self.spaceless:
            column = pc.replace_substring_regex(column, f"([{_SPACELESS}])", r" \1 ")
        return hashed_words(column)

    def encode(self, hashes: np.ndarray) -> np.ndarray:
        """Numbers of hashed words."""
        out = np.zeros(len(hashes), np.int32)
        maybe = np.flatnonzero(self.known[hashes >> np.uint64(64 - _BITS)])
        at = np.minimum(np.searchsorted(self.terms, hashes[maybe]), len(self.terms) - 1)
        out[maybe] = np.where(self.terms[at] == hashes[maybe], at + 1, 0)
        return out


def _encoded(docs: DataFrame, items: Items) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def run(batches):
        for batch in small_batches(batches):
            hashes, _, _, bounds = shared.value.hashed(batch["text"])
            codes = shared.value.encode(hashes)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([codes[a:b].tobytes() for a, b in zip(bounds, bounds[1:], strict=False)],
                                           pa.binary())], names=["doc_id", "codes"])

    return in_batches(docs.select("doc_id", "text")).mapInArrow(run, "doc_id long, codes binary")


def _strides(column):
    """``(codes, stride of each word, first stride of each document)`` of encoded documents."""
    rows = [np.frombuffer(x, np.int32) for x in column]
    counts = np.array([-(-len(r) // STRIDE) for r in rows], np.int64)
    first = np.concatenate([[0], np.cumsum(counts)])
    place = [f + np.arange(len(r)) // STRIDE for f, r in zip(first, rows, strict=False)]
    none = np.zeros(0, np.int64)
    return rows, np.concatenate([*rows, none.astype(np.int32)]), np.concatenate([*place, none]), first


def _document_frequencies(encoded: DataFrame, n_terms: int) -> tuple[np.ndarray, int]:
    """In how many strides each number stands, and the number of strides."""
    def run(batches):
        total, strides = np.zeros(n_terms + 1, np.int64), 0
        for batch in batches:
            _, codes, place, first = _strides(batch["codes"])
            pairs = np.unique(place * (n_terms + 1) + codes)
            total += np.bincount(pairs % (n_terms + 1), minlength=n_terms + 1)
            strides += int(first[-1])
        total[0] = strides
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"term": seen, "n": total[seen]})

    rows = in_batches(encoded.select("codes")).mapInPandas(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    found = rows.toPandas()  # at most one row for each word of the block of items
    total = np.zeros(n_terms + 1)
    total[found["term"]] = found["n"]
    return total, int(total[0])


class Strides:
    """The words of a few documents by stride, the common ones counted apart from the others."""

    def __init__(self, codes: np.ndarray, place: np.ndarray, n: int, common: np.ndarray, column: np.ndarray):
        self.n, self.common = n, common
        at = column[codes]
        often = np.flatnonzero(at >= 0)
        self.counts = np.bincount(place[often] * len(common) + at[often], minlength=n * len(common)).reshape(
            n, len(common)).astype(np.float32)
        rare = np.flatnonzero((at < 0) & (codes > 0))
        self.codes, self.place = codes[rare], place[rare]

    def passages(self, basis: np.ndarray) -> np.ndarray:
        """For each stride and the next: the sum of its words' rows of ``basis``."""
        sums = np.zeros((self.n + 1, basis.shape[1]), np.float32)
        sums[:-1] = self.counts @ basis[self.common]
        if len(self.codes):
            starts = np.flatnonzero(np.diff(self.place, prepend=-1))
            sums[self.place[starts]] += np.add.reduceat(basis[self.codes], starts, axis=0)
        return sums[:-1] + sums[1:]

    def add_back(self, passages: np.ndarray, total: np.ndarray):
        """Add each word's passages to its row of ``total``."""
        total[self.common] += self.counts.T @ passages
        if len(self.codes):
            order = np.argsort(self.codes, kind="stable")
            codes = self.codes[order]
            starts = np.flatnonzero(np.diff(codes, prepend=-1))
            total[codes[starts]] += np.add.reduceat(passages[self.place[order]], starts, axis=0)


def _common(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of the most common words, and for every number its column among them or -1."""
    common = np.argsort(-counts[1:], kind="stable")[:_COMMON] + 1
    column = np.full(len(counts), -1, np.int64)
    column[common] = np.arange(len(common))
    return common, column


def _product(encoded: DataFrame, idf: np.ndarray, drawn: np.ndarray, common) -> np.ndarray:
    """The passages' weighted matrix times ``drawn``, and back: summed over all tasks."""
    shared = encoded.sparkSession.sparkContext.broadcast(((drawn * idf[:, None]).astype(np.float32), common))
    rank = drawn.shape[1]

    def run(batches):
        basis, common = shared.value
        total = np.zeros(basis.shape, np.float32)
        for batch in batches:
            for at in range(0, len(batch), _SLICE):
                _, codes, place, first = _strides(batch["codes"].iloc[at:at + _SLICE])
                strides = Strides(codes, place, int(first[-1]), *common)
                strides.add_back(strides.passages(basis), total)
        seen = np.flatnonzero(total.any(axis=1)) // 256
        for part in np.unique(seen):
            yield pd.DataFrame({"part": [part], "sums": [total[part * 256:part * 256 + 256].tobytes()]})

    def add(group: pd.DataFrame) -> pd.DataFrame:
        sums = np.sum([np.frombuffer(x, np.float32) for x in group["sums"]], axis=0, dtype=np.float64)
        return pd.DataFrame({"part": group["part"].iloc[:1], "sums": [sums.astype(np.float32).tobytes()]})

    schema = "part long, sums binary"
    out = np.zeros(drawn.shape)
    for row in in_batches(encoded.select("codes")).mapInPandas(run, schema).groupBy("part").applyInPandas(add, schema).collect():
        piece = np.frombuffer(row.sums, np.float32).reshape(-1, rank)
        out[row.part * 256:row.part * 256 + len(piece)] = piece
    return out * idf[:, None]


def latent_basis(encoded: DataFrame, items: Items, idf: np.ndarray, common) -> np.ndarray:
    """Leading right singular vectors of the TF-IDF passages of documents and items.

    The items' passages weigh as much in all as those of the documents, so that the
    basis keeps what tells items apart however large the corpus is.
    """
    own = np.zeros((len(items.codes), len(idf)))
    for row, codes in enumerate(items.codes):
        np.add.at(own[row], codes, idf[codes])
    own /= np.maximum(np.linalg.norm(own, axis=1, keepdims=True), 1e-9)
    rank = min(len(items.codes) + SPARE, len(idf))
    drawn = np.random.default_rng(3).standard_normal((len(idf), rank))
    corpus, mine = _product(encoded, idf, drawn, common), own.T @ (own @ drawn)
    scale = np.linalg.norm(mine) / max(np.linalg.norm(corpus), 1e-9)
    image = corpus * scale + 4 * mine
    # One-pass eigenvectors of the summed products from their image of a random matrix.
    q, _ = np.linalg.qr(image)
    core = np.linalg.lstsq((drawn.T @ q), (image.T @ q), rcond=None)[0]
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    return q @ vectors[:, np.argsort(-values)]


def in_order(item: np.ndarray, words: np.ndarray) -> int:
    """Length of the longest common subsequence, with one bit for each word of the item."""
    at: dict[int, int] = {}
    for k, code in enumerate(item.tolist()):
        at[code] = at.get(code, 0) | 1 << k
    full = (1 << len(item)) - 1
    row = full
    for code in words.tolist():
        both = row & at.get(code, 0)
        if both:
            row = (row + both | row - both) & full
    return len(item) - row.bit_count()


def _search(encoded: DataFrame, items: Items, idf: np.ndarray, basis: np.ndarray, common) -> DataFrame:
    own = np.stack([(idf[c, None] * basis[c]).sum(axis=0) for c in items.codes])
    inside = np.linalg.norm(own, axis=1)
    own /= np.maximum(inside, 1e-9)[:, None]
    sizes = np.array([np.sqrt((idf[c] ** 2).sum()) for c in items.codes])
    # A copy's cosine shrinks by what the space drops of the item, so less is asked for.
    whole = np.array([np.linalg.norm(np.bincount(c) * idf[:c.max() + 1]) for c in items.codes])
    least = COSINE * np.minimum(inside / np.maximum(whole, 1e-9), 1)
    # What each word adds to the product of its passage and each item inside the space.
    adds = ((basis * idf[:, None]) @ own.T).astype(np.float32)
    bounds = (least * sizes).astype(np.float32), (least / np.maximum(sizes, 1e-9)).astype(np.float32)
    shared = encoded.sparkSession.sparkContext.broadcast((items.ids, items.codes, items.answers, idf, adds, bounds, common))

    def check(words, stride, k, codes, answers):
        item = codes[k]
        region = words[max(0, stride * STRIDE - len(item)):(stride + 2) * STRIDE + len(item)]
        share = in_order(item, region) / len(item)
        if share < LOOSELY:
            return 0.0
        answered = in_order(answers[k], region) / len(answers[k]) >= ANSWER
        return share if share >= IN_ORDER or answered else 0.0

    def run(batches):
        ids, codes, answers, idf, adds, (inner, outer), common = shared.value
        for batch in batches:
            out = []
            for at in range(0, len(batch), _SLICE):
                part = batch.iloc[at:at + _SLICE]
                rows, words, place, first = _strides(part["codes"])
                near = Strides(words, place, int(first[-1]), *common).passages(adds)
                lengths = np.bincount(place, idf[words] ** 2, int(first[-1]) + 1)
                lengths = np.maximum(lengths[:-1] + lengths[1:], 1e-9).astype(np.float32)
                stride, item = np.nonzero(near >= np.minimum(inner, lengths[:, None] * outer))
                doc = np.searchsorted(first, stride, side="right") - 1
                best: dict[tuple[int, int], tuple] = {}
                for s, k, d in zip(stride.tolist(), item.tolist(), doc.tolist(), strict=True):
                    share = check(rows[d], s - int(first[d]), k, codes, answers)
                    cosine = float(near[s, k] / np.sqrt(lengths[s]))
                    if share and (share, cosine) > best.get((d, k), (0.0, 0.0))[:2]:
                        best[d, k] = share, cosine, (s - int(first[d])) * STRIDE
                ids_here = part["doc_id"].tolist()
                out += [(ids_here[d], ids[k], *v) for (d, k), v in best.items()]
            yield pd.DataFrame(out, columns=["doc_id", "item_id", "share_in_order", "cosine", "first_word"])

    return in_batches(encoded).mapInPandas(run, FOUND)


def _side_by_side(encoded: DataFrame, short: list[tuple[int, np.ndarray]]) -> DataFrame:
    """Documents that hold all words of a short item side by side."""
    prime = np.int64(1_000_003)
    wanted: dict[int, dict[int, list[int]]] = {}  # number of words, hash of their numbers, items

    def runs(codes: np.ndarray, n: int) -> np.ndarray:
        key = np.zeros(max(len(codes) - n + 1, 0), np.int64)
        for k in range(n):
            key = key * prime + codes[k:k + len(key)]
        return key

    for item, codes in short:
        wanted.setdefault(len(codes), {}).setdefault(int(runs(codes, len(codes))[0]), []).append(item)
    shared = encoded.sparkSession.sparkContext.broadcast((wanted, dict(short)))

    def run(batches):
        wanted, codes_of = shared.value
        for batch in batches:
            out = []
            for doc, held in zip(batch["doc_id"].tolist(), batch["codes"]):
                words = np.frombuffer(held, np.int32)
                for n, items in wanted.items():
                    keys = runs(words, n)
                    first: dict[int, int] = {}
                    for at in np.flatnonzero(np.isin(keys, list(items))).tolist():
                        for item in items[int(keys[at])]:
                            if item not in first and (words[at:at + n] == codes_of[item]).all():
                                first[item] = at
                    out += [(doc, item, 1.0, 1.0, at) for item, at in first.items()]
            yield pd.DataFrame(out, columns=["doc_id", "item_id", "share_in_order", "cosine", "first_word"])

    return in_batches(encoded).mapInPandas(run, FOUND)


def _blocks(rows, most: int):
    """Lists of at most ``most`` items, and of few enough characters to send to every task."""
    part, size = [], 0
    for row in rows:
        part.append(row)
        size += len(row.text)
        if len(part) == most or size >= BLOCK_CHARS:
            yield part
            part, size = [], 0
    if part:
        yield part


def find_contamination(docs: DataFrame, benchmark: DataFrame, block: int = 250) -> DataFrame:
    """One row for each document and benchmark item found in it.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``.
    ``share_in_order`` is the share of the item's words that stand in the document in
    order, and ``first_word`` is about where. Items of fewer than eight words are found where all
    their words stand side by side. Null and empty texts match nothing.
    """
    found = docs.sparkSession.createDataFrame([], FOUND)
    rows = benchmark.where("text IS NOT NULL").select("item_id", "text").distinct().toLocalIterator()
    for part in _blocks(rows, block):
        items = Items([r.item_id for r in part], [r.text for r in part])
        if not len(items.terms):
            continue
        encoded = fixed(_encoded(docs, items))
        # Fixed, so that the block's encoded documents can be freed.
        if items.short:
            found = found.union(fixed(_side_by_side(encoded, items.short)))
        if items.ids:
            counts, strides = _document_frequencies(encoded, len(items.terms))
            idf = np.log((strides + 2) / (counts + 1))
            idf[0] = np.median(idf[1:])  # words outside the benchmark only lengthen a passage
            common = _common(counts)
            found = found.union(fixed(_search(encoded, items, idf, latent_basis(encoded, items, idf, common), common)))
    return found


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages found in the documents table."""
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    return find_contamination(texts(spark, tables_dir, "doc_id", "text"), benchmark)
