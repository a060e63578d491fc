"""Audit of how far the sources of a language differ in their words.

Only terms that occur in enough documents of a language are compared. They are found by
iceberg refinement of byte prefixes: a term cannot be frequent if its prefix is not. Each
level counts the documents that hold a prefix, drops the prefixes in too few of them, and
extends the others to twice their length. A term is counted, by source, at the level that
reaches its end. Most rare terms are so dropped by their first bytes and never shuffled.

What survives a level is passed on as a bit table of fixed size, made in Spark. Two prefixes
may share a bit; then a rare one is followed further and dropped by its own count later.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.llm.shared import fixed, in_batches, texts
from reviewlens.llm.words import mix, runs, small_batches, span_hashes, utf8

SCALE, PRIOR = 1_000_000_000, 5
FIRST_LEVEL = 8  # bytes of the first level's prefixes
_BITS = 24  # the bit table has 2**24 bits, 2 MB
_CELLS = 1 << 17  # (source, term) cells compared at a time
_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _seeds(languages: list[str]) -> np.ndarray:
    digests = (hashlib.blake2b(x.encode(), digest_size=8).digest() for x in languages)
    return np.array([int.from_bytes(d, "little") for d in digests], np.uint64)


def _codes(column) -> tuple[np.ndarray, pa.Array]:
    coded = pc.fill_null(column.cast(pa.string()), "").dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary


def _slots(hashes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    return (mix(hashes ^ seeds) >> np.uint64(64 - _BITS)).astype(np.int64)


def _counted(batch, reached: int, upto: int, alive: np.ndarray | None) -> pa.RecordBatch:
    """Prefixes of one batch, up to ``upto`` bytes long, with their occurrences and documents."""
    data, offsets = utf8(batch["text"])
    data = _LOWER[data]
    starts, ends = runs(data, offsets, _LETTER)
    lang, languages = _codes(batch["lang"])
    source, sources = _codes(batch["source"])
    doc = np.searchsorted(offsets, starts, side="right") - 1
    if reached:
        going = np.flatnonzero(ends - starts > reached)
        starts, ends, doc = starts[going], ends[going], doc[going]
        seeds = _seeds(languages.to_pylist())[lang[doc]] if len(doc) else np.zeros(0, np.uint64)
        slot = _slots(span_hashes(data, starts, starts + reached, fold=False), seeds)
        going = np.flatnonzero(alive[slot >> 6] >> (slot & 63).astype(np.uint64) & np.uint64(1))
        starts, ends, doc = starts[going], ends[going], doc[going]
    cut = np.minimum(ends, starts + upto)
    longer = ends > cut
    group = (lang[doc] * max(len(sources), 1) + source[doc]) * 2 + longer
    key = mix(span_hashes(data, starts, cut, fold=False) ^ mix(group.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(key, kind="stable")
    key, doc = key[order], doc[order]
    new = np.ones(len(key), bool)
    new[1:] = key[1:] != key[:-1]
    at = np.flatnonzero(new)
    new[1:] |= doc[1:] != doc[:-1]
    one = order[at]
    size = (cut - starts)[one]
    ends_at = np.concatenate([[0], np.cumsum(size)])
    letters = data[np.repeat(starts[one] - ends_at[:-1], size) + np.arange(ends_at[-1])]
    units = pa.Array.from_buffers(pa.binary(), len(one), [
        None, pa.py_buffer(ends_at.astype(np.int32)), pa.py_buffer(letters)])
    docs = np.add.reduceat(new, at, dtype=np.int64) if len(at) else np.zeros(0, np.int64)
    return pa.RecordBatch.from_arrays(
        [languages.take(pa.array(lang[doc[at]])), sources.take(pa.array(source[doc[at]])), units,
         pa.array(longer[one]), pa.array(np.diff(np.append(at, len(key)))), pa.array(docs)],
        names=["lang", "source", "unit", "longer", "times", "docs"])


def _bit_table(prefixes: DataFrame) -> np.ndarray:
    """The bit table of ``(lang, unit)`` rows; bits are joined in Spark, 64 a row."""
    def run(batches):
        for batch in batches:
            data, offsets = utf8(batch["unit"])
            lang, languages = _codes(batch["lang"])
            slot = _slots(span_hashes(data, offsets[:-1], offsets[1:], fold=False),
                          _seeds(languages.to_pylist())[lang])
            bits = np.uint64(1) << (slot & 63).astype(np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(slot >> 6), pa.array(bits.view(np.int64))], names=["place", "bits"])

    rows = (prefixes.select("lang", "unit").mapInArrow(run, "place long, bits long")
            .groupBy("place").agg(F.bit_or("bits").alias("bits")).toPandas())
    table = np.zeros(1 << (_BITS - 6), np.uint64)
    table[rows["place"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).view(np.uint64)
    return table


def frequent_terms(docs: DataFrame, min_docs: int = 30, first: int = FIRST_LEVEL) -> DataFrame:
    """``(lang, term, found)``: the terms in at least ``min_docs`` documents of a language.

    ``docs`` has ``text``, ``lang`` and ``source``; nulls count as ''. A term is a run of
    letters A-Z, lower-cased, and characters outside ASCII. ``found`` lists the sources
    that use the term, with its occurrences there.
    """
    docs = in_batches(docs.select("text", "lang", "source"))
    complete, reached, upto, alive = None, 0, first, None
    while True:
        def run(batches, reached=reached, upto=upto, alive=alive):
            for batch in small_batches(batches, 1 << 21):
                yield _counted(batch, reached, upto, alive)

        counted = (docs.mapInArrow(run, "lang string, source string, unit binary, longer boolean, times long, docs long")
                   .groupBy("lang", "source", "unit", "longer").agg(F.sum("times").alias("times"), F.sum("docs").alias("docs"))
                   .groupBy("lang", "unit", "longer")
                   .agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "times")).alias("found"))
                   .where(F.col("docs") >= min_docs))
        level = fixed(counted)
        ended = level.where(~F.col("longer")).select("lang", F.col("unit").cast("string").alias("term"), "found")
        complete = ended if complete is None else complete.union(ended)
        alive = _bit_table(level.where("longer"))
        if not alive.any():
            return complete
        reached, upto = upto, 2 * upto


def _share(times: str, total: str) -> Column:
    """``1 + floor(SCALE * (times + PRIOR) / (total + PRIOR * n_terms))`` in whole numbers."""
    return F.expr(f"1 + cast({times} + {PRIOR} as decimal(20, 0)) * {SCALE} "
                  f"div cast({total} + {PRIOR} * n_terms as decimal(20, 0))")


def _compared(terms: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
    """Summed differences between all sources of a language over some of its terms."""
    names = groups["source"].to_numpy()
    place = {name: k for k, name in enumerate(names)}
    column, distinct = pd.factorize(terms["term"])
    shares = np.repeat(groups["unseen"].fillna(0).to_numpy(np.int64)[:, None], len(distinct), axis=1)
    if len(terms):
        shares[terms["source"].map(place).to_numpy(), column] = terms["share"].to_numpy(np.int64)
    far = np.array([np.abs(shares - row).sum(axis=1) for row in shares])
    a, b = np.nonzero(~np.eye(len(names), dtype=bool))
    return pd.DataFrame({"lang": groups["lang"].iat[0], "source": names[a], "item": names[b], "value": far[a, b]})


def source_divergence(docs: DataFrame, min_docs: int = 30, top: int = 50) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: how the sources of each language differ.

    Every source gives each frequent term of its language a share, smoothed so that no term
    has none (in units of 1/``SCALE``). Part ``pair`` ranks all other sources by
    the summed difference of shares, part ``term`` the terms that the source uses more than
    its language does, the ``top`` first. Ties go by name. Nulls count as ''; groups
    without any frequent term have pairs too. An empty table gives an empty result.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")))
    kept = frequent_terms(docs, min_docs)
    by_source = fixed(kept.select("lang", "term", F.expr("aggregate(found, 0L, (n, x) -> n + x.times)").alias("in_lang"),
                                  F.explode("found").alias("x"))
                      .select("lang", "term", "in_lang", "x.source", "x.times"))
    languages = kept.groupBy("lang").agg(
        F.count("*").alias("n_terms"), F.sum(F.expr("aggregate(found, 0L, (n, x) -> n + x.times)")).alias("lang_total"))
    totals = by_source.groupBy("lang", "source").agg(F.sum("times").alias("total"))
    groups = fixed(docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
                   .join(languages, "lang", "left").na.fill(0, ["total", "n_terms", "lang_total"]))
    shares = by_source.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", _share("times", "total").alias("share"), _share("in_lang", "lang_total").alias("usual"))

    own = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = (shares.where("share > usual")
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                     (F.col("share") - F.col("usual")).alias("value"))
             .withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= top))

    # The terms of a language are dealt into parts whose cells fit into a task's memory.
    sizes = groups.groupBy("lang").agg(
        F.expr(f"cast(greatest(1, ceil(count(*) * max(n_terms) / {_CELLS})) as int)").alias("parts"))
    dealt = shares.join(sizes, "lang").withColumn("part", F.pmod(F.xxhash64("term"), "parts").cast("int"))
    sides = (groups.withColumn("unseen", F.when(F.col("n_terms") > 0, _share("0", "total"))).join(sizes, "lang")
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    far = (dealt.select("lang", "part", "source", "term", "share").groupBy("lang", "part")
           .cogroup(sides.select("lang", "part", "source", "unseen").groupBy("lang", "part"))
           .applyInPandas(_compared, "lang string, source string, item string, value long"))
    pairs = (far.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value")
             .withColumn("rank", F.row_number().over(own)))
    return pairs.union(terms)


def divergence_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit how the sources of each language differ in the documents table."""
    return source_divergence(texts(spark, tables_dir, "text", "lang", "source"))


#: The same audit in DuckDB's SQL, counting every term of every document.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents
), used AS (SELECT doc, lang, source, unnest(terms) AS term FROM docs),
kept AS (SELECT lang, term, count(*) AS in_lang FROM used GROUP BY lang, term HAVING count(DISTINCT doc) >= 30),
languages AS (SELECT lang, count(*) AS v, sum(in_lang)::BIGINT AS n FROM kept GROUP BY lang),
times AS (SELECT u.lang, u.source, u.term, count(*) AS c FROM used u JOIN kept USING (lang, term) GROUP BY ALL),
sources AS (SELECT DISTINCT lang, source FROM docs),
totals AS (SELECT lang, source, sum(c)::BIGINT AS n FROM times GROUP BY ALL),
shares AS (
    SELECT s.lang, s.source, k.term, coalesce(c, 0) AS c,
           1 + (1000000000 * (coalesce(c, 0) + 5)) // (coalesce(t.n, 0) + 5 * l.v) AS p,
           1 + (1000000000 * (k.in_lang + 5)) // (l.n + 5 * l.v) AS q
    FROM sources s JOIN kept k USING (lang) JOIN languages l USING (lang)
    LEFT JOIN totals t ON t.lang = s.lang AND t.source = s.source
    LEFT JOIN times m ON m.lang = s.lang AND m.source = s.source AND m.term = k.term
), items AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(sum(abs(x.p - y.p)), 0)::BIGINT AS value
    FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN shares x ON x.lang = a.lang AND x.source = a.source
    LEFT JOIN shares y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, (p - q)::BIGINT FROM shares WHERE c > 0 AND p > q
)
SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM items QUALIFY part = 'pair' OR rank <= 50
"""
