"""The curated stopword file: entries, the distinct set, and a driver-side list.

An entry is a line with one trailing carriage return removed. Other whitespace
is kept and entries are never split, so an entry with a space can only match a
token holding that same space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A stopword list is curated by hand; anything larger is not a stopword list
# and would not belong in a task closure.
MAX_STOPWORDS = 1_000_000


def stopword_entries(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``line_no, term`` for every line of the file."""
    return lines.select(
        "line_no",
        F.regexp_replace(F.col(line_col), F.lit(r"\r\z"), F.lit("")).alias("term"))


def stopword_set(lines: DataFrame) -> DataFrame:
    """``term, first_line, n_lines``: one row per distinct entry (exact)."""
    return (stopword_entries(lines)
            .groupBy("term")
            .agg(F.min("line_no").alias("first_line"), F.count("*").alias("n_lines")))


def read_stopwords(spark: SparkSession, path: str) -> DataFrame:
    """Read a stopword text file (LF or CRLF) into ``line_no, line``.

    Line numbers follow the file order of one file.
    """
    text = spark.read.text(path, wholetext=False)
    return text.select(
        (F.monotonically_increasing_id() + 1).alias("line_no"),
        F.col("value").alias("line"))


def collect_stopwords(stopwords: DataFrame, term_col: str = "term",
                      max_entries: int = MAX_STOPWORDS) -> list[str]:
    """The distinct entries as a Python list, refusing an unbounded list."""
    distinct = stopwords.select(term_col).where(F.col(term_col).isNotNull()).distinct()
    rows = distinct.limit(max_entries + 1).collect()
    if len(rows) > max_entries:
        raise ValueError(f"more than {max_entries} stopwords; not a stopword list")
    return sorted(r[0] for r in rows)
