"""Raw CSV review exports stored as physical lines.

Each file's lines, in ``line_no`` order, form one CSV file: a header line
(starting with a byte-order mark) and data records whose quoted content may run
over several lines. Two layouts exist: monthly ``,at,score,content`` and daily
``,at,score,thumbsUpCount,content``.

A line continues the previous record exactly when the number of quote
characters before it in its file is odd (doubled quotes add two). That parity
is a prefix sum, computed on chunks of ``CHUNK_LINES`` lines plus per-chunk
carries, so no task ever holds a whole file however large it is. Lines are
then grouped by the line that starts their record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.common import strict_int
from reviewlens.functions.dates import period_parts
from reviewlens.functions.text import keep_script
from reviewlens.operators.joins import bounded_broadcast

CHUNK_LINES = 4096
BOM = "﻿"

# One CSV field after a leading comma: a quoted field with doubled quotes
# inside, or an unquoted run without commas. Possessive quantifiers keep long
# quoted fields from recursing deeply in the regex engine.
FIELD = r',("(?:[^"]++|"")*+"|[^,]*+)'


# A line that starts outside of quotes and ends inside: whole fields, then a field whose
# opening quote is never closed. Quotes inside unquoted text open nothing.
OPEN_AT_END = r'^(?:(?:"(?:[^"]++|"")*+"[^,]*+|[^",][^,]*+|),)*+"(?:[^"]++|"")*+\z'


def _state_before(df: DataFrame, keys: list[str], order: str, out: str, start=None) -> DataFrame:
    """Add ``out``: whether each row starts inside quotes (1) or outside (0).

    ``_set`` is the state that a row ends in whatever it started in, or null; ``_flip`` is 1
    where it ends in the other state. The last row with a ``_set`` and the flips since then
    decide. Before the first such row, ``start`` holds.
    """
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    flips = df.withColumn("_flips", F.sum("_flip").over(upto))
    based = flips.withColumn("_base", F.pmod(F.col("_set") - F.col("_flips"), F.lit(2)))
    last = F.coalesce(F.last("_base", ignorenulls=True).over(w), F.lit(0) if start is None else F.col(start))
    before = F.col("_flips") - F.col("_flip")
    return based.withColumn(out, F.pmod(last + before, F.lit(2))).drop("_flips", "_base")


def assemble_records(lines: DataFrame) -> DataFrame:
    """``file_name, start_line, first_line_id, text`` per CSV record
    (header included, at ``start_line`` 0); continuation lines are joined
    with a newline. Only quotes that open or close a quoted field count."""
    chunk = F.floor(F.col("line_no") / CHUNK_LINES).cast("long")
    outside = F.col("line").rlike(OPEN_AT_END).cast("int")
    # Going on inside a quoted field is like starting with its opening quote.
    inside = F.concat(F.lit('"'), "line").rlike(OPEN_AT_END).cast("int")
    base = lines.select("file_name", "line_no", "line_id", "line", chunk.alias("_chunk"),
                        F.when(outside == inside, outside).alias("_set"),
                        (outside > inside).cast("int").alias("_flip"))
    in_chunk = Window.partitionBy("file_name", "_chunk").orderBy("line_no")
    upto = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    by_chunk = Window.partitionBy("file_name").orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1)

    # The same rule over whole chunks: their last set state and the flips after it.
    last_set = F.max(F.when(F.col("_set").isNotNull(), F.struct("line_no", "_set", "_flips")))
    chunks = (base.withColumn("_flips", F.sum("_flip").over(upto)).groupBy("file_name", "_chunk")
              .agg(last_set.alias("_s"), F.sum("_flip").alias("_total"))
              .select("file_name", "_chunk",
                      F.pmod(F.col("_s._set") + F.col("_total") - F.col("_s._flips"), F.lit(2)).alias("_set"),
                      F.when(F.col("_s").isNull(), F.pmod("_total", F.lit(2))).otherwise(0).alias("_flip")))
    carried = _state_before(chunks, ["file_name"], "_chunk", "_carry").select("file_name", "_chunk", "_carry")
    parity = (_state_before(base.join(carried, ["file_name", "_chunk"]), ["file_name", "_chunk"],
                            "line_no", "_state", "_carry")
              .withColumn("_inside", F.col("_state") == 1).drop("_set", "_flip", "_carry", "_state"))
    starts = parity.withColumn("_start_no", F.when(~F.col("_inside"), F.col("line_no")))

    chunk_start = starts.groupBy("file_name", "_chunk").agg(F.max("_start_no").alias("_cs"))
    carry_start = chunk_start.select("file_name", "_chunk",
                                     F.max("_cs").over(by_chunk).alias("_carry_start"))
    located = (starts.join(carry_start, ["file_name", "_chunk"])
               .withColumn("start_line", F.coalesce(F.max("_start_no").over(upto),
                                                    F.col("_carry_start"))))
    grouped = located.groupBy("file_name", "start_line").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("_parts"),
        F.min_by("line_id", "line_no").alias("first_line_id"))
    return grouped.select("file_name", "start_line", "first_line_id",
                          F.concat_ws("\n", F.transform("_parts", lambda p: p["line"]))
                          .alias("text"))


def split_fields(text) -> F.Column:
    """Raw CSV fields of one record, quotes still on quoted fields."""
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD), 1)


def unquote(field):
    """Field text: outer quotes removed and doubled quotes undone for a quoted
    field; an empty unquoted field is null."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.replace(F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).when(field == "", F.lit(None)).otherwise(field)


def parse_exports(lines: DataFrame) -> DataFrame:
    """All-string records of both layouts, with per-record field counts.

    Columns: ``file_name, first_line_id, row_index, at, score,
    thumbs_up_count, content, n_fields, n_header``. The header decides which
    field is which; fields beyond the header's count are dropped (the record
    is bad) and missing ones are null.
    """
    records = assemble_records(lines).withColumn("_fields", split_fields(F.col("text")))
    # The header is always a file's single physical line 0, so it is read
    # from the raw lines; one row per file, broadcast after a size check so a
    # huge file's records are never funnelled into one join task.
    header = (lines.where(F.col("line_no") == 0)
              .select("file_name",
                      F.transform(split_fields(F.regexp_replace("line", f"^{BOM}", "")),
                                  lambda f: F.trim(f)).alias("_names")))
    data = records.where(F.col("start_line") > 0).join(bounded_broadcast(header), "file_name",
                                                       "left")

    def field(name):
        pos = F.array_position(F.col("_names"), F.lit(name)).cast("int")
        return F.when(pos > 0, unquote(F.try_element_at(F.col("_fields"), pos)))

    return data.select(
        "file_name", "first_line_id",
        unquote(F.try_element_at(F.col("_fields"), F.lit(1))).alias("row_index"),
        field("at").alias("at"),
        field("score").alias("score"),
        field("thumbsUpCount").alias("thumbs_up_count"),
        field("content").alias("content"),
        F.size("_fields").alias("n_fields"),
        F.size("_names").alias("n_header"),
    )


def raw_records(parsed: DataFrame) -> DataFrame:
    return parsed.select("file_name", "first_line_id", "row_index", "at", "score",
                         "thumbs_up_count", "content")


def bad_record_counts(parsed: DataFrame) -> DataFrame:
    """``file_name, n_bad``: records with more fields than their header."""
    return parsed.groupBy("file_name").agg(
        F.count_if(F.col("n_fields") > F.col("n_header")).cast("long").alias("n_bad"))


def app_from_file(file_name) -> F.Column:
    """App id of an export file: the name up to its last ``-b<digits>``."""
    return F.regexp_extract(file_name, r"^(.*)-b[0-9]+", 1)


def typed_records(parsed: DataFrame) -> DataFrame:
    """Integer score and thumbs-up; year, month and day from the period."""
    parts = period_parts(F.col("at"))
    return parsed.select(
        "first_line_id",
        app_from_file(F.col("file_name")).alias("app_id"),
        strict_int(F.col("score")).alias("score"),
        strict_int(F.col("thumbs_up_count"), "long").alias("thumbs_up"),
        parts["year"].alias("year"), parts["month"].alias("month"), parts["day"].alias("day"),
        "content")


def clean_records(parsed: DataFrame, script: str = "hangul") -> DataFrame:
    """Typed records whose text keeps only the script's characters; missing
    text becomes '' first."""
    return parsed.select(
        "file_name", "first_line_id", "row_index", F.col("at").alias("period"),
        strict_int(F.col("score")).alias("score"),
        strict_int(F.col("thumbs_up_count"), "long").alias("thumbs_up"),
        keep_script(F.coalesce(F.col("content"), F.lit("")), script).alias("content"))


def four_field_split(lines: DataFrame) -> DataFrame:
    """Every non-header line split on every comma, ignoring quotes:
    ``line_id, n_fields, fields``."""
    body = lines.where(F.col("line_no") != 0)
    return body.select("line_id", F.split(F.col("line"), ",", -1).alias("fields")).withColumn(
        "n_fields", F.size("fields"))


def four_field_lines(split: DataFrame) -> DataFrame:
    """Lines with exactly four fields, as index, period, rating and content."""
    f = F.col("fields")
    return split.where(F.col("n_fields") == 4).select(
        "line_id", f[0].alias("row_index"), f[1].alias("period"), f[2].alias("rating"),
        f[3].alias("content"))


def four_field_quarantine(split: DataFrame) -> DataFrame:
    return split.where(F.col("n_fields") != 4).select("line_id", "n_fields")
