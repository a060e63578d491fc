"""CSV and TSV readers and writers for review tables.

CSV is written the way spreadsheet tools read it: a header, quotes doubled
inside quoted fields, edge spaces kept, and fields with a comma, quote or line
break quoted. Readers use the same options with ``multiLine`` so quoted line
breaks survive a round trip. ``multiLine`` gives each file to one task, which suits files
that Spark wrote; raw exports may be of any size and are read line by line instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.operators.joins import bounded_broadcast
from reviewlens.operators.ordering import global_position
from reviewlens.schema import PREPARED_CSV
from reviewlens.sources.exports import (four_field_lines, four_field_quarantine, four_field_split, parse_exports,
                                        raw_records)

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
    "encoding": "UTF-8",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    # The default null marker "" would also turn a quoted empty field into
    # null; a NUL marker keeps "" as the empty string (unquoted empty stays null).
    "nullValue": "\u0000",
}


def write_table(df: DataFrame, path: str, fmt: str = "csv", partition_by=None) -> str:
    """Overwrite ``path`` with ``df`` as CSV (with a header) or Parquet."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str)
                                      else partition_by))
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(path)
    else:
        writer.format(fmt).save(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             infer: bool = False) -> DataFrame:
    """Typed scan of a CSV directory or file written with a header."""
    reader = spark.read.options(**CSV_READ_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def write_prepared(prepared: DataFrame, path: str) -> str:
    """Write the prepared table as a directory of CSV parts with a header."""
    cols = [f.name for f in PREPARED_CSV.fields]
    return write_table(prepared.select(*cols), path)


def read_prepared(spark: SparkSession, path: str) -> DataFrame:
    """Read every part of a prepared directory with its declared schema.

    A token string that was written empty reads back as '' and its token
    list as empty, never null.
    """
    df = read_csv(spark, path, PREPARED_CSV)
    text = F.coalesce(F.col("filtered_nouns_str"), F.lit(""))
    return df.withColumn("filtered_nouns_str", text).withColumn(
        "filtered_nouns", F.filter(F.split(text, " "), lambda t: t != ""))


def write_term_counts(ranked: DataFrame, path: str, n_col: str = "n",
                      rank_col: str = "rank") -> str:
    """Headerless ``term<TAB>count`` lines in rank order."""
    (ranked.orderBy(rank_col).select("term", n_col)
     .write.mode("overwrite").options(sep="\t", header="false", quote='"', escape='"',
                                      ignoreLeadingWhiteSpace="false",
                                      ignoreTrailingWhiteSpace="false")
     .csv(path))
    return path


def read_term_counts(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.options(sep="\t", header="false", quote='"', escape='"',
                               ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
            .schema("term string, n long").csv(path))


EXPORT_HEADER = ("row_index", "review_date", "score", "thumbs_up", "content")
#: The header of the store's daily exports; the index has no name.
DAILY_HEADER = ("", "at", "score", "thumbsUpCount", "content")


def export_by_app(reviews: DataFrame, path: str, order_cols=("review_id",), header=EXPORT_HEADER) -> DataFrame:
    """Write one CSV output per app (``app_id=<id>`` folders) with a 0-based
    ``row_index`` in ``order_cols`` order, and return per-app totals
    (``app_id, n_rows, min_<first order col>, max_<first order col>``). ``header``
    names the five columns in the files.

    Rows are numbered per app from exact global positions over
    (app, order), so a hot app is never sorted in one task; each app's first
    position is its offset.
    """
    order_cols = list(order_cols)
    ranked = global_position(reviews, [F.col("app_id")] + [F.col(c) for c in order_cols],
                             out="_pos")
    starts = bounded_broadcast(ranked.groupBy("app_id").agg(F.min("_pos").alias("_start")))
    indexed = ranked.join(starts, "app_id").withColumn(
        "row_index", (F.col("_pos") - F.col("_start")).cast("long"))
    out_cols = ["row_index", F.date_format("review_date", "yyyy-MM-dd").alias("review_date"),
                "score", "thumbs_up", "content", "app_id"]
    (indexed.select(*out_cols).repartitionByRange("app_id", "row_index")
     .sortWithinPartitions("app_id", "row_index").toDF(*header, "app_id")
     .write.mode("overwrite").partitionBy("app_id").options(**CSV_OPTIONS).csv(path))
    first = order_cols[0]
    return reviews.groupBy("app_id").agg(
        F.count("*").alias("n_rows"), F.min(first).alias(f"min_{first}"),
        F.max(first).alias(f"max_{first}"))


EXPORT_SCHEMA = T.StructType([
    T.StructField("row_index", T.LongType()),
    T.StructField("review_date", T.StringType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("thumbs_up", T.LongType()),
    T.StructField("content", T.StringType()),
])


def read_export_by_app(spark: SparkSession, path: str) -> DataFrame:
    """Read the per-app CSV outputs back; ``app_id`` comes from the folder."""
    schema = T.StructType(EXPORT_SCHEMA.fields + [T.StructField("app_id", T.StringType())])
    return read_csv(spark, path, schema)


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file_name, line_id, line_no, line``: the physical lines of CSV files, for ``parse_exports``.

    A large file is read by many tasks. Where each of them began in the file puts their lines in
    order again. ``file_name`` is the whole path; ``line_id`` counts from 1 over all files,
    ``line_no`` from 0 in each. A carriage return before the line break is dropped.
    """
    read = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"), F.regexp_replace("value", r"\r\z", "").alias("line"))
    placed = global_position(read, ["file_name", "block", "row"], "line_id").drop("block", "row")
    first = placed.groupBy("file_name").agg(F.min("line_id").alias("first"))
    return placed.join(bounded_broadcast(first), "file_name").select(
        "file_name", "line_id", (F.col("line_id") - F.col("first")).alias("line_no"), "line")


def read_raw_export(spark: SparkSession, path: str) -> DataFrame:
    """All-string scan of uncleaned CSV exports: a byte-order mark, an unnamed
    index column (named ``row_index`` here), quoted text with doubled quotes
    and line breaks. Field texts are kept as written. Files of both layouts may be mixed."""
    return raw_records(parse_exports(read_export_lines(spark, path)))


def read_review_lines(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Lines of text files split naively on every comma into index, period,
    rating and content. Returns ``(records, quarantine)``: lines with exactly
    four fields, and the others with their field count."""
    lines = spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"), F.lit(1).alias("line_no"),
        F.col("value").alias("line"))
    split = four_field_split(lines)
    return four_field_lines(split), four_field_quarantine(split)
