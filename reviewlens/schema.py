"""Declared schemas of the landed tables and of the canonical review table.

Declaring schemas keeps scans free of inference jobs and makes a drifted file
fail loudly instead of silently changing types.
"""

from pyspark.sql import types as T

STORE_REVIEWS = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("app_id", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("fetch_rank", T.IntegerType()),
    T.StructField("at", T.TimestampType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("thumbs_up_count", T.IntegerType()),
    T.StructField("content", T.StringType()),
    T.StructField("app_version", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

STORE_URLS = T.StructType([
    T.StructField("url_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("added_at", T.TimestampType()),
])

REVIEW_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("app_id", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])

EXPORT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

STOPWORD_LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

TOKEN = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("pos", T.StringType()),
])

REVIEW_TAGS = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("analyzer", T.StringType()),
    T.StructField("analyzed_at", T.TimestampType()),
    T.StructField("tokens", T.ArrayType(TOKEN)),
])

NEURAL_SCORES = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("logits", T.ArrayType(T.FloatType())),
    T.StructField("scored_at", T.TimestampType()),
])

TABLES = {
    "store_reviews": STORE_REVIEWS,
    "store_urls": STORE_URLS,
    "review_pages": REVIEW_PAGES,
    "export_lines": EXPORT_LINES,
    "stopword_lines": STOPWORD_LINES,
    "review_tags": REVIEW_TAGS,
    "neural_scores": NEURAL_SCORES,
}

# The canonical review table every row-level stage works on.
CANONICAL = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("app_id", T.StringType()),
    T.StructField("review_date", T.DateType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("thumbs_up", T.LongType()),
    T.StructField("content", T.StringType()),
])

# The prepared training table as written to CSV.
PREPARED_CSV = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("app_id", T.StringType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("filtered_nouns_str", T.StringType()),
    T.StructField("label", T.IntegerType()),
])
