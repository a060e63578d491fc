"""Reviews recovered from stored store pages.

A page lists review blocks; each holds a date ``span``, a body ``div`` and a
stars ``div`` whose ``aria-label`` carries the rating. The i-th date, body and
label are paired by position (as a page scraper reads them), so a block that
lacks its stars shifts later pairs. The first blocks of a page are featured
copies of reviews further down and are skipped.

Extraction is a set of native regular-expression functions over each page, so
pages are processed where they are read, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.dates import parse_review_date
from reviewlens.functions.text import html_text

# Regular expressions for the three per-review fields of a store page; for the body, of its opening tag.
SELECTORS = {
    "date": r'<span class="rv-date"[^>]*>(.*?)</span>',
    "body": r'<div class="rv-body"[^>]*>',
    "stars": r'<div class="rv-stars"[^>]*?aria-label="([^"]*)"',
}

FEATURED_BLOCKS = 3


def rating_from_label(col, skip: int = 5):
    """The first integer after the label's first ``skip`` characters."""
    rest = F.substr(col, F.lit(skip + 1))
    return F.regexp_extract(rest, r"([0-9]+)", 1).try_cast("int")


def inner_html(html: str, opening: str, tag: str = "div"):
    """The inner HTML of every ``tag`` element whose opening tag matches ``opening``, in page order.

    Elements of the same tag may be nested inside. One that is never closed is left out.
    """
    def inside(rest):
        # The n-th closing tag ends the element once n - 1 nested ones were opened before it.
        parts = F.split(rest, f"</{tag}>")
        start = F.struct(F.lit(0).alias("closed"), F.lit(0).alias("opened"), F.lit(0).alias("end"))

        def step(seen, part):
            opened = seen["opened"] + F.size(F.split(part, rf"<{tag}\b")) - 1
            end = F.when((seen["end"] == 0) & (opened == seen["closed"]), seen["closed"] + 1).otherwise(seen["end"])
            return F.struct((seen["closed"] + 1).alias("closed"), opened.alias("opened"), end.alias("end"))

        end = F.aggregate(F.slice(parts, 1, F.size(parts) - 1), start, step)["end"]
        return F.when(end > 0, F.array_join(F.slice(parts, 1, end), f"</{tag}>"))

    pieces = F.split(html, opening)
    return F.filter(F.transform(F.slice(pieces, 2, F.size(pieces)), inside), lambda text: text.isNotNull())


def reviews_from_pages(pages: DataFrame, selectors: dict | None = None,
                       skip: int = FEATURED_BLOCKS) -> DataFrame:
    """``page_id, app_id, position, review_date, score, content`` per kept pair."""
    sel = dict(SELECTORS, **(selectors or {}))
    fields = pages.select(
        "page_id", "app_id",
        F.regexp_extract_all("html", F.lit(sel["date"]), 1).alias("_d"),
        inner_html("html", sel["body"]).alias("_b"),
        F.regexp_extract_all("html", F.lit(sel["stars"]), 1).alias("_s"))
    n = F.least(F.size("_d"), F.size("_b"), F.size("_s"))
    paired = fields.select("page_id", "app_id", F.posexplode(F.arrays_zip("_d", "_b", "_s"))
                           .alias("position", "_p"), n.alias("_n"))
    kept = paired.where((F.col("position") < F.col("_n")) & (F.col("position") >= skip))
    return kept.select(
        "page_id", "app_id", F.col("position").cast("int").alias("position"),
        parse_review_date(F.col("_p._d")).alias("review_date"),
        rating_from_label(F.col("_p._s")).alias("score"),
        html_text(F.col("_p._b")).alias("content"))
