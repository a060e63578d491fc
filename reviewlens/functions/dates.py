"""Date Column expressions for review dates and export periods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewlens.functions.common import as_col, utc_date

# Long-form Korean date of store pages, e.g. 2023년 6월 15일.
KOREAN_LONG_DATE = "yyyy년 M월 d일"

PERIOD_FORMATS = {"month": "yyyy-MM", "day": "yyyy-MM-dd"}


def parse_review_date(col, fmt: str = KOREAN_LONG_DATE) -> Column:
    """Parse a date string; text that does not parse gives null."""
    return F.try_to_date(as_col(col), fmt)


def format_period(col, grain: str = "month") -> Column:
    """A timestamp's UTC date as ``yyyy-MM`` (month) or ``yyyy-MM-dd`` (day)."""
    return F.date_format(utc_date(as_col(col)), PERIOD_FORMATS[grain])


def period_parts(col) -> dict[str, Column]:
    """Year, month and day of a ``yyyy-MM`` or ``yyyy-MM-dd`` period text.

    Year and month need a valid month; day needs a valid calendar date of the
    daily form. Other text gives nulls and never fails.
    """
    c = as_col(col)
    pattern = r"^([0-9]{4})-([0-9]{2})(-([0-9]{2}))?\z"
    ok = c.rlike(pattern)
    year = F.regexp_extract(c, pattern, 1).try_cast("int")
    month = F.regexp_extract(c, pattern, 2).try_cast("int")
    valid_month = ok & (month >= 1) & (month <= 12)
    daily = ok & (F.regexp_extract(c, pattern, 3) != "")
    as_date = F.try_to_date(c, "yyyy-MM-dd")
    day_ok = valid_month & daily & as_date.isNotNull()
    return {
        "year": F.when(valid_month, year),
        "month": F.when(valid_month, month),
        "day": F.when(day_ok, F.dayofmonth(as_date)),
    }
