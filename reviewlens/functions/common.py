"""Small helpers shared by the Column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(col) -> Column:
    """Accept a column name or a Column."""
    return F.col(col) if isinstance(col, str) else col


def strict_int(col, type_: str = "int") -> Column:
    """The text as an integer when, after trimming spaces, it is an optional
    sign and digits only; otherwise null. Never fails."""
    t = F.trim(as_col(col))
    return F.when(t.rlike(r"^[+-]?[0-9]+\z"), t.try_cast(type_))


def strict_double(col) -> Column:
    """The text as a double when, after trimming spaces, it is an optional sign and digits
    with at most one decimal point; otherwise null. Never fails."""
    t = F.trim(as_col(col))
    return F.when(t.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"), t.try_cast("double"))


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros = F.unix_micros(as_col(ts))
    day = F.lit(86_400_000_000)
    days = ((micros - F.pmod(micros, day)) / day).cast("int")
    return F.date_from_unix_date(days)


def utc_month(ts) -> Column:
    """``yyyy-MM`` of a timestamp in UTC."""
    return F.date_format(utc_date(ts), "yyyy-MM")
