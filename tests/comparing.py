"""Results of Spark and DuckDB in one comparable form."""

from __future__ import annotations

import datetime
import decimal
import math
import os

LANDED = ["store_reviews", "store_urls", "review_pages", "export_lines", "stopword_lines",
          "review_tags", "neural_scores", "country_reviews"]


def duck(folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in LANDED:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def table(rows) -> list:
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def folders(root):
    """The smallest tables, and the odd ones where they are supplied."""
    out = [os.path.join(root, "sf0.001")]
    odd = os.path.join(root, "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(os.path.dirname(os.path.normpath(root)), "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out
