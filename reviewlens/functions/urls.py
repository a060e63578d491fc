"""Store URL parameters as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewlens.functions.common import as_col


def query_param(url, key: str) -> Column:
    """Value of query parameter ``key`` of a store URL, or '' when absent.

    The URL is trimmed of edge whitespace; the query is the text after the
    first '?' up to any '#'; parameters split on '&' and at their first '='.
    The first occurrence with a non-empty value counts and is percent-decoded
    (an undecodable value is kept as written). Case is kept. A null URL, a URL
    without '?' and a missing or empty parameter give ''.
    """
    u = F.regexp_replace(as_col(url), F.lit(r"^\s+|\s+$"), F.lit(""))
    query = F.regexp_extract(u, r"^[^?]*\?([^#]*)", 1)
    params = F.split(query, "&")

    def p_key(p):
        return F.substring_index(p, "=", 1)

    def p_value(p):
        return F.when(F.instr(p, "=") > 0,
                      F.substr(p, F.instr(p, "=") + F.lit(1))).otherwise(F.lit(""))

    hits = F.filter(params, lambda p: (p_key(p) == F.lit(key)) & (p_value(p) != F.lit("")))
    raw = F.try_element_at(F.transform(hits, p_value), F.lit(1))
    # Form decoding would turn a plus sign into a space.
    decoded = F.coalesce(F.try_url_decode(F.replace(raw, F.lit("+"), F.lit("%2B"))), raw)
    return F.coalesce(decoded, F.lit(""))


def app_id_param(url) -> Column:
    return query_param(url, "id")


def language_param(url) -> Column:
    return query_param(url, "hl")


def country_param(url) -> Column:
    return query_param(url, "gl")
