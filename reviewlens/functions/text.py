"""Text Column expressions. All run inside the JVM; none is a Python UDF."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewlens.functions.common import as_col

# Character classes of the cleaning scripts, as Java regular expressions.
# hangul: the space, compatibility jamo U+3131-U+3163 and syllables U+AC00-U+D7A3.
# letters: any Unicode letter and any whitespace.
SCRIPTS = {
    "hangul": r"\x{20}\x{3131}-\x{3163}\x{AC00}-\x{D7A3}",
    "letters": r"\p{L}\s",
}

# Hangul syllables U+AC00-U+D7A3, the only characters blank_non_script keeps.
HANGUL_SYLLABLES = r"\x{AC00}-\x{D7A3}"

# Runs of two or more letters, digits or underscores in any script.
WORD_TOKEN = r"[\p{L}\p{N}_]{2,}"

# Runs of non-whitespace characters.
NON_SPACE_RUN = r"\S+"


def keep_script(col, script: str = "hangul") -> Column:
    """Delete every character outside the script's class; nothing is trimmed.

    Words separated only by punctuation or a newline fuse. Applying it twice
    gives the same text as applying it once.
    """
    return F.regexp_replace(as_col(col), F.lit(f"[^{SCRIPTS[script]}]"), F.lit(""))


def blank_non_script(col) -> Column:
    """Replace every code point that is not a Hangul syllable with one space.

    The length in code points is unchanged; jamo, newlines and emoji become
    spaces too. Null stays null.
    """
    return F.regexp_replace(as_col(col), F.lit(f"[^{HANGUL_SYLLABLES}]"), F.lit(" "))


def snippet(col, n: int = 30) -> Column:
    """The first ``n`` code points of the text."""
    return F.substring(as_col(col), 1, n)


def word_tokens(col) -> Column:
    """Lowercased maximal runs of two or more letters, digits or underscores."""
    c = F.coalesce(as_col(col), F.lit(""))
    return F.regexp_extract_all(F.lower(c), F.lit(WORD_TOKEN), 0)


def split_tokens(col) -> Column:
    """Split on runs of whitespace; empty pieces are dropped, null gives []."""
    c = F.coalesce(as_col(col), F.lit(""))
    return F.regexp_extract_all(c, F.lit(NON_SPACE_RUN), 0)


def join_tokens(col) -> Column:
    """Join tokens with single spaces; a null or empty array gives ''."""
    return F.concat_ws(" ", F.coalesce(as_col(col), F.array().cast("array<string>")))


def drop_short_tokens(col, min_len: int = 2) -> Column:
    """Drop tokens shorter than ``min_len`` code points and the literal ``""``."""
    return F.filter(as_col(col), lambda t: (F.length(t) >= min_len) & (t != F.lit('""')))


def html_text(col) -> Column:
    """Inner HTML of a review body as text: ``<br>`` to newline, entities decoded.

    ``&amp;`` is decoded last so that an escaped entity stays literal.
    """
    c = F.regexp_replace(as_col(col), F.lit("(?i)<br\\s*/?>"), F.lit("\n"))
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'")):
        c = F.replace(c, F.lit(entity), F.lit(char))
    return F.replace(c, F.lit("&amp;"), F.lit("&"))
