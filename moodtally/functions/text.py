"""Text column expressions shared by training, routing and scoring.

All of them are built-in Spark SQL expressions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word characters: after lower-casing, a token is a maximal run of ASCII
# letters, ASCII digits and underscores.  This is the same split as a
# RegexTokenizer on the pattern \W with lower-casing on.
TOKEN_PATTERN = "[a-z0-9_]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokenize(text, pattern: str = TOKEN_PATTERN) -> Column:
    """Lower-case ``text`` and return its word tokens in order.

    Null text gives an empty array, so posts that were deleted score as posts
    with no known word.  ``pattern`` matches one token; the default keeps
    ASCII letters, digits and underscores (accented letters split words), and
    e.g. ``[\\p{L}\\p{N}_]+`` keeps letters of any script.
    """
    return F.regexp_extract_all(
        F.lower(F.coalesce(_col(text), F.lit(""))), F.lit(pattern), 0
    )


def clean_text(text) -> Column:
    """Replace every line feed and tab by one space.

    Carriage returns are kept and runs of spaces are not collapsed, so a
    cleaned text is still one relay line.
    """
    return F.regexp_replace(_col(text), "[\n\t]", " ")


def full_text(status_text="text", extended="extended_tweet") -> Column:
    """The extended text of a status when it has one, otherwise its text."""
    return F.coalesce(_col(extended).getField("full_text"), _col(status_text))


def is_blank(text) -> Column:
    """True for empty text or text made of spaces only."""
    return F.trim(_col(text)) == ""


def code_point_prefix(text, width: int) -> Column:
    """The first ``width`` Unicode code points of ``text``."""
    return F.substring(_col(text), 1, width)
