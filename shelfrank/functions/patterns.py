"""Keyword matching with SQL LIKE wildcards: ``%`` matches any sequence of characters and ``_`` exactly one."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ideographic space, U+3000, is the highest whitespace code point.
UNICODE_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def trim_unicode(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(UNICODE_WHITE_SPACE))


def literal_segments(keyword: Column) -> Column:
    """Split a keyword on its wildcards. Any matching text contains every segment."""
    return F.split(keyword, "[%_]")


def fixed_length(keyword: Column) -> Column:
    """Return the minimum length of a text that matches the keyword."""
    return F.length(F.replace(keyword, F.lit("%"), F.lit("")))


def wildcard_regex(keyword: Column) -> Column:
    """Build a regular expression that finds the keyword in a text. Return null if the keyword has no wildcard.

    Each ``%``-delimited segment is an atomic group that matches at its earliest position. This misses
    no matches and prevents catastrophic backtracking on keywords with many ``%`` wildcards.
    """
    escaped = F.regexp_replace(keyword, r"[\\^$.|?*+()\[\]{}]", r"\\$0")
    pattern_body = F.replace(
        F.replace(escaped, F.lit("_"), F.lit(".")), F.lit("%"), F.lit(")(?>.*?")
    )
    return F.when(
        keyword.rlike("[%_]"),
        F.concat(F.lit(r"(?s)\A(?>.*?"), pattern_body, F.lit(")")),
    )


def contains_keyword(text: Column, keyword: Column, regex: Column) -> Column:
    """Return true where the text contains the keyword. ``regex`` must be the keyword's :func:`wildcard_regex`."""
    return F.when(regex.isNull(), text.contains(keyword)).otherwise(
        F.regexp_like(text, regex)
    )
