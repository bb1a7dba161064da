"""Line and word expressions.

Tokenising follows Java's ``String.split(" ")``, the rule the original word
and character counters used: only the space U+0020 separates; tabs, case,
punctuation and accents stay part of a word; empty tokens before or between
spaces are words; trailing empty tokens are dropped; an empty line is one
empty token and a line of spaces has none. Spark's ``split`` keeps trailing
empty tokens, so the expression trims trailing spaces first and handles the
two special lines explicitly. Everything stays a JVM expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_text(value: Column | str) -> Column:
    """The line without one trailing carriage return (a CRLF file's line end).

    ``\\z`` anchors at the very end; ``$`` would also match before a final
    carriage return and strip two.
    """
    return F.regexp_replace(_col(value), r"\r\z", "")


def tokens(line: Column | str) -> Column:
    """``array<string>`` of the line's words by the splitting rule above."""
    line = _col(line)
    trimmed = F.rtrim(line)  # removes trailing U+0020 only; tabs stay
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def plain_words(line: Column | str) -> Column:
    """``array<string>`` of the non-empty pieces between spaces U+0020."""
    return F.filter(F.split(_col(line), " ", -1), lambda w: w != "")


def characters(text: Column | str) -> Column:
    """``array<string>`` of the code points of ``text``; empty for ''.

    A character outside the Basic Multilingual Plane is one element and a
    combining accent is its own element.
    """
    return F.regexp_extract_all(_col(text), F.lit("(?s)."), 0)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
