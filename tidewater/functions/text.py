"""Splitting document text into lines and space-separated tokens.

Lines end at ``\\r\\n``, ``\\n`` or ``\\r``; a final terminator starts no extra
line, and NULL or empty text has no lines. A line splits at every single
space with Java ``String.split`` semantics: leading and inner empty tokens are
kept, trailing ones dropped, so an empty line gives one empty token and a
line of only spaces gives none. Tokens are otherwise taken as they are.
Everything is a built-in array expression, evaluated inside code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LINE_BREAK = r"\r\n|\n|\r"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _no_strings() -> Column:
    return F.array().cast("array<string>")


def text_lines(text: Column | str) -> Column:
    """The lines of ``text`` as an array of strings."""
    t = _col(text)
    parts = F.split(t, LINE_BREAK, -1)
    ends_with_break = F.element_at(parts, -1) == F.lit("")
    return (F.when(t.isNull(), _no_strings())
            .when(ends_with_break, F.slice(parts, F.lit(1), F.size(parts) - 1))
            .otherwise(parts))


def line_tokens(line: Column | str) -> Column:
    """The space-separated tokens of one line, Java ``split(" ")`` style."""
    ln = _col(line)
    trimmed = F.rtrim(ln, F.lit(" "))
    return (F.when(ln == F.lit(""), F.array(F.lit("")))
            .when(trimmed == F.lit(""), _no_strings())
            .otherwise(F.split(trimmed, " ", -1)))


def text_tokens(text: Column | str) -> Column:
    """All tokens of all lines of ``text``, in order."""
    return F.flatten(F.transform(text_lines(text), line_tokens))


def line_words(line: Column | str) -> Column:
    """The non-empty space-separated words of one line."""
    return F.filter(F.split(_col(line), " ", -1), lambda w: w != F.lit(""))
