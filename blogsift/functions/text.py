"""Text splitting and field extraction as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from blogsift.schemas import EXCLUDED_TAGS

# Java's \s: space, tab, newline, vertical tab, form feed, carriage return.
WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_kept(name: str | Column = "name", tag: str | Column = "type") -> Column:
    """True for a token with a text and a tag outside the exclusion list (exact, case-sensitive)."""
    n, t = _col(name), _col(tag)
    return n.isNotNull() & t.isNotNull() & ~t.isin(*EXCLUDED_TAGS)


def split_words(text: str | Column) -> Column:
    """Classifier terms: drop trailing spaces, then split at every single space.

    Empty pieces before or between spaces stay as empty terms; the empty text is one
    empty term and a text of only spaces has none.  Tabs, newlines, case and
    punctuation stay inside terms.  Null stays null.
    """
    t = _col(text)
    trimmed = F.rtrim(t)
    return (
        F.when(t == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def tokenize_words(text: str | Column) -> Column:
    """TF-IDF words: lower-case, then split at each whitespace character.

    Leading and inner empty words are kept and trailing ones dropped, so the empty
    sentence is one empty word and a blank sentence has none.  Null stays null.
    """
    lowered = F.lower(_col(text))
    trimmed = F.regexp_replace(lowered, WHITESPACE_CLASS + r"+\z", "")
    return (
        F.when(lowered == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, WHITESPACE_CLASS, -1))
    )


def field(line: str | Column, index: int, separator: str = "\t") -> Column:
    """Zero-based field of a separated line; null when the line has fewer fields."""
    return F.get(F.split(_col(line), separator, -1), index)


def message_field(line: str | Column = "value") -> Column:
    """Text between the first and the second tab (to the end without a second tab)."""
    return field(line, 1)


def label_field(line: str | Column = "value") -> Column:
    """Text before the first tab; null for a line without a tab."""
    c = _col(line)
    return F.when(F.instr(c, "\t") > 0, field(c, 0))


def strip_brackets(url: str | Column = "url") -> Column:
    """The URL with every '[' and ']' removed."""
    return F.translate(_col(url), "[]", "")
