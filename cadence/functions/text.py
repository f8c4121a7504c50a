"""Text expressions: lower-casing, word tokens and literal markup counts.

Tokens follow one rule everywhere: lower-case the text with full Unicode
lower-casing, then take maximal runs of ASCII letters, digits and underscore.
So markup names (``p``, ``a``, ``href``) are tokens, ``Café`` gives ``caf`` and
null text has no tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# A token is a maximal run of these characters, after lower-casing.
WORD_PATTERN = "[A-Za-z0-9_]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lower_text(text: Column | str) -> Column:
    """Full Unicode lower-case mapping, independent of locale; null stays null,
    nothing is trimmed.

    Plain ``lower`` follows the JVM's default locale for non-ASCII text (a
    Turkish locale maps ``I`` to a dotless ``ı``). Under the ``UNICODE``
    collation Spark lower-cases with ICU's root locale instead: ``İ`` becomes
    ``i`` plus a combining dot, a final sigma becomes ``ς``, ``ß`` stays. The
    result is collated back to plain binary strings.
    """
    return F.collate(F.lower(F.collate(_col(text), "UNICODE")), "UTF8_BINARY")


def tokens(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Array of word tokens of ``text`` in text order; empty for null text."""
    lowered = F.coalesce(lower_text(text), F.lit(""))
    return F.regexp_extract_all(lowered, F.lit(pattern), F.lit(0))


def token_count(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Number of tokens of ``text`` (int), 0 for null, without building the array."""
    lowered = F.coalesce(lower_text(text), F.lit(""))
    return F.regexp_count(lowered, F.lit(pattern)).cast("int")


def markup_count(text: Column | str, literal: str) -> Column:
    """Non-overlapping, case-sensitive occurrences of ``literal`` in ``text``; 0 for null.

    Counted as the length lost when every occurrence is removed, so the literal
    is never read as a regular expression.
    """
    c = F.coalesce(_col(text), F.lit(""))
    removed = F.length(c) - F.length(F.replace(c, F.lit(literal), F.lit("")))
    return (removed / F.lit(len(literal))).cast("int")


def concat_text(first: Column | str, second: Column | str, sep: str = "") -> Column:
    """``first`` then ``sep`` then ``second``; null if either is null."""
    if sep:
        return F.concat(_col(first), F.lit(sep), _col(second))
    return F.concat(_col(first), _col(second))


def title_body(title: Column | str = "Title", body: Column | str = "Body") -> Column:
    """Title immediately followed by body, with no separator."""
    return concat_text(title, body)
