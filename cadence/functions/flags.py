"""Conditional flags."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def event_flag(page: Column | str, value: str = "Submit Downgrade") -> Column:
    """1 where ``page`` equals ``value`` exactly, else 0 (null page gives 0)."""
    c = F.col(page) if isinstance(page, str) else page
    return F.when(c == F.lit(value), F.lit(1)).otherwise(F.lit(0)).cast("int")


def is_blank(text: Column | str) -> Column:
    """True for null, empty or white-space-only text, by Unicode's definition of white space."""
    c = F.col(text) if isinstance(text, str) else text
    return c.isNull() | (F.regexp_replace(c, r"(?U)^\s+$", "") == F.lit(""))
