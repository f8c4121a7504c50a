"""Small table helpers: SQL over a named view, typed casts and
numeric-text sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F


def query_view(spark: SparkSession, df: DataFrame, name: str, sql: str) -> DataFrame:
    """Register ``df`` as the session view ``name`` and run ``sql`` against it."""
    df.createOrReplaceTempView(name)
    return spark.sql(sql)


def to_number(c: Column | str, data_type: str = "double") -> Column:
    """Cast text to a number; malformed text gives null instead of an error."""
    col = F.col(c) if isinstance(c, str) else c
    return col.try_cast(data_type)


def sort_numeric_text(df: DataFrame, column: str, ascending: bool = True) -> DataFrame:
    """Sort by the numeric value of a text column, leaving the column as text.

    ``'2'`` sorts before ``'10'``; text that is not a number sorts last, then
    by its text.
    """
    key = to_number(column)
    first = key.asc_nulls_last() if ascending else key.desc_nulls_last()
    return df.orderBy(first, F.col(column).asc_nulls_last())
