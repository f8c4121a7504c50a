"""Extension points for caller-supplied Python functions.

Built-in expressions are always faster; these wrap a caller's own logic when
nothing built in can express it. Vectorised forms move data through Arrow in
batches; the row-at-a-time form is kept for functions that must see one value
at a time. Pass functions defined in the caller's code (closures, lambdas):
they are shipped to the Python workers by value.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F


def typed_udf(fn: Callable, return_type: str) -> Callable[..., Column]:
    """A Python function of declared return type, applied one value at a time
    but exchanged with the JVM through Arrow batches."""
    return F.udf(fn, return_type, useArrow=True)


def vectorized_udf(fn: Callable[[pd.Series], pd.Series], return_type: str) -> Callable[..., Column]:
    """A function of pandas Series to Series, called once per Arrow batch."""
    return F.pandas_udf(fn, return_type)


def string_udf(fn: Callable) -> Callable[..., Column]:
    """A Python function with no declared type: Spark's default return type is
    string, so an integer result arrives as its decimal text."""
    return F.udf(fn)


def register_sql_function(spark: SparkSession, name: str, fn: Callable,
                          return_type: str = "string") -> None:
    """Make ``fn`` callable as ``name(...)`` in Spark SQL of this session."""
    spark.udf.register(name, F.udf(fn, return_type, useArrow=True))


def map_values(df: DataFrame, column: str, fn: Callable, out: str | None = None,
               return_type: str = "string") -> DataFrame:
    """Apply ``fn`` to every non-null value of ``column`` batch by batch with
    ``mapInPandas``, keeping the other columns; nulls stay null and the input
    is left unchanged."""
    target = out or column
    fields = [f"`{c}` {t}" for c, t in df.dtypes if c != target]
    schema = ", ".join(fields + [f"`{target}` {return_type}"])
    names = [c for c, _ in df.dtypes if c != target] + [target]

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch[column].astype(object).where(batch[column].notna(), None)
            batch[target] = [None if v is None else fn(v) for v in values]
            yield batch[names]

    return df.mapInPandas(apply, schema)
