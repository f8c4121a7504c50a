"""Profiling: schema report, summary statistics and row counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession, functions as F
from pyspark.sql.types import NumericType, StringType


def schema_report(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per column of ``df``: column, type, nullable.

    The schema is metadata held by the driver, so the report is built there; it
    has one row per column, never per data row.
    """
    rows = [(f.name, f.dataType.simpleString(), f.nullable) for f in df.schema.fields]
    return spark.createDataFrame(rows, "column string, type string, nullable boolean")


def column_statistics(df: DataFrame) -> list[Column]:
    """The aggregates that :func:`describe_columns` reports, for ``df.agg`` or ``df.observe``.

    Those of the column at position i are called n{i} (non-null values), mean{i}, sd{i}, lo{i} and hi{i}
    for a numeric column, and n{i}, tlo{i} and thi{i} for a text column.
    """
    aggs = []
    for i, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        aggs.append(F.count(c).alias(f"n{i}"))
        if isinstance(field.dataType, NumericType):
            exact = c.cast("decimal(38,0)") if field.dataType.typeName() in (
                "long", "integer", "short", "byte") else c.cast("double")
            aggs += [(F.sum(exact).cast("double") / F.count(c)).alias(f"mean{i}"),
                     F.stddev_samp(c.cast("double")).alias(f"sd{i}"),
                     F.min(c).cast("double").alias(f"lo{i}"),
                     F.max(c).cast("double").alias(f"hi{i}")]
        elif isinstance(field.dataType, StringType):
            aggs += [F.min(c).alias(f"tlo{i}"), F.max(c).alias(f"thi{i}")]
    return aggs


def describe_columns(df: DataFrame, observed: Observation | None = None) -> DataFrame:
    """Typed summary statistics per column, from one aggregation pass.

    Columns: column, non_null, mean, stddev (sample; null below two values),
    min_value, max_value (numeric columns, as doubles), min_text, max_text
    (string columns, code point order). Integer columns are summed exactly as
    decimals before the one rounding to double and the division.

    A job that writes ``df`` anyway can have :func:`column_statistics` observed
    meanwhile. Given that observation, this reports its values and reads no rows.
    """
    stats = df.agg(*column_statistics(df))
    if observed is not None:
        stats = df.sparkSession.createDataFrame([tuple(observed.get[c] for c in stats.columns)], stats.schema)
    none_d, none_s = F.lit(None).cast("double"), F.lit(None).cast("string")
    structs = []
    for i, field in enumerate(df.schema.fields):
        numeric, text = (isinstance(field.dataType, t) for t in (NumericType, StringType))
        structs.append(F.struct(
            F.lit(field.name).alias("column"),
            F.col(f"n{i}").alias("non_null"),
            (F.col(f"mean{i}") if numeric else none_d).alias("mean"),
            (F.col(f"sd{i}") if numeric else none_d).alias("stddev"),
            (F.col(f"lo{i}") if numeric else none_d).alias("min_value"),
            (F.col(f"hi{i}") if numeric else none_d).alias("max_value"),
            (F.col(f"tlo{i}") if text else none_s).alias("min_text"),
            (F.col(f"thi{i}") if text else none_s).alias("max_text"),
        ))
    return stats.select(F.explode(F.array(*structs)).alias("s")).select("s.*")
