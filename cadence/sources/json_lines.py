"""JSON Lines files and small local collections as DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F
from pyspark.sql.types import StringType, StructField, StructType

CORRUPT_COLUMN = "_corrupt_record"


def read_json_lines(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read JSON Lines. Without ``schema`` Spark infers one in an extra pass
    over the files; pass a schema to skip that pass on large inputs."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_json_lines_counting_corrupt(spark: SparkSession, path: str,
                                     schema: StructType) -> tuple[DataFrame, Observation]:
    """Read JSON Lines with a declared schema in PERMISSIVE mode, keeping the
    well-formed rows, and observe how many lines were corrupt (unparsable or
    not matching the schema).

    The count is collected while the returned DataFrame is consumed by an
    action, in the same pass; read it from ``observation.get["corrupt"]``
    afterwards. Spark refuses a query that reads only the corrupt-record column
    of raw JSON, which is why the count rides along a full pass.
    """
    with_corrupt = StructType(schema.fields + [StructField(CORRUPT_COLUMN, StringType())])
    raw = (spark.read.schema(with_corrupt).option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", CORRUPT_COLUMN).json(path))
    check = Observation("json-corrupt-lines")
    observed = raw.observe(check, F.count_if(F.col(CORRUPT_COLUMN).isNotNull()).alias("corrupt"),
                           F.count(F.lit(1)).alias("lines"))
    good = observed.where(F.col(CORRUPT_COLUMN).isNull()).drop(CORRUPT_COLUMN)
    return good, check


def from_values(spark: SparkSession, values: Sequence, column: str = "value",
                data_type: str = "string") -> DataFrame:
    """A one-column DataFrame from a local list, duplicates kept.

    For small driver-side lists (a handful of titles, a lookup list); large data
    belongs in files read by the executors.
    """
    return spark.createDataFrame([(v,) for v in values], f"{column} {data_type}")
