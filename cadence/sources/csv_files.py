"""Lossless CSV copies of a table.

Spark's default CSV options lose data: an empty string comes back as null,
outer spaces are trimmed on write and a newline inside a value splits the row.
Writing with RFC 4180 quoting (a quote is escaped by doubling it) and no
trimming, and reading with ``multiLine``, keeps every value. Null is written
as an unquoted empty field and the empty string as ``""``; Spark's reader
would turn both into null, so quoted empty fields are read as a marker that
is mapped back to the empty string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

# Stands for a quoted empty field while reading; no real value may equal it.
EMPTY_MARKER = "\u0000␀empty\u0000"

WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # A file is read by one task, so none may grow without bound.
    "maxRecordsPerFile": "1000000",
}

READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "emptyValue": EMPTY_MARKER,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a headed CSV folder; fails if ``path`` exists.

    While writing, counts values equal to the empty-field marker and raises if
    there are any, so a copy that could not be read back exactly is reported.
    """
    strings = [c for c, t in df.dtypes if t == "string"]
    check = Observation("csv-marker-check")
    clash = F.lit(0)
    for c in strings:
        clash = clash + F.when(F.col(c) == F.lit(EMPTY_MARKER), 1).otherwise(0)
    observed = df.observe(check, F.sum(clash).alias("clashes")) if strings else df
    observed.write.mode("errorifexists").options(**WRITE_OPTIONS).csv(path)
    if strings and (check.get.get("clashes") or 0) > 0:
        raise ValueError(f"{path}: a value equals the CSV empty-field marker")


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed CSV folder with every column as text (no type inference).

    ``multiLine`` keeps quoted newlines inside their value; it also means each
    file is read by one task, so parallelism follows the number of files.
    """
    header = spark.read.options(**READ_OPTIONS).csv(path)
    restored = [F.when(F.col(c) == F.lit(EMPTY_MARKER), F.lit("")).otherwise(F.col(c)).alias(c)
                for c in header.columns]
    return header.select(*restored)
