"""Named Parquet tables in a folder.

Each input table is one Parquet file or folder ``<folder>/<name>.parquet``.
Reading is lazy: the scan only touches the columns and row groups the query
needs, because Catalyst pushes projections and filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with the schema stored in the file."""
    return spark.read.parquet(table_path(folder, name))


def user_log(spark: SparkSession, folder: str) -> DataFrame:
    """One row per page event of the music service."""
    return read_table(spark, folder, "user_log")


def questions(spark: SparkSession, folder: str) -> DataFrame:
    """One row per forum question: Id, Title, Body (HTML) and oneTag."""
    return read_table(spark, folder, "questions")


def event_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per raw line of the JSON event feed: line_id, received_at, value."""
    return read_table(spark, folder, "event_lines")


def song_log(spark: SparkSession, folder: str) -> DataFrame:
    """One row per played song title."""
    return read_table(spark, folder, "song_log")
