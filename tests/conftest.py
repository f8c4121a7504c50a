"""Shared fixtures: one local Spark session and the test table folders.

Test tables live under the folder named by the TEST_DATA_DIR environment
variable (holding sf0.001, sf0.01 and sf0.1).
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from cadence.session import build_session

TABLES = ("user_log", "event_lines", "questions", "song_log")


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "cadence-tests", shuffle_partitions=4)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cadence-tests-"))
    yield session
    session.stop()


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return data_dir("sf0.001")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(value, places: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, places) + 0.0
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, places) for v in value)
    return value


def rows_of(df, places: int = 6):
    return sorted((tuple(_norm(v, places) for v in r) for r in df.collect()), key=repr)


def sql_rows(folder: str, sql: str, places: int = 6):
    con = duck(folder)
    return sorted((tuple(_norm(v, places) for v in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_matches_sql(df, folder: str, sql: str, places: int = 6):
    got = rows_of(df, places)
    want = sql_rows(folder, sql, places)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
