"""JSON Lines reading, local collections, SQL over views, casts, capped
exports and caller-supplied Python functions."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cadence.operators import tables as tb
from cadence.operators import udfs
from cadence.plans import event_log_jobs as J
from cadence.plans import song_jobs as S
from cadence.sources.json_lines import from_values, read_json_lines, read_json_lines_counting_corrupt
from tests.conftest import data_dir, rows_of


def _write_lines(lines):
    path = tempfile.mkdtemp(prefix="jsonl-") + "/part.json"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    return path


def test_json_lines_inferred_and_counted(spark):
    path = _write_lines(['{"a":1,"b":"x"}', '{"a":', '{"a":"z"}', '{"a":2}'])
    inferred = read_json_lines(spark, path)
    assert "a" in inferred.columns
    schema = StructType([StructField("a", LongType())])
    good, check = read_json_lines_counting_corrupt(spark, path, schema)
    assert sorted(r.a for r in good.collect()) == [1, 2]
    assert check.get["corrupt"] == 2 and check.get["lines"] == 4


def test_collection_keeps_duplicates(spark):
    # made-up song titles for the test
    titles = ["Paper Lantern", "Seventh Tide", "Paper Lantern", "paper lantern"]
    df = from_values(spark, titles, "title")
    assert [r.title for r in df.collect()] == titles
    lowered = udfs.map_values(df, "title", str.lower, out="lower")
    assert [r.lower for r in lowered.collect()] == [t.lower() for t in titles]
    assert [r.title for r in df.collect()] == titles


def test_sql_over_a_view(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 5)], "k string, v int")
    got = tb.query_view(spark, df, "kv_view", "SELECT k, sum(v) AS s FROM kv_view GROUP BY k")
    assert sorted(map(tuple, got.collect())) == [("a", 3), ("b", 5)]


def test_casts_and_numeric_text_sort(spark):
    df = spark.createDataFrame([("2",), ("10",), ("x",), (None,), ("1.5",)], "t string")
    assert [r.t for r in df.orderBy("t").collect()][1:] == ["1.5", "10", "2", "x"]
    assert [r.t for r in tb.sort_numeric_text(df, "t").collect()] == ["1.5", "2", "10", "x", None]
    assert [r.n for r in df.select(tb.to_number("t", "int").alias("n")).collect()] == [2, 10, None, None, None]


def test_udf_kinds(spark):
    df = spark.createDataFrame([("abc",), (None,)], "s string")
    typed = udfs.typed_udf(lambda s: None if s is None else len(s), "int")
    untyped = udfs.string_udf(lambda s: None if s is None else len(s))
    vec = udfs.vectorized_udf(lambda s: s.str.len(), "double")
    rows = df.select(typed("s").alias("a"), untyped("s").alias("b"), vec("s").alias("c")).collect()
    assert (rows[0].a, rows[0].b, rows[0].c) == (3, "3", 3.0)
    assert rows[1].a is None and rows[1].b is None


def test_registered_function_matches_native_sql(spark):
    folder = data_dir("sf0.01")
    assert rows_of(J.songs_per_hour_registered_udf(spark, folder)) == \
        rows_of(J.songs_per_hour_sql(spark, folder))


def test_mapped_lowercase_matches_native(spark):
    folder = data_dir("odd")
    native = S.song_title_lowercase(spark, folder)
    mapped = S.song_title_lowercase_mapped(spark, folder)
    assert rows_of(mapped) == rows_of(native)
