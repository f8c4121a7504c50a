"""Lossless CSV copies, profiling, and song-title lower-casing."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import Observation, functions as F

from cadence.operators.profile import column_statistics, describe_columns, schema_report
from cadence.plans import event_log_jobs as J
from cadence.plans import song_jobs as S
from cadence.sources.csv_files import EMPTY_MARKER, read_csv_text, write_csv
from tests.conftest import assert_matches_sql, data_dir

# Made-up values for the test: the hard cases of CSV quoting.
EDGE_VALUES = ["", None, " a ", "x\ny", 'q"uo,te', "\\N", 'back\\slash"', "tab\tz",
               "crlf\r\nz", '"', "  ", "ü日😀"]


def test_csv_copy_is_lossless(spark):
    df = spark.createDataFrame([(v, i, 0.1 * i) for i, v in enumerate(EDGE_VALUES)],
                               "s string, n bigint, d double")
    path = tempfile.mkdtemp(prefix="csv-") + "/copy"
    write_csv(df, path)
    back = read_csv_text(spark, path)
    assert back.dtypes == [("s", "string"), ("n", "string"), ("d", "string")]
    got = sorted(repr((r.s, int(r.n), float(r.d))) for r in back.collect())
    want = sorted(repr((v, i, 0.1 * i)) for i, v in enumerate(EDGE_VALUES))
    assert got == want
    with pytest.raises(Exception):
        write_csv(df, path)


def test_csv_copy_refuses_the_marker(spark):
    df = spark.createDataFrame([(EMPTY_MARKER,)], "s string")
    with pytest.raises(ValueError):
        write_csv(df, tempfile.mkdtemp(prefix="csv-") + "/copy")


def test_profile_of_made_up_table(spark):
    df = spark.createDataFrame([(1, "b", 1.0), (3, "", None), (None, "a", 3.0)],
                               "n bigint, s string, d double")
    report = [tuple(r) for r in schema_report(spark, df).collect()]
    assert report == [("n", "bigint", True), ("s", "string", True), ("d", "double", True)]
    stats = {r["column"]: r for r in describe_columns(df).collect()}
    assert (stats["n"]["non_null"], stats["n"]["mean"], stats["n"]["min_value"]) == (2, 2.0, 1.0)
    assert stats["n"]["stddev"] == pytest.approx(2 ** 0.5)
    assert (stats["s"]["min_text"], stats["s"]["max_text"], stats["s"]["mean"]) == ("", "b", None)
    single = describe_columns(spark.createDataFrame([(5,)], "x int")).first()
    assert single["stddev"] is None


def test_statistics_taken_while_writing_equal_those_of_an_own_pass(spark):
    df = spark.createDataFrame([(1, "b", 1.0, True), (1, "b", 1.0, True), (None, "", None, None), (3, None, 3.0, None)],
                               "n bigint, s string, d double, b boolean")
    for rows in (df, df.limit(0)):
        statistics = Observation("statistics")
        write_csv(rows.observe(statistics, *column_statistics(rows)), tempfile.mkdtemp(prefix="csv-") + "/copy")
        assert describe_columns(rows, statistics).collect() == describe_columns(rows).collect()


def test_csv_job_reads_the_log_once(spark, monkeypatch, caplog):
    log = J.user_log(spark, data_dir("odd"))
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(J, "user_log", lambda *_: log.mapInArrow(counted, log.schema))
    with caplog.at_level("INFO", J.log.name):
        copy = J.event_log_csv_roundtrip(spark, data_dir("odd"))
    assert read.value == log.count() == copy.count()
    assert f"statistics: {describe_columns(log).collect()}" in caplog.messages


def test_lowercasing_is_full_unicode(spark):
    # made-up titles covering special lower-case mappings
    titles = ["İstanbul", "STRASSE ß", "ﬁnal", "ΟΔΟΣ", "  Mixed Case ", "", None]
    df = spark.createDataFrame([(t,) for t in titles], "title string")
    got = [r.l for r in df.select(F.lower("title").alias("l")).collect()]
    assert got == [t.lower() if t is not None else None for t in titles]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_song_jobs_match_sql(spark, scale):
    folder = data_dir(scale)
    assert_matches_sql(S.song_title_lowercase(spark, folder), folder, S.SONG_TITLE_LOWERCASE_SQL)
    assert_matches_sql(S.song_title_counts(spark, folder), folder, S.SONG_TITLE_COUNTS_SQL)
    assert_matches_sql(S.song_title_lowercase_submit(spark, folder), folder,
                       S.SONG_TITLE_LOWERCASE_SUBMIT_SQL)


def test_incorrect_titles_counted_once(spark):
    songs = spark.createDataFrame([(t,) for t in ["a", None, "", "   ", "\t", "B", "a"]],
                                  "title string").repartition(3)
    out = tempfile.mkdtemp(prefix="titles-") + "/lower"
    assert S.lowercase_titles_counting_incorrect(songs, out) == 4
    assert spark.read.parquet(out).count() == 7
