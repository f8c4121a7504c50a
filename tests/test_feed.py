"""The JSON event feed: validation against a plain-Python reading of the same
rules, the corrupt-line count, the inferred schema, and streaming restarts."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from cadence.functions.time import hour_of_day
from cadence.plans import feed_jobs as FJ
from cadence.sources import event_feed as ef
from cadence.sources.tables import user_log
from cadence.streaming import feed_stream as fs
from tests.conftest import assert_matches_sql, data_dir

_FIELDS = {f.key.lower(): f for f in ef.EVENT_FIELDS}


def no_constant(name):
    raise ValueError(f"{name} is not JSON")


def python_reading(value):
    """The validity rules, written directly: a dict of typed fields, or None."""
    if value is None:
        return None
    text = value.strip()
    try:  # an object is a tuple of its pairs, so repeated keys stay
        pairs, end = json.JSONDecoder(object_pairs_hook=tuple, parse_constant=no_constant).raw_decode(text)
    except ValueError:
        return None
    if end != len(text) or not isinstance(pairs, tuple):
        return None
    out = {}
    for key, x in pairs:
        f = _FIELDS.get(key.lower())
        if f is None:
            continue
        if x is None:
            out[f.column] = None
        elif f.kind == ef.STRING and isinstance(x, str):
            out[f.column] = x
        elif f.kind == ef.INTEGER and isinstance(x, int) and not isinstance(x, bool) \
                and -2 ** 63 <= x < 2 ** 63:
            out[f.column] = x
        elif f.kind == ef.NUMBER and isinstance(x, (int, float)) and not isinstance(x, bool):
            out[f.column] = float(x)
        else:
            return None
    return out


# Made-up feed lines for the test, including broken ones.
LINES = [
    '{"userId":"7","ts":1788282159162,"page":"NextSong","length":335.16143}',
    '  {"userId":"7","ts":1,"page":"Home"}  ',
    '{"USERID":"8","TS":2,"Page":"Home"}',
    '{"userId":"9","ts":3,"extra":{"nested":[1,2]},"page":"Home"}',
    '{"userId":"9","ts":"3","page":"Home"}',
    '{"userId":9,"ts":3,"page":"Home"}',
    '{"userId":"9","ts":3.5,"page":"Home"}',
    '{"userId":"9","ts":12345678901234567890}',
    '{"userId":"9","ts":3,}',
    '{"userId":"9"}{"userId":"10"}',
    '{"userId":"9"} trailing',
    '{"userId":"9"}]',
    '{"userId":"9"}}',
    '{"userId":"9"}, "ts": 4',
    '{"userId":"9"}, 4',
    '[{"userId":"9"}]',
    '',
    '   ',
    'null',
    '<html><body>502</body></html>',
    '{"userId":"9","userid":"10"}',
    '{"userId":"caf\\u00e9 \\"q\\"","artist":null,"length":1e3,"status":200}',
    '{"userId":"9","ts":3,"page":"Home"',
    '{}',
    '{"userId":"a","userId":"b"}',
    '{"ts":1,"TS":"2"}',
    '{"extra":1,"extra":"x","page":"Home","page":null}',
    '{"userId":"a"},{"userId":"b"}',
    "{'userId':'a'}",
    '{"length":NaN}',
]


@pytest.fixture(scope="module")
def made_up_feed(spark):
    received = dt.datetime(2026, 9, 1)
    rows = [(i, received, v) for i, v in enumerate(LINES)]
    return spark.createDataFrame(rows, "line_id bigint, received_at timestamp, value string")


def _compare(parsed_rows):
    for r in parsed_rows:
        want = python_reading(r["value"])
        assert r["valid"] == (want is not None), r["value"]
        if want is not None:
            for f in ef.EVENT_FIELDS:
                assert r[f.column] == want.get(f.column), (r["value"], f.column)


def test_made_up_lines_follow_the_rules(made_up_feed):
    rows = ef.parse_event_lines(made_up_feed).collect()
    _compare(rows)
    valid = {r.line_id for r in rows if r.valid}
    assert valid == {0, 1, 2, 3, 20, 21, 23, 24, 26}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feed_lines_follow_the_rules(spark, scale):
    lines = FJ.event_lines(spark, data_dir(scale))
    _compare(ef.parse_event_lines(lines).collect())


def test_corrupt_count_ignores_field_types(spark, made_up_feed):
    row = ef.line_counts(made_up_feed).first()
    structural = sum(1 for v in LINES if _single_object(v) is None)
    assert tuple(row) == (len(LINES), structural)


def _single_object(value):
    text = value.strip()
    try:
        obj, end = json.JSONDecoder(parse_constant=no_constant).raw_decode(text)
    except ValueError:
        return None
    return obj if end == len(text) and isinstance(obj, dict) else None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_counts_and_schema_match_sql(spark, scale):
    folder = data_dir(scale)
    assert_matches_sql(FJ.corrupt_line_count(spark, folder), folder, FJ.CORRUPT_LINE_COUNT_SQL)
    assert_matches_sql(FJ.event_lines_schema_report(spark, folder), folder,
                       FJ.EVENT_LINES_SCHEMA_REPORT_SQL)


def test_batch_ingest_splits_valid_and_quarantined(spark):
    folder = data_dir("sf0.01")
    lines = FJ.event_lines(spark, folder)
    out = tempfile.mkdtemp(prefix="ingest-") + "/table"
    report = FJ.ingest_feed(lines, out)
    typed, bad = fs.read_ingested(spark, out)
    assert report == {"valid": typed.count(), "quarantined": bad.count()}
    assert report["valid"] + report["quarantined"] == lines.count()
    assert typed.columns == ef.EVENT_COLUMNS
    assert bad.join(typed, "line_id").count() == 0


def _write_feed_files(spark, lines, folder, pieces):
    ordered = sorted(lines.collect(), key=lambda r: r.line_id)
    size = -(-len(ordered) // pieces)
    for i in range(pieces):
        chunk = ordered[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, lines.schema).coalesce(1).write.parquet(f"{folder}/part{i}")


def test_stream_jobs_survive_restart(spark):
    source = FJ.event_lines(spark, data_dir("sf0.01"))
    base = tempfile.mkdtemp(prefix="feed-stream-")
    staging = f"{base}/staging"
    _write_feed_files(spark, source, staging, 3)
    landing = f"{base}/landing"
    os.makedirs(landing)
    out = f"{base}/out"
    expected = ef.typed_events(ef.parse_event_lines(source))

    def run_all():
        stream = fs.read_feed_stream(spark, landing, max_files_per_trigger=1)
        fs.start_ingest(stream, f"{out}/table", f"{out}/ck").awaitTermination()
        stream = fs.read_feed_stream(spark, landing, max_files_per_trigger=1)
        fs.start_plays_per_hour(stream, f"{out}/plays", f"{out}/ck-plays").awaitTermination()
        stream = fs.read_feed_stream(spark, landing, max_files_per_trigger=1)
        fs.start_events_per_user(stream, f"{out}/users", f"{out}/ck-users").awaitTermination()
        stream = fs.read_feed_stream(spark, landing, max_files_per_trigger=1)
        fs.start_daily_active(stream, f"{out}/days", f"{out}/ck-days").awaitTermination()

    # two files arrive, the jobs run and stop; the third arrives, they restart twice
    for i in range(2):
        for name in os.listdir(f"{staging}/part{i}"):
            if name.endswith(".parquet"):
                os.link(f"{staging}/part{i}/{name}", f"{landing}/{i}-{name}")
    run_all()
    for name in os.listdir(f"{staging}/part2"):
        if name.endswith(".parquet"):
            os.link(f"{staging}/part2/{name}", f"{landing}/2-{name}")
    run_all()
    run_all()

    typed, _ = fs.read_ingested(spark, f"{out}/table")
    assert sorted(map(tuple, typed.collect())) == sorted(map(tuple, expected.collect()))
    plays = {r.key: r.n for r in fs.latest_totals(spark, f"{out}/plays").collect()}
    want = {r.hour: r.n for r in expected.where(F.col("page") == "NextSong")
            .groupBy(hour_of_day("ts").alias("hour")).agg(F.count(F.lit(1)).alias("n")).collect()}
    assert plays == want
    fs.compact_totals(spark, f"{out}/plays", f"{out}/plays-compact")
    compact = {r.key: r.n for r in fs.latest_totals(spark, f"{out}/plays-compact").collect()}
    assert compact == want
    users = {r.key: (r.n, r.last_ts) for r in fs.latest_totals(spark, f"{out}/users").collect()}
    want_users = {r.userId: (r.n, r.t) for r in expected.groupBy("userId")
                  .agg(F.count(F.lit(1)).alias("n"), F.max("ts").alias("t")).collect()}
    assert users == want_users
    known = expected.where("userId != '' AND sessionId IS NOT NULL AND ts BETWEEN -62135596800000 AND 253402300799999")
    want_days = known.groupBy(F.to_date(F.timestamp_millis("ts")).alias("day")).agg(
        F.count_distinct("userId"), F.count_distinct("sessionId"))
    assert sorted(map(tuple, fs.daily_active(spark, f"{out}/days").collect())) == sorted(map(tuple, want_days.collect()))


def test_running_totals_keep_large_times_beside_missing_ones(spark):
    out = tempfile.mkdtemp(prefix="feed-times-")
    # lines made up for the test
    values = ['{"userId": "u", "ts": 9007199254740993}', '{"userId": "u"}', '{"userId": "v"}']
    lines = spark.createDataFrame([(i, None, v) for i, v in enumerate(values)], fs.FEED_SCHEMA)
    lines.write.parquet(f"{out}/feed")
    fs.start_events_per_user(fs.read_feed_stream(spark, f"{out}/feed"), f"{out}/users", f"{out}/ck").awaitTermination()
    got = sorted(tuple(r) for r in fs.latest_totals(spark, f"{out}/users").select("key", "n", "last_ts").collect())
    assert got == [("u", 2, 9007199254740993), ("v", 1, None)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_merging_a_feed_twice_changes_nothing(spark, scale):
    log = user_log(spark, data_dir(scale))
    feed = ef.typed_events(ef.parse_event_lines(FJ.event_lines(spark, data_dir(scale))))
    out = tempfile.mkdtemp(prefix="feed-merge-")
    first = FJ.merge_events(log, feed, f"{out}/once")
    once = spark.read.parquet(f"{out}/once").drop("known", "copies")
    inputs = log.unionByName(feed.select(*log.columns))
    assert once.count() == once.distinct().count() == inputs.distinct().count()
    assert inputs.subtract(once).count() == 0
    assert first["added"] == feed.select(*log.columns).subtract(log).count()
    assert first["repeats"] == inputs.count() - once.count()
    assert FJ.merge_events(once, feed, f"{out}/twice")["added"] == 0
    assert spark.read.parquet(f"{out}/twice").count() == once.count()


def test_merge_deals_events_out_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(FJ, "EVENTS_PER_TASK", 50, raising=False)
    columns = [f.column for f in ef.EVENT_FIELDS]
    types = {f.column: ef.SPARK_TYPE[f.kind] for f in ef.EVENT_FIELDS}

    def events(length):  # made-up events that differ in their time alone
        values = {"ts": F.col("id"), "length": F.lit(length)}
        return spark.range(200).select(*[values.get(c, F.lit(None)).cast(types[c]).alias(c) for c in columns])

    out = tempfile.mkdtemp(prefix="feed-merge-")
    report = FJ.merge_events(events(0.0), events(-0.0), f"{out}/merged")
    assert report == {"added": 0, "repeats": 200}
    sizes = [r["count"] for r in spark.read.parquet(f"{out}/merged").groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == 200 and len(sizes) > 4


# ---- generated lines -------------------------------------------------------------

_KEYS = [f.key for f in ef.EVENT_FIELDS] + ["extra", "USERID", "Ts", "page ", "k"]
_SCALARS = st.one_of(
    st.none(), st.booleans(), st.integers(-2 ** 70, 2 ** 70),
    st.floats(allow_nan=False, allow_infinity=False), st.text(max_size=8))
_VALUES = st.one_of(_SCALARS, st.lists(_SCALARS, max_size=2),
                    st.dictionaries(st.text(max_size=3), _SCALARS, max_size=2))
_OBJECTS = st.dictionaries(st.sampled_from(_KEYS), _VALUES, max_size=6)
_TAILS = st.sampled_from(["", " ", "}", "]", ",", ', "x": 1', "}]", "]}", " x", "{}", ", 2",
                          '}, {"k": 1', "\n"])


@st.composite
def _line(draw):
    text = json.dumps(draw(_OBJECTS), ensure_ascii=draw(st.booleans()))
    return text + draw(_TAILS)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(_line(), min_size=50, max_size=120))
def test_generated_lines_follow_the_rules(spark, lines):
    # generated lines for the test: random objects, key cases and trailing text
    rows = [(i, dt.datetime(2026, 9, 1), v) for i, v in enumerate(lines)]
    df = spark.createDataFrame(rows, "line_id bigint, received_at timestamp, value string")
    _compare(ef.parse_event_lines(df).collect())


def test_stream_entry_point_runs_once(spark):
    out = tempfile.mkdtemp(prefix="feed-cli-") + "/run"
    feed = f"{data_dir('sf0.001')}/event_lines.parquet"
    assert fs.main(["--feed", feed, "--out", out, "--once", "--counts"]) == 0
    typed, _ = fs.read_ingested(spark, f"{out}/events")
    expected = ef.typed_events(ef.parse_event_lines(FJ.event_lines(spark, data_dir("sf0.001"))))
    assert typed.count() == expected.count()
    users = fs.latest_totals(spark, f"{out}/events_per_user")
    assert users.agg(F.sum("n")).first()[0] == expected.count()


def test_empty_feed_is_ingested(spark):
    from cadence.plans.feed_jobs import ingest_feed
    from cadence.session import fresh_folder
    from cadence.streaming.feed_stream import FEED_SCHEMA, _stream_path, read_ingested

    out = fresh_folder(spark, "empty-feed")
    assert ingest_feed(spark.createDataFrame([], FEED_SCHEMA), out) == {"valid": 0, "quarantined": 0}
    assert [t.count() for t in read_ingested(spark, out)] == [0, 0]
    assert _stream_path("landing") == "[l]anding"
