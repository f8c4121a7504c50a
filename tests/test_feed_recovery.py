"""Recovery of quarantined feed lines, compared with what each made-up line should give."""

from __future__ import annotations

import datetime as dt

import pytest

from cadence.plans import feed_jobs as FJ
from cadence.sources.event_feed import parse_event_lines, quarantined
from cadence.sources.feed_recovery import recover_lines
from tests.conftest import data_dir

# Made-up broken lines with the (userId, ts, page) of each object to recover, or None where nothing may be.
LINES = [
    ('{"userId":"1","ts":"5"}', [("1", 5, None)]),
    ('{"userId":"1","TS" : "-007"}', [("1", -7, None)]),
    ('{"userId":"1","ts":"0"}', [("1", 0, None)]),
    ('{"userId":"1","ts":5,}', [("1", 5, None)]),
    ('{"userId":"1","more":{"a":1 , } }', [("1", None, None)]),
    ('{"userId":"1"}{"userId":"2","ts":"6", } \t {"userId":"3"}', [("1", None, None), ("2", 6, None), ("3", None, None)]),
    (r'{"userId":"1","page":"a,} {\"ts\":\"5\"} \\"}{}', [("1", None, r'a,} {"ts":"5"} ' + "\\"), (None, None, None)]),
    ('{"userId":"' + "x,}" * 20000 + '"}{}', [("x,}" * 20000, None, None), (None, None, None)]),
    ('{"userId":"1"}{"userId":2}', None),
    ('{"userId":"1"},{"userId":"2"}', None),
    ('{"userId":"1"}\u0001{"userId":"2"}', None),
    ('{"userId":"1","more":[{} {}]}', None),
    ('{"userId":"1","more":[1,]}{}', None),
    ('{"userId":"1",,}', None),
    ('{,}', None),
    ('{"ts":"5.0"}', None),
    ('{"ts":" 5"}', None),
    ('{"ts":"٥"}', None),
    ('{"ts":"9223372036854775808"}', None),
    ('{"length":"5"}', None),
    ('{"userId":"1","ts":"5"', None),
    ("<html>{}</html>", None),
    ("", None),
    (None, None),
]


def test_each_defect(spark):
    at = dt.datetime(2026, 1, 1)
    lines = spark.createDataFrame([(i, at, text) for i, (text, _) in enumerate(LINES)] * 2,
                                  "line_id long, received_at timestamp, value string")
    invalid = quarantined(parse_event_lines(lines))
    assert invalid.count() == lines.count()
    rows = recover_lines(invalid).collect()
    events = [(r.line_id, r.position, r.userId, r.ts, r.page) for r in rows if r.outcome == "recovered"]
    wanted = [(i, n, *event) for i, (_, found) in enumerate(LINES) for n, event in enumerate(found or [])]
    assert sorted(events, key=repr) == sorted(wanted * 2, key=repr)
    kept = sorted((r.line_id, r.value or "") for r in rows if r.outcome == "quarantine")
    assert kept == sorted([(i, text or "") for i, (text, found) in enumerate(LINES) if found is None] * 2)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_recovered_events_of_the_feed(spark, scale):
    recovered = FJ.quarantined_line_recovery(spark, data_dir(scale)).collect()
    assert recovered and all(isinstance(r.position, int) for r in recovered)
    if scale != "odd":
        valid = {r.line_id for r in FJ.event_log_ingest(spark, data_dir(scale)).select("line_id").collect()}
        assert not valid & {r.line_id for r in recovered}
