"""Tiers at feed events, sessions by idle time, page paths, profiles, survival and unusual hours, each
against a plain version."""

from __future__ import annotations

import itertools
import os
import random
import tempfile
from bisect import bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cadence.operators import hours, paths, users
from cadence.operators.as_of import with_latest
from cadence.operators.events import clean_log
from cadence.plans import event_log_jobs as J, feed_jobs as FJ
from cadence.sources import event_feed as ef
from cadence.sources.tables import event_lines, user_log
from cadence.streaming import feed_stream as fs
from tests.conftest import assert_matches_sql, data_dir, rows_of


@pytest.fixture(scope="module")
def valid_lines(spark):
    return ef.typed_events(ef.parse_event_lines(event_lines(spark, data_dir("odd")))).collect()


@pytest.fixture(scope="module")
def cleaned(spark):
    return clean_log(user_log(spark, data_dir("odd"))).collect()


def test_tiers_are_those_last_logged(spark, valid_lines, cleaned):
    tiers = {}
    for r in cleaned:
        tiers[r.userId, r.ts] = max(r.level, tiers.get((r.userId, r.ts), r.level))
    times = {u: sorted(t for v, t in tiers if v == u) for u, _ in tiers}
    want = []
    for r in valid_lines:
        at = bisect_right(times.get(r.userId, []), r.ts) if r.ts is not None else 0
        latest = times[r.userId][at - 1] if at else None
        want.append((r.line_id, r.userId, r.ts, r.level, latest, tiers.get((r.userId, latest))))
    assert rows_of(FJ.tier_at_feed_event(spark, data_dir("odd"))) == sorted(want, key=repr)


def test_latest_moment_is_found_across_buckets(spark):
    moments = spark.createDataFrame([("a", 5, "x"), ("a", 40, "y"), (None, 1, "z"), ("b", None, "z")], "k string, t long, v string")
    events = spark.createDataFrame([("a", t, i) for i, t in enumerate((4, 5, 39, 40, 1000, None))] + [(None, 50, 6), ("b", 50, 7)],
                                   "k string, t long, v int")
    for bucket in (1, 7, 10_000):
        found = with_latest(events, moments, "k", "t", "v", ("at", "tier"), bucket)
        assert {r.v: r.tier for r in found.collect()} == {0: None, 1: "x", 2: "x", 3: "y", 4: "y", 5: None, 6: None, 7: None}


def test_stream_sessions_survive_late_lines_and_restarts(spark, valid_lines):
    known = sorted((r.userId, r.ts, r.page == "NextSong") for r in valid_lines if r.userId and r.ts is not None)
    want = []
    for user, ts, played in known:
        if want and want[-1][0] == user and ts - want[-1][2] <= fs.IDLE_MS:
            want[-1] = (user, want[-1][1], ts, want[-1][3] + 1, want[-1][4] + played)
        else:
            want.append((user, ts, ts, 1, int(played)))
    base = tempfile.mkdtemp(prefix="sessions-")
    lines = event_lines(spark, data_dir("odd")).withColumn("part", F.pmod(F.hash("line_id"), F.lit(3)))
    os.makedirs(f"{base}/feed")
    for part in range(3):  # lines of every session come in several runs
        lines.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(f"{base}/feed")
        stream = fs.read_feed_stream(spark, f"{base}/feed")
        fs.start_sessions(stream, f"{base}/out", f"{base}/checkpoint").awaitTermination()
    got = fs.latest_sessions(spark, f"{base}/out").select("userId", "start_ts", "end_ts", "events", "plays")
    assert rows_of(got) == sorted(want, key=repr)


def plain_paths(log, support):
    order = lambda r: (r.userId, r.sessionId, r.ts, r.itemInSession, r.page)
    sessions = [[page for page, _ in itertools.groupby(r.page for r in group)]
                for _, group in itertools.groupby(sorted(log, key=order), key=lambda r: (r.userId, r.sessionId))]
    counts = Counter(path for pages in sessions for path in {
        tuple(pages[i:j]) for i in range(len(pages)) for j in range(i + 2, min(len(pages), i + 12) + 1)})
    return sorted(((path, n) for path, n in counts.items() if n * 1000 >= round(support * 1000) * len(sessions)), key=repr)


def test_page_paths_equal_enumeration(spark, cleaned):
    log = clean_log(user_log(spark, data_dir("odd")))
    assert rows_of(J.frequent_page_paths(spark, data_dir("odd"))) == plain_paths(cleaned, 0.05)
    one_session = log.withColumns({"userId": F.lit("1"), "sessionId": F.lit(1)}).where("ts % 7 = 0")
    numbers = sorted(r.visit for r in paths.page_visits_in_order(one_session).collect())
    assert numbers == list(range(1, len(numbers) + 1))
    assert rows_of(paths.frequent_paths(log.limit(0))) == []


def test_profiles_do_not_depend_on_the_way(spark, valid_lines, cleaned):
    seen = {}
    for r in [*cleaned, *(r for r in valid_lines if r.userId and r.sessionId is not None)]:
        if r.ts is not None:
            known = seen.setdefault(r.userId, {"last_seen": r.ts})
            known["last_seen"] = max(known["last_seen"], r.ts)
            for c in users.DETAILS:
                if r[c] is not None:
                    known[c] = max(known.get(c, (r.ts, r[c])), (r.ts, r[c]))
    want = [(u, *(k[c][1] if c in k else None for c in users.DETAILS), k["last_seen"]) for u, k in seen.items()]
    assert rows_of(FJ.user_profiles(spark, data_dir("odd"))) == sorted(want, key=repr)


@pytest.mark.parametrize("job, sql", [(J.cancellation_survival, J.CANCELLATION_SURVIVAL_SQL), (J.unusual_hours, J.UNUSUAL_HOURS_SQL)])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale):
    assert_matches_sql(job(spark, data_dir(scale)), data_dir(scale), sql)


def test_survival_by_hand(spark):
    day, gone = 86_400_000, "Cancellation Confirmation"
    events = [("a", 0, "Home"), ("a", day, gone), ("a", 9 * day, "Home"), ("b", 0, "Home"), ("b", 3 * day - 1, gone),
              ("c", 8 * day, "Home"), ("d", 2 * day, "Home"), ("e", 5 * day, gone)]
    log = spark.createDataFrame(events, "userId string, ts long, page string")
    assert rows_of(users.cancellation_survival(log)) == [(0, 5, 1, 0.8), (1, 4, 1, 0.6), (2, 2, 1, 0.3)]
    assert rows_of(users.cancellation_survival(log.where(F.col("page") == "Home"))) == []
    assert rows_of(users.cancellation_survival(log.limit(0))) == []


def test_outages_stand_out(spark):
    rng = random.Random(4)
    plays = [(h * hours.HOUR_MS + i, "NextSong") for h in range(240) if h not in (100, 101) for i in range(20 + rng.randint(0, 2))]
    log = spark.createDataFrame(plays, "ts long, page string")
    assert {r.hour_start // hours.HOUR_MS: r.plays for r in hours.unusual_hours(log).collect()} == {100: 0, 101: 0}
    same = log.where((F.col("ts") % hours.HOUR_MS < 20) & ~F.floor(F.col("ts") / hours.HOUR_MS).between(96, 239))
    assert rows_of(hours.unusual_hours(same)) == rows_of(hours.unusual_hours(log.limit(0))) == []
