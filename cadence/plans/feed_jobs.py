"""Jobs over the raw JSON event feed (table ``event_lines``): batch and
streaming ingest, the corrupt-line count and the inferred schema."""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame, SparkSession, functions as F

from cadence.operators import users
from cadence.operators.as_of import with_latest
from cadence.operators.events import clean_log
from cadence.session import fresh_folder
from cadence.sources import event_feed as ef
from cadence.sources.feed_recovery import recover_lines
from cadence.sources.tables import event_lines, table_path, user_log
from cadence.streaming import feed_stream as fs

log = logging.getLogger(__name__)


def ingest_feed(lines: DataFrame, out: str) -> dict[str, int]:
    """Validate, type and write the feed in one pass: ``out/outcome=valid`` holds
    the typed event table, ``out/outcome=quarantine`` the raw invalid lines.
    Returns the number of valid and quarantined lines, counted from the
    written table so retried tasks cannot inflate them."""
    staged = fs.staged_feed(ef.parse_event_lines(lines))
    staged.write.partitionBy("outcome").parquet(out)
    counts = {r["outcome"]: r["count"] for r in
              lines.sparkSession.read.schema(staged.schema).parquet(out).groupBy("outcome").count().collect()}
    report = {"valid": counts.get("valid", 0), "quarantined": counts.get("quarantine", 0)}
    log.info("feed ingest to %s: %s", out, report)
    return report


def event_log_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Turn the raw feed into the typed event table, quarantining invalid lines."""
    out = fresh_folder(spark, "event-log-ingest")
    ingest_feed(event_lines(spark, folder), out)
    typed, _ = fs.read_ingested(spark, out)
    return typed


def corrupt_line_count(spark: SparkSession, folder: str) -> DataFrame:
    """Feed lines and lines that are not exactly one JSON object."""
    return ef.line_counts(event_lines(spark, folder))


# DuckDB's JSON reader accepts a trailing comma before the closing brace, which
# is not JSON; such lines are excluded explicitly.
_OBJECT_LINE = ("CASE WHEN json_valid(value) AND NOT regexp_matches(value, ',\\s*}\\s*$') "
                "THEN json_type(value) = 'OBJECT' ELSE false END")

CORRUPT_LINE_COUNT_SQL = f"""
SELECT count(*) AS lines, count(*) FILTER (WHERE NOT {_OBJECT_LINE}) AS corrupt FROM event_lines
"""


def event_lines_schema_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each JSON key of the well-formed feed lines with its inferred type."""
    return ef.inferred_key_types(event_lines(spark, folder))


EVENT_LINES_SCHEMA_REPORT_SQL = f"""
WITH kv AS (
  SELECT k, json_type(value, '$."' || k || '"') AS t
  FROM (SELECT value, unnest(json_keys(value)) AS k FROM event_lines WHERE {_OBJECT_LINE}))
SELECT k AS "column",
       CASE WHEN count(*) FILTER (WHERE t <> 'NULL') = 0 THEN 'string'
            WHEN count(*) FILTER (WHERE t IN ('BIGINT', 'UBIGINT'))
                 = count(*) FILTER (WHERE t <> 'NULL') THEN 'bigint'
            WHEN count(*) FILTER (WHERE t IN ('BIGINT', 'UBIGINT', 'DOUBLE'))
                 = count(*) FILTER (WHERE t <> 'NULL') THEN 'double'
            WHEN count(*) FILTER (WHERE t = 'BOOLEAN') = count(*) FILTER (WHERE t <> 'NULL')
              THEN 'boolean'
            ELSE 'string' END AS type,
       true AS nullable
FROM kv GROUP BY k
"""


def _feed_path(folder: str) -> str:
    return table_path(folder, "event_lines")


def event_feed_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the feed as a stream into the typed event table; returns that table."""
    out = fresh_folder(spark, "event-feed-stream")
    stream = fs.read_feed_stream(spark, _feed_path(folder))
    fs.start_ingest(stream, f"{out}/table", f"{out}/checkpoint").awaitTermination()
    typed, _ = fs.read_ingested(spark, f"{out}/table")
    return typed


def plays_per_hour_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Running plays per UTC hour over the feed read as a stream; the final totals."""
    out = fresh_folder(spark, "plays-per-hour-stream")
    stream = fs.read_feed_stream(spark, _feed_path(folder))
    fs.start_plays_per_hour(stream, f"{out}/totals", f"{out}/checkpoint").awaitTermination()
    return (fs.latest_totals(spark, f"{out}/totals")
            .select(F.col("key").alias("hour"), F.col("n").alias("plays")).orderBy("hour"))


def events_per_user_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Running valid lines and latest ts per user over the feed read as a stream."""
    out = fresh_folder(spark, "events-per-user-stream")
    stream = fs.read_feed_stream(spark, _feed_path(folder))
    fs.start_events_per_user(stream, f"{out}/totals", f"{out}/checkpoint").awaitTermination()
    return fs.latest_totals(spark, f"{out}/totals").select(
        F.col("key").alias("userId"), F.col("n").alias("events"), "last_ts")


def daily_active_users_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Active users and sessions per UTC day over the feed read as a stream."""
    out = fresh_folder(spark, "daily-active-stream")
    stream = fs.read_feed_stream(spark, _feed_path(folder))
    fs.start_daily_active(stream, f"{out}/active", f"{out}/checkpoint").awaitTermination()
    return fs.daily_active(spark, f"{out}/active")


#: Events that one task of a merge compares, and the most parts it is dealt into. Up to 200 parts
#: (``spark.shuffle.sort.bypassMergeThreshold``) Spark writes rows straight to files, not through memory.
EVENTS_PER_TASK, MOST_PARTS = 200_000, 200


def merge_events(events: DataFrame, feed: DataFrame, out: str) -> dict[str, int]:
    """Write every different event of both tables once to ``out``.

    Events are the same if all event columns are equal, nulls included. Returns how many
    events only the feed had and how many repeats were left out. The written table also
    has ``known``, whether ``events`` held the event, and ``copies``, how often it came.

    Few events repeat, so grouping them before the shuffle would hold nearly all rows of a
    large file in memory. They are dealt out by their values first, in parts that follow
    the number of events. ``length`` is left out, as grouping treats 0.0 and -0.0 as equal.
    """
    columns = [f.column for f in ef.EVENT_FIELDS]
    both = (events.select(*columns, F.lit(True).alias("known"))
            .unionByName(feed.select(*columns, F.lit(False).alias("known"))))
    parts = min(max(math.ceil(both.count() / EVENTS_PER_TASK), 1), MOST_PARTS)
    dealt = both.repartition(parts, *[c for c in columns if c != "length"])
    merged = dealt.groupBy(*columns).agg(F.max("known").alias("known"), F.count(F.lit(1)).alias("copies"))
    merged.write.parquet(out)
    written = events.sparkSession.read.schema(merged.schema).parquet(out)
    report = written.agg(F.count_if(~F.col("known")).alias("added"),
                         F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("repeats")).first().asDict()
    log.info("events merged into %s: %s", out, report)
    return report


def event_log_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the feed's valid lines into the event log, quarantining the others;
    returns the merged table."""
    out = fresh_folder(spark, "event-log-merge")
    ingest_feed(event_lines(spark, folder), f"{out}/feed")
    typed, _ = fs.read_ingested(spark, f"{out}/feed")
    merge_events(user_log(spark, folder), typed, f"{out}/merged")
    return spark.read.parquet(f"{out}/merged").drop("known", "copies")


def sessions_by_gap_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Listening sessions per user over the feed read as a stream; 30 idle minutes end one."""
    out = fresh_folder(spark, "sessions-stream")
    stream = fs.read_feed_stream(spark, _feed_path(folder))
    fs.start_sessions(stream, f"{out}/sessions", f"{out}/checkpoint").awaitTermination()
    return fs.latest_sessions(spark, f"{out}/sessions")


def tier_at_feed_event(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid feed line with the account tier that the event log last recorded for its user.

    Shows events whose own tier disagrees. Of several tiers at one time the log's greatest text counts.
    """
    out = fresh_folder(spark, "tier-at-feed-event")
    ingest_feed(event_lines(spark, folder), out)
    typed, _ = fs.read_ingested(spark, out)
    tiers = clean_log(user_log(spark, folder)).groupBy("userId", "ts").agg(F.max("level").alias("level"))
    events = typed.select("line_id", "userId", "ts", "level")
    return with_latest(events, tiers, "userId", "ts", "level", ("log_ts", "log_level"))


def user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Write a table of users with their latest known details from the event log, then update it with the feed.

    The update reads the written table and the feed's events, not the log.
    """
    out = fresh_folder(spark, "user-profiles")
    users.latest_details(clean_log(user_log(spark, folder))).write.parquet(f"{out}/from-log")
    ingest_feed(event_lines(spark, folder), f"{out}/feed")
    typed, _ = fs.read_ingested(spark, f"{out}/feed")
    known = spark.read.parquet(f"{out}/from-log")
    users.merge_details(known, users.latest_details(clean_log(typed))).write.parquet(f"{out}/updated")
    return users.profiles(spark.read.parquet(f"{out}/updated"))


def quarantined_line_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Recover the events of quarantined lines that can be read without guessing.

    Writes the recovered events and the lines that stay in quarantine, and logs how many there are of each.
    """
    out = fresh_folder(spark, "line-recovery")
    ingest_feed(event_lines(spark, folder), f"{out}/feed")
    _, invalid = fs.read_ingested(spark, f"{out}/feed")
    sorted_out = recover_lines(invalid)
    sorted_out.write.partitionBy("outcome").parquet(f"{out}/sorted")
    written = spark.read.schema(sorted_out.schema).parquet(f"{out}/sorted")
    recovered = F.col("outcome") == "recovered"
    report = written.where(F.col("position") == 0).agg(
        F.count_if(recovered).alias("recovered"), F.count_if(~recovered).alias("remaining")).first()
    log.info("quarantined lines: %d recovered, %d remain", report["recovered"], report["remaining"])
    return written.where(recovered).drop("value", "outcome")
