"""Continuous ingest and running counts over the JSON event feed.

The feed is a landing folder of Parquet files with one delivered line per row
(``line_id``, ``received_at``, ``value``). Every job here keeps its progress
(and state, where it has any) in a checkpoint folder and writes to a file sink,
whose commit log makes each micro-batch land exactly once: stopping and
restarting a job with the same checkpoint resumes where it stopped, without
loss and without duplicate rows. No watermark is set, so lines that arrive
long after their event time are still counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cadence.functions.time import hour_of_day
from cadence.operators.events import DAY_MS, FIRST_TS, LAST_TS
from cadence.sources import event_feed as ef

FEED_SCHEMA = "line_id bigint, received_at timestamp, value string"
#: Files of one micro-batch, so that a backlog is worked off in steps.
FILES_PER_TRIGGER = 1000


def _stream_path(path: str) -> str:
    """A file stream source needs a folder or a glob, not a single file. The
    last path component is written as a glob matching only itself, which
    works for a landing folder and for one file alike."""
    parent, slash, name = path.rstrip("/").rpartition("/")
    return f"{parent}{slash}[{name[0]}]{name[1:]}"


def read_feed_stream(spark: SparkSession, path: str,
                     max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """The feed as a streaming DataFrame with a declared schema (no inference)."""
    reader = spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(_stream_path(path))


def staged_feed(parsed: DataFrame) -> DataFrame:
    """Typed columns, the raw value (kept only for invalid lines) and an outcome
    partition column: ``valid`` or ``quarantine``."""
    outcome = F.when(F.col("valid"), F.lit("valid")).otherwise(F.lit("quarantine"))
    raw = F.when(F.col("valid"), F.lit(None).cast("string")).otherwise(F.col("value"))
    return parsed.select(*ef.EVENT_COLUMNS, raw.alias("value"), outcome.alias("outcome"))


def start_ingest(lines: DataFrame, out: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Parse the streaming feed and append typed and quarantined lines to ``out``
    (partitioned by outcome) through the exactly-once file sink."""
    writer = (staged_feed(ef.parse_event_lines(lines)).writeStream.format("parquet")
              .partitionBy("outcome").option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(out)


def read_ingested(spark: SparkSession, out: str) -> tuple[DataFrame, DataFrame]:
    """The typed event table and the quarantine table written by :func:`start_ingest`."""
    schema = staged_feed(ef.parse_event_lines(spark.createDataFrame([], FEED_SCHEMA))).schema
    table = spark.read.schema(schema).parquet(out)
    typed = table.where(F.col("outcome") == F.lit("valid")).select(*ef.EVENT_COLUMNS)
    bad = table.where(F.col("outcome") == F.lit("quarantine")).select(
        "line_id", "received_at", "value")
    return typed, bad


# ---- running counts -----------------------------------------------------------

def _batch_counter():
    """Count the rows and take the greatest ``ts`` of every key in each Arrow batch, so
    that the shuffle carries a row per key and batch however often a key occurs.

    Like the functions below, it is a closure, which is shipped to Python workers by value:
    they need not import this package.
    """
    def count_in_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pa.Table.from_batches([batch]).group_by("key").aggregate([([], "count_all"), ("ts", "max")])
            yield from counts.select(["key", "count_all", "ts_max"]).rename_columns(["key", "n", "last_ts"]).to_batches()
    return count_in_batch


def _running_total():
    """State function: add this micro-batch's counts of one key to its stored count, keep
    the greatest ``ts`` and emit both. Times come as text, as pandas
    would round large integers beside a null."""
    def add_counts(key: tuple, batches: Iterator[pd.DataFrame],
                   state: GroupState) -> Iterator[pd.DataFrame]:
        total, latest = state.get if state.exists else (0, None)
        for batch in batches:
            total += int(batch["n"].sum())
            times = [int(t) for t in batch["last_ts"].dropna()]
            latest = max(times if latest is None else [latest, *times], default=None)
        state.update((total, latest))
        yield pd.DataFrame({"key": [key[0]], "n": [total], "last_ts": pd.array([latest], dtype="Int64")})
    return add_counts


def _start_totals(events: DataFrame, out: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Running totals of ``events`` (key, ts); each micro-batch appends those of the keys it touched."""
    kind = events.schema["key"].dataType.simpleString()
    counted = (events.mapInArrow(_batch_counter(), f"key {kind}, n bigint, last_ts bigint")
               .withColumn("last_ts", F.col("last_ts").cast("string")))
    totals = counted.groupBy("key").applyInPandasWithState(
        _running_total(), f"key {kind}, n bigint, last_ts bigint", "n bigint, last_ts bigint", "append",
        GroupStateTimeout.NoTimeout)
    return _start_file_sink(totals, out, checkpoint, available_now)


def start_plays_per_hour(lines: DataFrame, out: str, checkpoint: str, page: str = "NextSong",
                         available_now: bool = True) -> StreamingQuery:
    """Running plays per UTC hour of day over valid lines."""
    plays = ef.typed_events(ef.parse_event_lines(lines)).where(F.col("page") == F.lit(page))
    return _start_totals(plays.select(hour_of_day("ts").alias("key"), "ts"), out, checkpoint, available_now)


def start_events_per_user(lines: DataFrame, out: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Running valid lines and greatest ts per user id ('' and null are users)."""
    events = ef.typed_events(ef.parse_event_lines(lines))
    return _start_totals(events.select(F.col("userId").alias("key"), "ts"), out, checkpoint, available_now)


ACTIVE_SCHEMA = "day date, kind string, id string"


def _batch_distinct():
    """Drop repeated rows within each Arrow batch before the shuffle."""
    def distinct_in_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.Table.from_batches([batch]).group_by(batch.schema.names).aggregate([]).to_batches()
    return distinct_in_batch


def start_daily_active(lines: DataFrame, out: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Append every user and session once for each UTC day on which it is active.

    Lines without a user, session or time, or with a time outside the years 1 to 9999,
    are left out. Days stay open for late lines, so the state keeps one entry per row written.
    """
    events = ef.typed_events(ef.parse_event_lines(lines)).where(
        (F.col("userId") != F.lit("")) & F.col("sessionId").isNotNull() & F.col("ts").between(FIRST_TS, LAST_TS))
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("ts") / F.lit(DAY_MS)).cast("int"))
    active = F.inline(F.array(
        F.struct(F.lit("user").alias("kind"), F.col("userId").alias("id")),
        F.struct(F.lit("session").alias("kind"), F.col("sessionId").cast("string").alias("id"))))
    seen = events.select(day.alias("day"), active).mapInArrow(_batch_distinct(), ACTIVE_SCHEMA)
    return _start_file_sink(seen.dropDuplicates(["day", "kind", "id"]), out, checkpoint, available_now)


def daily_active(spark: SparkSession, out: str) -> DataFrame:
    """Users and sessions per day from what :func:`start_daily_active` wrote."""
    return spark.read.schema(ACTIVE_SCHEMA).parquet(out).groupBy("day").agg(
        F.count_if(F.col("kind") == "user").alias("users"), F.count_if(F.col("kind") == "session").alias("sessions"))


# ---- sessions -------------------------------------------------------------------

#: Idle time that ends a session.
IDLE_MS = 1_800_000
SESSION_SCHEMA = "userId string, start_ts bigint, end_ts bigint, events bigint, plays bigint"


def _batch_sessions(idle_ms: int):
    """Reduce each Arrow batch (userId, ts, plays) to the sessions that its rows form on their own."""
    def sessions_in_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pandas().sort_values(["userId", "ts"])
            starts = (rows["userId"] != rows["userId"].shift()) | (rows["ts"].diff() > idle_ms)
            found = rows.groupby(starts.cumsum()).agg(
                userId=("userId", "first"), start_ts=("ts", "min"), end_ts=("ts", "max"), events=("ts", "size"), plays=("plays", "sum"))
            yield pa.RecordBatch.from_pandas(found, preserve_index=False)
    return sessions_in_batch


def _merged_sessions(idle_ms: int):
    """State function: join a user's new sessions with the stored ones where the gap is short enough.

    Emits the sessions that changed, and those that became part of an earlier one as ``gone``.
    """
    def merge(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known = list(zip(*state.get)) if state.exists else []
        fresh = [tuple(map(int, row)) for batch in batches
                 for row in batch[["start_ts", "end_ts", "events", "plays"]].itertuples(index=False)]
        merged: list[tuple[int, ...]] = []
        for start, end, events, plays in sorted(known + fresh):
            if merged and start - merged[-1][1] <= idle_ms:
                first, last, n, songs = merged.pop()
                start, end, events, plays = first, max(last, end), n + events, songs + plays
            merged.append((start, end, events, plays))
        state.update(tuple(map(list, zip(*merged))))
        starts, before = {session[0] for session in merged}, set(known)
        rows = [(key[0], *session, False) for session in merged if session not in before]
        rows += [(key[0], *session, True) for session in known if session[0] not in starts]
        yield pd.DataFrame(rows, columns=["userId", "start_ts", "end_ts", "events", "plays", "gone"])
    return merge


def start_sessions(lines: DataFrame, out: str, checkpoint: str, idle_ms: int = IDLE_MS, page: str = "NextSong",
                   available_now: bool = True) -> StreamingQuery:
    """Append each user's sessions, which end after ``idle_ms`` without an event, as they change.

    Late lines may lengthen a session or join two, so sessions stay open: the state has four numbers for
    each. Lines form sessions within their Arrow batch first, so a user with a third of the feed sends few rows.
    Lines without a user or time, or with a time outside the years 1 to 9999, are left out.
    """
    events = ef.typed_events(ef.parse_event_lines(lines)).where(
        (F.col("userId") != F.lit("")) & F.col("ts").between(FIRST_TS, LAST_TS))
    played = F.coalesce((F.col("page") == F.lit(page)).cast("bigint"), F.lit(0).cast("bigint"))
    parts = events.select("userId", "ts", played.alias("plays")).mapInArrow(_batch_sessions(idle_ms), SESSION_SCHEMA)
    state = ", ".join(f"{name} array<bigint>" for name in ("starts", "ends", "events", "plays"))
    sessions = parts.groupBy("userId").applyInPandasWithState(
        _merged_sessions(idle_ms), f"{SESSION_SCHEMA}, gone boolean", state, "append", GroupStateTimeout.NoTimeout)
    return _start_file_sink(sessions, out, checkpoint, available_now)


def latest_sessions(spark: SparkSession, out: str) -> DataFrame:
    """The sessions as they are now, from what :func:`start_sessions` wrote.

    Sessions with one start only grow, until they may be gone, so the greatest row of each start is its last.
    """
    rows = spark.read.schema(f"{SESSION_SCHEMA}, gone boolean").parquet(out)
    return (rows.groupBy("userId", "start_ts").agg(F.max(F.struct("gone", "end_ts", "events", "plays")).alias("last"))
            .where(~F.col("last.gone")).select("userId", "start_ts", "last.end_ts", "last.events", "last.plays"))


def _start_file_sink(totals: DataFrame, out: str, checkpoint: str,
                     available_now: bool) -> StreamingQuery:
    writer = totals.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(out)


def compact_totals(spark: SparkSession, out: str, dest: str) -> None:
    """Maintenance: write only the latest total of every key of the running totals in
    ``out`` to the new folder ``dest``. Readers can use ``dest`` in place of ``out`` for
    everything up to now; the stream keeps appending to ``out``."""
    latest_totals(spark, out).write.mode("errorifexists").parquet(dest)


def latest_totals(spark: SparkSession, out: str) -> DataFrame:
    """The final total per key from the appended running totals: the largest, as
    counts only grow."""
    return spark.read.parquet(out).groupBy("key").agg(F.max("n").alias("n"), F.max("last_ts").alias("last_ts"))


def main(argv: list[str] | None = None) -> int:
    """Run the feed ingest (and optionally the running counts) as a
    long-running stream, or once over what has arrived with ``--once``."""
    import argparse

    parser = argparse.ArgumentParser(description="Ingest the JSON event feed as a stream.")
    parser.add_argument("--feed", required=True, help="landing folder of feed Parquet files")
    parser.add_argument("--out", required=True, help="folder for tables and checkpoints")
    parser.add_argument("--once", action="store_true", help="process what has arrived, then stop")
    parser.add_argument("--counts", action="store_true", help="also keep the running counts")
    parser.add_argument("--max-files-per-trigger", type=int, default=FILES_PER_TRIGGER)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("cadence-feed-stream").getOrCreate()
    queries = [start_ingest(read_feed_stream(spark, args.feed, args.max_files_per_trigger),
                            f"{args.out}/events", f"{args.out}/checkpoints/events",
                            available_now=args.once)]
    if args.counts:
        for name, start in (("plays_per_hour", start_plays_per_hour),
                            ("events_per_user", start_events_per_user)):
            queries.append(start(read_feed_stream(spark, args.feed, args.max_files_per_trigger),
                                 f"{args.out}/{name}", f"{args.out}/checkpoints/{name}",
                                 available_now=args.once))
    for query in queries:
        query.awaitTermination()
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
