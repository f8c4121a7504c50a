"""Event-log analytics: cleaning, per-hour and per-user counts, top artists
and downgrade phases.

Every operator takes the event log as a DataFrame with the column names of the
service's log (``userId``, ``sessionId``, ``ts`` in epoch milliseconds, ``page``,
``artist``, ``song``, ``level`` ...) and returns a DataFrame. Aggregations rely
on Spark's partial (map-side) aggregation, so a user or artist holding a large
share of the rows is collapsed before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from cadence.functions.flags import event_flag
from cadence.functions.time import MS_PER_HOUR, hour_of_day
from cadence.operators.tables import to_number

PLAY_PAGE = "NextSong"
DOWNGRADE_PAGE = "Submit Downgrade"


# ---- cleaning -------------------------------------------------------------

def drop_null_keys(log: DataFrame, subset: Sequence[str] = ("userId", "sessionId"),
                   how: str = "any") -> DataFrame:
    """Drop rows in which any (or all) of ``subset`` is null; ``""`` survives."""
    return log.dropna(how=how, subset=list(subset))


def drop_empty_users(log: DataFrame, user: str = "userId") -> DataFrame:
    """Drop rows whose user id is the empty string (a blank id is kept)."""
    return log.where(F.col(user) != F.lit(""))


def clean_log(log: DataFrame) -> DataFrame:
    """Drop rows with a null user or session, then rows with an empty user id."""
    return drop_empty_users(drop_null_keys(log))


def cleaning_counts(log: DataFrame) -> DataFrame:
    """Row counts before cleaning and after each step, in one pass.

    Columns: raw_rows, after_null_keys, after_empty_users.
    """
    keys_ok = F.col("userId").isNotNull() & F.col("sessionId").isNotNull()
    return log.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(keys_ok).alias("after_null_keys"),
        F.count_if(keys_ok & (F.col("userId") != F.lit(""))).alias("after_empty_users"),
    )


# ---- selections -------------------------------------------------------------

def filter_page(log: DataFrame, page: str = DOWNGRADE_PAGE) -> DataFrame:
    """Whole rows whose page equals ``page`` exactly."""
    return log.where(F.col("page") == F.lit(page))


def user_rows(log: DataFrame, user: str,
              columns: Sequence[str] = ("userId", "firstname", "lastname", "level", "page", "song")
              ) -> DataFrame:
    """The chosen columns of every row of one user (compared exactly as text)."""
    return log.where(F.col("userId") == F.lit(user)).select(*columns)


def with_hour(log: DataFrame, tz: str = "UTC", ts: str = "ts", name: str = "hour") -> DataFrame:
    """Add the hour of day of ``ts`` in ``tz``."""
    return log.withColumn(name, hour_of_day(ts, tz))


# ---- per-hour counts --------------------------------------------------------

def plays_per_hour(log: DataFrame, page: str = PLAY_PAGE, tz: str = "UTC",
                   count_col: Column | None = None, name: str = "plays") -> DataFrame:
    """Rows of ``page`` per hour of day, in hour order; hours without rows are absent.

    ``count_col`` counts only its non-null values instead of rows.
    """
    counted = F.count(F.lit(1)) if count_col is None else F.count(count_col)
    return (log.where(F.col("page") == F.lit(page))
            .groupBy(hour_of_day("ts", tz).alias("hour"))
            .agg(counted.alias(name))
            .orderBy("hour"))


def plays_per_hour_by_level(log: DataFrame, page: str = PLAY_PAGE, tz: str = "UTC") -> DataFrame:
    """Play rows per (hour of day, account tier at the event); null tier is a group."""
    return (log.where(F.col("page") == F.lit(page))
            .groupBy(hour_of_day("ts", tz).alias("hour"), F.col("level"))
            .agg(F.count(F.lit(1)).alias("plays"))
            .orderBy("hour", "level"))


# ---- per-user counts --------------------------------------------------------

def events_per_user(log: DataFrame) -> DataFrame:
    """Rows with a non-null page per user id; ``""`` and null are groups too."""
    return log.groupBy("userId").agg(F.count("page").alias("events"))


def avg_hour_per_user(log: DataFrame, tz: str = "UTC") -> DataFrame:
    """Arithmetic (not circular) mean hour of day of each user's rows."""
    return log.groupBy("userId").agg(F.avg(hour_of_day("ts", tz).cast("double")).alias("avg_hour"))


def distinct_users_where(log: DataFrame, condition: Column) -> DataFrame:
    """Exact number of distinct non-null user ids among rows meeting ``condition``."""
    return log.where(condition).agg(F.count_distinct("userId").alias("users"))


def approx_distinct_users(log: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null user ids, in fixed memory.

    With the default relative standard deviation of 2 %, the estimate stays far
    inside a 10 % error, and small counts are exact (sparse HLL++ registers).
    """
    return log.agg(F.approx_count_distinct("userId", rsd).alias("users"))


def user_activity(log: DataFrame) -> DataFrame:
    """Per user: events, plays, downgrades, first and last event time."""
    return log.groupBy("userId").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("page") == F.lit(PLAY_PAGE)).alias("plays"),
        F.count_if(F.col("page") == F.lit(DOWNGRADE_PAGE)).alias("downgrades"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def session_summary(log: DataFrame) -> DataFrame:
    """Per (user, session): events, plays, first and last ts and the span in
    milliseconds between them. Partially aggregated, so a long session or a
    heavy user collapses map-side."""
    return (log.groupBy("userId", "sessionId").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("page") == F.lit(PLAY_PAGE)).alias("plays"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"))
        .withColumn("duration_ms", F.col("last_ts") - F.col("first_ts")))


CANCEL_PAGE = "Cancellation Confirmation"


def churn_labels(log: DataFrame, page: str = CANCEL_PAGE) -> DataFrame:
    """Per user: churned (any row of ``page``), the latest ts and the account
    tier at it (several rows at that ts: the greatest tier text).

    The log is first hash-aggregated per user and tier; the maximum over (ts, level)
    pairs, which needs a sort, then reads only that small table.
    """
    tiers = log.groupBy("userId", "level").agg(
        F.max("ts").alias("ts"), F.max(F.col("page") == F.lit(page)).alias("left"))
    latest = F.max(F.struct(F.col("ts"), F.col("level")))
    return (tiers.groupBy("userId")
            .agg(F.max("left").alias("churned"), latest.alias("_latest"))
            .select("userId", F.coalesce(F.col("churned"), F.lit(False)).alias("churned"),
                    F.col("_latest.level").alias("last_level"),
                    F.col("_latest.ts").alias("last_ts")))


def level_changes(log: DataFrame, bucket_ms: int = 60_000) -> DataFrame:
    """Each user's changes of account tier: userId, ts, from_level, to_level.

    Rows of one user with the same ``ts`` are one moment with the greatest tier text. A
    change is a moment whose tier differs from the user's moment before it. Rows without a
    time or tier are left out.

    A first window per user and time bucket keeps only each bucket's first moment and the
    moments that differ from the one before. The window over a user's whole history
    then reads only these, so no task holds all rows of a heavy user.
    """
    moments = (log.where(F.col("ts").isNotNull() & F.col("level").isNotNull())
               .groupBy("userId", "ts").agg(F.max("level").alias("level")))
    within = Window.partitionBy("userId", F.floor(F.col("ts") / F.lit(bucket_ms))).orderBy("ts")
    steps = (moments.withColumn("before", F.lag("level").over(within))
             .where(F.col("before").isNull() | (F.col("before") != F.col("level"))))
    before = F.lag("level").over(Window.partitionBy("userId").orderBy("ts"))
    return (steps.select("userId", "ts", before.alias("from_level"), F.col("level").alias("to_level"))
            .where(F.col("from_level") != F.col("to_level")))


DAY_MS = 86_400_000
# Epoch milliseconds of the first and the last moment of the years 1 to 9999 in UTC.
FIRST_TS, LAST_TS = -62_135_596_800_000, 253_402_300_799_999


def weekly_retention(log: DataFrame) -> DataFrame:
    """Active users per cohort and week: cohort_week, week, users, share of the cohort.

    A user's cohort is the first week, from Monday 00:00 UTC, with any of their events. Events
    outside the years 1 to 9999 are left out. The log is first reduced to one row per
    user and week.
    """
    # 1970-01-01 was a Thursday: Mondays lie three days before multiples of seven.
    since_monday = F.pmod(F.col("ts") + F.lit(3 * DAY_MS), F.lit(7 * DAY_MS))
    monday = ((F.col("ts") - since_monday) / F.lit(DAY_MS)).cast("int")
    active = log.where(F.col("ts").between(FIRST_TS, LAST_TS)).select("userId", monday.alias("monday")).distinct()
    weeks = (active.withColumn("start", F.min("monday").over(Window.partitionBy("userId")))
             .groupBy("start", "monday").agg(F.count(F.lit(1)).alias("users")))
    cohort = F.max(F.when(F.col("monday") == F.col("start"), F.col("users"))).over(Window.partitionBy("start"))
    return weeks.select(
        F.date_add(F.lit("1970-01-01").cast("date"), F.col("start")).alias("cohort_week"),
        ((F.col("monday") - F.col("start")) / 7).cast("int").alias("week"), "users",
        (F.col("users") / cohort).alias("share"))


def listening_time(text_log: DataFrame) -> DataFrame:
    """Plays, seconds and latest ts per user of a log whose columns are all text.

    Lengths and times that are not numbers count as missing. Users are in the order of their
    ids' numeric value, after ids that are not made of digits only.
    """
    digits = F.when(F.col("userId").rlike(r"^[0-9]+\z"), F.regexp_replace("userId", "^0+", ""))
    return (text_log.where(F.col("page") == F.lit(PLAY_PAGE)).groupBy("userId")
            .agg(F.count(F.lit(1)).alias("plays"), F.sum(to_number("length")).alias("seconds"),
                 F.max(to_number("ts", "bigint")).alias("last_ts"))
            .orderBy(F.length(digits).asc_nulls_first(), digits.asc_nulls_first()))


# ---- pages ------------------------------------------------------------------

def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``columns``; null is one value."""
    return df.select(*columns).distinct()


def page_visits(log: DataFrame, user: str = "") -> DataFrame:
    """Rows per page for one user id (exact match; null users never match)."""
    return (log.where(F.col("userId") == F.lit(user))
            .groupBy("page").agg(F.count(F.lit(1)).alias("visits")))


def unvisited_pages(log: DataFrame, user: str = "") -> DataFrame:
    """Non-null pages present in the log that ``user`` never visited, from one pass."""
    visited = F.max(F.col("userId").eqNullSafe(F.lit(user)))
    return (log.where(F.col("page").isNotNull()).groupBy("page").agg(visited.alias("visited"))
            .where(~F.col("visited")).select("page"))


# ---- top-k ------------------------------------------------------------------

def top_by_count(df: DataFrame, key: str, k: int, count_name: str = "count",
                 rank_name: str | None = None) -> DataFrame:
    """The ``k`` most frequent non-null values of ``key``, ties broken by the value.

    Counting is a partially aggregated group-by; the cut is a bounded top-k
    (``TakeOrderedAndProject``), so no full sort of the counts is needed. With
    ``rank_name`` a 1-based rank is attached to the at most ``k`` rows.
    """
    counts = (df.where(F.col(key).isNotNull()).groupBy(key)
              .agg(F.count(F.lit(1)).alias(count_name)))
    top = counts.orderBy(F.desc(count_name), F.asc(key)).limit(k)
    if rank_name is None:
        return top
    # the window only ever sees the k rows that survived the cut
    order = Window.orderBy(F.desc(count_name), F.asc(key))
    return top.select(F.row_number().over(order).cast("int").alias(rank_name), key, count_name)


def top_artists(log: DataFrame, k: int = 1, page: str = PLAY_PAGE,
                with_rank: bool = False) -> DataFrame:
    """Most played artists over ``page`` rows; null artists never win."""
    plays = log.where(F.col("page") == F.lit(page))
    return top_by_count(plays, "artist", k, "plays", "rank" if with_rank else None)


# ---- downgrade phases -------------------------------------------------------

def with_phase(log: DataFrame, flag: str = "downgraded", user: str = "userId", ts: str = "ts",
               bucket_ms: int = MS_PER_HOUR) -> DataFrame:
    """Add ``phase``: for each row, the sum of ``flag`` over the same user's rows
    whose ``ts`` is at or after this row's ``ts`` (ties included).

    The plain form is ``sum(flag)`` over a window partitioned by user and ordered
    by descending time with a RANGE frame. That puts all of one user's rows in
    one task, which fails when one user holds a large share of the log. Here the
    time line is cut into ``bucket_ms`` buckets instead:

    * per (user, bucket) the flags are summed (partial aggregation, so a hot user
      is collapsed map-side), and a window over those small per-bucket rows gives
      each bucket the flags of the user's *later* buckets;
    * these totals join the log as further rows, one per (user, bucket). A RANGE
      window partitioned by (user, bucket) meets the total first, then adds the
      flags at or after the row inside its bucket.

    So the log is shuffled and sorted once, and a user's rows are spread over as
    many tasks as they have buckets. The totals are shuffled besides, so a bucket
    should hold several events of a session: with buckets of a minute there are
    nearly as many totals as events.

    User ids must be non-null (the cleaned log guarantees it). A row with a null
    ``ts`` sorts after every time, as in the descending window, so its phase
    counts all of the user's flags.
    """
    null_bucket = F.lit(-(2 ** 63)).cast("bigint")
    bucket = F.coalesce(F.floor(F.col(ts) / F.lit(bucket_ms)).cast("bigint"), null_bucket)
    keyed = log.withColumn("_bucket", bucket)
    per_bucket = keyed.groupBy(user, "_bucket").agg(F.sum(flag).alias("_bucket_flags"))
    later = Window.partitionBy(user).orderBy(F.col("_bucket").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    totals = per_bucket.select(
        user, "_bucket",
        F.coalesce(F.sum("_bucket_flags").over(later), F.lit(0)).alias("_later_flags"))
    is_event = F.col("_later_flags").isNull()
    within = Window.partitionBy(user, "_bucket").orderBy(is_event, F.col(ts).desc()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    phase = F.when(F.col(user).isNotNull(), F.sum(F.coalesce("_later_flags", flag)).over(within))
    return (keyed.unionByName(totals, allowMissingColumns=True).withColumn("phase", phase.cast("bigint"))
            .where(is_event).drop("_bucket", "_later_flags"))


def enrich_log(clean: DataFrame, tz: str = "UTC", page: str = DOWNGRADE_PAGE) -> DataFrame:
    """Cleaned log plus hour, downgraded flag and downgrade phase, in the log's column order."""
    base_cols = clean.columns
    flagged = clean.withColumns({"hour": hour_of_day("ts", tz),
                                 "downgraded": event_flag("page", page)})
    return with_phase(flagged).select(*base_cols, "hour", "downgraded", "phase")


def phase_summary(enriched: DataFrame) -> DataFrame:
    """Per (user, phase): rows, first and last ts."""
    return enriched.groupBy("userId", "phase").agg(
        F.count(F.lit(1)).alias("events"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
