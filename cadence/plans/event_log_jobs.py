"""Jobs over the music service's event log (table ``user_log``)."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from cadence.functions.time import hour_of_day
from cadence.operators import artists, churn, events as ev, hours, paths, recommend, users
from cadence.operators.profile import column_statistics, describe_columns, schema_report
from cadence.session import fresh_folder
from cadence.sources.csv_files import read_csv_text, write_csv
from cadence.sources.tables import user_log

log = logging.getLogger(__name__)

# Hour of day in UTC of epoch milliseconds, as DuckDB SQL.
_HOUR = "CAST(((ts // 3600000) % 24 + 24) % 24 AS INTEGER)"


def plays_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Song plays (``NextSong`` rows, with or without a song) per UTC hour of day."""
    return ev.plays_per_hour(user_log(spark, folder))


PLAYS_PER_HOUR_SQL = f"""
SELECT {_HOUR} AS hour, count(*) AS plays
FROM user_log WHERE page = 'NextSong'
GROUP BY 1 ORDER BY 1
"""


def songs_per_hour_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Plays that name a song, per UTC hour of day, written as Spark SQL."""
    return spark.sql(
        """
        SELECT CAST(pmod(floor(ts / 3600000), 24) AS INT) AS hour, count(song) AS SongCounts
        FROM {log}
        WHERE page = 'NextSong'
        GROUP BY hour
        ORDER BY hour
        """,
        log=user_log(spark, folder),
    )


SONGS_PER_HOUR_SQL = f"""
SELECT {_HOUR} AS hour, count(song) AS SongCounts
FROM user_log WHERE page = 'NextSong'
GROUP BY 1 ORDER BY 1
"""


def songs_per_hour_registered_udf(spark: SparkSession, folder: str) -> DataFrame:
    """Songs per hour in SQL, with the hour computed by a Python function
    registered as a SQL function and used as the group key: the extension
    point for callers' own functions. Equals :func:`songs_per_hour_sql`."""
    from cadence.operators.udfs import register_sql_function

    def utc_hour(ms):
        return None if ms is None else (ms // 3_600_000) % 24

    register_sql_function(spark, "utc_hour", utc_hour, "int")
    return spark.sql(
        """
        SELECT utc_hour(ts) AS hour, count(song) AS SongCounts
        FROM {log} WHERE page = 'NextSong'
        GROUP BY hour ORDER BY hour
        """,
        log=user_log(spark, folder))


def hourly_plays_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Plays per UTC hour of day and account tier at the event."""
    return ev.plays_per_hour_by_level(user_log(spark, folder))


HOURLY_PLAYS_BY_LEVEL_SQL = f"""
SELECT {_HOUR} AS hour, level, count(*) AS plays
FROM user_log WHERE page = 'NextSong'
GROUP BY 1, 2
"""


def hour_of_day_events(spark: SparkSession, folder: str, tz: str = "Europe/Berlin") -> DataFrame:
    """Every raw event with its hour of day as a wall clock in ``tz``."""
    return user_log(spark, folder).select("userId", "ts", "page", hour_of_day("ts", tz).alias("hour"))


HOUR_OF_DAY_EVENTS_SQL = """
SELECT userId, ts, page,
       CAST(hour(timezone('Europe/Berlin', make_timestamptz(ts * 1000))) AS INTEGER) AS hour
FROM user_log
"""


def events_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with a page per user id, the empty and the null user included."""
    return ev.events_per_user(user_log(spark, folder))


EVENTS_PER_USER_SQL = """
SELECT userId, count(page) AS events FROM user_log GROUP BY userId
"""


def avg_hour_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Mean UTC hour of day of each user's rows."""
    return ev.avg_hour_per_user(user_log(spark, folder))


AVG_HOUR_PER_USER_SQL = f"""
SELECT userId, avg({_HOUR}) AS avg_hour FROM user_log GROUP BY userId
"""


def female_user_count(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users with at least one row marked female (raw log)."""
    return ev.distinct_users_where(user_log(spark, folder), F.col("gender") == F.lit("F"))


FEMALE_USER_COUNT_SQL = """
SELECT count(DISTINCT userId) AS users FROM user_log WHERE gender = 'F'
"""


def approx_distinct_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct user ids (HyperLogLog++), in fixed memory."""
    return ev.approx_distinct_users(user_log(spark, folder))


def pages_of_empty_user(spark: SparkSession, folder: str, user: str = "") -> DataFrame:
    """Pages the given user id (default: the empty id) visited, and how often."""
    return ev.page_visits(user_log(spark, folder), user)


PAGES_OF_EMPTY_USER_SQL = """
SELECT page, count(*) AS visits FROM user_log WHERE userId = '' GROUP BY page
"""


def unvisited_pages_empty_user(spark: SparkSession, folder: str, user: str = "") -> DataFrame:
    """Pages in the log that the given user id (default: empty) never visited."""
    return ev.unvisited_pages(user_log(spark, folder), user)


UNVISITED_PAGES_EMPTY_USER_SQL = """
SELECT DISTINCT page FROM user_log WHERE page IS NOT NULL
EXCEPT
SELECT DISTINCT page FROM user_log WHERE userId = ''
"""


def top_artist(spark: SparkSession, folder: str) -> DataFrame:
    """The most played artist (ties: least name) and its plays."""
    return ev.top_artists(user_log(spark, folder), k=1)


TOP_ARTIST_SQL = """
SELECT artist, count(*) AS plays FROM user_log
WHERE page = 'NextSong' AND artist IS NOT NULL
GROUP BY artist ORDER BY plays DESC, artist ASC LIMIT 1
"""


def top_artists_k(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most played artists with 1-based rank."""
    return ev.top_artists(user_log(spark, folder), k=k, with_rank=True)


TOP_ARTISTS_K_SQL = """
SELECT CAST(row_number() OVER (ORDER BY plays DESC, artist ASC) AS INTEGER) AS rank, artist, plays
FROM (SELECT artist, count(*) AS plays FROM user_log
      WHERE page = 'NextSong' AND artist IS NOT NULL GROUP BY artist)
ORDER BY plays DESC, artist ASC LIMIT 10
"""


def cleaning_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows before cleaning, after dropping null keys, after dropping empty users."""
    return ev.cleaning_counts(user_log(spark, folder))


CLEANING_ROW_COUNTS_SQL = """
SELECT count(*) AS raw_rows,
       count(*) FILTER (WHERE userId IS NOT NULL AND sessionId IS NOT NULL) AS after_null_keys,
       count(*) FILTER (WHERE userId IS NOT NULL AND sessionId IS NOT NULL AND userId <> '')
         AS after_empty_users
FROM user_log
"""


def event_log_preview(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    """Any ``n`` rows of the log, all columns."""
    return user_log(spark, folder).limit(n)


def distinct_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct page kind, in descending code point order."""
    return ev.distinct_values(user_log(spark, folder), ["page"]).orderBy(F.desc("page"))


DISTINCT_PAGES_SQL = """
SELECT DISTINCT page FROM user_log ORDER BY page DESC
"""


def distinct_clean_users(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct user ids after dropping null keys, sorted as text ('' first)."""
    kept = ev.drop_null_keys(user_log(spark, folder))
    return ev.distinct_values(kept, ["userId"]).orderBy("userId")


DISTINCT_CLEAN_USERS_SQL = """
SELECT DISTINCT userId FROM user_log
WHERE userId IS NOT NULL AND sessionId IS NOT NULL ORDER BY userId
"""


def user_events(spark: SparkSession, folder: str, user: str = "77") -> DataFrame:
    """All rows of one user: userId, firstname, lastname, level, page, song."""
    return ev.user_rows(user_log(spark, folder), user)


USER_EVENTS_SQL = """
SELECT userId, firstname, lastname, level, page, song FROM user_log WHERE userId = '77'
"""


def downgrade_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every downgrade submission of the cleaned log, all columns."""
    return ev.filter_page(ev.clean_log(user_log(spark, folder)), ev.DOWNGRADE_PAGE)


_CLEAN = "userId IS NOT NULL AND sessionId IS NOT NULL AND userId <> ''"

DOWNGRADE_EVENTS_SQL = f"""
SELECT * FROM user_log WHERE {_CLEAN} AND page = 'Submit Downgrade'
"""


def user_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per cleaned user: events, plays, downgrades, first and last ts."""
    return ev.user_activity(ev.clean_log(user_log(spark, folder)))


USER_ACTIVITY_SUMMARY_SQL = f"""
SELECT userId, count(*) AS events,
       count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(*) FILTER (WHERE page = 'Submit Downgrade') AS downgrades,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM user_log WHERE {_CLEAN} GROUP BY userId
"""


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per cleaned (user, session): events, plays, first and last ts, duration."""
    return ev.session_summary(ev.clean_log(user_log(spark, folder)))


SESSION_SUMMARY_SQL = f"""
SELECT userId, sessionId, count(*) AS events,
       count(*) FILTER (WHERE page = 'NextSong') AS plays,
       min(ts) AS first_ts, max(ts) AS last_ts, max(ts) - min(ts) AS duration_ms
FROM user_log WHERE {_CLEAN} GROUP BY userId, sessionId
"""


def churned_users(spark: SparkSession, folder: str) -> DataFrame:
    """Per cleaned user: whether the account was cancelled, and the latest tier."""
    return ev.churn_labels(ev.clean_log(user_log(spark, folder)))


CHURNED_USERS_SQL = f"""
WITH c AS (SELECT * FROM user_log WHERE {_CLEAN}),
     last AS (SELECT userId, max(ts) AS last_ts FROM c GROUP BY userId)
SELECT c.userId,
       coalesce(bool_or(c.page = 'Cancellation Confirmation'), false) AS churned,
       max(CASE WHEN c.ts = last.last_ts THEN c.level END) AS last_level,
       last.last_ts
FROM c JOIN last ON c.userId = last.userId
GROUP BY c.userId, last.last_ts
"""


def level_changes(spark: SparkSession, folder: str) -> DataFrame:
    """When each cleaned user changed between account tiers."""
    return ev.level_changes(ev.clean_log(user_log(spark, folder)))


LEVEL_CHANGES_SQL = f"""
SELECT userId, ts, from_level, to_level
FROM (SELECT userId, ts, lag(level) OVER (PARTITION BY userId ORDER BY ts) AS from_level, level AS to_level
      FROM (SELECT userId, ts, max(level) AS level FROM user_log WHERE {_CLEAN} GROUP BY userId, ts))
WHERE from_level <> to_level
"""


def weekly_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Users of each weekly cohort who are still active in each later week."""
    return ev.weekly_retention(ev.clean_log(user_log(spark, folder)))


WEEKLY_RETENTION_SQL = f"""
WITH active AS (
       SELECT DISTINCT userId, CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE) AS monday
       FROM user_log WHERE {_CLEAN} AND ts BETWEEN {ev.FIRST_TS} AND {ev.LAST_TS}),
     started AS (SELECT monday, min(monday) OVER (PARTITION BY userId) AS cohort_week FROM active),
     weeks AS (SELECT cohort_week, CAST((monday - cohort_week) // 7 AS INTEGER) AS week, count(*) AS users
               FROM started GROUP BY 1, 2)
SELECT *, users / first_value(users) OVER (PARTITION BY cohort_week ORDER BY week) AS share FROM weeks
"""


def enriched_log(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned log with hour, downgraded flag and downgrade phase (not written)."""
    return ev.enrich_log(ev.clean_log(user_log(spark, folder)))


_ENRICHED = f"""
SELECT *, {_HOUR} AS hour,
       CAST(CASE WHEN page = 'Submit Downgrade' THEN 1 ELSE 0 END AS INTEGER) AS downgraded,
       CAST(sum(CASE WHEN page = 'Submit Downgrade' THEN 1 ELSE 0 END) OVER (
            PARTITION BY userId ORDER BY ts DESC
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS phase
FROM user_log WHERE {_CLEAN}
"""

ENRICHED_LOG_SQL = _ENRICHED


def user_phase_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per (user, downgrade phase): rows, first and last ts."""
    return ev.phase_summary(enriched_log(spark, folder))


USER_PHASE_SUMMARY_SQL = f"""
SELECT userId, phase, count(*) AS events, min(ts) AS first_ts, max(ts) AS last_ts
FROM ({_ENRICHED}) GROUP BY userId, phase
"""


def user_phase_timeline(spark: SparkSession, folder: str, user: str = "77") -> DataFrame:
    """One user's cleaned rows in time order with tier and downgrade phase.

    The phase is computed over all users first and filtered afterwards; the
    filter on the user id is still pushed below the phase computation because
    it is on the partitioning key.
    """
    return (enriched_log(spark, folder).where(F.col("userId") == F.lit(user))
            .select("userId", "firstname", "ts", "page", "level", "phase").orderBy("ts"))


USER_PHASE_TIMELINE_SQL = f"""
SELECT userId, firstname, ts, page, level, phase FROM ({_ENRICHED})
WHERE userId = '77' ORDER BY ts
"""


# ---- profiling, CSV copy and the wrangling job ---------------------------------

def event_log_describe(spark: SparkSession, folder: str) -> DataFrame:
    """Non-null count, mean, sample deviation, min and max per column of the log."""
    return describe_columns(user_log(spark, folder))


def _describe_sql(columns: list[tuple[str, str]]) -> str:
    parts = []
    for name, kind in columns:
        q = f'"{name}"'
        if kind == "string":
            parts.append(f"SELECT '{name}' AS \"column\", count({q}) AS non_null, NULL::DOUBLE AS mean,"
                         f" NULL::DOUBLE AS stddev, NULL::DOUBLE AS min_value,"
                         f" NULL::DOUBLE AS max_value, min({q}) AS min_text, max({q}) AS max_text"
                         " FROM user_log")
        else:
            parts.append(f"SELECT '{name}', count({q}), avg({q})::DOUBLE, stddev_samp({q}),"
                         f" min({q})::DOUBLE, max({q})::DOUBLE, NULL::VARCHAR, NULL::VARCHAR"
                         " FROM user_log")
    return "\nUNION ALL\n".join(parts)


# The columns of user_log with their kind, in table order.
USER_LOG_COLUMNS = [
    ("userId", "string"), ("sessionId", "bigint"), ("ts", "bigint"), ("page", "string"),
    ("artist", "string"), ("song", "string"), ("length", "double"), ("gender", "string"),
    ("level", "string"), ("firstname", "string"), ("lastname", "string"),
    ("itemInSession", "bigint"), ("auth", "string"), ("method", "string"),
    ("status", "bigint"), ("location", "string"), ("userAgent", "string"),
    ("registration", "bigint"),
]

EVENT_LOG_DESCRIBE_SQL = _describe_sql(USER_LOG_COLUMNS)


def event_log_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Report the log's schema and statistics, write it as a headed CSV folder
    (refusing an existing path) and read it back with every column as text.

    The statistics are taken while the copy is written, so the log is read once."""
    source = user_log(spark, folder)
    log.info("schema: %s", schema_report(spark, source).collect())
    path = fresh_folder(spark, "event-log-csv")
    statistics = Observation("statistics")
    write_csv(source.observe(statistics, *column_statistics(source)), path)
    log.info("statistics: %s", describe_columns(source, statistics).collect())
    return read_csv_text(spark, path)


def csv_listening_time(spark: SparkSession, folder: str) -> DataFrame:
    """Listening time per user from an all-text CSV copy of the log."""
    path = fresh_folder(spark, "listening-time-csv")
    write_csv(user_log(spark, folder).select("userId", "page", "length", "ts"), path)
    return ev.listening_time(read_csv_text(spark, path))


CSV_LISTENING_TIME_SQL = """
SELECT userId, count(*) AS plays, sum(length) AS seconds, max(ts) AS last_ts
FROM user_log WHERE page = 'NextSong' GROUP BY userId
"""


EVENT_LOG_CSV_ROUNDTRIP_SQL = "SELECT " + ", ".join(
    f'CAST("{n}" AS VARCHAR) AS "{n}"' for n, _ in USER_LOG_COLUMNS) + " FROM user_log"


def run_wrangling(spark: SparkSession, source: DataFrame, out: str) -> dict:
    """The cleaning job: report row counts before and after each cleaning step,
    export plays per hour to the driver (25 rows at most: the hours, and plays without a time), and write the
    cleaned log with hour, downgraded flag and downgrade phase to ``out``."""
    counts = ev.cleaning_counts(source).first().asDict()
    log.info("row counts: %s", counts)
    hourly = ev.plays_per_hour(source).toPandas()
    ev.enrich_log(ev.clean_log(source)).write.parquet(out)
    return {"row_counts": counts, "plays_per_hour": hourly, "enriched_path": out}


def event_log_wrangling(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the log, mark downgrade phases, export plays per hour and write
    the enriched log; returns the written table."""
    out = fresh_folder(spark, "event-log-wrangling")
    run_wrangling(spark, user_log(spark, folder), out)
    return spark.read.parquet(out)


EVENT_LOG_WRANGLING_SQL = ENRICHED_LOG_SQL


# ---- the SQL session ---------------------------------------------------------

def sql_session(spark: SparkSession, source: DataFrame, user: str = "77") -> dict[str, DataFrame]:
    """The event-log questions answered in Spark SQL over the log.

    Returns named results: a two-row preview, events per user, one user's rows,
    mean hour per user, songs per hour, and the three quiz answers (pages the
    empty user visited, distinct female users, the most played artist).
    """
    hour = "CAST(pmod(floor(ts / 3600000), 24) AS INT)"
    q = {
        "preview": "SELECT * FROM {log} LIMIT 2",
        "events_per_user": "SELECT userId, count(page) AS events FROM {log} GROUP BY userId",
        "user_rows": "SELECT userId, firstname, page, song FROM {log} WHERE userId = :user",
        "avg_hour_per_user": f"SELECT userId, avg({hour}) AS avg_hour FROM {{log}} GROUP BY userId",
        "songs_per_hour": (f"SELECT {hour} AS hour, count(song) AS SongCounts FROM {{log}} "
                           "WHERE page = 'NextSong' GROUP BY hour ORDER BY hour"),
        "pages_of_empty_user": ("SELECT page, count(*) AS visits FROM {log} WHERE userId = '' "
                                "GROUP BY page"),
        "female_users": ("SELECT count(DISTINCT userId) AS users FROM {log} "
                         "WHERE gender = 'F'"),
        "top_artist": ("SELECT artist, count(artist) AS plays FROM {log} WHERE page = 'NextSong' "
                       "AND artist IS NOT NULL GROUP BY artist ORDER BY plays DESC, artist LIMIT 1"),
    }
    out = {}
    for name, text in q.items():
        args = {"user": user} if ":user" in text else None
        out[name] = spark.sql(text, args, log=source)
    return out


def event_log_sql_quiz(spark: SparkSession, folder: str) -> DataFrame:
    """All eight results of the SQL session, one row for each of their rows: the
    name of the result as ``question`` and the row as a JSON object in ``answer``."""
    results = sql_session(spark, user_log(spark, folder))
    answer = F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("answer")
    return reduce(DataFrame.unionByName, (
        rows.select(F.lit(name).alias("question"), answer) for name, rows in results.items()))


def similar_artists(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """For each artist the ``k`` others whose listeners overlap most with theirs."""
    return artists.similar_artists(ev.clean_log(user_log(spark, folder)), k)


SIMILAR_ARTISTS_SQL = """
WITH l AS (SELECT DISTINCT userId, artist FROM user_log
           WHERE userId <> '' AND sessionId IS NOT NULL AND page = 'NextSong' AND artist IS NOT NULL),
     n AS (SELECT artist, count(*) AS listeners FROM l GROUP BY artist),
     p AS (SELECT a.artist, b.artist AS similar_artist, count(*) AS shared
           FROM l a JOIN l b ON a.userId = b.userId AND a.artist <> b.artist GROUP BY 1, 2),
     s AS (SELECT p.*, shared / (x.listeners + y.listeners - shared) AS similarity
           FROM p JOIN n x ON p.artist = x.artist JOIN n y ON p.similar_artist = y.artist)
SELECT artist, CAST(row_number() OVER (PARTITION BY artist ORDER BY similarity DESC, similar_artist) AS INTEGER) AS rank,
       similar_artist, shared, similarity
FROM s QUALIFY rank <= 10
"""


def churn_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each user cancels, from what they did before cancelling.

    Writes the users' features once, fits on them, writes the scores and logs how many are right.
    """
    out = fresh_folder(spark, "churn-prediction")
    churn.user_behaviour(ev.clean_log(user_log(spark, folder))).write.parquet(f"{out}/behaviour")
    behaviour = spark.read.schema("userId string, churned int, features array<double>").parquet(f"{out}/behaviour")
    churn.churn_probabilities(behaviour).write.parquet(f"{out}/scores")
    scores = spark.read.schema("userId string, churned int, probability double").parquet(f"{out}/scores")
    right = (F.col("probability") >= 0.5) == (F.col("churned") == 1)
    report = scores.agg(F.count_if(right).alias("correct"), F.count(F.lit(1)).alias("users")).first()
    log.info("churn: %d of %d users predicted correctly", report["correct"], report["users"])
    return scores


def cancellation_survival(spark: SparkSession, folder: str) -> DataFrame:
    """What share of users still have their account so many days after their first event."""
    return users.cancellation_survival(ev.clean_log(user_log(spark, folder)))


CANCELLATION_SURVIVAL_SQL = f"""
WITH l AS (SELECT userId, ts, page FROM user_log WHERE {_CLEAN} AND ts BETWEEN {ev.FIRST_TS} AND {ev.LAST_TS}),
     u AS (SELECT min(ts) AS start, min(ts) FILTER (WHERE page = 'Cancellation Confirmation') AS gone FROM l GROUP BY userId),
     d AS (SELECT CAST(floor((coalesce(gone, (SELECT max(ts) FROM l)) - start) / {ev.DAY_MS}) AS INTEGER) AS day,
                  count(*) AS users, count(gone) AS cancelled FROM u GROUP BY 1),
     r AS (SELECT day, CAST(sum(users) OVER (ORDER BY day DESC) AS BIGINT) AS at_risk, cancelled FROM d)
SELECT *, product(1 - cancelled / at_risk) OVER (ORDER BY day) AS survival FROM r WHERE cancelled > 0
"""


def unusual_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Clock hours with far more or far fewer plays than usual at that time of day, such as outages."""
    return hours.unusual_hours(user_log(spark, folder))


UNUSUAL_HOURS_SQL = f"""
WITH p AS (SELECT CAST(floor(ts / 3600000) AS BIGINT) AS hour, count(*) AS plays FROM user_log
           WHERE page = 'NextSong' AND ts BETWEEN {ev.FIRST_TS} AND {ev.LAST_TS} GROUP BY 1),
     e AS (SELECT unnest(range(min(hour), max(hour) + 1)) AS hour FROM p),
     h AS (SELECT hour, coalesce(plays, 0) AS plays, (hour % 24 + 24) % 24 AS of_day FROM e LEFT JOIN p USING (hour)),
     m AS (SELECT *, median(plays) OVER (PARTITION BY of_day) AS expected FROM h),
     s AS (SELECT *, greatest(median(abs(plays - expected)) OVER (PARTITION BY of_day), 1) AS spread FROM m)
SELECT hour * 3600000 AS hour_start, plays, expected, spread FROM s WHERE abs(plays - expected) > 5 * spread
"""


def frequent_page_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Paths through the pages that occur in at least a twentieth of all sessions."""
    return paths.frequent_paths(ev.clean_log(user_log(spark, folder)))


def artist_recommendations(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """For each user the ``k`` artists not played yet that suit the user's taste best.

    Also logs how much held-out listening such recommendations find, and how much the most played artists do.
    """
    out = fresh_folder(spark, "recommendations")
    played = ev.filter_page(ev.clean_log(user_log(spark, folder)), ev.PLAY_PAGE).where(F.col("artist").isNotNull())
    played.groupBy("userId", "artist").agg(F.count(F.lit(1)).alias("plays")).write.parquet(f"{out}/counts")
    counts = spark.read.schema("userId string, artist string, plays long").parquet(f"{out}/counts")
    people = recommend.with_number(counts.select("userId").distinct(), "userId", "user")
    names = recommend.with_number(counts.select("artist").distinct(), "artist", "item")
    counts.join(people, "userId").join(names, "artist").select("user", "item", "plays").write.parquet(f"{out}/plays")
    plays = spark.read.schema(recommend.PLAYS).parquet(f"{out}/plays")
    if plays.isEmpty():
        return counts.select("userId", F.lit(1).alias("rank"), "artist")
    log.info("held-out listening found: %s", recommend.held_out_hits(plays, k))
    best = recommend.best_unknown(recommend.learn_taste(plays), plays, k)
    return best.join(people, "user").join(names, "item").select("userId", "rank", "artist")
