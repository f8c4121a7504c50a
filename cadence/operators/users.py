"""What is known about users: their latest details, and how long they stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from cadence.operators.events import CANCEL_PAGE, DAY_MS, FIRST_TS, LAST_TS

DETAILS = ("firstname", "lastname", "gender", "level", "location", "userAgent", "registration")


def latest_details(log: DataFrame) -> DataFrame:
    """One row per user: ``last_seen``, and for each of ``DETAILS`` its latest value with its time.

    The latest value is the non-null one at the greatest ts, the greatest of several. Rows without a
    time are left out.
    """
    dated = lambda c: F.max(F.when(F.col(c).isNotNull(), F.struct("ts", F.col(c).alias("value")))).alias(c)
    return log.where(F.col("ts").isNotNull()).groupBy("userId").agg(*map(dated, DETAILS), F.max("ts").alias("last_seen"))


def merge_details(known: DataFrame, news: DataFrame) -> DataFrame:
    """Combine two tables of :func:`latest_details`; the same as building one from all their events."""
    return known.unionByName(news).groupBy("userId").agg(*(F.max(c).alias(c) for c in (*DETAILS, "last_seen")))


def profiles(details: DataFrame) -> DataFrame:
    """The values alone, one column each."""
    return details.select("userId", *(F.col(c)["value"].alias(c) for c in DETAILS), "last_seen")


def cancellation_survival(log: DataFrame, page: str = CANCEL_PAGE) -> DataFrame:
    """Share of users who still have their account after so many days (Kaplan and Meier): day, at_risk, cancelled, survival.

    A user is followed from their first event to their first ``page``, or to the end of the log.
    The log is reduced to a row per user and then to one per day; only the latter are put in order.
    """
    log = log.where(F.col("ts").between(FIRST_TS, LAST_TS)).select("userId", "ts", "page")
    end = log.agg(F.max("ts")).first()[0]
    users = log.groupBy("userId").agg(F.min("ts").alias("start"), F.min(F.when(F.col("page") == page, F.col("ts"))).alias("left"))
    day = F.floor((F.coalesce("left", F.lit(end).cast("long")) - F.col("start")) / F.lit(DAY_MS)).cast("int")
    days = users.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("users"), F.count("left").alias("cancelled"))
    later = Window.orderBy(F.desc("day"))
    days = days.select("day", F.sum("users").over(later).alias("at_risk"), "cancelled").where(F.col("cancelled") > 0)
    stay = F.product(1 - F.col("cancelled") / F.col("at_risk")).over(Window.orderBy("day"))
    return days.withColumn("survival", stay)
