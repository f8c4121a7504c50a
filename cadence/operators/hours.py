"""Hours with far more or far fewer plays than usual at that time of day."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cadence.operators.events import FIRST_TS, LAST_TS, PLAY_PAGE, filter_page

HOUR_MS = 3_600_000


def unusual_hours(log: DataFrame, limit: float = 5.0, page: str = PLAY_PAGE) -> DataFrame:
    """hour_start, plays, expected and spread of each clock hour that differs too much.

    ``expected`` is the median of plays at that hour of day, ``spread`` the median difference from it, at least 1. An hour
    is unusual if it differs from the expected by more than ``limit`` times the spread; so outages don't
    distort what counts as usual. Hours without plays, between the first and the last play, count too.
    """
    counted = (filter_page(log, page).where(F.col("ts").between(FIRST_TS, LAST_TS))
               .groupBy(F.floor(F.col("ts") / F.lit(HOUR_MS)).alias("hour")).agg(F.count(F.lit(1)).alias("plays")))
    span = counted.agg(F.min("hour").alias("first"), F.max("hour").alias("last")).first()
    every = log.sparkSession.range(span["first"] or 0, (span["last"] or 0) + 1 if span["first"] is not None else 0)
    hours = every.withColumnRenamed("id", "hour").join(counted, "hour", "left").fillna(0, ["plays"])
    hours = hours.withColumn("of_day", F.pmod("hour", F.lit(24)))
    expected = hours.groupBy("of_day").agg(F.median("plays").alias("expected"))
    away = F.abs(F.col("plays") - F.col("expected"))
    hours = hours.join(F.broadcast(expected), "of_day").withColumn("away", away)  # 24 rows
    spread = hours.groupBy("of_day").agg(F.greatest(F.median("away"), F.lit(1.0)).alias("spread"))
    return (hours.join(F.broadcast(spread), "of_day").where(F.col("away") > limit * F.col("spread"))  # 24 rows
            .select((F.col("hour") * HOUR_MS).alias("hour_start"), "plays", "expected", "spread"))
