"""As-of join: what was last known at the time of an event."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

HOUR_MS = 3_600_000


def with_latest(events: DataFrame, moments: DataFrame, key: str, ts: str, value: str, names: tuple[str, str],
                bucket_ms: int = HOUR_MS) -> DataFrame:
    """Add the time and the ``value`` of the latest of ``moments`` with the same key at or before each event.

    ``moments`` has one row per key and time. The added columns, called ``names``, are null where there is no such
    moment, so also for events without a key or time.

    A window over a key's whole history would put a third of all events in one task if one key has so
    many. Time is cut into buckets instead: a small table has the last moment before each
    bucket of a key, and a window per key and bucket finds later ones.
    """
    known = F.col(key).isNotNull() & F.col(ts).isNotNull()
    moment = F.struct(F.col(ts).alias("ts"), F.col(value).alias("value"))
    event = F.struct(*events.columns)
    of_moments = moments.where(known).select(F.col(key).alias("key"), F.col(ts).alias("ts"), moment.alias("moment"))
    rows = (events.select(F.col(key).alias("key"), F.col(ts).alias("ts"), event.alias("event"))
            .unionByName(of_moments, allowMissingColumns=True))
    # Events without a key or time meet no moment; a hash spreads them.
    placed = F.col("key").isNotNull() & F.col("ts").isNotNull()
    rows = rows.withColumn("bucket", F.when(placed, F.floor(F.col("ts") / F.lit(bucket_ms))).otherwise(F.xxhash64("event")))

    earlier = Window.partitionBy("key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.where(placed).groupBy("key", "bucket").agg(F.max("moment").alias("newest"))
               .select("key", "bucket", F.last("newest", ignorenulls=True).over(earlier).alias("before")))
    so_far = (Window.partitionBy("key", "bucket").orderBy("ts", F.col("event").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    latest = F.coalesce(F.last("moment", ignorenulls=True).over(so_far), F.col("before"))
    return (rows.join(carried, ["key", "bucket"], "left").select("event", F.when(placed, latest).alias("latest"))
            .where(F.col("event").isNotNull())
            .select("event.*", F.col("latest.ts").alias(names[0]), F.col("latest.value").alias(names[1])))
