"""Time expressions over epoch-millisecond columns."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

MS_PER_HOUR = 3_600_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_of_day(ts_ms: Column | str, tz: str = "UTC") -> Column:
    """Hour of day (0-23, int) of an epoch-millisecond instant as a wall clock in ``tz``.

    The session time zone has no effect. For UTC the hour is plain integer
    arithmetic; for a region zone the instant is turned into a zone-free local
    timestamp with ``convert_timezone``, so daylight saving applies.
    Null in, null out.
    """
    ms = _col(ts_ms).cast("bigint")
    if tz.upper() in ("UTC", "Z", "GMT", "+00:00", "ETC/UTC"):
        return F.pmod(F.floor(ms / F.lit(MS_PER_HOUR)), F.lit(24)).cast("int")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    utc_wall = F.timestamp_add("MILLISECOND", ms, epoch)
    local_wall = F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall)
    return F.hour(local_wall).cast("int")
