"""Paths that many sessions take through the pages.

Neighbouring rows of one page form a visit. Visits are numbered within their session, and paths grow by one visit at
a time: a path can only be frequent if both paths without its last or its first visit are, so each
step joins frequent paths that begin at neighbouring visits. Joins are by session and visit number, and
counts by path and session come before counts by path, so neither a very long session nor a
very common path ends up in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window, functions as F

from cadence.session import fresh_folder

SESSION = ["userId", "sessionId"]


def page_visits_in_order(log: DataFrame, bucket_ms: int = 600_000) -> DataFrame:
    """userId, sessionId, visit (from 1) and page, one row per visit.

    Rows are ordered by ts, itemInSession and page; those without a time are left out. Only small tables with one row per session and time bucket are
    read as whole sessions: what page a bucket starts from, and how many visits come before it.
    """
    bucket = [*SESSION, "bucket"]
    place = ["ts", "itemInSession", "page"]
    rows = log.select(*SESSION, *place, F.floor(F.col("ts") / F.lit(bucket_ms)).alias("bucket"))
    in_session, in_bucket = Window.partitionBy(*SESSION).orderBy("bucket"), Window.partitionBy(*bucket).orderBy(*place)
    left = (rows.groupBy(*bucket).agg(F.max(F.struct(*place)).alias("last"))
            .select(*bucket, F.lag("last.page").over(in_session).alias("page_before")))
    before = F.coalesce(F.lag("page").over(in_bucket), F.col("page_before"))
    visits = rows.join(left, bucket).withColumn("before", before).where(~F.col("page").eqNullSafe(F.col("before")))
    counts = (visits.groupBy(*bucket).count()
              .select(*bucket, (F.sum("count").over(in_session) - F.col("count")).alias("visits_before")))
    number = F.row_number().over(in_bucket) + F.col("visits_before")
    return visits.join(counts, bucket).select(*SESSION, number.alias("visit"), "page")


def frequent_paths(log: DataFrame, support: float = 0.05) -> DataFrame:
    """Paths of two or more visits in at least the share ``support`` of all sessions: path, sessions."""
    spark = log.sparkSession

    def written(df: DataFrame) -> DataFrame:
        folder = fresh_folder(spark, "paths")
        df.write.parquet(folder)
        return spark.read.schema(df.schema).parquet(folder)

    paths = written(page_visits_in_order(log).withColumn("path", F.array("page")).drop("page"))
    needed = math.ceil(round(support * paths.select(*SESSION).distinct().count(), 6))
    found = []
    while True:
        counted = paths.select("path", *SESSION).distinct().groupBy("path").agg(F.count(F.lit(1)).alias("sessions"))
        frequent = written(counted.where(F.col("sessions") >= needed))
        if found and frequent.isEmpty():
            break
        found.append(frequent)
        paths = written(paths.join(frequent.select("path"), "path", "left_semi"))
        following = paths.select(*SESSION, (F.col("visit") - 1).alias("visit"), F.element_at("path", -1).alias("next"))
        paths = written(paths.join(following, [*SESSION, "visit"])
                        .select(*SESSION, "visit", F.array_append("path", F.col("next")).alias("path")))
    result = found[0].where(F.size("path") > 1)
    for frequent in found[1:]:
        result = result.unionByName(frequent)
    return result
