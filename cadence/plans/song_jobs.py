"""Jobs over the played-song title list (table ``song_log``).

Also a submittable application::

    spark-submit cadence/plans/song_jobs.py --input <song_log.parquet> --output <folder>

which lower-cases every title and counts incorrect title records (null, empty
or blank) in the same pass over the data.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from cadence.functions.flags import is_blank
from cadence.functions.text import lower_text

log = logging.getLogger(__name__)


def _songs(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/song_log.parquet")


def song_title_lowercase(spark: SparkSession, folder: str) -> DataFrame:
    """Every title with its full Unicode lower-case form (null stays null)."""
    return _songs(spark, folder).select("title", lower_text("title").alias("title_lower"))


SONG_TITLE_LOWERCASE_SQL = """
SELECT title, lower(replace(title, chr(304), 'i' || chr(775))) AS title_lower FROM song_log
"""


def song_title_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Plays per lower-cased title (not trimmed); null titles are skipped."""
    return (_songs(spark, folder).where(F.col("title").isNotNull())
            .groupBy(lower_text("title").alias("title_lower"))
            .agg(F.count(F.lit(1)).alias("plays")))


SONG_TITLE_COUNTS_SQL = """
SELECT lower(replace(title, chr(304), 'i' || chr(775))) AS title_lower, count(*) AS plays
FROM song_log WHERE title IS NOT NULL GROUP BY 1
"""


def song_title_lowercase_mapped(spark: SparkSession, folder: str) -> DataFrame:
    """Every title lower-cased by a plain Python function applied batch by
    batch (``mapInPandas``), the extension point for logic Spark lacks; the
    result equals :func:`song_title_lowercase`."""
    from cadence.operators.udfs import map_values

    return map_values(_songs(spark, folder), "title", str.lower, out="title_lower")


def lowercase_titles_counting_incorrect(songs: DataFrame, out: str) -> int:
    """Write the lower-cased titles to ``out`` and return the number of
    incorrect title records (null, empty or only white space).

    The count is observed while the titles are written: one pass, and since
    it is collected from the writing tasks that succeed, a retried task does
    not count twice.
    """
    check = Observation("title-quality")
    observed = songs.observe(check, F.count_if(is_blank("title")).alias("incorrect"))
    observed.select(lower_text("title").alias("title_lower")).write.parquet(out)
    incorrect = int(check.get["incorrect"])
    log.info("incorrect title records: %d", incorrect)
    return incorrect


def song_title_lowercase_submit(spark: SparkSession, folder: str) -> DataFrame:
    """The submitted application's work on ``song_log``; returns its output."""
    from cadence.session import fresh_folder

    out = fresh_folder(spark, "song-titles-lower")
    lowercase_titles_counting_incorrect(_songs(spark, folder), out)
    return spark.read.parquet(out)


SONG_TITLE_LOWERCASE_SUBMIT_SQL = """
SELECT lower(replace(title, chr(304), 'i' || chr(775))) AS title_lower FROM song_log
"""


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Lower-case song titles and count bad records.")
    parser.add_argument("--input", required=True, help="Parquet table with a 'title' column")
    parser.add_argument("--output", required=True, help="new folder for the lower-cased titles")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("song-title-lowercase").getOrCreate()
    try:
        incorrect = lowercase_titles_counting_incorrect(spark.read.parquet(args.input), args.output)
        print(f"incorrect title records: {incorrect}")
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
