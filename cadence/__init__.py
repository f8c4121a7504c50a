"""cadence: Spark jobs for music-service event logs and forum question text.

The library is a set of small ``DataFrame -> DataFrame`` functions and column
expressions that compose with ``df.transform``, plus ``pyspark.ml`` pipelines for
anything fitted. Job functions in :mod:`cadence.plans` read the input tables from
a folder and return result DataFrames; they never collect whole tables.
"""

__version__ = "0.1.0"
