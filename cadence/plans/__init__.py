"""Jobs: each reads its input tables from a folder and returns a result DataFrame.

Every job function has the signature ``(spark, folder) -> DataFrame``. Where a
DuckDB statement over the same tables states the result exactly, it sits next
to the job as a ``*_SQL`` constant and the tests compare the two.
"""
