"""Connected components of a graph that is too large for one machine.

Links are rewired until every node links straight to the smallest node that it can
reach. In turn, each node passes its greater and its smaller neighbours on to the smallest
node it knows, which halves distances. Every step is a partial aggregation and a join,
written out so that a lost executor costs no more than the current step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.session import fresh_folder


def _written(links: DataFrame) -> DataFrame:
    folder = fresh_folder(links.sparkSession, "links")
    links.write.parquet(folder)
    return links.sparkSession.read.schema(links.schema).parquet(folder)


def _to_smallest(pairs: DataFrame, known: DataFrame) -> DataFrame:
    """Link each neighbour in ``pairs`` (node, other) to the smallest node known to ``node``."""
    least = known.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
    moved = pairs.join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))
    own = least.select("node", F.col("least").alias("other"))
    return moved.unionByName(own).where("node > other").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for all nodes that are not the smallest.

    ``links`` has two columns of node numbers; direction, repeats and links to itself don't matter.
    """
    a, b = links.columns
    links = _written(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).where("node > other").distinct())
    state = None
    while True:
        count = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if count == state:
            return links.withColumnRenamed("other", "component")
        state = count
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        greater = both.where("other > node")
        links = _to_smallest(greater, both)
        links = _written(_to_smallest(links, links))
