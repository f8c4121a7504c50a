"""Artists with overlapping audiences.

Counting shared listeners pair by pair would give a heavy user's history squared. Here
artists are dealt into blocks and users into chunks. One task multiplies the listener
matrices of two blocks for one chunk, so its memory is bounded and a user with very many
artists is spread over all pairs of blocks.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from cadence.operators.events import PLAY_PAGE, filter_page
from cadence.session import fresh_folder

#: Users whose rows of the listener matrix are multiplied at once.
SLAB = 2000


def shared_listeners(listens: pd.DataFrame) -> pd.DataFrame:
    """Pairs of artists of a lower and an upper block, with the users in ``listens`` who hear both.

    ``listens`` has the columns userId, artist, block, low and high. Within one block each pair comes once.
    """
    low, high = int(listens["low"].iloc[0]), int(listens["high"].iloc[0])
    user, users = pd.factorize(listens["userId"])
    artist, names = pd.factorize(listens["artist"], sort=True)  # each pair in one order in all chunks
    block = np.zeros(len(names), np.int64)
    block[artist] = listens["block"]
    left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
    order = np.argsort(user, kind="stable")
    user, artist = user[order], artist[order]
    shared = np.zeros((len(left), len(right)), np.int64)
    for first in range(0, len(users), SLAB):
        start, end = np.searchsorted(user, [first, first + SLAB])
        heard = np.zeros((min(SLAB, len(users) - first), len(names)), np.float32)
        heard[user[start:end] - first, artist[start:end]] = 1
        shared += (heard[:, left].T @ heard[:, right]).astype(np.int64)
    if low == high:
        shared = np.triu(shared, 1)
    a, b = np.nonzero(shared)
    names = np.asarray(names, object)
    return pd.DataFrame({"a": names[left[a]], "b": names[right[b]], "shared": shared[a, b]})


def similar_artists(log: DataFrame, k: int = 10, block_artists: int = 1000,
                    chunk_listens: int = 1_000_000) -> DataFrame:
    """The ``k`` artists with the most similar audience for each artist.

    Columns: artist, rank, similar_artist, shared, similarity. An artist's listeners are the
    distinct users with a play; similarity is the share of both artists' listeners who hear both.
    Ties are ordered by name. An artist who shares no listener has no row.
    """
    spark = log.sparkSession
    plays = filter_page(log, PLAY_PAGE).where(F.col("artist").isNotNull())
    written = fresh_folder(spark, "listens")
    plays.select("userId", "artist").distinct().write.parquet(written)
    listens = spark.read.schema("userId string, artist string").parquet(written)

    audience = listens.groupBy("artist").agg(F.count(F.lit(1)).alias("listeners"))
    size = audience.agg(F.count(F.lit(1)).alias("artists"), F.sum("listeners").alias("listens")).first()
    blocks = max(1, math.ceil(size["artists"] / block_artists))
    chunks = max(1, math.ceil((size["listens"] or 0) / chunk_listens))

    # A listen meets only blocks in which its user has an artist.
    placed = listens.withColumn("block", F.pmod(F.xxhash64("artist"), F.lit(blocks)).cast("int"))
    met = placed.groupBy("userId").agg(F.collect_set("block").alias("others"))
    dealt = (placed.join(met, "userId")
             .withColumn("chunk", F.pmod(F.xxhash64("userId"), F.lit(chunks)).cast("int"))
             .withColumn("other", F.explode("others"))
             .select("userId", "artist", "block", "chunk", F.least("block", "other").alias("low"),
                     F.greatest("block", "other").alias("high")))
    pairs = (dealt.groupBy("chunk", "low", "high")
             .applyInPandas(shared_listeners, "a string, b string, shared long")
             .groupBy("a", "b").agg(F.sum("shared").alias("shared")))

    both = (pairs.join(audience.select(F.col("artist").alias("a"), F.col("listeners").alias("of_a")), "a")
            .join(audience.select(F.col("artist").alias("b"), F.col("listeners").alias("of_b")), "b")
            .withColumn("similarity", F.col("shared") / (F.col("of_a") + F.col("of_b") - F.col("shared")))
            .select("shared", "similarity", F.inline(F.array(
                F.struct(F.col("a").alias("artist"), F.col("b").alias("similar_artist")),
                F.struct(F.col("b").alias("artist"), F.col("a").alias("similar_artist"))))))
    best = Window.partitionBy("artist").orderBy(F.desc("similarity"), F.asc("similar_artist"))
    return (both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("artist", "rank", "similar_artist", "shared", "similarity"))
