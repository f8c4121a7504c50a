"""Recommends artists that users have not played, by the taste that all users' plays reveal.

Taste is learned by matrix factorisation: users and artists get short vectors whose product
says how well they fit. To find the best artists, users are dealt into chunks and artists
into blocks. One task scores one chunk against one block and keeps a few artists per user, so no
task holds all artists or all users.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window, functions as F

from cadence.operators.selection import hash_unit

#: Users that are scored at once within a task.
SLAB = 500
#: Shares in which names are numbered. Numbers stay within 32 bits for some billion names.
SHARES = 1024
PLAYS = "user int, item int, plays long"


def with_number(names: DataFrame, name: str, number: str) -> DataFrame:
    """Give each of the different ``names`` a number of 32 bits that depends on the names alone."""
    share = F.pmod(F.xxhash64(name), F.lit(SHARES)).cast("int")
    order = Window.partitionBy("_share").orderBy(name)
    return (names.withColumn("_share", share)
            .withColumn(number, (F.row_number().over(order) - 1) * SHARES + F.col("_share")).drop("_share"))


def learn_taste(plays: DataFrame, rank: int = 16, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """The vectors of users and of items, as (id, features), from how often users play items."""
    model = ALS(userCol="user", itemCol="item", ratingCol="plays", implicitPrefs=True, rank=rank, seed=seed).fit(plays)
    return model.userFactors, model.itemFactors


def popularity(plays: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Vectors by which every user likes the most played items best."""
    one = F.array(F.lit(1.0).cast("float"))
    total = F.array(F.sum("plays").cast("float"))
    return (plays.select(F.col("user").alias("id")).distinct().withColumn("features", one),
            plays.groupBy(F.col("item").alias("id")).agg(total.alias("features")))


def best_of_block(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Scores a chunk of users against a block of items, leaving the ``k`` best unknown items of each user."""
    def best(users: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"user": np.zeros(0, np.int32), "item": np.zeros(0, np.int32), "score": np.zeros(0)})]
        if len(users) and len(items):
            items = items.sort_values("id")
            ids, vectors = items["id"].to_numpy(), np.stack(items["features"]).astype(np.float64)
            for at in range(0, len(users), SLAB):
                some = users.iloc[at:at + SLAB]
                scores = np.stack(some["features"]).astype(np.float64) @ vectors.T
                for row, known in enumerate(some["known"]):
                    if known is not None:
                        scores[row, np.searchsorted(ids, known)] = -np.inf
                top = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                best_scores = np.take_along_axis(scores, top, axis=1)
                row, place = np.nonzero(np.isfinite(best_scores))
                found.append(pd.DataFrame({"user": some["id"].to_numpy()[row], "item": ids[top[row, place]],
                                           "score": best_scores[row, place]}))
        return pd.concat(found)
    return best


def best_unknown(taste: tuple[DataFrame, DataFrame], plays: DataFrame, k: int = 10, chunk_users: int = 5000,
                 block_items: int = 5000) -> DataFrame:
    """The ``k`` items that fit each user best among those not in the user's ``plays``: user, rank, item.

    Equal scores are ordered by item. A user who knows every item has no row.
    """
    users, items = taste
    chunks, blocks = (max(1, math.ceil(side.count() / size)) for side, size in ((users, chunk_users), (items, block_items)))
    chunk, block = (F.pmod(F.xxhash64(c), F.lit(n)).cast("int") for c, n in (("id", chunks), ("id", blocks)))
    known = (plays.withColumn("block", F.pmod(F.xxhash64("item"), F.lit(blocks)).cast("int"))
             .groupBy(F.col("user").alias("id"), "block").agg(F.collect_set("item").alias("known")))
    users = (users.select("id", "features", chunk.alias("chunk"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
             .join(known, ["id", "block"], "left"))
    items = items.select("id", "features", block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("chunk"))
    scored = (users.groupBy("chunk", "block").cogroup(items.groupBy("chunk", "block"))
              .applyInPandas(best_of_block(k), "user int, item int, score double"))
    order = Window.partitionBy("user").orderBy(F.desc("score"), F.asc("item"))
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("user", "rank", "item")


def held_out_hits(plays: DataFrame, k: int = 10, share: float = 0.1) -> dict[str, float]:
    """Fit without a ``share`` of all pairs of user and item, and tell how much of it is recommended.

    ``taste`` is the part found by what was learned, ``most played`` the part found by recommending
    the most played items. Empty if there are too few pairs to hold any out.
    """
    held = hash_unit(["user", "item"], "held-out plays") < share
    rest, hidden = plays.where(~held), plays.where(held).select("user", "item")
    total = hidden.count()
    if not total or rest.isEmpty():
        return {}
    return {name: best_unknown(taste, rest, k).join(hidden, ["user", "item"]).count() / total
            for name, taste in (("taste", learn_taste(rest)), ("most played", popularity(rest)))}
