"""How likely users are to cancel, judged by what they did before."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, functions as F

from cadence.operators.events import PLAY_PAGE
from cadence.operators.models import ScoringRegression
from cadence.operators.selection import fold_column

CHURN_PAGE = "Cancellation Confirmation"
CANCEL_PAGES = ("Cancel", CHURN_PAGE)
#: Pages whose visits are counted as features.
COUNTED = (PLAY_PAGE, "Thumbs Up", "Thumbs Down", "Add to Playlist", "Add Friend", "Roll Advert", "Error", "Help",
           "Downgrade", "Submit Downgrade", "Submit Upgrade")
DAY_MS = 86_400_000


def user_behaviour(log: DataFrame) -> DataFrame:
    """One row per user: userId, churned (1 or 0) and ``features``, an array of doubles.

    Only events before a user's first cancellation page count towards the features; a user
    without any has zeros. Features are logarithms of counts, of active days and of the events a
    day, and the share of paid events. The table of cancellation times is joined to the log, where
    a heavy user's rows may be split over tasks.
    """
    cancelled = (log.where(F.col("page").isin(*CANCEL_PAGES)).groupBy("userId")
                 .agg(F.min("ts").alias("end"), F.max((F.col("page") == CHURN_PAGE).cast("int")).alias("left")))
    before = F.col("end").isNull() | (F.col("ts") < F.col("end"))
    ts = F.when(before, F.col("ts"))
    days = F.coalesce((F.max(ts) - F.min(ts)) / F.lit(DAY_MS), F.lit(0.0))
    events = F.count_if(before)
    features = [*(F.log1p(F.count_if(before & (F.col("page") == page))) for page in COUNTED),
                F.log1p(days), F.log1p(events / (days + 1)),
                F.count_if(before & (F.col("level") == "paid")) / F.greatest(events, F.lit(1))]
    return (log.select("userId", "ts", "page", "level").join(cancelled, "userId", "left").groupBy("userId")
            .agg(F.coalesce(F.max("left"), F.lit(0)).alias("churned"), F.array(*features).alias("features")))


def churn_probabilities(users: DataFrame, folds: int = 5, reg_param: float = 0.01, seed: int = 42) -> DataFrame:
    """userId, churned and probability, each user scored by a logistic regression fitted on other users.

    Where all other users are alike, the probability is theirs, 0 or 1; without other users to
    fit on it is 0.5, or the common value if all users are alike. ``users`` is read several times.
    """
    data = users.withColumn("fold", fold_column(["userId"], folds, seed))
    sizes = {r["fold"]: (r["users"], r["churned"]) for r in data.groupBy("fold").agg(
        F.count(F.lit(1)).alias("users"), F.sum("churned").alias("churned")).collect()}
    total, churned = (sum(s[i] for s in sizes.values()) for i in (0, 1))
    columns = ["userId", "churned"]
    if churned in (0, total):
        return data.select(*columns, F.lit(float(churned > 0)).alias("probability"))

    model = ScoringRegression(labelCol="churned", regParam=reg_param, family="binomial")
    data = data.withColumn("features", array_to_vector("features"))
    scored = []
    for fold, (size, positive) in sorted(sizes.items()):
        held, others, left = data.where(F.col("fold") == fold), total - size, churned - positive
        if left in (0, others):
            scored.append(held.select(*columns, F.lit(float(left > 0) if others else 0.5).alias("probability")))
            continue
        fitted = model.fit(data.where(F.col("fold") != fold))
        scored.append(fitted.transform(held).select(
            *columns, vector_to_array("probability")[1].alias("probability")))
    return reduce(DataFrame.unionByName, scored)
