"""Reproducible splits, classification metrics and cross-validated tuning.

``randomSplit`` depends on how rows are partitioned, so the same seed can give
different parts on another cluster. Splits here hash a key with the seed
instead: the assignment is a pure function of (key, seed), computed row by row
with no shuffle, and identical everywhere.
"""

from __future__ import annotations

from collections.abc import Sequence
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.tuning import CrossValidatorModel
from pyspark.sql import Column, DataFrame, functions as F

_MANTISSA = (1 << 53) - 1


def hash_unit(keys: Sequence[str], salt: str) -> Column:
    """A value in [0, 1) that is a fixed pseudo-random function of the keys and salt."""
    h = F.xxhash64(F.lit(salt), *[F.col(k) for k in keys])
    return h.bitwiseAND(F.lit(_MANTISSA)) / F.lit(float(1 << 53))


def assign_split(df: DataFrame, weights: Sequence[float], names: Sequence[str], seed: int = 42,
                 keys: Sequence[str] = ("Id",), column: str = "split") -> DataFrame:
    """Add ``column`` naming each row's part; weights are normalised.

    Rows with equal keys land in the same part, which keeps copies of a record
    together.
    """
    total = float(sum(weights))
    u = hash_unit(keys, f"split:{seed}")
    part = None
    bound = 0.0
    for name, w in zip(names[:-1], weights[:-1]):
        bound += w / total
        part = (F.when(u < F.lit(bound), F.lit(name)) if part is None
                else part.when(u < F.lit(bound), F.lit(name)))
    part = F.lit(names[-1]) if part is None else part.otherwise(F.lit(names[-1]))
    return df.withColumn(column, part)


def fold_column(keys: Sequence[str], folds: int, seed: int = 42) -> Column:
    """Fold number 0..folds-1 from a hash salted differently from the splits, so
    folds are uniform within any split part."""
    return F.floor(hash_unit(keys, f"fold:{seed}") * F.lit(folds)).cast("int")


def classification_metrics(scored: DataFrame, label: str = "label",
                           prediction: str = "prediction") -> DataFrame:
    """correct, total, accuracy and class-weighted F1 of a prediction.

    F1 of class c is 2TP / (rows labelled c + rows predicted c), which is
    2PR / (P + R) and 0 where precision is undefined; classes are weighted by
    their share of labels. Per-class counts come from two partially
    aggregated group-bys, one row per class each.
    """
    by_label = scored.groupBy(F.col(label).alias("c")).agg(
        F.count(F.lit(1)).alias("support"),
        F.count_if(F.col(label) == F.col(prediction)).alias("tp"))
    by_pred = scored.groupBy(F.col(prediction).alias("c")).agg(F.count(F.lit(1)).alias("predicted"))
    per_class = by_label.join(by_pred, on="c", how="left").fillna(0, ["predicted"])
    f1 = F.try_divide(2.0 * F.col("tp"), (F.col("support") + F.col("predicted")).cast("double"))
    return per_class.agg(
        F.sum("tp").alias("correct"), F.sum("support").alias("total"),
        F.sum(F.col("support") * F.coalesce(f1, F.lit(0.0))).alias("_weighted")) \
        .select(F.col("correct").cast("bigint"), F.col("total").cast("bigint"),
                F.try_divide(F.col("correct").cast("double"), F.col("total").cast("double"))
                .alias("accuracy"),
                F.try_divide(F.col("_weighted"), F.col("total").cast("double")).alias("weighted_f1"))


def weighted_f1_evaluator(label: str = "label", prediction: str = "prediction"):
    """Spark's evaluator for class-weighted F1, the tuning metric."""
    return MulticlassClassificationEvaluator(labelCol=label, predictionCol=prediction,
                                             metricName="f1")


def cross_validate(estimator, grid, data: DataFrame, fold_col: str, folds: int = 3,
                   parallelism: int = 2, label: str = "label"):
    """Fit every grid candidate on each fold's complement, score weighted F1 on
    the fold, and refit the best candidate on all of ``data``.

    Folds come from ``fold_col`` (see :func:`fold_column`), so they are
    reproducible. Returns a ``CrossValidatorModel``; its ``avgMetrics`` holds the
    mean score of each candidate in grid order.

    Spark's ``CrossValidator`` caches the rows again for every fold, and every candidate
    turns them into features again. Here the estimator does so once per fold, in
    ``held_out_predictions`` (see :class:`cadence.operators.models.TagClassifier`).
    """
    sizes = {r[fold_col]: r["count"] for r in data.groupBy(fold_col).count().collect()}
    if folds < 2 or set(sizes) != set(range(folds)):
        raise ValueError(f"each fold from 0 to {folds - 1} needs rows, and no other may have any: {sizes}")
    evaluator = weighted_f1_evaluator(label)
    totals = [0.0] * len(grid)
    with ThreadPool(min(parallelism, len(grid))) as pool:
        for fold in range(folds):
            with estimator.held_out_predictions(data, F.col(fold_col) == fold, grid) as predictions:
                @inheritable_thread_target(data.sparkSession)
                def score(candidate: int) -> float:
                    return evaluator.evaluate(predictions(candidate))

                totals = [t + s for t, s in zip(totals, pool.map(score, range(len(grid)), chunksize=1))]
    means = [total / folds for total in totals]
    best = max(range(len(grid)), key=means.__getitem__)
    return CrossValidatorModel(estimator.fit(data, grid[best]), means)
