"""Models, splits, metrics and tuning: closed-form cases, reference SQL,
Spark's own evaluator as a second opinion, and the invariants of each job."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import Observation, functions as F

from cadence.operators import churn, features as fe
from cadence.operators import models as mo
from cadence.operators import selection as se
from cadence.plans import model_jobs as M
from tests.conftest import assert_matches_sql, data_dir


def test_line_through_origin_closed_form(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 3.0), (3.0, 7.0)], "x double, y double")
    slope = float(mo.fit_line_through_origin(df, "x", "y").coefficients[0])
    row = mo.line_fit_report(df, "x", "y", slope).first()
    assert row.slope == pytest.approx(2.071429, abs=1e-6)
    assert row.intercept == 0.0
    assert row.r2 == pytest.approx(0.968894, abs=1e-6)


def test_r2_is_null_when_every_y_is_zero(spark):
    df = spark.createDataFrame([(1.0, 0.0), (2.0, 0.0)], "x double, y double")
    assert mo.line_fit_report(df, "x", "y", 0.0).first().r2 is None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_regression_and_baseline_match_sql(spark, scale):
    folder = data_dir(scale)
    assert_matches_sql(M.paragraph_regression(spark, folder), folder, M.PARAGRAPH_REGRESSION_SQL)
    assert_matches_sql(M.classifier_metrics(spark, folder), folder, M.CLASSIFIER_METRICS_SQL)


def test_metrics_example_and_spark_evaluator(spark):
    scored = spark.createDataFrame([(0.0, 0.0), (0.0, 0.0), (0.0, 1.0), (1.0, 1.0)],
                                   "label double, prediction double")
    row = se.classification_metrics(scored).first()
    assert (row.correct, row.total, row.accuracy) == (3, 4, 0.75)
    assert row.weighted_f1 == pytest.approx(0.766667, abs=1e-6)
    rng = random.Random(3)
    rows = [(float(rng.randrange(4)), float(rng.randrange(5))) for _ in range(500)]
    scored = spark.createDataFrame(rows, "label double, prediction double")
    spark_f1 = MulticlassClassificationEvaluator(metricName="f1").evaluate(scored)
    assert se.classification_metrics(scored).first().weighted_f1 == pytest.approx(spark_f1, abs=1e-12)


def test_splits_are_reproducible_and_within_bounds(spark):
    folder = data_dir("sf0.1")
    one = {tuple(r) for r in M.three_way_split(spark, folder).coalesce(1).collect()}
    ids = M.questions(spark, folder).select("Id").repartition(7)
    many = {tuple(r) for r in se.assign_split(ids, [60, 20, 20], ["train", "test", "validation"], 42).collect()}
    assert one == many
    rows = M.three_way_split(spark, folder).collect()
    n = len(rows)
    assert n == M.questions(spark, folder).count()
    for name, p in [("train", 0.6), ("test", 0.2), ("validation", 0.2)]:
        k = sum(r.split == name for r in rows)
        assert abs(k - p * n) <= 3 * math.sqrt(p * (1 - p) * n) + 1
    two = M.train_test_split(spark, folder).collect()
    test = sum(r.split == "test" for r in two)
    assert len(two) == n and abs(test - 0.1 * n) <= 3 * math.sqrt(0.09 * n) + 1


def test_kmeans_recovers_planted_clusters(spark):
    rng = random.Random(1)
    values = [c + rng.uniform(-1, 1) for c in (0, 100, 200, 300, 400) for _ in range(40)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    model, data = mo.kmeans_on(df, "x", k=5, seed=42)
    rows = mo.cluster_sizes(spark, model, data).collect()
    assert [r.size for r in rows] == [40] * 5
    assert [round(r.center, -2) for r in rows] == [0, 100, 200, 300, 400]


def test_word_count_kmeans_invariants(spark):
    folder = data_dir("sf0.01")
    rows = M.word_count_kmeans(spark, folder).collect()
    values = sorted(r.TitleBodyCount for r in fe.with_text_features(M.questions(spark, folder)).collect())
    centers = [r.center for r in rows]
    assert sum(r.size for r in rows) == len(values) and 1 <= len(rows) <= 5
    assert centers == sorted(set(centers))
    bounds = [(a + b) / 2 for a, b in zip(centers, centers[1:])]
    for i, r in enumerate(rows):
        lo = -math.inf if i == 0 else bounds[i - 1]
        hi = math.inf if i == len(rows) - 1 else bounds[i]
        members = [v for v in values if lo < v <= hi or (v == lo and i == 0)]
        assert abs(len(members) - r.size) <= sum(v in bounds for v in values)
        assert r.center == pytest.approx(sum(members) / len(members), rel=1e-6)


def test_top_terms_vectorizer_breaks_ties_by_term(spark):
    docs = spark.createDataFrame([(["b", "a", "c"],), (["c", "d"],)], "words array<string>")
    model = mo.TopTermsVectorizer(vocabSize=3).fit(docs.repartition(3))
    assert model.vocabulary == ["c", "a", "b"]


def test_logistic_regression_beats_the_majority_class(spark):
    folder = data_dir("sf0.01")
    rows = M.tag_logistic_regression(spark, folder).collect()
    tagged = M.questions(spark, folder).where(F.col("oneTag").isNotNull())
    assert len(rows) == tagged.count()
    labels = {r.label for r in rows}
    assert {r.prediction for r in rows} <= labels
    accuracy = sum(r.label == r.prediction for r in rows) / len(rows)
    majority = tagged.groupBy("oneTag").count().agg(F.max("count")).first()[0] / len(rows)
    assert accuracy >= 0.8 and accuracy > majority


def test_grid_search_scores_and_predictions(spark):
    folder = data_dir("sf0.01")
    model, scores, parts, labels = M.grid_search_model(spark, folder)
    assert len(scores) == 4 and all(0.0 <= m <= 1.0 for _, m in scores)
    test = parts.where(F.col("split") == "test")
    scored = model.transform(test).collect()
    assert len(scored) == test.count()
    accuracy = sum(r.label == r.prediction for r in scored) / len(scored)
    assert accuracy >= 0.8
    predicted = M.batch_predict(model, M.questions(spark, folder), labels).collect()
    assert len(predicted) == M.questions(spark, folder).count()
    assert all(r.predicted_tag in labels and 0.0 < r.probability <= 1.0 for r in predicted)


def test_cross_validation_agrees_with_a_manual_loop(spark):
    folder = data_dir("sf0.01")
    tagged, _ = M._tagged(spark, folder)
    train = se.assign_split(tagged, [60, 20, 20], ["train", "test", "validation"], 42) \
        .where(F.col("split") == "train").withColumn("fold", se.fold_column(["Id"], 3, 42))
    _, scores = M.tune_tag_classifier(train.drop("fold"), [50])
    manual = []
    for k in range(3):
        pipeline, _, _ = mo.tag_classifier(vocab_size=50)
        fitted = pipeline.fit(train.where(F.col("fold") != k))
        preds = fitted.transform(train.where(F.col("fold") == k))
        manual.append(se.weighted_f1_evaluator().evaluate(preds))
    assert scores[0][1] == pytest.approx(sum(manual) / 3, abs=1e-9)


def test_train_eval_scores_only_test_rows(spark):
    folder = data_dir("sf0.01")
    scored = M.tag_classifier_train_eval(spark, folder).collect()
    tagged, _ = M._tagged(spark, folder)
    parts = se.assign_split(tagged, [60, 20, 20], ["train", "test", "validation"], 42)
    test_ids = sorted(r.Id for r in parts.where(F.col("split") == "test").collect())
    train_labels = {r.label for r in parts.where(F.col("split") == "train").collect()}
    assert sorted(r.Id for r in scored) == test_ids
    assert {r.prediction for r in scored} <= train_labels
    assert sum(r.label == r.prediction for r in scored) / len(scored) >= 0.8


def test_two_class_models_score_after_an_observation(spark):
    seen = Observation("rows")
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).write.format("noop").mode("overwrite").save()
    assert seen.get["n"] == 3
    words = [(i, ["red", "fox"] if i % 2 else ["blue", "dog"], float(i % 2)) for i in range(40)]
    docs = spark.createDataFrame(words, "Id long, words array<string>, label double").withColumn("fold", F.col("Id").cast("int") % 3)
    pipeline, _, _ = mo.tag_classifier(vocab_size=4)
    tuned, _ = M.tune_tag_classifier(docs.drop("fold"), [4], [0.0, 0.1])
    for model in (pipeline.fit(docs), mo.TagClassifier(vocabSize=4).fit(docs), tuned):
        assert model.transform(docs).where("label = prediction").count() == 40
    users = docs.select(F.col("Id").cast("string").alias("userId"), F.col("label").cast("int").alias("churned"),
                        F.array("label").alias("features"))
    assert churn.churn_probabilities(users).where("(probability > 0.5) = (churned = 1)").count() == 40


def test_tuning_counts_terms_once_per_fold(spark, monkeypatch):
    words = [(i, ["fox"] * (i % 3) + ["red" if i % 2 else "blue", "dog"], float(i % 2)) for i in range(60)]
    docs = spark.createDataFrame(words, "Id long, words array<string>, label double")
    _, alone = M.tune_tag_classifier(docs, [2])
    fits, fit = [], mo.TopTermsVectorizer._fit
    monkeypatch.setattr(mo.TopTermsVectorizer, "_fit", lambda self, data: fits.append(1) or fit(self, data))
    _, scores = M.tune_tag_classifier(docs, [2, 4], [0.0, 0.1])
    assert len(fits) == 4  # three folds and the final fit
    assert scores[0][1] == pytest.approx(alone[0][1], abs=1e-9) and scores[2][1] == 1.0
