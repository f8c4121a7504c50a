"""Similar artists in small blocks, phrase search and churn probabilities."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cadence.operators import artists, churn, features as fe
from cadence.operators.events import clean_log
from cadence.plans import event_log_jobs as J
from cadence.sources.tables import user_log
from tests.conftest import data_dir, rows_of


def test_similar_artists_do_not_depend_on_blocks_and_chunks(spark):
    log = clean_log(user_log(spark, data_dir("odd")))
    whole = rows_of(artists.similar_artists(log))
    assert whole and rows_of(artists.similar_artists(log, block_artists=40, chunk_listens=500)) == whole


def test_similar_artists_by_hand(spark):
    plays = [("1", "A"), ("1", "A"), ("1", "B"), ("2", "A"), ("2", "B"), ("2", "C"), ("3", "C"), ("4", "D"), ("5", None)]
    log = spark.createDataFrame([(u, a, "NextSong") for u, a in plays], "userId string, artist string, page string")
    assert rows_of(artists.similar_artists(log, k=1)) == [("A", 1, "B", 2, 1.0), ("B", 1, "A", 2, 1.0),
                                                          ("C", 1, "A", 1, round(1 / 3, 6))]
    assert rows_of(artists.similar_artists(log.limit(0))) == []


def test_search_ignores_case_order_and_copies(spark):
    # made-up bodies
    bodies = [(1, "red fox"), (1, "red fox"), (2, "red red dog"), (3, "blue cat"), (4, None), (5, "Fox, RED!")]
    docs = spark.createDataFrame(bodies, "Id long, Body string")
    found = rows_of(fe.search(docs, "Fox red", 10))
    assert found == rows_of(fe.search(docs, "RED fox", 10))
    assert [row[0] for row in found] == [1, 2, 5] and found[0][1] == found[2][1] == 1.0
    assert rows_of(fe.search(docs, "zebra", 10)) == rows_of(fe.search(docs, "?", 10)) == []
    assert rows_of(fe.search(docs.limit(0), "red", 10)) == []


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_churn_probabilities_cover_all_users(spark, scale):
    scores = J.churn_prediction(spark, data_dir(scale)).toPandas()
    log = clean_log(user_log(spark, data_dir(scale)))
    left = {r.userId for r in log.where("page = 'Cancellation Confirmation'").select("userId").distinct().collect()}
    assert scores.userId.is_unique and len(scores) == log.select("userId").distinct().count()
    assert set(scores.userId[scores.churned == 1]) == left
    assert scores.probability.between(0, 1).all()
    if len(scores) >= 500:
        assert abs(scores.probability.mean() - scores.churned.mean()) <= 0.1


def _events(spark, rows):
    return spark.createDataFrame(rows, "userId string, ts long, page string, level string")


def test_behaviour_stops_before_the_cancellation(spark):
    before = [("1", 1, "NextSong", "paid"), ("1", 5, "Thumbs Down", "paid"), ("1", 9, "Cancel", "paid"),
              ("2", 3, "Cancellation Confirmation", "free")]
    after = [("1", 9, "NextSong", "free"), ("1", 12, "Cancellation Confirmation", "free"), ("2", 8, "Error", "free")]
    short = {r.userId: r for r in churn.user_behaviour(_events(spark, before)).collect()}
    full = {r.userId: r for r in churn.user_behaviour(_events(spark, before + after)).collect()}
    assert [short[u].features for u in "12"] == [full[u].features for u in "12"]
    assert set(full["2"].features) == {0.0}
    assert (short["1"].churned, full["1"].churned, full["2"].churned) == (0, 1, 1)


def test_churn_probabilities_learn_and_survive_few_cases(spark):
    rng = random.Random(3)
    rows = [(str(i), int(i % 4 == 0), [float(i % 4 == 0) + rng.gauss(0, 0.3), 1.0]) for i in range(400)]
    users = spark.createDataFrame(rows, "userId string, churned int, features array<double>")
    scores = churn.churn_probabilities(users).toPandas()
    assert ((scores.probability >= 0.5) == (scores.churned == 1)).mean() > 0.85
    for label in (0, 1):
        same = churn.churn_probabilities(users.withColumn("churned", F.lit(label)))
        assert {r.probability for r in same.collect()} == {float(label)}
    single = churn.churn_probabilities(users.withColumn("churned", (F.col("userId") == "7").cast("int")))
    assert single.where("probability between 0 and 1").count() == 400
    assert churn.churn_probabilities(users.where("userId in ('0', '1')")).where("probability between 0 and 1").count() == 2
    assert churn.churn_probabilities(users.limit(0)).count() == 0
