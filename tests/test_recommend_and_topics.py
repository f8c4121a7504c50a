"""Recommendations against a dense search and planted tastes; topics against planted themes."""

from __future__ import annotations

import random

import numpy as np
import pytest

from cadence.operators import recommend, topics
from cadence.operators.events import clean_log
from cadence.plans import event_log_jobs as J, question_jobs as Q
from cadence.sources.tables import questions, user_log
from tests.conftest import data_dir


def _plays(spark, rows):
    return spark.createDataFrame(rows, recommend.PLAYS)


@pytest.fixture(scope="module")
def circles(spark):
    """Made-up plays of 60 users, who hear only artists with their own remainder by 3."""
    rng = random.Random(5)
    return _plays(spark, [(u, i, rng.randint(1, 9)) for u in range(60) for i in range(90)
                          if u % 3 == i % 3 and rng.random() < 0.6])


def test_best_unknown_equals_a_dense_search(spark, circles):
    taste = recommend.learn_taste(circles, rank=4)
    users, items = ({r.id: np.array(r.features, float) for r in side.collect()} for side in taste)
    known = {(r.user, r.item) for r in circles.collect()}
    wanted = set()
    for u, vector in users.items():
        unknown = sorted((-(vector @ items[i]), i) for i in items if (u, i) not in known)
        wanted |= {(u, n + 1, i) for n, (_, i) in enumerate(unknown[:7])}
    for chunk, block in ((5000, 5000), (7, 11)):
        assert {tuple(r) for r in recommend.best_unknown(taste, circles, 7, chunk, block).collect()} == wanted


def test_learned_taste_beats_the_most_played(circles):
    hits = recommend.held_out_hits(circles)
    assert hits["taste"] > 2 * hits["most played"]


def test_users_who_know_all_and_too_few_plays(spark):
    plays = _plays(spark, [(1, 1, 1), (1, 2, 1), (2, 1, 5)])
    best = recommend.best_unknown(recommend.popularity(plays), plays)
    assert [tuple(r) for r in best.collect()] == [(2, 1, 2)]
    assert recommend.held_out_hits(plays.limit(0)) == {}


def test_numbers_are_unique_and_stable(spark):
    names = spark.range(5000).selectExpr("cast(id as string) as name")
    numbers = {r.name: r.number for r in recommend.with_number(names, "name", "number").collect()}
    again = {r.name: r.number for r in recommend.with_number(names.repartition(7), "name", "number").collect()}
    assert len(set(numbers.values())) == 5000 and numbers == again


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_artist_recommendations(spark, scale):
    found = J.artist_recommendations(spark, data_dir(scale)).toPandas()
    plays = clean_log(user_log(spark, data_dir(scale))).where("page = 'NextSong' and artist is not null")
    heard = plays.select("userId", "artist").distinct().toPandas()
    known, listeners = heard.groupby("userId").artist.agg(set), heard.artist.value_counts()
    assert set(found.userId) == {u for u, names in known.items() if len(names) < len(listeners)}
    for user, rows in found.groupby("userId"):
        assert sorted(rows["rank"]) == list(range(1, min(10, len(listeners) - len(known[user])) + 1))
        assert rows.artist.is_unique and not known[user] & set(rows.artist) and set(rows.artist) <= set(listeners.index)
    if len(known) >= 500:
        unknown = sum(listeners.sum() - listeners[list(names)].sum() for names in known)
        pairs = sum(len(listeners) - len(names) for names in known)
        assert listeners[found.artist].mean() > unknown / pairs


def test_planted_themes_are_found(spark):
    # made-up texts about one theme each, with words that all share
    themes = ["boat sail wind harbour anchor".split(), "flour oven bread yeast dough".split(),
              "guitar chord melody tune song".split()]
    rng = random.Random(1)
    rows = [(i, "<p>the and of " + " ".join(rng.choices(themes[i % 3], k=30)) + "</p>") for i in range(150)]
    docs = spark.createDataFrame(rows + rows[:9] + [(998, "the"), (999, None)], "Id long, Body string")
    shares = topics.find_topics(docs, k=3).toPandas()
    assert set(shares.Id) == set(range(150)) and len(shares) == 450
    assert np.allclose(shares.groupby("Id").share.sum(), 1)
    best = shares.loc[shares.groupby("Id").share.idxmax()]
    for row in best.itertuples():
        assert row.share > 0.8 and set(row.terms) == set(themes[row.Id % 3])
    assert topics.find_topics(docs.limit(0)).count() == topics.find_topics(docs.where("Id = 999")).count() == 0


def test_question_topics_cover_all_questions(spark, sf001):
    shares = Q.question_topics(spark, sf001).toPandas()
    assert np.allclose(shares.groupby("Id").share.sum(), 1)
    assert set(shares.Id) <= {r.Id for r in questions(spark, sf001).select("Id").collect()}
    assert shares.Id.nunique() > 0.9 * questions(spark, sf001).select("Id").distinct().count()
