"""Plan properties: results do not depend on partitioning, and the plain event
and question jobs never evaluate Python."""

from __future__ import annotations

import pytest

from cadence.operators import events as ev
from cadence.operators import features as fe
from cadence.plans import event_log_jobs as J
from cadence.plans import question_jobs as Q
from cadence.sources import event_feed as ef
from cadence.sources.tables import event_lines
from tests.conftest import data_dir, rows_of

LOG_OPERATORS = {
    "plays_per_hour": ev.plays_per_hour,
    "events_per_user": ev.events_per_user,
    "user_activity": ev.user_activity,
    "top_artists": lambda df: ev.top_artists(df, 10, with_rank=True),
    "unvisited_pages": ev.unvisited_pages,
    "enrich_log": lambda df: ev.enrich_log(ev.clean_log(df)),
    "session_summary": lambda df: ev.session_summary(ev.clean_log(df)),
    "churn_labels": lambda df: ev.churn_labels(ev.clean_log(df)),
}


@pytest.mark.parametrize("name", sorted(LOG_OPERATORS))
def test_log_operators_ignore_partitioning(spark, name):
    log = J.user_log(spark, data_dir("odd"))
    op = LOG_OPERATORS[name]
    assert rows_of(op(log.coalesce(1))) == rows_of(op(log.repartition(7)))


@pytest.mark.parametrize("name", ["top_terms", "label_order", "term_frequency_table", "tf_idf_table"])
def test_text_operators_ignore_partitioning(spark, name):
    docs = Q.questions(spark, data_dir("odd"))
    ops = {
        "top_terms": lambda d: fe.top_terms(fe.with_tokens(d), 300),
        "label_order": fe.label_order,
        "term_frequency_table": lambda d: Q.term_frequency_table(d, 300),
        "tf_idf_table": lambda d: Q.tf_idf_table(d, 300),
    }
    op = ops[name]
    assert rows_of(op(docs.coalesce(1))) == rows_of(op(docs.repartition(7)))


def test_churn_labels_need_no_window(spark):
    plan = J.churned_users(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan


def test_feed_parsing_ignores_partitioning(spark):
    lines = event_lines(spark, data_dir("odd"))
    one = rows_of(ef.parse_event_lines(lines.coalesce(1)))
    seven = rows_of(ef.parse_event_lines(lines.repartition(7)))
    assert one == seven


PLAIN_JOBS = [
    (J, "plays_per_hour"), (J, "songs_per_hour_sql"), (J, "hourly_plays_by_level"),
    (J, "hour_of_day_events"), (J, "events_per_user"), (J, "avg_hour_per_user"),
    (J, "female_user_count"), (J, "approx_distinct_users"), (J, "pages_of_empty_user"),
    (J, "unvisited_pages_empty_user"), (J, "top_artist"), (J, "top_artists_k"),
    (J, "cleaning_row_counts"), (J, "distinct_pages"), (J, "distinct_clean_users"),
    (J, "user_events"), (J, "downgrade_events"), (J, "user_activity_summary"),
    (J, "session_summary"), (J, "churned_users"), (J, "user_phase_summary"),
    (J, "user_phase_timeline"),
    (J, "event_log_describe"), (Q, "question_tokens"), (Q, "question_word_counts"),
    (Q, "question_markup_counts"), (Q, "title_body_word_count"), (Q, "tag_index"),
    (Q, "tag_text_stats"), (Q, "word_count_ratio"), (Q, "word_count_mean_stddev"),
    (Q, "approx_word_count_quantiles"), (Q, "question_vocabulary"), (Q, "term_frequencies"),
    (Q, "tf_idf_weights"),
]


@pytest.mark.parametrize("module,name", PLAIN_JOBS, ids=[n for _, n in PLAIN_JOBS])
def test_plain_jobs_never_evaluate_python(spark, module, name):
    df = getattr(module, name)(spark, data_dir("sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan
