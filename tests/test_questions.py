"""Question text features: reference SQL at two scales and hand-computed cases."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.feature import IDF
from pyspark.sql import functions as F

from cadence.functions import markup_count, title_body, token_count, tokens
from cadence.operators import features as fe
from cadence.plans import question_jobs as Q
from tests.conftest import assert_matches_sql, data_dir

WITH_SQL = [
    ("question_tokens", Q.QUESTION_TOKENS_SQL),
    ("question_word_counts", Q.QUESTION_WORD_COUNTS_SQL),
    ("question_markup_counts", Q.QUESTION_MARKUP_COUNTS_SQL),
    ("title_body_word_count", Q.TITLE_BODY_WORD_COUNT_SQL),
    ("tag_index", Q.TAG_INDEX_SQL),
    ("question_features_job", Q.QUESTION_FEATURES_JOB_SQL),
    ("normalized_features", Q.NORMALIZED_FEATURES_SQL),
    ("title_body_normalized", Q.TITLE_BODY_NORMALIZED_SQL),
    ("feature_scale_stddev", Q.FEATURE_SCALE_STDDEV_SQL),
    ("feature_scale_zscore", Q.FEATURE_SCALE_ZSCORE_SQL),
    ("feature_scale_minmax", Q.FEATURE_SCALE_MINMAX_SQL),
    ("question_lookup", Q.QUESTION_LOOKUP_SQL),
    ("tag_text_stats", Q.TAG_TEXT_STATS_SQL),
    ("word_count_ratio", Q.WORD_COUNT_RATIO_SQL),
    ("word_count_mean_stddev", Q.WORD_COUNT_MEAN_STDDEV_SQL),
    ("question_vocabulary", Q.QUESTION_VOCABULARY_SQL),
    ("term_frequencies", Q.TERM_FREQUENCIES_SQL),
    ("tf_idf_weights", Q.TF_IDF_WEIGHTS_SQL),
    ("question_search", Q.QUESTION_SEARCH_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", WITH_SQL, ids=[n for n, _ in WITH_SQL])
def test_job_matches_sql(spark, scale, name, sql):
    folder = data_dir(scale)
    assert_matches_sql(getattr(Q, name)(spark, folder), folder, sql)


def _one(spark, text_rows, schema="t string"):
    return spark.createDataFrame(text_rows, schema)


def test_tokens_are_ascii_words_of_lowered_text(spark):
    # made-up texts for the test
    df = _one(spark, [("<p>Café a_b C++ it's</p>",), ("?!",), (None,), ("İstanbul",)])
    got = [r.w for r in df.select(tokens("t").alias("w")).collect()]
    assert got == [["p", "caf", "a_b", "c", "it", "s", "p"], [], [], ["i", "stanbul"]]
    counts = [r.n for r in df.select(token_count("t").alias("n")).collect()]
    assert counts == [7, 0, 0, 2]


def test_markup_counts_are_literal_and_case_sensitive(spark):
    df = _one(spark, [("</p></P></p>",), (None,), ("<a href='x'>y</a></a>",)])
    got = [(r.p, r.a) for r in df.select(markup_count("t", "</p>").alias("p"),
                                         markup_count("t", "</a>").alias("a")).collect()]
    assert got == [(2, 0), (0, 0), (0, 2)]


def test_title_body_joins_without_separator(spark):
    df = spark.createDataFrame([("a b", "c"), ("a", None), ("x", "y z")], "Title string, Body string")
    got = [(r.tb, r.n) for r in df.select(title_body().alias("tb"),
                                          token_count(title_body()).alias("n")).collect()]
    assert got == [("a bc", 2), (None, 0), ("xy z", 2)]


def test_normalizer_keeps_zero_vectors(spark):
    df = spark.createDataFrame([(0.0, 0.0), (2.0, 0.0), (3.0, 4.0)], "a double, b double")
    v = fe.l2_normalize(fe.assemble(df, ["a", "b"], "v"), "v", "u")
    assert [r.u for r in v.select(fe.as_array("u").alias("u")).collect()] == \
        [[0.0, 0.0], [1.0, 0.0], [0.6, 0.8]]


def test_scalers_on_known_values(spark):
    df = spark.createDataFrame([(0.0, 5.0), (2.0, 5.0), (4.0, 5.0)], "x double, c double")
    v = fe.assemble(df, ["x", "c"], "v")
    sd = fe.fit_stddev_scaler(v, "v", "o").transform(v).select(fe.as_array("o").alias("o"))
    z = fe.fit_stddev_scaler(v, "v", "o", with_mean=True).transform(v).select(fe.as_array("o").alias("o"))
    mm = fe.fit_minmax_scaler(v, "v", "o").transform(v).select(fe.as_array("o").alias("o"))
    assert [r.o for r in sd.collect()] == [[0.0, 0.0], [1.0, 0.0], [2.0, 0.0]]
    assert [r.o for r in z.collect()] == [[-1.0, 0.0], [0.0, 0.0], [1.0, 0.0]]
    assert [r.o for r in mm.collect()] == [[0.0, 0.5], [0.5, 0.5], [1.0, 0.5]]


def test_idf_of_term_in_every_document_is_zero(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "a c"), (3, "a")], "Id long, Body string")
    weights = Q.tf_idf_table(docs, size=10)
    got = {(r.Id, r.term): r.weight for r in weights.collect()}
    assert got[(1, "a")] == 0.0 and got[(3, "a")] == 0.0
    assert got[(1, "b")] == pytest.approx(math.log(4 / 2))


def test_relational_tf_idf_equals_ml_pipeline(spark):
    folder = data_dir("sf0.01")
    docs = fe.with_tokens(Q.questions(spark, folder).dropDuplicates(["Id"]))
    vocab = [r.term for r in fe.top_terms(docs, 200).orderBy("index").collect()]
    counts = fe.vectorizer_from(vocab).transform(docs)
    idf = IDF(inputCol="tf", outputCol="w").fit(counts).transform(counts)
    arr = idf.select("Id", fe.as_array("w").alias("w")).collect()
    ml = {(r.Id, vocab[i]): x for r in arr for i, x in enumerate(r.w) if x != 0.0}
    unique = Q.questions(spark, folder).dropDuplicates(["Id"])
    rel = {(r.Id, r.term): r.weight for r in Q.tf_idf_table(unique, 200).collect()}
    rel = {k: v for k, v in rel.items() if v != 0.0}
    assert ml.keys() == rel.keys()
    assert all(ml[k] == pytest.approx(rel[k], rel=1e-12) for k in ml)


def test_tag_index_breaks_ties_by_code_point(spark):
    df = spark.createDataFrame([("src2",), ("src10",), ("src1",), ("x",), ("x",), (None,)], "oneTag string")
    got = [(r.oneTag, r.label, r.rows) for r in fe.label_order(df).orderBy("label").collect()]
    assert got == [("x", 0.0, 2), ("src1", 1.0, 1), ("src10", 2.0, 1), ("src2", 3.0, 1)]


def test_vocabulary_does_not_depend_on_partitioning(spark):
    folder = data_dir("sf0.01")
    docs = fe.with_tokens(Q.questions(spark, folder))
    one = [tuple(r) for r in fe.top_terms(docs.coalesce(1), 300).collect()]
    many = [tuple(r) for r in fe.top_terms(docs.repartition(7), 300).collect()]
    assert one == many


def test_quantiles_are_within_rank_error(spark):
    folder = data_dir("sf0.01")
    values = sorted(r.BodyLength for r in Q.question_word_counts(spark, folder).collect())
    n = len(values)
    for row in Q.approx_word_count_quantiles(spark, folder).collect():
        assert row.value in values
        lo = values.index(row.value)
        hi = n - 1 - values[::-1].index(row.value)
        target = row.q * n
        assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_text_features_stay_in_the_jvm(spark):
    plan = Q.question_feature_table(Q.questions(spark, data_dir("sf0.01")))._jdf \
        .queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan
