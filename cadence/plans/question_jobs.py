"""Jobs over forum questions (table ``questions``): tokens, counts, scalers,
vocabulary, term weights and tag labels."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, functions as F

from cadence.operators import features as fe
from cadence.operators.topics import find_topics
from cadence.session import fresh_folder
from cadence.sources.tables import questions

log = logging.getLogger(__name__)

VOCABULARY_SIZE = 1000

# DuckDB forms of the per-row features, shared by the reference SQL below.
# DuckDB lower-cases U+0130 (capital I with dot above) to a plain 'i'; full
# Unicode lower-casing gives 'i' followed by U+0307 (combining dot above).


def _duck_lower(text: str) -> str:
    return f"lower(replace({text}, chr(304), 'i' || chr(775)))"


_BODY_TEXT = "coalesce(Body, '')"
_TITLE_BODY_TEXT = "coalesce(Title || Body, '')"
_TOKENS = f"regexp_extract_all({_duck_lower(_BODY_TEXT)}, '[A-Za-z0-9_]+')"
_BODY_LENGTH = f"CAST(len({_TOKENS}) AS INTEGER)"
_PARAGRAPHS = ("CAST((length(coalesce(Body, '')) - length(replace(coalesce(Body, ''), '</p>', '')))"
               " // 4 AS INTEGER)")
_LINKS = ("CAST((length(coalesce(Body, '')) - length(replace(coalesce(Body, ''), '</a>', '')))"
          " // 4 AS INTEGER)")
_TITLE_BODY = (f"CAST(len(regexp_extract_all({_duck_lower(_TITLE_BODY_TEXT)}, "
               "'[A-Za-z0-9_]+')) AS INTEGER)")


# DuckDB expressions for the counts, shared with the model jobs' reference SQL.
TITLE_BODY_COUNT_EXPR = _TITLE_BODY
PARAGRAPHS_EXPR = _PARAGRAPHS


def _features(spark: SparkSession, folder: str) -> DataFrame:
    return fe.with_text_features(questions(spark, folder))


def question_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-case word tokens of each question body, in text order."""
    return questions(spark, folder).select("Id", fe.tokens("Body").alias("words"))


QUESTION_TOKENS_SQL = f"SELECT Id, {_TOKENS} AS words FROM questions"


def question_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of word tokens in each question body."""
    return _features(spark, folder).select("Id", "BodyLength")


QUESTION_WORD_COUNTS_SQL = f"SELECT Id, {_BODY_LENGTH} AS BodyLength FROM questions"


def question_markup_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Closed paragraphs and links in each question body."""
    return _features(spark, folder).select("Id", "NumParagraphs", "NumLinks")


QUESTION_MARKUP_COUNTS_SQL = (f"SELECT Id, {_PARAGRAPHS} AS NumParagraphs, {_LINKS} AS NumLinks "
                              "FROM questions")


def title_body_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word tokens of the title joined directly to the body (0 if either is null)."""
    return _features(spark, folder).select("Id", "TitleBodyCount")


TITLE_BODY_WORD_COUNT_SQL = f"SELECT Id, {_TITLE_BODY} AS TitleBodyCount FROM questions"


def tag_index(spark: SparkSession, folder: str) -> DataFrame:
    """Each tag numbered by frequency (most frequent 0.0) with its row count."""
    return fe.label_order(questions(spark, folder))


TAG_INDEX_SQL = """
SELECT oneTag, CAST(row_number() OVER (ORDER BY rows DESC, oneTag ASC) - 1 AS DOUBLE) AS label, rows
FROM (SELECT oneTag, count(*) AS rows FROM questions WHERE oneTag IS NOT NULL GROUP BY oneTag)
"""


def question_feature_table(docs: DataFrame) -> DataFrame:
    """Id, the four counts and the tag label of every question row."""
    labels = fe.label_order(docs).select("oneTag", "label")
    return (fe.with_text_features(docs).join(labels, on="oneTag", how="left")
            .select("Id", "BodyLength", "NumParagraphs", "NumLinks", "TitleBodyCount", "label"))


def question_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """Derive and write the per-question feature table, with its scaled features
    and TF-IDF weights next to it; returns the written feature table."""
    docs = questions(spark, folder)
    out = fresh_folder(spark, "question-features")
    question_feature_table(docs).write.parquet(f"{out}/features")
    written = spark.read.parquet(f"{out}/features")
    scaled_features(written).write.parquet(f"{out}/scaled")
    tf_idf_table(docs).write.parquet(f"{out}/tf_idf")
    log.info("question features written to %s", out)
    return written


QUESTION_FEATURES_JOB_SQL = f"""
SELECT q.Id, {_BODY_LENGTH} AS BodyLength, {_PARAGRAPHS} AS NumParagraphs, {_LINKS} AS NumLinks,
       {_TITLE_BODY} AS TitleBodyCount, t.label
FROM questions q LEFT JOIN ({TAG_INDEX_SQL}) t ON q.oneTag = t.oneTag
"""


def scaled_features(features: DataFrame) -> DataFrame:
    """Id plus every scaled form of the counts, all fitted over every row:
    unit-length count vector, count vector over its standard deviation, and the
    title-plus-body count normalised, standardised and min-max rescaled."""
    counts = fe.assemble(features, fe.FEATURE_COLUMNS, "counts")
    counts = fe.assemble(counts, ["TitleBodyCount"], "tb")
    counts = fe.l2_normalize(counts, "counts", "counts_l2")
    counts = fe.l2_normalize(counts, "tb", "tb_l2")
    counts = fe.fit_stddev_scaler(counts, "counts", "counts_sd").transform(counts)
    counts = fe.fit_stddev_scaler(counts, "tb", "tb_z", with_mean=True).transform(counts)
    counts = fe.fit_minmax_scaler(counts, "tb", "tb_mm").transform(counts)
    return counts.select(
        "Id",
        fe.as_array("counts_l2").alias("normalized_features"),
        fe.as_array("counts_sd").alias("stddev_scaled_features"),
        fe.as_array("tb_l2")[0].alias("title_body_normalized"),
        fe.as_array("tb_z")[0].alias("title_body_zscore"),
        fe.as_array("tb_mm")[0].alias("title_body_minmax"),
    )


def normalized_features(spark: SparkSession, folder: str) -> DataFrame:
    """[BodyLength, NumParagraphs, NumLinks] of each row scaled to unit length."""
    v = fe.assemble(_features(spark, folder), fe.FEATURE_COLUMNS, "counts")
    return fe.l2_normalize(v, "counts", "unit").select("Id", fe.as_array("unit").alias("features"))


_NORM = f"sqrt({_BODY_LENGTH}::DOUBLE ^ 2 + {_PARAGRAPHS}::DOUBLE ^ 2 + {_LINKS}::DOUBLE ^ 2)"

NORMALIZED_FEATURES_SQL = f"""
SELECT Id, CASE WHEN n = 0 THEN [0.0, 0.0, 0.0] ELSE [b / n, p / n, l / n] END AS features
FROM (SELECT Id, {_BODY_LENGTH}::DOUBLE AS b, {_PARAGRAPHS}::DOUBLE AS p, {_LINKS}::DOUBLE AS l,
             {_NORM} AS n FROM questions)
"""


def title_body_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """The one-element [TitleBodyCount] vector scaled to unit length: 1.0 or 0.0."""
    v = fe.assemble(_features(spark, folder), ["TitleBodyCount"], "tb")
    return fe.l2_normalize(v, "tb", "unit").select("Id", fe.as_array("unit")[0].alias("value"))


TITLE_BODY_NORMALIZED_SQL = f"""
SELECT Id, CASE WHEN {_TITLE_BODY} > 0 THEN 1.0 ELSE 0.0 END AS value FROM questions
"""


def feature_scale_stddev(spark: SparkSession, folder: str) -> DataFrame:
    """The three counts divided by their sample standard deviations (not centred)."""
    v = fe.assemble(_features(spark, folder), fe.FEATURE_COLUMNS, "counts")
    model = fe.fit_stddev_scaler(v, "counts", "scaled")
    return model.transform(v).select("Id", fe.as_array("scaled").alias("features"))


FEATURE_SCALE_STDDEV_SQL = f"""
WITH f AS (SELECT Id, {_BODY_LENGTH}::DOUBLE AS b, {_PARAGRAPHS}::DOUBLE AS p,
                  {_LINKS}::DOUBLE AS l FROM questions),
     s AS (SELECT stddev_samp(b) AS sb, stddev_samp(p) AS sp, stddev_samp(l) AS sl FROM f)
SELECT Id, [CASE WHEN sb = 0 THEN 0.0 ELSE b / sb END,
            CASE WHEN sp = 0 THEN 0.0 ELSE p / sp END,
            CASE WHEN sl = 0 THEN 0.0 ELSE l / sl END] AS features
FROM f, s
"""


def feature_scale_zscore(spark: SparkSession, folder: str) -> DataFrame:
    """TitleBodyCount standardised by its mean and sample standard deviation."""
    v = fe.assemble(_features(spark, folder), ["TitleBodyCount"], "tb")
    model = fe.fit_stddev_scaler(v, "tb", "z", with_mean=True)
    return model.transform(v).select("Id", fe.as_array("z")[0].alias("value"))


FEATURE_SCALE_ZSCORE_SQL = f"""
WITH f AS (SELECT Id, {_TITLE_BODY}::DOUBLE AS x FROM questions),
     s AS (SELECT avg(x) AS m, stddev_samp(x) AS sd FROM f)
SELECT Id, CASE WHEN sd = 0 OR sd IS NULL THEN 0.0 ELSE (x - m) / sd END AS value FROM f, s
"""


def feature_scale_minmax(spark: SparkSession, folder: str) -> DataFrame:
    """TitleBodyCount rescaled to [0, 1] (0.5 everywhere when constant)."""
    v = fe.assemble(_features(spark, folder), ["TitleBodyCount"], "tb")
    model = fe.fit_minmax_scaler(v, "tb", "mm")
    return model.transform(v).select("Id", fe.as_array("mm")[0].alias("value"))


FEATURE_SCALE_MINMAX_SQL = f"""
WITH f AS (SELECT Id, {_TITLE_BODY}::DOUBLE AS x FROM questions),
     s AS (SELECT min(x) AS lo, max(x) AS hi FROM f)
SELECT Id, CASE WHEN hi = lo THEN 0.5 ELSE (x - lo) / (hi - lo) END AS value FROM f, s
"""


def question_lookup(spark: SparkSession, folder: str, question_id: int | None = None) -> DataFrame:
    """Counts and scaled title-plus-body count of one question (default: the
    smallest Id), with every scaler fitted over all rows first."""
    docs, x = questions(spark, folder), F.col("TitleBodyCount")
    fitted = fe.with_text_features(docs).agg(
        F.min("Id").alias("id"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("deviation"),
        F.min(x).alias("low"), F.max(x).alias("high")).first()
    wanted = fitted.id if question_id is None else question_id
    zscore = (x - F.lit(fitted.mean)) / F.lit(fitted.deviation) if fitted.deviation else F.lit(0.0)
    minmax = (x - F.lit(fitted.low)) / F.lit(fitted.high - fitted.low) if fitted.high != fitted.low else F.lit(0.5)
    one = fe.with_text_features(docs.where(F.col("Id") == F.lit(wanted).cast("bigint")))
    return one.select("Id", *fe.FEATURE_COLUMNS, x, F.when(x > 0, 1.0).otherwise(0.0).alias("normalized"),
                      zscore.alias("zscore"), minmax.alias("minmax")).distinct()


QUESTION_LOOKUP_SQL = f"""
WITH f AS (SELECT Id, {_BODY_LENGTH} AS BodyLength, {_PARAGRAPHS} AS NumParagraphs,
                  {_LINKS} AS NumLinks, {_TITLE_BODY} AS TitleBodyCount FROM questions),
     s AS (SELECT avg(TitleBodyCount) AS m, stddev_samp(TitleBodyCount) AS sd,
                  min(TitleBodyCount) AS lo, max(TitleBodyCount) AS hi FROM f)
SELECT DISTINCT Id, BodyLength, NumParagraphs, NumLinks, TitleBodyCount,
       CASE WHEN TitleBodyCount > 0 THEN 1.0 ELSE 0.0 END AS normalized,
       CASE WHEN sd = 0 OR sd IS NULL THEN 0.0 ELSE (TitleBodyCount - m) / sd END AS zscore,
       CASE WHEN hi = lo THEN 0.5 ELSE (TitleBodyCount - lo) / (hi - lo) END AS minmax
FROM f, s WHERE Id = (SELECT min(Id) FROM questions)
"""


def tag_text_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per tag (null is a group): questions and mean body words, paragraphs, links."""
    return _features(spark, folder).groupBy("oneTag").agg(
        F.count(F.lit(1)).alias("questions"),
        F.avg("BodyLength").alias("avg_words"),
        F.avg("NumParagraphs").alias("avg_paragraphs"),
        F.avg("NumLinks").alias("avg_links"))


TAG_TEXT_STATS_SQL = f"""
SELECT oneTag, count(*) AS questions, avg({_BODY_LENGTH}) AS avg_words,
       avg({_PARAGRAPHS}) AS avg_paragraphs, avg({_LINKS}) AS avg_links
FROM questions GROUP BY oneTag
"""


def word_count_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Longest over shortest title-plus-body count; null when the shortest is 0."""
    stats = _features(spark, folder).agg(F.max("TitleBodyCount").alias("hi"),
                                         F.min("TitleBodyCount").alias("lo"))
    ratio = F.try_divide(F.col("hi").cast("double"), F.col("lo").cast("double"))
    return stats.select(ratio.alias("ratio"),
                        F.round(ratio, 0).cast("bigint").alias("ratio_rounded"))


WORD_COUNT_RATIO_SQL = f"""
SELECT r AS ratio, CAST(round(r) AS BIGINT) AS ratio_rounded
FROM (SELECT CASE WHEN min(x) = 0 THEN NULL ELSE max(x)::DOUBLE / min(x) END AS r
      FROM (SELECT {_TITLE_BODY} AS x FROM questions))
"""


def word_count_mean_stddev(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and sample standard deviation of the title-plus-body count."""
    return _features(spark, folder).agg(F.avg("TitleBodyCount").alias("mean"),
                                        F.stddev_samp("TitleBodyCount").alias("stddev"))


WORD_COUNT_MEAN_STDDEV_SQL = f"""
SELECT avg(x) AS mean, stddev_samp(x) AS stddev FROM (SELECT {_TITLE_BODY} AS x FROM questions)
"""


def approx_word_count_quantiles(spark: SparkSession, folder: str,
                                probabilities=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of BodyLength (Greenwald-Khanna sketches merged
    across partitions): each value occurs in the input and its rank is within
    n / accuracy of q * n."""
    qs = F.array(*[F.lit(float(q)) for q in probabilities])
    sketch = _features(spark, folder).agg(
        F.percentile_approx("BodyLength", qs, accuracy).alias("values"))
    return sketch.select(F.arrays_zip(qs.alias("q"), F.col("values").alias("value")).alias("z")) \
        .select(F.explode("z").alias("z")).select(F.col("z.q").alias("q"),
                                                  F.col("z.value").cast("int").alias("value"))


def _tokenized(spark: SparkSession, folder: str) -> DataFrame:
    return fe.with_tokens(questions(spark, folder))


def question_vocabulary(spark: SparkSession, folder: str, size: int = VOCABULARY_SIZE) -> DataFrame:
    """The ``size`` most frequent body tokens: index, term, count."""
    return fe.top_terms(_tokenized(spark, folder), size)


_TERM_COUNTS = f"SELECT unnest({_TOKENS}) AS term FROM questions"

QUESTION_VOCABULARY_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, term ASC) - 1 AS INTEGER) AS index, term, count
FROM (SELECT term, count(*) AS count FROM ({_TERM_COUNTS}) GROUP BY term)
ORDER BY count DESC, term ASC LIMIT 1000
"""


def term_frequency_table(docs: DataFrame, size: int = VOCABULARY_SIZE) -> DataFrame:
    """(Id, term, tf) over the ``size``-term vocabulary; copies of a question
    (same Id) give one set of rows."""
    tokenized = fe.with_tokens(docs)
    vocabulary = fe.top_terms(tokenized, size)
    unique_docs = fe.with_tokens(docs.dropDuplicates(["Id"]))
    return fe.term_frequencies(unique_docs, vocabulary)


def term_frequencies(spark: SparkSession, folder: str, size: int = VOCABULARY_SIZE) -> DataFrame:
    """Raw count of each vocabulary term in each question body."""
    return term_frequency_table(questions(spark, folder), size)


_VOCAB = (f"SELECT term FROM (SELECT term, count(*) AS count FROM ({_TERM_COUNTS}) GROUP BY term) "
          "ORDER BY count DESC, term ASC LIMIT 1000")

_TF = f"""
SELECT Id, term, count(*) AS tf
FROM (SELECT Id, unnest({_TOKENS}) AS term FROM (SELECT DISTINCT * FROM questions))
WHERE term IN ({_VOCAB})
GROUP BY Id, term
"""

TERM_FREQUENCIES_SQL = _TF


def tf_idf_table(docs: DataFrame, size: int = VOCABULARY_SIZE) -> DataFrame:
    """(Id, term, weight): tf times the smoothed IDF over all rows, copies counted."""
    vocabulary = fe.top_terms_with_documents(fe.with_tokens(docs), size)
    n_docs = docs.count()
    words = fe.with_tokens(docs.dropDuplicates(["Id"])).select("Id", F.explode("words").alias("term"))
    # one row per vocabulary term on the right: bounded by ``size``
    tf = words.join(F.broadcast(vocabulary), on="term").groupBy("Id", "term", "df").agg(F.count(F.lit(1)).alias("tf"))
    return tf.select("Id", "term", fe.idf_weight(F.col("tf"), F.col("df"), n_docs).alias("weight"))


def tf_idf_weights(spark: SparkSession, folder: str, size: int = VOCABULARY_SIZE) -> DataFrame:
    """TF-IDF weight of each vocabulary term in each question body."""
    return tf_idf_table(questions(spark, folder), size)


TF_IDF_WEIGHTS_SQL = f"""
WITH tf AS ({_TF}),
     d AS (SELECT term, count(*) AS df
           FROM (SELECT DISTINCT rid, term FROM
                 (SELECT rid, unnest(toks) AS term
                  FROM (SELECT row_number() OVER () AS rid, {_TOKENS} AS toks FROM questions)))
           GROUP BY term),
     n AS (SELECT count(*) AS n FROM questions)
SELECT tf.Id, tf.term, tf.tf * ln((n.n + 1.0) / (d.df + 1.0)) AS weight
FROM tf JOIN d ON tf.term = d.term, n
"""


def question_search(spark: SparkSession, folder: str, phrase: str = "null value error in string function",
                    k: int = 10) -> DataFrame:
    """The ``k`` questions whose bodies match a phrase best: Id, Title, score, best first."""
    docs = questions(spark, folder)
    best = fe.search(docs, phrase, k)
    return (docs.select("Id", "Title").join(F.broadcast(best), "Id").dropDuplicates(["Id"])
            .select("Id", "Title", "score").orderBy(F.desc("score"), F.asc("Id")))


QUESTION_SEARCH_SQL = f"""
WITH docs AS (SELECT row_number() OVER () AS rid, Id, {_TOKENS} AS toks FROM questions),
     d AS (SELECT term, count(DISTINCT rid) AS df FROM (SELECT rid, unnest(toks) AS term FROM docs) GROUP BY term),
     n AS (SELECT count(*) AS n FROM questions),
     asked AS (SELECT unnest(['null', 'value', 'error', 'in', 'string', 'function']) AS term),
     q AS (SELECT asked.term, ln((n + 1.0) / (coalesce(df, 0) + 1.0)) AS asked FROM asked LEFT JOIN d USING (term), n),
     tf AS (SELECT Id, term, count(*) AS tf FROM
            (SELECT Id, unnest(toks) AS term FROM docs WHERE rid IN (SELECT min(rid) FROM docs GROUP BY Id)) GROUP BY ALL),
     w AS (SELECT Id, term, tf * ln((n + 1.0) / (df + 1.0)) AS weight FROM tf JOIN d USING (term), n),
     s AS (SELECT Id, sum(weight * asked) / nullif(sqrt(sum(weight * weight)) * (SELECT sqrt(sum(asked * asked)) FROM q), 0)
                  AS score
           FROM w LEFT JOIN q USING (term) GROUP BY Id)
SELECT s.Id, t.Title, score
FROM s JOIN (SELECT DISTINCT Id, Title FROM questions) t USING (Id)
WHERE score > 0 ORDER BY score DESC, s.Id LIMIT 10
"""


def question_topics(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` themes of all questions, and how much of each question belongs to which: Id, topic, share, terms."""
    return find_topics(questions(spark, folder), k)
