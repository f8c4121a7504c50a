"""Model jobs over forum questions: regression, clustering, splits, metrics,
the tag classifier and its tuning."""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.storagelevel import StorageLevel

from cadence.operators import features as fe
from cadence.operators import models as mo
from cadence.operators import selection as se
from cadence.plans.question_jobs import PARAGRAPHS_EXPR, TAG_INDEX_SQL, TITLE_BODY_COUNT_EXPR
from cadence.session import fresh_folder
from cadence.sources.tables import questions

log = logging.getLogger(__name__)

SEED = 42


def paragraph_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Paragraph count regressed on title-plus-body word count through the
    origin: slope, intercept (0) and uncentred R-squared."""
    feats = fe.with_text_features(questions(spark, folder)).select("TitleBodyCount", "NumParagraphs")
    model = mo.fit_line_through_origin(feats, "TitleBodyCount", "NumParagraphs")
    slope = float(model.coefficients[0])
    return mo.line_fit_report(feats, "TitleBodyCount", "NumParagraphs", slope)


PARAGRAPH_REGRESSION_SQL = f"""
WITH f AS (SELECT {TITLE_BODY_COUNT_EXPR}::DOUBLE AS x, {PARAGRAPHS_EXPR}::DOUBLE AS y
           FROM questions),
     s AS (SELECT sum(x * y) / sum(x * x) AS slope FROM f)
SELECT slope, 0.0 AS intercept,
       1 - sum((y - slope * x) * (y - slope * x)) / nullif(sum(y * y), 0) AS r2
FROM f, s GROUP BY slope
"""


def word_count_kmeans(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Five clusters of title-plus-body word count: center and size, by center."""
    feats = fe.with_text_features(questions(spark, folder)).select("TitleBodyCount")
    model, data = mo.kmeans_on(feats, "TitleBodyCount", k=k, seed=SEED)
    return mo.cluster_sizes(spark, model, data)


def _ids(spark: SparkSession, folder: str) -> DataFrame:
    return questions(spark, folder).select("Id")


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each question row marked 'train' (90 %) or 'test' (10 %), seed 42."""
    return se.assign_split(_ids(spark, folder), [90, 10], ["train", "test"], SEED)


def three_way_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each question row marked 'train', 'test' or 'validation' (60/20/20), seed 42."""
    return se.assign_split(_ids(spark, folder), [60, 20, 20], ["train", "test", "validation"], SEED)


def _tagged(spark: SparkSession, folder: str) -> tuple[DataFrame, list[str]]:
    """Tagged questions with tokens and a label fixed once over all of them,
    and the label names in index order (one per distinct tag)."""
    docs = questions(spark, folder).where(F.col("oneTag").isNotNull())
    labels = [r["oneTag"] for r in fe.label_order(docs).orderBy("label").collect()]
    tagged = docs.select("Id", "oneTag", fe.tokens("Body").alias("words"),
                         fe.label_lookup(labels).alias("label"))
    return tagged, labels


def classifier_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy and weighted F1 of the majority-tag baseline (predict label 0)."""
    docs = questions(spark, folder).where(F.col("oneTag").isNotNull())
    labelled = docs.join(fe.label_order(docs).select("oneTag", "label"), on="oneTag")
    return se.classification_metrics(labelled.withColumn("prediction", F.lit(0.0)))


CLASSIFIER_METRICS_SQL = f"""
WITH l AS (SELECT t.label FROM questions q JOIN ({TAG_INDEX_SQL}) t ON q.oneTag = t.oneTag),
     c AS (SELECT label, count(*) AS support, count(*) FILTER (WHERE label = 0.0) AS tp,
                  CASE WHEN label = 0.0 THEN (SELECT count(*) FROM l) ELSE 0 END AS predicted
           FROM l GROUP BY label)
SELECT CAST(sum(tp) AS BIGINT) AS correct, CAST(sum(support) AS BIGINT) AS total,
       sum(tp) / sum(support) AS accuracy,
       sum(support * CASE WHEN support + predicted = 0 THEN 0.0
                          ELSE 2.0 * tp / (support + predicted) END) / sum(support) AS weighted_f1
FROM c
"""


def tag_logistic_regression(spark: SparkSession, folder: str, vocab_size: int = 1000) -> DataFrame:
    """Multinomial logistic regression of tag on TF-IDF body features (10
    iterations, no regularisation; binomial for two tags). Returns the training
    predictions; writes the coefficient matrix and intercepts beside them and
    logs the training accuracy."""
    tagged, _ = _tagged(spark, folder)
    all_docs = fe.with_tokens(questions(spark, folder))
    pipeline, _, _ = mo.tag_classifier(vocab_size=vocab_size)
    vectorizer, idf, lr = pipeline.getStages()
    # vocabulary and IDF over all question rows, as in the TF-IDF table
    counts_model = vectorizer.fit(all_docs)
    idf_model = idf.fit(counts_model.transform(all_docs))
    train = idf_model.transform(counts_model.transform(tagged)).persist(StorageLevel.MEMORY_AND_DISK)
    out = fresh_folder(spark, "tag-logistic-regression")
    try:
        model = lr.fit(train)
        model.transform(train).select("Id", "label", "prediction").write.parquet(f"{out}/predictions")
    finally:
        train.unpersist()
    write_weights(spark, model, counts_model.vocabulary, out)
    predictions = spark.read.parquet(f"{out}/predictions")
    right = predictions.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
    log.info("coefficients %dx%d and intercepts in %s; training accuracy %.4f",
             model.coefficientMatrix.numRows, model.coefficientMatrix.numCols, out, right)
    return predictions


def write_weights(spark: SparkSession, model, vocabulary: list[str], out: str) -> None:
    """Write a fitted classifier's weights as tables: ``out/coefficients``
    (label, term, weight; non-zero weights only) and ``out/intercepts`` (label,
    intercept). Their size is classes x vocabulary terms, a model size."""
    matrix = model.coefficientMatrix.toArray()
    first = 1 if len(matrix) == 1 else 0  # a model of two labels has the weights of label 1 alone
    rows = [(float(c), vocabulary[j], float(w)) for c, row in enumerate(matrix, first)
            for j, w in enumerate(row) if w != 0.0]
    spark.createDataFrame(rows, "label double, term string, weight double") \
        .write.parquet(f"{out}/coefficients")
    spark.createDataFrame([(float(c), float(b)) for c, b in enumerate(model.interceptVector, first)],
                          "label double, intercept double").write.parquet(f"{out}/intercepts")


def _grid(classifier, vocab_sizes, reg_params=(0.0,), max_iters=(10,)):
    return (ParamGridBuilder().addGrid(classifier.vocabSize, list(vocab_sizes))
            .addGrid(classifier.regParam, list(reg_params))
            .addGrid(classifier.maxIter, list(max_iters)).build())


def tune_tag_classifier(train: DataFrame, vocab_sizes, reg_params=(0.0,), max_iters=(10,),
                        folds: int = 3):
    """Cross-validate the tag classifier over the grid on ``train`` (weighted
    F1) and refit the best candidate on all of it. Returns the tuned model and
    a list of (candidate params, mean score).

    The words are kept on disk. In memory they would push out what the fits read at every step."""
    classifier = mo.TagClassifier()
    grid = _grid(classifier, vocab_sizes, reg_params, max_iters)
    data = train.select("words", "label", se.fold_column(["Id"], folds, SEED).alias("fold")) \
        .persist(StorageLevel.DISK_ONLY)
    try:
        cv_model = se.cross_validate(classifier, grid, data, "fold", folds,
                                     parallelism=min(len(grid), 4))
    finally:
        data.unpersist()
    scores = [({p.name: v for p, v in params.items()}, float(m))
              for params, m in zip(grid, cv_model.avgMetrics)]
    for params, m in scores:
        log.info("candidate %s: mean weighted F1 %.4f", params, m)
    return cv_model.bestModel, scores


def _score_test(model: PipelineModel, test: DataFrame) -> DataFrame:
    return model.transform(test).select("Id", "label", "prediction")


def tag_classifier_train_eval(spark: SparkSession, folder: str) -> DataFrame:
    """Split tagged questions 60/20/20, tune the vocabulary size (10,000 or
    20,000) by 3-fold cross-validation on train, refit, and score the test
    rows; the validation rows stay unused."""
    tagged, _ = _tagged(spark, folder)
    parts = se.assign_split(tagged, [60, 20, 20], ["train", "test", "validation"], SEED)
    train = parts.where(F.col("split") == "train")
    test = parts.where(F.col("split") == "test")
    model, scores = tune_tag_classifier(train, [10_000, 20_000])
    out = fresh_folder(spark, "tag-classifier-train-eval")
    _score_test(model, test).write.parquet(out)
    scored = spark.read.parquet(out)
    report = scored.agg(F.count_if(F.col("label") == F.col("prediction")).alias("correct"),
                        F.count(F.lit(1)).alias("total")).first()
    log.info("test: %d correct of %d; cross-validation %s", report["correct"], report["total"],
             scores)
    return scored


def cross_validate_vocab(spark: SparkSession, folder: str) -> DataFrame:
    """Mean 3-fold weighted F1 of the tag classifier for vocabulary sizes
    10,000 and 20,000 on the training part of the 60/20/20 split."""
    tagged, _ = _tagged(spark, folder)
    train = se.assign_split(tagged, [60, 20, 20], ["train", "test", "validation"], SEED) \
        .where(F.col("split") == "train")
    _, scores = tune_tag_classifier(train, [10_000, 20_000])
    rows = [(int(params["vocabSize"]), m) for params, m in scores]
    return spark.createDataFrame(rows, "vocab_size int, avg_f1 double")


GRID_VOCAB = (1000, 5000)
GRID_REG = (0.0, 0.1)


def grid_search_model(spark: SparkSession, folder: str):
    """The tuned tag classifier of the 90/10 grid search: model, scores, split."""
    tagged, labels = _tagged(spark, folder)
    parts = se.assign_split(tagged, [90, 10], ["train", "test"], SEED)
    train = parts.where(F.col("split") == "train")
    model, scores = tune_tag_classifier(train, GRID_VOCAB, GRID_REG, (10,))
    best = max(scores, key=lambda s: s[1])
    log.info("chosen candidate %s", best)
    return model, scores, parts, labels


def tag_classifier_grid_search(spark: SparkSession, folder: str) -> DataFrame:
    """Grid-search vocabulary (1,000 or 5,000) and regularisation (0 or 0.1)
    by 3-fold cross-validation on 90 % of tagged questions; score the 10 %."""
    model, _, parts, _ = grid_search_model(spark, folder)
    out = fresh_folder(spark, "tag-classifier-grid-search")
    _score_test(model, parts.where(F.col("split") == "test")).write.parquet(out)
    scored = spark.read.parquet(out)
    report = scored.agg(F.count_if(F.col("label") == F.col("prediction")).alias("correct"),
                        F.count(F.lit(1)).alias("total")).first()
    log.info("test: %d correct of %d", report["correct"], report["total"])
    return scored


def batch_predict(model: PipelineModel, docs: DataFrame, labels: list[str]) -> DataFrame:
    """Score documents (null body = empty text): Id, predicted_tag and its probability."""
    names = F.array(*[F.lit(n) for n in labels])
    scored = model.transform(docs.select("Id", fe.tokens("Body").alias("words")))
    return scored.select(
        "Id",
        F.element_at(names, F.col("prediction").cast("int") + 1).alias("predicted_tag"),
        F.array_max(vector_to_array("probability")).alias("probability"))


def tag_batch_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Score every question, tagged or not, with the tuned classifier: fit it
    once, save it, load it, write the scored table and return it."""
    model, _, _, labels = grid_search_model(spark, folder)
    out = fresh_folder(spark, "tag-batch-predict")
    model.write().save(f"{out}/model")
    loaded = PipelineModel.load(f"{out}/model")
    batch_predict(loaded, questions(spark, folder), labels).write.parquet(f"{out}/scored")
    return spark.read.parquet(f"{out}/scored")
