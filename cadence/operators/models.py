"""Fitted models: least squares through the origin, k-means on one feature,
and the tag classifier pipeline (top-terms counts, IDF, logistic regression).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, CountVectorizerModel, VectorAssembler, VectorSlicer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.storagelevel import StorageLevel

from cadence.operators.features import top_terms
from cadence.session import fresh_folder


# ---- regression ---------------------------------------------------------------

def fit_line_through_origin(df: DataFrame, x: str, y: str, max_iter: int = 5):
    """Least squares ``y ~ slope * x`` with no intercept and no regularisation,
    solved from the normal equations (one aggregation pass)."""
    data = VectorAssembler(inputCols=[x], outputCol="_x").transform(
        df.select(F.col(x).cast("double").alias(x), F.col(y).cast("double").alias("_y")))
    lr = LinearRegression(featuresCol="_x", labelCol="_y", fitIntercept=False, regParam=0.0,
                          maxIter=max_iter, solver="normal")
    return lr.fit(data)


def line_fit_report(df: DataFrame, x: str, y: str, slope: float) -> DataFrame:
    """slope, intercept 0.0 and the uncentred R-squared ``1 - SSE / sum(y^2)``
    (null when every y is 0), from one aggregation pass."""
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    resid = ys - F.lit(slope) * xs
    stats = df.agg(F.sum(resid * resid).alias("sse"), F.sum(ys * ys).alias("syy"))
    return stats.select(F.lit(slope).alias("slope"), F.lit(0.0).alias("intercept"),
                        (F.lit(1.0) - F.try_divide(F.col("sse"), F.col("syy"))).alias("r2"))


# ---- clustering -----------------------------------------------------------------

def kmeans_on(df: DataFrame, column: str, k: int = 5, seed: int = 42, max_iter: int = 100):
    """k-means (k-means|| start, Lloyd iterations run to convergence) on one
    numeric column. Returns the model and the assembled data."""
    data = VectorAssembler(inputCols=[column], outputCol="_features").transform(
        df.select(F.col(column).cast("double").alias(column)))
    model = KMeans(featuresCol="_features", k=k, seed=seed, maxIter=max_iter,
                   predictionCol="_cluster").fit(data)
    return model, data


def cluster_sizes(spark: SparkSession, model, data: DataFrame) -> DataFrame:
    """One row per non-empty cluster, ordered by centre: center, size.

    Members are assigned by the model (nearest centre) and counted with a
    partially aggregated group-by; the k centres come from the model.
    """
    centers = spark.createDataFrame(
        [(i, float(c[0])) for i, c in enumerate(model.clusterCenters())],
        "_cluster int, center double")
    sizes = model.transform(data).groupBy("_cluster").agg(F.count(F.lit(1)).alias("size"))
    return (sizes.join(F.broadcast(centers), on="_cluster")  # k rows
            .select("center", "size").orderBy("center"))


# ---- classifiers ------------------------------------------------------------------

class ScoringRegression(LogisticRegression):
    """Logistic regression whose fitted model can always score.

    A freshly fitted model of two classes keeps its training summary, which refers to the
    session. Once any job of the session has used an ``Observation``, the session can't be
    sent to executors and scoring fails. A model that was saved and loaded has no summary.
    """

    def _fit(self, dataset: DataFrame) -> LogisticRegressionModel:
        model = super()._fit(dataset)
        if model.numClasses > 2:
            return model
        folder = fresh_folder(dataset.sparkSession, "regression")
        model.save(folder)
        return LogisticRegressionModel.load(folder)


class TopTermsVectorizer(Estimator, HasInputCol, HasOutputCol):
    """Term counts over the ``vocabSize`` most frequent terms of the fitting data.

    Like Spark's ``CountVectorizer`` but with ties at the cut broken by term
    (code point order), so the vocabulary never depends on partitioning.
    Fitting is one partially aggregated count plus a bounded top-k; the fitted
    model is a ``CountVectorizerModel`` and runs in the JVM.
    """

    vocabSize = Param(Params._dummy(), "vocabSize", "number of most frequent terms kept",
                      typeConverter=TypeConverters.toInt)

    def __init__(self, inputCol: str = "words", outputCol: str = "tf", vocabSize: int = 1000):
        super().__init__()
        self._setDefault(vocabSize=1000)
        self._set(inputCol=inputCol, outputCol=outputCol, vocabSize=vocabSize)

    def getVocabSize(self) -> int:
        return self.getOrDefault(self.vocabSize)

    def _fit(self, dataset: DataFrame) -> CountVectorizerModel:
        terms = top_terms(dataset, self.getVocabSize(), self.getInputCol())
        vocabulary = [r["term"] for r in terms.orderBy("index").collect()]  # at most vocabSize
        return CountVectorizerModel.from_vocabulary(
            vocabulary, inputCol=self.getInputCol(), outputCol=self.getOutputCol())


def tag_classifier(vocab_size: int = 1000, reg_param: float = 0.0, max_iter: int = 10,
                   words: str = "words", label: str = "label"):
    """Pipeline: top-terms counts, IDF weights ``ln((N + 1) / (df + 1))``, and
    multinomial logistic regression with elastic-net mixing 0.

    Returns the pipeline and its vectoriser and regression stages, whose params
    a tuning grid varies.
    """
    vectorizer = TopTermsVectorizer(inputCol=words, outputCol="tf", vocabSize=vocab_size)
    idf = IDF(inputCol="tf", outputCol="features")
    lr = ScoringRegression(featuresCol="features", labelCol=label, maxIter=max_iter,
                           regParam=reg_param, elasticNetParam=0.0, family="auto")
    return Pipeline(stages=[vectorizer, idf, lr]), vectorizer, lr


class TagClassifier(Estimator):
    """The tag classifier as one estimator: top-terms counts, IDF weights and
    multinomial logistic regression (elastic-net mixing 0), fitted on a
    ``words`` array column and a ``label`` column; the fitted model is a
    ``PipelineModel`` of the three JVM stages.

    The words are turned into term counts once per fit. Only counts and labels are
    persisted meanwhile, as the words take several times their memory.
    """

    vocabSize = Param(Params._dummy(), "vocabSize", "number of most frequent terms kept",
                      typeConverter=TypeConverters.toInt)
    regParam = Param(Params._dummy(), "regParam", "regularisation strength",
                     typeConverter=TypeConverters.toFloat)
    maxIter = Param(Params._dummy(), "maxIter", "iterations of the optimiser",
                    typeConverter=TypeConverters.toInt)

    def __init__(self, wordsCol: str = "words", labelCol: str = "label", vocabSize: int = 1000,
                 regParam: float = 0.0, maxIter: int = 10):
        super().__init__()
        self.words, self.label = wordsCol, labelCol
        self._setDefault(vocabSize=1000, regParam=0.0, maxIter=10)
        self._set(vocabSize=vocabSize, regParam=regParam, maxIter=maxIter)

    def _vectorizer(self, dataset: DataFrame, vocab_size: int) -> CountVectorizerModel:
        return TopTermsVectorizer(inputCol=self.words, outputCol="tf", vocabSize=vocab_size).fit(dataset)

    def _regression(self) -> ScoringRegression:
        return ScoringRegression(featuresCol="features", labelCol=self.label, elasticNetParam=0.0, family="auto",
                                 maxIter=self.getOrDefault(self.maxIter), regParam=self.getOrDefault(self.regParam))

    def _fit(self, dataset: DataFrame):
        vectorizer = self._vectorizer(dataset, self.getOrDefault(self.vocabSize))
        counts = vectorizer.transform(dataset).select(self.label, "tf").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            idf = IDF(inputCol="tf", outputCol="features").fit(counts)
            lr = self._regression().fit(idf.transform(counts))
        finally:
            counts.unpersist()
        return PipelineModel(stages=[vectorizer, idf, lr])

    @contextmanager
    def held_out_predictions(self, dataset: DataFrame, held_out: Column,
                             paramMaps: Sequence[dict]) -> Iterator[Callable[[int], DataFrame]]:
        """For tuning: a function that fits one of the candidates on the rows that are not
        held out, and gives its predictions for those that are.

        Terms are counted once for all candidates, over the largest vocabulary. A smaller
        vocabulary is the start of it, and so are its counts.
        """
        candidates = [self.copy(p) for p in paramMaps]
        sizes = {c.getOrDefault(c.vocabSize) for c in candidates}
        vectorizer = self._vectorizer(dataset.where(~held_out), max(sizes))
        counts = vectorizer.transform(dataset.withColumn("held_out", held_out)) \
            .select(self.label, "held_out", "tf").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            features = {}
            for size in sizes:
                first = _first_terms(counts, size, len(vectorizer.vocabulary))
                idf = IDF(inputCol="tf", outputCol="features").fit(first.where("NOT held_out"))
                features[size] = idf.transform(first).select(self.label, "held_out", "features")

            def predictions(index: int) -> DataFrame:
                candidate = candidates[index]
                rows = features[candidate.getOrDefault(candidate.vocabSize)]
                return candidate._regression().fit(rows.where("NOT held_out")).transform(rows.where("held_out"))

            yield predictions
        finally:
            counts.unpersist()


def _first_terms(counts: DataFrame, size: int, width: int) -> DataFrame:
    """Term counts ``tf`` of ``width`` terms cut to the first ``size`` terms."""
    if size >= width:
        return counts
    return VectorSlicer(inputCol="all", outputCol="tf", indices=list(range(size))) \
        .transform(counts.withColumnRenamed("tf", "all")).drop("all")
