"""The themes that run through a collection of texts, by latent Dirichlet allocation."""

from __future__ import annotations

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, functions as F

from cadence.functions.text import tokens
from cadence.operators.features import top_terms_with_documents
from cadence.session import fresh_folder


def find_topics(docs: DataFrame, k: int = 10, size: int = 5000, common: float = 0.5, named_by: int = 5,
                batch_docs: int = 10_000, seed: int = 42, doc_id: str = "Id", text: str = "Body") -> DataFrame:
    """How much of each text belongs to each of ``k`` topics: (doc_id, topic, share, terms).

    Shares of a text sum to 1, and ``terms`` are the topic's ``named_by`` heaviest words. Markup is left
    out, and so are single characters and words in more than a ``common`` part of all texts, which tell no
    topics apart. Of the others, the ``size`` most frequent count. Rows that share an id are copies.
    A text without any such word has no row. Each step of the fit looks at about ``batch_docs`` texts.
    """
    spark = docs.sparkSession
    words = F.filter(tokens(F.regexp_replace(text, "<[^>]*>", " ")), lambda word: F.length(word) > 1)
    written = fresh_folder(spark, "topic-words")
    docs.dropDuplicates([doc_id]).select(doc_id, words.alias("words")).write.parquet(written)
    worded = spark.read.parquet(written)
    n_docs = worded.count()
    # at most ``size`` terms
    terms = [r["term"] for r in top_terms_with_documents(worded, size).where(F.col("df") <= common * n_docs)
             .orderBy("term").collect()]
    if not terms:
        return worded.select(doc_id, F.lit(0).alias("topic"), F.lit(0.0).alias("share"),
                             F.array(F.lit("")).alias("terms")).where(F.lit(False))
    counted = fresh_folder(spark, "topic-counts")
    counts = CountVectorizerModel.from_vocabulary(terms, inputCol="words", outputCol="features")
    counts.transform(worded).select(doc_id, "features").write.parquet(counted)
    vectors = spark.read.parquet(counted)
    model = LDA(k=k, seed=seed, maxIter=50, subsamplingRate=min(1.0, batch_docs / n_docs)).fit(vectors)
    names = {r["topic"]: [terms[i] for i in r["termIndices"]] for r in model.describeTopics(named_by).collect()}
    named = F.array(*(F.array(*map(F.lit, names[topic])) for topic in range(k)))
    return (model.transform(vectors)
            .select(doc_id, F.posexplode(vector_to_array("topicDistribution")).alias("topic", "share"))
            .where(F.col("share") > 0)  # only texts without words have shares of 0
            .withColumn("terms", F.get(named, F.col("topic"))))
