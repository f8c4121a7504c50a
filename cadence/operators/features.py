"""Text features of forum questions, scalers and term statistics.

Per-row features are native column expressions (one projection, no Python).
Fitted transformations use ``pyspark.ml`` so they compose into pipelines; term
statistics are plain group-bys so they scale with the number of documents.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import (
    CountVectorizerModel, MinMaxScaler, Normalizer, StandardScaler, VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window, functions as F

from cadence.functions.text import markup_count, title_body, token_count, tokens

# Counted markup: closing paragraph and closing link tags.
PARAGRAPH_CLOSE = "</p>"
LINK_CLOSE = "</a>"
FEATURE_COLUMNS = ("BodyLength", "NumParagraphs", "NumLinks")


# ---- per-row features -------------------------------------------------------

def with_text_features(docs: DataFrame, title: str = "Title", body: str = "Body") -> DataFrame:
    """Add BodyLength, NumParagraphs, NumLinks and TitleBodyCount (all int).

    TitleBodyCount counts tokens of title immediately followed by body, and is 0
    when either is null.
    """
    return docs.withColumns({
        "BodyLength": token_count(body),
        "NumParagraphs": markup_count(body, PARAGRAPH_CLOSE),
        "NumLinks": markup_count(body, LINK_CLOSE),
        "TitleBodyCount": token_count(title_body(title, body)),
    })


def with_tokens(docs: DataFrame, text: str = "Body", out: str = "words") -> DataFrame:
    """Add the token array of ``text`` (empty for null)."""
    return docs.withColumn(out, tokens(text))


# ---- vectors and scalers ----------------------------------------------------

def assemble(df: DataFrame, columns: Sequence[str], out: str = "features") -> DataFrame:
    """Pack numeric columns, in order, into one vector column (null is an error)."""
    return VectorAssembler(inputCols=list(columns), outputCol=out).transform(df)


def as_array(vector: str) -> Column:
    """A vector column as ``array<double>``."""
    return vector_to_array(F.col(vector), "float64")


def l2_normalize(df: DataFrame, vector: str, out: str) -> DataFrame:
    """Divide each row's vector by its Euclidean length; a zero vector stays zero."""
    return Normalizer(inputCol=vector, outputCol=out, p=2.0).transform(df)


def fit_stddev_scaler(df: DataFrame, vector: str, out: str, with_mean: bool = False):
    """Fit ``x / s`` (or ``(x - mean) / s`` with ``with_mean``) per feature.

    ``s`` is the sample standard deviation over all rows; a constant feature
    scales to 0. Fitting is one aggregation pass.
    """
    return StandardScaler(inputCol=vector, outputCol=out, withStd=True,
                          withMean=with_mean).fit(df)


def fit_minmax_scaler(df: DataFrame, vector: str, out: str):
    """Fit ``(x - min) / (max - min)`` per feature; a constant feature gives 0.5."""
    return MinMaxScaler(inputCol=vector, outputCol=out).fit(df)


# ---- term statistics --------------------------------------------------------

def term_counts(tokenized: DataFrame, words: str = "words") -> DataFrame:
    """Total occurrences of every term over all rows: (term, count)."""
    return (tokenized.select(F.explode(words).alias("term"))
            .groupBy("term").agg(F.count(F.lit(1)).alias("count")))


def top_terms(tokenized: DataFrame, size: int, words: str = "words") -> DataFrame:
    """The ``size`` most frequent terms: (index, term, count), most frequent first,
    ties broken by term in code point order, so the result never depends on
    partitioning. The cut is a bounded top-k; the index is numbered over at
    most ``size`` rows."""
    top = term_counts(tokenized, words).orderBy(F.desc("count"), F.asc("term")).limit(size)
    order = Window.orderBy(F.desc("count"), F.asc("term"))
    return top.select((F.row_number().over(order) - 1).cast("int").alias("index"), "term", "count")


def top_terms_with_documents(tokenized: DataFrame, size: int, words: str = "words") -> DataFrame:
    """The ``size`` most frequent terms with the number of rows that contain them: (term, df).

    Sorting each row's tokens puts equal ones side by side, so that one
    aggregation counts occurrences and, by the first of each run, rows.
    """
    ordered = tokenized.select(F.array_sort(words).alias("ordered"))
    marked = F.transform("ordered", lambda term, i: F.struct(
        term.alias("term"), ((i == 0) | (F.get("ordered", i - 1) != term)).alias("first")))
    return (ordered.select(F.inline(marked)).groupBy("term")
            .agg(F.count(F.lit(1)).alias("count"), F.count_if("first").alias("df"))
            .orderBy(F.desc("count"), F.asc("term")).limit(size).select("term", "df"))


def term_frequencies(tokenized: DataFrame, vocabulary: DataFrame, doc_id: str = "Id",
                     words: str = "words") -> DataFrame:
    """Occurrences of each vocabulary term in each document: (doc_id, term, tf).

    The vocabulary is at most the requested size (a top-k), so it is broadcast;
    counting per (document, term) aggregates map-side, within each document's
    partition, before anything is shuffled.
    """
    vocab = F.broadcast(vocabulary.select("term"))
    exploded = tokenized.select(doc_id, F.explode(words).alias("term"))
    return (exploded.join(vocab, on="term", how="left_semi")
            .groupBy(doc_id, "term").agg(F.count(F.lit(1)).alias("tf")))


def idf_weight(tf: Column, df: Column, n_docs: int) -> Column:
    """``tf * ln((N + 1) / (df + 1))``: the smoothed inverse document frequency
    weight, not normalised."""
    return tf * F.log((F.lit(float(n_docs)) + 1.0) / (df + F.lit(1.0)))


def search(docs: DataFrame, phrase: str, k: int, doc_id: str = "Id", text: str = "Body") -> DataFrame:
    """The ``k`` documents most similar to ``phrase``: (doc_id, score), best first.

    The score is the cosine of the TF-IDF vectors over all tokens. Copies of a document
    lengthen its vector but don't turn it, so they need no removal. Document frequencies are
    joined by term, where rows of a frequent term may be split over tasks; only the phrase's
    own weights are collected and broadcast.
    """
    tokenized = docs.select(doc_id, tokens(text).alias("words"))
    frequency = (tokenized.select(F.explode(F.array_distinct("words")).alias("term"))
                 .groupBy("term").agg(F.count(F.lit(1)).alias("df")))
    n_docs = docs.count()
    asked = (docs.sparkSession.range(1).select(F.explode(tokens(F.lit(phrase))).alias("term"))
             .groupBy("term").agg(F.count(F.lit(1)).alias("tf")))
    weights = [(r["term"], r["weight"]) for r in frequency.join(F.broadcast(asked), "term").select(
        "term", idf_weight(F.col("tf"), F.col("df"), n_docs).alias("weight")).collect()]
    known = {term for term, _ in weights}
    absent = [r["tf"] * math.log(n_docs + 1.0) for r in asked.collect() if r["term"] not in known]
    length = math.hypot(*(w for _, w in weights), *absent)
    wanted = docs.sparkSession.createDataFrame(weights, "term string, asked double")

    counts = (tokenized.where(F.arrays_overlap("words", F.array(*map(F.lit, sorted(known))).cast("array<string>")))
              .select(doc_id, F.explode("words").alias("term")).groupBy(doc_id, "term").agg(F.count(F.lit(1)).alias("tf")))
    weight = idf_weight(F.col("tf"), F.col("df"), n_docs)
    return (counts.join(frequency, "term").join(F.broadcast(wanted), "term", "left").groupBy(doc_id)
            .agg(F.sum(weight * F.col("asked")).alias("dot"), F.sqrt(F.sum(weight * weight)).alias("length"))
            .where("dot > 0")
            .select(doc_id, F.least(F.col("dot") / (F.col("length") * F.lit(length)), F.lit(1.0)).alias("score"))
            .orderBy(F.desc("score"), F.asc(doc_id)).limit(k))


def vectorizer_from(vocabulary: Sequence[str], words: str = "words",
                    out: str = "tf") -> CountVectorizerModel:
    """A count vectoriser over a fixed, ordered vocabulary."""
    return CountVectorizerModel.from_vocabulary(list(vocabulary), inputCol=words, outputCol=out)


# ---- labels -----------------------------------------------------------------

def label_order(docs: DataFrame, tag: str = "oneTag") -> DataFrame:
    """Distinct non-null tags numbered by frequency: (tag, label double, rows).

    Most frequent first, ties by tag in code point order. The window runs over
    one row per distinct tag, after the partial aggregation.
    """
    counts = docs.where(F.col(tag).isNotNull()).groupBy(tag).agg(F.count(F.lit(1)).alias("rows"))
    order = Window.orderBy(F.desc("rows"), F.asc(tag))
    return counts.select(tag, (F.row_number().over(order) - 1).cast("double").alias("label"), "rows")


def label_lookup(labels: Sequence[str], tag: str = "oneTag") -> Column:
    """The 0-based position of ``tag`` in ``labels`` as a double; null when absent or null."""
    if not labels:
        return F.lit(None).cast("double")
    pairs = []
    for i, name in enumerate(labels):
        pairs += [F.lit(name), F.lit(float(i))]
    return F.create_map(*pairs)[F.col(tag)]
