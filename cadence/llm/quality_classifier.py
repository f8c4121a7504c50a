"""A text quality classifier: hashed word n-grams, logistic regression, FTRL.

A text becomes counts of hashed one- and two-word sequences, taken twice: over
the words themselves and over their shapes (runs of capitals, small letters,
digits and punctuation, with a mark where a word repeats the one before). Shapes
let the model judge words that it has never met. Weights are learned with
follow-the-regularised-leader updates, which keep most of them at zero, and a
score is the logistic function of a sparse dot product.

Learning takes a bounded sample of labelled rows, the ``train_rows`` with the
smallest hashes of their ids; scoring reads every text whole. A null text counts
as empty and scores by the model's intercept. Labels that are null, and labelled
ids without a text row, are not learned from. Without any labelled row every score is 0.5.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.words import words_of
from cadence.sources.tables import read_table

BITS = 18
MASK = (1 << BITS) - 1
#: Words whose hashes a task remembers before it starts afresh.
MEMORY = 200_000

_RUNS = ((re.compile(rb"[A-Z]{2,}"), b"U"), (re.compile(rb"[A-Z]"), b"C"), (re.compile(rb"[a-z\x80-\xff]+"), b"a"),
         (re.compile(rb"[0-9]+"), b"0"))


def shape_of(word: bytes) -> bytes:
    """The word with each run of letters or digits replaced by one sign of its kind."""
    for run, sign in _RUNS:
        word = run.sub(sign, word)
    return word


class Features:
    """Turns texts into indices of hashed n-grams; remembers the hashes of words."""

    def __init__(self) -> None:
        self.known: dict[bytes, int] = {}

    def _hash(self, word: bytes) -> int:
        if len(self.known) > MEMORY:
            self.known.clear()
        value = self.known[word] = crc32(word) << 32 | crc32(shape_of(word), 1)
        return value

    def __call__(self, text: str | None) -> np.ndarray:
        """An index below 2**BITS for every n-gram occurrence; empty without words."""
        known, words = self.known, words_of(text)
        both = np.fromiter((known.get(w) or self._hash(w) for w in words), np.uint64, len(words))
        word, shape = both >> np.uint64(32), both & np.uint64(0xFFFFFFFF)
        shape[1:] += (word[1:] == word[:-1]) * np.uint64(77)
        parts = []
        for salt, single in ((1, word), (2, shape)):
            pairs = single[:-1] * np.uint64(0x9E3779B97F4A7C15) + single[1:] * np.uint64(0xC2B2AE3D27D4EB4F)
            parts += [(single + np.uint64(salt)) * np.uint64(0x9E3779B97F4A7C15), pairs + np.uint64(salt)]
        return (np.concatenate(parts) >> np.uint64(64 - BITS)).astype(np.int32)


@dataclass(frozen=True)
class Model:
    """One weight per hashed n-gram, and an intercept."""

    weights: np.ndarray
    intercept: float

    def score(self, indices: np.ndarray) -> float:
        """Chance of label 1: each n-gram counts by its share of the text."""
        total = self.intercept + (float(self.weights[indices].mean()) if len(indices) else 0.0)
        return float(1 / (1 + np.exp(-np.clip(total, -35, 35))))


def learn(rows: list[tuple[np.ndarray, int]], passes: int = 4, alpha: float = 0.5, beta: float = 0.05,
          l1: float = 0.002, l2: float = 0.001) -> Model:
    """Fit weights by follow-the-regularised-leader, one text at a time."""
    size = MASK + 2  # the last coordinate is the intercept
    z, n, w = np.zeros(size), np.zeros(size), np.zeros(size)
    counted = []
    for indices, label in rows:
        at, counts = np.unique(indices, return_counts=True)
        counted.append((np.append(at, size - 1), np.append(counts / max(len(indices), 1), 1.0), label))
    for _ in range(passes):
        for at, x, label in counted:
            old = w[at]
            g = (1 / (1 + np.exp(-np.clip(old @ x, -35, 35))) - label) * x
            squares = n[at] + g * g
            z[at] += g - (np.sqrt(squares) - np.sqrt(n[at])) / alpha * old
            n[at] = squares
            lead = z[at]
            w[at] = np.where(np.abs(lead) <= l1, 0.0,
                             -(lead - np.sign(lead) * l1) / ((beta + np.sqrt(squares)) / alpha + l2))
    return Model(w[:-1].astype(np.float32), float(w[-1]))


def fit(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id",
        text_col: str = "text", train_rows: int = 12_000) -> Model:
    """Learn from at most ``train_rows`` labelled texts.

    Texts are turned into n-gram indices where they lie; one task then learns from
    those of the bounded sample, in an order fixed by the ids.
    """
    spark = docs.sparkSession
    chosen = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id", "label").limit(train_rows))

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features()
        for batch in batches:
            packed = [features(t).tobytes() for t in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(packed, pa.binary())],
                                             names=["place", "label", "indices"])

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(np.frombuffer(i, np.int32), y) for b in batches
                for i, y in zip(b.column(2).to_pylist(), b.column(1).to_pylist())]
        if rows:
            model = learn(rows)
            yield pa.RecordBatch.from_pydict({"weights": [model.weights.tobytes()], "intercept": [model.intercept]})

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = (texts.join(F.broadcast(chosen), "id").select(F.xxhash64("id").alias("place"), "label", "text")
             .mapInArrow(prepare, "place long, label int, indices binary")
             .repartition(1).sortWithinPartitions("place", "label", "indices")
             .mapInArrow(train, "weights binary, intercept double").collect())
    if not found:
        return Model(np.zeros(MASK + 1, np.float32), 0.0)
    return Model(np.frombuffer(found[0]["weights"], np.float32), found[0]["intercept"])


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and the score, between 0 and 1, of every row."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.select(id_col).schema[0].dataType.simpleString()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, fitted = Features(), shared.value
        for batch in batches:
            scores = [fitted.score(features(t)) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=["id", "score"])

    return docs.select(id_col, text_col).mapInArrow(rows, f"id {kind}, score double").withColumnRenamed("id", id_col)


def score_documents(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Quality of every document; a fifth of the ids is held out from learning."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit(docs, labels.where(~held_out))
    return score(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                     (F.col("score") >= threshold).cast("int").alias("predicted"))
