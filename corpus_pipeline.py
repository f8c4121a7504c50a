"""From raw documents to packed training sequences, in five stages.

Every stage reads what the one before it wrote and keeps the columns of
``documents``, until the last one returns the places of all pieces in the sequences.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.exact_dedup import DigestIndex, drop_duplicates
from cadence.llm.packing import pack_texts
from cadence.llm.quality_rules import keep_passing
from cadence.llm.secrets import redact
from cadence.llm.similar_texts import keep_one_of_each
from cadence.session import fresh_folder
from cadence.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return keep_passing(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of all documents with the same text."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return drop_duplicates(docs, DigestIndex.open(spark, fresh_folder(spark, "digest-index"), kind))


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of similar ones."""
    return keep_one_of_each(docs)


def secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts, and count the characters anew."""
    return redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences of 2,048 tokens."""
    return pack_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", quality),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("secrets", secrets),
    ("sequences", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        result, written = stage(spark, docs, folder), fresh_folder(spark, name.replace(" ", "-"))
        result.write.parquet(written)
        docs = spark.read.schema(result.schema).parquet(written)
    return docs
