"""Exact duplicates of texts, found through a persistent index of digests.

The index is a table bucketed and sorted by digest, with one row per different
text: its digest and the id of the row that stays. New texts are reduced to
digests, grouped, and merged with the index by a sort-merge anti-join; only
digests that the index lacks are appended. The index side of the join needs no
shuffle, so the cost of a batch follows the batch, not what came before.

Texts are equal when they are identical after every run of white space is
replaced by one space. A null text counts as empty. Of equal texts in one batch the
row with the smallest id stays (a null id only if there is no other); a text
that the index already holds stays with the row that brought it. Rows that repeat
both id and text are copies of one row. Other columns are ignored.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.session import fresh_folder
from cadence.sources.tables import read_table


def text_digest(text: Column) -> Column:
    """SHA-256 of a text in UTF-8 after replacing each run of white space by one space."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256)


@dataclass(frozen=True)
class DigestIndex:
    """A bucketed table of digests; opened again by the same folder in a later session."""

    spark: SparkSession
    table: str
    folder: str
    buckets: int

    @staticmethod
    def open(spark: SparkSession, folder: str, id_type: str = "bigint", buckets: int = 0) -> DigestIndex:
        """Open the index in ``folder``, which is created on first use.

        An index keeps the number of buckets it was created with; pass the same
        number each time. It defaults to the session's number of shuffle partitions.
        """
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        table = f"digest_index_{uuid.uuid4().hex[:12]}"
        spark.sql(f"CREATE TABLE {table} (text_sha256 STRING, keep_id {id_type}) USING parquet "
                  f"CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {buckets} BUCKETS "
                  f"LOCATION '{folder}'")
        return DigestIndex(spark, table, folder, buckets)

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def append(self, rows: DataFrame) -> None:
        """Add digests that the index lacks, one file per bucket."""
        (rows.select("text_sha256", "keep_id").repartition(self.buckets, "text_sha256")
         .write.insertInto(self.table))


def find_duplicates(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Look up a batch in the index, append what is new, and return a row per input row.

    Columns: the id, ``keep_id`` (the row that stays), ``group_size`` (rows of this
    batch with the text), ``kept`` and ``text_sha256``.
    """
    spark = docs.sparkSession
    written = fresh_folder(spark, "digests")
    docs.select(F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("text_sha256")).write.parquet(written)
    digests = spark.read.schema(f"id {docs.select(id_col).schema[0].dataType.simpleString()}, text_sha256 string").parquet(written)
    groups = digests.groupBy("text_sha256").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
    index.append(groups.join(index.rows().hint("merge"), "text_sha256", "left_anti"))
    sizes = groups.drop("keep_id").join(index.rows().hint("merge"), "text_sha256")
    return digests.join(sizes, "text_sha256").select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_duplicates(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows that stay, with all their columns; rows that repeat id and text are left once."""
    digest = f"digest_{uuid.uuid4().hex[:12]}"  # no column of the input has this name
    kept = find_duplicates(docs, index, id_col, text_col).where("kept")
    marked = docs.withColumn(digest, text_digest(F.col(text_col)))
    same = marked[id_col].eqNullSafe(kept[id_col]) & (marked[digest] == kept["text_sha256"])
    return marked.join(kept, same, "left_semi").dropDuplicates([id_col, digest]).drop(digest)


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one that stays for its text, through a new index."""
    docs = read_table(spark, folder, "documents")
    return find_duplicates(docs, DigestIndex.open(spark, fresh_folder(spark, "digest-index")))


#: The same result by one window over the whole table.
DUPLICATE_DOCUMENTS_SQL = r"""
WITH digests AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, text_sha256
FROM digests WINDOW same AS (PARTITION BY text_sha256)
"""
