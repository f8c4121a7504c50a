"""Near-duplicate texts: an exact similarity join on word shingles by PartEnum signatures.

A text is the set of its shingles, sequences of ``width`` words with A-Z lower-cased.
Two texts link when their sets share at least ``percent`` of their union. Texts with
equal sets are one class from the start and need no comparison.

Sets that link have similar sizes and so few differences, at most k for a band of
sizes. The domain of shingles is cut into (k + 1) / 2 parts, and each part into three. If
two sets differ in k shingles, some part holds at most one difference, and two of its thirds
are equal. Signatures of all such pairs of thirds therefore find every link. A set
signs for its own band of sizes and for the next.

From a similarity of 90 percent this finds every link. Below, parts hold few shingles, and
a signature of hardly any would make nearly all texts candidates. Then small sets are cut into
longer parts of six, of which three sign. Two sets that link also share one of their
first shingles in any fixed order, so in bands that start under ``SMALL`` shingles a signature of under five is
joined to each of these, and still no link is lost. Larger sets leave such signatures out: a pair
is missed only if all its common signatures, dozens to hundreds, are so short.

Sets with a common signature are candidates. Their groups are joined into families,
within which sets are compared exactly. A family is dealt out in blocks of ``BLOCK`` sets;
pairs of blocks are compared in separate tasks, which return a spanning set of links
instead of all pairs.

Shingles are compared by 64-bit hashes. A text without words, or a null text, has an
empty set and links with nothing. Repeated rows have equal sets and link. Rows with a null
id get the component of their set's other rows, or null. Further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.llm.components import components
from cadence.llm.words import words_of
from cadence.session import fresh_folder
from cadence.sources.tables import read_table

#: Sets of one family that are compared in one block.
BLOCK = 1000
#: Percentage below which signatures get so short that those of under five shingles do not sign alone.
SHORT = 90
#: Lowest size of a band below which short signatures sign together with a set's first shingles.
SMALL = 100
#: Texts whose signatures are joined before the shuffle.
SIGNED = 4000
#: Shingles that are compared at once.
COLUMNS = 4000


def _mix(values: np.ndarray) -> np.ndarray:
    values = values * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(32))


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted hashes of the different shingles of a text; all its words as one if they are too few."""
    words = words_of(text)
    if not words:
        return np.zeros(0, np.uint64)
    numbers: dict[bytes, int] = {}
    places = [numbers.setdefault(w.lower(), len(numbers)) for w in words]
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, numbers), np.uint64, len(numbers))[places]
    size = min(width, len(words))
    joined = _mix(hashes[:len(hashes) - size + 1] + np.uint64(size))
    for k in range(1, size):
        joined = _mix(joined + hashes[k:len(hashes) - size + 1 + k])
    return np.unique(joined)


class Signatures:
    """PartEnum signatures of sets for one similarity."""

    def __init__(self, percent: int):
        self.percent = percent
        self.lowest, self.edges = [1], {}

    def band_of(self, size: int) -> int:
        """Bands widen with size, so that a linked pair falls in one band or in two neighbours."""
        while self.lowest[-1] <= size:
            self.lowest.append(self.lowest[-1] * 100 // self.percent + 1)
        return int(np.searchsorted(self.lowest, size, side="right")) - 1

    def __call__(self, items: np.ndarray) -> np.ndarray:
        """Signatures of a sorted set of 64-bit hashes; none where only equal sets could link."""
        own, found = self.band_of(len(items)), []
        self.band_of(self.lowest[own + 1])
        mixed = _mix(items)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed)])
        first = np.sort(mixed)[:len(items) * (100 - self.percent) // 100 + 1]
        for band in (own, own + 1):
            differences = 2 * (self.lowest[band + 1] - 1) * (100 - self.percent) // (100 + self.percent)
            if differences:
                short = self.percent < SHORT
                spare, split = (3, 6) if short and self.lowest[band] < 200 else (1, 3)
                cells = split * ((differences + 1 + spare) // (spare + 1))
                if cells not in self.edges:
                    self.edges[cells] = np.array([i * 2**64 // cells for i in range(1, cells)], np.uint64)
                cuts = np.concatenate([[0], np.searchsorted(items, self.edges[cells]), [len(items)]])
                parts = _mix(np.diff(sums[cuts]) + np.arange(cells, dtype=np.uint64)).reshape(-1, split)
                sizes = np.diff(cuts).reshape(-1, split)
                for chosen in map(list, combinations(range(split), split - spare)):
                    signed = _mix(_mix(parts[:, chosen].sum(axis=1)) + np.uint64(band))
                    least = min(5, self.lowest[band] // 5) if short else 0
                    enough = sizes[:, chosen].sum(axis=1) >= least
                    found.append(signed[enough])
                    if self.lowest[band] < SMALL:
                        found.append(_mix(signed[~enough][:, None] + first).ravel())
        return np.concatenate(found) if found else np.zeros(0, np.uint64)


def join_in_batch(signatures: np.ndarray, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Leave one set for each signature of a batch, and link the others to it.

    A link is a signature of its own, which only its two sets have. So a signature that very many sets share
    has one row for each batch, not one for each set.
    """
    one_each, first, same = np.unique(signatures, return_index=True, return_inverse=True)
    hubs = names[first][same]
    others = hubs != names
    links = np.unique(np.stack([names[others], hubs[others]], axis=1), axis=0)
    own = _mix(_mix(links[:, 0]) + links[:, 1])
    return np.concatenate([one_each, own, own]), np.concatenate([names[first], links[:, 0], links[:, 1]])


def sign_sets(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    """The signatures of all texts of a task, with the names of their sets.

    Each different set signs once, so copies do not pile up where a signature's rows meet.
    """
    signatures, signed = Signatures(percent), set()
    for batch in (b.slice(i, SIGNED) for b in batches for i in range(0, b.num_rows, SIGNED)):
        found, names = [], []
        for text in batch.column("text"):
            items = shingles(text.as_py(), width)
            name = xxhash.xxh3_64_intdigest(items.tobytes())
            if len(items) and name not in signed:
                signed.add(name)
                found.append(signatures(items))
                names.append(np.full(len(found[-1]), name, np.uint64))
        if found:
            columns = join_in_batch(np.concatenate(found), np.concatenate(names))
            yield pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in columns], names=["signature", "name"])


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the index of the first set that it reaches through links among these sets."""
    n, sizes = len(sets), np.array([len(s) for s in sets])
    _, item, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(n), sizes)
    shared = times[item] > 1
    order = np.argsort(item[shared], kind="stable")
    owner = owner[shared][order]
    _, column = np.unique(item[shared][order], return_inverse=True)
    common = np.zeros((n, n), np.float32)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        first, last = np.searchsorted(column, [at, at + COLUMNS])
        held = np.zeros((n, min(COLUMNS, int(column[-1]) + 1 - at)), np.float32)
        held[owner[first:last], column[first:last] - at] = 1
        common += held @ held.T
    linked = (100 + percent) * common.astype(np.int64) >= percent * (sizes[:, None] + sizes)
    np.fill_diagonal(linked, True)
    reached = np.arange(n)
    while True:
        nearer = np.where(linked, reached, n).min(axis=1)
        nearer = nearer[nearer]
        if (nearer == reached).all():
            return reached
        reached = nearer


def similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                  percent: int = 80) -> DataFrame:
    """One row per text: the id, ``n_shingles`` and ``component_id``, the smallest id reachable by links."""
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t, width) for t in batch.column("text").to_pylist()]
            names = [xxhash.xxh3_64_intdigest(s.tobytes()) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(np.array(names, np.uint64).view(np.int64))], names=["id", "n_shingles", "name"])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = [shingles(t, width).tobytes() for t in batch.column("text").to_pylist()]
            names = np.array([xxhash.xxh3_64_intdigest(i) for i in items], np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(items, pa.binary())], names=["name", "items"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        for _, group in groupby(rows, key=lambda row: row[:3]):
            names, items = zip(*(row[3:] for row in group))
            first = link_sets([np.frombuffer(i, np.uint64) for i in items], percent)
            names = np.array(names, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(names[first])], names=["name", "other"])

    described = fresh_folder(spark, "shingle-sets")
    texts.mapInArrow(describe, f"id {kind}, n_shingles long, name long").write.parquet(described)
    sets = spark.read.schema(f"id {kind}, n_shingles long, name long").parquet(described)

    same = Window.partitionBy("signature")
    candidates = fresh_folder(spark, "candidates")
    (texts.select("text").mapInArrow(lambda batches: sign_sets(batches, width, percent), "signature long, name long")
     .withColumn("hub", F.min("name").over(same)).where("hub != name").select("name", "hub").distinct().write.parquet(candidates))
    families = components(spark.read.schema("name long, hub long").parquet(candidates)).withColumnRenamed("node", "name")
    members = families.unionByName(families.select(F.col("component").alias("name"), "component").distinct())

    # One text stands for each set; a family of m blocks sends each set to m pairs of blocks.
    chosen = sets.groupBy("name").agg(F.min("id").alias("id")).join(members, "name")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    sizes = members.groupBy("component").agg(F.count("*").alias("size"))
    block = F.pmod(F.xxhash64("name"), blocks).cast("int")
    full = (texts.join(chosen.select("id"), "id").select("text").mapInArrow(fill, "name long, items binary")
            .dropDuplicates(["name"]).join(members.join(sizes, "component"), "name")
            .select("component", block.alias("block"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("with"), "name", "items", "size")
            .where((F.col("block") != F.col("with")) | (F.col("size") <= BLOCK))
            .select("component", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"), "name", "items"))
    links = (full.repartition("component", "low", "high").sortWithinPartitions("component", "low", "high", "name")
             .mapInArrow(compare, "name long, other long"))
    linked = components(links).withColumnRenamed("node", "name")

    smallest = sets.where("n_shingles > 0").join(linked, "name", "left").withColumn("root", F.coalesce("component", "name"))
    smallest = smallest.groupBy("root").agg(F.min("id").alias("component_id"))
    roots = sets.join(linked, "name", "left").withColumn("root", F.when(F.col("n_shingles") > 0, F.coalesce("component", "name")))
    return roots.join(smallest, "root", "left").select(
        F.col("id").alias(id_col), "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                     percent: int = 80) -> DataFrame:
    """The row with the smallest id of every component, with all its columns.

    Ids name the rows here: rows that share an id stay or go together.
    """
    root = F.col(id_col).eqNullSafe(F.col("component_id"))
    kept = similar_texts(docs, id_col, text_col, width, percent).where(root).select(F.col(id_col)).distinct()
    return docs.join(kept, docs[id_col].eqNullSafe(kept[id_col]), "left_semi")


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_texts(read_table(spark, folder, "documents"), width=3, percent=90)
