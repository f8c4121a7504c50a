"""Short codes for vectors: each part of a vector is replaced by the nearest entry of a codebook.

Components become integers, so that every sum and distance is exact and no result depends on how rows
are spread over tasks. Codebooks are learned by Lloyd's iteration: parts go to their nearest
entry, then each entry moves to the mean of its parts.

Few entries still move after some rounds. Each part therefore keeps the index of its entry and
the exact distance to it. If that entry stayed where it was, all others that stayed are still
no nearer, and the part is compared with the moved entries only. Otherwise it is compared with all.
Among equally near entries the lowest index counts in both cases.

A round is one pass over the table, held in memory or on the executors' disks, where lost
blocks are computed anew. Only sums per entry reach the driver: their number depends
on the codebooks alone.

Left out are vectors that are null, hold a null, non-finite or huge component (beyond ``LARGEST``), or have
another length than that of the smallest id, or one that can't be cut into equal parts. Rows with equal
ids are coded as rows of their own. With fewer vectors than entries a codebook is shorter; an
empty table gives an empty result. Further columns are kept, except those named as a result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType
from pyspark.storagelevel import StorageLevel

from cadence.session import fresh_folder
from cadence.sources.tables import read_table

#: Greatest size of a scaled component; squares of differences then fit 64 bits.
LARGEST = 2**27
#: Vectors compared at once.
CHUNK = 2000


def distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of some parts (n, width) to some entries (m, width)."""
    return ((points[:, None] - entries) ** 2).sum(axis=2)


def assign_all(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part and the distance to it."""
    away = distances(points, entries)
    nearest = away.argmin(axis=1)
    return nearest, away[np.arange(len(points)), nearest]


def reassign(points: np.ndarray, entries: np.ndarray, moved: np.ndarray, nearest: np.ndarray,
             away: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same, given the result from before the entries marked in ``moved`` moved."""
    nearest, away = nearest.copy(), away.copy()
    lost = moved[nearest]
    nearest[lost], away[lost] = assign_all(points[lost], entries)
    held, active = np.flatnonzero(~lost), np.flatnonzero(moved)
    if len(held) and len(active):
        best, near = assign_all(points[held], entries[active])
        best = active[best]
        closer = (near < away[held]) | ((near == away[held]) & (best < nearest[held]))
        nearest[held[closer]], away[held[closer]] = best[closer], near[closer]
    return nearest, away


def _matrix(column: pa.ListArray, rows: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(rows, -1)


def _lists(matrix: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    ends = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(matrix.ravel(), kind))


def _assigned(rows: DataFrame, codebooks: np.ndarray, moved: np.ndarray | None) -> DataFrame:
    """Rows with ``codes`` and ``away`` for these codebooks; without ``moved``, the rows have none yet."""
    schema = StructType(rows.schema.fields[:2]).add("codes", ArrayType(IntegerType())).add("away", ArrayType(LongType()))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, CHUNK) for b in batches for i in range(0, b.num_rows, CHUNK)):
            n = batch.num_rows
            points = _matrix(batch.column(1), n).astype(np.int64).reshape(n, len(codebooks), -1)
            if moved is None:
                found = [assign_all(points[:, p], entries) for p, entries in enumerate(codebooks)]
            else:
                codes, away = _matrix(batch.column(2), n), _matrix(batch.column(3), n)
                found = [reassign(points[:, p], entries, moved[p], codes[:, p], away[:, p])
                         for p, entries in enumerate(codebooks)]
            codes, away = (np.stack(part, axis=1) for part in zip(*found))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], _lists(codes, pa.int32()), _lists(away, pa.int64())],
                                             names=schema.names)

    return rows.mapInArrow(assign, schema)


def _moved_entries(coded: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with each used entry at the mean of its parts, rounded down."""
    parts, size, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, size, width + 1), np.int64)  # the last column counts
        for batch in batches:
            points = _matrix(batch.column(0), batch.num_rows).reshape(batch.num_rows, parts, width)
            codes = _matrix(batch.column(1), batch.num_rows)
            for p in range(parts):
                sums[p, :, width] += np.bincount(codes[:, p], minlength=size)
                for k in range(width):  # whole numbers below 2**53 stay exact in these sums
                    sums[p, :, k] += np.bincount(codes[:, p], points[:, p, k], size).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], names=["place", "part"])

    sums = np.zeros(parts * size * (width + 1), np.int64)
    for row in coded.select("vector", "codes").mapInArrow(add_up, "place long, part long").groupBy("place").agg(
            F.sum("part").alias("total")).collect():
        sums[row["place"]] = row["total"]
    sums = sums.reshape(parts, size, width + 1)
    counts = sums[:, :, width:]
    return np.where(counts > 0, sums[:, :, :width] // np.maximum(counts, 1), codebooks)


def compress_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = 8,
                     size: int = 16, rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """Learn a codebook for each part and code all vectors.

    Returns the rows without their vectors but with ``codes``, one entry index per part, and ``error``, the
    squared distance between the vector and its entries; and the codebooks, indexed by part and entry.
    Codebooks start as the vectors with the smallest ids (then the smallest components).
    """
    spark = table.sparkSession
    others = [F.col(f"`{c}`") for c in table.columns if c not in (vector_col, "codes", "error")]
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x.cast("double")) * scale <= LARGEST))
    rows = (table.where(usable & (F.size(vector_col) > 0) & (F.size(vector_col) % parts == 0))
            .select(F.struct(*others).alias("row"), whole.cast("array<int>").alias("vector")))
    order = [F.asc_nulls_last(F.col("row")[id_col]), F.col("vector")]
    first = [r["vector"] for r in rows.orderBy(*order).select("vector").limit(size).collect()]
    if len({len(v) for v in first}) > 1:
        rows = rows.where(F.size("vector") == len(first[0]))
        first = [r["vector"] for r in rows.orderBy(*order).select("vector").limit(size).collect()]
    elif first:
        rows = rows.where(F.size("vector") == len(first[0]))
    codebooks = np.array(first, np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2) if first else np.zeros((parts, 0, 0), np.int64)

    coded, moved = _assigned(rows, codebooks, None), None
    held = []
    for _ in range(rounds if first else 0):
        held.append(coded.persist(StorageLevel.MEMORY_AND_DISK))
        better = _moved_entries(coded, codebooks)
        for older in held[:-1]:
            older.unpersist()
        moved, codebooks = (better != codebooks).any(axis=2), better
        if not moved.any():
            break
        coded = _assigned(coded, codebooks, moved)
    result = coded.select("row.*", "codes", F.aggregate("away", F.lit(0).cast("long"), lambda a, b: a + b).alias("error"))
    written = fresh_folder(spark, "vector-codes")
    result.write.parquet(written)
    for older in held:
        older.unpersist()
    return spark.read.schema(result.schema).parquet(written), codebooks


def code_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings, their errors, and the errors summed over each label."""
    coded, codebooks = compress_vectors(read_table(spark, folder, "embeddings").select("vec_id", "embedding", "label"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    of_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    return coded.join(of_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
