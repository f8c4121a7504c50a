"""Best-fit packing: token sequences of a fixed size from texts of any length.

A text becomes token ids and an end id. Texts longer than a sequence are cut into
full pieces, of which only the first may be shorter. All pieces are then packed
into as few sequences as possible, without cutting them again:

1. Spark counts the pieces of each length. This histogram has at most as many rows
   as a sequence has tokens, whatever the size of the data.
2. A configuration says how many pieces of each length share a sequence. The
   linear program "cover the histogram with the fewest configurations" is solved by
   multiplicative weights: lengths that lag behind cost more, and a knapsack
   dynamic program finds the configuration that is worth most at these prices.
3. The solution is rounded down to whole sequences, and the rest is packed by best fit. The
   prices also prove how few sequences any plan needs at least.
4. Spark numbers the pieces of each length and looks up their places in the plan.

A null text counts as empty and becomes a piece with the end id alone. Rows that
repeat an id are packed as rows of their own. An empty table gives an empty result.
"""

from __future__ import annotations

import json
import logging
import math
import os
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.session import fresh_folder
from cadence.sources.tables import read_table

log = logging.getLogger(__name__)

#: How byte-level BPE vocabularies of this family split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts that are encoded before their pieces are handed on.
CHUNK = 500


@cache
def load_encoding(path: str) -> tiktoken.Encoding:
    """A byte-level BPE vocabulary file as an encoder, once per process.

    The file writes each byte as a printable character: those that are printable as
    themselves, the others from code point 256 on. The file's special tokens count where their strings occur in a text.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    ranks = {bytes(map(byte_of.__getitem__, token)): rank
             for token, rank in content["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def cut_texts(docs: DataFrame, vocabulary_file: str, size: int = 2048, end_id: int = 0, id_col: str = "doc_id",
              text_col: str = "text") -> DataFrame:
    """Pieces of at most ``size`` tokens.

    Columns: the id, ``piece`` (from 0), ``start`` (tokens of the text before it),
    ``length`` and ``ids``, the token ids as little-endian unsigned 32-bit numbers.
    """
    kind = docs.select(id_col).schema[0].dataType

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(vocabulary_file)
        for batch in (b.slice(i, CHUNK) for b in batches for i in range(0, b.num_rows, CHUNK)):
            rows, piece, start, ids = [], [], [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                tokens = np.append(encoding.encode_to_numpy(text or "", allowed_special="all"), end_id).astype("<u4")
                first = len(tokens) % size or size
                for k, at in enumerate([0, *range(first, len(tokens), size)]):
                    rows.append(row)
                    piece.append(k)
                    start.append(at)
                    ids.append(tokens[at:at + size if at else first].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()),
                 pa.array(start, pa.int64()), pa.array([len(i) // 4 for i in ids], pa.int64()),
                 pa.array(ids, pa.binary())], names=["id", "piece", "start", "length", "ids"])

    return docs.select(id_col, text_col).mapInArrow(
        cut, f"id {kind.simpleString()}, piece int, start long, length long, ids binary").withColumnRenamed("id", id_col)


def fill(prices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Knapsack over every room up to a full sequence.

    ``prices[n]`` is the price of a piece of n tokens, 0 where there is none. Returns
    for each room the highest total price of pieces that fit, and the length of one of them.
    """
    size = len(prices) - 1
    worth, last = np.zeros(size + 1), np.zeros(size + 1, np.int64)
    for room in range(1, size + 1):
        values = prices[1:room + 1] + worth[room - 1::-1]
        best = int(values.argmax())
        worth[room], last[room] = values[best], best + 1
    return worth, last


def configurations(counts: np.ndarray, rounds: int, share: float = 0.5, rate: float = 0.3) -> tuple[dict[tuple[int, ...], float], float]:
    """Approximate the configuration linear program over a histogram of lengths.

    Returns configurations (lengths, longest first) with fractional numbers of
    sequences, which together cover no length more often than it occurs, and a lower bound: no plan
    needs fewer sequences than all pieces cost, if no sequence can hold more than the price of one. In each round
    every length that is left, longest first, is joined by the pieces that the
    knapsack finds worth most in the room beside it, for a share of what is left of them
    all. Prices grow a little faster than length, since long pieces are the harder to place,
    times a weight that falls exponentially with the part of a length already covered, so
    that lengths which lag behind are taken first.
    """
    size = len(counts) - 1
    bound = float((counts * np.arange(size + 1)).sum() / size)
    left, used = counts.astype(float), defaultdict(float)
    for turn in range(rounds):
        lengths = np.flatnonzero(left >= 1)[::-1]
        if not len(lengths):
            break
        prices = np.zeros(size + 1)
        prices[lengths] = lengths * (1 + 0.3 * lengths / size) * np.exp(-rate * (1 - left[lengths] / counts[lengths]))
        worth, last = fill(prices)
        bound = max(bound, float((counts * prices).sum() / worth[size]))
        for length in lengths.tolist():
            chosen, room = [length], size - length
            while room > 0:
                piece = int(last[room])
                if prices[piece]:
                    chosen.append(piece)
                room -= piece
            amount = min(left[piece] / chosen.count(piece) for piece in set(chosen))
            amount *= share if turn < rounds // 2 else 1
            if amount >= 1:
                used[tuple(sorted(chosen, reverse=True))] += amount
                for piece in chosen:
                    left[piece] -= amount
    return used, bound


def best_fit(counts: np.ndarray) -> list[Counter]:
    """Pack pieces, longest first, each into the fullest sequence that has room."""
    size = len(counts) - 1
    by_space: dict[int, list[Counter]] = defaultdict(list)
    spaces, packed = 0, []  # bit n of spaces: there is a sequence with n tokens of room
    for length in range(size, 0, -1):
        for _ in range(int(counts[length])):
            fitting = spaces >> length
            if fitting:
                room = length + (fitting & -fitting).bit_length() - 1
                sequence = by_space[room].pop()
                if not by_space[room]:
                    spaces ^= 1 << room
            else:
                room, sequence = size, Counter()
                packed.append(sequence)
            sequence[length] += 1
            by_space[room - length].append(sequence)
            spaces |= 1 << (room - length)
    return packed


@dataclass(frozen=True)
class Plan:
    """Places for the pieces of each length, by their number among pieces of that length.

    Entry k holds for pieces of one length from one number on: ``keys`` combines
    both; the first of them goes to sequence ``sequences[k]`` at ``offsets[k]``, each
    next one to the next sequence.
    """

    keys: np.ndarray
    sequences: np.ndarray
    offsets: np.ndarray
    n_sequences: int
    lower_bound: int

    def places(self, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        wanted = lengths << 48 | numbers
        at = np.searchsorted(self.keys, wanted, side="right") - 1
        return self.sequences[at] + wanted - self.keys[at], self.offsets[at]


def best_fit_groups(counts: np.ndarray, rest: int) -> list[tuple[Counter, int]]:
    """Pack pieces by best fit, about ``rest`` at a time: all counts are divided by one number, and what comes out is
    repeated so many times."""
    groups, left = [], counts.copy()
    while left.any():
        copies = max(1, int(left.sum()) // rest)
        groups += [(chosen, copies) for chosen in best_fit(left // copies)]
        left %= copies
    return groups


def make_plan(histogram: dict[int, int], size: int, rounds: int = 40, rest: int = 20_000) -> Plan:
    """Plan sequences for so many pieces of each length.

    Only configurations that fill a sequence are taken from the linear program; best fit packs the
    rest. If it needs fewer sequences for all pieces on its own, that plan is taken.
    """
    left = np.zeros(size + 1, np.int64)
    for length, count in histogram.items():
        left[length] = count
    full = [(Counter({size: 1}), int(left[size]))]
    left[size] = 0
    alone, groups = best_fit_groups(left, rest), []
    chosen_ones, bound = configurations(left, rounds)
    for lengths, amount in sorted(chosen_ones.items(), key=lambda c: (-sum(c[0]), -c[1], c[0])):
        chosen = Counter(lengths)
        copies = min([int(amount), *(int(left[length]) // times for length, times in chosen.items())])
        if copies > 0 and sum(lengths) >= 0.998 * size:
            groups.append((chosen, copies))
            for length, times in chosen.items():
                left[length] -= copies * times
    groups += best_fit_groups(left, rest)
    groups = full + min(groups, alone, key=lambda plan: sum(copies for _, copies in plan))
    entries, numbers, sequence = [], Counter(), 0
    for chosen, copies in groups:
        offset = 0
        for length, times in chosen.items():
            for _ in range(times if copies else 0):
                entries.append((length << 48 | numbers[length], sequence, offset))
                numbers[length] += copies
                offset += length
        sequence += copies
    columns = np.array(sorted(entries), np.int64).reshape(-1, 3)
    return Plan(columns[:, 0], columns[:, 1], columns[:, 2], sequence, full[0][1] + math.ceil(round(bound, 6)))


def pack(pieces: DataFrame, size: int = 2048, group_rows: int = 2000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a table of pieces with a ``length`` column.

    Pieces of one length are numbered in groups of about ``group_rows``, so that no
    task holds all pieces of a common length.
    """
    spark, names = pieces.sparkSession, pieces.columns
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    written = fresh_folder(spark, "pieces")
    pieces.withColumn("row", F.monotonically_increasing_id()).write.parquet(written)
    rows = spark.read.schema(f"{schema}, row long").parquet(written)
    histogram = {r["length"]: r["count"] for r in rows.groupBy("length").count().collect()}
    made = make_plan(histogram, size)
    log.info("%d sequences planned; no plan needs fewer than %d", made.n_sequences, made.lower_bound)
    plan = spark.sparkContext.broadcast(made)
    groups = max(1, sum(histogram.values()) // group_rows)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, numbers = (batch.column(c).to_numpy() for c in ("length", "number"))
            sequences, offsets = plan.value.places(lengths, numbers)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), pa.array(sequences), pa.array(offsets)],
                names=[*names, "sequence_id", "offset"])

    grouped = rows.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(groups)))
    before = (grouped.groupBy("length", "part").count()
              .withColumn("before", F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count"))
              .drop("count"))
    number = F.row_number().over(Window.partitionBy("length", "part").orderBy("row")) - 1
    numbered = grouped.join(before, ["length", "part"]).withColumn("number", F.col("before") + number)
    return numbered.select(*names, "number").mapInArrow(
        place, f"{schema}, sequence_id long, offset long")


def pack_texts(docs: DataFrame, vocabulary_file: str, size: int = 2048) -> DataFrame:
    """Where each piece of each text goes, with a checksum of its token ids."""
    pieces = cut_texts(docs, vocabulary_file, size)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), size)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_texts(read_table(spark, folder, "documents"), vocabulary)
