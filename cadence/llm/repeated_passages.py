"""Passages that occur more than once in a collection of texts, removed word by word.

A window of ``WINDOW`` consecutive words repeats if the same words also start anywhere
else, in another text or later in the same one. Every word that such a window covers
is removed. Comparing all windows would move a row for every word, so:

1. *Confirm phrases.* From each window the phrase of ``PHRASE`` words with the smallest
   hash stands for it. Equal windows choose equal phrases, so only windows whose phrase
   occurs twice can repeat. Spark counts the phrases by hash; those that recur are
   marked in a bit map of fixed size. A full map lets more through but loses nothing.
2. *Locate them.* Documents are taken in shards of ``SHARD`` rows. The recurring phrases of a
   shard are compiled into an Aho-Corasick automaton over word numbers, and all texts
   of the shard are streamed through it.
3. *Compare windows* around the places found, by a count per window over all texts.

A null text counts as empty and loses nothing. Repeated rows repeat all their windows.
Texts shorter than a window stay whole. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.llm.words import covered_by, words_of
from cadence.sources.tables import read_table

WINDOW, PHRASE, SHARD = 35, 8, 1000
#: Bits of the map of recurring phrases, as a power of two: 16 MB.
MAP_BITS = 27


def _mix(values: np.ndarray) -> np.ndarray:
    values = values * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(32))


def _sliding(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Combine every ``width`` neighbours by joining two shorter stretches that cover them."""
    size = 1
    while size < width and len(values):
        step = min(size, width - size)
        values = combine(values[:-step], values[step:])
        size += step
    return values


class Shard:
    """The words of several texts in one row, with hashes of their windows and phrases."""

    def __init__(self, texts: list[str | None], window: int, phrase: int):
        words = [words_of(t) for t in texts]
        counts = np.array([len(w) for w in words])
        total, numbers = int(counts.sum()), {}
        self.window, self.phrase = window, phrase
        self.numbers = [numbers.setdefault(w, len(numbers)) for ws in words for w in ws]
        known = np.fromiter(map(xxhash.xxh3_64_intdigest, numbers), np.uint64, len(numbers))
        hashes = known[self.numbers] if total else known
        join = lambda a, b: _mix(_mix(a) + b)
        self.text_of = np.repeat(np.arange(len(texts)), counts)
        self.first_word = np.cumsum(counts) - counts
        left = np.repeat(np.cumsum(counts), counts) - np.arange(total)
        self.n_windows = max(0, total - window + 1)
        self.whole = left[:self.n_windows] >= window  # windows within one text
        self.windows = _sliding(hashes, window, join)[:self.n_windows]
        self.phrases = _sliding(hashes, phrase, join)

    def chosen(self) -> np.ndarray:
        """The places whose phrase has the smallest hash of a window that holds it."""
        if not self.whole.any():
            return np.zeros(0, np.int64)
        reach = self.window - self.phrase + 1
        smallest = np.where(self.whole, _sliding(self.phrases, reach, np.minimum)[:self.n_windows], np.uint64(0))
        edge = np.zeros(reach - 1, np.uint64)
        greatest = _sliding(np.concatenate([edge, smallest, edge]), reach, np.maximum)
        return np.flatnonzero((greatest == self.phrases[:len(greatest)]) & (greatest > 0))

    def windows_near(self, places: np.ndarray) -> np.ndarray:
        """Starts of the windows that hold any occurrence of the phrases found at ``places``."""
        _, one_each = np.unique(self.phrases[places], return_index=True)
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH, ahocorasick.KEY_SEQUENCE)
        for at in places[one_each].tolist():
            automaton.add_word(tuple(self.numbers[at:at + self.phrase]))
        if not len(automaton):
            return np.zeros(0, np.int64)
        automaton.make_automaton()
        last = np.fromiter((end for end, _ in automaton.iter(tuple(self.numbers))), np.int64)
        begin = np.unique(last) - self.phrase + 1
        edges = np.zeros(len(self.numbers) + 2, np.int64)
        np.add.at(edges, np.maximum(begin - (self.window - self.phrase), 0), 1)
        np.add.at(edges, begin + 1, -1)
        return np.flatnonzero((np.cumsum(edges)[:self.n_windows] > 0) & self.whole)


def one_of_each(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Let one row of each window of a shard stand for all, and say how often it occurs there.

    The others repeat for certain. They get names of their own, so that a very common window has one row for each shard
    where its rows meet.
    """
    _, first, same, times = np.unique(windows, return_index=True, return_inverse=True, return_counts=True)
    spread = np.ones(len(windows), bool)
    spread[first] = False
    own = _mix(_mix(windows) + np.arange(1, len(windows) + 1, dtype=np.uint64))
    return np.where(spread, own, windows), times[same].astype(np.int32)


def _shards(batches: Iterator[pa.RecordBatch], window: int, phrase: int) -> Iterator[tuple[pa.RecordBatch, Shard]]:
    for batch in batches:
        for at in range(0, batch.num_rows, SHARD):
            part = batch.slice(at, SHARD)
            yield part, Shard(part.column("text").to_pylist(), window, phrase)


def recurring_phrases(texts: DataFrame, window: int, phrase: int) -> np.ndarray:
    """Bit map of the hashes of chosen phrases that occur at least twice."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shard in _shards(batches, window, phrase):
            yield pa.RecordBatch.from_arrays([pa.array(shard.phrases[shard.chosen()].view(np.int64))], names=["phrase"])

    bit = F.pmod("phrase", F.lit(1 << MAP_BITS))
    twice = texts.select("text").mapInArrow(choose, "phrase long").groupBy("phrase").count().where("count > 1")
    words = (twice.select(F.floor(bit / 32).cast("int").alias("at"), F.expr(f"shiftleft(1L, cast(pmod(phrase, 32) as int))").alias("bit"))
             .groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow())
    marked = np.zeros(1 << (MAP_BITS - 5), np.uint32)
    marked[words.column("at").to_numpy()] = words.column("bits").to_numpy().astype(np.uint32)
    return marked


def repeated_windows(texts: DataFrame, window: int = WINDOW, phrase: int = PHRASE) -> DataFrame:
    """For each ``key`` of ``texts`` (key, text) the word positions ``starts`` of its repeated windows."""
    marked = texts.sparkSession.sparkContext.broadcast(recurring_phrases(texts, window, phrase))

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, shard in _shards(batches, window, phrase):
            places = shard.chosen()
            bit = (shard.phrases[places] & np.uint64((1 << MAP_BITS) - 1)).astype(np.int64)
            places = places[(marked.value[bit >> 5] >> (bit & 31).astype(np.uint32)) & 1 == 1]
            found = shard.windows_near(places)
            text_of = shard.text_of[found]
            names, times = one_of_each(shard.windows[found])
            yield pa.RecordBatch.from_arrays(
                [pa.array(names.view(np.int64)), part.column("key").take(pa.array(text_of)),
                 pa.array((found - shard.first_word[text_of]).astype(np.int32)), pa.array(times)],
                names=["window", "key", "start", "times"])

    located = texts.select("key", "text").mapInArrow(locate, "window long, key long, start int, times int")
    times = F.sum("times").over(Window.partitionBy("window"))
    return (located.withColumn("times", times).where("times > 1")
            .groupBy("key").agg(F.collect_list("start").alias("starts")))


def remove_repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW,
                    phrase: int = PHRASE) -> DataFrame:
    """The id of each row, ``n_words``, ``n_removed``, and ``kept_text``: the words that stay, joined by spaces."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(id_col, text_col).alias("key"))
    kind = texts.schema["id"].dataType.simpleString()

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, SHARD) for b in batches for i in range(0, b.num_rows, SHARD)):
            n_words, n_removed, kept = [], [], []
            for text, starts in zip(batch.column("text").to_pylist(), batch.column("starts")):
                words = words_of(text)
                n_words.append(len(words))
                if starts.is_valid:
                    covered = covered_by(np.unique(starts.values.to_numpy()), window, len(words))
                    words = [w for w, c in zip(words, covered.tolist()) if not c]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                                              pa.array(kept, pa.string())], names=["id", "n_words", "n_removed", "kept_text"])

    return (texts.join(repeated_windows(texts, window, phrase), "key", "left").select("id", "text", "starts")
            .mapInArrow(remove, f"id {kind}, n_words long, n_removed long, kept_text string").withColumnRenamed("id", id_col))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats, and the digest of what stays."""
    return remove_repeated(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
