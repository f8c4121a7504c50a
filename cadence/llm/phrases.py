"""Phrases that stand together more often than chance: dynamic itemset counting.

Counting all phrases of up to four words would take a row for nearly every word of the data. A
phrase can only be frequent if the two phrases it has without its last or its first word are. Such
counting usually takes a pass for each length. Here lengths are interleaved:

1. The texts are dealt into shards, which are scanned in turn, over and over. Words are counted from the start.
2. As soon as both shorter phrases of a phrase have reached the threshold, it is
   counted too, from the next scan on, until it has been through one full cycle of shards. Its count is then complete.
3. Scans end when a full cycle has brought no new phrase over the threshold.

When a phrase reached the threshold is kept in a byte map of fixed size, by hash, which tasks use to
decide what to count. Where two phrases share a slot, something is counted in vain but
nothing is lost; once a map is full, all phrases are counted. Counts themselves are
exact: they are kept by the words of a phrase.

Words are what white space leaves of pieces, which end at punctuation and line ends. A-Z is lower-cased. Every
language is on its own; a null one is ``und``. Null and empty texts have no words, repeated rows count each
time, and an empty table gives an empty result. Texts of any length are read whole.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.session import fresh_folder
from cadence.sources.tables import read_table

#: The end of a piece. No word holds a full stop.
END = b"."
ENDS = b".,;:!?\n\v\f\r"
PLAIN = bytes.maketrans(string.ascii_uppercase.encode() + b"\t" + ENDS, string.ascii_lowercase.encode() + b" " + END * len(ENDS))
#: Slots of the map of frequent phrases, as a power of two: 32 MB.
SLOT_BITS = 25
#: Texts counted at once.
CHUNK = 2000

COUNTS = "lang string, phrase string, length int, start int, n long"


def _mix(values: np.ndarray) -> np.ndarray:
    values = values * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(32))


def slots_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64)


def _listed(phrases: pa.Array) -> list[bytes]:
    return phrases.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def _with_next_word(phrases: pa.Array, names: pa.Array, pairs: np.ndarray) -> pa.Array:
    """Phrases with one more word; a pair is the phrase's place times the number of names, plus the word's place."""
    begin, last = np.divmod(pairs, len(names))
    return pc.binary_join_element_wise(phrases.take(pa.array(begin)), names.take(pa.array(last)), pa.scalar(" ", names.type))


def count_phrases(texts: list[str | None], lang: str, reached: np.ndarray, scan: int, shards: int,
                  longest: int) -> Iterator[tuple[list[bytes], int, np.ndarray, np.ndarray]]:
    """Count the phrases whose turn it is: phrases, their length, first scans and counts.

    ``reached`` holds the scan from which on a slot's phrases count as frequent, 0 for never.
    The empty phrase stands for all words.
    """
    joined = b". " + b" . ".join(t.encode() for t in texts if t).translate(PLAIN).replace(END, b" . ") + b" ." * longest
    split = pc.ascii_split_whitespace(pa.array([joined], pa.large_string())).flatten().dictionary_encode()
    names, words = split.dictionary, split.indices.to_numpy()  # the end of a piece comes first, as word 0
    listed = _listed(names)
    if scan < shards:
        times = np.bincount(words)
        zeros = np.zeros(len(names), np.int64)
        yield [b""], 0, zeros[:1], times[1:].sum(keepdims=True)
        yield listed[1:], 1, zeros[1:], times[1:]
    if scan == 0:  # nothing has been reached yet
        return
    of_word = np.fromiter(map(xxhash.xxh3_64_intdigest, listed), np.uint64, len(names))
    hashes = _mix(of_word + np.uint64(xxhash.xxh3_64_intdigest(lang)))
    since = reached[slots_of(hashes)]
    since[0] = 0
    # Arrays hold a value for each place at which a phrase can begin. Its number is its place in known.
    hashes, since, numbers, known = hashes[words], since[words], words, names
    turns = np.arange(max(scan - shards, 0) + 1, scan + 1)
    for length in range(2, longest + 1):
        at = np.flatnonzero((since[:-1] > 0) & (since[1:] > 0))
        start, last = np.maximum(since[at], since[at + 1]), words[at + length - 1]
        pairs = numbers[at].astype(np.int64) * len(names) + last
        found, times = zip(*(np.unique(pairs[start == turn], return_counts=True) for turn in turns))
        yield _listed(_with_next_word(known, names, np.concatenate(found))), length, np.repeat(turns, list(map(len, found))), np.concatenate(times)
        if length == longest:
            break
        longer = _mix(hashes[at] + of_word[last])
        frequent = reached[slots_of(longer)]
        kept = np.flatnonzero(frequent)
        numbered = pa.array(pairs[kept]).dictionary_encode()
        known = _with_next_word(known, names, numbered.dictionary.to_numpy())
        hashes, since, numbers = (np.zeros(len(since) - 1, a.dtype) for a in (hashes, since, numbers))
        at = at[kept]
        # A shared slot may have been reached before these phrases could be counted at all.
        hashes[at], since[at], numbers[at] = longer[kept], np.maximum(frequent, start)[kept], numbered.indices.to_numpy()


def _scan(docs: DataFrame, reached, scan: int, shards: int, longest: int) -> DataFrame:
    """Counts of one shard, per task and chunk; ``docs`` has lang and text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, CHUNK) for b in batches for i in range(0, b.num_rows, CHUNK)):
            by_lang = defaultdict(list)
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                by_lang[lang].append(text)
            for lang, texts in by_lang.items():
                for phrases, length, start, n in count_phrases(texts, lang, reached.value, scan, shards, longest):
                    rows = len(phrases)
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(lang, rows), pa.array(phrases, pa.binary()).cast(pa.string()), pa.repeat(pa.scalar(length, pa.int32()), rows),
                         pa.array(start.astype(np.int32)), pa.array(n)], names=["lang", "phrase", "length", "start", "n"])

    return docs.mapInArrow(count, COUNTS)


def _frequent_slots(phrases: DataFrame) -> np.ndarray:
    """The slots of some phrases (lang, phrase); as a bit map, whose size is bounded, they reach the driver."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.zeros(batch.num_rows, np.uint64)
            for row, (lang, phrase) in enumerate(zip(*(c.to_pylist() for c in batch.columns))):
                value = np.array([xxhash.xxh3_64_intdigest(lang)], np.uint64)
                for word in phrase.split(" "):
                    value = _mix(value + np.uint64(xxhash.xxh3_64_intdigest(word)))
                found[row] = value[0]
            yield pa.RecordBatch.from_arrays([pa.array(slots_of(found))], names=["slot"])

    bits = (phrases.select("lang", "phrase").mapInArrow(hashed, "slot long")
            .groupBy(F.shiftright("slot", 6).alias("at")).agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("bits")).toArrow())
    at, bits = (bits.column(c).to_numpy() for c in ("at", "bits"))
    row, bit = np.nonzero(bits[:, None] >> np.arange(64) & 1)
    return at[row] * 64 + bit


def frequent_phrases(docs: DataFrame, least: int = 30, longest: int = 4, shards: int = 2, id_col: str = "doc_id",
                     text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """All phrases of up to ``longest`` words that occur ``least`` times in a language: lang, phrase, length and n.

    The empty phrase, of length 0, has the number of all words.
    """
    spark, context = docs.sparkSession, docs.sparkSession.sparkContext
    texts = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.col(text_col).alias("text"),
                        F.pmod(F.xxhash64(id_col), F.lit(shards)).alias("shard"))
    reached, newest, scan = np.zeros(1 << SLOT_BITS, np.uint8), 0, 0
    done, still_open = [], spark.createDataFrame([], COUNTS)
    while scan < newest + shards:
        shared = context.broadcast(reached)
        shard = texts.where(F.col("shard") == scan % shards).select("lang", "text")
        to_go = F.col("start") + shards - 1 > scan
        counts = (_scan(shard, shared, scan, shards, longest).unionByName(still_open)
                  .groupBy("lang", "phrase", "length", "start").agg(F.sum("n").alias("n"))
                  .where(to_go | (F.col("n") >= least) | (F.col("length") == 0)))
        written = fresh_folder(spark, "phrase-counts")
        counts.write.parquet(written)
        shared.destroy()
        counts = spark.read.schema(COUNTS).parquet(written)
        still_open = counts.where(to_go)
        done.append(counts.where(~to_go))
        slots = _frequent_slots(counts.where((F.col("n") >= least) & F.col("length").between(1, longest - 1)))
        slots = slots[reached[slots] == 0]
        scan += 1
        if len(slots):
            reached[slots] = newest = scan
    frequent = done[0]
    for table in done[1:]:
        frequent = frequent.unionByName(table)
    return frequent.drop("start")


def _part(begin: Column, size: Column) -> Column:
    return F.array_join(F.slice("words", begin, size), " ")


def collocations(docs: DataFrame, least: int = 30, longest: int = 4, top: int = 2000, **columns: str) -> DataFrame:
    """The ``top`` phrases of each language by how firmly their weakest cut holds.

    Cut after its first words, a phrase of ``a`` occurrences has parts with ``l`` and ``r``; its score is
    2,000,000 a / (l + r), rounded down, at the cut where this is lowest, the first of several. Phrases that mostly, in 80 of 100 cases,
    occur within one longer phrase are left out. Equal scores are ordered by ``a``, then by phrase.
    """
    spark = docs.sparkSession
    written = fresh_folder(spark, "frequent-phrases")
    frequent_phrases(docs, least, longest, **columns).write.parquet(written)
    frequent = spark.read.schema("lang string, phrase string, length int, n long").parquet(written)
    counts = frequent.where("length > 0")
    phrases = frequent.where("length > 1").withColumn("words", F.split("phrase", " "))
    named = lambda column, n: counts.select("lang", F.col("phrase").alias(column), F.col("n").alias(n))

    cuts = (phrases.select("lang", "phrase", F.col("n").alias("a"), "length", "words", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("cut"))
            .select("lang", "phrase", "a", "cut", _part(F.lit(1), F.col("cut")).alias("first"),
                    _part(F.col("cut") + 1, F.col("length") - F.col("cut")).alias("rest")))
    score = F.expr("cast(2000000 * cast(a as decimal(20, 0)) div cast(l + r as decimal(20, 0)) as long)")
    scored = (cuts.join(named("first", "l"), ["lang", "first"]).join(named("rest", "r"), ["lang", "rest"])
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest")))

    sizes = F.sequence(F.lit(2), F.col("length") - 1)
    within = (phrases.where("length > 2").select("lang", "n", "length", "words", F.explode(sizes).alias("size"))
              .select("lang", "n", "words", "size", F.explode(F.sequence(F.lit(1), F.col("length") - F.col("size") + 1)).alias("begin"))
              .groupBy("lang", _part(F.col("begin"), F.col("size")).alias("phrase")).agg(F.max("n").alias("longer")))
    mostly = F.expr("100 * cast(longer as decimal(20, 0)) >= 80 * cast(a as decimal(20, 0))")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.join(within, ["lang", "phrase"], "left").where(~F.coalesce(mostly, F.lit(False)))
            .select("lang", "phrase", "a", "weakest.*").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .join(frequent.where("length = 0").select("lang", F.col("n")), "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 firmest phrases of each language in all documents."""
    return collocations(read_table(spark, folder, "documents"))
