"""Encoding and decoding with a vocabulary of scored pieces (SentencePiece, unigram).

A text is cut into the pieces whose log scores add up to the most, found by the
Viterbi algorithm: at each place a double-array trie lists the pieces that begin there.
A character that no piece covers is written as the pieces of its UTF-8 bytes. Pieces mark
white space with U+2581; a text gets one space in front, which decoding takes off.
U+2581 in a text itself goes through its bytes, so decoding restores every text exactly.

No piece holds a space after another character, so the best cut of a text is made
of the best cuts of its words. Tasks remember these, and most words cost one look-up.

A null text counts as empty and has no pieces. Rows that repeat are encoded as often.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.sources.tables import read_table

SPACE = "▁"
#: A word with the spaces before it, or the spaces that end a text.
WORDS = re.compile(" *[^ ]+| +")
#: How far below the lowest score of a piece a character without one lies.
PENALTY = 10.0
#: Words that a task remembers before it starts afresh, and their greatest length in bytes.
MEMORY, LONGEST = 400_000, 64
#: Texts whose new words are encoded together.
CHUNK = 500


@dataclass(frozen=True)
class Vocabulary:
    """Pieces by id: their bytes (a space for the mark), log scores, and which are single bytes.

    Ids with the score ``-inf`` are never used for encoding; control ids decode to nothing.
    """

    texts: list[bytes]
    scores: list[float]
    of_byte: list[int]

    @staticmethod
    def load(path: str) -> Vocabulary:
        """Read a SentencePiece model file.

        Models that merge pairs number their pieces by rank instead of scoring them. Such
        a rank r becomes the log of 1 / (r + 1), the share of the r-th word in ordinary text.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        texts, scores, of_byte = [], [], [0] * 256
        for i in range(model.get_piece_size()):
            text, score = model.id_to_piece(i), model.get_score(i)
            if model.is_byte(i):
                of_byte[int(text[3:5], 16)] = i
                texts.append(bytes([int(text[3:5], 16)]))
            else:
                hidden = model.is_control(i) or model.is_unknown(i)
                texts.append(b"" if hidden else text.replace(SPACE, " ").encode())
            usable = texts[-1] and not model.is_byte(i) and not model.is_unused(i)
            scores.append(score if usable else -math.inf)
        if min(s for s in scores if s > -math.inf) < -1000:
            scores = [-math.log(1 - s) if s > -math.inf else s for s in scores]
        return Vocabulary(texts, scores, of_byte)


@dataclass(frozen=True)
class Trie:
    """A double-array trie: from state s, byte b leads to t = base[s] + b + 1 if check[t] is s."""

    base: list[int]
    check: list[int]
    piece: list[int]

    @staticmethod
    def build(keys: dict[bytes, int]) -> Trie:
        """Lay out the states so that the children of each fall on free places.

        A single child takes the first free place. Several search on from where the
        last search was long, so the layout takes time in proportion to the keys.
        """
        tree: dict = {}
        for key, value in keys.items():
            node = tree
            for byte in key:
                node = node.setdefault(byte, {})
            node[-1] = value
        size = 1024
        base, check, piece = [0] * size, [-1] * size, [-1] * size
        check[0], free, wide, waiting = 0, 257, 0, [(0, tree)]  # every byte can lead to place 257
        while waiting:
            state, node = waiting.pop()
            piece[state] = node.pop(-1, -1)
            codes = [b + 1 for b in node]
            while check[free] >= 0:
                free += 1
            begin = at = free - codes[0] if len(codes) == 1 else wide
            while any(check[at + c] >= 0 for c in codes):
                at += 1
                if at + 600 > size:
                    for array, empty in ((base, 0), (check, -1), (piece, -1)):
                        array.extend([empty] * size)
                    size *= 2
            if len(codes) > 1 and at > begin + 50:
                wide = at
            base[state] = at
            for code in codes:
                check[at + code] = state
                waiting.append((at + code, node[code - 1]))
        return Trie(base, check, piece)


class Encoder:
    """Finds the best pieces of texts; remembers those of short words."""

    def __init__(self, vocabulary: Vocabulary, trie: Trie):
        self.vocabulary, self.trie = vocabulary, trie
        self.unknown = min(s for s in vocabulary.scores if s > -math.inf) - PENALTY
        self.known: dict[str, bytes] = {}
        self.arrays = tuple(np.array(a, np.int32) for a in (trie.base, trie.check, trie.piece))
        self.scores = np.array(vocabulary.scores)
        self.lengths = np.array([len(t) for t in vocabulary.texts])

    def best_pieces(self, data: bytes) -> list[int]:
        """Ids of the pieces of UTF-8 text with the highest sum of scores."""
        base, check, piece = self.trie.base, self.trie.check, self.trie.piece
        scores, end = self.vocabulary.scores, len(data)
        best, came = [-math.inf] * end + [0.0], [(0, 0)] * (end + 1)
        best[0], best[end] = 0.0, -math.inf if end else 0.0
        for start in range(end):
            here, lead = best[start], data[start]
            if here == -math.inf or 128 <= lead < 192:
                continue
            width = 1 if lead < 128 else 2 if lead < 224 else 3 if lead < 240 else 4
            state, at, single = 0, start, False
            while at < end:
                step = base[state] + data[at] + 1
                if check[step] != state:
                    break
                state, at = step, at + 1
                found = piece[state]
                if found >= 0:
                    single = single or at == start + width
                    if here + scores[found] > best[at]:
                        best[at], came[at] = here + scores[found], (start, found)
            if not single and here + self.unknown > best[start + width]:
                best[start + width], came[start + width] = here + self.unknown, (start, -1)
        ids: list[int] = []
        while end:
            start, found = came[end]
            ids += [found] if found >= 0 else [self.vocabulary.of_byte[b] for b in reversed(data[start:end])]
            end = start
        return ids[::-1]

    def _learn(self, words: list[str]) -> None:
        """Encode new short words side by side: one array operation per place and piece length."""
        base, check, piece = self.arrays
        data = [w.encode() for w in words]
        lengths = np.array([len(d) for d in data])
        n, width = len(data), int(lengths.max())
        codes = np.frombuffer(b"".join(d.ljust(width, b"\0") for d in data), np.uint8).reshape(n, width).T + np.int32(1)
        codes[np.arange(width)[:, None] >= lengths] = 257  # leads nowhere
        best = np.full((width + 1, n), -np.inf)  # by place, then word
        best[0] = 0.0
        piece_of = np.full((width + 1, n), -1, np.int32)
        for start in range(width):
            rows = np.flatnonzero(best[start] > -np.inf)
            state, here = np.zeros(len(rows), np.int32), best[start].take(rows)
            for end in range(start + 1, width + 1):
                step = base.take(state) + codes[end - 1].take(rows)
                leads = np.flatnonzero(check.take(step) == state)
                if not len(leads):
                    break
                rows, state, here = rows.take(leads), step.take(leads), here.take(leads)
                found = piece.take(state)
                total = here + self.scores.take(found)
                better = np.flatnonzero((found >= 0) & (total > best[end].take(rows)))
                at = rows.take(better)
                best[end][at], piece_of[end][at] = total.take(better), found.take(better)
        ids, place, used = np.zeros((n, width), np.int32), lengths.copy(), np.zeros(n, np.int64)
        rows = np.flatnonzero(best[lengths, np.arange(n)] > -np.inf)
        whole = set(rows.tolist())
        while len(rows):
            used[rows] += 1
            last = piece_of[place[rows], rows]
            ids[rows, width - used[rows]] = last
            place[rows] -= self.lengths[last]
            rows = rows[place[rows] > 0]
        for row, word in enumerate(words):
            self.known[word] = ids[row, width - used[row]:].tobytes() if row in whole else self._pack(data[row])

    def _pack(self, data: bytes) -> bytes:
        return np.array(self.best_pieces(data), np.int32).tobytes()

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text's pieces as packed 32-bit integers."""
        if len(self.known) > MEMORY:
            self.known.clear()
        known = self.known
        cut = [WORDS.findall(f" {text}") if text else [] for text in texts]
        new = sorted({w for words in cut for w in words if w not in known and len(w) <= LONGEST // 4}, key=len)
        for at in range(0, len(new), 4000):
            self._learn(new[at:at + 4000])
        return [b"".join([known.get(w) or self._pack(w.encode()) for w in words]) for words in cut]


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id of each row and ``pieces``, the ids of its pieces."""
    if any(b" " in text.lstrip(b" ") for text in vocabulary.texts):
        raise ValueError("a piece holds a space after another character, so words can't be encoded apart")
    trie = Trie.build({t: i for i, (t, s) in enumerate(zip(vocabulary.texts, vocabulary.scores)) if s > -math.inf})
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, trie))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(*shared.value)
        for batch in (b.slice(i, CHUNK) for b in batches for i in range(0, b.num_rows, CHUNK)):
            packed = encoder(batch.column(1).to_pylist())
            ends = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
            values = pa.array(np.frombuffer(b"".join(packed), np.int32))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(ends), values)],
                                             names=["id", "pieces"])

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(encode, f"id {kind}, pieces array<int>").withColumnRenamed("id", id_col)


def decode_texts(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``text``, which the ids in ``pieces`` spell. Bytes that are not UTF-8 become U+FFFD."""
    texts, names = encoded.sparkSession.sparkContext.broadcast(vocabulary.texts), encoded.columns
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled = pa.array(texts.value, pa.binary())
        for batch in (b.slice(i, CHUNK) for b in batches for i in range(0, b.num_rows, CHUNK)):
            pieces = batch.column("pieces")
            bounds = np.cumsum([0, *pieces.value_lengths().fill_null(0).to_pylist()])
            parts = spelled.take(pieces.flatten())
            offsets = np.frombuffer(parts.buffers()[1], np.int32, len(parts) + 1) if len(parts) else np.zeros(1, np.int32)
            joined, ends = parts.buffers()[2], offsets[bounds].tolist()
            rows = [joined[a:b].to_pybytes().removeprefix(b" ").decode(errors="replace") if b > a else ""
                    for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rows, pa.string())], names=[*names, "text"])

    return encoded.mapInArrow(decode, f"{schema}, text string")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of every document, their number, and the digest of the text decoded from them."""
    vocabulary = Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = encode_texts(read_table(spark, folder, "documents"), vocabulary)
    return decode_texts(encoded, vocabulary).select(
        "doc_id", "pieces", F.size("pieces").alias("n_pieces"), F.sha2("text", 256).alias("decoded_sha256"))
