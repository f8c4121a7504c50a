"""Byte-level BPE as a tree reduction, and back.

The tokens of a text come from its parts: two halves are encoded on their own and then
joined. At the border tokens may differ from those of the halves, so a window around it is encoded
anew and grows until everything outside is proved to stay. Texts are reduced so twice:

* *Matches.* The split pattern cuts a text into matches, which share no token. A match depends on
  itself and the two characters after it. Matches of the left half followed by fewer
  are found anew, together with those of the right half, until one ends where a match of the
  right half ends. From there on the pattern sees the same text.
* *Tokens* of a match. A sequence of tokens is the encoding of its bytes exactly if each two
  neighbours are the encoding of theirs. So the window may stop growing as soon as its
  outer tokens get on with the neighbours outside.

Decoding joins the bytes of two halves.

A null or empty text has no tokens, and no tokens, or null, decode to no bytes. Texts of any length
are encoded whole. Repeated rows are encoded as rows of their own, an empty table gives an empty
result, and further columns are left as they are, except those named as the result.
"""

from __future__ import annotations

import os
from base64 import b64decode
from collections.abc import Iterator
from functools import cache, cached_property
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, IntegerType, StructType

from cadence.sources.tables import read_table

#: How vocabularies of this family split text before merging.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Characters after a match on which it can depend.
AHEAD = 2
#: Characters, or tokens, that are handled at once instead of in halves.
LEAF = 4096
#: Bytes of a match that are merged at once instead of in halves.
WINDOW = 16
#: Rows handled at once, matches remembered by a process, and the longest of these.
CHUNK, KNOWN, LONG = 200, 400_000, 64


def join_matches(left: list[str], right: list[str]) -> list[str]:
    """The matches of a text from those of its two halves."""
    again, tail = len(left), ""
    while again and len(tail) < AHEAD:
        again -= 1
        tail = left[again] + tail
    taken = 4
    while True:
        window = tail + "".join(right[:taken])
        found = SPLIT.findall(window)
        if taken >= len(right):
            return left[:again] + found
        number = {end: i for i, end in enumerate(accumulate(map(len, right[:taken]), initial=len(tail)))}
        for i, end in enumerate(accumulate(map(len, found)), 1):
            if end in number and end + AHEAD <= len(window):
                return left[:again] + found[:i] + right[number[end]:]
        taken *= 2


def matches_of(text: str) -> list[str]:
    """What the split pattern finds in a text, from the left."""
    if len(text) <= LEAF:
        return SPLIT.findall(text)
    half = len(text) // 2
    return join_matches(matches_of(text[:half]), matches_of(text[half:]))


class _Known(dict):
    """The tokens of matches, each found when it is first asked for."""

    def __init__(self, find):
        super().__init__()
        self.find = find

    def __missing__(self, match: str) -> tuple[int, ...]:
        tokens = self.find(match.encode(), {})
        if len(match) <= LONG:
            if len(self) >= KNOWN:
                self.clear()
            self[match] = tokens
        return tokens


class BytePairs:
    """A vocabulary of ranked byte strings. Every string but single bytes is made by merging two others."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.bytes_of = ranks, {rank: token for token, rank in ranks.items()}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.known = _Known(self.tokens_of)

    @cached_property
    def merged(self) -> dict[int, int]:
        """What two tokens make together, by both in one number."""
        rank = self.ranks.get
        return {left << 32 | right: whole for token, whole in self.ranks.items() for i in range(1, len(token))
                if (left := rank(token[:i])) is not None and (right := rank(token[i:])) is not None}

    def merge(self, data: bytes) -> tuple[int, ...]:
        """Encode a window directly: merge the first pair of the lowest rank until none is known."""
        merged, none = self.merged.get, len(self.ranks)
        tokens = [self.ranks[data[i:i + 1]] for i in range(len(data))]
        pairs = [merged(left << 32 | right, none) for left, right in zip(tokens, tokens[1:])]
        while pairs and (lowest := min(pairs)) < none:
            at = pairs.index(lowest)
            tokens[at] = lowest
            del tokens[at + 1], pairs[at]
            if at:
                pairs[at - 1] = merged(tokens[at - 1] << 32 | lowest, none)
            if at < len(pairs):
                pairs[at] = merged(lowest << 32 | tokens[at + 1], none)
        return tuple(tokens)

    def fit(self, left: int, right: int) -> bool:
        """Whether two tokens stay as they are beside each other."""
        if (left, right) not in self.pairs:
            if len(self.pairs) >= KNOWN:
                self.pairs.clear()
            self.pairs[left, right] = self.merge(self.bytes_of[left] + self.bytes_of[right]) == (left, right)
        return self.pairs[left, right]

    def join(self, left: tuple[int, ...], right: tuple[int, ...]) -> tuple[int, ...]:
        """The tokens of a byte string from those of its two halves."""
        if self.fit(left[-1], right[0]):
            return left + right
        before, after = len(left) - 1, 1
        while True:
            window = self.merge(self.decode(left[before:] + right[:after]))
            left_stays = before == 0 or self.fit(left[before - 1], window[0])
            right_stays = after >= len(right) or self.fit(window[-1], right[after])
            if left_stays and right_stays:
                return left[:before] + window + right[after:]
            before = before if left_stays else max(0, 2 * before - len(left))
            after = after if right_stays else 2 * after

    def tokens_of(self, data: bytes, seen: dict[bytes, tuple[int, ...]]) -> tuple[int, ...]:
        """The tokens of one match; ``seen`` spares the work for halves that are equal, as in long runs."""
        if data in self.ranks:
            return self.ranks[data],
        if len(data) <= WINDOW:
            return self.merge(data)
        if data not in seen:
            half = len(data) // 2
            seen[data] = self.join(self.tokens_of(data[:half], seen), self.tokens_of(data[half:], seen))
        return seen[data]

    def encode(self, text: str | None) -> np.ndarray:
        return np.fromiter(chain.from_iterable(map(self.known.__getitem__, matches_of(text or ""))), np.int32)

    def decode(self, tokens) -> bytes:
        """The bytes of tokens; tokens that the vocabulary lacks have none."""
        if len(tokens) <= LEAF:
            return b"".join([self.bytes_of.get(t, b"") for t in tokens])
        half = len(tokens) // 2
        return self.decode(tokens[:half]) + self.decode(tokens[half:])


@cache
def load_ranks(path: str) -> BytePairs:
    """A vocabulary file with a base64 string and its rank in each line, read once per process."""
    with open(path, "rb") as file:
        return BytePairs({b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, file))})


def _with_column(df: DataFrame, source: str, name: str, kind: DataType, convert) -> DataFrame:
    """Add a column ``name``, which ``convert`` makes of a few values of the column ``source`` at a time."""
    names = [c for c in df.columns if c != name]
    schema = StructType([f for f in df.schema if f.name != name]).add(name, kind)
    place = names.index(source)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, CHUNK) for b in batches for i in range(0, b.num_rows, CHUNK)):
            yield pa.RecordBatch.from_arrays([*batch.columns, convert(batch.column(place))], names=[*names, name])

    return df.select(*(f"`{c}`" for c in names)).mapInArrow(add, schema)


def encode_texts(docs: DataFrame, vocabulary_file: str, text_col: str = "text", result: str = "ids") -> DataFrame:
    """Add the token ids of a text column as ``result``, an array of integers."""

    def encode(texts: pa.Array) -> pa.Array:
        vocabulary = load_ranks(vocabulary_file)
        ids = [vocabulary.encode(t) for t in texts.to_pylist()]
        ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))

    return _with_column(docs, text_col, result, ArrayType(IntegerType()), encode)


def decode_ids(encoded: DataFrame, vocabulary_file: str, ids_col: str = "ids", result: str = "decoded") -> DataFrame:
    """Add the bytes of a column of token ids as ``result``."""

    def decode(ids: pa.Array) -> pa.Array:
        vocabulary = load_ranks(vocabulary_file)
        return pa.array([vocabulary.decode(i or ()) for i in ids.to_pylist()], pa.binary())

    return _with_column(encoded, ids_col, result, BinaryType(), decode)


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The token ids of every document and what they decode to, as digests."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = encode_texts(read_table(spark, folder, "documents").select("doc_id", "text"), vocabulary)
    digests = docs.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), "ids")
    return decode_ids(digests, vocabulary).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
