"""Chat formatting: conversations as token ids with a loss mask.

Every piece of a conversation is encoded on its own: the role and the text of a
turn never share a token. Reserved ids above the vocabulary are spliced in
between, so no text can produce them:

    TURN role TEXT text END   TURN role TEXT text END   ...

The loss mask covers the texts of assistant turns, without role and markers; it
comes from the prefix sums of +1 where such a text begins and -1 where it ends.

Written out, the reserved ids are control strings. A text may hold these or the
control strings of other chat formats. Such a string gets a backslash after its first
character, one more if it has some already; taking one away restores the text.

Turns are ordered by their number, then role and text, nulls first, so repeated
turn numbers have a defined order and repeated rows are repeated turns. A null
text or role counts as empty. Rows with a null conversation id form one conversation.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cadence.llm.packing import load_encoding

#: Written forms of the reserved ids, in the order of their offsets from the vocabulary's end.
MARKERS = ("<|turn|>", "<|text|>", "<|end|>")
TURN, TEXT, END = range(3)

#: Control strings that are escaped in texts: ours and those of common chat formats.
CONTROL = (*MARKERS, "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<|startoftext|>", "<|system|>", "<|user|>",
           "<|assistant|>", "<s>", "</s>", "<unk>", "<pad>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

#: Rows that are encoded or decoded at once.
CHUNK = 200

#: Texts with more characters than this are left to the tokenizer that takes any length.
LONG = 100_000

_TAILS = "|".join(re.escape(c[1:]) for c in CONTROL)
_ESCAPE = re.compile(rf"([<\[])(\\*)({_TAILS})")
_UNESCAPE = re.compile(rf"([<\[])\\(\\*)({_TAILS})")


def escape(text: str) -> str:
    """Mark every control string in a text as plain text."""
    return _ESCAPE.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return _UNESCAPE.sub(r"\1\2\3", text)


class Coder(NamedTuple):
    """What a tokenizer file does to a text, in which control strings are ordinary text to it."""

    size: int
    encode: Callable[[str], list[int]]
    decode: Callable[[list[int]], str]


def _is_byte_level(path: str) -> bool:
    """Whether a tokenizer file holds byte-level BPE and nothing else, with ids in the order of the merges."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    model, split = content["model"], content.get("pre_tokenizer") or {}
    if (model.get("type") != "BPE" or model.get("dropout")
            or any(content.get(k) for k in ("normalizer", "truncation", "padding"))
            or [split.get(k) for k in ("type", "add_prefix_space", "use_regex")] != ["ByteLevel", False, True]
            or not all(t["special"] for t in content["added_tokens"])):
        return False
    merged = [model["vocab"].get("".join(m).replace(" ", "")) for m in model["merges"]]
    return merged == list(range(256, len(model["vocab"])))


@cache
def _load_any(path: str) -> Coder:
    """The tokenizer of a file of any kind."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return Coder(tokenizer.get_vocab_size(with_added_tokens=True),
                 lambda text: tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
                 lambda ids: tokenizer.decode(ids, skip_special_tokens=False))


@cache
def load_tokenizer(path: str) -> Coder:
    """The tokenizer of a file, once per process.

    For byte-level BPE, tiktoken gives the same ids and texts as tokenizers in a quarter of the
    time. It knows no other kinds of vocabularies and fails on a million spaces in a row, so
    tokenizers does those and long texts.
    """
    if not _is_byte_level(path):
        return _load_any(path)
    encoding = load_encoding(path)
    return Coder(encoding.n_vocab,
                 lambda text: encoding.encode_ordinary(text) if len(text) <= LONG else _load_any(path).encode(text),
                 encoding.decode)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of few rows, as lists of token ids take much more memory than their texts."""
    return (b.slice(at, CHUNK) for b in batches for at in range(0, b.num_rows, CHUNK))


def _lists(column: pa.ListArray) -> list[np.ndarray]:
    """The lists of a column as slices of one flat array, without a Python object for each number."""
    return np.split(column.flatten().to_numpy(), np.cumsum(column.value_lengths().to_numpy())[:-1])


def format_chats(turns: DataFrame, tokenizer_file: str) -> DataFrame:
    """One row per conversation: ``conv_id``, ``input_ids`` and ``loss_mask``.

    Turns are encoded where they lie, then gathered by conversation, whose row
    holds them all by definition.
    """
    kind = turns.select("conv_id").schema[0].dataType.simpleString()
    order = turns.select("turn").schema[0].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_file)
        first = tokenizer.size
        for batch in _chunks(batches):
            roles, texts = ([v or "" for v in batch.column(k).to_pylist()] for k in (2, 3))
            known = {r: tokenizer.encode(escape(r)) for r in set(roles)}
            ids = [[first + TURN, *known[r], first + TEXT, *tokenizer.encode(escape(t)), first + END]
                   for r, t in zip(roles, texts)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(ids, pa.list_(pa.int32())),
                 pa.array([len(known[r]) + 2 for r in roles], pa.int32())],
                names=["conv_id", "turn", "role", "text", "ids", "text_at"])

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _chunks(batches):
            ids, parts = batch.column(1), batch.column(2).flatten()
            role, text_at, length = (parts.field(k) for k in ("role", "text_at", "length"))
            ends = np.cumsum(length.to_numpy(), dtype=np.int64)
            learned = pc.fill_null(pc.equal(role, "assistant"), False).to_numpy(zero_copy_only=False)
            edges = np.zeros(ends[-1] + 1, np.int8)
            edges[(ends - length.to_numpy() + text_at.to_numpy())[learned]] += 1
            edges[ends[learned] - 1] -= 1
            starts = np.cumsum([0, *ids.value_lengths().to_numpy()], dtype=np.int32)
            masks = pa.ListArray.from_arrays(pa.array(starts), pa.array(np.cumsum(edges[:-1], dtype=np.int8)))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids, masks], names=["conv_id", "input_ids", "loss_mask"])

    encoded = turns.select("conv_id", "turn", "role", "text").mapInArrow(
        encode, f"conv_id {kind}, turn {order}, role string, text string, ids array<int>, text_at int")
    gathered = encoded.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text", "ids", "text_at"))).alias("turns"))
    parts = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text_at"].alias("text_at"),
                                                    F.size(t["ids"]).alias("length")))
    return gathered.select("conv_id", F.flatten("turns.ids").alias("input_ids"), parts.alias("parts")).mapInArrow(
        assemble, f"conv_id {kind}, input_ids array<int>, loss_mask array<tinyint>")


def read_back(chats: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode formatted conversations.

    Columns: ``conv_id``; ``formatted``, the written form with markers and escapes;
    ``turns``, the roles and texts; ``loss_text``, the text under the loss mask.
    """
    kind = chats.select("conv_id").schema[0].dataType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_file)
        first = tokenizer.size
        plain = lambda ids: tokenizer.decode(ids.tolist()) if len(ids) else ""
        for batch in _chunks(batches):
            formatted, turns, learned = [], [], []
            for ids, mask in zip(*(_lists(batch.column(k)) for k in (1, 2))):
                marks = np.flatnonzero(ids >= first)
                pieces = [plain(p[1:]) for p in np.split(ids, marks)[1:]]
                formatted.append("".join(MARKERS[m - first] + p for m, p in zip(ids[marks], pieces)))
                turns.append([{"role": unescape(r), "text": unescape(t)} for r, t in zip(pieces[::3], pieces[1::3])])
                spans = np.flatnonzero(np.diff(mask != 0, prepend=False, append=False)).reshape(-1, 2)
                learned.append("".join(unescape(plain(ids[a:b])) for a, b in spans))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(formatted, pa.string()),
                 pa.array(turns, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                 pa.array(learned, pa.string())], names=["conv_id", "formatted", "turns", "loss_text"])

    return chats.select("conv_id", "input_ids", "loss_mask").mapInArrow(
        decode, f"conv_id {kind}, formatted string, turns array<struct<role:string,text:string>>, loss_text string")


def chat_digests(chats: DataFrame, tokenizer_file: str) -> DataFrame:
    """Lengths and digests of what formatted conversations say, decoded from their ids."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_back(chats, tokenizer_file).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
