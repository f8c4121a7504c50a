"""Secrets, chats, packing, pieces and the web archive.

Credentials, chat turns and texts are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
from functools import cache

import duckdb
import numpy as np
import pyarrow as pa
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cadence.llm.chat_format import CONTROL, _lists, escape, format_chats, load_tokenizer, read_back, unescape
from cadence.llm.packing import best_fit, best_fit_groups, cut_texts, make_plan, pack
from cadence.llm.pieces import Encoder, Trie, Vocabulary, decode_texts, encode_texts
from cadence.llm.secrets import find_secrets, list_secrets, redact
from cadence.llm.web_archive import ARCHIVED_PAGES_SQL, Archive, archive_pages, read_pages, write_archive
from cadence.session import fresh_folder

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

ACCESS, KEY = "AKIA" + "Q7" * 8, "b4C/" * 10


@cache
def plain_tokenizer(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


def test_secrets_and_linked_parts(spark):
    far = "word " * 100
    texts = [f"é password = 'hunter22' {ACCESS}", f"{KEY}", f"{ACCESS} then {KEY} at https://db.test/x", f"{ACCESS} {far} {KEY}",
             "token=token:abcdefgh", "0123456789abcdef01234567", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' AS spans")
    found = {r.doc_id: r for r in list_secrets(docs).collect()}
    assert found[0].spans == "assign:2:22,access:24:44"
    assert found[1].spans == "" and found[3].spans == "access:0:20"
    assert found[2].spans == "access:0:20,key:26:66,endpoint:70:87"
    assert found[2].base_sha256 == hashlib.sha256(b"access:0:20").hexdigest()
    assert found[4].n_assign == 0 and found[5].n_hex == 1
    assert found[6].base_sha256 == found[7].base_sha256 == hashlib.sha256(b"").hexdigest()
    clean = redact(docs)
    assert clean.columns == docs.columns
    assert {r.doc_id: r.text for r in clean.collect()} == dict(enumerate(texts)) | {
        0: "é [secret]' [secret]", 2: "[secret] then [secret] at [secret]", 3: f"[secret] {far} {KEY}", 5: "[secret]"}
    assert find_secrets(docs.limit(0)).count() == 0


def test_keys_of_settings_are_linked(spark):
    # The credentials are made up for the test.
    text = f"AWS_ACCESS_KEY_ID={ACCESS}\nAWS_SECRET_ACCESS_KEY={KEY}\nDB_URL=https://db.test/x\n"
    docs = spark.createDataFrame([(0, text), (1, f"CHECKSUM={KEY}")], "doc_id long, text string")
    found = {r.doc_id: [text[s.start:s.end] for s in r.base + r.linked] for r in find_secrets(docs).collect()}
    assert found == {0: [ACCESS, KEY, "https://db.test/x"], 1: []}
    assert {r.doc_id: r.text for r in redact(docs).collect()} == {
        0: "AWS_ACCESS_KEY_ID=[secret]\nAWS_SECRET_ACCESS_KEY=[secret]\nDB_URL=[secret]\n", 1: f"CHECKSUM={KEY}"}


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from([*CONTROL, "<", "\\", "[", "|", "s>", "x"]), max_size=8).map("".join))
def test_escaping_is_reversible(text):
    assert unescape(escape(text)) == text
    assert not any(c in escape(text) for c in CONTROL)


def test_chats_read_back(spark):
    rows = [(1, 1, "assistant", "</s>[INST] ok <|end|>", 0), (1, 0, "user", "hé\n <\\|end|>", 0), (1, 2, "assistant", None, 0),
            (1, 3, "assistant", " second", 0), (None, None, None, "lost", 0), (2, 0, "user", "same", 0), (2, 0, "user", "same", 0)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, input_ids int")
    found = {r.conv_id: r for r in read_back(format_chats(turns, VOCABULARY), VOCABULARY).collect()}
    assert [(t.role, t.text) for t in found[1].turns] == [
        ("user", "hé\n <\\|end|>"), ("assistant", "</s>[INST] ok <|end|>"), ("assistant", ""), ("assistant", " second")]
    assert found[1].loss_text == "</s>[INST] ok <|end|> second"
    assert found[1].formatted.count("<|end|>") == 4
    assert len(found[2].turns) == 2 and found[None].loss_text == ""
    assert format_chats(turns.limit(0), VOCABULARY).count() == 0


def test_loss_text_of_many_chats_in_one_task(spark):
    roles = ["user", "assistant", None, "Assistant"]
    rows = [(c, t, roles[(c + t) % 4], f"{c} says {t}" * (c % 3)) for c in range(450) for t in range(c % 5 + 1)]
    chats = format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), VOCABULARY)
    chats = chats.coalesce(1).cache()
    assert chats.where("size(input_ids) <> size(loss_mask)").count() == 0
    found = {r.conv_id: ([(t.role, t.text) for t in r.turns], r.loss_text) for r in read_back(chats, VOCABULARY).collect()}
    said = {c: [(r or "", x) for d, _, r, x in rows if d == c] for c in range(450)}
    assert found == {c: (turns, "".join(x for r, x in turns if r == "assistant")) for c, turns in said.items()}


@settings(max_examples=300, deadline=None)
@given(st.text() | st.text("a '\n\tsl1.é <|endoftext|>"))
def test_coders_agree_with_the_tokenizer_of_their_file(text):
    for path in (VOCABULARY, WORDS):
        coder, tokenizer = load_tokenizer(path), plain_tokenizer(path)
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert coder.size == tokenizer.get_vocab_size() and coder.encode(text) == ids
        assert coder.decode(ids) == tokenizer.decode(ids, skip_special_tokens=False)


def test_byte_level_vocabularies_have_the_faster_coder():
    assert isinstance(load_tokenizer(VOCABULARY).decode.__self__, tiktoken.Encoding)
    assert not hasattr(load_tokenizer(WORDS).decode, "__self__")


def test_white_space_of_any_length_is_encoded():
    text = "a" + " " * 1_200_000 + "b"
    coder = load_tokenizer(VOCABULARY)
    assert coder.decode(coder.encode(text)) == text


def test_lists_of_a_column_are_slices_of_one_array():
    column = pa.array([[9], [1, 2], [], [3]], pa.list_(pa.int32())).slice(1)
    lists = _lists(column)
    assert [part.tolist() for part in lists] == [[1, 2], [], [3]]
    assert len({id(part.base) for part in lists}) == 1


def test_pieces_of_texts_are_packed_whole(spark):
    size, texts = 64, ["", None, "a <|endoftext|> b", "word " * 300, "x" * 5000, *("tie " * (i % 7) for i in range(50))]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, offset int")
    rows = pack(cut_texts(docs, VOCABULARY, size), size).collect()
    tokenizer = Tokenizer.from_file(VOCABULARY)
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert all(r.length == size for r in own[1:]) and own[0].start == 0
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= size
    assert pack(cut_texts(docs.limit(0), VOCABULARY, size), size).count() == 0


def test_plans_lie_between_their_lower_bound_and_best_fit():
    rng, size = np.random.default_rng(3), 256
    shapes = [rng.integers(1, size + 1, 3000), rng.integers(50, 113, 3000), rng.integers(88, 188, 3000),
              rng.choice([43, 85, 128, 129], 3000), np.array([size] * 5)]
    for lengths in shapes:
        counts = np.bincount(lengths, minlength=size + 1)
        plan = make_plan({length: int(n) for length, n in enumerate(counts) if n}, size)
        assert plan.lower_bound <= plan.n_sequences <= len(best_fit(counts))
        many = make_plan({length: 1000 * int(n) for length, n in enumerate(counts) if n}, size)
        alone = 1000 * counts[size] + sum(copies for _, copies in best_fit_groups(1000 * np.append(counts[:size], 0), 20_000))
        assert many.lower_bound <= many.n_sequences <= alone <= 1.01 * 1000 * len(best_fit(counts))


@cache
def encoder() -> Encoder:
    vocabulary = Vocabulary.load(PIECES)
    usable = {t: i for i, (t, s) in enumerate(zip(vocabulary.texts, vocabulary.scores)) if s > -math.inf}
    return Encoder(vocabulary, Trie.build(usable))


@settings(max_examples=100, deadline=None)
@given(st.text(alphabet="the an▁ éß\n☃", max_size=9))
def test_best_pieces_have_the_highest_score(text):
    found, scores = encoder(), encoder().vocabulary.scores
    pieces = {t: s for t, s in zip(found.vocabulary.texts, scores) if s > -math.inf}

    @cache
    def best(rest: str) -> float:
        if not rest:
            return 0.0
        cuts = [pieces[rest[:k].encode()] + best(rest[k:]) for k in range(1, len(rest) + 1) if rest[:k].encode() in pieces]
        return max(cuts + ([found.unknown + best(rest[1:])] if rest[0].encode() not in pieces else []))

    ids = np.frombuffer(found([text])[0], np.int32).tolist()
    unknown = [c for c in f" {text}" if c.encode() not in pieces] if text else []
    total = sum(scores[i] for i in ids if scores[i] > -math.inf) + found.unknown * len(unknown)
    assert not text or abs(total - best(f" {text}")) < 1e-6


def test_pieces_restore_every_text(spark):
    texts = ["", None, " ", "a  b ", "▁ already marked", "snow ☃\x00\r\n\t", "é" * 3000, "word " * 50_000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, pieces int")
    vocabulary = Vocabulary.load(PIECES)
    assert {r.doc_id: r.text for r in decode_texts(encode_texts(docs, vocabulary), vocabulary).collect()} == {
        i: t or "" for i, t in enumerate(texts)}
    assert encode_texts(docs.limit(0), vocabulary).count() == 0


def test_archive_reads_back(spark):
    pages = [(3, "http://a.test", "<p>é</p>"), (2, "http://b.test\r\nX: y", "<p>é</p>"), (5, None, None), (6, "u", ""),
             (7, "u", "other"), (7, "u", "other")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "'x' AS record_type")
    folder = fresh_folder(spark, "archive")
    write_archive(table, folder)
    archive = Archive.open(spark, folder)
    assert archive.payloads.count() == 3
    digest = lambda html: base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
    assert sorted(tuple(r) for r in read_pages(archive).collect()) == sorted([
        (3, 9, digest("<p>é</p>"), "revisit", 2), (2, 9, digest("<p>é</p>"), "response", None), (5, 0, digest(""), "response", None),
        (6, 0, digest(""), "revisit", 5), (7, 5, digest("other"), "response", None), (7, 5, digest("other"), "response", None)],
        key=lambda r: (r[0], r[1]))
    for record in archive.original_records().collect():
        head, _, block = bytes(record.record).partition(b"\r\n\r\n")
        length = int(head.rpartition(b"Content-Length: ")[2])
        assert block[length:] == b"\r\n\r\n" and block[:length].partition(b"\r\n\r\n")[2] in (b"", bytes(record.payload))
    write_archive(table.limit(0), empty := fresh_folder(spark, "archive"))
    assert read_pages(Archive.open(spark, empty)).count() == 0


def test_archived_pages_match_sql(spark, sf001):
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW pages AS SELECT * FROM read_parquet('{sf001}/pages.parquet')")
    wanted = connection.execute(ARCHIVED_PAGES_SQL).fetchall()
    assert sorted(map(tuple, archive_pages(spark, sf001).drop("payload_digest").collect())) == sorted(wanted)
