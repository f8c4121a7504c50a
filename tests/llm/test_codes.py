"""Token codes of texts and short codes of vectors, against plain versions."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from cadence.llm import byte_pairs, vector_codes
from cadence.llm.packing import SPLIT
from cadence.sources.tables import read_table
from tests.conftest import data_dir

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def reference():
    ranks = byte_pairs.load_ranks(RANKS).ranks
    return tiktoken.Encoding("reference", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_every_token_of_the_vocabulary_encodes_to_itself():
    vocabulary = byte_pairs.load_ranks(RANKS)
    assert all(vocabulary.merge(token) == (rank,) for token, rank in vocabulary.ranks.items())


def test_trees_of_any_shape_give_the_reference_tokens(monkeypatch, reference):
    rng, vocabulary = random.Random(5), byte_pairs.BytePairs(byte_pairs.load_ranks(RANKS).ranks)
    parts = ["a", "aa", "b", "'", "'l", "l", "ll", " ", "   ", "\n", "1", "22", ".", "..", "é", "日本", "the", " the",
             "'re", "\t", "x" * 9, "#", "😀", "　", "İ"]
    for leaf, window in ((1, 1), (3, 2), (16, 8)):
        monkeypatch.setattr(byte_pairs, "LEAF", leaf)
        monkeypatch.setattr(byte_pairs, "WINDOW", window)
        vocabulary.known.clear()
        for _ in range(1500):
            text = "".join(rng.choices(parts, k=rng.randint(0, 40)))
            ids = vocabulary.encode(text)
            assert ids.tolist() == reference.encode_ordinary(text), text
            assert vocabulary.decode(ids.tolist()) == text.encode()


def test_long_runs_and_long_words(reference):
    vocabulary, rng = byte_pairs.load_ranks(RANKS), random.Random(6)
    for text in ("=" * 30_001, " " * 30_003, "".join(rng.choices("abcdef", k=20_000)), "日" * 20_000):
        assert vocabulary.encode(text).tolist() == reference.encode_ordinary(text)


def test_documents_encode_and_decode(spark, reference):
    docs = read_table(spark, data_dir("odd"), "documents")
    rows = byte_pairs.encode_documents(spark, data_dir("odd")).collect()
    texts = [r.text or "" for r in docs.select("text").collect()]
    want = []
    for text in texts:
        ids = reference.encode_ordinary(text)
        want.append((len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                     hashlib.sha256(text.encode()).hexdigest()))
    assert sorted(r[1:] for r in rows) == sorted(want)


def test_codes_keep_other_columns(spark):
    docs = spark.createDataFrame([(1, None, "x"), (1, "", "y"), (2, "red fox", None)], "decoded int, text string, ids string")
    coded = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, RANKS), RANKS, result="back")
    assert coded.columns == ["decoded", "text", "ids", "back"]
    assert [(r.decoded, bytes(r.back)) for r in coded.orderBy("decoded", "back").collect()] == [(1, b""), (1, b""), (2, b"red fox")]
    assert byte_pairs.encode_texts(docs.limit(0), RANKS).count() == 0
    odd = spark.createDataFrame([([262, None, -1],), (None,)], "ids array<int>")
    assert sorted(bytes(r.decoded) for r in byte_pairs.decode_ids(odd, RANKS).collect()) == [b"", b" the"]


def plain_lloyd(rows, parts, size, rounds):
    """Every part compared with every entry in every round; rows are (id, integers)."""
    rows = sorted(rows)
    width = len(rows[0][1]) // parts
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for _, v in rows]
    books = [[c[p] for c in cut[:size]] for p in range(parts)]
    away = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda part, book: min(range(len(book)), key=lambda e: (away(part, book[e]), e))
    for _ in range(rounds):
        for p, book in enumerate(books):
            members = [[] for _ in book]
            for c in cut:
                members[nearest(c[p], book)].append(c[p])
            books[p] = [[sum(x) // len(m) for x in zip(*m)] if m else e for m, e in zip(members, book)]
    codes = [[nearest(c[p], books[p]) for p in range(parts)] for c in cut]
    errors = [sum(away(c[p], books[p][k]) for p, k in enumerate(code)) for c, code in zip(cut, codes)]
    return sorted((row[0], code, error) for row, code, error in zip(rows, codes, errors)), books


@pytest.mark.parametrize("spread", [3, 400])
def test_codes_equal_plain_iteration(spark, spread):
    rng = random.Random(spread)  # a small spread gives many ties
    rows = [(i // 2, [rng.randint(-spread, spread) for _ in range(6)]) for i in range(300)]
    table = spark.createDataFrame([(i, [float(x) + 0.5 for x in v]) for i, v in rows], "vec_id int, embedding array<double>")
    coded, books = vector_codes.compress_vectors(table.repartition(3), parts=3, size=5, rounds=6, scale=1)
    want, plain = plain_lloyd(rows, 3, 5, 6)
    assert sorted((r.vec_id, r.codes, r.error) for r in coded.collect()) == want
    assert books.tolist() == plain


def test_moved_entries_alone_decide_where_an_entry_stayed():
    rng = np.random.default_rng(3)
    points, old = rng.integers(-4, 5, (500, 2)), rng.integers(-4, 5, (8, 2))
    moved = np.array([True, False, False, True, False, False, True, False])
    new = np.where(moved[:, None], rng.integers(-4, 5, (8, 2)), old)
    found = vector_codes.reassign(points, new, moved, *vector_codes.assign_all(points, old))
    assert all((a == b).all() for a, b in zip(found, vector_codes.assign_all(points, new)))


def test_unusable_vectors_are_left_out(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [(None, [1.0] * 8), (3, [0.0] * 8), (3, [0.0] * 8), (4, None), (5, [nan] + [0.0] * 7), (6, [inf] + [0.0] * 7),
               (7, [None] + [0.0] * 7), (8, [0.0] * 16), (9, [0.0] * 7), (10, []), (11, [1e30] * 8)]
    table = spark.createDataFrame([(i, v, "x") for i, v in vectors], "vec_id int, embedding array<float>, codes string")
    coded, books = vector_codes.compress_vectors(table)
    assert coded.columns == ["vec_id", "codes", "error"] and books.shape == (8, 3, 1)
    assert sorted((r.vec_id or 0, r.codes, r.error) for r in coded.collect()) == [(0, [2] * 8, 0), (3, [0] * 8, 0), (3, [0] * 8, 0)]
    assert vector_codes.compress_vectors(table.limit(0))[0].count() == 0


def test_embedding_codes_add_up(spark):
    rows = vector_codes.code_embeddings(spark, data_dir("odd")).toPandas()
    table = read_table(spark, data_dir("odd"), "embeddings")
    usable = table.where(F.expr("embedding is not null and forall(embedding, x -> x is not null and abs(x) < 1e9)"))
    assert len(rows) == usable.count() and rows.codebooks_sha256.nunique() == 1
    assert rows.code.str.fullmatch("(0[0-9a-f]){8}").all()
    labels = usable.select("vec_id", "label").distinct().toPandas()
    if labels.vec_id.is_unique:
        sums = rows.merge(labels, on="vec_id").groupby("label", dropna=False)
        assert (sums.error.sum() == sums.label_error.first()).all()
