"""Phrase counts and scores against plain counting."""

from __future__ import annotations

import random
import re
import sys
from collections import Counter

import numpy as np
import pytest
import xxhash

from cadence.llm import phrases
from cadence.sources.tables import read_table
from tests.conftest import data_dir

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_counts(rows, longest):
    """Occurrences of every phrase as a tuple of words, by language; the empty one counts words."""
    counts = Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            counts[lang or "und", ()] += len(words)
            for size in range(1, longest + 1):
                counts.update((lang or "und", tuple(words[i:i + size])) for i in range(len(words) - size + 1))
    return counts


def plain_collocations(rows, least, longest, top):
    counts, ranked = plain_counts(rows, longest), {}
    frequent = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= least}
    hidden = set()
    for (lang, words), n in frequent.items():
        for size in range(2, len(words)):
            for i in range(len(words) - size + 1):
                part = lang, words[i:i + size]
                if 100 * n >= 80 * counts[part]:
                    hidden.add(part)
    for (lang, words), a in frequent.items():
        if (lang, words) not in hidden:
            cuts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
            score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
            ranked.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return sorted((lang, rank, phrase.decode(), -a, l, r, counts[lang, ()], -score) for lang, found in ranked.items()
                  for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    words = ["Red", "red", "fox", "dog", "É", "日本", "\x1f", "a", "b", "c", "c"]
    gaps = [" "] * 20 + ["  ", "\t", ". ", ",", "\n", "\r", "\x0b"]
    rows = [(rng.choice(["en", None, "de"]), "".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randint(0, 60))))
            for _ in range(300)]
    return rows + [("en", None), ("en", ""), ("en", " . "), ("fr", "alone")] + [("de", "red dog red dog red dog")] * 40


def test_phrases_wait_for_their_parts_where_slots_are_shared():
    def slot(*words):
        value = np.array([xxhash.xxh3_64_intdigest("en")], np.uint64)
        for word in words:
            value = phrases._mix(value + np.uint64(xxhash.xxh3_64_intdigest(word)))
        return phrases.slots_of(value)

    reached = np.zeros(1 << phrases.SLOT_BITS, np.uint8)
    for scan, found in ((1, ["a", "b", "c", "d"]), (3, ["a b", "b c", "c d"]), (1, ["a b c", "b c d"])):
        for phrase in found:  # other phrases had reached the slots of the last two before
            reached[slot(*phrase.split())] = scan
    counted = {scan: [(words, start.tolist(), n.tolist()) for words, length, start, n in
                      phrases.count_phrases(["a b c d"], "en", reached, scan, 2, 4) if length == 4] for scan in range(2, 6)}
    assert counted == {2: [([], [], [])], 3: [([b"a b c d"], [3], [1])], 4: [([b"a b c d"], [3], [1])], 5: [([], [], [])]}


def test_counting_calls_no_python_for_each_word():
    reached = np.ones(1 << phrases.SLOT_BITS, np.uint8)

    def calls(size):
        text, events = " ".join(f"w{i}" for i in range(size)), []
        sys.setprofile(lambda *event: events.append(event[1]))
        try:
            counted = list(phrases.count_phrases([text], "en", reached, 1, 2, 4))
        finally:
            sys.setprofile(None)
        assert [len(found) for found, *_ in counted] == [1, size, size - 1, size - 2, size - 3]
        return len(events)

    calls(10)
    assert calls(2000) == calls(1000)


@pytest.mark.parametrize("shards", [1, 2, 3])
def test_counts_are_complete_for_any_number_of_shards(spark, texts, shards):
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(texts)], "doc_id int, lang string, text string")
    got = {(r.lang, r.phrase): r.n for r in phrases.frequent_phrases(docs, 20, 4, shards).collect() if r.length}
    assert got == {(lang, " ".join(p)): n for (lang, p), n in plain_counts(texts, 4).items() if p and n >= 20}


def test_collocations_equal_plain_scores(spark, texts):
    docs = spark.createDataFrame([(i, *row, "x") for i, row in enumerate(texts)], "doc_id int, lang string, text string, n string")
    got = phrases.collocations(docs, least=10, top=50)
    assert sorted(map(tuple, got.collect())) == plain_collocations(texts, 10, 4, 50)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_collocations_of_documents(spark):
    rows = [(r.lang, r.text) for r in read_table(spark, data_dir("odd"), "documents").select("lang", "text").collect()]
    got = phrases.document_collocations(spark, data_dir("odd")).collect()
    assert got and sorted(map(tuple, got)) == plain_collocations(rows, 30, 4, 2000)
