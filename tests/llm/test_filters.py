"""Quality rules, quality classifier, exact and near duplicates, and repeated passages.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from cadence.llm.components import components
from cadence.llm.exact_dedup import DUPLICATE_DOCUMENTS_SQL, DigestIndex, drop_duplicates, duplicate_documents, find_duplicates
from cadence.llm.quality_classifier import fit, score
from cadence.llm.quality_rules import RULES, judge, keep_passing, order_rules
from cadence.llm.repeated_passages import remove_repeated
from cadence.llm.similar_texts import Signatures, keep_one_of_each, sign_sets, similar_texts
from cadence.session import fresh_folder

SCHEMA = "doc_id long, text string, kept string"  # one column has the name of a result


def prose(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeilnorst", k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(1, prose(1), "x"), (2, None, None), (3, "", "x"), (4, prose(1), "y"), (4, prose(1), "y"), (None, prose(2), None),
            (6, " \t\n ", "x"), (7, "long " * 60_000, "x"), (8, prose(3).replace(" ", "\n\t", 3), "x"),
            (9, prose(3).replace(" ", " ", 3), "x")]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_rules_reject_odd_texts_and_keep_prose(spark, odd):
    rows = judge(odd).collect()
    assert len(rows) == 10
    assert {r.doc_id for r in rows if r.kept} == {1, 4, None, 8, 9}
    long = next(r for r in rows if r.doc_id == 7)
    assert (long.n_words, long.n_repeat_words, long.base_failed) == (60_000, 60_000, True)
    assert judge(empty(spark)).count() == 0


def plain_measures(text):
    """Characters in words, symbols, repeated lines and words in repeated windows, counted one by one."""
    words = re.findall("[^ \t-\r]+", text or "")
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    repeated = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(8)}
    lines = [line for line in (text or "").split("\n") if re.search("[^ \t-\r]", line)]
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_measures_equal_plain_counts(spark):
    rng = random.Random(11)
    parts = ["a", "b", "é", "##", "<x>", "\n", "\n\n", " ", "\t", "a b c a b c a b\n", "😀 ", "\u00a0", "\x1f", " \r", "%"]
    texts = [None, "", *("".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(400))]
    rows = judge(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n_words, *others = plain_measures(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (n_words, *others), texts[r.doc_id]
        assert r.base_failed == (n_words < 20 or 100 * r.n_repeat_words > 30 * n_words) and not (r.base_failed and r.kept)


def test_passing_rows_keep_all_columns(spark, odd):
    kept = keep_passing(odd)
    assert kept.columns == odd.columns
    assert sorted(kept.collect(), key=repr) == sorted((r for r in odd.collect() if r.doc_id in (1, 4, None, 8, 9)), key=repr)


def test_order_of_rules_changes_no_verdict(odd):
    ordered = order_rules(odd)
    assert set(ordered) == set(RULES)
    verdicts = [{(r.doc_id, r.kept) for r in judge(odd, rules).collect()} for rules in (RULES, RULES[::-1])]
    assert verdicts[0] == verdicts[1]


def test_classifier_judges_words_it_never_met(spark):
    noise = lambda seed: " ".join(w + "%%%" for w in prose(seed).split())
    texts = spark.createDataFrame([(i, noise(i) if i % 3 == 0 else prose(i)) for i in range(300)] + [(300, None)],
                                  "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(299, None), (999, 1)], "doc_id long, quality int")
    found = {r.doc_id: r.score for r in score(texts, fit(texts, labels)).collect()}
    assert all((found[i] >= 0.5) == (i % 3 > 0) for i in range(200, 300))
    assert 0 <= found[300] <= 1
    assert {r.score for r in score(texts, fit(texts, labels.limit(0))).collect()} == {0.5}


def test_exact_copies(spark, odd):
    found = find_duplicates(odd, DigestIndex.open(spark, fresh_folder(spark, "index"))).collect()
    assert len(found) == 10
    assert {(r.doc_id, r.keep_id, r.group_size) for r in found} == {
        (1, 1, 3), (4, 1, 3), (2, 2, 2), (3, 2, 2), (None, None, 1), (6, 6, 1), (7, 7, 1), (8, 8, 2), (9, 8, 2)}
    kept = drop_duplicates(odd, DigestIndex.open(spark, fresh_folder(spark, "index")))
    assert kept.columns == odd.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "2", "6", "7", "8", "None"]
    assert find_duplicates(empty(spark), DigestIndex.open(spark, fresh_folder(spark, "index"))).count() == 0


def test_index_remembers_earlier_batches(spark):
    folder = fresh_folder(spark, "index")
    first = spark.createDataFrame([(5, "a b"), (6, "c")], "doc_id long, text string")
    later = spark.createDataFrame([(1, "a  b"), (2, "d")], "doc_id long, text string")
    find_duplicates(first, DigestIndex.open(spark, folder, buckets=4)).count()
    again = DigestIndex.open(spark, folder, buckets=4)
    assert {(r.doc_id, r.keep_id, r.kept) for r in find_duplicates(later, again).collect()} == {(1, 5, False), (2, 2, True)}
    assert again.rows().count() == 3


def test_duplicates_match_sql(spark, sf001):
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{sf001}/documents.parquet')")
    wanted = connection.execute(DUPLICATE_DOCUMENTS_SQL).fetchall()
    assert sorted(map(tuple, duplicate_documents(spark, sf001).collect())) == sorted(wanted)


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 99), (99, 100), (7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {100: 99}


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_similar_texts_match_all_pairs(spark, width, percent):
    rng, texts = random.Random(5), []
    for family in range(12):
        words = prose(family, rng.choice([4, 12, 40, 150])).split()
        for _ in range(10):
            copy = list(words)
            for _ in range(rng.choice([0, 1, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = "edited"
            texts.append(" ".join(copy).upper() if rng.random() < 0.2 else " ".join(copy))
    texts += ["", None, "one", "One", "two words"]

    def shingle_set(text):
        words = (text or "").lower().split()
        return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()

    sets, root = [shingle_set(t) for t in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = [new if r == old else r for r in root]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_texts(docs, width=width, percent=percent).collect()}
    assert found == {i: (len(sets[i]), root[i]) for i in range(len(texts))}


def test_one_of_each_group_stays(spark, odd):
    kept = keep_one_of_each(odd)
    assert kept.columns == odd.columns
    assert {r.doc_id for r in kept.collect()} == {1, 2, 3, 6, 7, 8, None}
    assert keep_one_of_each(empty(spark)).count() == 0


def test_repeated_passages_match_all_windows(spark, odd):
    window, phrase = 12, 4
    shared = [prose(90, 30), "again " * 20]
    texts = {i: " ".join([prose(i, 15), shared[i % 2], prose(i + 50, i)]) for i in range(10)} | {10: None, 11: prose(70)}
    words = {i: (t or "").split() for i, t in texts.items()}
    starts = {}
    for i, w in words.items():
        for at in range(len(w) - window + 1):
            starts.setdefault(tuple(w[at:at + window]), []).append((i, at))
    gone = {(i, at + k) for places in starts.values() if len(places) > 1 for i, at in places for k in range(window)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    found = {r.doc_id: (r.n_words, r.kept_text) for r in remove_repeated(docs, window=window, phrase=phrase).collect()}
    assert found == {i: (len(w), " ".join(x for k, x in enumerate(w) if (i, k) not in gone)) for i, w in words.items()}
    assert {r.doc_id: r.n_removed for r in remove_repeated(odd).collect()} == {
        1: 60, 2: 0, 3: 0, 4: 60, None: 0, 6: 0, 7: 60_000, 8: 60, 9: 60}
    assert remove_repeated(empty(spark)).count() == 0


@pytest.mark.parametrize("percent", [90, 80])
def test_copies_sign_once(percent):
    one, other = prose(1, 60), prose(2, 60)
    signed = lambda *batches: [row for b in sign_sets((pa.record_batch({"text": t}) for t in batches), 3, percent)
                               for row in zip(*(c.to_pylist() for c in b.columns))]
    single = signed([one, other])
    assert len({name for _, name in single}) == 2
    assert signed([one, "", one.upper(), other] * 600, [None, ""], [one, other]) == single


def test_small_linked_sets_always_share_a_signature():
    rng, signatures = np.random.default_rng(5), Signatures(80)
    for size in [5, 10, 15, 25, 30, 40] * 60:
        union = rng.integers(0, 2**63, size, dtype=np.uint64) * np.uint64(2)
        common = -(-8 * size // 10)
        cut = rng.integers(common, size + 1)
        one, other = np.sort(union[:cut]), np.sort(np.concatenate([union[:common], union[cut:]]))
        assert np.array_equal(one, other) or np.intersect1d(signatures(one), signatures(other)).size
