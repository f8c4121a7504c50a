"""Results of every stage of the corpus pipeline, chats assembled by hand, and the classifier's held-out accuracy.

All texts and credentials are made up for the tests.
"""

from __future__ import annotations

import os
import random
from zlib import crc32

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cadence.llm.chat_format import escape, format_chats
from cadence.llm.quality_classifier import score_documents
from cadence.sources.tables import read_table
from tests.llm.test_filters import prose

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_each_stage_does_its_work(spark, sf001):
    texts = {0: prose(1), 1: prose(1).replace(" ", "  "), 2: prose(1) + " more", 3: "too short", 4: None,
             5: f"{prose(2)} password = hunter22x {prose(3)}", 6: prose(4), 7: ""}
    schema = read_table(spark, sf001, "documents").schema
    docs = spark.createDataFrame([(i, t, "en", None, len(t or "")) for i, t in texts.items()], schema)
    wanted = [{i: texts[i] for i in (0, 1, 2, 5, 6)}, {i: texts[i] for i in (0, 2, 5, 6)}, {i: texts[i] for i in (0, 5, 6)},
              {0: texts[0], 5: f"{prose(2)} [secret] {prose(3)}", 6: texts[6]}]
    for (name, stage), left in zip(corpus_pipeline.STAGES, wanted):
        docs = stage(spark, docs, sf001)
        assert docs.schema.names == schema.names
        rows = docs.collect()
        docs = spark.createDataFrame(rows, schema)
        if name == "secrets":
            assert all(r.n_chars == len(r.text) for r in rows)
        assert {r.doc_id: r.text for r in rows} == left, name
    tokenizer, pieces = Tokenizer.from_file(VOCABULARY), corpus_pipeline.STAGES[-1][1](spark, docs, sf001).collect()
    ids = {i: np.array([*tokenizer.encode(t, add_special_tokens=False).ids, 0], "<u4") for i, t in left.items()}
    assert {(p.doc_id, p.piece, p.start, p.length, p.ids_crc32) for p in pieces} == {
        (i, 0, 0, len(t), crc32(t.tobytes())) for i, t in ids.items()}
    assert len({p.sequence_id for p in pieces}) == 1


def test_stages_bear_an_empty_table(spark, sf001):
    docs = read_table(spark, sf001, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf001).count() == 0


def test_chats_equal_ids_assembled_by_hand(spark):
    rng, parts = random.Random(2), ["<|end|>", "</s>", " hi", "é", "\n", "[INST]", "<\\|turn|>", "word "]
    rows = [(c, t, rng.choice(["user", "assistant", "system"]), "".join(rng.choices(parts, k=rng.randint(0, 9))))
            for c in range(30) for t in range(rng.randint(1, 6))] + [(30, 0, "assistant", "long text " * 20_000)]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string").repartition(3)
    tokenizer = Tokenizer.from_file(VOCABULARY)
    turn, text_mark, end = range(tokenizer.get_vocab_size(), tokenizer.get_vocab_size() + 3)
    encode = lambda text: tokenizer.encode(escape(text), add_special_tokens=False).ids
    ids, masks = {}, {}
    for conv, _, role, text in rows:
        head, body = [turn, *encode(role), text_mark], encode(text)
        ids.setdefault(conv, []).extend([*head, *body, end])
        masks.setdefault(conv, []).extend([0] * len(head) + [int(role == "assistant")] * len(body) + [0])
    found = format_chats(turns, VOCABULARY).collect()
    assert {r.conv_id: r.input_ids for r in found} == ids and {r.conv_id: r.loss_mask for r in found} == masks


def test_classifier_is_right_about_held_out_documents(spark, sf001):
    scores = score_documents(spark, sf001).where("held_out")
    judged = scores.join(read_table(spark, sf001, "labels").where("quality is not null"), "doc_id")
    right = judged.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("share"), F.count("*").alias("n")).first()
    assert right.n >= 50 and right.share >= 0.95
