"""Quality rules: a short-circuit cascade over measures of a text.

Every rule rejects a text on one measure. A text is rejected as soon as one rule
says so, so the order of the rules decides only what it costs. The order comes
from a sample: each rule is timed and its rejections are counted, and the rules
run by rejections per second, best first.

Nulls count as texts without words, which the rule on few words rejects. Other
columns of the input, whatever their names and values, pass through or are left
out untouched. An empty table gives an empty result.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.words import covered_by, number_windows, number_words, words_of
from cadence.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
REPEAT_WIDTH = 8


class TextStats:
    """Measures of one text, each computed when it is first asked for."""

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def words(self) -> list[bytes]:
        return words_of(self.text)

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Code points in words."""
        return len(self.text) - sum(map(self.text.count, SPACES))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def lines(self) -> list[str]:
        """Lines that hold a word."""
        return [x for x in self.text.split("\n") if x.strip(SPACES)]

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines with a word that equal an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside windows of eight words that the text holds twice or more."""
        if self.n_words <= REPEAT_WIDTH:
            return 0
        numbers, distinct = number_words(self.words)
        if distinct == self.n_words or (found := number_windows(numbers, REPEAT_WIDTH)) is None:
            return 0
        windows, counts = found
        starts = np.flatnonzero(counts[windows] > 1)
        return int(covered_by(starts, REPEAT_WIDTH, self.n_words).sum())

    @cached_property
    def n_capitals(self) -> int:
        return len(re.findall("[A-Z]", self.text))


@dataclass(frozen=True)
class Rule:
    """A named test that says whether a text is rejected."""

    name: str
    rejects: Callable[[TextStats], bool]


#: The rules that every text must pass, whatever else is asked of it.
BASE_RULES = (
    Rule("few_words", lambda t: t.n_words < 20),
    Rule("repeated_words", lambda t: 100 * t.n_repeat_words > 30 * t.n_words),
)

#: Further rules; their bounds are wide, so that they leave ordinary prose alone.
RULES = (
    *BASE_RULES,
    Rule("symbols", lambda t: 4 * t.n_symbols > t.n_words),
    Rule("repeated_lines", lambda t: 2 * t.n_dup_lines > len(t.lines)),
    Rule("word_length", lambda t: not 2 * t.n_words <= t.word_chars <= 20 * t.n_words),
    Rule("capitals", lambda t: 5 * t.n_capitals > 2 * t.word_chars),
)


def verdict(stats: TextStats, rules: tuple[Rule, ...]) -> str | None:
    """The first rule that rejects the text, or None."""
    return next((r.name for r in rules if r.rejects(stats)), None)


def order_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text",
                sample_rows: int = 2000) -> tuple[Rule, ...]:
    """Order rules by rejections per second of work, measured on about ``sample_rows`` rows.

    The sample decides the order only, never which texts are rejected.
    """
    total = docs.count()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).to_pylist()
            rejected, seconds = [], []
            for rule in rules:
                began = time.perf_counter()
                rejected.append(sum(bool(rule.rejects(TextStats(t))) for t in texts))
                seconds.append(time.perf_counter() - began)
            yield pa.RecordBatch.from_pydict({"rule": [r.name for r in rules], "rejected": rejected,
                                              "seconds": seconds})

    sample = docs.select(text_col).sample(min(1.0, sample_rows / max(total, 1)), seed=7)
    found = (sample.mapInArrow(measure, "rule string, rejected long, seconds double")
             .groupBy("rule").agg(F.sum("rejected").alias("rejected"), F.sum("seconds").alias("seconds")))
    worth = {r["rule"]: r["rejected"] / max(r["seconds"], 1e-9) for r in found.collect()}
    return tuple(sorted(rules, key=lambda r: -worth.get(r.name, 0.0)))


def keep_passing(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text") -> DataFrame:
    """The rows whose text no rule rejects, with all their columns unchanged."""
    ordered = order_rules(docs, rules, text_col)
    place = docs.columns.index(text_col)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passed = [verdict(TextStats(t), ordered) is None for t in batch.column(place).to_pylist()]
            yield batch.filter(pa.array(passed, pa.bool_()))

    return docs.mapInArrow(select, docs.schema)


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """One row per text: its measures, whether a base rule rejects it, and the verdict of all rules."""
    ordered = order_rules(docs, rules, text_col)
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, failed, values = [], [], {m: [] for m in measures}
            for text in batch.column(1).to_pylist():
                stats = TextStats(text)
                kept.append(verdict(stats, ordered) is None)
                failed.append(verdict(stats, BASE_RULES) is not None)
                for name, column in values.items():
                    column.append(getattr(stats, name))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(v, pa.int64()) for v in values.values()),
                 pa.array(failed, pa.bool_()), pa.array([k and not f for k, f in zip(kept, failed)], pa.bool_())],
                names=["id", *measures, "base_failed", "kept"])

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    longs = ", ".join(f"{m} long" for m in measures)
    judged = docs.select(id_col, text_col).mapInArrow(
        rows, f"id {kind}, {longs}, base_failed boolean, kept boolean")
    return judged.withColumnRenamed("id", id_col)


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict for every document."""
    return judge(read_table(spark, folder, "documents"))
