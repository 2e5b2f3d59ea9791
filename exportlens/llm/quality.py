"""Quality rules for documents, run as a short-circuit cascade.

A document is kept if no rule rejects it. On a sample of documents each rule's cost (seconds a document) and
selectivity (share rejected) are measured, and the rules run in the order of rejections per second, so that
most bad documents leave after the cheapest rule that catches them. The order affects the time only: a
verdict doesn't depend on it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property
from time import perf_counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exportlens.llm.words import SPACES, Words, blocks, split_words, windows

REPEAT_WORDS = 8
#: Share of the documents on which costs and selectivities are estimated. They decide only the order of the rules.
SAMPLE_SHARE = 0.002

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class Texts:
    """The texts of one block, with each measure computed at most once for a text and only when asked for."""

    def __init__(self, texts: pa.Array):
        self.texts = texts
        self.bytes = [(text or "").encode() for text in texts.to_pylist()]
        self._values: dict[str, np.ndarray] = {}

    def get(self, measure: str, rows: np.ndarray) -> np.ndarray:
        values = self._values.setdefault(measure, np.full(len(self.bytes), -1))
        missing = rows[values[rows] < 0]
        if len(missing):
            values[missing] = getattr(self, measure)(missing)
        return values[rows]

    def _each(self, rows: np.ndarray, measure: Callable[[bytes], int]) -> np.ndarray:
        return np.fromiter((measure(self.bytes[row]) for row in rows), np.int64, len(rows))

    @cached_property
    def _words(self) -> Words:
        return split_words(self.texts)

    @cached_property
    def _runs(self) -> Words:
        return windows(self._words, REPEAT_WORDS)

    def n_words(self, rows: np.ndarray) -> np.ndarray:
        return self._words.counts[rows]

    def word_chars(self, rows: np.ndarray) -> np.ndarray:
        """Code points in words: the bytes that begin one, without white space."""
        return self._each(rows, lambda text: len(text.translate(None, _NOT_COUNTED)))

    def n_symbols(self, rows: np.ndarray) -> np.ndarray:
        return self._each(rows, lambda text: len(text) - len(text.translate(None, b"#*$%&|<>")))

    def n_shouts(self, rows: np.ndarray) -> np.ndarray:
        return self._each(rows, lambda text: text.count(b"!!"))

    def n_lines(self, rows: np.ndarray) -> np.ndarray:
        return self._each(rows, lambda text: sum(1 for line in text.split(b"\n") if line.strip(SPACES)))

    def n_dup_lines(self, rows: np.ndarray) -> np.ndarray:
        """Lines with a word that equal an earlier line."""
        def repeats(text: bytes) -> int:
            lines = [line for line in text.split(b"\n") if line.strip(SPACES)]
            return len(lines) - len(set(lines))

        return self._each(rows, repeats)

    def n_repeat_words(self, rows: np.ndarray) -> np.ndarray:
        """Words in windows of eight words that occur twice or more in the text."""
        found = np.zeros(len(rows), np.int64)
        for i, row in enumerate(rows):
            own = self._runs.hashes[self._runs.first[row] : self._runs.first[row + 1]]
            order = np.argsort(own)
            same = own[order[1:]] == own[order[:-1]]
            if same.any():
                at = np.sort(order[np.append(same, False) | np.append(False, same)])
                found[i] = np.minimum(np.diff(at, append=at[-1] + REPEAT_WORDS), REPEAT_WORDS).sum()
        return found


_NOT_COUNTED = SPACES + bytes(range(0x80, 0xC0))


class Rule(NamedTuple):
    """Rejects a text if the function of these measures is true."""

    name: str
    measures: tuple[str, ...]
    rejects: Callable[..., np.ndarray]


BASE_RULES = (
    Rule("few_words", ("n_words",), lambda words: words < 20),
    Rule("repeated_words", ("n_repeat_words", "n_words"), lambda repeats, words: 100 * repeats > 30 * words),
)
RULES = (
    *BASE_RULES,
    Rule("symbols", ("n_symbols", "n_words"), lambda symbols, words: 10 * symbols > 2 * words),
    Rule("shouting", ("n_shouts", "n_words"), lambda shouts, words: 10 * shouts > 3 * words),
    Rule("duplicate_lines", ("n_dup_lines", "n_lines"), lambda repeats, lines: 10 * repeats > 5 * lines),
    Rule("long_words", ("word_chars", "n_words"), lambda chars, words: chars > 25 * words),
)


def quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, measures: tuple[str, ...] = MEASURES) -> DataFrame:
    """One row per document: doc_id, the measures asked for, and kept, which is false if a rule rejects it.

    docs: doc_id, text; other columns are ignored. NULL and empty texts have no words, so they are rejected
    for having too few. Every row gives one row, repeated rows too, and an empty table gives an empty one.
    """
    ordered = order_rules(docs, rules)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in blocks(whole)):
            texts = Texts(batch["text"])
            kept = cascade(texts, ordered)
            values = [texts.get(name, np.arange(len(kept))) for name in measures]
            yield pa.record_batch([batch["doc_id"].cast(pa.int64()), *values, kept], ["doc_id", *measures, "kept"])

    return docs.select("doc_id", "text").mapInArrow(
        judge, ", ".join(["doc_id long", *(f"{name} long" for name in measures), "kept boolean"])
    )


def cascade(texts: Texts, rules: tuple[Rule, ...]) -> np.ndarray:
    """Which texts pass all rules. Each rule measures only those that the rules before it left."""
    left = np.arange(len(texts.bytes))
    for rule in rules:
        left = left[~rule.rejects(*(texts.get(name, left) for name in rule.measures))]
    kept = np.zeros(len(texts.bytes), bool)
    kept[left] = True
    return kept


def order_rules(docs: DataFrame, rules: tuple[Rule, ...]) -> tuple[Rule, ...]:
    """The rules by rejections per second on a sample, best first; ties and an empty sample keep the given order."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, rule in enumerate(rules):
                texts = Texts(batch["text"])
                began = perf_counter()
                rejected = int((~cascade(texts, (rule,))).sum())
                yield pa.record_batch([[number], [rejected], [perf_counter() - began]], ["rule", "rejected", "seconds"])

    sample = docs.select("text").sample(SAMPLE_SHARE, seed=1)
    found = sample.mapInArrow(measure, "rule long, rejected long, seconds double").groupBy("rule")
    rate = {row["rule"]: row["rate"] for row in found.agg((F.sum("rejected") / F.sum("seconds")).alias("rate")).collect()}
    return tuple(rules[i] for i in sorted(range(len(rules)), key=lambda i: -(rate.get(i) or 0.0)))
