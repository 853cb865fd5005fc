"""Rule-based quality filter whose rules run as a short-circuit cascade.

A text is kept when no rule rejects it, so the order of the rules never changes
the result, only the work. The cost and selectivity of every rule are measured
on a bounded sample, the rules are ordered by rejections per second, and each
rule then sees only the texts that all earlier rules let pass.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from geotally.llm.text import IS_WORD, Words, grouped, utf8, windows, words
from geotally.sources.tables import read_table

REPEAT_WINDOW = 8

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_LETTER = _UPPER.copy()
_LETTER[97:123] = True
_LETTER[0xC3:] = True  # first bytes of characters from U+00C0 on, nearly all of them letters
_CHARACTER = np.ones(256, bool)
_CHARACTER[0x80:0xC0] = False


class Texts:
    """A group of texts with the figures that rules look at, each computed at first use."""

    def __init__(self, column: pa.Array):
        self.column = column
        self.raw, self.offsets = utf8(column)

    def count(self, table: np.ndarray) -> np.ndarray:
        """Bytes per text for which a 256-entry table holds true."""
        sums = np.concatenate(([0], np.cumsum(table[self.raw])))
        return np.diff(sums[self.offsets])

    @cached_property
    def words(self) -> Words:
        return words(self.raw, self.offsets)

    @cached_property
    def n_words(self) -> np.ndarray:
        return self.words.counts

    @cached_property
    def word_chars(self) -> np.ndarray:
        return self.count(IS_WORD & _CHARACTER)

    @cached_property
    def n_symbols(self) -> np.ndarray:
        return self.count(_SYMBOL)

    @cached_property
    def lines(self) -> np.ndarray:
        """Lines with a word, and how many of them equal an earlier line."""
        data, out = self.raw.tobytes(), np.zeros((2, len(self.column)), np.int64)
        for i, (a, b) in enumerate(zip(self.offsets, self.offsets[1:])):
            own = [x for x in data[a:b].split(b"\n") if x.strip()]
            out[:, i] = len(own), len(own) - len(set(own))
        return out

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Words inside runs of eight words that occur twice or more in the text."""
        runs, at = windows(self.words, REPEAT_WINDOW)
        out = np.zeros(len(self.column), np.int64)
        for i, (a, b) in enumerate(zip(at, at[1:])):
            own = np.sort(runs[a:b])
            twice = own[1:][own[1:] == own[:-1]]
            if len(twice):
                edges = np.zeros(b - a + REPEAT_WINDOW, np.int64)
                found = np.flatnonzero(np.isin(runs[a:b], twice))
                edges[found] += 1
                edges[found + REPEAT_WINDOW] -= 1
                out[i] = np.count_nonzero(np.cumsum(edges))
        return out

    @cached_property
    def top_word_count(self) -> np.ndarray:
        """How often the most frequent word of each text occurs."""
        out = np.zeros(len(self.column), np.int64)
        for i, (a, b) in enumerate(zip(self.words.at, self.words.at[1:])):
            if b > a:
                own = np.sort(self.words.hashes[a:b])
                cuts = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1], [True])))
                out[i] = np.diff(cuts).max()
        return out


    @cached_property
    def stutters(self) -> np.ndarray:
        """Words that equal the word before them."""
        same = np.concatenate(([0, 0], np.cumsum(self.words.hashes[1:] == self.words.hashes[:-1])))
        first, last = self.words.at[:-1], self.words.at[1:]
        return np.where(last > first, same[last] - same[np.minimum(first + 1, len(same) - 1)], 0)


@dataclass(frozen=True)
class Rule:
    """A named test that is true for each text to reject."""

    name: str
    rejects: Callable[[Texts], np.ndarray]


#: Limits follow published filters for web text, each wide enough for ordinary prose, lists and code-free articles.
RULES = (
    Rule("few_words", lambda t: t.n_words < 20),
    Rule("repeated_runs", lambda t: 100 * t.n_repeat_words > 30 * t.n_words),
    Rule("many_symbols", lambda t: 10 * t.n_symbols > t.n_words),
    Rule("word_length", lambda t: (t.word_chars < 2 * t.n_words) | (t.word_chars > 15 * t.n_words)),
    Rule("upper_case", lambda t: 2 * t.count(_UPPER) > t.count(_LETTER)),
    Rule("few_letters", lambda t: 2 * t.count(_LETTER) < t.word_chars),
    Rule("repeated_lines", lambda t: (t.lines[0] > 3) & (10 * t.lines[1] > 3 * t.lines[0])),
    Rule("stutter", lambda t: 5 * t.stutters > t.n_words),
    Rule("one_word", lambda t: (t.n_words > 20) & (3 * t.top_word_count > t.n_words)),
)
BASE_RULES = ("few_words", "repeated_runs")


@dataclass
class Measured:
    """What a rule cost and rejected on the sample."""

    name: str
    seconds: float = 0.0
    rejected: int = 0
    rows: int = field(default=0)

    @property
    def worth(self) -> float:
        """Rejections per second; a rule that rejected nothing still ranks by its cost."""
        return (self.rejected + 0.5) / max(self.seconds, 1e-9)


def measure(sample: pa.Array, rules: Sequence[Rule] = RULES) -> list[Measured]:
    """Time every rule alone on the sample and count what it rejects; the best rule comes first."""
    out = []
    for rule in rules:
        m = Measured(rule.name, rows=len(sample))
        for group in grouped(iter([pa.record_batch([sample], ["text"])]), 0):
            own = Texts(group.column(0))
            began = time.perf_counter()
            m.rejected += int(np.count_nonzero(rule.rejects(own)))
            m.seconds += time.perf_counter() - began
        out.append(m)
    return sorted(out, key=lambda m: -m.worth)


def cascade(column: pa.Array, rules: Sequence[Rule]) -> np.ndarray:
    """True for each text that every rule lets pass; a rule sees only what the earlier ones left."""
    alive = np.arange(len(column))
    texts = Texts(column)
    for rule in rules:
        bad = rule.rejects(texts)
        if bad.any():
            alive = alive[~bad]
            if not len(alive):
                break
            texts = Texts(column.take(pa.array(alive)))
    kept = np.zeros(len(column), bool)
    kept[alive] = True
    return kept


def ordered_rules(docs: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES, sample_rows: int = 500) -> list[Rule]:
    """Rules in the order to run them, measured on at most ``sample_rows`` texts."""
    sample = docs.select(docs[text].alias("text")).limit(sample_rows).toArrow().column(0).combine_chunks()
    by_name = {r.name: r for r in rules}
    return [by_name[m.name] for m in measure(sample, rules)]


def quality_rules(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", sample_rows: int = 500) -> DataFrame:
    """Figures and verdict of the rules for every row of ``docs``.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept``. ``base_failed`` is the verdict of the
    rules on length and repeated runs alone. A null or blank text has no words
    and so fails. Other columns of ``docs`` are ignored; repeated rows are each
    judged; an empty table gives an empty result.
    """
    order = [r for r in ordered_rules(docs, text, RULES, sample_rows) if r.name not in BASE_RULES]
    names = [r.name for r in order]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_name = {r.name: r for r in RULES}
        rest = [by_name[n] for n in names]
        for group in grouped(batches, 1):
            t = Texts(group.column(1))
            failed = by_name["few_words"].rejects(t) | by_name["repeated_runs"].rejects(t)
            kept = np.zeros(len(failed), bool)
            passed = np.flatnonzero(~failed)
            if len(passed):
                kept[passed] = cascade(group.column(1).take(pa.array(passed)), rest)
            yield pa.RecordBatch.from_arrays(
                [group.column(0), *(pa.array(x, pa.int64()) for x in (t.n_words, t.word_chars, t.n_symbols, t.lines[1], t.n_repeat_words)),
                 pa.array(failed), pa.array(kept)],
                ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"])

    own = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"))
    kind = own.schema["doc_id"].dataType.simpleString()
    return own.mapInArrow(judge, f"doc_id {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                                 "n_repeat_words long, base_failed boolean, kept boolean")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document of the ``documents`` table by the quality rules."""
    return quality_rules(read_table(spark, tables_dir, "documents"))
