"""Heuristic quality rules, run as a cascade that stops at the first rule a text fails.

Every task times all rules on its first documents and counts how many each rejects.
It then runs the rules in the order of rejections per second. A text is kept only if
no rule rejects it, so the verdict doesn't depend on that order, only the time does.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from .common import each_text, read_table, rows_where

SPACES = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
CONTINUATION = bytes(range(0x80, 0xC0))
UPPER = bytes(range(65, 91))
LOWER = bytes(range(97, 123))
#: Digits and punctuation of ASCII, which alone make no word of prose.
NOT_LETTERS = bytes(c for c in range(33, 127) if not chr(c).isalpha())


class Measures:
    """Counts over one whole text, each made when it is first asked for. Null counts as empty."""

    def __init__(self, text: bytes | None):
        self.text = text or b""

    def _without(self, chars: bytes) -> int:
        return len(self.text.translate(None, chars))

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return self._without(SPACES + CONTINUATION)

    @cached_property
    def n_symbols(self) -> int:
        return len(self.text) - self._without(SYMBOLS)

    @cached_property
    def lines(self) -> list[bytes]:
        return [x for x in self.text.split(b"\n") if x.strip()]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside a run of three words that the text holds at least twice."""
        if self.n_words < 4:
            return 0
        number = {w: i for i, w in enumerate(dict.fromkeys(self.words))}
        ids = np.fromiter(map(number.__getitem__, self.words), np.int64, self.n_words)
        pairs = ids[:-1] * len(number) + ids[1:]
        if len(number) >= 1 << 21:  # three numbers no longer fit 63 bits
            pairs = np.unique(pairs, return_inverse=True)[1]
        runs = pairs[:-1] * len(number) + ids[2:]
        ordered = np.sort(runs)
        again = ordered[1:][ordered[1:] == ordered[:-1]]
        if not len(again):
            return 0
        starts = np.isin(runs, again)
        inside = np.zeros(self.n_words, bool)
        for i in range(3):
            inside[i:i + len(starts)] |= starts
        return int(inside.sum())

    @cached_property
    def dup_line_bytes(self) -> int:
        return sum(map(len, self.lines)) - sum(map(len, set(self.lines)))

    @cached_property
    def n_upper(self) -> int:
        return len(self.text) - self._without(UPPER)

    @cached_property
    def n_lower(self) -> int:
        return len(self.text) - self._without(LOWER)

    @cached_property
    def n_wordless(self) -> int:
        """Words without any letter."""
        return self.n_words - len(self.text.translate(None, NOT_LETTERS).split())


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[Measures], bool]


#: Every text must have 50 words, and at most half of them in repeated runs of three.
BASE = (
    Rule("too_short", lambda m: m.n_words < 50),
    Rule("repeated_runs", lambda m: 100 * m.n_repeat_words > 50 * m.n_words),
)

#: Limits as published for large web corpora; the word length leaves room for compounding languages.
RULES = (
    Rule("symbols", lambda m: 10 * m.n_symbols > m.n_words),
    Rule("word_length", lambda m: not 3 * m.n_words <= m.word_chars <= 12 * m.n_words),
    Rule("repeated_lines", lambda m: 10 * m.dup_line_bytes > 3 * len(m.text)),
    Rule("capitals", lambda m: m.n_upper > m.n_lower),
    Rule("no_letters", lambda m: 5 * m.n_wordless > m.n_words),
)


class Cascade:
    """Rules in the order that rejects most per second, as measured on the first texts seen."""

    def __init__(self, rules: tuple[Rule, ...], profile_docs: int):
        self.order, self.left = list(rules), profile_docs
        self.seconds, self.rejected = dict.fromkeys(rules, 0.0), dict.fromkeys(rules, 0)

    def keeps(self, m: Measures) -> bool:
        if not self.left:
            return not any(r.rejects(m) for r in self.order)
        kept = True
        for r in self.order:
            began = time.perf_counter()
            if r.rejects(m):
                self.rejected[r] += 1
                kept = False
            self.seconds[r] += time.perf_counter() - began
        self.left -= 1
        if not self.left:
            self.order.sort(key=lambda r: -self.rejected[r] / max(self.seconds[r], 1e-9))
        return kept


REPORT = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  rules: tuple[Rule, ...] = RULES, profile_docs: int = 200) -> DataFrame:
    """One row per input row: the id, the counts in ``REPORT``, ``base_failed`` and ``kept``.

    Null and empty texts have no words and fail the base rule. Repeated rows and null
    ids are judged like any other; other columns are not read. ``profile_docs`` is how
    many texts each task times all rules on. Nothing is shuffled.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cascade = Cascade(rules, profile_docs)
        for batch in batches:
            out: dict[str, list] = {k: [] for k in (*REPORT, "base_failed", "kept")}
            for text in each_text(batch.column(1)):
                m = Measures(text)
                for k in REPORT:
                    out[k].append(getattr(m, k))
                out["base_failed"].append(failed := any(r.rejects(m) for r in BASE))
                out["kept"].append(not failed and cascade.keeps(m))
            types = [pa.int64()] * len(REPORT) + [pa.bool_()] * 2
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(v, t) for v, t in zip(out.values(), types, strict=True))],
                [id_col, *out])

    rows = docs.select(id_col, text_col)
    counts = ", ".join(f"{k} long" for k in REPORT)
    return rows.mapInArrow(run, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, {counts}, base_failed boolean, kept boolean")


def keep_good_documents(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES,
                        profile_docs: int = 200) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text passes every rule of the cascade, ``BASE`` included.

    Null and empty texts go, and repeated rows are judged alike.
    """
    def judge() -> Callable[[bytes | None], bool]:
        cascade = Cascade((*BASE, *rules), profile_docs)
        return lambda text: cascade.keeps(Measures(text))

    return rows_where(docs, text_col, judge)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge_quality(read_table(spark, source_dir, "documents"))
