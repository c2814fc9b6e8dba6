"""Finds passages of benchmark items in documents with an Aho-Corasick automaton.

Texts are compared as words: A-Z in lower case, runs of letters, digits and non-ASCII
characters. A document word is hit if it lies in 13 consecutive words that an item has too.
An item is cut into pieces of 7 words, so each such window holds one whole piece. The
automaton needs the pieces only, which are far smaller than all windows, and goes over a
document once; where it finds a piece, the words on both sides are compared as well. Word
positions map back to character positions of the original text.
"""

from __future__ import annotations

import re
from array import array
from bisect import bisect
from collections.abc import Callable, Iterator
from math import isqrt

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import WORD_BYTES, each_text, read_table, rows_where, stored

WINDOW = 13
#: Benchmark words in one automaton, which then takes about 100 MB.
BLOCK_WORDS = 500_000
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


class Matcher:
    """The automaton over the pieces of some items; an item shorter than a window is one piece.

    Words are numbered, and a number is two steps of the automaton, since a state with a
    way for every word would be slow.
    """

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        self.window = window
        self.names, self.starts, self.words = [name for name, _ in items], array("Q"), array("I", [0])  # a 0 between items
        self.numbers: dict[bytes, int] = {}
        for _, text in items:
            self.starts.append(len(self.words))
            self.words.extend([self.numbers.setdefault(w, len(self.numbers) + 1) for w in text.split()])
            self.words.append(0)
        self.base = isqrt(len(self.numbers)) + 1
        self.earlier: dict[int, int] = {}  # where the same piece ended before
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
        for start, after in zip(self.starts, [*self.starts[1:], len(self.words)], strict=True):
            n = after - 1 - start
            size = n if n < window else (window + 1) // 2
            for at in range(start, start + n - size + 1, size) if n else ():
                steps, last = self.steps(self.words[at:at + size]), at + size - 1
                if steps in self.automaton:
                    self.earlier[last] = self.automaton.get(steps)
                self.automaton.add_word(steps, last)
        self.automaton.make_automaton()

    def steps(self, numbers: array) -> tuple[int, ...]:
        return tuple(np.stack(np.divmod(np.frombuffer(numbers, np.uint32), self.base), axis=1).ravel().tolist())

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """The stretches of hit words (first, and one past the last) in any order, and the items they are from."""
        number, own, spans, items = self.numbers.get, self.words, set(), set()
        text = array("I", [number(w, 0) for w in words])
        if not self.numbers or not text:
            return [], items
        for step, at in self.automaton.iter(self.steps(text)):
            if not step % 2:
                continue  # begins inside a number
            last = step // 2
            while at:
                left, right = 1, 1
                while left < self.window and left <= last and own[at - left] and own[at - left] == text[last - left]:
                    left += 1
                while right < self.window and last + right < len(text) and own[at + right] and own[at + right] == text[last + right]:
                    right += 1
                if left + right > self.window or own[at - left] == own[at + right] == 0:
                    spans.add((last - left + 1, last + right))
                    items.add(self.names[bisect(self.starts, at) - 1])
                at = self.earlier.get(at)
        return list(spans), items - {None}


def stretches(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans in order, joined where they touch."""
    out: list[tuple[int, int]] = []
    for first, end in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((first, end))
    return out


def character_spans(text: str, spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Stretches of words as character positions of the original text."""
    firsts, ends = {first for first, _ in spans}, {end - 1 for _, end in spans}
    starts, stops = [], []
    for i, word in enumerate(WORD.finditer(text)):
        if i in firsts:
            starts.append(word.start())
        if i in ends:
            stops.append(word.end())
    return [{"start": a, "end": b} for a, b in zip(starts, stops, strict=True)]


def benchmark_blocks(benchmark: DataFrame, item_col: str, text_col: str, window: int, block_words: int) -> list[Broadcast]:
    """The items as normalised words, sent out in blocks of bounded size.

    The driver holds one block at a time. An item longer than a block is cut into parts
    that share all but one word of a window, so no window is lost.
    """
    send, block, size, out = benchmark.sparkSession.sparkContext.broadcast, [], 0, []
    rows = benchmark.where(F.col(text_col).isNotNull()).select(F.col(item_col).cast("string"), text_col)
    for item, text in rows.toLocalIterator():
        words = words_of(text.encode())
        for at in range(0, max(1, len(words) - window + 1), block_words):
            part = words[at:at + block_words + window - 1]
            if block and size + len(part) > block_words:
                out.append(send(block))
                block, size = [], 0
            block.append((item, b" ".join(part)))
            size += len(part)
    return [*out, send(block)]


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW, least_percent: int = 5,
                       block_words: int = BLOCK_WORDS) -> DataFrame:
    """One row per input row: how much of the document is benchmark text, from which items, and where.

    ``n_hit`` of ``n_words`` words lie inside an occurrence of an item's window; an item
    shorter than ``window`` words is one window. ``items`` are the ids found, sorted as
    strings; an item without an id marks words but isn't named. ``spans`` are character
    positions. A document is ``contaminated`` if at least ``least_percent`` percent of its
    words, and one at least, are hit. Null and empty texts have no words. Repeated rows
    and null ids are kept; other columns are not read. A benchmark of more than
    ``block_words`` is searched for in blocks, each with a pass over the documents.
    """
    rows = docs.select(F.col(id_col), F.col(text_col).alias("text"))
    return search_blocks(rows, benchmark_blocks(benchmark, item_col, item_text_col, window, block_words), window, least_percent)


def search_blocks(rows: DataFrame, blocks: list[Broadcast], window: int, least_percent: int) -> DataFrame:
    """``find_contamination`` for ``rows`` of an id and ``text``."""
    id_col = rows.columns[0]

    def report(ids: pa.Array, found: Iterator[tuple[bytes | None, int, list[tuple[int, int]], set[str]]]) -> pa.RecordBatch:
        n_words, n_hit, items, spans = [], [], [], []
        for text, n, hits, names in found:
            hits = stretches(hits)
            n_words.append(n)
            n_hit.append(sum(end - first for first, end in hits))
            items.append(sorted(names))
            spans.append(character_spans(text.decode(), hits) if hits else [])
        return pa.RecordBatch.from_arrays([
            ids, pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()), pa.array(items, pa.list_(pa.string())),
            pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            pa.array([hit > 0 and 100 * hit >= least_percent * n for n, hit in zip(n_words, n_hit, strict=True)], pa.bool_()),
        ], [id_col, "n_words", "n_hit", "items", "spans", "contaminated"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(blocks[0].value, window)
        for batch in batches:
            texts = ((text, words_of(text)) for text in each_text(batch.column(1)))
            yield report(batch.column(0), ((text, len(words), *matcher.find(words)) for text, words in texts))

    def search_block(block: Broadcast):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            matcher = Matcher(block.value, window)
            for batch in batches:
                found = [(i, *matcher.find(words_of(text))) for i, text in enumerate(each_text(batch.column(1)))]
                found = [(i, [x for span in hits for x in span], sorted(names)) for i, hits, names in found if hits]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array([i for i, _, _ in found], pa.int64())), pa.array([h for _, h, _ in found], pa.list_(pa.int64())),
                    pa.array([n for _, _, n in found], pa.list_(pa.string()))], ["digest", "hits", "names"])
        return run

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = zip(each_text(batch.column(1)), batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)
            yield report(batch.column(0), ((text, len(words_of(text)), list(zip(h[::2], h[1::2], strict=True)) if h else [], n or []) for text, h, n in parts))

    schema = (f"`{id_col}` {rows.schema[0].dataType.simpleString()}, n_words long, n_hit long, items array<string>, "
              "spans array<struct<start: long, end: long>>, contaminated boolean")
    if len(blocks) == 1:
        return rows.mapInArrow(search, schema)
    digest = F.sha2("text", 256).alias("digest")
    found = None
    for block in blocks:
        part = stored(rows.select(digest, "text").mapInArrow(search_block(block), "digest string, hits array<long>, names array<string>"), "hits")
        found = part if found is None else found.unionByName(part)
    found = found.groupBy("digest").agg(F.flatten(F.collect_set("hits")).alias("hits"), F.array_distinct(F.flatten(F.collect_set("names"))).alias("names"))
    return rows.withColumn("digest", digest).join(stored(found, "hits"), "digest", "left").select(F.col(id_col), "text", "hits", "names").mapInArrow(gather, schema)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                      window: int = WINDOW, least_percent: int = 5, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that are not contaminated. Null and empty texts stay; equal texts are judged alike."""
    blocks = benchmark_blocks(benchmark, item_col, item_text_col, window, block_words)
    if len(blocks) == 1:
        def judge() -> Callable[[bytes | None], bool]:
            matcher = Matcher(blocks[0].value, window)

            def clean(text: bytes | None) -> bool:
                words = words_of(text)
                hit = sum(end - first for first, end in stretches(matcher.find(words)[0]))
                return not hit or 100 * hit < least_percent * len(words)

            return clean

        return rows_where(docs, text_col, judge)
    key = F.sha2(F.col(text_col), 256)
    judged = search_blocks(docs.select(key.alias("key"), F.col(text_col).alias("text")), blocks, window, least_percent)
    bad = stored(judged.where("contaminated").select(F.col("key").alias("contaminated_key")).distinct(), "contaminated")
    return docs.join(bad, key == bad["contaminated_key"], "left_anti")


def document_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark passages in every document, with a digest of the items they come from."""
    found = find_contamination(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
