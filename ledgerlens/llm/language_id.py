"""Language identification by rank-order n-gram profiles.

A language's profile lists its most frequent 1- to 3-grams by rank. A document gets
the same list, and the language whose ranks are the least out of place wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import bounded_sample, each_text, read_table, rows_where, split_remainder

UNKNOWN = "und"
#: Characters counted at once, so that memory stays bounded for any length of text.
CHARS = 1 << 20


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _summed(codes: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes in ascending order with their total counts."""
    if counts is None:
        codes = np.sort(codes)
    else:
        order = np.argsort(codes, kind="stable")
        codes, counts = codes[order], counts[order]
    starts = np.flatnonzero(np.concatenate(([True], codes[1:] != codes[:-1]))) if len(codes) else np.zeros(0, np.int64)
    if counts is None:
        return codes[starts], np.diff(starts, append=len(codes))
    return codes[starts], np.add.reduceat(counts, starts) if len(codes) else counts


def gram_counts(data: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """The 1- to 3-grams of a UTF-8 text's words, as exact codes, with counts.

    Words are runs of letters, lower-cased, with a space at either end. A gram's code
    joins its code points, 21 bits each.
    """
    parts, text = [], (data or b"").decode()
    for at in range(0, len(text), CHARS):
        points = np.frombuffer(text[at:at + CHARS].lower().encode("utf-32-le"), np.uint32)
        letter = _letters()[points]
        after = np.concatenate(([False], letter[:-1]))
        points = np.where(letter, points, 32)[letter | after].astype(np.int64)
        if len(points):
            points = np.concatenate(([32], points[:-1] if points[-1] == 32 else points, [32]))
        pairs = (points[:-1] << 21) | points[1:]
        triples = (pairs[:-1] << 21) | points[2:]
        parts.append(_summed(np.concatenate((points[points != 32], pairs, triples[points[1:-1] != 32]))))
    if not parts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    if len(parts) == 1:
        return parts[0]
    return _summed(*(np.concatenate(x) for x in zip(*parts, strict=True)))


@dataclass(frozen=True)
class Profiles:
    """Ranks of grams by language: ``ranks[i, j]`` is that of ``grams[j]`` in ``languages[i]``, or ``size``."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    def identify(self, text: bytes | None) -> tuple[str, float]:
        """The language with the least out-of-place distance (the first by name, if equal) and how well it fits, 0 to 1."""
        codes, counts = gram_counts(text)
        if not len(codes) or not self.languages:
            return UNKNOWN, 0.0
        codes = codes[np.argsort(-counts, kind="stable")[:self.size]]
        at = np.minimum(np.searchsorted(self.grams, codes), len(self.grams) - 1)
        ranks = np.where(self.grams[at] == codes, self.ranks[:, at], self.size)
        away = np.where(ranks == self.size, self.size, np.abs(ranks - np.arange(len(codes)))).sum(axis=1)
        best = int(away.argmin())
        return self.languages[best], 1.0 - float(away[best]) / (self.size * len(codes))


def fit_profiles(labelled: DataFrame, key: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                 docs_per_language: int = 2000, size: int = 400) -> Profiles:
    """Learns profiles of ``size`` grams from about ``docs_per_language`` whole texts of each language.

    Rows without a language or text don't count. The texts are chosen by the hash of
    ``key``, so more data doesn't make the fit larger.
    """
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(key, lang_col, text_col)
    rows = bounded_sample(rows, key, docs_per_language, lang_col).select(lang_col, text_col)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, list] = {}
            for lang, text in zip(batch.column(0).to_pylist(), each_text(batch.column(1)), strict=True):
                found.setdefault(lang, []).append(gram_counts(text))
            for lang, parts in found.items():
                codes, counts = _summed(*(np.concatenate(x) for x in zip(*parts, strict=True)))
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(codes), pa.string()), pa.array(codes), pa.array(counts)], ["lang", "gram", "n"])

    by_rank = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = (rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
           .withColumn("rank", F.row_number().over(by_rank) - 1).where(F.col("rank") < size).collect())
    languages, grams = sorted({r["lang"] for r in top}), np.array(sorted({r["gram"] for r in top}), np.int64)
    ranks = np.full((len(languages), len(grams)), size, np.int64)
    for r in top:
        ranks[languages.index(r["lang"]), np.searchsorted(grams, r["gram"])] = r["rank"]
    return Profiles(languages, grams, ranks, size)


def identify_languages(docs: DataFrame, profiles: Profiles, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id, ``lang_pred`` and ``score``.

    A text that is null or has no letter is ``und`` with score 0, as is every text if
    nothing could be learned. Repeated rows and null ids are kept; other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [profiles.identify(t) for t in each_text(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
                [id_col, "lang_pred", "score"])

    rows = docs.select(id_col, text_col)
    return rows.mapInArrow(run, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, lang_pred string, score double")


def keep_known_languages(docs: DataFrame, profiles: Profiles, text_col: str = "text", least_score: float = 0.1) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text fits a known language at least a little. Texts without letters go."""
    def known(text: bytes | None) -> bool:
        lang, score = profiles.identify(text)
        return lang != UNKNOWN and score >= least_score

    return rows_where(docs, text_col, lambda: known)


def training_documents(docs: DataFrame) -> DataFrame:
    """The three quarters of the documents that language profiles may learn from."""
    return docs.where(split_remainder(F.col("doc_id"), 4) != 2)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, with a mark on those that the profiles never saw."""
    docs = read_table(spark, source_dir, "documents")
    return identify_languages(docs, fit_profiles(training_documents(docs))).select(
        "doc_id", (split_remainder(F.col("doc_id"), 4) == 2).alias("held_out"), "lang_pred", "score")
