"""A text classifier over averaged embeddings of hashed words and character n-grams.

Every word and every run of 3 or 5 bytes within a word has a learned vector, found by its
hash; so has the event that a word repeats the one before it. A document is the average of its vectors, and a softmax layer turns that into the
probability of each label. As the layer is linear, a trained model folds into one number
per bucket, and scoring is a lookup and a mean.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import Substrings, blocks, bounded_sample, each_text, read_table, split_remainder

BUCKETS = 1 << 18
GRAMS = (3, 5)
#: All words that repeat the word before them share this feature.
AGAIN = np.uint64(0)
TO_SPACES = bytes(32 if c in b"\t\n\v\f\r" else c for c in range(256))


def features(text: bytes | None) -> Iterator[np.ndarray]:
    """The buckets of a text's words and n-grams, block by block. A space may open or close an n-gram."""
    for block in blocks((text or b"").translate(TO_SPACES)):
        s = Substrings(b" " + block + b" ") if len(block) < (1 << 18) - 1 else Substrings(block)
        words = s.hashes(*s.words())
        found = [words, np.full(np.count_nonzero(words[1:] == words[:-1]), AGAIN)]
        spaces = np.concatenate(([0], np.cumsum(s.bytes == 32)))
        for n in GRAMS:
            starts = np.flatnonzero(spaces[n - 1:-1] == spaces[1:1 - n])
            found.append(s.hashes(starts, starts + n))
        yield (np.concatenate(found) & np.uint64(BUCKETS - 1)).astype(np.int64)


@dataclass(frozen=True)
class QualityModel:
    """A trained model: what each bucket adds to the log odds of label 1, and the log odds without any."""

    weights: np.ndarray
    bias: float

    def score(self, text: bytes | None) -> float:
        total, n = 0.0, 0
        for buckets in features(text):
            total += float(self.weights[buckets].sum())
            n += len(buckets)
        return 1.0 / (1.0 + math.exp(-max(-50.0, min(50.0, self.bias + total / max(n, 1)))))


def train(texts: list[bytes], labels: np.ndarray, dim: int, epochs: int, rate: float) -> tuple[np.ndarray, float]:
    """Stochastic gradient descent over whole documents, folded into weights per bucket and a bias."""
    rng = np.random.default_rng(0)
    docs = []
    for t in texts:
        buckets, counts = np.unique(np.concatenate([*features(t)]), return_counts=True)
        docs.append((buckets.astype(np.int32), (counts / max(1, counts.sum())).astype(np.float32)[:, None]))
    vectors = rng.uniform(-1 / dim, 1 / dim, (BUCKETS, dim)).astype(np.float32)
    output, bias = rng.normal(0, 0.1, (dim, 2)).astype(np.float32), np.zeros(2, np.float32)
    steps, done = epochs * len(docs), 0
    for _ in range(epochs):
        for i in rng.permutation(len(docs)):
            buckets, shares = docs[i]
            step = rate * (1 - done / steps)
            average = (vectors[buckets] * shares).sum(axis=0)
            logits = average @ output + bias
            p = np.exp(logits - logits.max())
            error = p / p.sum()
            error[labels[i]] -= 1
            back = output @ error
            output -= step * np.outer(average, error)
            bias -= step * error
            vectors[buckets] -= step * shares * back
            done += 1
    return vectors @ (output[:, 1] - output[:, 0]), float(bias[1] - bias[0])


def fit_quality_model(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text_col: str = "text", label_col: str = "quality",
                      docs_per_label: int = 3000, dim: int = 16, epochs: int = 8, rate: float = 2.0) -> QualityModel:
    """Learns from about ``docs_per_label`` whole documents of each label (0 or 1), chosen by the hash of ``key``.

    That bound holds for any amount of data, so one task trains the model. The score
    allows for how often each label occurs among all labelled rows. With a single label
    the score is constant: near that label, or 0.5 if there are no labels at all.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(key, F.col(label_col).alias("label"))
    totals = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if len(totals) < 2:
        return QualityModel(np.zeros(BUCKETS, np.float32), {(): 0.0, (0,): -5.0, (1,): 5.0}[tuple(totals)])
    sample = F.broadcast(bounded_sample(known, key, docs_per_label, "label"))
    rows = docs.select(key, text_col).join(sample, key).select(key, text_col, "label")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, pa.schema([(key, pa.int64()), ("text", pa.string()), ("label", pa.int32())]))
        table = table.sort_by(key)
        marks = table.column(2).to_numpy()
        if len(set(marks)) == 2:
            weights, bias = train(table.column(1).cast(pa.binary()).to_pylist(), marks, dim, epochs, rate)
            bias += math.log(totals[1] / totals[0]) - math.log(marks.mean() / (1 - marks.mean()))
            yield pa.RecordBatch.from_arrays([pa.array([weights.astype("<f4").tobytes()]), pa.array([bias])], ["weights", "bias"])

    types = rows.select(F.col(key).cast("long").alias(key), F.col(text_col).alias("text"), F.col("label").cast("int").alias("label"))
    model = types.repartition(1).mapInArrow(run, "weights binary, bias double").collect()
    if not model:
        return QualityModel(np.zeros(BUCKETS, np.float32), math.log(totals[1] / totals[0]))
    return QualityModel(np.frombuffer(bytes(model[0]["weights"]), "<f4"), model[0]["bias"])


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id and the ``score`` of the whole text, 0 to 1.

    Null and empty texts get the score of a text without evidence. Repeated rows and null
    ids are kept; other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(t) for t in each_text(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], [id_col, "score"])

    rows = docs.select(id_col, text_col)
    return rows.mapInArrow(run, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, score double")


def training_labels(labels: DataFrame) -> DataFrame:
    """The four fifths of the labels that a model may learn from."""
    return labels.where(split_remainder(F.col("doc_id"), 5) != 0)


def document_scores(spark: SparkSession, source_dir: str, threshold: float = 0.3) -> DataFrame:
    """The quality score of every document, with a mark on those whose labels the model never saw."""
    docs = read_table(spark, source_dir, "documents")
    model = fit_quality_model(docs, training_labels(read_table(spark, source_dir, "labels")))
    return score_quality(docs, model).select(
        "doc_id", (split_remainder(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
