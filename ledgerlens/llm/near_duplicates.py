"""Classes of near-duplicate texts by weighted MinHash.

A text is the multiset of its runs of five words. BagMinHash gives it 125 registers: each
run starts Poisson processes whose points fall into registers, and a register keeps its
earliest point. Two texts agree in a register with the probability of their weighted
Jaccard similarity. Texts that agree in all registers of a band are candidates, and only
pairs whose exact similarity reaches the threshold are linked.

In a band's bucket each text is compared with the bucket's leader, never with all others,
so work grows with the texts and not with the square of a group. The buckets pick their
leaders by eight different orders, so two similar texts that share a bucket with a third
still meet each other, or a common relative, in some band. Where a bucket still holds
several classes, as among texts that share a long passage, its texts are compared once
more in the far smaller buckets of texts that agree in two bands. What is left of such
buckets is joined exactly: texts are ordered by their rarest runs, and two similar texts
always share one of the first, so no link depends on which texts were leaders.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import each_text, mix, read_table, shingle_hashes, stored, word_hashes

#: At similarity 0.8 a pair misses all 25 bands of 5 registers once in 20,000 times.
BANDS, ROWS = 25, 5
#: Processes handled at once.
SLICE = 1 << 14
#: So many ids of texts to compare, 8 bytes each, are sent to every executor; beyond that the texts are shuffled.
MOST_SENT = 1_000_000
#: So many of the most frequent runs, 16 bytes each, are sent to every executor; the others count as equally rare.
MOST_RUNS = 1_000_000
#: Each order of leaders is that of the ids with these bits flipped.
ORDERS = (0, 0x5555555555555555, 0x3333333333333333, 0x6666666666666666,
          0x0F0F0F0F0F0F0F0F, 0x5A5A5A5A5A5A5A5A, 0x3C3C3C3C3C3C3C3C, 0x6969696969696969)

_STEP = np.uint64(0x9E3779B97F4A7C15)


def bag_minhash(keys: np.ndarray, counts: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """The earliest point in each of ``size`` registers for a multiset of hashed keys.

    The weights 0 to the count are split at 1, 2, 4, ...; each part has its own process,
    as dense as the part is wide. A point lies at a random weight and counts only below
    the key's count, so equal keys share the points up to the lower of their counts.
    """
    earliest = np.full(size, np.inf)
    seeds, lows, widths, weights = [keys], [np.zeros(len(keys))], [np.ones(len(keys))], [counts]
    low = 1
    while (more := counts > low).any():
        keys, counts = keys[more], counts[more]
        seeds.append(mix(keys ^ np.uint64(low)))
        lows.append(np.full(len(keys), float(low)))
        widths.append(np.full(len(keys), float(low)))
        weights.append(counts)
        low *= 2
    processes = [np.concatenate(x) for x in (seeds, lows, widths, weights)]
    for at in range(0, len(processes[0]), SLICE):
        seed, low, width, weight = (x[at:at + SLICE, None] for x in processes)
        time, drawn = np.zeros((len(seed), 1)), 0
        while len(seed):
            draws = 1 + 3 * size // len(seed)
            bits = mix(seed + np.arange(drawn + 1, drawn + draws + 1, dtype=np.uint64) * _STEP)
            gaps = -np.log(((bits >> np.uint64(11)) + 0.5) * 2.0**-53) / width
            times = time + np.cumsum(gaps, axis=1)
            bits = mix(bits ^ _STEP)
            inside = low + (bits >> np.uint64(32)) * 2.0**-32 * width < weight
            np.minimum.at(earliest, ((bits & np.uint64(0xFFFFFFFF)) % np.uint64(size)).astype(np.int64)[inside], times[inside])
            open_ = times[:, -1] < earliest.max()
            seed, low, width, weight, time, drawn = seed[open_], low[open_], width[open_], weight[open_], times[open_, -1:], drawn + draws
    return earliest


def shingle_bag(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of five words of a text, hashed and ascending, with counts."""
    return np.unique(shingle_hashes(word_hashes(text)), return_counts=True)


def band_keys(text: bytes | None) -> list[int]:
    """One key for each band of the text's signature; none for a text without words."""
    keys, counts = shingle_bag(text)
    if not len(keys):
        return []
    registers = bag_minhash(keys, counts).view(np.uint64).reshape(BANDS, ROWS)
    out = np.arange(BANDS, dtype=np.uint64)
    for i in range(ROWS):
        out = mix(out * _STEP + registers[:, i])
    return out.view(np.int64).tolist()


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two bags: shared runs over all runs, counted with repeats."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = int(np.minimum(a[1][i], b[1][j]).sum())
    return shared / max(1, int(a[1].sum()) + int(b[1].sum()) - shared)


def with_order(rows: DataFrame) -> DataFrame:
    """Adds ``rank``, by which each bucket picks its leader, and ``flip``, which turns a rank back into an id."""
    orders = F.array(*[F.lit(x) for x in ORDERS])
    rows = rows.withColumn("flip", F.element_at(orders, F.pmod("bucket", F.lit(len(ORDERS))).cast("int") + 1))
    return rows.withColumn("rank", F.col("id").bitwiseXOR(F.col("flip")))


def candidate_pairs(rows: DataFrame) -> DataFrame:
    """Distinct pairs (``id``, ``leader``) of texts that share a bucket; ``rows`` has ``id`` and ``bucket``."""
    leaders = (with_order(rows).groupBy("bucket", "flip").agg(F.min("rank").alias("first"), F.count("*").alias("n"))
               .where("n > 1").select("bucket", F.col("first").bitwiseXOR(F.col("flip")).alias("leader")))
    return rows.join(leaders, "bucket").where("id <> leader").select("id", "leader").distinct()


def mixed_buckets(rows: DataFrame, classes: DataFrame) -> DataFrame:
    """Texts (``id``, ``class``) with those of their ``buckets`` that hold several classes.

    ``rows`` has ``id`` and ``bucket``; ``classes`` has ``node`` and ``root`` for all texts but the roots.
    """
    rows = rows.join(classes.withColumnRenamed("node", "id"), "id", "left").select("id", "bucket", F.coalesce("root", "id").alias("class"))
    mixed = rows.groupBy("bucket").agg((F.min("class") != F.max("class")).alias("mixed")).where("mixed").select("bucket")
    return stored(rows.join(mixed, "bucket").groupBy("id", "class").agg(F.sort_array(F.collect_set("bucket")).alias("buckets")), "mixed")


def finer_pairs(open_: DataFrame) -> DataFrame:
    """Pairs of different classes that agree in two of the ``mixed_buckets``."""
    mixed = F.min("class") != F.max("class")
    two = (open_.select("id", "class", "buckets", F.explode("buckets").alias("one"))
           .select("id", "class", "one", F.explode(F.filter("buckets", lambda b: b > F.col("one"))).alias("other"))
           .select("id", "class", F.xxhash64("one", "other").alias("bucket")))
    leaders = (with_order(two).groupBy("bucket", "flip")
               .agg(F.min("rank").alias("first"), F.min_by("class", "rank").alias("leader_class"), mixed.alias("mixed"))
               .where("mixed").select("bucket", "leader_class", F.col("first").bitwiseXOR(F.col("flip")).alias("leader")))
    return two.join(leaders, "bucket").where("class <> leader_class").select("id", "leader").distinct()


def single_runs(text: bytes | None) -> np.ndarray:
    """A hash for each run of five words; the second, third, ... copy of a run has hashes of its own."""
    keys, counts = shingle_bag(text)
    copy = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return mix(np.repeat(keys, counts) + copy.astype(np.uint64) * _STEP)


def frequent_runs(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The runs that most texts share, ascending, at most ``MOST_RUNS``, and how many texts have each; 0 if all are of one class."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(each_text(batch.column(1))):
                runs = single_runs(text).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(runs), batch.column(0)[i].as_py())), pa.array(runs)], ["class", "run"])

    counts = texts.select("class", "text").mapInArrow(run, "class long, run long").groupBy("run").agg(
        F.count("*").alias("n"), (F.min("class") != F.max("class")).alias("mixed"))
    counts = stored(counts.where("n > 1"), "run-counts")
    least, sent = None, 0
    for n, runs in sorted(counts.groupBy("n").agg(F.count("*")).collect(), reverse=True):
        sent += runs
        if sent > MOST_RUNS:
            break
        least = n
    found = counts.where(F.col("n") >= F.lit(least)).select("run", F.expr("if(mixed, n, 0)").alias("n")).toArrow()
    runs, n = found["run"].to_numpy().view(np.uint64), found["n"].to_numpy()
    order = np.argsort(runs)
    return runs[order], n[order]


def remaining_pairs(texts: DataFrame, open_: DataFrame, least_similarity: float) -> DataFrame:
    """All pairs of different classes that can be similar enough, among the texts of ``mixed_buckets``.

    The runs of all texts have one order: those that only one class has, then the rarest. If
    the first run that two texts share has ``place`` runs before it, they share at most the
    ``size - place`` runs from there on. So similar texts share a run near the start of
    both, nearest in the shorter. Runs of one class link nothing new and are left out.
    """
    open_ = open_.select("id", "class")
    if open_.count() <= MOST_SENT:
        open_ = F.broadcast(open_)
    texts = stored(texts.join(open_, "id").select("id", "class", "text"), "mixed-texts")
    known, counts = frequent_runs(texts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(each_text(batch.column(2))):
                runs = single_runs(text)
                n = np.ones(len(runs), np.int64)
                if len(known):
                    at = np.minimum(np.searchsorted(known, runs), len(known) - 1)
                    n = np.where(known[at] == runs, counts[at], 1)
                first = np.lexsort((runs, n))[:int(len(runs) * (1 - least_similarity) + 1e-6) + 1]
                place = np.flatnonzero(n[first])
                own = [np.full(len(place), x) for x in (batch.column(0)[i].as_py(), batch.column(1)[i].as_py(), len(runs))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (*own, place, runs[first[place]].view(np.int64))], ["id", "class", "size", "place", "run"])

    first = stored(texts.mapInArrow(run, "id long, class long, size long, place long, run long"), "first-runs")
    t = least_similarity
    a, b = first.where(F.col("place") <= F.col("size") * (1 - 2 * t / (1 + t)) + 1e-6).alias("a"), first.alias("b")
    most_shared = F.least(F.expr("a.size - a.place"), F.expr("b.size - b.place"))
    return (a.join(b, (F.col("a.run") == F.col("b.run")) & F.expr("a.class <> b.class AND (a.size < b.size OR a.size = b.size AND a.id < b.id)")
                   & ((1 + t) * most_shared + 1e-6 >= t * F.expr("a.size + b.size")))
            .select(F.col("a.id").alias("id"), F.col("b.id").alias("leader")).distinct())


def linked_pairs(texts: DataFrame, pairs: DataFrame, least_similarity: float) -> DataFrame:
    """The pairs whose texts are similar enough; ``texts`` has ``id`` and ``text``."""
    needed = stored(pairs.select("id").union(pairs.select("leader")).distinct(), "compared-ids")
    if needed.count() <= MOST_SENT:
        needed = F.broadcast(needed)
    texts = stored(texts.join(needed, "id", "left_semi"), "compared-texts")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, bag = None, None
        for batch in batches:
            keep = []
            for own, leader in zip(each_text(batch.column(2)), each_text(batch.column(3)), strict=True):
                if leader != last:
                    last, bag = leader, shingle_bag(leader)
                keep.append(similarity(shingle_bag(own), bag) >= least_similarity)
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    both = (pairs.join(texts, "id").join(texts.select(F.col("id").alias("leader"), F.col("text").alias("leader_text")), "leader")
            .select("id", "leader", "text", "leader_text"))
    return both.mapInArrow(run, "id long, leader long")


def connected(edges: DataFrame) -> DataFrame:
    """The least id that each node is connected to: rows (``node``, ``root``) for all nodes but the roots.

    ``edges`` has ``a`` and ``b``. Each step hangs every node's neighbours under the least
    of them, first the greater ones, then the lesser ones, until nothing changes.
    """
    def star(edges: DataFrame, greater: bool) -> DataFrame:
        up = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        around = up.union(up.select("b", "a")) if greater else up
        least = around.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        hung = around.join(least, "a")
        if greater:
            return hung.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return hung.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least)

    before = None
    while True:
        edges = stored(star(star(edges, True), False).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_similarity: float = 0.8) -> DataFrame:
    """One row per input row: the id (an integer) and ``class_id``, the least id of its class.

    Equal texts are one class; texts are linked if the weighted Jaccard similarity of their
    runs of five words reaches ``least_similarity``, and classes join what is linked. A
    text of one to four words is one run. A null text is alone; texts without words are
    alike only if they are equal. A row without an id joins the class of its copies, else
    its class is null. Repeated rows are kept; other columns are not read.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signed = [(None if t is None else hashlib.md5(t).digest(), band_keys(t)) for t in each_text(batch.column(1))]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([d for d, _ in signed], pa.binary()),
                pa.array([b for _, b in signed], pa.list_(pa.int64()))], ["id", "digest", "bands"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = stored(texts.mapInArrow(sign, "id long, digest binary, bands array<long>"), "signatures")
    # stored, so that the join below shuffles both sides anew and can split a large group of copies
    copies = stored(signed.where("digest is not null").groupBy("digest").agg(F.min("id").alias("first")), "copies")
    distinct = signed.join(copies.select(F.col("first").alias("id")), "id", "left_semi")
    rows = distinct.select("id", F.explode("bands").alias("bucket"))
    links = connected(stored(linked_pairs(texts, stored(candidate_pairs(rows), "candidates"), least_similarity), "linked").toDF("a", "b"))
    open_ = mixed_buckets(rows, links)
    more = stored(linked_pairs(texts, stored(finer_pairs(open_), "finer-candidates"), least_similarity), "finer-linked")
    links = connected(links.union(more).toDF("a", "b"))
    open_ = mixed_buckets(open_.select("id", F.explode("buckets").alias("bucket")), links)
    more = stored(linked_pairs(texts, stored(remaining_pairs(texts, open_, least_similarity), "remaining"), least_similarity), "remaining-linked")
    links = connected(links.union(more).toDF("a", "b"))
    return (signed.select("id", "digest").join(copies, "digest", "left")
            .select("id", F.coalesce("first", "id").alias("node")).join(links, "node", "left")
            .select(F.col("id").alias(id_col), F.coalesce("root", "node").alias("class_id")))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_similarity: float = 0.8) -> DataFrame:
    """One row of ``docs``, all columns unchanged, for each class of near duplicates: that with the least id.

    Rows are told apart by a key of their own, so repeated ids and rows without an id count as any others.
    """
    key = "row_key"
    while key in docs.columns:
        key += "_"
    rows = stored(docs.withColumn(key, F.monotonically_increasing_id()), "keyed")
    classes = stored(near_duplicate_classes(rows, key, text_col, least_similarity), "classes")
    first = F.struct(F.col(id_col).isNull(), F.col(id_col), F.col(key))
    kept = rows.select(id_col, key).join(classes, key).groupBy("class_id").agg(F.min(first).alias("first")).select(F.col("first")[key].alias(key))
    others = stored(classes.select(key).join(kept, key, "left_anti"), "others")
    if others.count() <= MOST_SENT:
        others = F.broadcast(others)
    return rows.join(others, key, "left_anti").select(docs.columns)


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, source_dir, "documents"))
