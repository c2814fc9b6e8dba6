"""How the vocabularies of a language's sources differ: pair by pair, and term by term.

Copies of a text count as often as they occur but are split into terms only once. A
source's share of a term is smoothed, so each source gives each term one, also where it
never uses it. Between two sources the shares are compared only for terms that one of them
uses; all other terms differ by the same amount and are added with one multiplication.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import blocks, each_text, read_table, stored

#: Lower-cases A-Z and turns every other ASCII byte that is no letter into a space.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))
#: Counts that a task gathers before it sends them on.
HELD = 400_000
#: Shares compared at once.
CELLS = 1 << 20
BILLION = 1_000_000_000


def collapsed(docs: DataFrame) -> DataFrame:
    """Each distinct ``text`` of a ``lang`` once, with ``sources``: how many of its copies each source has.

    Copies collapse before the shuffle, so a text with many of them never meets in one task.
    """
    keyed = docs.where("text != ''").withColumn("digest", F.sha2("text", 256))
    texts = keyed.groupBy("lang", "digest").agg(F.any_value("text").alias("text"))
    copies = keyed.groupBy("lang", "digest", "source").agg(F.count("*").alias("n"))
    return texts.join(copies.groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "n")).alias("sources")), ["lang", "digest"])


def term_counts(docs: DataFrame) -> DataFrame:
    """``n`` occurrences of each ``term`` in how many ``docs``, by ``lang`` and ``source``, partitioned by language and term.

    Tasks send a term's counts in all sources as one row, so its text travels once.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, str], dict[bytes, int]] = defaultdict(dict)  # n in the upper bits, docs in the lower 40
        held = 0

        def counted() -> list[pa.RecordBatch]:
            sizes, both = [len(terms) for terms in found.values()], [x for terms in found.values() for x in terms.values()]
            rows = pa.table({
                "lang": pa.array(np.repeat(np.array([lang for lang, _ in found], object), sizes), pa.string()),
                "term": pa.array((t for terms in found.values() for t in terms), pa.binary()).cast(pa.string()),
                "source": pa.array(np.repeat(np.array([source for _, source in found], object), sizes), pa.string()),
                "n": pa.array([x >> 40 for x in both], pa.int64()), "docs": pa.array([x & ((1 << 40) - 1) for x in both], pa.int64())})
            found.clear()
            return rows.group_by(["lang", "term"], use_threads=False).aggregate([(c, "list") for c in ("source", "n", "docs")]).to_batches(10_000)

        for batch in batches:
            langs, sources = batch.column(0).to_pylist(), batch.column(2)
            for i, text in enumerate(each_text(batch.column(1))):
                terms: Counter[bytes] = Counter()
                for block in blocks(text.translate(LETTERS)):
                    terms.update(block.split())
                for copies in sources[i].as_py():
                    mine, times = found[langs[i], copies["source"]], copies["n"]
                    held -= len(mine)
                    for term, n in terms.items():
                        mine[term] = mine.get(term, 0) + ((n * times) << 40) + times
                    held += len(mine)
                    if held >= HELD:
                        yield from counted()
                        held = 0
        if held:
            yield from counted()

    parts = collapsed(docs).select("lang", "text", "sources").mapInArrow(
        run, "lang string, term string, source array<string>, n array<long>, docs array<long>")
    parts = parts.repartition("lang", "term").select("lang", "term", F.inline(F.arrays_zip("source", "n", "docs")))
    return parts.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(count: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share of all counted terms in billionths, rounded down, plus one. Exact at any size."""
    part = (count + 5).cast("decimal(28,0)") * F.lit(BILLION)
    return F.call_function("div", part, (total + 5 * terms).cast("decimal(20,0)")) + 1


def common_terms(counts: DataFrame, least_docs: int) -> DataFrame:
    """The counts of terms in at least ``least_docs`` documents of their language, with the language's own (``lang_n``)."""
    term = Window.partitionBy("lang", "term")
    counts = counts.withColumn("lang_docs", F.sum("docs").over(term)).withColumn("lang_n", F.sum("n").over(term))
    return counts.where(F.col("lang_docs") >= least_docs).select("lang", "source", "term", "n", "lang_n")


def source_totals(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """Each source of each language: its ``total`` of kept terms, their number ``terms``, and the share ``unused`` of a term it lacks."""
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = kept.select("lang", "term", "lang_n").distinct().groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    out = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0)
    return out.withColumn("unused", F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(0))


def shared_differences(shares: DataFrame, sources: DataFrame) -> DataFrame:
    """What the terms that at least one of two sources uses add to the pair's difference, beyond that of a term neither uses.

    Every task gets one number for each source of each language. The result has a row for
    each pair of them, so this list is far smaller than what is asked for.
    """
    unused: dict[str, dict[str, int]] = defaultdict(dict)
    for r in sources.select("lang", "source", "unused").orderBy("lang", "source").collect():
        unused[r["lang"]][r["source"]] = r["unused"]
    names = {lang: list(of) for lang, of in unused.items()}
    place = {lang: {s: i for i, s in enumerate(of)} for lang, of in names.items()}
    base = {lang: np.array(list(of.values()), np.int64) for lang, of in unused.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[str, int], np.ndarray] = {}

        def summed() -> pa.RecordBatch:
            rows = [(lang, names[lang][a], names[lang][b], int(v[b])) for (lang, a), v in sums.items() for b in np.flatnonzero(v)]
            langs, ones, others, values = zip(*rows, strict=True) if rows else ([],) * 4
            return pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(ones, pa.string()), pa.array(others, pa.string()),
                                               pa.array(values, pa.int64())], ["lang", "one", "other", "more"])

        for batch in batches:
            by_lang: dict[str, list] = defaultdict(list)
            for lang, used in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                by_lang[lang].append(used)
            for lang, terms in by_lang.items():
                step = max(1, CELLS // len(base[lang]))
                for at in range(0, len(terms), step):
                    part = terms[at:at + step]
                    shares, uses = np.tile(base[lang], (len(part), 1)), np.zeros((len(part), len(base[lang])), bool)
                    for i, used in enumerate(part):
                        for u in used:
                            shares[i, place[lang][u["source"]]], uses[i, place[lang][u["source"]]] = u["share"], True
                    for a in np.flatnonzero(uses.any(axis=0)):
                        mine = uses[:, a]
                        more = np.abs(shares[mine] - shares[mine, a, None]) - np.abs(base[lang] - base[lang][a])
                        more[:, :a][uses[mine, :a]] = 0  # counted when the other source had its turn
                        sums[lang, a] = sums.get((lang, a), 0) + more.sum(axis=0)
                        if len(sums) * len(base[lang]) > CELLS:
                            yield summed()
                            sums.clear()
        yield summed()

    used = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "share")).alias("used")).select("lang", "used")
    parts = used.mapInArrow(run, "lang string, one string, other string, more long")
    both = F.explode(F.array(F.struct("one", "other"), F.struct(F.col("other").alias("one"), F.col("one").alias("other"))))
    return parts.select("lang", both.alias("pair"), "more").groupBy("lang", "pair.one", "pair.other").agg(F.sum("more").alias("more"))


def source_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                      least_docs: int = 30, most_terms: int = 50) -> DataFrame:
    """How each source differs from the others of its language: ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``.

    Part ``pair`` has a row for each other source, with the sum over all kept terms of the
    difference of their shares, the largest first. Part ``term`` has the ``most_terms`` terms
    that the source uses most beyond the language as a whole. Terms are runs of letters in at
    least ``least_docs`` documents of the language. Null counts as empty; a source without
    terms has pairs too. Repeated rows count as often as they occur; other columns are not read.
    """
    def text(column: str) -> Column:
        return F.coalesce(F.col(column).cast("string"), F.lit(""))

    docs = docs.select(text(lang_col).alias("lang"), text(source_col).alias("source"), text(text_col).alias("text"))
    kept = stored(common_terms(term_counts(docs), least_docs), "terms")
    sources = stored(source_totals(docs, kept), "sources")
    shares = kept.join(sources, ["lang", "source"]).select(
        "lang", "source", "term", share(F.col("n"), F.col("total"), F.col("terms")).alias("share"),
        share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("lang_share"))

    other = sources.select("lang", F.col("source").alias("item"), F.col("unused").alias("item_unused"))
    more = shared_differences(shares, sources).select("lang", F.col("one").alias("source"), F.col("other").alias("item"), "more")
    pairs = (sources.join(other, "lang").where("source != item").join(more, ["lang", "source", "item"], "left")
             .withColumn("value", F.col("terms") * F.abs(F.col("unused") - F.col("item_unused")) + F.coalesce("more", F.lit(0))))
    terms = shares.where("share > lang_share").select("lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    pairs = pairs.withColumn("part", F.lit("pair")).withColumn("rank", rank).select(columns)
    return pairs.unionByName(terms.withColumn("part", F.lit("term")).withColumn("rank", rank).where(F.col("rank") <= most_terms).select(columns))


def document_divergence(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the sources of the documents differ within each language."""
    return source_divergence(read_table(spark, source_dir, "documents"))
