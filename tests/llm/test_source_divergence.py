"""Differences between sources against plain sums over every term."""

from __future__ import annotations

import collections
import random
import re

from ledgerlens.llm.source_divergence import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain_divergence(rows, least_docs, most_terms):
    counts, docs, sources = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter), collections.defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sources[lang].add(source)
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    out = []
    for lang, names in sources.items():
        kept = [t for t, n in docs[lang].items() if n >= least_docs]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        whole = shares(sum((counts[lang, s] for s in names), collections.Counter()))
        own = {s: shares(counts[lang, s]) for s in names}
        for s in names:
            pairs = sorted((-sum(abs(own[s][t] - own[o][t]) for t in kept), o.encode()) for o in names - {s})
            terms = sorted((whole[t] - own[s][t], t.encode()) for t in kept if counts[lang, s][t] and own[s][t] > whole[t])
            out += [(lang, s, "pair", o.decode(), -v, i) for i, (v, o) in enumerate(pairs, 1)]
            out += [(lang, s, "term", o.decode(), -v, i) for i, (v, o) in enumerate(terms[:most_terms], 1)]
    return sorted(out)


def test_equals_plain_sums(spark):
    rng = random.Random(1)
    rows = [(" ".join(rng.choices("The river; stone's Ünï 漢字 a1b walks _x_ quick brown fox".split(), k=rng.randint(0, 30))),
             rng.choice(["en", "de"]), rng.choice("abcd")) for _ in range(200)]
    rows += [("the same text", "en", s) for s in "aabbbbce"] * 5  # copies within and between sources
    rows += [(None, "en", "f"), ("", "fr", None), ("river", None, "a"), ("12 34", "fr", "b"), ("stone " * 50_000, "en", "a")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "text string, lang string, source string, term string, n long").repartition(5, "text")
    got = source_divergence(docs, least_docs=4, most_terms=3).collect()
    assert sorted(map(tuple, got)) == plain_divergence(rows, 4, 3)


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
