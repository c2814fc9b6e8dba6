"""Tight packing, and the token ids that both packers use, against the tokenizer library."""

from __future__ import annotations

import collections
import os
import random

import numpy as np
import pytest

from ledgerlens.llm import best_fit, packing, tokens
from test_documents import odd_rows, prose, table

#: Letters that change length or kind in lower case, combining marks, quotes, digits of other scripts and odd spaces.
ODD = "aBİıßſÅΣςǅﬁ'.,!?-\"()12٣½²中ا̇́ª_‍­　 \t\n"


@pytest.mark.parametrize("path", [packing.word_tokenizer(), best_fit.byte_tokenizer()])
def test_ids_equal_the_library(path, monkeypatch):
    monkeypatch.setattr(tokens, "BLOCK", 40)
    monkeypatch.setattr(tokens, "REMEMBERED", 500)
    tokens.text_encoder.cache_clear()
    encode, full, rng = tokens.text_encoder(path), tokens.full_encoder(path), random.Random(3)
    texts = ["".join(rng.choices(ODD, k=rng.randint(1, 12))) for _ in range(20_000)]
    texts += ["BELGESİ,", "<|endoftext|>", " ".join(texts[:300]), "a" + " " * 12_000 + "b it's", ""]
    for text in texts:
        assert np.frombuffer(encode(text.encode()), "<u4").tolist() == full.encode(text, add_special_tokens=False).ids, text[:50]
    tokens.text_encoder.cache_clear()


def test_best_fit_fills_the_smallest_room():
    bins = best_fit.best_fit([(n, [n]) for n in (3, 6, 5, 4, 2, 10)], 10)
    assert sorted((room, sorted(pieces)) for room, pieces in bins) == [(0, [2, 3, 5]), (0, [4, 6]), (0, [10])]


def test_every_token_is_packed_once_and_tightly(spark, odd_rows, monkeypatch):
    rows = odd_rows + [(i, prose(i, 5 + i * 37 % 400)) for i in range(20, 420)]
    docs = table(spark, rows).repartition(6, "doc_id")
    got = best_fit.pack_tightly(docs, best_fit.byte_tokenizer(), size=256, end_id=2).collect()
    full = tokens.full_encoder(best_fit.byte_tokenizer())
    want = collections.Counter((i, tuple(full.encode(t or "", add_special_tokens=False).ids + [2])) for i, t in rows)
    parts = collections.defaultdict(list)
    for r in got:
        assert len(r.tokens) <= 256 and [p.offset for p in r.pieces] == [sum(p.length for p in r.pieces[:i]) for i in range(len(r.pieces))]
        for p in r.pieces:
            parts[p.doc_id].append((p.start, p.doc_tokens, tuple(r.tokens[p.offset:p.offset + p.length])))
            assert p.length == 256 or p.start == 0
    for doc, pieces in parts.items():
        copies = sum(n for (i, _), n in want.items() if i == doc)
        assert sorted(pieces) == sorted([(start, len(ids), ids[start:(start or (len(ids) - 1) % 256 + 1 - 256) + 256]) for (i, ids), n in want.items()
                                         if i == doc for _ in range(n) for start in [0, *range((len(ids) - 1) % 256 + 1, len(ids), 256)]]) and copies
    assert set(parts) == {i for i, _ in rows} and len({r.sequence_id for r in got}) == len(got)
    assert len(got) <= 1.02 * sum(len(ids) * n for (_, ids), n in want.items()) / 256 + 1


def test_underfull_sequences_of_all_tasks_meet(spark):
    """One task has only long documents and another only short ones: together they fill the sequences."""
    full = tokens.full_encoder(best_fit.byte_tokenizer())
    word = len(full.encode(" the", add_special_tokens=False).ids)
    assert word == 1
    long = spark.createDataFrame([(i, " the" * 69) for i in range(40)], "doc_id long, text string").coalesce(1)
    short = spark.createDataFrame([(i, " the" * 29) for i in range(40, 80)], "doc_id long, text string").coalesce(1)
    assert best_fit.pack_tightly(long.union(short), best_fit.byte_tokenizer(), size=100).count() == 40


def test_no_documents_give_no_sequences(spark):
    assert best_fit.pack_tightly(table(spark, []), best_fit.byte_tokenizer()).count() == 0
