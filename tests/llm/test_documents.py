"""Operators on documents, against plain Python versions over small rows made for the tests."""

from __future__ import annotations

import collections
import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest

from ledgerlens.llm import decontamination, language_id, license_scan, near_duplicates, packing, quality_classifier, quality_rules

SCHEMA = "doc_id long, text string, score string, kept string, items string, tokens string, id string, digest string"
ALPHABET = "the of and river stone walks quickly under seven bright morning clouds while nobody speaks about old maps".split()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(ALPHABET) + rng.choice(["", "s", "ed"]) for _ in range(n))


def table(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, *["x"] * 6) for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def odd_rows():
    """Null and empty texts, no letters, a very long text, a null id and a repeated row."""
    return [(1, None), (2, ""), (3, " \n\t "), (4, "*** 123 !!!"), (5, prose(5, 120_000)), (None, prose(6, 80)),
            (7, prose(7, 80)), (7, prose(7, 80)), (8, "Ünïcode wörds \x00 and 漢字 " * 20)]


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def runs(text):
    w = words(text)
    return collections.Counter(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if w else collections.Counter()


def test_quality_counts_equal_plain_counts(spark, odd_rows):
    lines = "one two three\nalpha beta\none two three\n\n  \n" * 6
    rows = [r for r in odd_rows if r[0] != 5] + [(9, lines), (10, "a b c a b c d"), (11, "# $ word|word " * 30)]
    got = quality_rules.judge_quality(table(spark, rows)).collect()
    assert len(got) == len(rows)
    for (doc, text), r in zip(rows, got, strict=True):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        seen = collections.Counter(zip(w, w[1:], w[2:]))
        inside = {j for i in range(len(w) - 2) if seen[tuple(w[i:i + 3])] > 1 for j in range(i, i + 3)}
        filled = [x for x in (text or "").split("\n") if x.strip(" \t\v\f\r")]
        assert (r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            doc, len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(filled) - len(set(filled)), len(inside))
        assert r.base_failed == (len(w) < 50 or 100 * len(inside) > 50 * len(w))
        assert not (r.base_failed and r.kept)


def test_quality_verdict_does_not_depend_on_the_order_of_rules(spark):
    rows = [(i, prose(i, 90) if i % 3 else prose(i, 90).upper()) for i in range(60)]
    docs = table(spark, rows)
    verdicts = [[r.kept for r in quality_rules.judge_quality(docs, rules=rules, profile_docs=n).collect()]
                for rules in (quality_rules.RULES, quality_rules.RULES[::-1]) for n in (0, 5, 1000)]
    assert all(v == verdicts[0] for v in verdicts)
    assert verdicts[0] == [bool(i % 3) for i in range(60)]
    kept = quality_rules.keep_good_documents(docs)
    assert kept.columns == docs.columns and kept.count() == 40


def test_languages_of_unseen_texts(spark, odd_rows):
    samples = {"en": "the morning was bright and they walked with the others to this river",
               "de": "der Morgen war hell und sie gingen mit den anderen zu diesem Fluss über die Brücke",
               "es": "la mañana era clara y ellos caminaban con los otros hacia este río"}
    learn = [(i, lang, " ".join(random.Random(i).sample(t.split(), 8))) for i, (lang, t) in enumerate(itertools.islice(itertools.cycle(samples.items()), 60))]
    labelled = spark.createDataFrame([*learn, (99, None, "ignored"), (98, "en", None)], "doc_id long, lang string, text string")
    profiles = language_id.fit_profiles(labelled)
    docs = table(spark, [(1, "this river was bright"), (2, "dieser Fluss war über den anderen"), (3, "los otros ríos"), (4, "123 !"), (5, None), (None, "")])
    got = language_id.identify_languages(docs, profiles).collect()
    assert [r.lang_pred for r in got] == ["en", "de", "es", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in got)
    assert language_id.identify_languages(table(spark, odd_rows), profiles).count() == len(odd_rows)
    assert [r.doc_id for r in language_id.keep_known_languages(docs, profiles).collect()] == [1, 2, 3]
    nothing = language_id.fit_profiles(labelled.where("false"))
    assert {r.lang_pred for r in language_id.identify_languages(docs, nothing).collect()} == {"und"}


def test_gram_counts_are_exact():
    text = "Ab, ba ab"
    grams = collections.Counter()
    for w in (" ab ", " ba ", " ab "):
        grams.update(c for c in w if c != " ")
        grams.update(w[i:i + 2] for i in range(len(w) - 1))
        grams.update(w[i:i + 3] for i in range(len(w) - 2))
    codes, counts = language_id.gram_counts(text.encode())
    got = {"".join(chr(c >> s & 0x1FFFFF) for s in (42, 21, 0) if c >> s): n for c, n in zip(codes.tolist(), counts.tolist(), strict=True)}
    assert got == dict(grams)


def test_signature_agreement_estimates_weighted_similarity():
    rng = np.random.default_rng(1)
    keys = np.unique(rng.integers(0, 1 << 63, 400).astype(np.uint64))
    a, b = rng.integers(1, 9, len(keys)), rng.integers(1, 9, len(keys))
    a[:80] = b[80:160] = 0
    signs = [near_duplicates.bag_minhash(keys[c > 0], c[c > 0], 4096) for c in (a, b)]
    assert abs((signs[0] == signs[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.03


def test_near_duplicate_classes_equal_all_pairs(spark, odd_rows):
    rng = random.Random(3)
    rows = []
    for base in range(12):
        text = prose(100 + base, 150).split()
        rows.append((10 * base, " ".join(text)))
        for copy in range(1, 7):
            changed = [w if rng.random() > 0.012 * copy else "changed" for w in text]
            rows.append((10 * base + copy, " ".join(changed) + "." * (copy % 2)))
    # a crowd around one text that is not there itself: most pairs are candidates, few are similar enough
    text = prose(99, 150).split()
    rows += [(1000 + copy, " ".join(w if rng.random() > 0.03 else f"changed{copy}" for w in text)) for copy in range(150)]
    bags, parent = {i: runs(t) for i, t in rows}, {i: i for i, _ in rows}

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for x, y in itertools.combinations(bags, 2):
        shared = sum((bags[x] & bags[y]).values())
        if 10 * shared >= 8 * (sum(bags[x].values()) + sum(bags[y].values()) - shared):
            x, y = sorted((root(x), root(y)))
            parent[y] = x
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(table(spark, rows)).collect()}
    assert got == {i: root(i) for i, _ in rows}
    kept = near_duplicates.keep_one_of_each(table(spark, rows))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(got.values()))

    odd = near_duplicates.near_duplicate_classes(table(spark, [*odd_rows, (20, None), (21, ""), (22, prose(6, 80))])).collect()
    classes = collections.Counter((r.doc_id, r.class_id) for r in odd)
    assert classes == collections.Counter([(1, 1), (2, 2), (3, 3), (4, 4), (5, 5), (None, 22), (7, 7), (7, 7), (8, 8), (20, 20), (21, 2), (22, 22)])
    assert near_duplicates.near_duplicate_classes(table(spark, [])).count() == 0


def test_one_row_stays_of_repeated_rows(spark):
    rows = [(7, prose(7, 80)), (7, prose(7, 80)), (None, prose(6, 80)), (None, prose(6, 80)), (9, prose(8, 80)), (3, prose(8, 80)), (None, prose(8, 80)), (1, None), (1, None)]
    kept = near_duplicates.keep_one_of_each(table(spark, rows))
    assert kept.columns == table(spark, []).columns
    assert collections.Counter((r.doc_id, r.text) for r in kept.collect()) == collections.Counter([rows[0], rows[2], rows[5], rows[7], rows[8]])


def test_no_link_is_missed_among_texts_that_share_a_passage(spark):
    # invented texts: all share 200 words, and each has one partner that is just similar enough
    passage, rows = prose(1, 200), []
    for pair in range(300):
        shared = " ".join(f"both{pair}x{i}" for i in range(10))
        rows += [(2 * pair + k, f"{passage} {shared} " + " ".join(f"own{pair}x{k}x{i}" for i in range(24))) for k in (0, 1)]
    bags = {i: set(runs(t)) for i, t in rows}
    links = {(x, y) for x, y in itertools.combinations(bags, 2) if 10 * len(bags[x] & bags[y]) >= 8 * len(bags[x] | bags[y])}
    assert links == {(2 * pair, 2 * pair + 1) for pair in range(300)}
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(table(spark, rows)).collect()}
    assert [link for link in sorted(links) if got[link[0]] != got[link[1]]] == []
    assert len(set(got.values())) == 300


@pytest.mark.parametrize("block_words", [10**6, 15])
def test_contamination_equals_a_search_for_every_window(spark, odd_rows, block_words):
    items = [(1, prose(50, 40)), (2, prose(51, 13)), (3, "Seven! bright CLOUDS"), (10, prose(50, 20)), (5, None), (6, "..."), (None, prose(52, 15))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    part = items[0][1].split()
    rows = [r for r in odd_rows if r[0] != 5] + [
        (30, prose(60, 30) + " " + " ".join(part[5:25]).upper() + ", " + prose(61, 30)), (31, " ".join(part[:12])),
        (32, "x seven-bright clouds y"), (33, prose(62, 900) + " " + items[1][1]), (34, items[6][1])]
    windows = collections.defaultdict(set)
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 12) if w else 0):
            windows[tuple(w[i:i + 13])].add(item)
    got = decontamination.find_contamination(table(spark, rows), benchmark, block_words=block_words).collect()
    assert len(got) == len(rows)
    for (_, text), r in zip(rows, got, strict=True):
        w, hit, found = words(text), set(), set()
        for n in {len(x) for x in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[tuple(w[i:i + n])]
        assert (r.n_words, r.n_hit, r.items) == (len(w), len(hit), sorted(str(x) for x in found - {None}))
        assert r.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(w))
        assert [x for s in r.spans for x in words(text[s.start:s.end])] == [w[i] for i in sorted(hit)]
    clean = decontamination.drop_contaminated(table(spark, rows), benchmark)
    assert clean.columns == table(spark, []).columns and clean.count() == sum(not r.contaminated for r in got)


def test_every_token_is_packed_once(spark, odd_rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.word_tokenizer())
    rows = [r for r in odd_rows if r[0] not in (5, 7, None)] + [(40 + i, prose(i, 10 * i * i)) for i in range(20)] + [
        (80, "It's THE dog's \"own\" (well-known) café… naïve é x2y 3.14 <|endoftext|>"), (81, prose(81, 3000))]
    pieces = packing.sequence_pieces(packing.pack_documents(table(spark, rows).repartition(3), packing.word_tokenizer(), open_windows=4)).collect()
    of_doc, of_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for p in pieces:
        of_doc[p.doc_id].append(p)
        of_sequence[p.sequence_id].append(p)
    tokenizer.encode_special_tokens = True
    for doc, text in rows:
        ids, at = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], 0
        for p in sorted(of_doc[doc], key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids))
            at += p.length
            assert p.ids_crc32 == zlib.crc32(np.array(ids[p.start:at], "<u4").tobytes())
        assert at == len(ids)
    for own in of_sequence.values():
        ends = list(itertools.accumulate((p.length for p in sorted(own, key=lambda p: p.offset)), initial=0))
        assert [p.offset for p in sorted(own, key=lambda p: p.offset)] == ends[:-1] and ends[-1] <= 2048
    assert packing.pack_documents(table(spark, []), packing.word_tokenizer()).count() == 0
    assert packing.sequence_pieces(packing.pack_documents(table(spark, odd_rows[5:8]), packing.word_tokenizer())).count() >= 3


def test_license_notices_are_found_anywhere(spark, odd_rows):
    notices = [(name, text) for name, texts in license_scan.NOTICES.items() for text in texts]
    rows = [(i, f"{prose(i, 7 * i)} {text.upper()} {prose(i + 50, 40)}") for i, (_, text) in enumerate(notices)]
    got = license_scan.scan_licenses(table(spark, rows)).collect()
    assert [r.licenses for r in got] == [[name] for name, _ in notices]
    for (_, text), r in zip(rows, got, strict=True):
        m = r.matches[0]
        assert words(text)[m.first_word:m.last_word + 1] == words(notices[r.doc_id][1])
    changed = notices[2][1].replace("Permission", "Leave")
    assert license_scan.scan_licenses(table(spark, [(1, changed)])).first().licenses == ["MIT"]
    assert not any(r.licenses for r in license_scan.scan_licenses(table(spark, odd_rows)).collect())


def test_one_word_decides_the_license(spark):
    texts = {f"This work is licensed under the GNU General Public License, version {v}.": [f"GPL-{v}.0"] if v > 1 else [] for v in (1, 2, 3)}
    got = license_scan.scan_licenses(table(spark, list(enumerate(texts)))).collect()
    assert [r.licenses for r in got] == list(texts.values())


def test_licenses_in_the_words_of_their_users(spark):
    # invented sentences around the usual wording of each license
    gnu = "This library is free software; you can redistribute it and/or modify it under the terms of the GNU {} General Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    texts = {
        gnu.format("Lesser", "2.1"): "LGPL-2.1", gnu.format("Lesser", "3"): "LGPL-3.0", gnu.format("Affero", "3"): "AGPL-3.0", gnu.format("", "2"): "GPL-2.0",
        "Copyright 2020 A. Person. Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.": "ISC",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.": "CC0-1.0",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy it.": "Unlicense",
        "This page is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.": "CC-BY-NC-SA-4.0",
        "Photos are licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.": "CC-BY-SA-3.0",
        "Text is licensed under a Creative Commons Attribution 3.0 United States License.": "CC-BY-3.0",
    }
    got = license_scan.scan_licenses(table(spark, list(enumerate(texts)))).collect()
    assert [r.licenses for r in got] == [[name] for name in texts.values()]


def test_classifier_on_unseen_documents(spark, odd_rows):
    def text(i):
        junk = prose(i, 60)
        return junk if i % 2 else junk.replace(" ", "### ") if i % 4 else " ".join(w for w in junk.split()[:20] for _ in range(4))

    docs = table(spark, [(i, text(i)) for i in range(400)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(300, None)], "doc_id long, quality int")
    model = quality_classifier.fit_quality_model(docs, labels, docs_per_label=100, epochs=6)
    got = {r.doc_id: r.score for r in quality_classifier.score_quality(docs, model).collect()}
    assert sum((got[i] >= 0.5) == bool(i % 2) for i in range(300, 400)) >= 97
    assert all(0 <= r.score <= 1 for r in quality_classifier.score_quality(table(spark, odd_rows), model).collect())
    one_label = quality_classifier.fit_quality_model(docs, labels.where("quality = 1"))
    assert one_label.score(b"any") > 0.9
    assert quality_classifier.fit_quality_model(docs, labels.where("false")).score(None) == 0.5


def test_odd_table_keeps_every_row(spark):
    """All operators over the copy of the tables with nulls and repeated rows."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    n = spark.read.parquet(f"{folder}/documents.parquet").count()
    for job in (quality_rules.document_quality, language_id.document_languages, near_duplicates.near_duplicate_documents,
                decontamination.document_contamination, license_scan.document_licenses):
        assert job(spark, folder).count() == n
