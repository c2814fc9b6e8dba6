"""Finds license notices in texts by MinHash over overlapping windows.

A text is a series of runs of five words. Blocks of 2, 4, 8, ... runs each keep the least
value of 32 hash functions, and two neighbouring blocks are a window, so a notice always
lies within a window at most four times its length. Each hash is a band of one row: a whole
notice misses all of them once in 10,000 times. What a window retrieves is then verified: it must
hold at least four fifths of the notice's runs, and for every notice of another license a run
that the other lacks, so that one word such as the version decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from .common import each_text, read_table, shingle_hashes, word_hashes

#: Usual notices by SPDX license identifier.
NOTICES = {
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.",),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License",
    ),
    "GPL-2.0": (
        "This work is licensed under the GNU General Public License, version 2.",
        "it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License",
    ),
    "BSD": ("Redistribution and use in source and binary forms, with or without modification, are permitted",),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.", "licensed under a Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    "LGPL-2.0": ("it under the terms of the GNU Library General Public License as published by the Free Software Foundation; either version 2 of the License",),
    "LGPL-2.1": (
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        "it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License",
    ),
    "LGPL-3.0": (
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 3 of the License",
    ),
    "AGPL-3.0": (
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License",
    ),
    "GFDL-1.2": ("under the terms of the GNU Free Documentation License, Version 1.2",),
    "GFDL-1.3": ("under the terms of the GNU Free Documentation License, Version 1.3",),
    "ISC": (
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above",
    ),
    "0BSD": ("distribute this software for any purpose with or without fee is hereby granted. THE SOFTWARE IS PROVIDED",),
    "CC0-1.0": (
        "Licensed under CC0 1.0.",
        "has waived all copyright and related or neighboring rights to",
        "Creative Commons CC0 1.0 Universal",
    ),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",),
    "Apache-1.1": ("Licensed under the Apache Software License, Version 1.1.",),
    "MPL-1.1": ("The contents of this file are subject to the Mozilla Public License Version 1.1",),
    "CDDL-1.0": ("The contents of this file are subject to the terms of the Common Development and Distribution License",),
    "EPL-1.0": ("made available under the terms of the Eclipse Public License v1.0",),
    "EPL-2.0": ("made available under the terms of the Eclipse Public License 2.0", "made available under the terms of the Eclipse Public License v2.0"),
    "EUPL-1.2": ("Licensed under the EUPL, Version 1.2",),
    "BSL-1.0": ("Distributed under the Boost Software License, Version 1.0.",),
    "Zlib": ("In no event will the authors be held liable for any damages arising from the use of this software.",),
    "Artistic-2.0": ("under the terms of the Artistic License 2.0",),
    "OFL-1.1": ("licensed under the SIL Open Font License, Version 1.1.",),
}
for _code, _name in {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivs",
                     "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivs"}.items():
    for _version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        _long = f"{_name} {_version}" if _version < "4" else f"{_name.replace('NoDerivs', 'NoDerivatives')} 4.0 International License"
        NOTICES.setdefault(f"CC-{_code}-{_version}", (f"Licensed under CC {_code} {_version}.", f"licensed under a Creative Commons {_long}"))
HASHES = 32
FACTORS = np.random.default_rng(7).integers(1 << 62, 1 << 63, HASHES).astype(np.uint64) * np.uint64(2) + np.uint64(1)
#: Runs hashed at once.
SLICE = 1 << 13


def least_hashes(runs: np.ndarray, block: int) -> np.ndarray:
    """For each block of runs, the least value of every hash function; a last part block counts as one."""
    parts = []
    for at in range(0, len(runs), SLICE):
        values = ((runs[at:at + SLICE, None] * FACTORS) >> np.uint64(32)).astype(np.uint32)
        parts.append(np.minimum.reduceat(values, np.arange(0, len(values), block), axis=0))
    return np.concatenate(parts) if parts else np.zeros((0, HASHES), np.uint32)


class Notices:
    """Notices by the size of block that suits them, with a filter for hash values that none of them has."""

    def __init__(self, notices: dict[str, tuple[str, ...]]):
        self.levels: dict[int, list[tuple[str, np.ndarray, np.ndarray]]] = {}
        for name, texts in notices.items():
            for text in texts:
                runs = np.unique(shingle_hashes(word_hashes(text.encode())))
                block = 2
                while block + 1 < len(runs):
                    block *= 2
                self.levels.setdefault(block, []).append((name, runs, least_hashes(runs, len(runs))[0]))
        every = [(name, runs) for known in self.levels.values() for name, runs, _ in known]
        #: By the place of a notice in its level: the runs that tell it from each notice of another license that shares some.
        self.telling = {block: [[own for other, theirs in every if other != name and np.isin(runs, theirs).any()
                                 and len(own := np.setdiff1d(runs, theirs))] for name, runs, _ in known]
                        for block, known in self.levels.items()}
        self.filters = {}
        for block, known in self.levels.items():
            self.filters[block] = np.zeros(1 << 20, bool)
            self.filters[block][np.concatenate([least for _, _, least in known]) >> 12] = True

    def find(self, text: bytes | None, least_share: float) -> list[dict]:
        """The best match of each license: its share of the notice's runs and the words it spans."""
        runs = shingle_hashes(word_hashes(text))
        best: dict[str, dict] = {}
        size, blocks = 2, least_hashes(runs, 2)
        for block in sorted(self.levels) if len(runs) else []:
            while size < block:
                size *= 2
                blocks = np.minimum.reduceat(blocks, np.arange(0, len(blocks), 2), axis=0)
            windows = np.minimum(blocks, np.concatenate((blocks[1:], blocks[-1:])))
            likely = np.flatnonzero(self.filters[block][windows >> 12].any(axis=1))
            if not len(likely):
                continue
            found = windows[likely]
            for (name, wanted, least), telling in zip(self.levels[block], self.telling[block], strict=True):
                for i in likely[(found == least).any(axis=1)]:
                    own = runs[i * block:(i + 2) * block]
                    share = float(np.isin(wanted, own).mean())
                    if share >= least_share and share > best.get(name, {"share": 0})["share"] and all(np.isin(t, own).any() for t in telling):
                        at = i * block + np.flatnonzero(np.isin(own, wanted))
                        best[name] = {"license": name, "share": share, "first_word": int(at[0]), "last_word": int(at[-1]) + 4}
        return [best[k] for k in sorted(best)]


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  notices: dict[str, tuple[str, ...]] = NOTICES, least_share: float = 0.8) -> DataFrame:
    """One row per input row: the id, the ``licenses`` whose notices its text holds, and the best match of each.

    Case and punctuation don't count. Null and empty texts, and those of fewer than five
    words, have no license. Repeated rows and null ids are kept; other columns are not read.
    """
    match = pa.struct([("license", pa.string()), ("share", pa.float64()), ("first_word", pa.int64()), ("last_word", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Notices(notices)
        for batch in batches:
            found = [known.find(t, least_share) for t in each_text(batch.column(1))]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([[m["license"] for m in x] for x in found], pa.list_(pa.string())),
                pa.array(found, pa.list_(match))], [id_col, "licenses", "matches"])

    rows = docs.select(id_col, text_col)
    return rows.mapInArrow(run, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, licenses array<string>, "
                                "matches array<struct<license: string, share: double, first_word: long, last_word: long>>")


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """The license notices in every document."""
    return scan_licenses(read_table(spark, source_dir, "documents"))
