"""Find licence notices by the Dice coefficient of their word bigrams.

Each line, and each text as a whole, is compared with the templates after case
and punctuation are dropped. With ``a`` and ``b`` different bigrams two texts can reach a
coefficient ``t`` only if neither count exceeds the other by more than
``(2 - t) / t``, so most lines are ruled out by their number of words. Notices wrapped over
lines or inside a longer line are found in windows that start and end with a template's bigrams.
Documents are scanned in place; only the few templates travel.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.llm import text as tx

MIN_DICE = 0.8

# Public licence notices as they are commonly written, by SPDX identifier.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
]


def _bigrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bigram hashes of all rows and the row of each."""
    found = tx.words(data, offsets)
    grams, whole = tx.shingles(found.hash, found.row, 2)
    return grams[whole], found.row[: len(grams)][whole]


def scan_licences(
    docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, doc_id: str = "doc_id", text: str = "text", min_dice: float = MIN_DICE
) -> DataFrame:
    """The licence notices in each document, one row for each line, text or part of a text that matches.

    Returns ``doc_id``, ``licence``, ``dice`` and ``line`` (from 1, where a part starts; 0 when only
    the whole text matches). Parts don't overlap each other or a line that matches; the longest notice counts. The most similar template counts, of equals the first.
    Null and empty texts, and lines of one word, match nothing. Repeated rows are reported each.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    names = [name for name, _ in templates]
    grams, owner = _bigrams(*tx.utf8(pa.array([t for _, t in templates], pa.string())))
    sets = [set(grams[owner == i].tolist()) for i in range(len(templates))]
    sizes = [len(s) for s in sets if s]
    spread = (2 - min_dice) / min_dice
    known = np.unique(grams)
    schema = docs.select("doc_id").schema.add("licence", "string").add("dice", "double").add("line", "integer")

    def best(found: np.ndarray) -> tuple[float, int]:
        own = set(found.tolist())
        rated = [(2 * len(own & s) / (len(own) + len(s)), -i) for i, s in enumerate(sets) if s and len(own) <= spread * len(s) and len(s) <= spread * len(own)]
        dice, i = max(rated, default=(0.0, 0))
        return dice, -i

    def matches(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, float, int]]:
        found, row = _bigrams(data, offsets)
        count = np.bincount(row, minlength=len(offsets) - 1)
        hits = np.bincount(row, known[np.minimum(np.searchsorted(known, found), len(known) - 1)] == found, len(count)) if len(known) else count * 0
        ends = np.cumsum(count)
        # Repeated bigrams only make a text longer, so its number of bigrams bounds the size from below alone.
        for i in np.flatnonzero((count * spread >= min(sizes, default=np.inf)) & (hits * spread >= min(sizes, default=0) * min_dice)):
            dice, which = best(found[ends[i] - count[i] : ends[i]])
            if dice >= min_dice:
                yield int(i), dice, which

    def parts(data: np.ndarray, offsets: np.ndarray, matched: list[tuple[int, int]]) -> Iterator[tuple[int, int, float, int]]:
        """Row, first byte, coefficient and template of the notices outside the ``matched`` bytes."""
        words = tx.words(data, offsets)
        grams, whole = tx.shingles(words.hash, words.row, 2)
        if not len(grams) or not len(known):
            return
        taken = np.zeros(len(words.start), bool)
        for start, stop in matched:
            taken[slice(*np.searchsorted(words.start, (start, stop)))] = True
        hits = np.flatnonzero(whole & ~taken[:-1] & ~taken[1:] & (known[np.minimum(np.searchsorted(known, grams), len(known) - 1)] == grams))
        found = []
        for i, own in enumerate(sets):
            # A window needs this many of the template's bigrams, and more bigrams than ``most`` are too many.
            least, most = math.ceil(len(own) / spread - 1e-9), int(spread * len(own) + 1e-9)
            hit = hits[np.isin(grams[hits], list(own))] if own else hits[:0]
            if len(hit) < max(least, 1):
                continue
            first, last = hit[: len(hit) - least + 1], hit[least - 1 :]
            for start in first[(last - first < most) & (words.row[first] == words.row[last])].tolist():
                seen: set[int] = set()
                both, best = 0, (0.0, 0, 0)
                for at in range(start, min(start + most, len(grams))):
                    if not whole[at] or taken[at] or taken[at + 1]:
                        break
                    gram = int(grams[at])
                    both += gram in own and gram not in seen
                    seen.add(gram)
                    best = max(best, (2 * both / (len(seen) + len(own)), both, at))
                if best[0] >= min_dice:
                    found.append((-best[1], -best[0], i, start, best[2] + 2))
        for _, dice, i, start, stop in sorted(found):
            if not taken[start:stop].any():
                taken[start:stop] = True
                yield int(words.row[start]), int(words.start[start]), -dice, i

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.blocks(batches, "text"):
            data, offsets = tx.utf8(batch.column("text"))
            lines = np.unique(np.concatenate([offsets, np.flatnonzero(data == 10) + 1]))
            row_of = np.searchsorted(offsets, lines[:-1], "right") - 1
            first = np.searchsorted(row_of, row_of)
            alike = list(matches(data, lines))
            out = [(int(row_of[i]), names[which], dice, int(i - first[i]) + 1) for i, dice, which in alike]
            matched = {row for row, *_ in out}
            texts = [(i, names[which], dice, 0) for i, dice, which in matches(data, offsets) if i not in matched]
            spans = [(int(lines[i]), int(lines[i + 1])) for i, *_ in alike] + [(int(offsets[i]), int(offsets[i + 1])) for i, *_ in texts]
            out += texts
            for row, start, dice, which in parts(data, offsets, spans):
                i = int(np.searchsorted(lines, start, "right")) - 1
                out.append((row, names[which], dice, int(i - first[i]) + 1))
            rows, licence, dice, line = zip(*out) if out else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(licence, pa.string()), pa.array(dice, pa.float64()), pa.array(line, pa.int32())],
                schema.names,
            )

    return docs.mapInArrow(scan, schema)
