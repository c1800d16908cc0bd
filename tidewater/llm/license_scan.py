"""Find license texts by winnowed fingerprints and banded alignment.

Each template leaves the smallest hash of every few word runs as a fingerprint in an
inverted index. Runs of a document that are in the index point to templates and to
where they would begin. There, the template is aligned with the document within a
narrow band, which allows for changed, missing and added words.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidewater.llm.words import by_size, byte_table, hash_words, shingles

# License notices by SPDX identifier: the sentences that projects put in their files.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction, including without "
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies "
            "of the Software, and to permit persons to whom the Software is furnished to do so"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the "
                   "License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, "
                   "either express or implied."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of "
                         "the GNU General Public License as published by the Free Software Foundation, either "
                         "version 3 of the License, or (at your option) any later version."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
]
RUN, WINDOW, BAND, COVERED = 3, 2, 4, 0.8
_TABLE = byte_table(separators=string.punctuation.encode())
_WORD = re.compile(f"[^\\x20\\x09-\\x0D{re.escape(string.punctuation)}]+")


def winnow(hashes: np.ndarray, window: int = WINDOW) -> list[int]:
    """Places of the smallest hash (the last of equal ones) in every ``window`` hashes in a row."""
    size = min(window, len(hashes))
    return sorted({i + size - 1 - int(np.argmin(hashes[i:i + size][::-1])) for i in range(len(hashes) - size + 1)
                   if size})


def align(template: list[int], words: list[int], start: int, band: int = BAND) -> list[tuple[int, int]]:
    """Matched ``(template word, document word)`` places of the best alignment within ``band`` of ``start``.

    Word ``i`` of the template is compared with document words ``start + i - band`` to ``start + i + band``.
    """
    width = 2 * band + 1
    best = [[0] * (width + 2) for _ in range(len(template) + 1)]
    for i in range(len(template) - 1, -1, -1):
        for d in range(width - 1, -1, -1):
            at = start + i + d - band
            same = 0 <= at < len(words) and words[at] == template[i]
            best[i][d] = best[i + 1][d] + 1 if same else max(best[i + 1][d - 1] if d else 0, best[i][d + 1])
    i = d = 0
    found = []
    while i < len(template) and d < width:
        at = start + i + d - band
        if 0 <= at < len(words) and words[at] == template[i]:
            found.append((i, at))
            i += 1
        elif d and best[i + 1][d - 1] >= best[i][d + 1]:
            i, d = i + 1, d - 1
        elif not d and best[i][d + 1] == 0:
            i += 1
        else:
            d += 1
    return found


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, covered: float = COVERED) -> DataFrame:
    """License notices in every whole ``text``: ``doc_id, license, template, coverage, start, end``.

    A row for each place where at least ``covered`` of a template's words are found in
    order; of overlapping finds the one with the most words stays. ``template`` is its number in
    ``templates`` (license, text), ``start`` and ``end`` are code points. Case and punctuation don't
    count. Documents without a notice, null and empty texts have no row; repeated rows
    each have theirs; other columns are ignored.
    """
    hashed, ends = hash_words(pa.array([t for _, t in templates]), _TABLE)
    runs, run_ends = shingles(hashed, ends, RUN)
    index = defaultdict(list)
    for t in range(len(templates)):
        for at in winnow(runs[run_ends[t]:run_ends[t + 1]]):
            index[int(runs[run_ends[t] + at])].append((t, at))
    known = np.sort(np.array(list(index), np.uint64))
    words = [hashed[a:b].tolist() for a, b in zip(ends[:-1], ends[1:], strict=True)]

    def matches(text: str, own: list[int], hits: list[tuple[int, int]]) -> list[tuple]:
        starts = {(t, place - at) for place, run in hits for t, at in index[run]}
        found = []
        for t, start in starts:
            pairs = align(words[t], own, start)
            if len(pairs) >= covered * len(words[t]):
                found.append((len(pairs), pairs[0][1], pairs[-1][1], t))
        kept: list[tuple] = []
        for size, first, last, t in sorted(found, key=lambda f: (-f[0], f[2] - f[1], f[1:])):
            if all(last < k[1] or first > k[2] for k in kept):
                kept.append((size, first, last, t))
        places = [m.span() for m in _WORD.finditer(text)]
        return [(templates[t][0], t, size / len(words[t]), places[first][0], places[last][1])
                for size, first, last, t in sorted(kept, key=lambda k: k[1])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text"):
            hashes, offsets = hash_words(batch["text"], _TABLE)
            grams, gram_ends = shingles(hashes, offsets, RUN)
            places = np.minimum(np.searchsorted(known, grams), max(len(known) - 1, 0))
            hits = np.flatnonzero(known[places] == grams) if len(known) else np.empty(0, int)
            rows, found = [], []
            owners = np.searchsorted(gram_ends, hits, "right") - 1
            for i in np.unique(owners):
                own = [(int(h - gram_ends[i]), int(grams[h])) for h in hits[owners == i]]
                new = matches(batch["text"][int(i)].as_py(), hashes[offsets[i]:offsets[i + 1]].tolist(), own)
                found += new
                rows += [int(i)] * len(new)
            columns = list(zip(*found, strict=True)) or [()] * 5
            types = (pa.string(), pa.int32(), pa.float64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(rows, pa.int64())),
                 *[pa.array(c, t) for c, t in zip(columns, types, strict=True)]],
                ["doc_id", "license", "template", "coverage", "start", "end"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {dict(docs.dtypes)['doc_id']}, license string, template int, coverage double, "
             "start long, end long")
