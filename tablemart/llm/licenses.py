"""License texts inside documents, with how much of each is there and where."""

from __future__ import annotations

import re
from bisect import bisect, bisect_left
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemart.llm.alignment import Alignment, bridge
from tablemart.llm.tokens import CodeFilter, Tokens, characters_before, lower_bytes, ngram_codes, text_slices, tokenize, tokenize_text

def _header(work: str, name: str, version: str) -> str:
    return (
        f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} "
        f"as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version"
    )


# Notices by which texts state their license, by SPDX identifier.  Several
# wordings of one license are separate entries.
NOTICES: tuple[tuple[str, str], ...] = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction, including without limitation the rights to use, "
        "copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    (
        "GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or any later version",
    ),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    (
        "BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met",
    ),
    ("GPL-2.0", _header("program", "General Public License", "2")),
    ("GPL-3.0", _header("program", "General Public License", "3")),
    ("LGPL-2.1", _header("library", "Lesser General Public License", "2.1")),
    ("LGPL-3.0", _header("library", "Lesser General Public License", "3")),
    ("AGPL-3.0", _header("program", "Affero General Public License", "3")),
    ("CC0-1.0", "Released under CC0 1.0 Universal"),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0"),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0"),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0"),
)
_FILES = {p.stem: p.read_text("utf-8") for p in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))}
# Whole texts (of the Unlicense, its grant); the name of each file is the identifier.
# The AGPL is the GPL under another name, but for its preamble and one section.
TEXTS = (*_FILES.items(), ("AGPL-3.0", re.sub(r"(?i)\bGNU\s+General\s+Public", "GNU Affero General Public", _FILES["GPL-3.0"])))
# Identifiers that source files name in a tag.
TAGGED = (
    "0BSD", "AGPL-3.0", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSL-1.0", "CC-BY-4.0", "CC-BY-SA-4.0", "CC0-1.0", "EPL-2.0",
    "GPL-2.0", "GPL-3.0", "ISC", "LGPL-2.1", "LGPL-3.0", "MIT", "MIT-0", "MPL-2.0", "Unlicense", "Zlib",
)
TAGS = tuple((name, f"SPDX-License-Identifier: {name}") for name in TAGGED)
# Names and versions that tell licenses of like wording apart.  Those among the
# first words of a template must stand unchanged in a match.
TELLING = (
    "Apache License", "MIT License", "Mozilla Public License", "GNU General Public License", "GNU Lesser General Public License",
    "GNU Affero General Public License", "version 2", "version 2.0", "version 2.1", "version 3", "v. 2.0",
    "BY 4.0", "BY-SA 4.0", "BY-NC 4.0", "BY-ND 4.0", "BY-NC-SA 4.0", "BY-NC-ND 4.0",
    *(tag for _, tag in TAGS),
)
_FIRST_TOKENS = 60

NGRAM = 3  # tokens in a fingerprint
WINDOW = 2  # of so many fingerprints in a row at least one is kept
MIN_COVERAGE = 0.8


def winnow(codes: np.ndarray, n: int = NGRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Positions and values of the smallest n-gram codes of all windows.

    Equal runs of ``n + window - 1`` tokens always share one of them.
    """
    grams = ngram_codes(codes, n)
    if len(grams) <= window:
        at = np.array([int(grams.argmin())] if len(grams) else [], np.int64)
        return at, grams[at]
    lowest = np.lib.stride_tricks.sliding_window_view(grams, window)
    at = np.unique(np.arange(len(lowest)) + lowest.argmin(axis=1))
    return at, grams[at]


def _holds(codes: np.ndarray, phrase: np.ndarray) -> bool:
    n = len(phrase)
    return len(codes) >= n and bool((np.lib.stride_tricks.sliding_window_view(codes, n) == phrase).all(axis=1).any())


def _longest_rise(values: list[int]) -> list[int]:
    """Positions of a longest strictly ascending subsequence."""
    ends: list[int] = []  # smallest last value of a rise of each length
    last: list[int] = []
    before = [-1] * len(values)
    for i, value in enumerate(values):
        length = bisect_left(ends, value)
        before[i] = last[length - 1] if length else -1
        ends[length : length + 1] = [value]
        last[length : length + 1] = [i]
    rise, i = [], last[-1] if last else -1
    while i >= 0:
        rise.append(i)
        i = before[i]
    return rise[::-1]


def _chained(pattern: np.ndarray, text: np.ndarray, places: np.ndarray, offsets: np.ndarray, band: int) -> Alignment:
    """Alignment through shared fingerprints: ``text[places]`` is ``pattern[offsets]``.

    The longest chain in which both ascend is taken as it is; only what lies
    between, before and behind its links is compared token by token.
    """
    order = np.argsort(places, kind="stable")
    chain = order[_longest_rise(offsets[order].tolist())]
    places, offsets = places[chain].tolist(), offsets[chain].tolist()
    head = text[max(0, places[0] - offsets[0] - band) : places[0]]
    parts = [bridge(pattern[: offsets[0]][::-1], head[::-1], open_end=True)]
    for at, offset, next_at, next_offset in zip(places, offsets, places[1:], offsets[1:]):
        if next_at - at > 1 or next_offset - offset > 1:
            parts.append(bridge(pattern[offset + 1 : next_offset], text[at + 1 : next_at]))
    tail = pattern[offsets[-1] + 1 :]
    parts.append(bridge(tail, text[places[-1] + 1 : places[-1] + 1 + len(tail) + band], open_end=True))
    distance = sum(p[0] for p in parts)
    matched = len(chain) + sum(p[1] for p in parts)
    return Alignment(distance, matched, places[0] - parts[0][2], places[-1] + 1 + parts[-1][2])


class TemplateIndex:
    """Inverted index from fingerprints to places in the templates."""

    def __init__(self, templates: list[str], min_coverage: float = MIN_COVERAGE):
        self.templates = [tokenize_text(t).codes for t in templates]
        self.lengths = np.array([len(t) for t in self.templates], np.int64)
        self.min_coverage = min_coverage
        phrases = [tokenize_text(t).codes for t in TELLING]
        self.telling = [[p for p in phrases if _holds(codes[:_FIRST_TOKENS], p)] for codes in self.templates]
        grams, numbers, offsets = [], [], []
        for number, codes in enumerate(self.templates):
            at, found = winnow(codes)
            # What a template repeats says little about the place in it.
            found, first, count = np.unique(found, return_index=True, return_counts=True)
            grams.append(found[count == 1])
            offsets.append(at[first[count == 1]])
            numbers.append(np.full(len(grams[-1]), number))
        # Single edits that cost a match all the tokens it may lack still leave it so many fingerprints.
        share = max(0.0, 4 * min_coverage - 3) / 4
        self.needed = [max(1, int(share * len(g))) for g in grams]
        grams = np.concatenate([np.zeros(0, np.uint64), *grams])
        order = np.argsort(grams, kind="stable")
        self.grams = grams[order]
        self.numbers = np.concatenate([np.zeros(0, np.int64), *numbers])[order]
        self.offsets = np.concatenate([np.zeros(0, np.int64), *offsets])[order]
        self.known = CodeFilter(self.grams)

    def search(self, tokens: Tokens) -> list[tuple[int, int, int, int, float, int]]:
        """Row, template, first and last+1 token, coverage and edit distance of
        each match; of overlapping ones in a row, that with most matched tokens."""
        at, grams = winnow(tokens.codes)
        hits = self.known.positions(grams)
        first = np.searchsorted(self.grams, grams[hits], "left")
        count = np.searchsorted(self.grams, grams[hits], "right") - first
        place = np.repeat(at[hits], count)
        entry = np.repeat(first, count) + np.arange(len(place)) - np.repeat(np.cumsum(count) - count, count)
        number, offset = self.numbers[entry], self.offsets[entry]
        row = np.searchsorted(tokens.rows, place, side="right") - 1
        # A row too short for a template doesn't hold it, and no fingerprint spans two rows.
        fits = (np.diff(tokens.rows)[row] >= self.min_coverage * self.lengths[number]) & (place + NGRAM <= tokens.rows[row + 1])
        place, number, offset, row = (x[fits] for x in (place, number, offset, row))
        order = np.lexsort((place - offset, number, row))
        place, number, offset, row = (x[order] for x in (place, number, offset, row))
        edges = np.flatnonzero(np.diff(row) | np.diff(number)) + 1 if len(row) else []
        found: dict[int, list[tuple[int, int, int, int, int]]] = {}
        for group in np.split(np.arange(len(row)), edges):
            if not len(group) or len(group) < self.needed[number[group[0]]]:
                continue
            r, template = int(row[group[0]]), int(number[group[0]])
            begin = int(tokens.rows[r])
            codes = tokens.codes[begin : int(tokens.rows[r + 1])]
            for m in self._matches(template, codes, place[group] - begin, offset[group]):
                found.setdefault(r, []).append((-m.matched, m.distance, template, m.start + begin, m.end + begin))
        out = []
        for r, matches in found.items():
            kept: list[tuple[int, int]] = []
            for matched, distance, template, a, b in sorted(matches):
                i = bisect(kept, (a, b))
                if (i == 0 or kept[i - 1][1] <= a) and (i == len(kept) or b <= kept[i][0]):
                    kept.insert(i, (a, b))
                    out.append((r, template, a, b, -matched / len(self.templates[template]), distance))
        return out

    def _matches(self, template: int, text: np.ndarray, places: np.ndarray, offsets: np.ndarray) -> Iterator[Alignment]:
        """Matches of one template in one text, from shared fingerprints in order of their diagonals."""
        pattern = self.templates[template]
        # Most texts lack too many of a template's tokens to hold it.
        if np.isin(pattern, text).mean() < self.min_coverage:
            return
        band = 2 + len(pattern) // 10
        diagonals = places - offsets
        low = np.searchsorted(diagonals, diagonals - band, "left")
        high = np.searchsorted(diagonals, diagonals + band, "right")
        taken = np.zeros(len(diagonals), bool)
        for peak in np.argsort(low - high, kind="stable").tolist():
            near = slice(low[peak], high[peak])
            if near.stop - near.start < self.needed[template]:
                return
            if taken[peak]:
                continue
            taken[near] = True
            best = _chained(pattern, text, places[near], offsets[near], band)
            opening = text[best.start : min(best.end, best.start + _FIRST_TOKENS + band)]
            if best.matched >= self.min_coverage * len(pattern) and all(_holds(opening, p) for p in self.telling[template]):
                yield best


def find_licenses(
    docs: DataFrame,
    templates: tuple[tuple[str, str], ...] | Mapping[str, str] = NOTICES + TAGS + TEXTS,
    text: str = "text",
    doc_id: str = "doc_id",
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """License texts in documents: doc_id, license, coverage (share of the
    template's tokens found in order), distance (token edits), start and end
    (code points, end exclusive).

    Documents without a license text, empty and NULL ones give no row; repeated
    documents give the same rows each.  Of overlapping matches the one with the
    most tokens is returned, ties by fewer edits, then by order of templates.
    Templates are a short list that every task holds.  Other columns are not
    read.
    """
    named = list(templates.items() if isinstance(templates, Mapping) else templates)
    index = TemplateIndex([t for _, t in named], min_coverage)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    names = ["doc_id", "license", "coverage", "distance", "start", "end"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                data, offsets = lower_bytes(part.column("text"))
                tokens = tokenize(data, offsets)
                hits = index.search(tokens)
                if not hits:
                    continue
                spans = [
                    characters_before(data, int(offsets[row]), np.array([tokens.starts[a], tokens.ends[b - 1]])).tolist()
                    for row, _, a, b, _, _ in hits
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").take(pa.array([h[0] for h in hits])),
                        pa.array([named[h[1]][0] for h in hits]),
                        pa.array([h[4] for h in hits], pa.float64()),
                        pa.array([h[5] for h in hits], pa.int32()),
                        pa.array([s[0] for s in spans], pa.int64()),
                        pa.array([s[1] for s in spans], pa.int64()),
                    ],
                    names,
                )

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, license string, coverage double, distance int, start bigint, end bigint")
