"""License notices in documents: which, how complete, and where.

The notices are few, so they travel with the job. Documents are matched against
them where they lie; nothing is shuffled. Winnowed fingerprints of the notices in
an inverted index say which notice may begin where in a text. An alignment in a band
around that place then tells how much of the notice is there, and its span.

A match may lack a share of the notice's words. However they are spread, some words in
a row stay, also with another word put between them, and shingles are short enough
that one in the index lies among those. Many words put in between can hide a short notice.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import cached_property
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxarchive.llm.tasks import map_batches

#: Notices as they appear in files and web pages, by license.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 header": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
    "compliance with the License. You may obtain a copy of the License at",
    "MIT": "Released under the MIT License.",
    "MIT text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights "
    "to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL header": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
    "Public License as published by the Free Software Foundation",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "LGPL header": "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General "
    "Public License as published by the Free Software Foundation",
    "AGPL header": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
    "Public License as published by the Free Software Foundation",
}

#: How short notices name a license.
TITLES = {
    "MIT": "the MIT License", "BSD": "the BSD License", "ISC": "the ISC License", "Apache-2.0": "the Apache License, Version 2.0",
    "GPL-2.0": "the GNU General Public License, version 2", "GPL-3.0": "the GNU General Public License, version 3",
    "LGPL-2.1": "the GNU Lesser General Public License, version 2.1", "LGPL-3.0": "the GNU Lesser General Public License, version 3",
    "AGPL-3.0": "the GNU Affero General Public License, version 3", "MPL-2.0": "the Mozilla Public License, version 2.0",
    "EPL-1.0": "the Eclipse Public License, version 1.0", "EPL-2.0": "the Eclipse Public License, version 2.0",
    "CC0-1.0": "the Creative Commons CC0 1.0 Universal License",
}
COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

#: Reported for a notice that fits several licenses equally well, such as one with a name that is not known.
UNKNOWN = "unknown"


def templates() -> list[tuple[str, str]]:
    """All known notices as ``(license, text)``: headers, short notices and whole license texts."""
    found = [*NOTICES.items(), ("LGPL header", NOTICES["GPL header"].replace("GNU", "GNU Lesser"))]
    for name, title in TITLES.items():
        found += [(name, f"{start} {title}") for start in ("Released under", "Licensed under", "This work is licensed under")]
    for short, long in COMMONS.items():
        for version, scope in (("3.0", "Unported"), ("4.0", "International")):
            name = f"CC-{short}-{version}"
            found += [(name, f"Licensed under CC {short} {version}"), (name, f"Creative Commons {long} {version} {scope} Public License"),
                      (name, f"This work is licensed under a Creative Commons {long} {version} {scope} License")]
    return found + [(path.stem, path.read_text("utf-8")) for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))]


_WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")

class Notice:
    """The words of one notice, and what finding at least the share ``least`` of them in order takes."""

    def __init__(self, name: str, text: str, least: float):
        self.name, self.words = name, _WORD.findall(text.lower())
        self.need = max(1, math.ceil(least * len(self.words) - 1e-9))
        self.spare = len(self.words) - self.need
        self.drift = max(8, len(self.words) // 4)  # how many words may be put between the notice's own
        self.reach = len(self.words) + self.drift
        self.counts = Counter(self.words)

    def fingerprints(self) -> dict[tuple[str, ...], list[int]]:
        """Winnowed shingles and where they begin: one of every ``row`` words that can stay in a row is among them."""
        row = math.ceil(self.need / (self.spare + 2))
        size = min(row, 2 if row < 4 else 3)
        shingles = list(zip(*(self.words[i:] for i in range(size))))
        hashes = [zlib.crc32(" ".join(shingle).encode()) for shingle in shingles]
        window = row - size + 1
        chosen = {min(range(i, i + window), key=lambda at: (hashes[at], -at)) for i in range(len(shingles) - window + 1)}
        places = defaultdict(list)
        for at in sorted(chosen):
            places[shingles[at]].append(at)
        return places

    def _masks(self, words: list[str]) -> dict[str, int]:
        places = defaultdict(list)
        for i, word in enumerate(words):
            places[word].append(i)
        return {word: sum(1 << i for i in at) for word, at in places.items()}

    @cached_property
    def forward(self) -> dict[str, int]:
        return self._masks(self.words)

    @cached_property
    def backward(self) -> dict[str, int]:
        return self._masks(self.words[::-1])

    def possible(self, words: set[str]) -> bool:
        """Whether a text with these distinct words can hold enough of the notice."""
        return len(self.counts.keys() - words) <= self.spare and sum(n for word, n in self.counts.items() if word not in words) <= self.spare


class NoticeIndex:
    """Notices by their fingerprints."""

    def __init__(self, notices: Iterable[tuple[str, str]], least: float = 0.8):
        self.notices = [notice for name, text in notices if (notice := Notice(name, text, least)).words]
        self.places: dict[int, dict[tuple[str, ...], list[tuple[int, int]]]] = defaultdict(lambda: defaultdict(list))
        for k, notice in enumerate(self.notices):
            for shingle, starts in notice.fingerprints().items():
                self.places[len(shingle)][shingle] += [(k, at) for at in starts]

    def candidates(self, words: list[str]) -> dict[int, set[int]]:
        """For each notice that may be in the text, the word numbers at which it may begin, to the nearest multiple of its drift."""
        begins, distinct, possible = defaultdict(set), set(words), {}
        for size, places in self.places.items():
            shingles = zip(*(words[i:] for i in range(size)))
            for at, shingle in [hit for hit in enumerate(shingles) if hit[1] in places]:
                for k, start in places[shingle]:
                    if k not in possible:
                        possible[k] = self.notices[k].possible(distinct)
                    if possible[k]:
                        drift = self.notices[k].drift
                        begins[k].add(round((at - start) / drift) * drift)
        return begins


def common_lengths(masks: dict[str, int], size: int, words: Iterable[tuple[int, int, str]], width: int) -> Iterator[tuple[int, int]]:
    """``(position, length)`` of the longest common subsequence of a notice and the words up to each position.

    ``words`` have a position, the notice's word expected there, and the word. It
    matches only words at most ``width`` from the expected one. One bit per word of
    the notice, zero where the length grows (Hyyrö's bit-parallel recurrence).
    """
    full = state = (1 << size) - 1
    band = (1 << 2 * width + 1) - 1
    for at, expected, word in words:
        low = expected - width
        if mask := masks.get(word, 0) & (band << low if low > 0 else band >> -low):
            both = state & mask
            state = ((state + both) | (state - both)) & full
            yield at, size - state.bit_count()


def find_near(notice: Notice, words: list[str], begin: int, width: int) -> Iterator[tuple[int, int, int]]:
    """``(matched words, first, last)`` of each place that holds enough of the notice, aligned in a band.

    The band holds the alignments in which each word lies at most ``width`` words from
    where it would be if the notice began at word ``begin`` and had no gaps.
    A matched word counts three, and each word of the span costs one; the best
    end is taken, then the best start for it.
    """
    size = len(notice.words)
    low, high = max(0, begin - width), min(len(words), begin + size + width)
    parts = [(low, high, low)]
    while parts:
        low, high, earliest = parts.pop()  # only ends from ``earliest`` on are left to look at
        if high - max(low, earliest) < 1 or high - low < notice.need:
            continue
        here = common_lengths(notice.forward, size, ((i, i - begin, words[i]) for i in range(low, high)), width)
        ends = [(at - 3 * n, at) for at, n in here if n >= notice.need and at >= earliest]
        if not ends:
            continue
        last = min(ends)[1]
        back = range(last, max(low, last - notice.reach + 1) - 1, -1)
        lengths = list(common_lengths(notice.backward, size, ((i, size - 1 - i + begin, words[i]) for i in back), width))
        starts = [(-at - 3 * n, -at, n) for at, n in lengths if n >= notice.need]
        if starts:
            _, first, matched = min(starts)
            yield matched, -first, last
            parts += [(low, -first, earliest), (last + 1, high, last + 1)]
        else:  # too far apart to be one notice; an end one word off can match only one word more
            step = notice.need - lengths[-1][1]
            parts += [(low, last - step + 1, earliest), (max(low, last + step - notice.reach + 1), high, last + step)]


def find_notices(text: str, index: NoticeIndex) -> list[tuple[str, float, int, int]]:
    """``(license, coverage, start, end)`` of each notice in a text, by position.

    ``start`` and ``end`` are code points. Of overlapping matches the one stays
    that has most matched words after those unmatched on either side are taken off.
    """
    spots = [m.span() for m in _WORD.finditer(text)]
    words = [text[a:b].lower() for a, b in spots]
    notices, matches = index.notices, set()
    for k, begins in index.candidates(words).items():
        notice = notices[k]
        for begin in begins:
            matches |= {(3 * n - len(notice.words) - (b - a + 1), n, a, b, k) for n, a, b in find_near(notice, words, begin, 2 * notice.drift)}
    kept: list[tuple[int, int, str, float]] = []
    ranked = sorted(matches, key=lambda m: (-m[0], m[2], m[3], m[4]))
    for score, n, a, b, k in ranked:
        if all(b < other[0] or a > other[1] for other in kept):
            names = {notices[m[4]].name for m in ranked if m[0] == score and m[2] <= b and m[3] >= a}
            kept.append((a, b, notices[k].name if len(names) == 1 else UNKNOWN, n / len(notices[k].words)))
    return [(name, coverage, spots[a][0], spots[b][1]) for a, b, name, coverage in sorted(kept)]


def scan_licenses(
    docs: DataFrame, notices: Iterable[tuple[str, str]] | None = None, doc_id: str = "doc_id", text: str = "text", least: float = 0.8
) -> DataFrame:
    """One row per license notice in a document: ``doc_id, license, coverage, start, end``.

    ``notices`` are pairs of a license and its text, by default :func:`templates`.
    A notice counts if at least the share ``least`` of its words is there in order;
    ``coverage`` is that share, ``start`` and ``end`` bound the notice in code
    points. NULL and empty texts have no notices; a repeated row reports its own.
    """
    index = NoticeIndex(templates() if notices is None else notices, least)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (i, *match)
                for i, text in enumerate(batch.column(1).to_pylist())
                for match in find_notices(text, index)
            ]
            at, names, coverage, start, end = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at, pa.int64())), pa.array(names, pa.string()), pa.array(coverage, pa.float64()),
                 pa.array(start, pa.int64()), pa.array(end, pa.int64())], ["doc_id", "license", "coverage", "start", "end"])

    rows = docs.where(F.col(text).isNotNull()).select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return map_batches(rows, scan, f"doc_id {kind}, license string, coverage double, start long, end long")
