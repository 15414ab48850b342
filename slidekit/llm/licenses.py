"""Finds licence notices in texts by patience alignment with notice templates.

Words that occur once in the template and once in a stretch of text anchor the two.  The longest run of
anchors in the same order stays, and the gaps between them are aligned in the same way.  Coverage is the
share of the template's words that found a partner.  Words that tell licences apart, such as names and
version numbers, must find one whatever the coverage.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from dataclasses import dataclass
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W_0-9]+|[0-9]+(?:\.[0-9]+)*")

# Words that narrow a licence: a text that has one more or one fewer of them is under another licence.
NARROWING = frozenset(("nc", "nd", "sa", "noncommercial", "noderivatives", "noderivs", "sharealike", "affero",
                       "lesser"))
NAMES = frozenset(("apache", "mozilla", "gnu", "cc", "commons"))
# Longer templates are whole licences.  Only their titles name them: further on, they mention others.
_NOTICE_WORDS, _TITLE_WORDS = 100, 12


def _gnu_notices(name: str, version: str, program: str = "program") -> list[str]:
    return [
        f"This work is licensed under the GNU {name}, version {version}",
        f"This {program} is free software: you can redistribute it and/or modify it under the terms of the "
        f"GNU {name} as published by the Free Software Foundation, either version {version} of the License, "
        "or (at your option) any later version.",
        f"This {program} is free software; you can redistribute it and/or modify it under the terms of the "
        f"GNU {name} version {version} as published by the Free Software Foundation."]


def _commons_notices() -> dict[str, list[str]]:
    """Short and long notices of the six Creative Commons licences in all their versions."""
    terms = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
    return {f"CC-{kind}-{version}": [
        f"Licensed under CC {kind} {version}",
        f"This work is licensed under a Creative Commons {'-'.join(terms[k] for k in kind.split('-'))} "
        f"{version} {'International' if version == '4.0' else 'Unported'} License"]
        for kind in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0")}


# Public notices, file headers and permission grants, by SPDX identifier.
NOTICES = _commons_notices() | {
    "AGPL-3.0": [*_gnu_notices("Affero General Public License", "3"),
                 "GNU Affero General Public License Version 3, 19 November 2007"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                   "except in compliance with the License. You may obtain a copy of the License at"],
    "GPL-2.0": _gnu_notices("General Public License", "2"),
    "GPL-3.0": _gnu_notices("General Public License", "3"),
    "LGPL-2.1": _gnu_notices("Lesser General Public License", "2.1", "library"),
    "LGPL-3.0": _gnu_notices("Lesser General Public License", "3", "library"),
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files (the \"Software\"), to deal in the Software "
            "without restriction, including without limitation the rights to use, copy, modify, merge, "
            "publish, distribute, sublicense, and/or sell copies of the Software"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
}


def known_templates() -> dict[str, list[str]]:
    """All notices, and the whole licences in ``license_texts``."""
    found = {name: list(notices) for name, notices in NOTICES.items()}
    for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt")):
        found.setdefault(path.stem, []).append(path.read_text(encoding="utf-8"))
    return found


def plain_words(text: str) -> list[str]:
    """Lower-cased words; version 4.0 is version 4."""
    return [w.lower().removesuffix(".0") for w in WORD.findall(text)]


def patience_matches(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Pairs of positions of equal words, increasing in both lists."""
    out, gaps = [], [(0, len(a), 0, len(b))]
    while gaps:
        a0, a1, b0, b1 = gaps.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            out.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            out.append((a1, b1))
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {w: i for i, w in enumerate(b[b0:b1], b0) if in_b[w] == 1}
        anchors = longest_increasing([(i, place[w]) for i, w in enumerate(a[a0:a1], a0)
                                      if in_a[w] == 1 and w in place])
        for i, j in anchors:
            gaps.append((a0, i, b0, j))
            out.append((i, j))
            a0, b0 = i + 1, j + 1
        if anchors:
            gaps.append((a0, a1, b0, b1))
    return sorted(out)


def longest_increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence whose second members increase: each pair goes on the leftmost pile whose
    top is not smaller, and remembers the top of the pile before."""
    tops: list[int] = []
    piles: list[int] = []
    previous: list[int] = []
    for k, (_, j) in enumerate(pairs):
        at = bisect_left(tops, j)
        previous.append(piles[at - 1] if at else -1)
        tops[at:at + 1] = [j]
        piles[at:at + 1] = [k]
    out, k = [], piles[-1] if piles else -1
    while k >= 0:
        out.append(pairs[k])
        k = previous[k]
    return out[::-1]


@dataclass
class Notice:
    name: str
    words: list[str]
    least: float

    def __post_init__(self):
        size = len(self.words)
        self.may_miss = int((1 - self.least) * size + 1e-9)
        self.is_whole = size > _NOTICE_WORDS
        title = self.words[:_TITLE_WORDS] if self.is_whole else self.words
        self.telling = {i for i, w in enumerate(title) if w[0] in "0123456789" or w in NARROWING | NAMES}
        self.needed = {self.words[i] for i in self.telling}
        self.distinct = set(self.words)
        # As many distinct words as can be missed, the ones that occur least first.
        left, self.fewest = self.may_miss, len(self.distinct)
        for n in sorted(Counter(self.words).values()):
            left -= n
            if left < 0:
                break
            self.fewest -= 1

    def may_be_in(self, n_words: int, present: set[str]) -> bool:
        """Whether a text of so many words, these among them, can cover the notice."""
        return n_words >= len(self.words) - self.may_miss and self.needed <= present \
            and len(self.distinct & present) >= self.fewest

    def _tells_the_same(self, words: list[str], pairs: list[tuple[int, int]]) -> bool:
        """Whether all telling words are matched, and no narrowing word stands between the matched ones."""
        if not self.telling <= {j for _, j in pairs}:
            return False
        matched = {i for i, _ in pairs}
        last = min(pairs[-1][0], pairs[0][0] + _TITLE_WORDS) if self.is_whole else pairs[-1][0]
        return not any(words[i] in NARROWING and i not in matched for i in range(pairs[0][0], last))

    def search(self, words: list[str], places: dict[str, list[int]]) -> list[tuple[float, int, int]]:
        """Stretches of ``words`` that cover at least ``least`` of the notice: coverage, first and last
        position.

        A stretch that misses at most a share of 1 - ``least`` of the notice must hold one of any set of
        notice words larger than that share, so only surroundings of the rarest such words are aligned.
        Where these place a long notice at almost the same start, they are aligned together.
        """
        size = len(self.words)
        if sum(w in places for w in self.words) < size - self.may_miss:
            return []
        rarest = sorted(range(size), key=lambda i: len(places.get(self.words[i], ())))[:self.may_miss + 1]
        starts = sorted({at - i for i in rarest for at in places.get(self.words[i], ())})
        found: dict[tuple[int, int], float] = {}
        slack = size // 4 + 1
        k = 0
        while k < len(starts):
            first = starts[k]
            k = bisect_right(starts, first + size // 8)
            start = max(0, first - slack)
            part = words[start:starts[k - 1] + size + slack]
            pairs = patience_matches(part, self.words)
            if pairs and len(pairs) >= size - self.may_miss and self._tells_the_same(part, pairs):
                place = start + pairs[0][0], start + pairs[-1][0]
                found[place] = max(found.get(place, 0), len(pairs) / size)
        best: list[tuple[float, int, int]] = []
        for (a, b), share in sorted(found.items(), key=lambda x: (-x[1], x[0])):
            if all(b < c or a > d for _, c, d in best):
                best.append((share, a, b))
        return best


def scan_licenses(docs: DataFrame, templates: dict[str, str | list[str]] | None = None, text: str = "text",
                  least_coverage: float = 0.8) -> DataFrame:
    """Adds ``licenses`` to every document: ``name``, ``coverage``, ``start`` and ``end`` of each notice.

    Whole texts are searched for every place where a template is covered to ``least_coverage`` or more and
    where version numbers, licence names and narrowing words such as NC are the same.  A licence may have
    several templates; by default they are those of :func:`known_templates`.  Where templates overlap in the
    text, the one with the most words found, less those missed, stays, then the first by name.  Positions
    are code points from 0, end exclusive; notices stand in text order.  Words are compared without case and
    punctuation.  Null and empty texts, and templates without words, give an empty list.
    """
    notices = [Notice(name, words, least_coverage)
               for name, given in sorted((known_templates() if templates is None else templates).items())
               for t in ([given] if isinstance(given, str) else given) if (words := plain_words(t))]

    def one(value: str, notices: list[Notice]) -> list[dict]:
        words = plain_words(value)
        present = set(words)
        likely = [n for n in notices if n.may_be_in(len(words), present)]
        if not likely:
            return []
        vocabulary = set().union(*(n.distinct for n in likely))
        places: dict[str, list[int]] = {}
        for i, w in enumerate(words):
            if w in vocabulary:
                places.setdefault(w, []).append(i)
        hits = [((2 * share - 1) * len(n.words), share, n.name, a, b) for n in likely
                for share, a, b in n.search(words, places)]
        kept: list[tuple] = []
        for hit in sorted(hits, key=lambda h: (-h[0], -h[1], h[2:])):
            if all(hit[4] < k[3] or hit[3] > k[4] for k in kept):
                kept.append(hit)
        found = list(WORD.finditer(value)) if kept else []
        return [{"name": name, "coverage": share, "start": found[a].start(), "end": found[b].end()}
                for _, share, name, a, b in sorted(kept, key=lambda h: h[3])]

    @F.pandas_udf("array<struct<name:string,coverage:double,start:bigint,end:bigint>>")
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([one(t or "", notices) for t in texts], dtype=object)

    return docs.withColumn("licenses", scan(F.col(text)))
