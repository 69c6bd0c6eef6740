"""Find licence notices, headers and whole licences in texts by patience alignment with known wordings.

Words that occur once in the text and once in the wording anchor the alignment.
The longest run of anchors in the same order on both sides is kept, and the gaps
between them are aligned the same way, where more words are unique. The share of
the wording that finds its place is its coverage. Versions and variants differ in
few words, so a place must also hold the same telling words as the wording.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Short notices by which texts state their licence.
NOTICES = {
    "MIT": "Released under the MIT License.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}
_GNU = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
_CC = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives"}
_CC |= {"BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
_AS_IS = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution. """
_BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission. """
#: Whole licences of a few paragraphs; `license_texts` holds the long ones.
TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED
"AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS
PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES
OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.""",
    "BSD-2-Clause": _BSD + _AS_IS,
    "BSD-3-Clause": _BSD + _BSD_NAMES + _AS_IS,
}
_WORD = re.compile(r"[^\W_]+")
#: Words that tell the versions and variants of notices and headers apart, and those of whole licences.
_TELLING = frozenset("1 2 3 4 v1 v2 v3 lesser library affero nc sa nd noncommercial sharealike noderivatives noderivs".split())
_TELLING_IN_TEXTS = frozenset("neither advertising remote".split())


def short_wordings() -> list[tuple[str, str]]:
    """(licence, wording) of all notices and standard headers."""
    found = list(NOTICES.items())
    for name, (title, version) in _GNU.items():
        found += [
            (name, f"This work is licensed under the {title}, version {version}."),
            (name, f"Licensed under the {title} v{version}"),
            (name, f"""This program is free software: you can redistribute it and/or modify it under the terms of the {title}
as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."""),
            (name, f"""This program is free software; you can redistribute it and/or modify it under the terms of the {title}
version {version} as published by the Free Software Foundation."""),
        ]
    for name, title in _CC.items():
        for version, scope in (("4.0", "International"), ("3.0", "Unported")):
            found.append((f"CC-{name}-{version}", f"Licensed under CC {name} {version}."))
            found.append((f"CC-{name}-{version}", f"This work is licensed under a Creative Commons {title} {version} {scope} License."))
    found.append(("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""))
    return list(dict.fromkeys(found))


def whole_texts() -> list[tuple[str, str]]:
    """(licence, text) of all whole licences."""
    files = sorted((Path(__file__).parent / "license_texts").glob("*.txt"))
    return [*TEXTS.items(), *((f.stem, f.read_text("utf-8")) for f in files)]


def words(text: str) -> list[str]:
    """Lower-case letter and digit runs."""
    return _WORD.findall(text.lower())


def increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence that increases in both places; pairs come ordered by the first."""
    tops: list[int] = []
    top_at: list[int] = []
    before = [-1] * len(pairs)
    for k, (_, b) in enumerate(pairs):
        pile = bisect_left(tops, b)
        if pile == len(tops):
            tops.append(b), top_at.append(k)
        else:
            tops[pile], top_at[pile] = b, k
        before[k] = top_at[pile - 1] if pile else -1
    chain, k = [], top_at[-1] if top_at else -1
    while k >= 0:
        chain.append(pairs[k])
        k = before[k]
    return chain[::-1]


def align(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Matching places of two word lists, in order."""
    matched, gaps = [], [(0, len(a), 0, len(b))]
    while gaps:
        a0, a1, b0, b1 = gaps.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            matched.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            matched.append((a1, b1))
        once_a, once_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {w: k for k, w in enumerate(b[b0:b1], b0) if once_b[w] == 1}
        anchors = increasing([(k, place[w]) for k, w in enumerate(a[a0:a1], a0) if once_a[w] == 1 and w in place])
        if anchors:
            matched += anchors
            edges = [(a0 - 1, b0 - 1), *anchors, (a1, b1)]
            gaps += [(x + 1, y, u + 1, v) for (x, u), (y, v) in zip(edges, edges[1:]) if x + 1 < y and u + 1 < v]
    return sorted(matched)


def stretches(text: list[str], wording: list[str]) -> Iterator[tuple[int, int]]:
    """Parts of a text that can hold the wording: places of its words, no further apart than it is long."""
    known, start, last = set(wording), None, 0
    for k, word in enumerate(text):
        if word in known:
            if start is not None and k - last > len(wording):
                yield start, last + 1
                start = None
            start, last = k if start is None else start, k
    if start is not None:
        yield start, last + 1


class Wording:
    """Words to look for, and those among `telling` that a place must hold, and no others of them."""

    def __init__(self, name: str, text: str, telling: frozenset[str]):
        self.name, self.words, self.telling = name, words(text), telling
        self.counts = Counter(self.words)
        self.told = telling & set(self.words)

    def place(self, spoken: list[str], low: int, high: int) -> tuple[float, int, int]:
        """(coverage, first word, end word) in a part of a text."""
        low = max(low, 0)
        matched = align(spoken[low:high], self.words)
        return (len(matched) / len(self.words), low + matched[0][0], low + matched[-1][0] + 1) if matched else (0.0, low, low)

    def settle(self, spoken: list[str], found: tuple[float, int, int], floor: int) -> tuple[float, int, int]:
        """Move a place to where it covers more, or as much in fewer words; it starts at `floor` at least."""
        n = len(self.words)
        while True:
            _, start, end = found
            spans = ((start, start + n), (start, start + 2 * n), (end - n, end), (end - n, end + n))
            best = max((found, *(self.place(spoken, max(a, floor), b) for a, b in spans)), key=lambda p: (p[0], p[1] - p[2]))
            if best[0] == found[0] and best[2] - best[1] >= end - start:
                return found
            found = best

    def places(self, spoken: list[str], present: set[str], min_coverage: float) -> Iterator[tuple[float, int, int]]:
        """All places that reach the coverage, from left to right."""
        n = len(self.words)
        if len(spoken) < min_coverage * n or not self.told <= present:
            return
        if sum(k for w, k in self.counts.items() if w in present) < min_coverage * n:
            return
        for low, end in stretches(spoken, self.words):
            while low < end:  # windows of twice the wording hold it whole
                found = self.place(spoken, low, min(end, low + 2 * n))
                if found[0] < min_coverage:
                    low += n
                    continue
                found = self.settle(spoken, found, low)
                if found[2] - found[1] <= 2 * n and self.telling & set(spoken[found[1] : found[2]]) == self.told:
                    yield found
                    low = found[2]
                else:
                    low = max(low + 1, min(found[2], low + n))


class NoticeFinder:
    """Aligns a text with every wording of which it holds enough words to reach the coverage."""

    def __init__(self, notices: dict[str, str] | None, min_coverage: float):
        short = short_wordings() if notices is None else notices.items()
        self.wordings = [Wording(name, text, _TELLING) for name, text in short]
        if notices is None:
            self.wordings += [Wording(name, text, _TELLING_IN_TEXTS) for name, text in whole_texts()]
        self.min_coverage = min_coverage

    def find(self, text: str) -> list[tuple[str, float, int, int]]:
        """(notice, coverage, first word, end word) of every place; of a licence's overlapping places the longest."""
        spoken = words(text)
        present = set(spoken)
        found = [(w.name, *place) for w in self.wordings for place in w.places(spoken, present, self.min_coverage)]
        kept: list[tuple[str, float, int, int]] = []
        for hit in sorted(found, key=lambda h: (h[2] - h[3], -h[1], h[2])):
            if not any(hit[0] == k[0] and hit[2] < k[3] and k[2] < hit[3] for k in kept):
                kept.append(hit)
        return sorted(kept, key=lambda h: (h[2], h[3], h[0]))


def scan_licenses(docs: DataFrame, notices: dict[str, str] | None = None, min_coverage: float = 0.8) -> DataFrame:
    """Licence notices, standard headers and whole licences in every whole text.

    Takes (doc_id, text); returns (doc_id, license, coverage, first_word,
    end_word), one row for each place that holds at least `min_coverage` of a
    wording in order. Texts without a notice, and null or empty ones, give no row.
    """
    finder = NoticeFinder(notices, min_coverage)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "license", "coverage", "first_word", "end_word"]
        kinds = [pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64()]
        for batch in batches:
            rows = [(doc_id, *hit) for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]) for hit in finder.find(text.as_py() or "")]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 5, kinds)], names=names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, license string, coverage double, first_word long, end_word long"
    )
