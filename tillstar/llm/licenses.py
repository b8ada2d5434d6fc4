"""Licence notices in texts, by patience alignment with known notices.

Words that occur once in the text and once in the notice are anchors.  The
longest run of anchors in the same order in both is kept, and the gaps between
them are aligned in the same way.  The share of the notice that is aligned is
its coverage.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from functools import cache
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.tables import map_rows

TEXTS = Path(__file__).with_name("license_texts")  # whole licences, each in a file named by its SPDX identifier

# What licences are called in a sentence, and the words of it that tell versions and variants apart.
TITLES = [
    ("Apache-2.0", "the Apache License, Version 2.0", "apache 2.0"),
    ("MIT", "the MIT License", "mit"),
    ("ISC", "the ISC License", "isc"),
    ("BSD-2-Clause", "the BSD 2-Clause License", "bsd 2-clause"),
    ("BSD-3-Clause", "the BSD 3-Clause License", "bsd 3-clause"),
    ("Unlicense", "the Unlicense", "unlicense"),
    ("CC0-1.0", "CC0 1.0", "cc0 1.0"),
    ("CC0-1.0", "the Creative Commons CC0 1.0 Universal Public Domain Dedication", "cc0 1.0"),
    *((f"MPL-{v}", f"the Mozilla Public License, version {v}", f"mozilla {v}") for v in ("1.1", "2.0")),
    *((f"GFDL-{v}", f"the GNU Free Documentation License, version {v}", f"documentation {v}") for v in ("1.2", "1.3")),
]
GNU = [("GPL", "General", "1 2 3"), ("LGPL", "Library General", "2"), ("LGPL", "Lesser General", "2.1 3"), ("AGPL", "Affero General", "3")]
CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
                    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
LEADS = ("Licensed under", "Released under", "This work is licensed under")
WORD = re.compile(r"\w+(?:[.-]\w+)*")
Pair = tuple[int, int]
Notice = tuple[str, str, frozenset[str]]  # name, text, and words that a match must hold


@cache
def known_notices() -> list[Notice]:
    """Whole licences, their official headers, and sentences that name a licence."""
    titles, found = list(TITLES), []
    for short, kind, versions in GNU:
        for v in versions.split():
            name, title = f"{short}-{v if '.' in v else v + '.0'}", f"GNU {kind} Public License"
            needed = f"{kind.split()[0].lower()} {v}"
            titles.append((name, f"the {title}, version {v}", needed))
            for what in ("program", "library"):
                start = f"This {what} is free software: you can redistribute it and/or modify it under the terms of the {title}"
                end = (f"This {what} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
                       f"implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {title} for more details.")
                for terms in (f"as published by the Free Software Foundation, either version {v} of the License, or (at your "
                              "option) any later version.", f"version {v} as published by the Free Software Foundation."):
                    found += [(name, f"{start} {terms}", needed), (name, f"{start} {terms} {end}", needed)]
    for short, title in CREATIVE_COMMONS.items():
        for v, scope in (("4.0", "International"), ("3.0", "Unported")):
            name = f"CC-{short}-{v}"
            titles += [(name, f"CC {short} {v}", f"{short.lower()} {v}"),
                       (name, f"a Creative Commons {title} {v} {scope} License", f"{title.lower()} {v}")]
    found += [(name, f"{lead} {title}", needed) for name, title, needed in titles for lead in LEADS]
    for path in sorted(TEXTS.glob("*.txt")):
        found.append((path.stem, path.read_text("utf-8"), ""))
    apache = (TEXTS / "Apache-2.0.txt").read_text("utf-8")
    found.append(("Apache-2.0", apache[apache.rindex("Licensed under the Apache"):], "apache 2.0"))
    mozilla = (TEXTS / "MPL-2.0.txt").read_text("utf-8")
    header = mozilla.index("This Source Code Form is subject")
    found.append(("MPL-2.0", mozilla[header:mozilla.index("If it is not possible", header)], "mozilla 2.0"))
    return [(name, text, frozenset(needed.split())) for name, text, needed in found]


def _rising(pairs: list[Pair]) -> list[Pair]:
    """Longest subsequence of ``pairs``, sorted by their first part, whose second parts rise."""
    tops: list[int] = []
    ends: list[int] = []
    before: list[int] = []
    for k, (_, second) in enumerate(pairs):
        at = bisect_left(tops, second)
        tops[at:at + 1] = [second]
        ends[at:at + 1] = [k]
        before.append(ends[at - 1] if at else -1)
    found, k = [], ends[-1] if ends else -1
    while k >= 0:
        found.append(pairs[k])
        k = before[k]
    return found[::-1]


def align(text: list[str], notice: list[str]) -> list[Pair]:
    """Pairs of positions of equal words, in order in both lists."""
    found: list[Pair] = []
    work = [(0, len(text), 0, len(notice))]
    while work:
        a, b, c, d = work.pop()
        while a < b and c < d and text[a] == notice[c]:
            found.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == notice[d - 1]:
            b, d = b - 1, d - 1
            found.append((b, d))
        if a == b or c == d:
            continue
        ours, theirs = Counter(text[a:b]), Counter(notice[c:d])
        place = {notice[k]: k for k in range(c, d) if theirs[notice[k]] == 1}
        anchors = _rising([(k, place[text[k]]) for k in range(a, b) if text[k] in place and ours[text[k]] == 1])
        edges = [(a - 1, c - 1), *anchors, (b, d)]
        found += anchors
        if anchors:
            work += [(p + 1, r, q + 1, s) for (p, q), (r, s) in zip(edges, edges[1:])]
    return sorted(found)


class Finder:
    """Places where a text covers enough of a notice.

    A text is searched for a notice only if they share enough words, counted
    with repeats.  Then a stretch of at most twice the notice's length slides
    over the text, and is aligned wherever it holds enough of the notice's words.
    No match can be missed by either step, as aligned words are shared words.
    """

    def __init__(self, notices: list[Notice], coverage: float) -> None:
        self.notices = [(name, [word.lower() for word in WORD.findall(text)], needed) for name, text, needed in notices]
        self.least = np.array([math.ceil(coverage * len(words) - 1e-9) for _, words, _ in self.notices])
        self.index = {word: k for k, word in enumerate(dict.fromkeys(w for _, words, _ in self.notices for w in words))}
        self.counts = np.zeros((len(self.index), len(self.notices)), dtype=np.int32)
        for k, (_, words, _) in enumerate(self.notices):
            for word, n in Counter(words).items():
                self.counts[self.index[word], k] = n

    def candidates(self, text: str) -> list[int]:
        """The notices that share enough words with ``text``, and have all their needed words in it."""
        held = Counter(map(str.lower, WORD.findall(text)))
        known = [(self.index[word], n) for word, n in held.items() if word in self.index]
        if not known:
            return []
        rows, counts = np.array(known).T
        shared = np.minimum(self.counts[rows], counts[:, None]).sum(axis=0)
        return [k for k in np.flatnonzero(shared >= self.least).tolist() if self.notices[k][2] <= held.keys()]

    def places(self, words: list[str], which: int) -> Iterator[list[Pair]]:
        """Alignments with one notice, from left to right."""
        _, notice, needed = self.notices[which]
        least, reach, start = int(self.least[which]), 2 * len(notice), 0
        while start < len(words):
            free, low, shared, wait = Counter(notice), start, 0, start
            start = len(words)
            for k in range(low, len(words)):
                if words[k] not in free:
                    continue
                free[words[k]] -= 1
                shared += free[words[k]] >= 0
                while k - low >= reach or words[low] not in free or free[words[low]] < 0:
                    if words[low] in free:
                        free[words[low]] += 1
                        shared -= free[words[low]] > 0
                    low += 1
                if shared < least or k < wait:
                    continue
                pairs = [(low + p, q) for p, q in align(words[low:low + reach], notice)]
                if pairs and pairs[0][0] > low:  # words before the notice may have taken room from its end
                    first = pairs[0][0]
                    pairs = max(pairs, [(first + p, q) for p, q in align(words[first:first + reach], notice)], key=len)
                if len(pairs) >= least and needed <= {notice[q] for _, q in pairs}:
                    yield pairs
                    start = pairs[-1][0] + 1
                    break
                wait = k + max(1, least - len(pairs))  # each further word adds one pair at most

    def find(self, text: str | None) -> list[tuple[str, float, int, int]]:
        """Name, coverage, start and end in characters of the best notice of each place, in text order.

        Of notices that overlap, the one with the most aligned words, less its missing ones, is the best.
        """
        candidates = self.candidates(text or "")
        if not candidates:
            return []
        spans = [match.span() for match in WORD.finditer(text)]
        words = [text[a:b].lower() for a, b in spans]
        found = []
        for k in candidates:
            name, notice, _ = self.notices[k]
            found += [(len(notice) - 2 * len(pairs), pairs[0][0], pairs[-1][0], name, len(pairs) / len(notice))
                      for pairs in self.places(words, k)]
        best: list[tuple[int, int, str, float]] = []  # in text order, without overlaps
        for _, first, last, name, covered in sorted(found):
            at = bisect_left(best, (first,))
            if (at == 0 or best[at - 1][1] < first) and (at == len(best) or last < best[at][0]):
                best.insert(at, (first, last, name, covered))
        return [(name, covered, spans[first][0], spans[last][1]) for first, last, name, covered in best]


def license_notices(docs: DataFrame, notices: dict[str, str] | None = None, coverage: float = 0.8) -> DataFrame:
    """Find licences and licence notices in every whole text of ``docs`` (``doc_id``, ``text``).

    ``notices`` maps names to texts to look for; without it, common licences
    are known by their whole text, official header and name.

    Returns one row per input row: ``doc_id`` and ``licenses``, an array of
    ``name``, ``coverage``, ``start`` and ``end`` (in characters, end
    exclusive), in text order.  Null and empty texts have none.
    """
    known = [(name, text, frozenset()) for name, text in notices.items()] if notices else known_notices()

    def rows(each: Iterator[dict]) -> Iterator[tuple]:
        finder = Finder(known, coverage)
        for row in each:
            yield row["doc_id"], [dict(zip(("name", "coverage", "start", "end"), item)) for item in finder.find(row["text"])]

    return map_rows(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), rows,
                    "doc_id long, licenses array<struct<name:string,coverage:double,start:long,end:long>>")
