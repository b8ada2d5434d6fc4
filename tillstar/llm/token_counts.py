"""Token counts that follow edits without encoding whole texts again.

A text is cut into segments that end with white space.  A tree over the segments
holds the characters and tokens below each node.  An edit finds the segments
that it touches, with the one on either side of a broken boundary, encodes
only those, and updates the sums above them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.packing import tokenizer
from tillstar.llm.tables import map_rows

SEGMENT_CHARS = 256
GAP = re.compile(r"[ \t\n\r]")


def segments(text: str) -> list[str]:
    """Cut ``text`` after the first white space beyond each ``SEGMENT_CHARS`` characters."""
    found, at = [], 0
    while at < len(text):
        gap = GAP.search(text, at + SEGMENT_CHARS)
        end = gap.end() if gap else len(text)
        found.append(text[at:end])
        at = end
    return found or [""]


class TokenTree:
    """Sums of characters and tokens over the segments of one text.

    ``count`` gives the number of tokens of a string; the tokenizer must drop
    white space, so that a text counts as the sum of its segments.
    """

    def __init__(self, text: str, count: Callable[[str], int], counts: list[int] | None = None) -> None:
        self.count, self.encoded = count, 0  # characters encoded by edits
        leaves = segments(text)
        self._grow(leaves, list(map(count, leaves)) if counts is None else counts)

    def _grow(self, leaves: list[str], counts: list[int]) -> None:
        """Build the tree over segments whose tokens are counted."""
        self.leaves = leaves
        self.size = 1 << (len(leaves) - 1).bit_length()
        self.chars, self.tokens = [0] * (2 * self.size), [0] * (2 * self.size)
        self.chars[self.size:self.size + len(leaves)] = map(len, leaves)
        self.tokens[self.size:self.size + len(leaves)] = counts
        for node in range(self.size - 1, 0, -1):
            self._sum(node)

    def _sum(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def _find(self, at: int) -> tuple[int, int]:
        """The segment that holds character ``at``, and where it starts."""
        node, start = 1, 0
        while node < self.size:
            node *= 2
            if at >= start + self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node - self.size, start

    def edit(self, start: int, end: int, replacement: str) -> None:
        """Replace the characters from ``start`` to ``end``; positions beyond the text mean its end."""
        total = self.chars[1]
        start = min(max(start, 0), total)
        end = min(max(end, start), total)
        first, offset = self._find(max(start - 1, 0))
        last, _ = self._find(min(end, max(total - 1, 0)))
        old = "".join(self.leaves[first:last + 1])
        new = old[:start - offset] + replacement + old[end - offset:]
        self.encoded += len(new)
        parts = segments(new)
        if len(parts) > 2:  # a long insertion gets segments of its own
            counts = self.tokens[self.size:self.size + len(self.leaves)]
            self._grow([*self.leaves[:first], *parts, *self.leaves[last + 1:]],
                       [*counts[:first], *map(self.count, parts), *counts[last + 1:]])
            return
        for k in range(first, last + 1):
            self._set(k, new if k == first else "")

    def _set(self, k: int, leaf: str) -> None:
        node = self.size + k
        self.leaves[k], self.chars[node], self.tokens[node] = leaf, len(leaf), self.count(leaf) if leaf else 0
        while node > 1:
            node //= 2
            self._sum(node)

    @property
    def total(self) -> int:
        return self.tokens[1]

    @property
    def text(self) -> str:
        return "".join(self.leaves)


def _counter(tokenizer_path: str) -> Callable[[str], int]:
    ids = tokenizer(tokenizer_path).ids
    return lambda text: len(ids(text)) // 4


def segment_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokens of each segment of each text of ``docs`` (``doc_id``, ``text``), to keep beside the texts.

    Returns ``doc_id`` and ``segment_tokens``, one row per input row.
    """

    def rows(each: Iterator[dict]) -> Iterator[tuple]:
        count = _counter(tokenizer_path)
        for row in each:
            yield row["doc_id"], [count(part) for part in segments(row["text"] or "")]

    return map_rows(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), rows,
                    "doc_id long, segment_tokens array<int>")


def count_after_edits(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Token counts of texts before and after edits.

    ``docs`` has ``doc_id``, ``text`` and ``edits``, an array of ``start``,
    ``end`` and ``text`` that are applied in order, each to the text as the one
    before left it.  ``segment_tokens``, where present, saves counting the old
    text.  Returns ``doc_id``, ``tokens_before``, ``tokens_after`` and
    ``chars_encoded`` (how many characters the edits had to encode), one row
    per input row.  A null text is empty, null edits change nothing, and null
    fields of an edit mean 0 and no text.
    """
    known = "segment_tokens" if "segment_tokens" in docs.columns else F.lit(None).cast("array<int>").alias("segment_tokens")

    def rows(each: Iterator[dict]) -> Iterator[tuple]:
        count = _counter(tokenizer_path)
        for row in each:
            tree = TokenTree(row["text"] or "", count, row["segment_tokens"])
            before = tree.total
            for edit in row["edits"] or []:
                if edit is not None:
                    tree.edit(edit["start"] or 0, edit["end"] or 0, edit["text"] or "")
            yield row["doc_id"], before, tree.total, tree.encoded

    return map_rows(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "edits", known), rows,
                    "doc_id long, tokens_before long, tokens_after long, chars_encoded long")
