"""Benchmark passages in training texts, found by a broadcast set of word windows.

Each benchmark item is cut into windows of consecutive words.  The windows of
every training text are looked up in the set by their hashes, hits are
verified word by word, and the texts or just the hit words can be removed.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.tables import map_rows
from tillstar.llm.words import ALPHANUMERIC, window_hashes, word_hashes, word_spans

WORD = re.compile(rb"[a-z0-9\x80-\xff]+")
HITS = "doc_id long, n_words long, n_hit long, spans array<struct<start:long,end:long>>, items array<string>"


def words_of(text: str | None) -> list[bytes]:
    return WORD.findall((text or "").encode("utf-8", "surrogatepass").lower())


class Windows:
    """The windows of some benchmark items: hashes to look up, words to verify.

    All words are kept once, in one byte string.  A window is a hash and the
    number of its first word, so this takes a few times the size of the texts.
    """

    def __init__(self, items: list[tuple[str | None, str | None]], size: int) -> None:
        texts, counts, found = [], [], defaultdict(list)
        for _, text in items:
            words = words_of(text)
            texts += [b" ".join(words)] if words else []
            n, first = min(size, len(words)), counts[-1] if counts else 0
            counts.append(first + len(words))
            if n:
                hashes = window_hashes(word_hashes(texts[-1], ALPHANUMERIC), n)
                found[n].append((hashes, first + np.arange(len(hashes))))
        self.ids = [item for item, _ in items]
        self.ends_of_items = counts
        self.words = b" ".join(texts)
        self.starts, self.ends = word_spans(np.frombuffer(self.words, dtype=np.uint8), ALPHANUMERIC)
        self.known: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for n, parts in found.items():
            hashes, places = (np.concatenate(column) for column in zip(*parts))
            order = np.argsort(hashes, kind="stable")
            self.known[n] = hashes[order], places[order]

    def owners(self, window: bytes, n: int, first: int) -> set[int]:
        """Numbers of the items that hold this window of ``n`` words, whose hash stands from row ``first`` on."""
        hashes, places = self.known[n]
        found, row, hashed = set(), first, hashes[first]
        while row < len(hashes) and hashes[row] == hashed:
            at = places[row]
            if self.words[self.starts[at]:self.ends[at + n - 1]] == window:
                found.add(bisect_right(self.ends_of_items, at))
            row += 1
        return found

    def find(self, text: str | None, hit: np.ndarray | None = None) -> tuple[np.ndarray, set[str]]:
        """Which words of ``text`` lie in a window, added to ``hit``, and the items that own the windows."""
        data = (text or "").encode("utf-8", "surrogatepass")
        hashed = word_hashes(data, ALPHANUMERIC)
        hit = np.zeros(len(hashed), dtype=bool) if hit is None else hit
        items: set[int] = set()
        words: list[bytes] = []
        for n, (known, _) in self.known.items():
            seen = window_hashes(hashed, n)
            place = np.minimum(np.searchsorted(known, seen), len(known) - 1)
            verified: dict[bytes, bool] = {}
            for at in np.flatnonzero(known[place] == seen).tolist():
                words = words or WORD.findall(data.lower())
                window = b" ".join(words[at:at + n])
                if window not in verified:
                    owners = self.owners(window, n, int(place[at]))
                    verified[window] = bool(owners)
                    items |= owners
                if verified[window]:
                    hit[at:at + n] = True
        return hit, {self.ids[k] for k in items if self.ids[k] is not None}


def _spans(hit: np.ndarray) -> list[dict]:
    edges = np.flatnonzero(np.diff(hit.astype(np.int8), prepend=0, append=0)).tolist()
    return [{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])]


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window_words: int = 10,
                   slice_chars: int = 20_000_000) -> DataFrame:
    """Find passages of ``benchmark`` (``item_id``, ``text``) in ``docs`` (``doc_id``, ``text``).

    A word is a run of letters, digits and characters beyond ASCII; A-Z count
    as a-z.  An item of fewer words than a window is one window.  Returns one
    row per input row: ``doc_id``, ``n_words``, ``n_hit`` (words inside any
    occurrence of a window), ``spans`` (the hit runs of words) and ``items``
    (ids, as strings, of the items whose windows occur).

    Null and empty texts have no words; items without words match nothing;
    items without an id mark words but are not listed.  The benchmark is
    broadcast in slices of about ``slice_chars`` characters, one after the
    other over all texts, so its size is not limited by a task's memory.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("string").alias("text"))
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    slices = max(1, -(-total // slice_chars))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       F.lit(None).cast("array<struct<start:long,end:long>>").alias("spans"),
                       F.lit(None).cast("array<string>").alias("items"))
    for k in range(slices):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(slices)) == k)
        held = spark.sparkContext.broadcast(Windows([tuple(row) for row in part.collect()], window_words))
        last = k == slices - 1

        def scan(each: Iterator[dict], held=held, last=last) -> Iterator[tuple]:
            for row in each:
                before = None
                if row["spans"]:
                    before = np.zeros(len(word_hashes(row["text"].encode("utf-8", "surrogatepass"), ALPHANUMERIC)), dtype=bool)
                    for span in row["spans"]:
                        before[span["start"]:span["end"]] = True
                hit, found = held.value.find(row["text"], before)
                found = sorted(found.union(row["items"] or []))
                if last:
                    yield row["doc_id"], len(hit), int(hit.sum()), _spans(hit), found
                else:
                    yield row["doc_id"], row["text"], _spans(hit), found

        rows = map_rows(rows, scan, HITS if last else
                        "doc_id long, text string, spans array<struct<start:long,end:long>>, items array<string>")
    return rows


def without_words(text: Column, spans: Column) -> Column:
    """``text`` without the words in ``spans``, for keeping the rest of a contaminated text."""

    @F.udf("string")
    def cut(text: str | None, spans: list | None) -> str | None:
        if not text or not spans:
            return text
        data = text.encode("utf-8", "surrogatepass")
        words = [m.span() for m in WORD.finditer(data.lower())]
        out, at = [], 0
        for start, end in spans:
            out.append(data[at:words[start][0]])
            at = words[end - 1][1]
        return b"".join([*out, data[at:]]).decode("utf-8", "surrogatepass")

    return cut(text, spans)
