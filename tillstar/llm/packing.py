"""Token sequences of a fixed length, packed by bounded-space online best fit.

A document's tokens end with a separator.  Only documents longer than a
sequence are cut.  A packer holds a fixed number of open sequences, found by
their free space through one bitset; each piece goes where it leaves the least
space, and when too many are open the fullest closes first.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.tables import map_rows

MARKS = ".,;:!?%$#&*()"
HELD_CHUNKS = 1_600_000  # about 250 MB a worker
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class ChunkTokenizer:
    """Token ids of a text by a tokenizer that drops case and white space, one chunk between spaces at a time.

    Remembers the ids, as little-endian 32-bit numbers, of about ``held``
    chunks: those used since the memory last filled up, and the ones before.
    """

    def __init__(self, path: str, held: int = HELD_CHUNKS) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core already
        from tokenizers import Tokenizer

        self.tokenizer, self.held = Tokenizer.from_file(path), held
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _encode(self, chunks: set[str]) -> dict[str, bytes]:
        found = {chunk: self.older[chunk] for chunk in chunks if chunk in self.older}
        new = [chunk for chunk in chunks if chunk not in found and chunk not in self.recent]
        encoded = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        found.update((chunk, array("I", e.ids).tobytes()) for chunk, e in zip(new, encoded))
        return found

    def _learn(self, chunks: set[str]) -> dict[str, bytes]:
        """Ids of new chunks.

        Marks after a letter are tokens of their own, and the tokenizer lower-cases
        words, so a word is looked up without either.  A letter whose lower case
        ends in a combining mark is no letter in this sense.
        """
        split = {}
        for chunk in chunks:
            word = chunk.rstrip(MARKS)
            marks = chunk[len(word):]
            if word.isascii() and word.isalpha():
                word = word.lower()
            if word != chunk and word.lower()[-1:].isalpha():
                split[chunk] = word, marks
        parts = self._encode({part for chunk in chunks for part in split.get(chunk, (chunk,))})
        self.recent.update(parts)
        found = {chunk: self.recent[word] + self.recent[marks] for chunk, (word, marks) in split.items()}
        self.recent.update(found)
        return parts | found

    def ids(self, text: str) -> bytes:
        chunks = text.replace("\n", " ").split(" ")
        found = list(map(self.recent.get, chunks))
        if None in found:
            learned = self._learn({chunk for chunk, known in zip(chunks, found) if known is None})
            found = [learned[chunk] if known is None else known for chunk, known in zip(chunks, found)]
            if len(self.recent) > self.held // 2:
                self.older, self.recent = self.recent, {}
        return b"".join(found)


_tokenizers: dict[str, ChunkTokenizer] = {}


def tokenizer(path: str, held: int = HELD_CHUNKS) -> ChunkTokenizer:
    """The tokenizer of ``path``, loaded once per worker process; ``held`` is the number of chunks it remembers."""
    if path not in _tokenizers:
        _tokenizers[path] = ChunkTokenizer(path)
    _tokenizers[path].held = held
    return _tokenizers[path]


class BestFit:
    """Packs ``(item, length)`` pairs into bins of ``size``, with at most ``open_bins`` open."""

    def __init__(self, size: int, open_bins: int) -> None:
        self.size, self.open_bins = size, open_bins
        self.spaces, self.count = 0, 0  # bit f is set when a bin with f free is open
        self.bins: dict[int, list[list]] = defaultdict(list)

    def _take(self, free: int) -> list:
        held = self.bins[free]
        found = held.pop()
        if not held:
            self.spaces &= ~(1 << free)
        self.count -= 1
        return found

    def _put(self, free: int, found: list) -> None:
        self.bins[free].append(found)
        self.spaces |= 1 << free
        self.count += 1

    def add(self, item: object, length: int) -> Iterator[list]:
        """Place one item; yields the bins that close."""
        fitting = self.spaces >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            found = self._take(free)
        else:
            if self.count >= self.open_bins:
                yield self._take((self.spaces & -self.spaces).bit_length() - 1)
            free, found = self.size, []
        found.append((item, length))
        if free == length:
            yield found
        else:
            self._put(free - length, found)

    def close(self) -> Iterator[list]:
        """Pack what is still open once more, longest first, and yield all of it."""
        items = [item for held in self.bins.values() for found in held for item in found]
        last = BestFit(self.size, len(items) + 1)
        for item, length in sorted(items, key=lambda pair: -pair[1]):
            yield from last.add(item, length)
        yield from (found for held in last.bins.values() for found in held)


def token_pieces(docs: DataFrame, tokenizer_path: str, size: int, held_chunks: int = HELD_CHUNKS,
                 separator: int = 0) -> DataFrame:
    """Cut each text's ids and its separator into pieces of at most ``size``."""
    end = np.array([separator], dtype="<u4").tobytes()

    def cut(rows: Iterator[dict]) -> Iterator[tuple]:
        encode = tokenizer(tokenizer_path, held_chunks).ids
        for row in rows:
            ids = encode(row["text"] or "") + end
            for piece, at in enumerate(range(0, len(ids), 4 * size)):
                part = ids[at:at + 4 * size]
                yield row["doc_id"], piece, at // 4, len(part) // 4, zlib.crc32(part)

    return map_rows(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")),
                    cut, PIECES)


def pack(docs: DataFrame, tokenizer_path: str, size: int = 2048, open_bins: int = 512,
         group_docs: int = 100_000, held_chunks: int = HELD_CHUNKS) -> DataFrame:
    """Pack all of ``docs`` (``doc_id``, ``text``) into sequences of at most ``size`` tokens.

    Returns one row per piece: ``doc_id``, ``piece``, ``start`` (its place in
    the document), ``length``, ``ids_crc32`` (of its ids as little-endian
    32-bit numbers), ``sequence_id`` and ``offset`` (its place in the
    sequence).  A null or empty text is one separator.  Repeated rows are
    packed as often as they occur.

    Only lengths are packed, in groups of about ``group_docs`` documents that
    are drawn by hash, one task each.  Each worker remembers the ids of about
    ``held_chunks`` chunks of text: fewer take less memory and more time.
    """
    groups = max(1, -(-docs.count() // group_docs))

    def place(rows: Iterator[dict]) -> Iterator[tuple]:
        packer, number = BestFit(size, open_bins), TaskContext.get().partitionId() << 40

        def closed() -> Iterator[list]:
            for row in rows:
                yield from packer.add(tuple(row.values()), row["length"])
            yield from packer.close()

        for found in closed():
            offset = 0
            for item, length in found:
                yield *item, number, offset
                offset += length
            number += 1

    dealt = (token_pieces(docs, tokenizer_path, size, held_chunks).repartition(groups, F.xxhash64("doc_id", "piece"))
             .sortWithinPartitions(F.xxhash64("doc_id", "piece"), "doc_id", "piece", "ids_crc32"))
    return map_rows(dealt, place, PIECES + ", sequence_id long, offset long")
