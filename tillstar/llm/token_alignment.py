"""Which tokens of two tokenizers cover the same text, and how often each pair meets.

Both tokenizers' tokens are laid out by their first byte.  ``merge_asof``, keyed
by document, finds for each token start the other side's token that covers it;
both directions together give every pair of tokens that overlap.  Tokens that
start together begin a group: the shortest stretch of text that both sides cut
off at the same places.

Each text is encoded and aligned once.  The pairs of ids that it links are then
counted over all texts, and each text learns how usual its own pairs are.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.tables import map_rows, staged

BATCH_CHARS = 1_000_000
HELD_CHUNKS = 500_000  # about 100 MB a worker
HELD_PAIRS = 2_000_000  # 32 MB in each worker
# Neither tokenizer joins what stands before a single space to what follows it.
NOT_BEFORE_WORD = re.compile(r" (?!\S)")
BEFORE_WORD = re.compile(r"(?<! )(?= \S)")
PAIR = 1 << 32


def chunks_of(text: str) -> list[str]:
    """Cut ``text``, with a space put before it, where a word follows a single space."""
    if NOT_BEFORE_WORD.search(text) or text[:1].isspace():
        return [chunk for chunk in BEFORE_WORD.split(" " + text) if chunk]
    return [" " + chunk for chunk in text.split(" ")]


@dataclass(frozen=True)
class Side:
    """One tokenizer: the ids of strings that start with a space, and the bytes of each id.

    ``encode`` returns all ids in one array, and how many each string has.
    """

    encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]
    tokens: list[bytes]


def _flat(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
    return np.fromiter(chain.from_iterable(ids), dtype=np.int32, count=int(lengths.sum())), lengths


def byte_level_side(path: str) -> Side:
    """A byte-level BPE tokenizer from a JSON file of the library ``tokenizers``."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core already
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(path)
    model.encode_special_tokens = True  # their names in a text are plain text
    # Printable bytes stand for themselves, the others for the characters from 256 on.
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    byte_of = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
    names = [model.id_to_token(k) for k in range(model.get_vocab_size())]
    tokens = [bytes(byte_of.get(c, 63) for c in name or "") for name in names]
    widths = np.array([len(token) for token in tokens], dtype=np.int64)

    def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Many short strings are slow to encode, so those that no token can reach across are encoded as one.
        alone = any(text[1:2].isspace() or text[-1:].isspace() for text in texts)
        joined = texts if alone else ["".join(texts[at:at + 1000]) for at in range(0, len(texts), 1000)]
        ids, lengths = _flat([e.ids for e in model.encode_batch_fast(joined, add_special_tokens=False)])
        if not alone:
            ends = np.cumsum([len(text.encode("utf-8", "replace")) for text in texts])
            lengths = np.diff(np.searchsorted(np.cumsum(widths[ids]), ends) + 1, prepend=0)
        return ids, lengths

    return Side(encode, tokens)


def piece_side(path: str) -> Side:
    """A SentencePiece model that puts a space before each text."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    tokens = [bytes([int(piece[3:5], 16)]) if model.is_byte(k) else piece.replace("▁", " ").encode()
              for k, piece in enumerate(map(model.id_to_piece, range(model.get_piece_size())))]
    return Side(lambda texts: _flat(model.encode([text[1:] for text in texts], num_threads=1)), tokens)


def _gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places ``start`` to ``start + length`` of each pair, one after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


class ChunkTokens:
    """Ids of chunks on both sides, remembered in flat arrays."""

    def __init__(self, sides: tuple[Side, Side], held: int = HELD_CHUNKS) -> None:
        self.sides, self.held = sides, held
        self.widths = [np.array([len(token) for token in side.tokens], dtype=np.int64) for side in sides]
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = [np.zeros(0, dtype=np.int32)] * 2
        self.starts = [np.zeros(1, dtype=np.int64)] * 2
        self.whole = np.zeros(0, dtype=bool)

    def _learn(self, chunks: set[str]) -> None:
        """Encode the chunks that are not known yet.  Once there are too many, forget all others first."""
        if len(self.known) > self.held or len(self.ids[0]) > 16 * self.held:
            self._forget()
        new = [chunk for chunk in chunks if chunk not in self.known]
        # Chunks with white space at an end are encoded one by one, apart from the others.
        new.sort(key=lambda text: text[1:2].isspace() or text[-1:].isspace())
        edge = next((k for k, text in enumerate(new) if text[1:2].isspace() or text[-1:].isspace()), len(new))
        for some in filter(None, (new[:edge], new[edge:])):
            self._add(some)

    def _add(self, new: list[str]) -> None:
        raw, whole = [chunk.encode("utf-8", "replace") for chunk in new], np.ones(len(new), dtype=bool)
        for k, side in enumerate(self.sides):
            ids, lengths = side.encode(new)
            ends = np.cumsum(lengths)
            back = [side.tokens[i] for i in ids.tolist()]
            whole &= np.fromiter((b"".join(back[end - n:end]) == text
                                  for end, n, text in zip(ends.tolist(), lengths.tolist(), raw)), dtype=bool, count=len(new))
            self.starts[k] = np.concatenate([self.starts[k], self.starts[k][-1] + ends])
            self.ids[k] = np.concatenate([self.ids[k], ids])
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.whole = np.concatenate([self.whole, whole])

    def numbers(self, chunks: list[str]) -> np.ndarray:
        self._learn(set(chunks))
        return np.fromiter(map(self.known.__getitem__, chunks), dtype=np.int64, count=len(chunks))

    def give_back(self, chunks: list[str]) -> bool:
        """Whether the tokens of both sides are, joined, the text itself."""
        numbers = self.numbers(chunks)
        return bool(self.whole[numbers].all())

    def align(self, texts: list[list[str]]) -> Overlaps | None:
        """Overlaps of the tokens of texts given as chunks; none for texts that their tokens do not give back."""
        numbers = self.numbers(list(chain.from_iterable(texts)))
        owners = np.repeat(np.arange(len(texts)), list(map(len, texts)))
        broken = np.zeros(len(texts), dtype=bool)
        broken[owners[~self.whole[numbers]]] = True
        numbers, owners = numbers[~broken[owners]], owners[~broken[owners]]
        return overlaps(self.tokens(numbers, owners, 0), self.tokens(numbers, owners, 1)) if len(numbers) else None

    def tokens(self, chunks: np.ndarray, owners: np.ndarray, side: int) -> pd.DataFrame:
        """Tokens of the numbered ``chunks``: the document of each, its first byte and its id."""
        starts = self.starts[side]
        lengths = starts[chunks + 1] - starts[chunks]
        ids = self.ids[side][_gather(starts[chunks], lengths)]
        widths = self.widths[side][ids]
        first = np.cumsum(widths) - widths
        return pd.DataFrame({"doc": np.repeat(owners, lengths), "start": first, "at": first, "id": ids}, copy=False)


@dataclass(frozen=True)
class Overlaps:
    """The overlapping tokens of some texts: each link's document and ids, and where groups begin on either side."""

    a: pd.DataFrame
    b: pd.DataFrame
    doc: np.ndarray
    pair: np.ndarray
    begins_a: np.ndarray
    begins_b: np.ndarray


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> Overlaps:
    """Link the tokens of ``a`` and ``b`` (``doc``, ``start``, ``at``, ``id``; sorted by ``start``) that overlap."""
    from_a = pd.merge_asof(a[["doc", "start", "id"]], b, on="start", by="doc", suffixes=("_a", "_b"))
    from_b = pd.merge_asof(b[["doc", "start", "id"]], a, on="start", by="doc", suffixes=("_b", "_a"))
    begins_a = (from_a["at"] == from_a["start"]).to_numpy()
    begins_b = (from_b["at"] == from_b["start"]).to_numpy()
    rest = from_b[~begins_b]  # tokens that start together are linked by the first direction already
    pair = [f["id_a"].to_numpy(dtype=np.int64) * PAIR + f["id_b"].to_numpy(dtype=np.int64) for f in (from_a, rest)]
    return Overlaps(a, b, np.concatenate([from_a["doc"].to_numpy(), rest["doc"].to_numpy()]), np.concatenate(pair),
                    begins_a, begins_b)


class GroupText:
    """Writes groups as text: ids of one side, a bar, ids of the other, a semicolon."""

    def __init__(self, sizes: tuple[int, int]) -> None:
        self.sizes, self.second = sizes, 2 * sizes[0]
        self.parts = pa.array([f"{k}{end}" for size, last in zip(sizes, "|;") for k in range(size) for end in (",", last)],
                              type=pa.large_string())

    def write(self, found: Overlaps, rows: int) -> tuple[memoryview, np.ndarray]:
        """The text of all groups, and where that of each of the ``rows`` documents begins, and the last ends."""
        ids, places, docs = [], [], []
        group_a, group_b = np.cumsum(found.begins_a), np.cumsum(found.begins_b)
        # Before a token stand those of its side, and the other side's of earlier groups or up to its own.
        starts_a, starts_b = (np.append(np.flatnonzero(begins), len(begins)) for begins in (found.begins_a, found.begins_b))
        for side, own, before, tokens in ((0, group_a, starts_b[group_a - 1], found.a), (1, group_b, starts_a[group_b], found.b)):
            last = np.append(own[1:] != own[:-1], True)
            ids.append(2 * tokens["id"].to_numpy(dtype=np.int64) + last + side * self.second)
            places.append(np.arange(len(own)) + before)
            docs.append(tokens["doc"].to_numpy())
        order = np.empty(sum(map(len, ids)), dtype=np.int64)
        order[np.concatenate(places)] = np.concatenate(ids)
        text = self.parts.take(pa.array(order))
        offsets = np.frombuffer(text.buffers()[1], dtype=np.int64)[:len(text) + 1]
        before = np.concatenate([[0], np.cumsum(np.bincount(np.concatenate(docs), minlength=rows))])
        return memoryview(text.buffers()[2]), offsets[before]


_held: dict[tuple, ChunkTokens] = {}


def _chunk_tokens(path_a: str, path_b: str) -> ChunkTokens:
    """The tokenizers and what they remember, loaded once per worker process."""
    if (path_a, path_b) not in _held:
        _held[path_a, path_b] = ChunkTokens((byte_level_side(path_a), piece_side(path_b)))
    return _held[path_a, path_b]


def aligned_batches(rows: Iterator[dict], known: ChunkTokens, batch_chars: int = BATCH_CHARS) -> Iterator[tuple[list[dict], bool, Overlaps | None]]:
    """Overlaps of the tokens of ``rows`` (``text``), about ``batch_chars`` characters at a time.

    Yields the rows of each batch, whether the last one goes on in the next
    batch, and their overlaps.  A longer text is cut between chunks.
    """
    held, texts, size = [], [], 0
    for row in rows:
        text = row["text"] or ""
        chunks = chunks_of(text) if text else []
        if len(text) > batch_chars:
            step = max(1, len(chunks) * batch_chars // len(text))
            parts = [chunks[at:at + step] for at in range(0, len(chunks), step)]
            whole = all(map(known.give_back, parts))
            for k, part in enumerate(parts if whole else [[]]):
                yield [row], whole and k + 1 < len(parts), known.align([part])
            continue
        held.append(row)
        texts.append(chunks)
        size += len(text)
        if size > batch_chars:
            yield held, False, known.align(texts)
            held, texts, size = [], [], 0
    if held:
        yield held, False, known.align(texts)


class _Tally:
    """What is known so far of the tokens of one text."""

    def __init__(self) -> None:
        self.numbers, self.text, self.pairs = np.zeros(4, dtype=np.int64), None, []

    def add(self, numbers: np.ndarray, text: memoryview, pairs: np.ndarray, links: np.ndarray) -> None:
        if len(text):
            if self.text is None:
                self.text = hashlib.sha256()
            else:
                self.text.update(b";")
            self.text.update(text[:-1])
        self.numbers += numbers
        self.pairs.append((pairs, links))

    def row(self, doc_id: int | None) -> tuple:
        pairs, links = self.pairs[0] if len(self.pairs) == 1 else _added(self.pairs)
        return doc_id, *self.numbers.tolist(), self.text.hexdigest() if self.text else "", pairs, links


def _added(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of several counts, with their sums."""
    pairs, place = np.unique(np.concatenate([pairs for pairs, _ in found]), return_inverse=True)
    return pairs, np.bincount(place, weights=np.concatenate([n for _, n in found]), minlength=len(pairs)).astype(np.int64)


def token_links(docs: DataFrame, path_a: str, path_b: str, batch_chars: int = BATCH_CHARS) -> DataFrame:
    """Encode and align all of ``docs`` (``doc_id``, ``text``).

    Returns one row per input row: the numbers of tokens, groups and links, the
    digest of its groups, and ``pairs`` of linked ids (the first id times 2**32,
    plus the second) with the number of their ``links`` in this text.
    """

    def align(each: Iterator[dict]) -> Iterator[tuple]:
        known, tally = _chunk_tokens(path_a, path_b), _Tally()
        writer = GroupText(tuple(map(len, known.widths)))
        for rows, more, found in aligned_batches(each, known, batch_chars):
            parts = _per_text(found, writer, len(rows))
            for k, (row, part) in enumerate(zip(rows, parts)):
                tally.add(*part)
                if not more or k + 1 < len(rows):
                    yield tally.row(row["doc_id"])
                    tally = _Tally()

    return map_rows(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")), align,
                    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
                    "pairs array<long>, links array<int>", batch_rows=500)


def _per_text(found: Overlaps | None, writer: GroupText, rows: int) -> Iterator[tuple]:
    """For each text of a batch: its four numbers, its groups as text, and its pairs with their links."""
    if found is None:
        none = np.zeros(0, dtype=np.int64)
        yield from ((np.zeros(4, dtype=np.int64), memoryview(b""), none, none) for _ in range(rows))
        return
    doc_a, per_text = found.a["doc"].to_numpy(), partial(np.bincount, minlength=rows)
    numbers = np.stack([per_text(doc_a), per_text(found.b["doc"].to_numpy()), per_text(doc_a[found.begins_a]),
                        per_text(found.doc)], axis=1)
    text, at = writer.write(found, rows)
    # One number holds text, first and second id, so that a plain sort brings equal ones together.
    second = writer.sizes[1]
    held = np.sort((found.doc * writer.sizes[0] + (found.pair >> 32)) * second + (found.pair & (PAIR - 1)))
    first = np.flatnonzero(np.append(True, held[1:] != held[:-1]))
    links, (upper, lower) = np.diff(first, append=len(held)), np.divmod(held[first], second)
    doc, upper = np.divmod(upper, writer.sizes[0])
    pairs, cuts = upper * PAIR + lower, np.searchsorted(doc, np.arange(rows + 1))
    for k in range(rows):
        yield numbers[k], text[at[k]:at[k + 1]], pairs[cuts[k]:cuts[k + 1]], links[cuts[k]:cuts[k + 1]]


def pair_counts(aligned: DataFrame, held_pairs: int = HELD_PAIRS) -> DataFrame:
    """How many links of all texts join each pair of ids: ``pair``, ``n`` and ``best``.

    ``best`` says that no other pair of the second id has more.  Each task adds
    up its own texts, and hands over what it has whenever it holds ``held_pairs``.
    """

    def parts(pairs: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
        for at in range(0, len(pairs), 100_000):
            yield pa.RecordBatch.from_arrays([pa.array(pairs[at:at + 100_000]), pa.array(n[at:at + 100_000])], names=["pair", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64))
        for batch in batches:
            found = _added([found, tuple(column.flatten().to_numpy() for column in batch.columns)])
            if len(found[0]) > held_pairs:
                yield from parts(*found)
                found = (found[0][:0], found[1][:0])
        yield from parts(*found)

    counted = aligned.select("pairs", "links").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    # One id of the second side meets no more others than the first side has ids.
    most = F.max("n").over(Window.partitionBy(F.pmod("pair", F.lit(PAIR))))
    return counted.withColumn("best", F.col("n") == most)


def frequent_pairs(counts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """At most ``most`` of the pairs with the highest counts, sorted: pair, count and whether it is the best."""
    power = F.floor(F.log2("n")).cast("int")
    powers = {row["power"]: row["pairs"] for row in counts.groupBy(power.alias("power")).agg(F.count(F.lit(1)).alias("pairs")).collect()}
    lowest, total = 64, 0
    for at in sorted(powers, reverse=True):
        total += powers[at]
        if total > most:
            break
        lowest = at
    held = counts.where(power >= lowest).toArrow().sort_by("pair")
    return tuple(held[name].to_numpy() for name in ("pair", "n", "best"))


def align_tokens(docs: DataFrame, path_a: str, path_b: str, held_pairs: int = HELD_PAIRS,
                 batch_chars: int = BATCH_CHARS) -> DataFrame:
    """Align two tokenizers' tokens over all of ``docs`` (``doc_id``, ``text``).

    ``path_a`` is a byte-level BPE tokenizer, ``path_b`` a SentencePiece model;
    both encode each text with a space before it.  Returns one row per input
    row: ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``
    (pairs of overlapping tokens), ``n_best`` (links whose pair of ids is the
    most frequent of its second id, ties included), ``count_sum`` (how often
    the pairs of all its links occur over all texts) and ``groups_sha256`` (of
    the groups as text, such as ``1,2|3;4|5``).

    Null and empty texts, and those that either side's tokens do not give back
    byte for byte, have no tokens: zeros and an empty string.  Each worker holds
    the ``held_pairs`` most frequent pairs; the counts of others are joined.
    Texts are aligned about ``batch_chars`` characters at a time.
    """
    aligned = staged(token_links(docs, path_a, path_b, batch_chars), "token-links")
    counts = staged(pair_counts(aligned, held_pairs), "token-pairs")
    held = docs.sparkSession.sparkContext.broadcast(frequent_pairs(counts, held_pairs))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, count, best = held.value
        for number, batch in enumerate(batches):
            lists = batch.column("pairs")
            sizes = np.diff(lists.offsets.to_numpy())
            pairs, links = lists.flatten().to_numpy(), batch.column("links").flatten().to_numpy().astype(np.int64)
            place = np.searchsorted(known, pairs)
            found = np.append(known, -1)[place] == pairs
            place[~found] = len(known)
            ends = np.append(0, np.cumsum(sizes))

            def per_text(values: np.ndarray) -> np.ndarray:
                return np.diff(np.append(0, np.cumsum(values))[ends])

            left = np.append(0, np.cumsum(~found))[ends].astype(np.int32)
            rows = (TaskContext.get().partitionId() << 40) + (number << 20) + np.arange(len(sizes))
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows), *batch.columns[:6], pa.array(per_text(links * np.append(best, False)[place])),
                 pa.array(per_text(links * np.append(count, 0)[place])),
                 pa.ListArray.from_arrays(left, pairs[~found]), pa.ListArray.from_arrays(left, links[~found])],
                names=["row", *batch.schema.names[:6], "n_best", "count_sum", "pairs", "links"])

    numbers = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]
    longs = ", ".join(f"{name} long" for name in numbers)
    found = aligned.select(*numbers, "groups_sha256", "pairs", "links").mapInArrow(
        look_up, f"row long, {longs}, groups_sha256 string, n_best long, count_sum long, pairs array<long>, links array<long>")
    if counts.count() > len(held.value[0]):
        found = staged(found, "token-counts")
        rest = (found.select("row", F.inline(F.arrays_zip("pairs", "links"))).withColumnRenamed("pairs", "pair").join(counts, "pair")
                .groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("links"))).alias("more_best"),
                                    F.sum(F.col("links") * F.col("n")).alias("more_sum")))
        found = (found.join(rest, "row", "left").withColumn("n_best", F.col("n_best") + F.coalesce("more_best", F.lit(0)))
                 .withColumn("count_sum", F.col("count_sum") + F.coalesce("more_sum", F.lit(0))))
    return found.select(*numbers, "n_best", "count_sum", "groups_sha256")
