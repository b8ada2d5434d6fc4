"""Near-duplicate documents by HyperMinHash sketches and exact confirmation.

Each document becomes the set of its word shingles.  A HyperMinHash sketch
holds, for each of 256 buckets of the hash space, the leading zeros and the
next ten bits of the smallest hash.  Documents that agree on all registers of
one band are candidates; within a group of candidates, an estimate from the
sketches, corrected for chance collisions, picks the pairs whose full sets are
compared.  Groups of linked documents are connected components.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.components import connected_components
from tillstar.llm.tables import map_rows, staged
from tillstar.llm.words import NOT_SPACE, mix, window_hashes, word_hashes

BUCKET_BITS, MANTISSA_BITS = 8, 10
BUCKETS = 1 << BUCKET_BITS
BAND_REGISTERS = 6
BANDS = BUCKETS // BAND_REGISTERS
# For each bucket, all buckets in a random order: where an empty one looks for a value.
DONORS = np.random.default_rng(7).permuted(np.tile(np.arange(BUCKETS, dtype=np.uint8), (BUCKETS, 1)), axis=1)


def shingle_set(text: str | None, shingle_words: int) -> np.ndarray:
    """Sorted distinct hashes of the shingles; a shorter text is one shingle."""
    words = word_hashes((text or "").encode("utf-8", "surrogatepass"), NOT_SPACE)
    return np.unique(window_hashes(words, min(shingle_words, len(words)))) if len(words) else words


def registers(shingles: np.ndarray) -> np.ndarray:
    """One 16-bit register per bucket: leading zeros and mantissa of its smallest hash; 0 if empty."""
    found = np.zeros(BUCKETS, dtype=np.uint16)
    buckets = (shingles >> np.uint64(64 - BUCKET_BITS)).astype(np.intp)
    first = np.flatnonzero(np.diff(buckets, prepend=-1))  # the set is sorted, so the first is the smallest
    rest = shingles[first] << np.uint64(BUCKET_BITS) | np.uint64(1 << (BUCKET_BITS - 1))
    exponent = np.frexp(rest.astype(np.float64))[1]
    exponent -= (rest < (np.uint64(1) << (exponent - 1).astype(np.uint64))) & (exponent > 0)  # rounded up to a power
    zeros = (64 - exponent).astype(np.uint64)
    mantissa = (rest << zeros << np.uint64(1)) >> np.uint64(64 - MANTISSA_BITS)
    found[buckets[first]] = ((zeros + np.uint64(1)) << np.uint64(MANTISSA_BITS) | mantissa).astype(np.uint16)
    return found


def band_keys(sketch: np.ndarray) -> np.ndarray:
    """A key per band of registers; an empty register takes the value of its first filled donor."""
    empty = np.flatnonzero(sketch == 0)
    dense = sketch.astype(np.uint64)
    dense[empty] = sketch[DONORS[empty, np.argmax((sketch != 0)[DONORS[empty]], axis=1)]]
    dense = dense[:BANDS * BAND_REGISTERS].reshape(BANDS, BAND_REGISTERS)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    with np.errstate(over="ignore"):
        for column in dense.T:
            keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


def similar(one: np.ndarray, others: np.ndarray, size: int, sizes: np.ndarray, similarity: float) -> np.ndarray:
    """Which of ``others`` may reach ``similarity`` with ``one``, by their sketches.

    The share of equal registers, less the collisions to expect by chance,
    estimates the similarity; five standard errors are allowed for.
    """
    used = np.count_nonzero((others != 0) | (one != 0), axis=1)
    equal = np.count_nonzero((others == one) & (one != 0), axis=1)
    ratio = np.minimum(size, sizes) / np.maximum(size, sizes)
    chance = used * 0.17 * 2.0 ** (1 - MANTISSA_BITS) * 4 * ratio / (1 + ratio) ** 2
    estimate = (equal - chance) / np.maximum(used - chance, 1)
    slack = 5 * np.sqrt(similarity * (1 - similarity) / used)
    return (estimate >= similarity - slack) & (ratio >= similarity - 1e-9)


def confirmed_links(ids: list[int], sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links that span each group of documents whose sets reach the similarity.

    Walks outward from one document at a time and compares it only with those
    not reached yet, so a tight group costs one pass and no link between two
    groups is missed.
    """
    sizes = np.array([len(s) for s in sets])
    sketches = np.stack([registers(s) for s in sets])
    left = np.arange(len(ids))
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = left[similar(sketches[at], sketches[left], sizes[at], sizes[left], percent / 100)]
            if not len(near):
                continue
            rows = np.concatenate([sets[k] for k in near])
            place = np.minimum(np.searchsorted(sets[at], rows), sizes[at] - 1)
            shared = np.add.reduceat((sets[at][place] == rows).astype(np.int64), np.cumsum(sizes[near]) - sizes[near])
            linked = near[100 * shared >= percent * (sizes[at] + sizes[near] - shared)]
            for k in linked:
                yield ids[at], ids[k]
            queue.extend(linked)
            left = np.setdiff1d(left, linked, assume_unique=True)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                    percent: int = 80, block_shingles: int = 4_000_000) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Words are separated by spaces and the control characters tab to carriage
    return; A-Z count as a-z.  Returns one row per input row: ``doc_id``,
    ``n_shingles`` (size of its set), ``component_id`` (smallest id that its
    links reach, itself included) and ``kept`` (it is that smallest one).

    Empty and null texts link with nothing.  Rows without an id keep a null
    ``component_id`` and are kept.  Ids are expected to be unique: of rows that
    share one, each takes the group of its own text.  Documents with equal sets are one node of the graph,
    so groups of exact copies cost no comparisons.  Groups of candidates with
    more than ``block_shingles`` shingles are compared block against block, in
    separate tasks.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def sketches(each: Iterator[dict]) -> Iterator[tuple]:
        for row in each:
            shingles = shingle_set(row["text"], shingle_words)
            if len(shingles):
                name = hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
                yield row["doc_id"], len(shingles), name, band_keys(registers(shingles)).tolist()
            else:
                yield row["doc_id"], 0, None, None

    sketched = staged(map_rows(rows, sketches, "doc_id long, n_shingles long, set_id binary, bands array<long>"),
                      "near-sketches")
    classes = staged(
        sketched.where("set_id is not null and doc_id is not null").groupBy("set_id")
        .agg(F.min(F.struct("doc_id", "n_shingles", "bands")).alias("first")).select("set_id", "first.*"), "near-classes")
    keys = classes.select("doc_id", F.explode("bands").alias("key"))
    buckets = staged(keys.groupBy("key").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n"))
                     .where("n > 1").select("key", "first"), "near-buckets")
    # A document has at most one first document per band; linking all of them to the smallest keeps the graph small.
    firsts = (keys.join(buckets, "key").groupBy("doc_id").agg(F.collect_set("first").alias("firsts"))
              .select(F.array_min("firsts").alias("one"), F.explode(F.array_union("firsts", F.array("doc_id"))).alias("two")))
    candidates = firsts.where("one != two").distinct()
    groups = connected_components(candidates)
    links = _links(rows, groups, classes, shingle_words, percent, block_shingles)
    linked = connected_components(links).select(F.col("node").alias("class_id"), "component")

    names = classes.select("set_id", F.col("doc_id").alias("class_id"))
    found = (sketched.select("doc_id", "n_shingles", "set_id").join(names, "set_id", "left")
             .join(linked, "class_id", "left"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "class_id", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def _links(rows: DataFrame, groups: DataFrame, classes: DataFrame, shingle_words: int, percent: int,
           block_shingles: int) -> DataFrame:
    """Confirmed links within each group of candidates, from the documents' full texts."""
    members = groups.join(classes.groupBy(F.col("doc_id").alias("node")).agg(F.sum("n_shingles").alias("size")), "node")
    sizes = staged(members.groupBy("component").agg(F.sum("size").alias("total")), "near-groups")
    blocks = F.ceil(F.col("total") / F.lit(block_shingles)).cast("long")
    placed = members.join(sizes, "component").select(
        F.col("node").alias("doc_id"), F.col("component").alias("grp"), blocks.alias("blocks"),
        F.pmod(F.xxhash64("node"), blocks).alias("block"))

    def sets(each: Iterator[dict]) -> Iterator[tuple]:
        for row in each:
            shingles = shingle_set(row["text"], shingle_words)
            if len(shingles):
                yield row["doc_id"], row["grp"], row["blocks"], row["block"], shingles.tobytes()

    # Each block meets every other block of its group once; a group of one block meets itself.
    partner = F.when(F.col("blocks") == 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda k: k != F.col("block")))
    found = map_rows(rows.join(placed.hint("shuffle_hash"), "doc_id"), sets,
                     "doc_id long, grp long, blocks long, block long, shingles binary", batch_rows=200)
    meetings = (found.withColumn("partner", F.explode(partner))
                .select("doc_id", "shingles", "grp", F.least("block", "partner").alias("low"),
                        F.greatest("block", "partner").alias("high"))
                .repartition("grp", "low", "high").sortWithinPartitions("grp", "low", "high", "doc_id"))

    def link(each: Iterator[dict]) -> Iterator[tuple]:
        for _, group in groupby(each, key=lambda row: (row["grp"], row["low"], row["high"])):
            ids, held = [], []
            for row in group:
                ids.append(row["doc_id"])
                held.append(np.frombuffer(row["shingles"], dtype=np.uint64))
            yield from confirmed_links(ids, held, percent)

    return map_rows(meetings, link, "a long, b long")
