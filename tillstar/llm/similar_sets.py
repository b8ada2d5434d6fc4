"""Exact similarity join over word shingles, with small and large sets joined in different ways.

Two sets that are alike share a subset of a known size.  A small set has few
such subsets, so all of them are listed and looked up.  A large set has too
many: its shingles are looked up in inverted lists instead, rarest first, and
only as many of them as similar sets cannot all differ in.  The size at which
sets count as large is the one that costs the fewest rows.  Candidates from
both ways are confirmed on their full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, groupby
from math import comb

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.components import connected_components
from tillstar.llm.near_duplicates import confirmed_links, shingle_set
from tillstar.llm.tables import map_rows, staged
from tillstar.llm.words import mix

HELD = 64  # shingles of each set that are kept, those with the smallest hashes
MISSED = 1e-7  # chance that two similar sets share fewer of these than looked for


def shared_at_least(one: int, two: int, percent: int) -> int:
    """How many elements two sets of these sizes share when they are alike."""
    return -(-percent * (one + two) // (100 + percent))


@lru_cache(maxsize=None)
def subset_sizes(n: int, boundary: int, percent: int) -> tuple[int, ...]:
    """Sizes of the subsets that a set of ``n`` may share with one of ``boundary`` elements or fewer."""
    partners = range(-(-percent * n // 100), min(boundary, 100 * n // percent) + 1)
    return tuple(sorted({shared_at_least(n, m, percent) for m in partners}))


@lru_cache(maxsize=None)
def _left_out(n: int, size: int) -> np.ndarray:
    return np.array(list(combinations(range(n), n - size)), dtype=np.intp).reshape(comb(n, size), n - size)


def subset_keys(shingles: np.ndarray, boundary: int, percent: int) -> np.ndarray:
    """A key for each subset that the set may share with another small one."""
    spread = mix(shingles)
    with np.errstate(over="ignore"):
        keys = [mix(spread.sum(dtype=np.uint64) - spread[_left_out(len(shingles), size)].sum(axis=1, dtype=np.uint64))
                for size in subset_sizes(len(shingles), boundary, percent)]
    return np.concatenate(keys).view(np.int64) if keys else np.zeros(0, dtype=np.int64)


@lru_cache(maxsize=None)
def held_in_common(percent: int) -> int:
    """How many of their ``HELD`` smallest hashes two large similar sets share, but for a chance of ``MISSED``."""
    share, chance = percent / 100, 0.0
    for n in range(HELD + 1):
        chance += comb(HELD, n) * share ** n * (1 - share) ** (HELD - n)
        if chance > MISSED:
            return n
    return HELD


def cheapest_boundary(sizes: dict[int, int], percent: int) -> int:
    """The largest size of a small set that costs the fewest rows.

    ``sizes`` counts the sets of each size, with ``HELD`` for that size and
    more.  Subsets are shuffled twice, the entries of inverted lists three times.
    """

    def cost(boundary: int) -> int:
        subsets = sum(count * comb(n, size) for n, count in sizes.items() if n <= boundary
                      for size in subset_sizes(n, boundary, percent))
        return 2 * subsets + 3 * sum(n * count for n, count in sizes.items() if 100 * n >= percent * (boundary + 1))

    return min(range(HELD), key=cost)


def similar_set_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80, boundary: int | None = None,
                       block_shingles: int = 4_000_000) -> DataFrame:
    """Group documents (``doc_id``, ``text``) whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Words are separated by spaces and the control characters tab to carriage
    return; A-Z count as a-z; a text with fewer words than a shingle is one.
    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of its set)
    and ``component_id`` (smallest id that its links reach, itself included).

    Null and empty texts link with nothing.  Rows without an id have no
    component.  Of rows that share an id, each belongs where its text does.
    Equal sets count once, so exact copies cost no comparisons.  ``boundary``
    is the size up to which sets count as small, by default the cheapest.
    Groups of candidates with more than ``block_shingles`` shingles are compared
    block against block, in separate tasks.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def sketches(each: Iterator[dict]) -> Iterator[tuple]:
        for row in each:
            shingles = shingle_set(row["text"], shingle_words)
            yield (row["doc_id"], len(shingles), _name(shingles) if len(shingles) else None,
                   shingles[:HELD].view(np.int64).tolist())

    sketched = staged(map_rows(rows, sketches, "doc_id long, n_shingles long, set_id binary, held array<long>"),
                      "similar-sketches")
    sets = staged(sketched.where("set_id is not null and doc_id is not null").groupBy("set_id")
                  .agg(F.min(F.struct("doc_id", "n_shingles", "held")).alias("first")).select("set_id", "first.*"),
                  "similar-sets")
    if boundary is None:
        sizes = sets.groupBy(F.least("n_shingles", F.lit(HELD)).alias("n")).agg(F.count(F.lit(1)).alias("count")).collect()
        boundary = cheapest_boundary({row["n"]: row["count"] for row in sizes}, percent)
    keys = staged(_small(sets, boundary, percent).unionByName(_large(sets, boundary, percent)), "similar-keys")
    firsts = keys.groupBy("key").agg(F.min("set_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    candidates = keys.join(firsts, "key").where("set_id != first").select("first", "set_id").distinct()
    links = _confirmed(rows, sets, connected_components(candidates), shingle_words, percent, block_shingles)
    linked = connected_components(links).select(F.col("node").alias("set_id"), "component")

    placed = staged(sets.select("set_id", "doc_id").join(linked, "set_id", "left")
                    .select("set_id", "doc_id", F.coalesce("component", "set_id").alias("component")), "similar-placed")
    smallest = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = sketched.drop("held").join(placed.join(smallest, "component").select("set_id", "component_id"), "set_id", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"))


def _name(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _small(sets: DataFrame, boundary: int, percent: int) -> DataFrame:
    """Keys of the subsets of each small set."""

    def subsets(each: Iterator[dict]) -> Iterator[tuple]:
        for row in each:
            held = np.array(row["held"], dtype=np.int64).view(np.uint64)
            for key in subset_keys(held, boundary, percent).tolist():
                yield row["set_id"], key

    return map_rows(sets.where(F.col("n_shingles") <= boundary).select("set_id", "held"), subsets, "set_id binary, key long")


def _large(sets: DataFrame, boundary: int, percent: int) -> DataFrame:
    """The rarest shingles of each large set, and of small ones that a large one may be similar to.

    A shingle in no other set leads nowhere.  Of the others, all but as many as
    similar sets share at least are enough to meet every similar set.
    """
    large = sets.where(100 * F.col("n_shingles") >= percent * (boundary + 1))
    entries = large.select("set_id", "n_shingles", F.explode("held").alias("key"))
    lists = staged(entries.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "similar-lists")
    # A set that is held whole, as are all sets that it may be similar to, needs no allowance for chance.
    shared = (F.when(F.col("n_shingles") <= HELD * percent // 100, F.ceil(F.col("n_shingles") * percent / 100))
              .otherwise(held_in_common(percent)).cast("int"))
    met = (entries.join(lists, "key").groupBy("set_id", "n_shingles")
           .agg(F.array_sort(F.collect_list(F.struct("n", "key"))).alias("met"))
           .where(F.size("met") >= shared))
    rarest = F.slice("met", F.lit(1), F.size("met") - shared + 1)
    return met.select("set_id", F.explode(rarest["key"]).alias("key"))


def _confirmed(rows: DataFrame, sets: DataFrame, groups: DataFrame, shingle_words: int, percent: int,
               block_shingles: int) -> DataFrame:
    """Links that span the similar sets within each group of candidates, from the full texts."""
    members = groups.join(sets.select(F.col("set_id").alias("node"), "doc_id", "n_shingles"), "node")
    totals = staged(members.groupBy("component").agg(F.sum("n_shingles").alias("total")), "similar-groups")
    blocks = F.ceil(F.col("total") / F.lit(block_shingles)).cast("long")
    placed = members.join(totals, "component").select(
        "doc_id", "node", F.col("component").alias("grp"), blocks.alias("blocks"),
        F.pmod(F.xxhash64("node"), blocks).alias("block"))

    def full(each: Iterator[dict]) -> Iterator[tuple]:
        for row in each:
            shingles = shingle_set(row["text"], shingle_words)
            if _name(shingles) == row["node"]:  # rows with other texts may have the same id
                yield row["node"], row["grp"], row["blocks"], row["block"], shingles.tobytes()

    # Each block meets every other block of its group once; a group of one block meets itself.
    partner = F.when(F.col("blocks") == 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda k: k != F.col("block")))
    meetings = (map_rows(rows.join(placed.hint("shuffle_hash"), "doc_id"), full,
                         "node binary, grp binary, blocks long, block long, shingles binary", batch_rows=200)
                .withColumn("partner", F.explode(partner))
                .select("node", "shingles", "grp", F.least("block", "partner").alias("low"),
                        F.greatest("block", "partner").alias("high"))
                .repartition("grp", "low", "high").sortWithinPartitions("grp", "low", "high", "node"))

    def link(each: Iterator[dict]) -> Iterator[tuple]:
        for _, group in groupby(each, key=lambda row: (row["grp"], row["low"], row["high"])):
            held = {row["node"]: np.frombuffer(row["shingles"], dtype=np.uint64) for row in group}
            yield from confirmed_links(list(held), list(held.values()), percent)

    return map_rows(meetings, link, "a binary, b binary")
