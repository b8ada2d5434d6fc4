"""Benchmark passages against a plain search, on random texts of few words."""

from __future__ import annotations

import pickle
import random
import re

import pytest

from tillstar.llm.decontamination import Windows, benchmark_hits


def plain_search(text: str | None, items: list[tuple], size: int) -> tuple[int, int, list[str]]:
    """Words, hit words and owning items, by comparing every window with every other."""
    def words(value):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), value or ""))

    own, hit, owners = words(text), set(), set()
    for item, passage in items:
        known = words(passage)
        n = min(size, len(known))
        for a in range(len(known) - n + 1 if n else 0):
            for b in range(len(own) - n + 1):
                if own[b:b + n] == known[a:a + n]:
                    hit.update(range(b, b + n))
                    owners.add(item)
    return len(own), len(hit), sorted(owners - {None})


@pytest.mark.parametrize("slice_chars", [100, 1_000_000])
def test_hits_equal_a_plain_search(spark, slice_chars):
    rng = random.Random(3)

    def text(longest):
        return "".join(rng.choice(["a", "B", "b", "é", "É", "7", "c"]) + rng.choice([" ", "-", "\n ", "@"]) for _ in range(rng.randrange(longest)))

    items = [(f"i{k}", text(12)) for k in range(40)] + [("i0", text(12)), (None, "c c c c"), ("x", None), ("y", "!"), ("z", "b")]
    docs = [(k, text(60)) for k in range(150)] + [(900, None), (901, ""), (902, "c c c c"), (902, "c c c c")]
    found = benchmark_hits(spark.createDataFrame(docs, "doc_id long, text string"),
                           spark.createDataFrame(items, "item_id string, text string"), 4, slice_chars)
    assert (sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found.collect())
            == sorted((doc, *plain_search(value, items, 4)) for doc, value in docs))


def test_windows_take_a_few_times_the_size_of_the_benchmark():
    rng = random.Random(1)
    items = [(str(k), " ".join(f"w{rng.randrange(10**5)}" for _ in range(200))) for k in range(1000)]
    assert len(pickle.dumps(Windows(items, 10))) < 8 * sum(len(text) for _, text in items)
