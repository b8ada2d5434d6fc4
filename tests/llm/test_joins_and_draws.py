"""Token alignment, importance draws and the similarity join against brute force.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from tillstar.llm import similar_sets, token_alignment
from tillstar.llm.importance_draw import draw_by_importance
from tillstar.llm.similar_sets import cheapest_boundary, similar_set_groups, subset_keys
from tillstar.llm.token_alignment import align_tokens, chunks_of

DOCS = "doc_id long, text string, start long, pair string, rank int, key long, component string"
WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "ru", "ta") for b in ("ban", "der", "fil", "gos", "hem")]


def docs_of(spark, rows):
    """Documents with extra columns whose names clash with those that operators use."""
    return spark.createDataFrame([(doc_id, text, 1, "p", 2, 3, None) for doc_id, text in rows], DOCS)


def copied_texts(seed: int, n: int, longest: int) -> list[tuple[int, str]]:
    """Random texts of all lengths, half of them edited copies of earlier ones."""
    rng, made = random.Random(seed), []
    for k in range(n):
        words = rng.choices(WORDS, k=rng.randint(1, longest))
        if made and rng.random() < 0.5:
            words = rng.choice(made)[1].split()
            for _ in range(rng.randint(0, 2)):
                words[rng.randrange(len(words))] = rng.choice(WORDS)
        made.append((k, " ".join(words)))
    return made


# ------------------------------------------------------------ similar sets


def groups_by_brute_force(rows, size: int, percent: int) -> dict:
    sets = {}
    for doc_id, text in rows:
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
        n = min(size, len(words))
        sets[doc_id] = {tuple(words[k:k + n]) for k in range(len(words) - n + 1)} if n else set()
    label = {doc_id: doc_id for doc_id in sets}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a]
              and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in linked:
            label[a] = label[b] = min(label[a], label[b])
    return {doc_id: (len(sets[doc_id]), label[doc_id]) for doc_id in sets}


@pytest.mark.parametrize("boundary", [None, 0, 14, 30])
def test_similar_sets_are_grouped_as_by_brute_force(spark, boundary):
    rows = copied_texts(5, 220, 45) + [(1000 + k, text) for k, text in copied_texts(6, 60, 200)]
    found = similar_set_groups(docs_of(spark, rows), shingle_words=2, percent=85, boundary=boundary).collect()
    assert {row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in found} == groups_by_brute_force(rows, 2, 85)


def test_large_groups_are_compared_in_blocks(spark):
    rng = random.Random(3)
    base = rng.choices(WORDS, k=150)
    rows = [(k, " ".join(base[:k % 5] + [f"w{k}"] + base[k % 5 + 1:])) for k in range(60)]
    found = similar_set_groups(docs_of(spark, rows), 3, 90, block_shingles=500).collect()
    assert {row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in found} == groups_by_brute_force(rows, 3, 90)


def test_similar_small_sets_share_a_subset():
    rng = similar_sets.np.random.default_rng(1)
    for n in range(1, 20):
        base = rng.integers(0, 2 ** 63, 40, dtype="uint64")
        for m in range(n, 20):
            shared = similar_sets.shared_at_least(n, m, 85)
            if shared <= n:
                one, two = base[:n], similar_sets.np.concatenate([base[:shared], base[20:20 + m - shared]])
                assert set(subset_keys(one, 20, 85)) & set(subset_keys(two, 20, 85))


def test_boundary_follows_the_cost():
    assert cheapest_boundary({5: 1_000, 64: 10}, 85) >= 5
    assert cheapest_boundary({40: 1_000_000}, 85) < 40


def test_similar_sets_of_odd_rows(spark):
    long_text = " ".join(random.Random(1).choices(WORDS, k=50_000))
    rows = [(7, "Ab c"), (7, "Ab c"), (2, "ab\tC"), (None, "ab c"), (None, None), (3, None), (4, ""), (5, "ÄB"), (6, "äB"),
            (8, long_text), (9, long_text.upper() + " x"), (10, "ka lo"), (10, long_text)]
    found = similar_set_groups(docs_of(spark, rows), 4, 85)
    assert found.columns == ["doc_id", "n_shingles", "component_id"]
    got = Counter((row["doc_id"], row["component_id"]) for row in found.collect())
    assert got == Counter([(7, 2), (7, 2), (2, 2), (None, None), (None, None), (3, 3), (4, 4), (5, 5), (6, 6), (8, 8), (9, 8),
                           (10, 10), (10, 8)])
    assert similar_set_groups(docs_of(spark, []), 4, 85).count() == 0


# -------------------------------------------------------- importance draws


def draws_by_brute_force(docs, target, percent, max_words, min_words, seed) -> dict:
    def runs(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(words), [zlib.crc32(" ".join(words[k:k + n]).encode()) % 10_000
                            for n in range(1, max_words + 1) for k in range(len(words) - n + 1)]

    raw, wanted = (Counter(b for text in some for b in runs(text)[1]) for some in ([t for _, t in docs], target))
    total, all_wanted = raw.total() + 10_000, wanted.total() + 10_000
    rows = {}
    for doc_id, text in docs:
        n, buckets = runs(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * total / ((raw[b] + 1) * all_wanted))) for b in buckets)
        h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        rows[doc_id] = n, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
    able = sorted((doc_id for doc_id in rows if rows[doc_id][0] >= min_words), key=lambda d: (-rows[d][3], d))
    ranks = {doc_id: k + 1 for k, doc_id in enumerate(able[:percent * len(able) // 100])}
    return {doc_id: (*row, ranks.get(doc_id)) for doc_id, row in rows.items()}


@pytest.mark.parametrize("max_words", [1, 3])
def test_draws_equal_brute_force(spark, max_words):
    rng = random.Random(8)
    docs = [(k, rng.choice([" ", "-", "\n", "é "]).join(rng.choices(WORDS + ["ÉTÉ", "Ab", "", "9"], k=rng.randint(0, 50)))) for k in range(300)]
    docs += [(900, None), (901, ""), (902, "--- !"), (903, " ".join(WORDS * 2000))]
    target = [" ".join(rng.choices(WORDS[:8], k=40)) for _ in range(20)] + [None]
    found = draw_by_importance(docs_of(spark, docs), docs_of(spark, list(enumerate(target))), percent=30, max_words=max_words,
                               seed=2024).collect()
    assert {row["doc_id"]: tuple(row)[1:] for row in found} == draws_by_brute_force(docs, target, 30, max_words, 20, 2024)


def test_draws_prefer_texts_like_the_target(spark):
    docs = [(k, " ".join(random.Random(k).choices(WORDS[:15] if k % 2 else WORDS[15:], k=30))) for k in range(400)]
    target = docs_of(spark, [(0, " ".join(WORDS[:15] * 50))])
    drawn = draw_by_importance(docs_of(spark, docs), target, percent=40).where("rank is not null").collect()
    assert len(drawn) == 160 and sum(row["doc_id"] % 2 for row in drawn) > 150


def test_draws_of_repeated_rows_and_empty_tables(spark):
    text = " ".join(WORDS)
    found = draw_by_importance(docs_of(spark, [(1, text), (1, text), (None, text)]), docs_of(spark, []), percent=100).collect()
    assert sorted(row["rank"] for row in found) == [1, 2, 3]
    assert draw_by_importance(docs_of(spark, []), docs_of(spark, [(1, text)])).count() == 0


# --------------------------------------------------------- token alignment


@pytest.fixture(scope="module")
def paths() -> tuple[str, str]:
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def alignment_by_brute_force(docs, paths) -> list[tuple]:
    """Whole texts encoded at once, and every pair of tokens compared byte range by byte range."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    one, two = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    one.encode_special_tokens = True
    byte_level, rows, counts = decoders.ByteLevel(), [], Counter()

    def ranges(tokens):
        end = 0
        for token, width in tokens:
            yield token, end, end + width
            end += width

    tokens_of = token_alignment.byte_level_side(paths[0]).tokens
    for k in (300, 5000, 40_000):  # where the bytes are whole characters, the library decodes them alike
        if "�" not in (plain := byte_level.decode([one.id_to_token(k)])):
            assert tokens_of[k] == plain.encode()
    for doc_id, text in docs:
        groups, links = [], []
        if text:
            a = [(i, len(tokens_of[i])) for i in one.encode(" " + text, add_special_tokens=False).ids]
            pieces = [(i, bytes([int(p[3:5], 16)]) if two.is_byte(i) else p.replace("▁", " ").encode())
                      for i in two.encode(text) for p in [two.id_to_piece(i)]]
            if b"".join(raw for _, raw in pieces) == (" " + text).encode() == b"".join(tokens_of[i] for i, _ in a):
                a, b = list(ranges(a)), list(ranges([(i, len(raw)) for i, raw in pieces]))
                links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
                cuts = sorted({e for *_, e in a} & {e for *_, e in b})
                for start, end in zip([0, *cuts], cuts):
                    groups.append("|".join(",".join(str(i) for i, s, _ in side if start <= s < end) for side in (a, b)))
        counts.update(links)
        rows.append((doc_id, groups, links, len(a) if groups else 0, len(b) if groups else 0))
    best = defaultdict(int)
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    return sorted((doc_id, n_a, n_b, len(groups), len(links), sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links),
                   hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for doc_id, groups, links, n_a, n_b in rows)


def odd_texts(seed: int, n: int) -> list[tuple[int, str | None]]:
    rng = random.Random(seed)
    bits = ["the", "Hello", "naïve", "été", "世界", "🙂", "don't", "12345", "...", "<|endoftext|>", "<s>", "\n", "\t", " ", "  ", "   ", "\n ",
            " \n", " ", "　", "x" * 30, "ﬁ", "İ", "\x1c", "a b", "'s", "\r\n", "нет", "́"]
    made = [(k, "".join(rng.choice(bits) + rng.choice(["", " ", " "]) for _ in range(rng.randint(1, 25)))) for k in range(n)]
    return made + [(n, None), (n + 1, ""), (n + 2, " "), (n + 3, "a▁b"), (n + 4, "\n"), (n + 5, "  two"), (n + 6, "end  ")]


@pytest.mark.parametrize("held, batch", [(2_000_000, 1_000_000), (40, 1_000_000), (2_000_000, 50)])
def test_alignment_equals_brute_force(spark, paths, held, batch):
    docs = odd_texts(held + batch, 300)
    found = align_tokens(docs_of(spark, docs), *paths, held_pairs=held, batch_chars=batch).collect()
    assert sorted(tuple(row) for row in found) == alignment_by_brute_force(docs, paths)


def test_chunks_give_the_text_back():
    for _, text in odd_texts(4, 300):
        if text:
            assert "".join(chunks_of(text)) == " " + text


def test_alignment_of_repeated_rows_and_an_empty_table(spark, paths):
    found = align_tokens(docs_of(spark, [(1, "Some words"), (1, "Some words"), (None, "Some words")]), *paths).collect()
    assert len({tuple(row)[1:] for row in found}) == 1 and found[0]["count_sum"] == 3 * found[0]["n_links"]
    assert align_tokens(docs_of(spark, []), *paths).count() == 0
