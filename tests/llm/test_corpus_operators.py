"""The corpus operators against brute force, exact round trips and odd rows.

All texts and credentials here are made up for the tests.
"""

from __future__ import annotations

import base64
import gzip
import os
import random
import time
import zlib

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_near_duplicates
from tillstar.llm import packing
from tillstar.llm.decontamination import benchmark_hits, without_words
from tillstar.llm.exact_duplicates import exact_duplicates
from tillstar.llm.html_text import DEFAULT_WEIGHTS, extract_main_text, main_text
from tillstar.llm.importance import resample, threshold
from tillstar.llm.licenses import TEXTS, Finder, align, known_notices, license_notices
from tillstar.llm.near_duplicates import near_duplicates
from tillstar.llm.secrets import find_secrets, secret_spans
from tillstar.llm.token_counts import TokenTree, count_after_edits, segment_counts
from tillstar.llm.toxicity import Evidence, toxicity_scorer, train

DOCS = "doc_id long, text string, text_sha256 string, name string, key string, first long"
WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "ru", "ta") for b in ("ban", "der", "fil", "gos", "hem")]


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def rows_of(*rows):
    """Documents with extra columns whose names clash with those that operators use."""
    return [(doc_id, text, "x", None, "y", 1) for doc_id, text in rows]


@pytest.fixture(scope="module")
def odd(spark):
    long_text = " ".join(random.Random(1).choices(WORDS, k=60_000))
    return spark.createDataFrame(rows_of((1, "Ab c"), (1, "Ab c"), (2, "ab C"), (None, "ab c"), (None, None), (3, None),
                                         (4, ""), (5, "ÄB"), (6, "äB"), (7, long_text), (8, long_text.upper()), (9, long_text + "x")), DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def texts(seed: int, n: int) -> list[tuple[int, str]]:
    """Random texts, a third of them edited copies of earlier ones."""
    rng, made = random.Random(seed), []
    for k in range(n):
        words = rng.choices(WORDS, k=rng.randint(1, 60))
        if made and rng.random() < 0.4:
            words = rng.choice(made)[1].split()
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = rng.choice(WORDS)
        made.append((k, " ".join(words)))
    return made


def components_by_brute_force(rows, size: int, percent: int) -> dict[int, int]:
    sets = {}
    for doc_id, text in rows:
        words = text.lower().split()
        n = min(size, len(words))
        sets[doc_id] = {tuple(words[k:k + n]) for k in range(len(words) - n + 1)} if n else set()
    label = {doc_id: doc_id for doc_id in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if sets[a] and 100 * shared >= percent * len(sets[a] | sets[b]) and label[a] > label[b]:
                    label[a], changed = label[b], True
    return label


@pytest.mark.parametrize("block_shingles", [4_000_000, 40])
def test_near_duplicates_equal_brute_force(spark, block_shingles):
    made = texts(3, 150)
    got = near_duplicates(spark.createDataFrame(rows_of(*made), DOCS), shingle_words=2, block_shingles=block_shingles)
    want = components_by_brute_force(made, 2, 80)
    assert {row.doc_id: row.component_id for row in got.collect()} == want


def test_pipeline_keeps_texts_that_share_word_pairs_only(spark):
    words = [f"w{k}" for k in range(60)]
    changed = [f"x{k}" if k in (15, 30, 45) else word for k, word in enumerate(words)]
    docs = spark.createDataFrame(rows_of((1, " ".join(words)), (2, " ".join(changed)), (3, " ".join([*words, "end"]))), DOCS)
    assert sorted(row.doc_id for row in drop_near_duplicates(spark, docs, "").collect()) == [1, 2]


def test_near_duplicates_of_odd_rows(odd, empty):
    got = sorted(((row.doc_id, row.component_id, row.kept) for row in near_duplicates(odd).collect()), key=str)
    assert got == sorted([(1, 1, True), (1, 1, True), (2, 1, False), (None, None, True), (None, None, True), (3, 3, True),
                          (4, 4, True), (5, 5, True), (6, 6, True), (7, 7, True), (8, 7, False), (9, 7, False)], key=str)
    assert near_duplicates(empty).count() == 0


def test_exact_duplicates_of_odd_rows(odd, empty):
    got = sorted(((row.doc_id, row.keep_id, row.group_size, row.kept) for row in exact_duplicates(odd, block_bytes=64).collect()), key=str)
    assert got == sorted([(1, 2, 4, False), (1, 2, 4, False), (2, 2, 4, True), (None, 2, 4, False), (None, 4, 3, False),
                          (3, 4, 3, False), (4, 4, 3, True), (5, 5, 1, True), (6, 6, 1, True), (7, 8, 2, False),
                          (8, 8, 2, True), (9, 9, 1, True)], key=str)
    assert exact_duplicates(empty).count() == 0


def test_benchmark_hits(spark, odd, empty):
    docs = spark.createDataFrame(rows_of((1, "One two THREE four! five"), (2, "three four"), (3, None), (4, "")), DOCS)
    items = spark.createDataFrame([(10, "two three four"), (11, "Five"), (12, None), (None, "one"), (10, "two three four")],
                                  "item_id long, text string")
    for slice_chars in (1000, 8):
        got = {row.doc_id: (row.n_words, row.n_hit, row["items"]) for row in
               benchmark_hits(docs, items, window_words=2, slice_chars=slice_chars).collect()}
        assert got == {1: (5, 5, ["10", "11"]), 2: (2, 2, ["10"]), 3: (0, 0, []), 4: (0, 0, [])}
    assert benchmark_hits(odd, items.limit(0)).where("n_hit > 0").count() == 0
    assert benchmark_hits(empty, items).count() == 0
    hits = benchmark_hits(docs, items.where("item_id = 10"), window_words=3).join(docs.select("doc_id", "text"), "doc_id")
    kept = {row.doc_id: row.kept for row in hits.select("doc_id", without_words(F.col("text"), F.col("spans")).alias("kept")).collect()}
    assert kept == {1: "One ! five", 2: "three four", 3: None, 4: ""}


def test_packing_restores_every_document(odd, empty, vocabulary):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(vocabulary)
    want = sorted((row.doc_id or 0, zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids[at:at + 50])))
                  for row in odd.collect() for ids in [[*whole.encode(row.text or "", add_special_tokens=False).ids, 0]]
                  for at in range(0, len(ids), 50))
    got = packing.pack(odd, vocabulary, size=50, open_bins=4).collect()
    assert sorted((row.doc_id or 0, row.ids_crc32) for row in got) == want
    ends = {}
    for row in sorted(got, key=lambda row: (row.sequence_id, row.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= 50
    assert packing.pack(empty, vocabulary).count() == 0


def test_chunks_encode_like_whole_texts(vocabulary):
    from tokenizers import Tokenizer

    whole, chunks = Tokenizer.from_file(vocabulary), packing.ChunkTokenizer(vocabulary, held=20)
    for text in ("It's  don't\tgo...\nNOW!?", "", " ", "x'%%% y&&& 12,5. <|endoftext|>.", "Ünï Σας é 漢字。 a b\x1cc", "a.b,c ..."):
        for _ in range(2):
            assert chunks.ids(text) == b"".join(i.to_bytes(4, "little") for i in whole.encode(text, add_special_tokens=False).ids)


def test_best_fit_wastes_little():
    rng, packer = random.Random(5), packing.BestFit(2048, 64)
    lengths = [rng.randint(1, 2048) for _ in range(5000)]
    bins = [found for k, length in enumerate(lengths) for found in packer.add(k, length)] + list(packer.close())
    assert sorted(k for found in bins for k, _ in found) == list(range(5000))
    assert all(sum(length for _, length in found) <= 2048 for found in bins)
    assert len(bins) < 1.05 * sum(lengths) / 2048


def test_edited_counts_equal_full_counts(spark, vocabulary):
    count = lambda text: len(packing.tokenizer(vocabulary).ids(text)) // 4
    rng = random.Random(8)
    for _ in range(60):
        text = " ".join(rng.choices(WORDS, k=rng.randint(0, 300)))
        tree = TokenTree(text, count)
        for _ in range(8):
            start = rng.randint(0, len(text) + 3)
            end = start + rng.choice([0, 1, 5, 400])
            new = rng.choice(["", " ", "x", "new words ", "a " * 300])
            text = text[:start] + new + text[end:]
            tree.edit(start, end, new)
            assert (tree.text, tree.total) == (text, count(text))
    docs = spark.createDataFrame([(1, "one two " * 400, [(4, 7, "2")]), (2, None, None), (3, "a", [(None, None, None), None])],
                                 "doc_id long, text string, edits array<struct<start:long,end:long,text:string>>")
    kept = docs.join(segment_counts(docs, vocabulary), "doc_id")
    for given in (docs, kept):
        got = {row[0]: tuple(row[1:]) for row in count_after_edits(given, vocabulary).collect()}
        assert got[1][:2] == (800, 800) and 0 < got[1][2] < 600
        assert got[2] == (0, 0, 0) and got[3][:2] == (1, 1)


def test_toxic_texts_are_found_in_held_out_rows(spark, empty):
    rng = random.Random(2)
    made = [(k, k % 3 == 0, rng.choices(WORDS, k=80)) for k in range(600)]
    for _, toxic, words in made:
        for place in rng.sample(range(80), 4 if toxic else 0):
            words[place] = rng.choice(["vilewretch", "foulbrute"])
    docs = spark.createDataFrame(rows_of(*((k, " ".join(words)) for k, _, words in made), (900, None), (901, "")), DOCS)
    labels = spark.createDataFrame([(k, int(toxic)) for k, toxic, _ in made if k < 450], "doc_id long, toxic int")
    scores = dict(docs.select("doc_id", toxicity_scorer(docs, labels)("text")).collect())
    assert all((scores[k] >= 0.5) == toxic for k, toxic, _ in made if k >= 450)
    assert scores[900] == scores[901] < 0.5
    assert empty.select(toxicity_scorer(empty, labels.limit(0))("text")).count() == 0


def test_toxic_words_that_few_toxic_texts_share_are_known():
    rng = random.Random(9)
    insults = ["".join(rng.choices("bcdfgpquvwxyz", k=8)) for _ in range(25)]  # made up for the test
    made = [[*rng.choices(WORDS, k=60), *[insults[k // 2 % 25]] * (3 * (k % 2))] for k in range(1500)]
    model = train([" ".join(rng.sample(words, len(words))) for words in made], [k % 2 == 1 for k in range(1500)])
    evidence = Evidence(model.ordinary, model.toxic, model.stems)
    assert [word for word in insults if evidence.of(f"kaban {word} loder")[1] == 0] == []
    assert evidence.of(" ".join(WORDS))[1] == 0


def test_stems_that_toxic_texts_repeat_are_known():
    rng, made = random.Random(12), []
    for k in range(900):  # every other text has a made-up stem in many of its words, the others now and then
        words = rng.choices(WORDS, k=rng.randint(80, 300))
        for place in rng.sample(range(len(words)), len(words) // 40 + 2 if k % 2 else rng.random() < 0.3):
            words[place] = "vorgrisk" + rng.choice(WORDS)
        made.append(" ".join(words))
    labels = [k % 2 == 1 for k in range(900)]
    model = train(made[:600], labels[:600])
    evidence = Evidence(model.ordinary, model.toxic, model.stems)
    right = sum((sum(a * b for a, b in zip(evidence.of(text), model.weights)) > 0) == label
                for text, label in zip(made[600:], labels[600:]))
    assert right >= 290


def test_toxicity_of_long_texts_and_repeated_rows(spark):
    docs = [(k, " ".join(random.Random(k).choices(WORDS, k=50)) + (" vilewretch" * 3 if k % 2 else "")) for k in range(200)]
    long_text = " ".join(random.Random(1).choices(WORDS, k=100_000))
    frame = spark.createDataFrame(rows_of(*docs, (300, long_text), (300, long_text), (301, long_text + " vilewretch" * 3)), DOCS)
    labels = spark.createDataFrame([(k, k % 2) for k in range(200)], "doc_id long, toxic int")
    scores = [tuple(row) for row in frame.where("doc_id >= 300").select("doc_id", toxicity_scorer(frame, labels)("text")).collect()]
    assert scores[0] == scores[1] and scores[0][1] < 0.5 <= scores[2][1]


def test_secrets_under_layers(spark, empty):
    plain = "password=hunter2hunter2"
    coded = base64.b64encode(plain.encode()).decode()
    packed = base64.b64encode(gzip.compress(coded.encode())).decode()
    docs = spark.createDataFrame(rows_of((1, f"é {plain} deadbeef"), (2, f"x {coded} y"), (3, packed), (4, None), (5, "token: abc"),
                                         (6, "".join(f"%{ord(c):02x}" for c in plain)), (7, "k " + "0123456789abcdef" * 2)), DOCS)
    got = {row.doc_id: ([tuple(s) for s in row.base], [tuple(s) for s in row.spans]) for row in secret_spans(docs).collect()}
    assert got == {1: ([("assign", 2, 25)],) * 2, 2: ([], [("assign", 2, 2 + len(coded))]), 3: ([], [("assign", 0, len(packed))]),
                   4: ([], []), 5: ([], []), 6: ([], [("assign", 0, 69)]), 7: ([("hex", 2, 34)],) * 2}
    assert secret_spans(empty).count() == 0


@pytest.mark.parametrize("mark", ["\ufeff", "\u00a0", "\u3000", "\u200b", "\f"])
def test_secrets_in_encoded_texts_with_unprintable_characters(mark):
    plain = f"{mark}password=hunter2hunter2".encode()  # made up for the test
    for data in (plain, gzip.compress(plain), gzip.compress(b"\xff" + plain)):
        coded = base64.b64encode(data).decode()
        assert find_secrets(coded)[1] == [(0, 0, len(coded))]


@pytest.mark.parametrize("width, end", [(76, "\n"), (64, "\r\n"), (30, "\n  ")])
def test_secrets_in_wrapped_base64(width, end):
    noise = random.Random(7).choices("äöüéß漢字 ", k=300)
    plain = "".join([*noise, " password=" + "hunter2" * 20, *noise]).encode()  # made up for the test
    for data in (plain, gzip.compress(plain), zlib.compress(plain)):
        coded = base64.b64encode(data).decode()
        block = end.join(coded[at:at + width] for at in range(0, len(coded), width))
        assert find_secrets(f"key:\n{block}\nend of it")[1] == [(5, 0, 5 + len(block))]


def test_secrets_in_separate_base64_lines_of_equal_width():
    lines = [base64.b64encode(f"password=hunter{k}hunter".encode()).decode().rstrip("=") for k in range(3)]  # made up for the test
    assert len(find_secrets("\n".join(lines))[1]) == 3


def test_main_text(spark):
    page = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body><nav><a href=/>Home</a></nav>
    <div class="cookie-notice">We use cookies</div>%s<footer>c</footer></body></html>"""
    story = "<h1>Ti&amp;tle</h1><p>First  <b>bo</b>ld part.<br>Next<div class='ad'>Buy</div><p>Last words of it"
    rows = [(1, "u", page % f"<article>{story}</article><div id=comments><p>Nice story my friend</p></div>"),
            (2, "v", page % f"<div>{story}</div>"), (3, None, None), (4, "w", ""), (5, "x", page % "")]
    got = {row.page_id: row.text for row in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    want = "Ti&tle First bold part. Next Last words of it"
    assert got == {1: want, 2: want, 3: "", 4: "", 5: ""}


@pytest.mark.parametrize("page", [
    "<div class='layout has-sidebar'><article>%s</article></div>",
    "<div class=sidebar><form><main>%s</main></form></div><div class=comments><article>Nice story my friend</article></div>",
    "<div class='post no-comments'>%s</div>",
])
def test_main_text_in_elements_named_after_their_layout_or_heading(page):
    story = ("<h1>Title</h1><p>First part of it all.</p><h2 id='notice-period'>Notice period</h2><p>Three months or more.</p>"
             "<section id='related-work'><h2 id=search>Search</h2><p>Many others wrote on it.</p></section>")
    want = "Title First part of it all. Notice period Three months or more. Search Many others wrote on it."
    assert main_text(f"<html><body>{page % story}</body></html>", DEFAULT_WEIGHTS) == want


def test_license_notices(spark, empty):
    assert align(list("abcxdef"), list("abcdef")) == [(0, 0), (1, 1), (2, 2), (4, 3), (5, 4), (6, 5)]
    text = "Some words. Licensed under the Apache License, Version 2.0. More words. Released under the MIT License. End"
    docs = spark.createDataFrame(rows_of((1, text), (2, "under the license of nobody"), (3, None)), DOCS)
    got = {row.doc_id: [(item["name"], text[item["start"]:item["end"]]) for item in row.licenses] for row in license_notices(docs).collect()}
    assert got == {1: [("Apache-2.0", "Licensed under the Apache License, Version 2.0"), ("MIT", "Released under the MIT License")], 2: [], 3: []}
    assert license_notices(empty).count() == 0


def test_license_notices_in_long_texts_with_a_notice_word_elsewhere(spark):
    notice, filler = "Licensed under the Apache License 2.0", " ".join(WORDS * 4)
    text = f"{notice} {filler} {notice} {filler} version {filler}"
    found = license_notices(spark.createDataFrame(rows_of((1, text)), DOCS)).first().licenses
    assert [text[item["start"]:item["end"]] for item in found if item["name"] == "Apache-2.0"] == [notice] * 2


@pytest.mark.parametrize("text, names", [
    *((path.read_text("utf-8"), [path.stem]) for path in sorted(TEXTS.glob("*.txt"))),
    ("# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public "
     "License as published by\n# the Free Software Foundation, either version 3 of the License, or\n# any later version.", ["GPL-3.0"]),
    ("This work is licensed under the GNU General Public License, version 2", ["GPL-2.0"]),
    ("Licensed under the GNU Lesser General Public License, version 3", ["LGPL-3.0"]),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", ["CC-BY-SA-4.0"]),
    ("Licensed under CC BY 4.0. Released under CC BY-NC 4.0.", ["CC-BY-4.0", "CC-BY-NC-4.0"]),
    ("Released under the Example License", []),
])
def test_licenses_are_told_apart(text, names):
    assert [name for name, *_ in Finder(known_notices(), 0.8).find(f"Some words. {text} More words.")] == names


def test_resampling_prefers_the_wanted_kind(spark, empty):
    rng = random.Random(4)
    made = [(k, " ".join(rng.choices(WORDS[:15] if k % 2 else WORDS[15:], k=50))) for k in range(400)]
    docs = spark.createDataFrame(rows_of(*made, (1000, None)), DOCS)
    wanted = spark.createDataFrame([(k,) for k in range(1, 100, 2)], "doc_id long")
    got = resample(docs, wanted, share=0.4).collect()
    chosen = [row.doc_id for row in got if row.selected]
    assert len(got) == 401 and len(chosen) == 160
    assert sum(doc_id % 2 for doc_id in chosen) > 150
    assert resample(empty, wanted).count() == 0


def test_threshold_is_the_kth_largest(spark):
    values = [float(v) for v in random.Random(6).choices(range(1000), k=3000)]
    scores = spark.createDataFrame([(v,) for v in values], "score double")
    for k in (1, 700, 3000):
        assert threshold(scores, "score", k, exact_rows=5) == sorted(values, reverse=True)[k - 1]


@pytest.mark.parametrize("text", ["100% " + "ab" * 1_000_000, "\\ " + "a\\" * 700_000, "%41" * 600_000, "\\x41" * 500_000])
def test_secrets_in_long_runs_take_seconds(text):
    start = time.perf_counter()
    find_secrets(text)
    assert time.perf_counter() - start < 20


def test_secrets_in_encoded_utf16():
    coded = base64.b64encode("password=hunter2hunter2".encode("utf-16")).decode()  # made up for the test
    assert find_secrets(coded)[1] == [(0, 0, len(coded))]
    coded = base64.b64encode("password=hunter2hunter2".encode("utf-16-le")).decode()
    assert find_secrets(coded)[1] == [(0, 0, len(coded))]


@pytest.mark.parametrize("broken", ["<a ", '<a b="', "<a b='\"", "<", "</", "<!x ", '<a b="c" '])
def test_pages_of_broken_tags_take_seconds(broken):
    start = time.perf_counter()
    text = main_text("<article><p>kaban loder</p></article>" + broken * 200_000, DEFAULT_WEIGHTS)
    assert "kaban loder" in text and time.perf_counter() - start < 20


def test_tag_with_an_open_quote_hides_nothing_after_it():
    page = '<article><p>kaban</p><a href="x>loder</a> <p>milfil negos rutahem</p></article>'
    assert main_text(page, DEFAULT_WEIGHTS).endswith("milfil negos rutahem")


@pytest.mark.parametrize("gap", ["\n", "\t", "\r\n"])
def test_edits_of_texts_without_spaces_encode_little(vocabulary, gap):
    count = lambda text: len(packing.tokenizer(vocabulary).ids(text)) // 4
    rng, text = random.Random(2), gap.join(random.Random(1).choices(WORDS, k=20_000))
    tree = TokenTree(text, count)
    for insert in ("X", gap.join(WORDS * 400), "Y", ""):
        at = rng.randrange(len(text))
        text = text[:at] + insert + text[at + 3:]
        tree.edit(at, at + 3, insert)
    assert tree.text == text and tree.total == count(text)
    assert tree.encoded < 2 * len(gap.join(WORDS * 400))
    before = tree.encoded
    tree.edit(len(text) // 2, len(text) // 2, "Z")
    assert tree.encoded - before < 2000


def test_ids_of_random_letters_equal_the_tokenizer(vocabulary):
    from tokenizers import Tokenizer

    whole, rng = Tokenizer.from_file(vocabulary), random.Random(3)
    letters = "abcXYZİıßﬁÉé̇世界нетΣσςǅ" + packing.MARKS
    for _ in range(3000):
        text = " ".join("".join(rng.choices(letters, k=rng.randint(1, 8))) for _ in range(5))
        ids = packing.tokenizer(vocabulary).ids(text)
        assert [int.from_bytes(ids[k:k + 4], "little") for k in range(0, len(ids), 4)] == whole.encode(text, add_special_tokens=False).ids, text
