"""Training texts drawn by their likeness to a target, with Arrow's text kernels.

Texts and target are counted as runs of consecutive words, hashed into buckets.
A bucket's gain is the logarithm of how much likelier it is in the target.  A
text's weight is the sum of its gains; with Gumbel noise added, the highest
scores are a sample without replacement whose chances follow the weights.

Words never become Python strings: Arrow lower-cases and splits a batch of
texts, flattens the lists and numbers the distinct words.  Shifted numbers make
longer runs, and only distinct words and pairs are hashed.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.tables import staged
from tillstar.operators.ranking import rank_rows

# What separates words: every ASCII character but letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SLICE_BYTES = 8_000_000


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    """``texts`` in parts of about ``SLICE_BYTES``, which bounds the memory that words take."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(texts):
        before = int(sizes[at - 1]) if at else 0
        end = max(at + 1, int(np.searchsorted(sizes, before + SLICE_BYTES, side="right")))
        yield texts.slice(at, end - at)
        at = end


def features(texts: pa.Array, max_words: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every run of 1 to ``max_words`` words of ``texts``: the text it is in, and its bucket.

    The third array holds the number of words of each text.
    """
    split = pc.split_pattern_regex(pc.ascii_lower(texts).cast(pa.binary()), SEPARATORS)
    owner, words = pc.list_parent_indices(split), pc.list_flatten(split)
    real = pc.greater(pc.binary_length(words), 0)  # a separator at either end leaves an empty word
    owner = owner.filter(real).to_numpy(zero_copy_only=False)
    encoded = words.filter(real).dictionary_encode()
    word = encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    names = encoded.dictionary.to_pylist()

    crcs = np.fromiter(map(zlib.crc32, names), dtype=np.uint32, count=len(names))
    run, owners, found = word, [owner], [crcs[word]]
    for size in range(2, max_words + 1):
        # Each run of one word less, followed by the next word of the same text.
        whole = owner[:max(0, len(owner) - size + 1)] == owner[size - 1:]
        pairs, run_of = np.unique(run[:len(whole)] * len(names) + word[size - 1:], return_inverse=True)
        longer = np.fromiter((zlib.crc32(b" " + names[pair % len(names)], int(crcs[pair // len(names)]))
                              for pair in pairs.tolist()), dtype=np.uint32, count=len(pairs))
        owners.append(owner[:len(whole)][whole])
        found.append(longer[run_of][whole])
        run, crcs = run_of, longer
    counts = np.bincount(owner, minlength=len(texts))
    return np.concatenate(owners), np.concatenate(found) % np.uint32(buckets), counts


def bucket_counts(texts: DataFrame, max_words: int, buckets: int) -> np.ndarray:
    """How many runs of words of all ``texts`` (``text``) fall into each bucket.

    Each task adds up its own texts, and one sum per bucket reaches the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for part in _slices(batch.column(0)):
                total += np.bincount(features(part, max_words, buckets)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], names=["bucket", "n"])

    found = np.zeros(buckets, dtype=np.int64)
    counted = texts.select(F.col("text").cast("string")).mapInArrow(count, "bucket int, n long")
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():
        found[bucket] = n
    return found


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of target to raw probability per bucket, rounded down, with one added to each count."""
    all_raw, all_target = int(raw.sum()) + len(raw), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * all_raw / ((s + 1) * all_target)))
                     for s, t in zip(raw.tolist(), target.tolist())], dtype=np.int64)


def draw_by_importance(docs: DataFrame, target: DataFrame, percent: int = 10, max_words: int = 2, min_words: int = 20,
                       buckets: int = 10_000, seed: int = 0) -> DataFrame:
    """Draw ``percent`` of ``docs`` (``doc_id``, ``text``) so that they resemble ``target`` (``text``).

    A word is a run of letters, digits and characters beyond ASCII; A-Z count
    as a-z.  Returns one row per input row: ``doc_id``, ``n_words``,
    ``n_features`` (its runs of 1 to ``max_words`` words), ``weight``, ``score``
    and ``rank`` (1 for the highest score drawn, null if not drawn).

    Texts of fewer than ``min_words`` words are scored but neither drawn nor
    counted in the share; null and empty texts have no words and weight 0.
    Noise depends on the id and ``seed`` alone, so repeated rows score alike;
    ties go to the smaller id, and an id comes before none.
    """
    gains = bucket_gains(bucket_counts(docs, max_words, buckets), bucket_counts(target, max_words, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in _slices(batch.column(1)):
                owner, bucket, words = features(part, max_words, buckets)
                sums = np.bincount(owner, weights=np.take(gains, bucket), minlength=len(part))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(part)), pa.array(words, pa.int64()),
                     pa.array(np.bincount(owner, minlength=len(part)), pa.int64()), pa.array(sums.astype(np.int64))],
                    names=["doc_id", "n_words", "n_features", "weight"])
                at += len(part)

    weighed = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
               .mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long"))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    drawn = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / F.lit(2.0 ** 32)))).cast("long")
    scored = staged(weighed.withColumn("score", F.col("weight") + noise), "importance-scores")
    enough = F.col("n_words") >= min_words
    draws = scored.where(enough).count() * percent // 100
    ranked = rank_rows(scored, [enough.desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_last()], kind="long")
    return ranked.withColumn("rank", F.when(enough & (F.col("rank") <= draws), F.col("rank")))
