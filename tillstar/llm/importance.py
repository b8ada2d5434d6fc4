"""Quality selection by importance resampling over hashed n-grams.

Two generative models count hashed words and word pairs: one over texts of the
wanted quality, one over all texts.  The ratio of a text's probabilities under
the two is its importance weight.  Adding Gumbel noise to the logarithm of the
weight and taking the largest values draws a sample without replacement, with
chances that follow the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.tables import map_rows, staged
from tillstar.llm.words import ALPHANUMERIC, window_hashes, word_hashes

BUCKETS = 10_000


def ngram_counts(text: str | None) -> np.ndarray:
    """How many words and word pairs of ``text`` fall into each bucket."""
    words = word_hashes((text or "").encode("utf-8", "surrogatepass"), ALPHANUMERIC)
    grams = np.concatenate([words, window_hashes(words, 2)]) % np.uint64(BUCKETS)
    return np.bincount(grams.astype(np.intp), minlength=BUCKETS)


def log_ratios(docs: DataFrame, wanted: DataFrame, max_wanted: int) -> np.ndarray:
    """Logarithm of wanted against overall probability per bucket.

    The overall counts come from all texts, the wanted ones from about
    ``max_wanted`` texts at most, picked by a hash of their ids.  That bounds
    the ids to broadcast, so no text is shuffled.  Each task adds up its own
    texts, and one sum per bucket reaches the driver.
    """
    ids = wanted.select("doc_id").where("doc_id is not null").distinct()
    share = min(1.0, max_wanted / max(1, ids.count()))
    picked = ids.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32)) < int(share * (1 << 32)))
    marked = (docs.select("doc_id", "text").join(F.broadcast(picked.withColumn("_wanted", F.lit(True))), "doc_id", "left")
              .select("text", "_wanted"))

    def rows(each: Iterator[dict]) -> Iterator[tuple]:
        every, chosen = np.zeros(BUCKETS, dtype=np.int64), np.zeros(BUCKETS, dtype=np.int64)
        for row in each:
            counts = ngram_counts(row["text"])
            every += counts
            if row["_wanted"]:
                chosen += counts
        for bucket in np.flatnonzero(every).tolist():
            yield bucket, int(every[bucket]), int(chosen[bucket])

    totals = map_rows(marked, rows, "bucket int, every long, chosen long").groupBy("bucket").agg(
        F.sum("every").alias("every"), F.sum("chosen").alias("chosen"))
    model = np.ones((2, BUCKETS))
    for bucket, every, chosen in totals.collect():
        model[:, bucket] += every, chosen
    every, chosen = np.log(model / model.sum(axis=1, keepdims=True))
    return chosen - every


def threshold(scores: DataFrame, column: str, k: int, exact_rows: int = 10_000) -> float:
    """The ``k``-th largest value of ``column``, by narrowing histograms rather than a global sort."""
    value = F.col(column)
    low, high = scores.agg(F.min(value), F.max(value)).first()
    above = 0
    while True:
        inside = scores.where((value >= low) & (value <= high))
        step = (high - low) / 1024
        if step <= 0 or low + step == low:
            return low
        bins = inside.groupBy(F.least(F.floor((value - low) / step), F.lit(1023)).alias("bin")).agg(
            F.count(F.lit(1)).alias("n"), F.min(value).alias("low"), F.max(value).alias("high")).collect()
        for row in sorted(bins, key=lambda row: -row["bin"]):
            if above + row["n"] >= k:
                low, high, n = row["low"], row["high"], row["n"]
                break
            above += row["n"]
        if low == high:
            return low
        if n <= exact_rows:
            rest = scores.where((value >= low) & (value <= high)).select(column).collect()
            return sorted((row[0] for row in rest), reverse=True)[k - above - 1]


def resample(docs: DataFrame, wanted: DataFrame, share: float = 0.5, seed: int = 0,
             max_wanted: int = 100_000) -> DataFrame:
    """Select ``share`` of ``docs`` (``doc_id``, ``text``) so that it resembles ``wanted`` (``doc_id``).

    Returns one row per input row: ``doc_id``, ``log_weight`` (log of the
    importance weight), ``score`` (with the noise) and ``selected``.
    The noise depends on the id and ``seed`` alone.  Texts without words have
    weight 0 in the logarithm; ties at the threshold are all selected.  The
    wanted texts' model is fitted on about ``max_wanted`` of them at most.
    """
    ratios = log_ratios(docs, wanted, max_wanted)

    def rows(each: Iterator[dict]) -> Iterator[tuple]:
        for row in each:
            counts = ngram_counts(row["text"])
            yield row["doc_id"], float(counts @ ratios)

    weights = map_rows(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), rows,
                       "doc_id long, log_weight double")
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    scores = staged(weights.withColumn("score", F.col("log_weight") - F.log(-F.log(uniform))), "importance")
    k = round(share * scores.count())
    if k == 0:
        return scores.withColumn("selected", F.lit(False))
    return scores.withColumn("selected", F.col("score") >= threshold(scores, "score", k))
