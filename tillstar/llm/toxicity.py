"""Toxicity scores from compression distance.

Two zstandard dictionaries are trained, one on ordinary text and one on the
strings that set toxic texts apart.  A window of text is compressed with the
ordinary dictionary alone and with both.  What it gains from the toxic one is
evidence; the words of a window that gains are then weighed one by one.

Some insults are stems that ordinary words hold now and then, and toxic texts in
word after word.  They have a dictionary of their own, compared with none at
all, and count by the share of a text's words that gain from it.

A logistic curve, fitted to labelled texts, turns the evidence of a whole text
into a score with 0.5 as the threshold.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 5
SURPRISE = 15.0  # one string in 10,000 gets there by chance
MOST_RARE = 1 << 16  # bytes, half of what the compressor looks back on
MOST_WINDOWS = 60_000
WINDOW_WORDS = 8
STEM_GAIN = 4  # bytes that a word saves when it holds a known stem
STEM_WORDS = 3  # different words of one text that a stem is in
_SETTINGS = {"window_log": 17, "hash_log": 16, "chain_log": 16, "search_log": 5, "min_match": 5, "target_length": 0,
             "strategy": zstandard.STRATEGY_GREEDY, "write_content_size": False, "write_dict_id": False,
             "write_checksum": False}


@dataclass(frozen=True)
class ToxicityModel:
    """The three dictionaries and the logistic curve over a text's evidence."""

    ordinary: bytes
    toxic: bytes
    stems: bytes
    weights: tuple[float, ...]


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


class Gains:
    """Bytes that a window saves when one dictionary takes the place of another."""

    def __init__(self, plain: bytes, richer: bytes, around: bytes) -> None:
        settings = zstandard.ZstdCompressionParameters(**_SETTINGS)
        # Known text around each window: zstandard finds no match in the last bytes
        # of its input, and stores input as it is when it saves too little.
        self.before, self.after = around[-40:], around[-80:-60]
        self.coders = []
        for content in (plain, richer):
            held = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            held.precompute_compress(compression_params=settings)
            self.coders.append(zstandard.ZstdCompressor(dict_data=held, compression_params=settings))

    def gain(self, window: bytes) -> int:
        data = self.before + b" " + window + b" " + self.after
        plain, richer = self.coders
        return len(plain.compress(data)) - len(richer.compress(data))

    def words(self, words: list[bytes], least: int) -> list[int]:
        """Gains of the single words that save ``least`` bytes, in windows that do."""
        found = []
        for at in range(0, len(words), WINDOW_WORDS):
            window = words[at:at + WINDOW_WORDS]
            if self.gain(b" ".join(window)) >= least:
                found += [gain for gain in map(self.gain, window) if gain >= least]
        return found


class Evidence:
    """What the dictionaries find in a text."""

    def __init__(self, ordinary: bytes, toxic: bytes, stems: bytes) -> None:
        self.insults = Gains(ordinary, toxic + ordinary, ordinary)
        self.stems = Gains(bytes(len(stems)), stems, bytes(80)) if stems.strip(b"\x01") else None
        # A window would hide the few bytes that a stem saves, so words are compressed alone, and remembered.
        self.has_stem = lru_cache(1 << 18)(lambda word: len(word) >= STEM_GAIN and self.stems.gain(word) >= STEM_GAIN)

    def of(self, text: str | None) -> tuple[float, float, float, float]:
        """One, the total and largest gain of single words, and how dense words with known stems are."""
        words = words_of(text)
        gains = self.insults.words(words, 2)
        stems = sum(map(self.has_stem, set(words))) if self.stems else 0
        return 1.0, math.log1p(sum(gains)), float(max(gains, default=0)), stems / math.sqrt(len(words) + 1)


def _grams(word: bytes) -> list[bytes]:
    padded = b" " + word
    return [padded[k:k + GRAM] for k in range(len(padded) - GRAM + 1)]


def _surprise(toxic: int, ordinary: int, share: float) -> float:
    """Log-likelihood ratio of a string that so many toxic and ordinary texts have, against one that ignores the label."""
    n = toxic + ordinary
    return 2 * sum(k * math.log(k / (n * part)) for k, part in ((toxic, share), (ordinary, 1 - share)) if k)


def _telling_strings(texts: list[str], toxic: list[bool]) -> list[bytes]:
    """Strings, as often as they occur, that toxic texts have more than by chance, and hardly any other text has.

    Chance goes by the length of the texts, as long ones hold more strings of any kind.
    """
    held, sizes, lengths = (Counter(), Counter()), Counter(toxic), Counter()
    for text, label in zip(texts, toxic):
        words = words_of(text)
        lengths[label] += len(words)
        held[label].update({gram for word in set(words) for gram in _grams(word)})
    share = lengths[True] / max(1, lengths.total())
    telling = {gram for gram, n in held[True].items()
               if held[False][gram] <= 0.001 * sizes[False] and n > share * (n + held[False][gram])
               and _surprise(n, held[False][gram], share) >= SURPRISE}
    found = []
    for text, label in zip(texts, toxic):
        for word in words_of(text) if label else ():
            padded, end, start = b" " + word, -1, 0
            for k, gram in enumerate(_grams(word)):
                if gram in telling:
                    if k > end:
                        found += [padded[start:end]] if end > 0 else []
                        start = k
                    end = k + GRAM
            found += [padded[start:end]] if end > 0 else []
    return found


def _repeated_stems(texts: list[str], toxic: list[bool]) -> bytes:
    """Strings that more toxic texts than others have in several words, the most frequent last."""
    held, lengths = (Counter(), Counter()), Counter()
    different = dict.fromkeys(zip(texts, toxic))
    for text, label in different:
        words = set(words_of(text))
        lengths[label] += len(words)
        grams = Counter(gram for word in words for gram in set(_grams(word)))
        held[label].update(gram for gram, n in grams.items() if n >= STEM_WORDS)
    share = lengths[True] / max(1, lengths.total())
    telling = {gram for gram, n in held[True].items()
               if n > held[False][gram] and _surprise(n, held[False][gram], share) >= SURPRISE}
    stems = Counter()
    for word in (word for text, label in different if label for word in dict.fromkeys(words_of(text))):
        for known, run in groupby(enumerate(_grams(word)), key=lambda gram: gram[1] in telling):
            places = [place for place, _ in run]
            if known:
                stems[(b" " + word)[places[0]:places[-1] + GRAM]] += 1
    # Nothing is found in the last bytes of a dictionary, nor in a very short one.
    return (b"".join(stem for stem, _ in reversed(stems.most_common()))[-MOST_RARE:] + b"\x01" * 16).rjust(256, b"\x01")


def _dictionary(samples: list[bytes], size: int) -> bytes:
    """The strings of a trained dictionary; for samples too few to train on, the samples themselves."""
    try:
        trained = zstandard.train_dictionary(size, samples, level=3).as_bytes()
        return trained[trained.rfind(b"\x00") + 1:].rjust(256)  # the tables before the strings end in zeros
    except zstandard.ZstdError:
        return b" ".join(dict.fromkeys(samples))[-size:].rjust(256)


def train(texts: list[str], toxic: list[bool], max_windows: int = MOST_WINDOWS) -> ToxicityModel | None:
    """Fit the dictionaries and the curve; None unless both classes occur.

    The ordinary dictionary is trained on ``max_windows`` windows at most, drawn
    at random.  Of strings that set toxic texts apart, as many bytes are kept as
    the compressor can look back on, the most frequent first.
    """
    if len(set(toxic)) < 2:
        return None
    rng = np.random.default_rng(11)
    windows = [b" ".join(words[at:at + WINDOW_WORDS]) for text, label in zip(texts, toxic) if not label
               for words in [words_of(text)] for at in range(0, len(words), WINDOW_WORDS)]
    ordinary = _dictionary([windows[k] for k in rng.permutation(len(windows))[:max_windows]], 4096)
    strings = _telling_strings(texts, toxic)
    samples = [b"".join(strings[k] for k in rng.integers(0, len(strings), 20)) for _ in range(2000)] if strings else []
    known = _dictionary(samples, 1024)
    # Training keeps the frequent strings; the rare ones go before them.
    rare = [string for string, _ in reversed(Counter(strings).most_common()) if string not in known]
    known = b"".join(rare)[-MOST_RARE:] + known
    stems = _repeated_stems(texts, toxic)
    evidence = Evidence(ordinary, known, stems)
    x = np.array([evidence.of(text) for text in texts])
    y = np.array(toxic, dtype=float)
    w = np.zeros(x.shape[1])
    for _ in range(50):  # Newton's method, slightly regularised
        p = 1 / (1 + np.exp(-np.clip(x @ w, -60, 60)))
        w += np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.01 * np.eye(len(w)), x.T @ (y - p) - 0.01 * w)
    return ToxicityModel(ordinary, known, stems, tuple(float(v) for v in w))


def labelled_sample(docs: DataFrame, labels: DataFrame, max_texts: int) -> tuple[list[str], list[bool]]:
    """At most ``max_texts`` texts of each class, the same ones on each call.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).
    """
    picked = [labels.where(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts)
              for value in (0, 1)]
    chosen = picked[0].unionByName(picked[1]).select(F.col("doc_id").alias("_id"), F.col("toxic").alias("_toxic"))
    rows = (docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("_id", "text", "_toxic")
            .where("text is not null").toLocalIterator())
    found = sorted({(row[0], row[1], row[2] == 1) for row in rows})
    return [text for _, text, _ in found], [label for *_, label in found]


def toxicity_scorer(docs: DataFrame, labels: DataFrame, max_texts: int = 3000) -> Callable[[Column], Column]:
    """A function that turns a column of texts into scores from 0 to 1; 0.5 and more is toxic.

    The model is fitted on at most ``max_texts`` labelled texts of each class
    (``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``toxic``); the whole of every text is scored.  Null and empty texts have no
    evidence and get the low score that goes with it.  Without labels of both
    classes, each score is 0.
    """
    model = train(*labelled_sample(docs, labels, max_texts))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        evidence = model and Evidence(model.ordinary, model.toxic, model.stems)
        for texts in batches:
            found = [evidence.of(text) for text in texts] if model else []
            yield pd.Series(1 / (1 + np.exp(-np.clip(np.array(found).reshape(-1, 4) @ model.weights, -60, 60)))
                            if model else np.zeros(len(texts)))

    return score
