"""Words of a text as 64-bit hashes, computed over its UTF-8 bytes with numpy.

A word is a maximal run of word bytes.  Its hash is a polynomial over random
values per byte, taken from prefix sums, so the cost does not depend on the
number of words.  Letters A-Z count as a-z.
"""

from __future__ import annotations

import numpy as np

_CHUNK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)[_LOWER]

# Every byte but a space and the control characters tab to carriage return.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[32, 9, 10, 11, 12, 13]] = False

# Letters, digits and every byte of a character beyond ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


_tables: list[np.ndarray] = []


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    if not _tables or len(_tables[0]) < n:
        size = max(n, 1 << 16)
        _tables[:] = [_powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)]
    return _tables


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all of its bits."""
    with np.errstate(over="ignore"):
        h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return h ^ (h >> np.uint64(31))


def word_spans(data: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (exclusive) of each word in ``data``."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = np.take(word_bytes, data)
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_hashes(text: bytes, word_bytes: np.ndarray) -> np.ndarray:
    """Hash of each word of ``text``, in order.

    Long texts are taken in pieces that end between words, so the working
    memory is bounded unless a single word is longer than a piece.
    """
    data, found, at = np.frombuffer(text, dtype=np.uint8), [], 0
    while at < len(data):
        end = at + _CHUNK
        while end < len(data) and word_bytes[data[end - 1]]:
            gaps = np.flatnonzero(~word_bytes[data[at:end]])
            end = at + int(gaps[-1]) + 1 if len(gaps) else end + _CHUNK
        piece = data[at:end]
        starts, ends = word_spans(piece, word_bytes)
        if len(starts):
            powers, inverses = _power_tables(len(piece))
            with np.errstate(over="ignore"):
                sums = np.zeros(len(piece) + 1, dtype=np.uint64)
                np.cumsum(np.take(_VALUES, piece) * powers[:len(piece)], out=sums[1:])
                found.append(mix((sums[ends] - sums[starts]) * inverses[starts]))
        at = end
    return np.concatenate(found) if found else np.zeros(0, dtype=np.uint64)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words; empty when there are fewer."""
    if len(words) < size:
        return np.zeros(0, dtype=np.uint64)
    n = len(words) - size + 1
    h = np.zeros(n, dtype=np.uint64)
    with np.errstate(over="ignore"):
        for k in range(size):
            h = h * np.uint64(_BASE) + words[k:k + n]
    return mix(h)
