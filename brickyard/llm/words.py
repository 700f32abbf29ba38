"""Words of whole text columns as numpy arrays.

A word is a run of characters other than space and the ASCII controls tab to
carriage return; A-Z count as a-z.  An Arrow text column already holds its
texts end to end, so one pass of array operations finds and hashes the words
of many documents at once, without a Python string per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The same words as a regular expression, for SQL functions.
WORD = r"[^\x20\x09-\x0D]+"

# Texts taken together, in bytes; a longer text is taken alone.
SLICE_BYTES = 2 << 20

_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def powers(n: int, base: np.uint64 = _BASE) -> np.ndarray:
    """The first ``n`` powers of the hash base, modulo 2**64."""
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@cache
def _kept_powers(base: np.uint64) -> np.ndarray:
    return powers(SLICE_BYTES, base)


def _powers_of_slice(n: int, base: np.uint64) -> np.ndarray:
    return _kept_powers(base)[:n] if n <= SLICE_BYTES else powers(n, base)


def slices(*texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes of text each, over all given columns, or of one longer row."""
    ends = np.cumsum(sum(np.asarray(pc.binary_length(t).fill_null(0), np.int64) for t in texts))
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield start, stop
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes end to end and the n + 1 offsets between them; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


@dataclass
class Words:
    """``hashes``, ``starts`` and ``stops`` (bytes) of all words; text i has those from bounds[i] to bounds[i+1]."""

    hashes: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray
    data: np.ndarray


def words_of(texts: pa.Array, blank: np.ndarray = _BLANK) -> Words:
    """The words of all texts; ``blank`` tells for every byte whether it parts words."""
    data, offsets = text_bytes(texts)
    data = _LOWER[data]
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(offsets), np.int64), data)
    solid = ~blank[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    before, after = np.r_[False, solid[:-1]], np.r_[solid[1:], False]
    starts = np.flatnonzero(solid & (~before | cut[:-1]))
    stops = np.flatnonzero(solid & (~after | cut[1:])) + 1
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), starts, stops, bounds, data)
    # A word's polynomial hash is a difference of running sums, moved back to the word's first byte.
    sums = np.cumsum(np.r_[np.uint64(0), _BYTE_CODES[data] * _powers_of_slice(len(data), _BASE)])
    hashes = (sums[stops] - sums[starts]) * _powers_of_slice(len(data), _INVERSE)[starts]
    return Words(mix(hashes), starts, stops, bounds, data)


def shingles_of(words: Words, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and the n + 1 bounds between texts.

    A text with fewer words has its whole sequence as one shingle; one without words has none.
    """
    counts = np.diff(words.bounds)
    last = np.repeat(words.bounds[1:], counts)
    n = len(words.hashes)
    at = np.arange(n)
    total = np.zeros(n, np.uint64)
    for j, factor in enumerate(powers(width + 1)[1:]):
        if j < n:
            total[: n - j] += np.where(at[: n - j] + j < last[: n - j], words.hashes[j:] * factor, np.uint64(0))
    whole = np.repeat((counts < width) & (counts > 0), counts) & (at == np.repeat(words.bounds[:-1], counts))
    kept = (at + width <= last) | whole
    return mix(total[kept]), np.r_[0, np.cumsum(kept)][words.bounds]
