"""Words, word hashes and shingles of whole Arrow string columns, computed with NumPy.

A word is a run of bytes other than space and the control characters tab to
carriage return. A-Z count as a-z. Hashes are 64 bits, the same on every
machine and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: What separates words, and a word, as regular expressions.
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
_SLICE_BYTES = 1 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def n_words(text: Column) -> Column:
    """How many words a text has; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly: a bijection whose every output bit depends on every input bit."""
    x = values.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


_FOLDED = np.arange(256, dtype=np.uint64)
_FOLDED[65:91] += np.uint64(32)
_BYTE_VALUES = mix((_FOLDED + np.uint64(1)) * np.uint64(_MULTIPLIER))
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n-1, modulo 2^64."""
    if len(_powers.get(base, ())) < n:
        factors = np.full(max(n, _SLICE_BYTES), base, np.uint64)
        factors[0] = 1
        _powers[base] = np.multiply.accumulate(factors)
    return _powers[base][:n]


def slices(texts: pa.Array, size: int = _SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """The column in runs of rows of about ``size`` bytes, each with its first row; nulls read as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
        yield start, texts.slice(start, stop - start)
        start = stop


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in order, and where each row's words begin (one entry more than rows).

    A word's hash is a polynomial of its bytes, taken from running sums over the
    whole column, so no word is ever cut out as an object.
    """
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    inside = ~_IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)  # a new row begins here
    edge[offsets] = True
    gap = np.ones(len(data) + 1, bool)
    gap[1:-1] = ~inside[:-1]
    starts = np.flatnonzero(inside & (gap[:-1] | edge[:-1]))
    gap[:-2] = ~inside[1:]
    gap[-2] = True
    ends = np.flatnonzero(inside & (gap[:-1] | edge[1:])) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power_table(_MULTIPLIER, len(data)), out=sums[1:])
    inverse = _power_table(pow(_MULTIPLIER, -1, 1 << 64), len(data))
    return mix((sums[ends] - sums[starts]) * inverse[starts]), np.searchsorted(starts, offsets)


def combine(words: np.ndarray, starts: np.ndarray, positions: tuple[int, ...]) -> np.ndarray:
    """One hash for the words at ``positions`` after each of ``starts``."""
    out = np.full(len(starts), len(positions), np.uint64)
    for p in positions:
        out = out * np.uint64(_MULTIPLIER) + words[starts + p]
    return mix(out)


def shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and where each row's begin.

    A row with fewer words has one shingle, its whole sequence; a row without words has none.
    """
    words, offsets = word_hashes(texts)
    counts = np.diff(offsets)
    per_row = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    out_offsets = np.concatenate([[0], np.cumsum(per_row)])
    starts = np.repeat(offsets[:-1] - out_offsets[:-1], per_row) + np.arange(out_offsets[-1])
    lengths = np.repeat(np.minimum(counts, width), per_row)
    out = np.zeros(len(starts), np.uint64)
    for n in np.unique(lengths):
        at = lengths == n
        out[at] = combine(words, starts[at], tuple(range(n)))
    return out, out_offsets
