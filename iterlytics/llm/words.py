"""Splits whole UTF-8 texts into hashed words by array arithmetic, one bounded block of rows at a time.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed and carriage
return. No Python object is made per word, so the cost is a few passes over the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\r\x0b\x0c"
MULTIPLIER = 0x9E3779B97F4A7C15
INVERSE = pow(MULTIPLIER, -1, 2**64)

IS_SPACE = np.isin(np.arange(256), list(SPACES))
BYTE_KEYS = np.random.default_rng(1).integers(1, 2**64, 256, dtype=np.uint64)
#: The same keys with A-Z hashed as a-z.
FOLDED_KEYS = BYTE_KEYS.copy()
FOLDED_KEYS[ord("A") : ord("Z") + 1] = BYTE_KEYS[ord("a") : ord("z") + 1]

_powers = {MULTIPLIER: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        factors = np.full(max(n, 1 << 18), base, np.uint64)
        factors[0] = 1
        _powers[base] = np.multiply.accumulate(factors)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class SpanHasher:
    """64-bit hashes of any spans of a sequence, equal for equal content wherever it stands."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _power(MULTIPLIER, len(values)), out=self.sums[1:])
        self.back = _power(INVERSE, len(values) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts])


@dataclass
class Block:
    """Consecutive rows of a batch with their bytes and words; positions count from the block's start."""

    first: int
    last: int
    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray
    hashes: np.ndarray
    spans: SpanHasher

    @property
    def n_rows(self) -> int:
        return self.last - self.first

    @property
    def n_words(self) -> np.ndarray:
        return np.bincount(self.row, minlength=self.n_rows)

    @property
    def word_bounds(self) -> np.ndarray:
        """Index of each row's first word, and the number of words at the end."""
        return np.concatenate([[0], np.cumsum(self.n_words)])

    def count(self, marked: np.ndarray) -> np.ndarray:
        """Marked bytes of each row."""
        sums = np.concatenate([[0], np.cumsum(marked, dtype=np.int64)])
        return sums[self.bounds[1:]] - sums[self.bounds[:-1]]


def word_blocks(texts: pa.Array, keys: np.ndarray = BYTE_KEYS, block_bytes: int = 1 << 18) -> Iterator[Block]:
    """Blocks of whole rows of about `block_bytes`; a longer text is a block of its own. Null reads as empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1)
        yield _block(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], keys)
        first = last


def _block(first: int, last: int, data: np.ndarray, bounds: np.ndarray, keys: np.ndarray) -> Block:
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~IS_SPACE[data]
    begins = np.zeros(len(data) + 1, bool)
    begins[bounds] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | begins[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | begins[1:])) + 1
    row = np.searchsorted(bounds, starts, side="right") - 1
    spans = SpanHasher(keys[data])
    return Block(first, last, data, bounds, starts, ends, row, spans(starts, ends), spans)


def by_row(hashes: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within the same row."""
    return mix(hashes ^ mix(row.astype(np.uint64) + np.uint64(1)))
