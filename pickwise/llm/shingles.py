"""Hashed words and word shingles of whole Arrow text columns, without a loop over words.

A running polynomial sum over the bytes of a block gives the hash of any word or
word prefix as a difference of two entries. Hashes have 64 bits; A-Z and a-z are
equal, and words are separated by spaces and the ASCII controls tab to carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

_BYTES = np.arange(256)
SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
NOT_ALPHANUMERIC = (_BYTES < 128) & ~np.array([chr(x).isalnum() for x in _BYTES])
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CODES[65:91] = _CODES[97:123]
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, length: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < length:
        steps = np.full(max(length, BLOCK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = table = np.multiply.accumulate(steps)
    return table[:length]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class Words(NamedTuple):
    """Words of some consecutive texts; those of text i are ``bounds[i]:bounds[i + 1]``, its bytes ``rows_at`` likewise."""

    sums: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    rows_at: np.ndarray
    data: np.ndarray

    def hashes(self, prefix: int | None = None) -> np.ndarray:
        """A hash of each word, or of its first ``prefix`` bytes."""
        ends = self.ends if prefix is None else np.minimum(self.ends, self.starts + prefix)
        inverse = _power_table(_INVERSE, len(self.sums))
        return mix((self.sums[ends] - self.sums[self.starts]) * inverse[self.starts])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and row offsets of a string column; null is an empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def word_blocks(column: pa.Array, between: np.ndarray = SPACE) -> Iterator[Words]:
    """The words of all texts in order, in blocks of whole texts of about BLOCK_BYTES.

    ``between`` says of each byte whether it separates words.
    """
    data, offsets = text_bytes(column)
    low, rows = 0, len(offsets) - 1
    while low < rows:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + BLOCK_BYTES, "right")) - 1)
        block = data[offsets[low]:offsets[high]]
        rows_at = offsets[low:high + 1] - offsets[low]
        size = len(block)
        word = np.zeros(size + 2, bool)
        word[1:-1] = ~between[block]
        edge = np.zeros(size + 1, bool)
        edge[rows_at] = True
        starts = np.flatnonzero(word[1:-1] & (~word[:-2] | edge[:-1]))
        ends = np.flatnonzero(word[1:-1] & (~word[2:] | edge[1:])) + 1
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_CODES[block] * _power_table(_BASE, size), out=sums[1:])
        yield Words(sums, starts, ends, np.searchsorted(starts, rows_at), rows_at, block)
        low = high


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``width`` words.

    A text with fewer words has one shingle of all its words; one without words has none.
    """
    factors = mix(np.arange(1, width + 1, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
    for words in word_blocks(column):
        hashes = words.hashes()
        runs = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
        for k in range(width):
            runs += hashes[k:k + len(runs)] * factors[k]
        runs = mix(runs)
        for low, high in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
            if high - low >= width:
                yield np.unique(runs[low:high - width + 1])
            elif high > low:
                whole = (hashes[low:high] * factors[:high - low]).sum(dtype=np.uint64)
                yield mix(np.array([whole + np.uint64(high - low)], np.uint64))
            else:
                yield np.zeros(0, np.uint64)
