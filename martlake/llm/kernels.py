"""Array kernels over the UTF-8 bytes of whole batches of texts.

Tasks get texts as Arrow batches.  These functions find and hash the words of
many documents in a few array operations, instead of a Python call per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\x0b\x0c\r"
IS_SPACE = np.zeros(256, bool)
IS_SPACE[list(SPACES)] = True
# Bytes that continue a UTF-8 character, so that code points are the other bytes.
IS_CONTINUATION = (np.arange(256) & 0xC0) == 0x80
TO_LOWER = np.arange(256, dtype=np.uint8)
TO_LOWER[65:91] += 32

SLICE_BYTES = 1 << 18


def mix(h: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every input bit affects every output bit."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)


@lru_cache(maxsize=4)
def powers(base: int, length: int) -> np.ndarray:
    """base**0 .. base**(length - 1), modulo 2**64."""
    steps = np.full(length, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


class Texts:
    """Some whole documents of a batch: their bytes one after another, and where each begins and ends."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, first: int):
        self.data, self.offsets, self.first = data, offsets, first

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def word_bounds(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of every word, and where each document's words begin (one more than documents)."""
        word = ~IS_SPACE[self.data]
        edges = np.zeros(len(self.data) + 1, bool)
        edges[self.offsets] = True
        begins = word.copy()
        begins[1:] &= ~word[:-1] | edges[1:-1]
        ends = word.copy()
        ends[:-1] &= ~word[1:] | edges[1:-1]
        starts = np.flatnonzero(begins)
        return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, self.offsets)

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of the bytes of each span; ``lower`` ignores the case of A-Z."""
        if not len(self.data):
            return np.zeros(0, np.uint64)
        size = 1 << max(len(self.data) - 1, SLICE_BYTES - 1).bit_length()
        codes = BYTE_CODES[TO_LOWER] if lower else BYTE_CODES
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(codes[self.data] * powers(BASE, size)[: len(self.data)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * powers(BASE_INVERSE, size)[starts] + (ends - starts).astype(np.uint64))

    def word_hashes(self, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """A 64-bit hash of every word, and where each document's words begin."""
        starts, ends, firsts = self.word_bounds()
        return self.hash_spans(starts, ends, lower), firsts


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[Texts]:
    """The documents of a text column in runs of about ``size`` bytes; null counts as empty.

    A document is never cut: one longer than ``size`` is a run of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Texts(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], first)
        first = last


def windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive values; windows may cross documents, callers leave those out."""
    if len(hashes) < length:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(hashes) - length + 1, np.uint64)
    for i in range(length):
        total = total * np.uint64(BASE) + hashes[i : i + len(total)]
    return mix(total)
