"""Vectorised word splitting and hashing over Arrow text arrays.

Texts arrive in Arrow batches; these helpers work on the UTF-8 bytes of a whole
slice of texts at once, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))


def _lower_ascii() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[ord("A"):ord("Z") + 1] += 32
    return table


def letters_and_digits() -> np.ndarray:
    """Byte table: ASCII digits, lower-cased letters and all non-ASCII bytes; the rest separates."""
    table = _lower_ascii()
    keep = np.zeros(256, dtype=bool)
    keep[ord("0"):ord("9") + 1] = keep[ord("a"):ord("z") + 1] = keep[ord("A"):ord("Z") + 1] = True
    keep[128:] = True
    return np.where(keep, table, 0).astype(np.uint8)


def non_spaces(lower: bool = True) -> np.ndarray:
    """Byte table: everything but space and the control characters 9 to 13; these separate.

    A zero byte inside a text is kept as a word character of its own (byte 255
    never occurs in UTF-8).
    """
    table = _lower_ascii() if lower else np.arange(256, dtype=np.uint8)
    table[0] = 255
    table[[32, 9, 10, 11, 12, 13]] = 0
    return table


def slices(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Cut an array into runs of whole texts of about ``max_bytes`` (one longer text stays whole)."""
    offsets = text_buffers(texts)[1]
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield texts.slice(first, last - first)
        first = last


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each begins and the last ends. Null reads as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, 0 to ``n``."""
    if len(_powers[0]) <= n:
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(max(n + 1, 2 << 20), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all bits depend on all bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Words:
    """Words of a run of texts: byte spans, and each text's first word (one entry more at the end)."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """The text number of every word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    @cached_property
    def _sums(self) -> np.ndarray:
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * _power_tables(len(self.data))[0][:len(self.data)], out=sums[1:])
        return sums

    def hashes(self, length: int | None = None) -> np.ndarray:
        """A 64-bit hash of every word, or of its first ``length`` bytes, equal for equal words wherever they stand."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        ends = self.ends if length is None else np.minimum(self.ends, self.starts + length)
        return mix((self._sums[ends] - self._sums[self.starts]) * _power_tables(len(self.data))[1][self.starts])


def split_words(texts: pa.Array, table: np.ndarray) -> Words:
    """Split every text at the bytes that ``table`` maps to 0."""
    raw, offsets = text_buffers(texts)
    data = table[raw]
    inside = data != 0
    before = np.empty_like(inside)
    before[1:] = inside[:-1]
    before[offsets[:-1][offsets[:-1] < len(raw)]] = False  # a text never continues the one before
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros_like(inside)
    after[:-1] = inside[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of ``size`` consecutive words from each position that has so many after it."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * _BASE + hashes[k:k + n]
    return mix(out)
