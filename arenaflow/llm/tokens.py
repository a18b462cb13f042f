"""Batches of texts as NumPy token arrays, with hashes of any token range.

A slice of a batch becomes one flat array of 64-bit token values (bytes or words) with
the token range of each text. Prefix sums give the hash of any range in constant time,
which is what the window, shingle and minimiser steps of the operators need.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd base of the polynomial range hash, and the multipliers of its final mixing step.
_BASE = 0x9E3779B97F4A7C15
_MIX = (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53)
_WHITE = np.zeros(256, bool)
_WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
# Bytes that belong to no word when only letters, digits and non-ASCII text count.
_SYMBOL = np.ones(256, bool)
_SYMBOL[0x30:0x3A] = _SYMBOL[0x41:0x5B] = _SYMBOL[0x61:0x7B] = _SYMBOL[0x80:] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits; equal inputs stay equal and no others meet."""
    out = values ^ (values >> np.uint64(33))
    for factor in _MIX:
        out = out * np.uint64(factor)
        out ^= out >> np.uint64(33)
    return out


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, for 2**bits positions."""
    with np.errstate(over="ignore"):
        return tuple(
            np.concatenate([[np.uint64(1)], np.full((1 << bits) - 1, b, np.uint64)]).cumprod(dtype=np.uint64)
            for b in (_BASE, pow(_BASE, -1, 1 << 64))
        )


class RangeHash:
    """Hashes of token ranges ``[start, end)`` of one value array."""

    def __init__(self, values: np.ndarray):
        up, self._down = _powers(max(20, int(len(values)).bit_length()))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[: len(values)], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._down[start])

    def every(self, size: int) -> np.ndarray:
        """The hash of each run of ``size`` tokens, by its start."""
        if len(self._sums) <= size:
            return np.zeros(0, np.uint64)
        count = len(self._sums) - size
        return mix((self._sums[size:] - self._sums[:count]) * self._down[:count])


@dataclass
class Tokens:
    """The texts of one slice as tokens.

    ``values`` holds every token; text ``i`` owns ``values[bounds[i]:bounds[i + 1]]``.
    ``starts`` and ``ends`` are byte positions in ``data``.
    """

    data: np.ndarray
    values: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def text_of(self) -> np.ndarray:
        """The number of the text that owns each token."""
        return np.repeat(np.arange(len(self.bounds) - 1, dtype=np.int32), np.diff(self.bounds))


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column, with nulls as empty texts, and its offsets into them."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "" if pa.types.is_string(column.type) else b"")
    kind = np.int64 if column.type in (pa.large_string(), pa.large_binary()) else np.int32
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``max_bytes`` of text, or one longer text."""
    for batch in batches:
        _, offsets = text_buffers(batch.column(column))
        first = 0
        while first < len(batch):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
            yield batch.slice(first, last - first)
            first = last


def byte_tokens(column: pa.Array) -> Tokens:
    """Every byte is a token."""
    data, offsets = text_buffers(column)
    at = np.arange(len(data))
    return Tokens(data, _BYTE_VALUE[data], offsets, at, at + 1)


def word_tokens(column: pa.Array, plain: bool = False) -> Tokens:
    """Runs without ASCII white space are tokens.

    With ``plain``, tokens are runs of ASCII letters, digits and non-ASCII characters,
    and A-Z equal a-z.
    """
    data, offsets = text_buffers(column)
    if plain:
        data = _LOWER[data]
    inside = ~(_SYMBOL if plain else _WHITE)[data]
    # A text's first byte starts a word of its own even if the text before ends in one.
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    before = np.concatenate([[False], inside])
    after = np.concatenate([inside, [False]])
    starts = np.flatnonzero(after & (~before | cut))
    ends = np.flatnonzero(before & (~after | cut))
    return Tokens(data, RangeHash(_BYTE_VALUE[data])(starts, ends), np.searchsorted(starts, offsets), starts, ends)
