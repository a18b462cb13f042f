"""A run-length index over a few megabytes of text that says which windows occur twice.

The index sorts all suffixes, keeps the Burrows-Wheeler transform as runs of equal bytes
and, for the first and last suffix of each run only, how far that suffix agrees with its
neighbour. Within a run the agreement shrinks by one with each step through the text, so
one pass from the samples gives every position's matching statistic.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Suffix positions by what follows up to the next zero byte, then by position."""
    size = len(text)
    ends = np.flatnonzero(text == 0)
    left = np.repeat(ends, np.diff(ends, prepend=-1)).astype(np.int32) - np.arange(size, dtype=np.int32)
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    key = np.zeros(size, np.uint64)
    for i in range(8):
        key = (key << np.uint64(8)) | np.where(left > i, padded[i : i + size], 0)
    order = np.argsort(key, kind="stable").astype(np.int32)
    key = key[order]
    new = np.concatenate([[True], key[1:] != key[:-1]])
    first = np.maximum.accumulate(np.where(new, np.arange(size, dtype=np.int32), np.int32(0)))
    rank = np.empty(size, np.int32)
    rank[order] = first
    known = 8
    # Suffixes that tie with a neighbour are sorted again, by the rank of what follows.
    tied = np.flatnonzero(~new | ~np.append(new[1:], True))
    while len(tied := tied[left[order[tied]] >= known]):
        at = order[tied]
        key = (first[tied].astype(np.uint64) << np.uint64(32)) | rank[at + known].astype(np.uint64)
        again = np.argsort(key, kind="stable")
        at, key = at[again], key[again]
        order[tied] = at
        new = np.concatenate([[True], key[1:] != key[:-1]])
        first[tied] = tied[np.maximum.accumulate(np.where(new, np.arange(len(tied)), 0))]
        rank[at] = first[tied]
        tied = tied[~new | ~np.append(new[1:], True)]
        known *= 2
    return order


def common_prefix(text: np.ndarray, left: np.ndarray, right: np.ndarray, limit: int) -> np.ndarray:
    """How many bytes, up to ``limit``, the suffixes at each pair of positions share."""
    padded = np.concatenate([text, np.zeros(limit + 8, np.uint8)])
    words = np.lib.stride_tricks.as_strided(padded, (len(padded) - 7, 8), (1, 1))
    out = np.zeros(len(left), np.int64)
    open_ = np.arange(len(left))
    done = 0
    while len(open_) and done < limit:
        differ = words[left[open_] + done] != words[right[open_] + done]
        stop = differ.any(axis=1)
        out[open_] = done + np.where(stop, differ.argmax(axis=1), 8)
        open_ = open_[~stop]
        done += 8
    return np.minimum(out, limit)


@dataclass
class RunIndex:
    """Run heads of the transform and the samples at both ends of each run."""

    size: int
    heads: np.ndarray
    lengths: np.ndarray
    samples: tuple[tuple[np.ndarray, np.ndarray], ...]

    @classmethod
    def build(cls, text: np.ndarray) -> RunIndex:
        """Index strings that each end in a zero byte; agreements count within one string."""
        limit = int(np.diff(np.flatnonzero(text == 0), prepend=-1).max())
        order = sort_suffixes(text)
        transform = text[order - 1]
        # Each string's start is a run of its own: what precedes it belongs to another string.
        change = np.flatnonzero((transform[1:] != transform[:-1]) | (transform[1:] == 0)) + 1
        starts = np.concatenate([[0], change])
        shared = common_prefix(text, order[change - 1], order[change], limit)
        # The outermost suffixes have a neighbour on one side only.
        samples = (
            (np.concatenate([order[change], order[:1]]), np.append(shared, 0)),
            (np.concatenate([order[change - 1], order[-1:]]), np.append(shared, 0)),
        )
        return cls(len(text), transform[starts], np.diff(np.append(starts, len(text))), samples)

    def matching_statistics(self) -> np.ndarray:
        """For each position, the longest string from there that starts anywhere else too."""
        place = np.arange(self.size)
        best = np.zeros(self.size, np.int64)
        for positions, shared in self.samples:
            value = np.zeros(self.size, np.int64)
            value[positions] = shared
            source = np.zeros(self.size, np.int64)
            source[positions] = positions
            source = np.maximum.accumulate(source)
            best = np.maximum(best, value[source] - (place - source))
        return best
