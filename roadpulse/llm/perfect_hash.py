"""A minimal perfect hash: numbers distinct 64-bit keys without storing them.

Keys are thrown at an array of bits. Those alone on their bit keep it; the others
go on to the next, smaller array, until none is left. A key's number is the count of
set bits before its own, which a directory of counts per 64 bits gives at once. This
takes about four bits a key. A key that wasn't among those numbered may get a number
too, so whoever uses the hash must compare a fingerprint kept under that number.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from roadpulse.llm.text import mix

_STEP = 0x9E3779B97F4A7C15


def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    step = np.uint64(_STEP * (level + 1) & (1 << 64) - 1)
    return (mix(keys ^ step) % np.uint64(size)).astype(np.int64)


class PerfectHash(NamedTuple):
    """``sizes`` of the bit arrays, in order, and all their bits in 64-bit words."""

    sizes: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """The hash of ``keys``, which must be distinct and of type uint64."""
        sizes, bits = [], []
        while len(keys):
            size = -(-len(keys) * 3 // 128) * 64  # one and a half bits a key, in whole words
            at = _place(keys, len(sizes), size)
            alone = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            bits.append(np.packbits(alone, bitorder="little").view("<u8"))
            keys = keys[~alone[at]]
        return cls(np.array(sizes, np.int64), np.concatenate([np.empty(0, "<u8"), *bits]))

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number from 0, or -1 where it is surely not one of those hashed."""
        before = np.append(0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64))
        out, left, first = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist()):
            at = first + _place(keys[left], level, size)
            word, bit = self.words[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> bit & np.uint64(1)).astype(bool)
            below = word & ((np.uint64(1) << bit) - np.uint64(1))
            out[left[hit]] = (before[at >> 6] + np.bitwise_count(below))[hit]
            left, first = left[~hit], first + size
        return out
