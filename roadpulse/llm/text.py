"""Vectorised text handling for Arrow batches: word bounds, word hashes, shingles.

A batch of texts is one UTF-8 buffer with offsets, as Arrow stores it. The
functions here find and hash all words of a batch with a handful of numpy
passes over that buffer, so no Python object is made per word. Hashes depend
only on the bytes: they are equal across tasks, executors and runs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Texts of one piece; a longer text makes a piece of its own.
PIECE_BYTES = 1 << 20
_SEGMENT = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1

#: Bytes other than space, tab, newline, vertical tab, form feed, carriage return.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
#: ASCII letters and digits, and every byte of a non-ASCII character.
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


class Piece(NamedTuple):
    """Some rows of a batch: their columns, and their texts as one buffer.

    Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``; a null text is empty.
    """

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray


def pieces(
    batches: Iterator[pa.RecordBatch], column: str = "text", size: int = PIECE_BYTES
) -> Iterator[Piece]:
    """Cut record batches into pieces of about ``size`` bytes of text."""
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column))
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        if not len(texts):
            continue
        _, ends, data = texts.buffers()
        offsets = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
        first = 0
        while first < len(texts):
            last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
            last = min(max(last, first + 1), len(texts))
            cut = offsets[first : last + 1]
            yield Piece(batch.slice(first, last - first), data[cut[0] : cut[-1]], cut - cut[0])
            first = last


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


BYTE_HASH = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
LOWER_HASH = BYTE_HASH.copy()
LOWER_HASH[0x41:0x5B] = BYTE_HASH[0x61:0x7B]
_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("up", ())) < n:
        size = max(n, _SEGMENT + 4096)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base & _MASK, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def spans(data: np.ndarray, offsets: np.ndarray, member: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end bytes of the maximal runs of ``member`` bytes within each text."""
    inside = member[data]
    before = np.empty_like(inside)
    before[1:] = inside[:-1]
    bounds = offsets[:-1][np.diff(offsets) > 0]
    before[bounds] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[:-1] = inside[1:]
    after[offsets[1:][np.diff(offsets) > 0] - 1] = False
    return starts, np.flatnonzero(inside & ~after) + 1


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
    """A 64-bit hash of each span's bytes; with ``lower``, A-Z count as a-z.

    ``starts`` and ``ends`` ascend. Hashes come from differences of a running
    polynomial sum, taken in segments so that memory stays bounded.
    """
    out = np.empty(len(starts), np.uint64)
    table, i = (LOWER_HASH if lower else BYTE_HASH), 0
    while i < len(starts):
        at = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, at + _SEGMENT, "right")))
        part = table[data[at : ends[i:j].max()]]
        up, down = _power_tables(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * up[: len(part)], out=sums[1:])
        s = starts[i:j] - at
        out[i:j] = (sums[ends[i:j] - at] - sums[s]) * down[s]
        i = j
    return mix(out ^ (ends - starts).astype(np.uint64))


class Words(NamedTuple):
    """Words of a piece; text ``i`` has ``hashes[first[i]:first[i + 1]]``."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def words(piece: Piece, member: np.ndarray = NOT_SPACE, lower: bool = True) -> Words:
    """Find and hash every word of every text of the piece."""
    starts, ends = spans(piece.data, piece.offsets, member)
    return Words(hash_spans(piece.data, starts, ends, lower), np.searchsorted(starts, piece.offsets), starts, ends)


def shingles(hashes: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words in each text, and their offsets per text.

    A text with one to ``n - 1`` words has its whole sequence as its only run.
    """
    count = np.diff(first)
    size = np.where(count >= n, count - n + 1, np.minimum(count, 1))
    offsets = np.concatenate(([0], np.cumsum(size)))
    at = np.arange(offsets[-1]) + np.repeat(first[:-1] - offsets[:-1], size)
    left = np.repeat(first[1:], size) - at
    padded = np.concatenate((hashes, np.zeros(n, np.uint64)))
    out = np.minimum(left, n).astype(np.uint64)
    for k in range(n):
        out = out * np.uint64(_BASE) + np.where(k < left, padded[at + k], np.uint64(0))
        out ^= out >> np.uint64(29)
    return mix(out), offsets


def with_columns(
    docs: DataFrame,
    make: Callable[[], Callable[[Piece], list[pa.Array]]],
    fields: str,
    text: str = "text",
) -> DataFrame:
    """``docs`` with columns that are computed from the text, batch by batch.

    ``make`` runs once per task and returns the function that turns a piece
    into the arrays of ``fields`` (a DDL string). Rows stay where they are, and
    a column of ``docs`` that has the name of a new one is replaced.
    """
    added = StructType.fromDDL(fields)
    docs = docs.drop(*added.names)
    schema = StructType([*docs.schema.fields, *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for piece in pieces(batches, text):
            yield pa.RecordBatch.from_arrays([*piece.rows.columns, *compute(piece)], names=schema.names)

    return docs.mapInArrow(run, schema)
