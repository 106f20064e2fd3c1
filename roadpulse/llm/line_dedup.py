"""Drop lines that many documents repeat, keeping them in one.

Menus, notices and signatures recur in thousands of documents. A line that stands in
enough of them is dropped from all but the document of the largest id.

The distinct lines that recur are indexed in shards. A shard is a minimal perfect hash
with three arrays under its numbers: a fingerprint, the count of documents and the
largest id. Documents probe the arrays with the hashes of their lines, so no line's text
is ever joined or shuffled. Shards have a bounded number of lines, whatever the size of
the corpus, and the lines that a large share of all documents has, of which there can
only be a fixed number, make up a shard of their own that every task holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.perfect_hash import PerfectHash
from roadpulse.llm.text import NOT_SPACE, Piece, hash_spans, pieces, with_columns
from roadpulse.workspace import materialize

#: Code points of a line, and documents that have it, from which it counts as repeated.
MIN_CHARS = 20
MIN_DOCS = 3
#: Lines of a shard, on average.
SHARD = 1 << 17
#: Lines with one in so many of all occurrences; there can't be more of them than this.
FREQUENT = 1 << 14

_INDEX = "sizes binary, words binary, marks binary, counts binary, last binary"


class Lines(NamedTuple):
    """Lines of a piece, text by text: the text's number, first byte and end without the break."""

    owner: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def split_lines(piece: Piece) -> Lines:
    """All lines of all texts; an empty text is one empty line."""
    breaks = np.flatnonzero(piece.data == 0x0A)
    n = len(piece.offsets) - 1
    owner = np.concatenate((np.arange(n), np.searchsorted(piece.offsets, breaks, "right") - 1))
    order = np.argsort(owner, kind="stable")
    owner, starts = owner[order], np.concatenate((piece.offsets[:-1], breaks + 1))[order]
    last = np.append(owner[1:] != owner[:-1], True)
    return Lines(owner, starts, np.where(last, piece.offsets[owner + 1], np.append(starts[1:], 0) - 1))


def line_keys(piece: Piece, lines: Lines, min_chars: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers, hashes and fingerprints of the lines with at least ``min_chars`` characters.

    White space at both ends doesn't count, and A-Z count as a-z.
    """
    filled = np.flatnonzero(NOT_SPACE[piece.data])
    first, end = np.searchsorted(filled, lines.starts), np.searchsorted(filled, lines.ends)
    some = np.flatnonzero(end > first)
    starts, ends = filled[first[some]], filled[end[some] - 1] + 1
    chars = np.append(0, np.cumsum((piece.data & 0xC0) != 0x80))
    long_ = chars[ends] - chars[starts] >= min_chars
    some, starts, ends = some[long_], starts[long_], ends[long_]
    lower = piece.data + 32 * ((piece.data >= 0x41) & (piece.data <= 0x5A)).astype(np.uint8)
    # The fingerprint hashes the inverted bytes, so it is independent of the hash.
    return some, hash_spans(lower, starts, ends, False), hash_spans(~lower, starts, ends, False)


class Shard(NamedTuple):
    """Recurring lines by the number that the perfect hash gives them."""

    hash: PerfectHash
    marks: np.ndarray
    counts: np.ndarray
    last: np.ndarray

    @classmethod
    def of(cls, lines: pa.Table) -> Shard:
        """``lines`` has columns ``line, mark, n, last``; of equal hashes, the first is indexed."""
        keys, first = np.unique(lines["line"].to_numpy().view(np.uint64), return_index=True)
        hashed = PerfectHash.of(keys)
        slots = first[np.argsort(hashed.numbers(keys))]
        return cls(hashed, *(lines[c].to_numpy()[slots] for c in ("mark", "n", "last")))

    def pack(self) -> list[bytes]:
        return [np.ascontiguousarray(x).tobytes() for x in (*self.hash, *self[1:])]

    @classmethod
    def unpack(cls, packed: list[bytes]) -> Shard:
        sizes, words, marks, counts, last = packed
        arrays = (np.frombuffer(x, np.int64) for x in (marks, counts, last))
        return cls(PerfectHash(np.frombuffer(sizes, np.int64), np.frombuffer(words, "<u8")), *arrays)

    def dropped(self, lines: np.ndarray, marks: np.ndarray, ids: np.ndarray, min_docs: int) -> np.ndarray:
        """Which lines (int64 hashes) recur and belong to another document."""
        if not len(self.marks):
            return np.zeros(len(lines), bool)
        at = self.hash.numbers(lines.view(np.uint64))
        known = (at >= 0) & (self.marks[at] == marks)
        return known & (self.counts[at] >= min_docs) & (self.last[at] != ids)


def document_lines(docs: DataFrame, min_chars: int = MIN_CHARS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows ``(id, line, mark)``: the distinct long lines of each text, as hash and fingerprint."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            lines = split_lines(piece)
            some, hashes, marks = line_keys(piece, lines, min_chars)
            owner = lines.owner[some]
            order = np.lexsort((marks, hashes, owner))
            rows = np.stack((owner.astype(np.uint64), hashes, marks))[:, order]
            rows = rows[:, np.append(True, (rows[:, 1:] != rows[:, :-1]).any(axis=0))[: rows.shape[1]]]
            ids = piece.rows.column(0).take(pa.array(rows[0].astype(np.int64)))
            hashed = (pa.array(np.ascontiguousarray(row).view(np.int64)) for row in rows[1:])
            yield pa.RecordBatch.from_arrays([ids, *hashed], names=["id", "line", "mark"])

    rows = docs.where(F.col(doc_id).isNotNull())
    return rows.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(
        run, "id long, line long, mark long"
    )


def _probe(lines: DataFrame, recurring: DataFrame, shards: int, min_docs: int) -> DataFrame:
    """Rows ``(id, line)`` of ``lines`` to drop by the index of ``recurring``.

    Lines are sent to their shard, whose arrays come first in the partition; they then
    stream past, so a task holds the arrays of one shard and no more than a batch of lines.
    """
    shard = F.pmod("line", F.lit(shards)).cast("int").alias("shard")

    def build(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        packed = [pa.array([x], pa.binary()) for x in Shard.of(group).pack()]
        return pa.Table.from_arrays([pa.array([key[0].as_py()], pa.int32()), *packed], names=["shard", *names])

    names = [field.split()[0] for field in _INDEX.split(", ")]
    index = recurring.select(shard, "*").groupBy("shard").applyInArrow(build, f"shard int, {_INDEX}")
    both = index.unionByName(lines.select(shard, "*"), allowMissingColumns=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays: tuple[int, Shard] | None = None
        for batch in filter(len, batches):
            numbers, packed = batch["shard"].to_numpy(), batch["id"].is_null().to_numpy(False)
            starts = np.flatnonzero(np.append(True, (numbers[1:] != numbers[:-1]) | packed[:-1]))
            for start, end in zip(starts, [*starts[1:], len(numbers)], strict=True):
                part = batch.slice(start, end - start)
                if packed[start]:
                    arrays = numbers[start], Shard.unpack([part[name][0].as_py() for name in names])
                elif arrays and arrays[0] == numbers[start]:
                    ids, hashes, marks = (part[c].to_numpy() for c in ("id", "line", "mark"))
                    chosen = pa.array(arrays[1].dropped(hashes, marks, ids, min_docs))
                    yield part.select(["id", "line"]).filter(chosen)

    return both.repartition("shard").sortWithinPartitions("shard", "id").mapInArrow(run, "id long, line long")


def drop_repeated_lines(
    docs: DataFrame,
    min_docs: int = MIN_DOCS,
    min_chars: int = MIN_CHARS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents have, but for one.

    Lines are compared without white space at their ends and without regard to the case
    of A-Z, if at least ``min_chars`` characters are left. Such a line stays, as often as
    it occurs, in the document of the largest id. Ids are integers. ``n_lines`` counts the
    lines before, ``n_dropped`` those dropped; existing columns of these names are
    replaced, all others stay.

    A null text stays null and counts as one empty line. Rows without an id are neither
    counted nor changed. Each row counts as a document, so repeated rows can make a line
    recur; rows that share an id keep or lose a line together.
    """
    spark = docs.sparkSession
    lines = materialize(spark, document_lines(docs, min_chars, doc_id, text), "lines")
    recurring = lines.groupBy("line", "mark").agg(F.count("*").alias("n"), F.max("id").alias("last"))
    recurring = materialize(spark, recurring.where(F.col("n") >= min_docs), "recurring-lines")
    frequent = F.col("n") * FREQUENT >= lines.count()
    common = recurring.where(frequent)
    shared = spark.sparkContext.broadcast(Shard.of(common.toArrow()).pack())
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), recurring.count() // SHARD + 1)
    others = lines.join(F.broadcast(common.select("line", "mark")), ["line", "mark"], "left_anti")
    found = _probe(others, recurring.where(~frequent), shards, min_docs)
    found = found.groupBy("id").agg(F.collect_set("line").alias("found"))

    kept = [c for c in docs.columns if c not in (text, "n_lines", "n_dropped")]
    row = F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row")
    packed = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"), row)
    # The same join at every size: only its rows grow with the corpus.
    packed = packed.join(found.hint("shuffle_hash"), "id", "left")

    def make():
        common = Shard.unpack(shared.value)

        def run(piece: Piece) -> list[pa.Array]:
            lines, n = split_lines(piece), len(piece.rows)
            some, hashes, marks = line_keys(piece, lines, min_chars)
            hashes, marks, owner = hashes.view(np.int64), marks.view(np.int64), lines.owner[some]
            ids = piece.rows["id"]
            known = ids.is_valid().to_numpy(False)[owner]
            gone = known & common.dropped(hashes, marks, ids.fill_null(0).to_numpy()[owner], min_docs)
            found = piece.rows["found"]
            listed = np.repeat(np.arange(n), found.value_lengths().fill_null(0).to_numpy())
            for i in np.unique(listed):
                a, b = np.searchsorted(owner, (i, i + 1))
                gone[a:b] |= np.isin(hashes[a:b], found[i].values.to_numpy())
            dropped = np.zeros(len(lines.owner), bool)
            dropped[some[gone]] = True
            n_dropped = np.bincount(lines.owner, dropped, n).astype(np.int64)
            firsts = np.searchsorted(lines.owner, np.arange(n + 1))
            texts = piece.rows["text"].cast(pa.binary()).to_pylist()
            for i in np.flatnonzero(n_dropped):
                a, b = firsts[i], firsts[i + 1]
                start, stay = piece.offsets[i], ~dropped[a:b]
                bounds = zip((lines.starts[a:b] - start)[stay].tolist(), (lines.ends[a:b] - start)[stay].tolist(), strict=True)
                texts[i] = b"\n".join([texts[i][x:y] for x, y in bounds])
            return [pa.array(texts, pa.binary()), pa.array(np.diff(firsts)), pa.array(n_dropped)]

        return run

    done = with_columns(packed, make, "kept binary, n_lines long, n_dropped long")
    columns = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    whole = [F.col("kept").cast("string").alias(c) if c == text else F.col(f"row.`{c}`") for c in columns]
    return done.select(*whole, "n_lines", "n_dropped")


def document_line_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop the repeated lines of every document; count them and digest what is left."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    kept = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", kept)
