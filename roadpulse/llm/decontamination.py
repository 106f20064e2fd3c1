"""Benchmark decontamination by latent semantic retrieval.

Benchmark items leak into training text word for word or reworded. Every text is
cut into short overlapping passages, which are compared with the passages of the
items in a latent space: the leading singular vectors of the items' TF-IDF matrix,
found by a distributed randomised SVD. Passages close to an item's are candidates.
For those, the longest common subsequence with the whole item tells how much of it
is there, in order; a partial match must also hold the item's answer.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.text import WORD_BYTES, Piece, pieces, with_columns, words

#: Words of a passage, and words from the start of one to the next.
PASSAGE, STEP = 16, 8
RANK = 256
#: Items searched for at once; more are taken in blocks of this size.
BLOCK_ITEMS = 20_000
BLOCK_BYTES = 16 << 20
#: Least cosine of a candidate, in latent space.
COSINE = 0.5
#: Shares of an item's words found in order: enough alone, or with the answer.
COPIED, REWORDED = 0.85, 0.6
_BUCKETS = 1 << 20


class Index(NamedTuple):
    """What a task needs to find the items of a block."""

    term: np.ndarray  # row of a hashed word in the weights, or -1
    places: np.ndarray  # weighted terms in latent space; the last, for all other words, is 0
    passages: np.ndarray  # latent vectors of the items' passages, of length 1
    item: np.ndarray  # item of each passage
    ids: list
    words: list[np.ndarray]
    answers: list[np.ndarray]


def _passages(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, first and last word (excluded) of the passages of all texts."""
    count = np.diff(first)
    each = np.where(count > 0, 1 + np.maximum(0, -(-(count - PASSAGE) // STEP)), 0)
    owner = np.repeat(np.arange(len(count)), each)
    start = first[owner] + STEP * (np.arange(len(owner)) - np.repeat(np.cumsum(each) - each, each))
    return owner, start, np.minimum(start + PASSAGE, first[owner + 1])


def _matrix(hashes: np.ndarray, start: np.ndarray, end: np.ndarray, term: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF rows, over the known terms, of some passages."""
    size = end - start
    row = np.repeat(np.arange(len(start)), size)
    at = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size) + start[row]
    column = term[(hashes[at] % np.uint64(_BUCKETS)).astype(np.int64)]
    held = column >= 0
    out = np.zeros((len(start), len(idf)), np.float32)
    np.add.at(out, (row[held], column[held]), idf[column[held]])
    return out


def _latent(column: np.ndarray, start: np.ndarray, end: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Latent vectors, of length 1, of some passages; 0 for those without a known term."""
    at = start[:, None] + np.arange(PASSAGE)
    columns = np.where(at < end[:, None], column[np.minimum(at, len(column) - 1)], -1).T
    out = places[columns[0]]
    for other in columns[1:]:
        out += places[other]
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def _frequencies(docs: DataFrame, term: np.ndarray, terms: int, text: str) -> tuple[np.ndarray, int]:
    """In how many documents each term occurs, and the number of documents."""
    shared = docs.sparkSession.sparkContext.broadcast(term)

    def count(batches):
        term, totals = shared.value, np.zeros(terms + 1, np.int64)
        for piece in pieces(batches, text):
            found = words(piece, WORD_BYTES)
            column = term[(found.hashes % np.uint64(_BUCKETS)).astype(np.int64)]
            owner = np.repeat(np.arange(len(piece.rows)), np.diff(found.first))
            # Flags, a few texts at a time, count a term once in each text.
            step = max(1, (8 << 20) // (terms + 1))
            for a in range(0, len(piece.rows), step):
                b = min(a + step, len(piece.rows))
                part = slice(found.first[a], found.first[b])
                flags = np.zeros((b - a, terms + 1), bool)
                flags[owner[part] - a, column[part]] = True  # -1: the last column
                totals[:terms] += flags[:, :terms].sum(0)
            totals[terms] += len(piece.rows)
        held = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(totals[held])], names=["term", "n"])

    counts = docs.select(text).mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    out = np.zeros(terms + 1, np.int64)
    for row in counts.collect():  # one row per term of a block of items
        out[row.term] = row.n
    return out[:terms], int(out[terms])


def _basis(items: DataFrame, term: np.ndarray, idf: np.ndarray, passages: int) -> np.ndarray:
    """Leading right singular vectors of the passages' TF-IDF matrix, by randomised SVD.

    Each of its products with the matrix is a pass over the items, whose parts are
    added up; the matrix itself is never in one place.
    """
    rank = min(RANK, len(idf), passages)
    shared = items.sparkSession.sparkContext.broadcast((term, idf))

    def through(start: np.ndarray) -> np.ndarray:
        sent = items.sparkSession.sparkContext.broadcast(start)

        def multiply(batches):
            (term, idf), total = shared.value, np.zeros_like(start)
            for piece in pieces(batches, size=64 << 10):
                found = words(piece, WORD_BYTES)
                _, a, b = _passages(found.first)
                for at in range(0, len(a), 512):
                    rows = _matrix(found.hashes, a[at : at + 512], b[at : at + 512], term, idf)
                    total += rows.T @ (rows @ sent.value)
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["part"])

        parts = items.select("text").coalesce(8).mapInArrow(multiply, "part binary").toLocalIterator()
        return sum((np.frombuffer(row.part, start.dtype).reshape(start.shape) for row in parts), np.zeros_like(start))

    guess = np.random.default_rng(0).normal(size=(len(idf), rank)).astype(np.float32)
    for _ in range(2):
        guess = np.linalg.qr(through(guess))[0].astype(np.float32)
    return guess


def build_index(docs: DataFrame, items: DataFrame, text: str = "text") -> Index | None:
    """Index a block of items ``(item_id, text, answer)``; None if none of them has a word."""
    rows = items.collect()  # at most BLOCK_ITEMS
    table = pa.RecordBatch.from_pydict({"text": pa.array([r.text for r in rows] + [r.answer for r in rows], pa.string())})
    hashes = []
    for piece in pieces(iter([table])):
        found = words(piece, WORD_BYTES)
        hashes += np.split(found.hashes, found.first[1:-1])
    texts, answers = hashes[: len(rows)], hashes[len(rows) :]
    if not sum(map(len, texts)):
        return None
    known = np.unique(np.concatenate(texts) % np.uint64(_BUCKETS)).astype(np.int64)
    term = np.full(_BUCKETS, -1, np.int32)
    term[known] = np.arange(len(known))
    seen, n = _frequencies(docs, term, len(known), text)
    idf = np.log((n + 1) / (seen + 0.5)).astype(np.float32)
    owner, a, b = _passages(np.concatenate(([0], np.cumsum([len(t) for t in texts]))))
    basis = _basis(items, term, idf, len(owner))
    column = term[(np.concatenate(texts) % np.uint64(_BUCKETS)).astype(np.int64)]
    places = np.append(basis * idf[:, None], np.zeros((1, basis.shape[1]), np.float32), 0)
    latent = _latent(column, a, b, places)
    return Index(term, places, latent, owner, [r.item_id for r in rows], texts, answers)


def common_words(item: np.ndarray, passage: np.ndarray) -> int:
    """Length of the longest common subsequence, with one bit for each word of the item."""
    places: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for word in passage.tolist():
        if hit := row & places.get(word, 0):
            row = (row + hit | row - hit) & full
    return len(item) - row.bit_count()


def _close(column: np.ndarray, start: np.ndarray, end: np.ndarray, index: Index) -> tuple[np.ndarray, np.ndarray]:
    """Passages and items that are close in latent space, by item."""
    step = min(1024, max(1, (8 << 20) // len(index.passages)))
    found = [np.empty(0, np.int64)]
    for at in range(0, len(start), step):
        latent = _latent(column, start[at : at + step], end[at : at + step], index.places)
        passage, near = np.divmod(np.flatnonzero(latent @ index.passages.T >= COSINE), len(index.passages))
        found.append(np.unique(index.item[near] * len(start) + passage + at))
    item, passage = np.divmod(np.sort(np.concatenate(found)), max(1, len(start)))
    return passage, item


def _search(piece: Piece, index: Index) -> list[dict[int, float]]:
    """For each text, the items found in it and the share of their words."""
    found = words(piece, WORD_BYTES)
    column = index.term[(found.hashes % np.uint64(_BUCKETS)).astype(np.int64)]
    owner, a, b = _passages(found.first)
    out: list[dict[int, float]] = [{} for _ in range(len(piece.rows))]
    passages, items = _close(column, a, b, index)
    inside, around = np.zeros((2, len(index.places)), bool)
    margin = PASSAGE + max(map(len, index.words))
    padded = np.pad(column, margin, constant_values=-1)
    bounds = np.flatnonzero(np.diff(items, prepend=-1, append=-1))
    for first, last in zip(bounds[:-1], bounds[1:]):
        item = items[first]
        target, answer = index.words[item], index.answers[item]
        terms = index.term[(target % np.uint64(_BUCKETS)).astype(np.int64)]
        # No more words can be in order than the passage and its surroundings share with the item.
        inside[terms] = True
        width = PASSAGE + 2 * len(target)
        stretches = np.lib.stride_tricks.sliding_window_view(padded, width)
        step = max(1, (4 << 20) // width)
        for at in range(first, last, step):
            part = passages[at : min(at + step, last)]
            stretch = stretches[a[part] + margin - len(target)]
            for n in np.flatnonzero(inside[stretch].sum(1) >= REWORDED * len(target)):
                k, i = part[n], owner[part[n]]
                around[stretch[n]] = True
                shared = around[terms].sum()
                around[stretch[n]] = False
                if shared < REWORDED * len(target) or out[i].get(item, 0) == 1:
                    continue
                near = slice(max(found.first[i], a[k] - len(target)), min(found.first[i + 1], b[k] + len(target)))
                share = common_words(target, found.hashes[near]) / len(target)
                if share < REWORDED:
                    continue
                answered = np.isin(answer, found.hashes[near]).mean() if len(answer) else 0
                if share >= COPIED or answered >= COPIED:
                    out[i][item] = max(share, out[i].get(item, 0))
        inside[terms] = False
    return out


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, item_id: str = "item_id", answer: str | None = None, text: str = "text"
) -> DataFrame:
    """``docs`` with ``leaks``: the benchmark items in each whole text, with their shares.

    Words are runs of ASCII letters, digits and non-ASCII characters, in lower case.
    ``answer`` names the benchmark's column of answers; without one, or where it is
    null, the last sentence of the item counts as its answer. Items without words are
    never found, and null or empty texts hold none. Repeated items are all reported.
    Other columns of ``docs`` stay; one called ``leaks`` is replaced.
    """
    spark = docs.sparkSession
    last = F.regexp_extract("text", r"([^.!?\n]+)[.!?\s]*$", 1)
    items = benchmark.select(
        F.col(item_id).cast("long").alias("item_id"),
        F.col(text).alias("text"),
        (F.col(answer).cast("string") if answer else F.lit(None).cast("string")).alias("answer"),
    ).withColumn("answer", F.coalesce("answer", last))
    items = items.where("text is not null and item_id is not null")
    n_items, n_bytes = items.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = max(-(-n_items // BLOCK_ITEMS), -(-n_bytes // BLOCK_BYTES))
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("share", pa.float64())]))
    ddl = "array<struct<item_id: long, share: double>>"
    out = docs.drop("leaks").withColumn("leaks", F.array().cast(ddl))
    found = max(out.columns, key=len) + "_found"  # longer than any name there is
    for block in range(blocks):
        index = build_index(docs, items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block), text)
        if index is None:
            continue
        shared = spark.sparkContext.broadcast(index)

        def make(shared=shared):
            index = shared.value
            return lambda piece: [
                pa.array(
                    [[{"item_id": index.ids[i], "share": s} for i, s in sorted(f.items())] for f in _search(piece, index)],
                    kind,
                )
            ]

        out = with_columns(out, make, f"`{found}` {ddl}", text)
        out = out.withColumn("leaks", F.concat("leaks", F.col(f"`{found}`"))).drop(found)
    return out


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List every document that holds a benchmark item, with the item and the share found."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.item_id", "leak.share")
