"""Similarity join of documents by shingle sets, with signature trees.

Two documents link when the Jaccard similarity of their sets of word shingles
reaches a threshold. Links are computed exactly, in three steps.

1. *Routing.* Each set gets keys, made of several of its minimal hashes each. There
   are so many keys that two sets at the threshold share none with a probability
   below ``MISSED``, while sets that merely quote the same passage hardly ever do.
   Sets that share a key, or are tied by such sets, form a block. Equal sets count
   as one, and ties within a batch are merged before the shuffle.
2. *Signature trees.* In each block, sets become token bitmaps in the leaves of
   a tree; a node holds the union of the bitmaps below and the ranges of their
   sizes. Node pairs are visited from the top and dropped as soon as their
   largest possible overlap can't reach the threshold, or all below them is
   linked already. Only links that join two components are returned, so a group
   of copies gives one link each, not all pairs.
3. *Components* of those links.

A block too large for one task is dealt out as pairs of parts, each a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.operators.graph import components
from roadpulse.llm.text import mix, pieces, shingles, words
from roadpulse.workspace import materialize

#: Probability that a pair at the threshold has no key in common.
MISSED = 1e-9
#: Minimal hashes of a set, at most.
HASHES = 420
#: Shingles of a block that one task compares; larger blocks are dealt out in parts.
TASK_SHINGLES = 2_000_000
#: Bits of the filter that keeps sets outside all blocks from being shuffled. Its
#: size is fixed; a full filter only lets more sets pass on to the exact join.
FILTER_BITS = 1 << 22
_LEAF, _FAN, _BITMAP_BYTES = 64, 8, 64 << 20


class Router:
    """Keys of a set, of which linked sets share at least one but for ``MISSED``."""

    def __init__(self, threshold: Fraction) -> None:
        # The more hashes in a key, the fewer sets below the threshold share it.
        for self.rows in range(8, 0, -1):
            self.bands = math.ceil(math.log(MISSED) / math.log1p(-min(float(threshold) ** self.rows, 1 - MISSED)))
            if self.bands * self.rows <= HASHES:
                break
        numbers = mix(np.arange(1, self.bands * self.rows + 1, dtype=np.uint64))
        self.factors = (numbers >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        self.weights = (numbers | np.uint64(1)).reshape(self.bands, self.rows)

    def keys(self, tokens: np.ndarray) -> np.ndarray:
        short = (tokens >> np.uint64(32)).astype(np.uint32)
        least = np.full(len(self.factors), 0xFFFFFFFF, np.uint32)
        for at in range(0, len(short), 256):
            least = np.minimum(least, (self.factors[:, None] * short[None, at : at + 256]).min(1))
        return mix((least.reshape(self.weights.shape) * self.weights).sum(1, dtype=np.uint64))


def _sets(batches: Iterator[pa.RecordBatch], text: str, n: int):
    """Each piece with its documents' sets (ascending hashes) and the sets' own hashes."""
    for piece in pieces(batches, text):
        found = words(piece)
        hashes, first = shingles(found.hashes, found.first, n)
        sets = [np.unique(hashes[a:b]) for a, b in zip(first, first[1:], strict=False)]
        sums = np.array([mix(s).sum(dtype=np.uint64) + np.uint64(len(s)) for s in sets], np.uint64)
        yield piece, sets, mix(sums).view(np.int64)


def _nodes(docs: DataFrame, doc_id: str, text: str, n: int) -> DataFrame:
    def run(batches):
        for piece, sets, nodes in _sets(batches, text, n):
            sizes = np.array([len(s) for s in sets], np.int64)
            yield pa.RecordBatch.from_arrays(
                [piece.rows.column(0), pa.array(sizes), pa.array(nodes, mask=sizes == 0)],
                names=[doc_id, "n_shingles", "node"],
            )

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(run, f"`{doc_id}` {kind}, n_shingles long, node long")


def _ties(docs: DataFrame, text: str, n: int, router: Router) -> DataFrame:
    """Pairs ``(a, b)`` of different sets that share a key, enough to tie all that do."""

    def run(batches):
        seen: set[int] = set()
        for _, sets, nodes in _sets(batches, text, n):
            new = [i for i, x in enumerate(nodes.tolist()) if len(sets[i]) and not (x in seen or seen.add(x))]
            keys = [router.keys(sets[i]) for i in new]
            owner = np.repeat(nodes[new], [len(k) for k in keys])
            keys, first, which = np.unique(
                np.concatenate(keys or [np.empty(0, np.uint64)]), return_index=True, return_inverse=True
            )
            holder = owner[first][which]
            pairs = np.unique(np.stack((owner, holder))[:, owner != holder], axis=1)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate((keys.view(np.int64), np.zeros(pairs.shape[1], np.int64)))),
                    pa.array(np.concatenate((owner[first], pairs[0]))),
                    pa.array(
                        np.concatenate((np.zeros(len(keys), np.int64), pairs[1])),
                        mask=np.arange(len(keys) + pairs.shape[1]) < len(keys),
                    ),
                ],
                names=["key", "a", "b"],
            )

    found = docs.select(text).mapInArrow(run, "key long, a long, b long")
    # A link found within a batch travels under its own node as key and is passed on as it is.
    key = F.when(F.col("b").isNull(), F.col("key")).otherwise(F.col("a"))
    least = F.min(F.when(F.col("b").isNull(), F.col("a"))).over(Window.partitionBy("key"))
    return (
        found.withColumn("key", key)
        .withColumn("b", F.coalesce("b", least))
        .where("a <> b")
        .select("a", "b")
        .distinct()
    )


def _member_sets(docs: DataFrame, text: str, n: int, blocks: DataFrame) -> DataFrame:
    """Rows ``(root, node, tokens)`` of all sets in blocks; a set may come more than once."""
    bits = blocks.select(F.expr(f"node & {FILTER_BITS - 1}").alias("bit"))
    held = bits.groupBy(F.expr("bit >> 6").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")
    )
    words_of_filter = np.zeros(FILTER_BITS // 64, np.int64)
    for word, value in held.collect():  # bounded by the filter's fixed size
        words_of_filter[word] = value
    passing = docs.sparkSession.sparkContext.broadcast(words_of_filter)

    def run(batches):
        seen: set[int] = set()
        held = passing.value
        for _, sets, nodes in _sets(batches, text, n):
            bit = nodes & (FILTER_BITS - 1)
            hit = np.flatnonzero((held[bit >> 6] >> (bit & 63)) & 1)
            hit = [i for i in hit if len(sets[i]) and not (nodes[i] in seen or seen.add(nodes[i]))]
            for at in range(0, len(hit), 500):
                part = hit[at : at + 500]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes[part]), pa.array([sets[i].view(np.int64) for i in part], pa.list_(pa.int64()))],
                    names=["node", "tokens"],
                )

    return docs.select(text).mapInArrow(run, "node long, tokens array<long>").join(blocks, "node")


class _Tree:
    """Bitmaps of some sets, and level by level the unions and ranges over them."""

    def __init__(self, tokens: np.ndarray, sizes: np.ndarray) -> None:
        _, which, counts = np.unique(tokens, return_inverse=True, return_counts=True)
        shared = counts > 1  # other tokens can't be in an overlap
        room = max(64, min(1 << 14, 8 * _BITMAP_BYTES // len(sizes)) // 64 * 64)
        self.exact = shared.sum() <= room
        width = min(room, -(-max(int(shared.sum()), 1) // 64) * 64)
        row = np.repeat(np.arange(len(sizes)), sizes)
        keep = shared[which]
        row, bit = row[keep], (np.cumsum(shared) - 1)[which[keep]] % width
        maps = np.zeros((len(sizes), width // 8), np.uint8)
        at = np.searchsorted(row, np.arange(0, len(sizes) + 1024, 1024))
        for i, (a, b) in enumerate(zip(at, at[1:], strict=False)):
            flags = np.zeros((min(1024, len(sizes) - i * 1024), width), bool)
            flags[row[a:b] - i * 1024, bit[a:b]] = True
            maps[i * 1024 : i * 1024 + len(flags)] = np.packbits(flags, axis=1)
        maps = maps.view(np.uint64)
        # What the bitmap doesn't show: shared tokens that fell on a bit already set.
        hidden = np.bincount(row, minlength=len(sizes)) - np.bitwise_count(maps).sum(1, dtype=np.int64)
        self.levels = [(maps, sizes, sizes, hidden)]
        step = _LEAF
        while len(self.levels[-1][0]) > 1:
            maps, low, high, hidden = self.levels[-1]
            cut = np.arange(0, len(maps), step)
            self.levels.append(
                (
                    np.bitwise_or.reduceat(maps, cut, axis=0),
                    np.minimum.reduceat(low, cut),
                    np.maximum.reduceat(high, cut),
                    np.maximum.reduceat(hidden, cut),
                )
            )
            step = _FAN

    def possible(self, level: int, i: np.ndarray, j: np.ndarray, threshold: Fraction) -> np.ndarray:
        """Which pairs of nodes can hold a linked pair, by sizes and largest overlap."""
        maps, low, high, hidden = self.levels[level]
        a, b = threshold.numerator, threshold.denominator
        fits = (a * low[i] <= b * high[j]) & (a * low[j] <= b * high[i])
        i, j = i[fits], j[fits]
        overlap = np.bitwise_count(maps[i] & maps[j]).sum(1, dtype=np.int64) + np.minimum(hidden[i], hidden[j])
        fits[fits] = overlap * (a + b) >= a * (low[i] + low[j])
        return fits


def spanning_links(tokens: np.ndarray, sizes: np.ndarray, threshold: Fraction) -> list[tuple[int, int]]:
    """Links that connect exactly the sets that are connected by similarity.

    ``tokens`` holds the sets one after the other, each without repeats.
    """
    order = np.argsort(sizes, kind="stable")
    starts = np.concatenate(([0], np.cumsum(sizes)))
    ends = starts[1:]
    tokens = np.concatenate([tokens[starts[i] : ends[i]] for i in order])
    sizes = sizes[order]
    starts = np.concatenate(([0], np.cumsum(sizes)))
    tree = _Tree(tokens, sizes)
    group = np.arange(len(sizes))
    links: list[tuple[int, int]] = []

    def compare(i: int, j: int) -> None:
        x = np.arange(i * _LEAF, min((i + 1) * _LEAF, len(sizes)))
        y = np.arange(j * _LEAF, min((j + 1) * _LEAF, len(sizes)))
        x, y = (v.ravel() for v in np.meshgrid(x, y, indexing="ij"))
        open_ = (x < y) & (group[x] != group[y])
        x, y = x[open_], y[open_]
        for at in range(0, len(x), 1024):
            p, q = x[at : at + 1024], y[at : at + 1024]
            fits = tree.possible(0, p, q, threshold)
            p, q = p[fits], q[fits]
            while len(p):
                a, b = p[0], q[0]
                if tree.exact or similar(a, b):
                    links.append((int(order[a]), int(order[b])))
                    group[group == group[b]] = group[a]
                apart = group[p[1:]] != group[q[1:]]
                p, q = p[1:][apart], q[1:][apart]

    def similar(a: int, b: int) -> bool:
        left, right = tokens[starts[a] : starts[a + 1]], tokens[starts[b] : starts[b + 1]]
        both = len(np.intersect1d(left, right, assume_unique=True))
        return both >= threshold * (len(left) + len(right) - both)

    stack = [(len(tree.levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        level, i, j = stack.pop()
        if len(i) > 1024:
            stack += [(level, i[1024:], j[1024:])]
            i, j = i[:1024], j[:1024]
        if level:
            # A node can be compared with itself; its own bitmap never rules it out.
            fits = tree.possible(level, i, j, threshold)
            i, j = i[fits], j[fits]
        if level <= 1:
            for a, b in zip(i.tolist(), j.tolist(), strict=True):
                compare(a, b)
            continue
        below = len(tree.levels[level - 1][0])
        step = np.arange(_FAN)
        i = (i[:, None, None] * _FAN + step[None, :, None] + 0 * step).ravel()
        j = (j[:, None, None] * _FAN + step[None, None, :] + 0 * step[:, None]).ravel()
        keep = (i <= j) & (j < below)
        if keep.any():
            stack.append((level - 1, i[keep], j[keep]))
    return links


def link_documents(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: Fraction = Fraction(4, 5),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Rows ``(doc_id, n_shingles, component_id)``, one for each document.

    Words are runs of characters other than ASCII white space, with A-Z in lower
    case. A document's set holds its distinct runs of ``shingle_words`` words, or
    all its words as one run when it has fewer. ``component_id`` is the smallest
    id that can be reached over links, the document's own included. A document
    without words has an empty set and no link. Repeated rows link with each
    other; other columns of ``docs`` don't matter. Sets are told apart by 64-bit
    hashes, and a link is overlooked with a probability below ``MISSED``.
    """
    spark = docs.sparkSession
    nodes = materialize(spark, _nodes(docs, doc_id, text, shingle_words), "shingle-sets")
    blocks = components(_ties(docs, text, shingle_words, Router(threshold)))
    blocks = materialize(spark, blocks.union(blocks.select("root", "root").distinct()), "blocks")
    sets = materialize(spark, _member_sets(docs, text, shingle_words, blocks), "block-sets")

    parts = sets.groupBy("root").agg(F.ceil(F.sum(F.size("tokens")) / TASK_SHINGLES).cast("int").alias("parts"))
    dealt = (
        sets.join(parts, "root")
        .withColumn("own", F.expr("cast(pmod(node, parts) as int)"))
        .withColumn("other", F.explode(F.expr("filter(sequence(0, parts - 1), i -> parts = 1 or i <> own)")))
        .select("root", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "node", "tokens")
    )

    def join(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, first = np.unique(table["node"].to_numpy(), return_index=True)
        lists = table["tokens"].combine_chunks().take(pa.array(first))
        found = spanning_links(
            lists.flatten().to_numpy().view(np.uint64), np.diff(lists.offsets.to_numpy()).astype(np.int64), threshold
        )
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"a": ids[a], "b": ids[b]})

    linked = components(dealt.groupBy("root", "i", "j").applyInArrow(join, "a long, b long"))
    tied = nodes.join(linked, "node", "left").withColumn("group", F.coalesce("root", "node"))
    least = tied.groupBy("group").agg(F.min(doc_id).alias("least"))
    return tied.join(least, "group", "left").select(
        doc_id, "n_shingles", F.coalesce("least", doc_id).alias("component_id")
    )


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies: documents tied by a similarity of 0.9 over 3-word shingles."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return link_documents(docs, 3, Fraction(9, 10))
