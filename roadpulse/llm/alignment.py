"""Align the tokens of two tokenizers over the same texts.

Both tokenizers cut the bytes of a text; here A is a byte-level BPE and B a
sentencepiece model. The ends of A's and B's tokens are merged as by a merge path:
a binary search on each diagonal of the merge grid divides the work into pieces of
equal size that don't depend on each other. A piece emits the overlaps of its
tokens, and a cut that parts two equal ends is mended where pieces meet. Where both
tokenizers end a token, one group of tokens ends and the next begins.

``rate_links`` then tells how often each pair of ids is linked in the whole corpus,
which is what a mapping between the two vocabularies is made from.
"""

from __future__ import annotations

import base64
import functools
import os
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.byte_bpe import SPLIT_PATTERN
from roadpulse.llm.text import Piece, with_columns
from roadpulse.workspace import materialize

RANKS_FILE = "byte_bpe_50k.tiktoken"
MODEL_FILE = "piece_bpe_32k.model"
#: Token ends that one piece of a merge holds.
WORK = 1 << 16
#: Pairs that make up at least one in so many links; there can't be more of them than this.
FREQUENT = 1 << 16

_COLUMNS = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<long>"


def path_cuts(a: np.ndarray, b: np.ndarray, work: int = WORK) -> np.ndarray:
    """Where the merge of two ascending arrays crosses every ``work``-th diagonal.

    Row ``k`` holds how many values of ``a`` and of ``b`` are among the first
    ``k * work`` merged ones; of equal values, those of ``a`` come first.
    """
    diagonal = np.append(np.arange(0, len(a) + len(b), work), len(a) + len(b))
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    while (low < high).any():
        middle = (low + high) // 2
        open_ = low < high
        at = np.where(open_, middle, 0)
        more = open_ & (a[at] <= b[np.where(open_, diagonal - middle - 1, 0)])
        low, high = np.where(more, middle + 1, low), np.where(open_ & ~more, middle, high)
    return np.stack((low, diagonal - low), axis=1)


def overlaps(a: np.ndarray, b: np.ndarray, work: int = WORK) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all tokens of ``a`` and ``b`` that share bytes, in order.

    The arrays hold the ends of the tokens, which cover the same bytes. Between two
    neighbouring ends lies exactly one overlap, so each end stands for one.
    """
    of_a, of_b, last = [np.empty(0, np.int64)], [np.empty(0, np.int64)], -1
    cuts = path_cuts(a, b, work) if len(a) else np.empty((0, 2), np.int64)
    for (i, j), (next_i, next_j) in zip(cuts, cuts[1:], strict=False):
        ends = np.union1d(a[i:next_i], b[j:next_j])
        ends = ends[ends > last]  # the cut may have parted two equal ends
        if len(ends):
            of_a.append(i + np.searchsorted(a[i:next_i], ends))
            of_b.append(j + np.searchsorted(b[j:next_j], ends))
            last = ends[-1]
    return np.concatenate(of_a), np.concatenate(of_b)


class _Tokenizers(NamedTuple):
    a: tiktoken.Encoding
    b: sentencepiece.SentencePieceProcessor
    a_bytes: list[bytes]
    b_bytes: list[bytes]
    #: An id and what follows it: within A's tokens of a group, after them, and the same for B.
    written: list[str]


@functools.lru_cache(maxsize=1)
def _tokenizers(ranks: bytes, model: bytes) -> _Tokenizers:
    ranked = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    a_bytes = [b""] * (max(ranked.values()) + 1)
    for token, rank in ranked.items():
        a_bytes[rank] = token
    b = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [b.id_to_piece(i) for i in range(b.vocab_size())]
    b_bytes = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
    written = [f"{i}{after}" for n, ends in ((len(a_bytes), ",|"), (len(b_bytes), ",;")) for after in ends for i in range(n)]
    encoding = tiktoken.Encoding("a", pat_str=SPLIT_PATTERN, mergeable_ranks=ranked, special_tokens={})
    return _Tokenizers(encoding, b, a_bytes, b_bytes, written)


def _encoded(tokenizers: _Tokenizers, raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Ids of both tokenizers; none where either doesn't keep the text's bytes."""
    none = np.empty(0, np.int64)
    text = raw.decode("utf-8", "replace")
    if not raw:
        return none, none
    a = tokenizers.a.encode_ordinary(" " + text)
    b = tokenizers.b.encode(text)
    for ids, tokens in ((a, tokenizers.a_bytes), (b, tokenizers.b_bytes)):
        if b"".join(map(tokens.__getitem__, ids)) != b" " + raw:
            return none, none
    return np.array(a, np.int64), np.array(b, np.int64)


def align(
    docs: DataFrame, ranks_path: str | None = None, model_path: str | None = None, text: str = "text"
) -> DataFrame:
    """``docs`` with the alignment of the two tokenizations of each whole text.

    ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count tokens, groups and overlapping
    pairs of tokens. ``groups`` lists the ids as ``a1,a2|b1;a3|b2,b3``: A's and B's of
    each group. ``pairs`` holds the distinct linked ids, as A's times the size of B's
    vocabulary plus B's, and ``times`` how many links each has.

    Both tokenizers see the text with a space before it; special tokens are plain
    text. A text that is null, empty or not kept byte by byte by both (invalid UTF-8,
    or characters that B normalizes) has no tokens: counts of 0 and empty lists. Other
    columns stay; those named like a new one are replaced. The paths default to files
    in ``TOKENIZER_DIR``.
    """
    files = []
    for path, name in ((ranks_path, RANKS_FILE), (model_path, MODEL_FILE)):
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
            files.append(file.read())
    shared = docs.sparkSession.sparkContext.broadcast(tuple(files))

    def make():
        tokenizers = _tokenizers(*shared.value)
        size_a, size_b = len(tokenizers.a_bytes), len(tokenizers.b_bytes)
        lengths = [np.array(list(map(len, tokens)), np.int64) for tokens in (tokenizers.a_bytes, tokenizers.b_bytes)]
        written = tokenizers.written.__getitem__

        def run(piece: Piece) -> list[pa.Array]:
            bounds = zip(piece.offsets, piece.offsets[1:], strict=False)
            ids = [_encoded(tokenizers, piece.data[start:end].tobytes()) for start, end in bounds]
            # The texts of a piece lie one after the other, so one merge serves them all.
            (a, first_a), (b, first_b) = (
                (np.concatenate(side), np.append(0, np.cumsum([len(x) for x in side]))) for side in zip(*ids, strict=True)
            )
            ends_a, ends_b = np.cumsum(lengths[0][a]), np.cumsum(lengths[1][b])
            of_a, of_b = overlaps(ends_a, ends_b)
            both = ends_a[of_a] == ends_b[of_b]
            closing_a, closing_b = of_a[both], of_b[both]  # the last tokens of each group
            owner = np.searchsorted(first_a, of_a, "right") - 1
            n = len(ids)

            # Each group is written as its tokens of A, then those of B.
            group_a, group_b = np.searchsorted(closing_a, np.arange(len(a))), np.searchsorted(closing_b, np.arange(len(b)))
            order = np.empty(len(a) + len(b), np.int64)
            last_a, last_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
            last_a[closing_a] = last_b[closing_b] = True
            order[np.arange(len(a)) + np.append(0, closing_b + 1)[group_a]] = a + size_a * last_a
            order[np.arange(len(b)) + (closing_a + 1)[group_b]] = b + size_b * last_b + 2 * size_a
            cuts = first_a + first_b
            groups = ["".join(map(written, order[i:j].tolist()))[:-1] for i, j in zip(cuts, cuts[1:], strict=False)]

            keys = np.sort(owner * (size_a * size_b) + a[of_a] * size_b + b[of_b])
            first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
            times = np.diff(np.append(first, len(keys)))
            of_text, pairs = np.divmod(keys[first], size_a * size_b)
            lists = np.searchsorted(of_text, np.arange(n + 1)).astype(np.int32)
            counts = np.diff(first_a), np.diff(first_b), np.bincount(owner[both], minlength=n), np.bincount(owner, minlength=n)
            return [
                *(pa.array(c.astype(np.int64)) for c in counts),
                pa.array(groups, pa.string()),
                *(pa.ListArray.from_arrays(lists, pa.array(values.astype(np.int64))) for values in (pairs, times)),
            ]

        return run

    return with_columns(docs, make, _COLUMNS, text)


def rate_links(aligned: DataFrame, size_b: int) -> DataFrame:
    """Rows ``(pair, n, best)``: the links of each pair of ids in the corpus.

    ``best`` tells whether no other pair with the same B id has more links; ties all
    have it. ``size_b`` is the size of B's vocabulary.
    """
    links = aligned.select(F.explode(F.arrays_zip("pairs", "times")).alias("link"))
    counts = links.groupBy(F.col("link.pairs").alias("pair")).agg(F.sum("link.times").alias("n"))
    counts = materialize(aligned.sparkSession, counts, "token-links").withColumn("b", F.col("pair") % size_b)
    most = counts.groupBy("b").agg(F.max("n").alias("most"))
    return counts.join(most, "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def vocabulary_size(model_path: str | None = None) -> int:
    """Ids of the sentencepiece model."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return sentencepiece.SentencePieceProcessor(model_file=path).vocab_size()


def link_scores(aligned: DataFrame, rated: DataFrame, key: str) -> DataFrame:
    """Rows ``(key, n_best, count_sum)`` for each row of ``aligned`` that has links.

    ``n_best`` counts the links whose pair is a best one, ``count_sum`` adds up the
    corpus counts of all links. ``key`` must tell the rows apart. Frequent pairs, of
    which there is a fixed number at most, are broadcast, so that a pair that every
    text has isn't shuffled to one task; the links of all other pairs are joined.
    """
    rated = materialize(aligned.sparkSession, rated, "token-links-rated")
    total = rated.agg(F.sum("n")).first()[0] or 0
    frequent = F.col("n") * FREQUENT >= total
    links = aligned.select(key, F.explode(F.arrays_zip("pairs", "times")).alias("link"))
    links = links.select(key, F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    common = F.broadcast(rated.where(frequent))
    others = links.join(common, "pair", "left_anti").join(rated.where(~frequent), "pair")
    return links.join(common, "pair").unionByName(others).groupBy(key).agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("n")).alias("count_sum"),
    )


def document_alignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Align the tokens of every document, and rate its links by those of all documents."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    aligned = align(docs).withColumn("row", F.monotonically_increasing_id())
    digest = F.when(F.col("n_a") == 0, "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    counts = ["n_a", "n_b", "n_groups", "n_links"]
    aligned = materialize(spark, aligned.select("row", "doc_id", *counts, digest, "pairs", "times"), "alignments")
    scores = link_scores(aligned, rate_links(aligned, vocabulary_size()), "row")
    zero = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")]
    return aligned.join(scores, "row", "left").select("doc_id", *counts, *zero, "groups_sha256")
