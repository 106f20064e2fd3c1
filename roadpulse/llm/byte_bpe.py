"""Byte-level BPE: encode texts to token ids and decode ids to bytes.

A text is split by the tokenizer's pattern and each match is encoded on its
own, without special tokens. Encoding doesn't replay merges over the match. The
trie of an Aho-Corasick automaton over the vocabulary (bytes as Latin-1
characters) tells how far a token can reach from each byte; a search takes the
longest token, checks that merging would keep the border to the token before
it, and steps back where no token fits. Whether two neighbours keep their border is remembered per pair,
and so are the ids of frequent words. The result equals that of the merges.

Ids are stored packed, as little-endian unsigned 32-bit integers in a binary
column: four bytes a token, the form in which training loaders map them.
"""

from __future__ import annotations

import base64
import functools
import os
import re
import struct
from collections.abc import Callable

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.text import Piece, with_columns

SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
_TWO_SPACES = re.compile(r"\s\s").search
_SPACES = re.compile(r"(?<=\S) ").split
#: Words, and pairs of tokens, that a worker remembers; when full, a memory starts anew.
REMEMBERED = 300_000


def read_ranks(path: str) -> tuple[bytes, ...]:
    """The tokens of a rank file (``base64 rank`` per line), by rank."""
    with open(path, "rb") as lines:
        ranked = [(int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines)]
    tokens = [b""] * (max(rank for rank, _ in ranked) + 1)
    for rank, token in ranked:
        tokens[rank] = token
    return tuple(tokens)


class _Memory(dict):
    """Remembers what ``make`` returned for short keys; when full, it starts anew."""

    def __init__(self, make: Callable[[str], bytes]) -> None:
        super().__init__()
        self.make = make

    def __missing__(self, key: str) -> bytes:
        value = self.make(key)
        if len(key) <= 64:
            if len(self) >= REMEMBERED:
                self.clear()
            self[key] = value
        return value


class Encoder:
    """Encodes texts by ranked tokens.

    No match of the pattern crosses a space that follows another character, so
    a text is cut there first, and words that occur often skip the pattern too.
    """

    def __init__(self, tokens: tuple[bytes, ...], pattern: str = SPLIT_PATTERN) -> None:
        self.split = regex.compile(pattern).findall
        self.tokens = tokens
        self.ranks = {token: rank for rank, token in enumerate(tokens) if token}
        self.borders: dict[int, bool] = {}
        self.automaton = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self.automaton.add_word(token.decode("latin-1"), rank)
        self.longest = max(map(len, self.ranks))
        self.match = _Memory(self.encode_match).__getitem__
        self.word = _Memory(lambda word: self.encode_part(" " + word)).__getitem__

    def encode(self, text: str) -> bytes:
        """Packed ids of a whole text."""
        first, *rest = _SPACES(text) if _TWO_SPACES(text) else text.split(" ")
        return self.encode_part(first) + b"".join(map(self.word, rest))

    def encode_part(self, text: str) -> bytes:
        return b"".join(map(self.match, self.split(text)))

    def encode_match(self, match: str) -> bytes:
        raw = match.encode("utf-8")
        whole = self.ranks.get(raw)
        ids = self.search(raw) if whole is None else (whole,)
        return struct.pack(f"<{len(ids)}I", *ids)

    def search(self, raw: bytes) -> list[int]:
        """Ids of a match: longest tokens first, stepping back where none fits."""
        text, ranks, reach = raw.decode("latin-1"), self.ranks, self.automaton.longest_prefix
        path: list[tuple[int, int, int]] = []
        dead = set()
        at, end = 0, reach(text)
        while at < len(raw):
            while end > at:
                rank = None if end in dead else ranks.get(raw[at:end])
                if rank is not None and (not path or self.keep_border(path[-1][2], rank)):
                    path.append((at, end, rank))
                    at, end = end, end + reach(text[end : end + self.longest])
                    break
                end -= 1
            else:
                dead.add(at)
                at, end, _ = path.pop()
                end -= 1
        return [rank for _, _, rank in path]

    def keep_border(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens ends in just these two."""
        pair = left << 32 | right
        known = self.borders.get(pair)
        if known is None:
            if len(self.borders) >= REMEMBERED:
                self.borders.clear()
            known = self.merge(self.tokens[left] + self.tokens[right]) == [left, right]
            self.borders[pair] = known
        return known

    def merge(self, raw: bytes) -> list[int]:
        """Ids by the definition: merge the pair of lowest rank until none is left."""
        parts = [raw[i : i + 1] for i in range(len(raw))]
        none = len(self.tokens)
        while len(parts) > 1:
            ranks = [self.ranks.get(a + b, none) for a, b in zip(parts, parts[1:], strict=False)]
            best = min(ranks)
            if best == none:
                break
            i = ranks.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[part] for part in parts]


@functools.lru_cache(maxsize=1)
def _encoder(tokens: tuple[bytes, ...]) -> Encoder:
    # Kept by the Python worker, so that its later tasks start with what it remembers.
    return Encoder(tokens)


def shared_encoder(spark: SparkSession, ranks_path: str | None = None) -> Callable[[], Encoder]:
    """For use in tasks: returns the worker's encoder for a rank file that the driver reads.

    ``ranks_path`` defaults to the multilingual ranks in ``TOKENIZER_DIR``. The
    vocabulary has a fixed size and is sent to each executor once.
    """
    tokens = spark.sparkContext.broadcast(read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)))
    return lambda: _encoder(tokens.value)


def encode(docs: DataFrame, ranks_path: str | None = None, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids``, the packed ids of each whole text.

    A null or empty text has no ids (an empty value). Bytes that aren't UTF-8 are encoded
    as U+FFFD. Other columns stay as they are; a column that is already called
    ``token_ids`` is replaced.
    """
    encoder_of_worker = shared_encoder(docs.sparkSession, ranks_path)

    def make() -> Callable[[Piece], list[pa.Array]]:
        encoder = encoder_of_worker()

        def run(piece: Piece) -> list[pa.Array]:
            bounds = zip(piece.offsets, piece.offsets[1:], strict=False)
            texts = (piece.data[start:end].tobytes().decode("utf-8", "replace") for start, end in bounds)
            return [pa.array(map(encoder.encode, texts), pa.binary())]

        return run

    return with_columns(docs, make, "token_ids binary", text)


def decode(
    encoded: DataFrame, ranks_path: str | None = None, ids: str = "token_ids"
) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that each row's packed ids stand for.

    Bytes, not text: ids that were cut out of a longer sequence may end within a
    character. Null or empty ids give an empty value; an existing column called
    ``decoded`` is replaced.
    """
    encoder_of_worker = shared_encoder(encoded.sparkSession, ranks_path)

    def make() -> Callable[[Piece], list[pa.Array]]:
        lookup = encoder_of_worker().tokens.__getitem__

        def run(piece: Piece) -> list[pa.Array]:
            out = [
                b"".join(map(lookup, np.frombuffer(piece.data[a:b].tobytes(), "<u4").tolist()))
                for a, b in zip(piece.offsets, piece.offsets[1:], strict=False)
            ]
            return [pa.array(out, pa.binary())]

        return run

    return with_columns(encoded, make, "decoded binary", ids)


def encode_and_decode(docs: DataFrame, ranks_path: str | None = None, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` and ``decoded``, as ``decode(encode(docs))`` gives them.

    One pass over the texts makes both, so a task needs one Python worker instead of two.
    """
    encoder_of_worker = shared_encoder(docs.sparkSession, ranks_path)

    def make() -> Callable[[Piece], list[pa.Array]]:
        encoder = encoder_of_worker()
        lookup = encoder.tokens.__getitem__

        def run(piece: Piece) -> list[pa.Array]:
            bounds = zip(piece.offsets, piece.offsets[1:], strict=False)
            ids = [encoder.encode(piece.data[a:b].tobytes().decode("utf-8", "replace")) for a, b in bounds]
            decoded = (b"".join(map(lookup, np.frombuffer(packed, "<u4").tolist())) for packed in ids)
            return [pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())]

        return run

    return with_columns(docs, make, "token_ids binary, decoded binary", text)


def document_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document; count its tokens and digest ids and bytes.

    The digests let two runs, or two tokenizer versions, be compared without
    keeping the ids: ``ids_sha256`` of the packed ids, ``decoded_sha256`` of the
    decoded bytes, which equal the text's own UTF-8 bytes.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return encode_and_decode(docs).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
