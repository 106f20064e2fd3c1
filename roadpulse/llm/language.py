"""Language identification with error-correcting output codes.

Each language has a codeword, and one binary classifier per bit looks at hashed
character n-grams and predicts that bit. A text gets the language whose codeword
costs least, each bit weighted by the classifier's own loss. Codewords differ in
many bits, so single classifiers may err; where the two best languages cost
nearly the same, the result is flagged as ambiguous.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.sampling import sample_ids
from roadpulse.llm.text import LOWER_HASH, Piece, pieces, with_columns

BUCKETS = 1 << 12
#: Lengths, in bytes, of the character n-grams.
LENGTHS = (2, 4)
UNKNOWN = "und"


class Model(NamedTuple):
    """Weights of the bits (last row: biases), and a codeword of +1 and -1 per language."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray


def codewords(n: int) -> np.ndarray:
    """``n`` codewords of +1 and -1, any two of which differ in about half of their bits."""
    if n <= 5:  # every way to part the languages in two
        parts = np.arange(1, 1 << max(n - 1, 0))
        return 1 - 2 * ((parts[None, :] >> np.arange(n)[:, None]) & 1)
    size = 1 << (n - 1).bit_length()  # rows of a Hadamard matrix
    bits = np.arange(n)[:, None] & np.arange(1, size)[None, :]
    return 1 - 2 * (np.bitwise_count(bits) % 2).astype(np.int64)


def _features(piece: Piece, first: int, last: int) -> np.ndarray:
    """One row of n-gram weights for each text from ``first`` to ``last``, of length 1."""
    offsets = piece.offsets[first : last + 1]
    data = LOWER_HASH[piece.data[offsets[0] : offsets[-1]]]
    out = np.zeros((last - first) * BUCKETS)
    owner = np.repeat(np.arange(last - first) * BUCKETS, np.diff(offsets))
    for n in LENGTHS:
        if len(data) >= n:
            hashed = np.zeros(len(data) - n + 1, np.uint64)
            for k in range(n):
                hashed = hashed * np.uint64(0x9E3779B97F4A7C15) + data[k : len(data) - n + 1 + k]
            inside = owner[: len(hashed)] == owner[n - 1 :]
            bucket = (hashed >> np.uint64(52)).astype(np.int64) + owner[: len(hashed)]
            out += np.bincount(bucket[inside], minlength=len(out))
    rows = np.sqrt(out).reshape(-1, BUCKETS).astype(np.float32)
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def train(
    docs: DataFrame, lang: str = "lang", doc_id: str = "doc_id", text: str = "text", sample: int = 4_000
) -> Model:
    """Fit the bit classifiers on at most ``sample`` documents with a language.

    Every language has an equal share of the sample; which of its documents are
    taken depends on a hash of their id. Rows without language or text are left out.
    """
    rows = docs.select(doc_id, F.col(lang).alias("lang"), F.col(text).alias("text"))
    rows = rows.where("lang is not null and text is not null")
    languages = sorted(r.lang for r in rows.select("lang").distinct().collect())
    each = max(1, sample // max(1, len(languages)))
    chosen = sample_ids(rows, doc_id, "lang", each).withColumnRenamed("lang", "label")
    rows = rows.join(F.broadcast(chosen), doc_id).select("text", "label")

    def read(batches):
        for piece in pieces(batches):
            for at in range(0, len(piece.rows), 64):
                end = min(at + 64, len(piece.rows))
                flat = pa.array(_features(piece, at, end).ravel())
                cut = pa.array(np.arange(0, len(flat) + 1, BUCKETS), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [piece.rows.column(1).slice(at, end - at), pa.ListArray.from_arrays(cut, flat)],
                    names=["label", "features"],
                )

    codes = codewords(len(languages))
    weights = np.zeros((BUCKETS + 1, codes.shape[1]), np.float32)
    if codes.shape[1]:
        found = rows.mapInArrow(read, "label string, features array<float>").toArrow()
        x = found["features"].combine_chunks().flatten().to_numpy().reshape(-1, BUCKETS)
        y = codes[np.searchsorted(languages, found["label"].to_pylist())].astype(np.float32)
        mean, square = np.zeros_like(weights), np.zeros_like(weights)
        for step in range(1, 151):
            error = -y / (1 + np.exp(y * (x @ weights[:-1] + weights[-1]))) / len(x)
            slope = np.vstack((x.T @ error + 1e-6 * weights[:-1], error.sum(0)))
            mean = 0.9 * mean + 0.1 * slope
            square = 0.999 * square + 0.001 * slope**2
            weights -= 0.3 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return Model(languages, codes, weights)


def identify(docs: DataFrame, model: Model, text: str = "text", margin: float = 0.2) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` for each whole text.

    A null text, or one without any letter, is ``und`` with score 0; so is every
    text if no language was learned. ``ambiguous`` marks scores of the two best
    languages that lie within ``margin``. Other columns of ``docs`` stay; those
    named like a new one are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        model = shared.value

        def run(piece: Piece) -> list[pa.Array]:
            n = len(piece.rows)
            best, score, unsure = np.full(n, -1), np.zeros(n), np.zeros(n, bool)
            for at in range(0, n if model.languages else 0, 64):
                end = min(at + 64, n)
                bits = _features(piece, at, end) @ model.weights[:-1] + model.weights[-1]
                loss = np.logaddexp(0, -bits[:, None, :] * model.codes[None]).sum(2)
                share = np.exp(loss.min(1, keepdims=True) - loss)
                share /= share.sum(1, keepdims=True)
                order = np.sort(share, axis=1)
                best[at:end], score[at:end] = share.argmax(1), order[:, -1]
                unsure[at:end] = order[:, -1] - (order[:, -2] if order.shape[1] > 1 else 0) < margin
            none = ~_has_letter(piece)
            names = np.array([*model.languages, UNKNOWN], object)
            best[none], score[none], unsure[none] = -1, 0, False
            return [pa.array(names[best], pa.string()), pa.array(score), pa.array(unsure)]

        return run

    return with_columns(docs, make, "lang_pred string, score double, ambiguous boolean", text)


_LETTER = np.zeros(256, np.int64)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = 1


def _has_letter(piece: Piece) -> np.ndarray:
    found = np.diff(np.concatenate(([0], np.cumsum(_LETTER[piece.data])))[piece.offsets]) > 0
    for i in np.flatnonzero(~found):  # no ASCII letter: look at the characters
        raw = piece.data[piece.offsets[i] : piece.offsets[i + 1]].tobytes()
        found[i] = any(map(str.isalpha, raw.decode("utf-8", "replace")))
    return found


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language; a quarter of the ids is held out from training."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    return identify(docs.drop("lang"), train(docs.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )
