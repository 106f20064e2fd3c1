"""Quality rules: repetition checks, then a language-model likelihood ratio.

Each document gets plain measures (words, symbols, repeated lines and passages),
which reject texts that are too short or mostly repeat themselves. All others
are judged by how much likelier their n-grams are under a trusted collection
than under the raw corpus. Both are multinomials over hashed words and word
pairs. The ratio is divided by the number of n-grams, so that length doesn't
matter, and every document is held against the same threshold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.sampling import possibly_listed
from roadpulse.llm.text import NOT_SPACE, Piece, hash_spans, pieces, shingles, with_columns, words

BUCKETS = 1 << 16
MIN_WORDS = 20
WINDOW = 8
#: Per cent of the words that may stand in windows found more than once.
MAX_REPEATED = 30
#: Nats per n-gram by which a kept text may be likelier under the raw corpus.
THRESHOLD = -0.2

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    return np.diff(total[offsets])


def _ngrams(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and bucket of each word and each pair of neighbours."""
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    pair = owner[1:] == owner[:-1]
    pairs = (hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:])[pair] >> np.uint64(48)
    return np.concatenate((owner, owner[1:][pair])), np.concatenate(
        (hashes & np.uint64(BUCKETS - 1), pairs)
    ).astype(np.int64)


def _repeated(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Which values occur more than once with the same owner."""
    order = np.lexsort((hashes, owner))
    same = (hashes[order][1:] == hashes[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    out = np.zeros(len(hashes), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def _measures(piece: Piece) -> list[np.ndarray]:
    data, offsets = piece.data, piece.offsets
    found = words(piece, NOT_SPACE, lower=False)
    n_words = np.diff(found.first)
    chars = _sums(NOT_SPACE[data] & ((data & 0xC0) != 0x80), offsets)

    # Lines are told apart by the bytes between line breaks, white space included.
    breaks = np.flatnonzero(data == 0x0A)
    starts = np.union1d(offsets[:-1][np.diff(offsets) > 0], breaks + 1)
    starts = starts[starts < len(data)]
    ends = np.minimum(np.concatenate((starts[1:], [len(data)])), len(data))
    ends = ends - (data[ends - 1] == 0x0A) if len(ends) else ends
    filled = np.searchsorted(found.starts, ends) > np.searchsorted(found.starts, starts)
    starts, ends = starts[filled], ends[filled]
    lines = hash_spans(data, starts, ends, lower=False)
    owner = np.searchsorted(offsets, starts, "right") - 1
    distinct = np.unique(np.stack((owner.astype(np.uint64), lines)), axis=1)[0].astype(np.int64)
    n = len(n_words)
    dup_lines = np.bincount(owner, minlength=n) - np.bincount(distinct, minlength=n)

    long_ = n_words >= WINDOW
    windows, cut = shingles(found.hashes, found.first, WINDOW)
    of = np.repeat(np.arange(n), np.diff(cut))
    twice = _repeated(windows, of) & long_[of]
    at = (found.first[of] + np.arange(len(of)) - cut[of])[twice]
    cover = np.zeros(len(found.hashes) + WINDOW + 1, np.int64)
    np.add.at(cover, at, 1)
    np.add.at(cover, at + WINDOW, -1)
    covered = np.cumsum(cover)[: len(found.hashes)] > 0
    return [n_words, chars, _sums(_SYMBOL[data], offsets), dup_lines, _sums(covered, found.first)]


def train(docs: DataFrame, trusted: DataFrame, doc_id: str = "doc_id", text: str = "text") -> np.ndarray:
    """Log-likelihood ratio of each bucket: trusted documents over the whole corpus.

    Raw counts come from every document, the others from all whose id is in
    ``trusted``. Tasks add up their own counts before the shuffle, and only the
    fixed number of buckets reaches the driver. Of the texts themselves, only those that
    may be trusted by a filter of ids are shuffled. Without trusted text all ratios are 0.
    """

    def count(batches):
        totals = np.zeros(BUCKETS, np.int64)
        for piece in pieces(batches):
            found = words(piece)
            totals += np.bincount(_ngrams(found.hashes, found.first)[1], minlength=BUCKETS)
        held = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(totals[held])], names=["bucket", "n"])

    def counts(texts: DataFrame) -> np.ndarray:
        rows = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
        table, out = rows.toArrow(), np.zeros(BUCKETS)
        out[table["bucket"].to_numpy()] = table["n"].to_numpy()
        return out

    rows = docs.select(doc_id, F.col(text).alias("text"))
    ids = trusted.select(doc_id).where(F.col(doc_id).isNotNull()).distinct()
    # The same join at every size: the texts that may be trusted meet the ids that are.
    chosen = possibly_listed(rows, ids, doc_id).join(ids.hint("shuffle_hash"), doc_id)
    raw, target = counts(rows), counts(chosen)
    if not target.sum():
        return np.zeros(BUCKETS)
    # The raw model, at four counts per bucket, smooths the trusted one.
    prior = (raw + 1) / (raw.sum() + BUCKETS)
    weight = 4 * BUCKETS
    return np.log((target + weight * prior) / (target.sum() + weight)) - np.log(prior)


def judge(
    docs: DataFrame, ratios: np.ndarray, threshold: float = THRESHOLD, text: str = "text"
) -> DataFrame:
    """``docs`` with its measures, ``likelihood_ratio``, ``base_failed`` and ``kept``.

    A word is a run of characters other than ASCII white space. A null or empty
    text has no words: all measures are 0, it fails the base rules and isn't
    kept. Other columns stay; those named like a new one are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    def make():
        ratios = shared.value

        def run(piece: Piece) -> list[pa.Array]:
            found = words(piece)
            owner, bucket = _ngrams(found.hashes, found.first)
            n = len(piece.rows)
            mean = np.bincount(owner, ratios[bucket], n) / np.maximum(np.bincount(owner, minlength=n), 1)
            return [pa.array(m.astype(np.int64)) for m in _measures(piece)] + [pa.array(mean)]

        return run

    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return (
        with_columns(docs, make, _MEASURES + ", likelihood_ratio double", text)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("likelihood_ratio") >= threshold))
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document; documents labelled as good quality are the trusted collection."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    trusted = spark.read.parquet(f"{tables_dir}/labels.parquet").where("quality = 1")
    judged = judge(docs, train(docs, trusted)).drop("text")
    return judged.select(*[c for c in judged.columns if c != "likelihood_ratio"], "likelihood_ratio")
