"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up what each word says on its own. A factorization machine
also learns a small vector for each term and adds the products of all pairs, so
an insult next to a mention of a group can weigh more than both apart. Terms are
words and the beginnings of words, which inflected forms share; each counts once
in a document, so one insult isn't diluted by a long text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.sampling import sample_ids
from roadpulse.llm.text import WORD_BYTES, Piece, hash_spans, pieces, spans, with_columns

BUCKETS = 1 << 18
#: Lengths, in bytes, of the word beginnings that count as terms.
BEGINNINGS = (4, 6)


class Model(NamedTuple):
    """``index`` maps a term's bucket to its row in the weights, or to -1."""

    index: np.ndarray
    bias: float
    linear: np.ndarray
    factors: np.ndarray


def _terms(piece: Piece) -> tuple[np.ndarray, np.ndarray]:
    """The text number and the bucket of each term, with repeats."""
    starts, ends = spans(piece.data, piece.offsets, WORD_BYTES)
    owner = np.searchsorted(piece.offsets, starts, "right") - 1
    owners, hashes = [owner], [hash_spans(piece.data, starts, ends)]
    for size in BEGINNINGS:
        longer = ends - starts > size
        owners.append(owner[longer])
        hashes.append(hash_spans(piece.data, starts[longer], starts[longer] + size))
    return np.concatenate(owners), (np.concatenate(hashes) % np.uint64(BUCKETS)).astype(np.int64)


def _distinct(owner: np.ndarray, term: np.ndarray, terms: int) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(owner * terms + term), terms)


def _predict(model: Model, owner: np.ndarray, term: np.ndarray, n: int) -> np.ndarray:
    """Scores of ``n`` texts from their distinct terms, given as rows of the weights."""
    logit = model.bias + np.bincount(owner, model.linear[term], n)
    for factor in model.factors.T:
        logit += (np.bincount(owner, factor[term], n) ** 2 - np.bincount(owner, factor[term] ** 2, n)) / 2
    return 1 / (1 + np.exp(-np.clip(logit, -50, 50)))


def train(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    doc_id: str = "doc_id",
    text: str = "text",
    sample: int = 12_000,
    terms: int = 2_000,
    factors: int = 6,
    steps: int = 250,
) -> Model:
    """Fit the model on at most ``sample`` labelled documents, half of each class.

    Rows of ``labels`` without a label are left out; which others are taken
    depends on a hash of their id only. The ``terms`` that tell the classes apart
    best, each on its own, get weights. Without documents of both classes, each score is the share
    of label 1, or 0 without any label. The sample is the only thing collected.
    """
    labels = labels.select(doc_id, F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    chosen = sample_ids(labels, doc_id, "label", sample // 2)
    rows = docs.select(doc_id, F.col(text).alias("text")).join(F.broadcast(chosen), doc_id)

    def read(batches):
        for piece in pieces(batches):
            owner, term = _distinct(*_terms(piece), BUCKETS)
            cut = np.searchsorted(owner, np.arange(len(piece.offsets)))
            lists = pa.ListArray.from_arrays(pa.array(cut, pa.int32()), pa.array(term, pa.int32()))
            yield pa.RecordBatch.from_arrays([piece.rows.column(1), lists], names=["label", "terms"])

    found = rows.select("text", "label").mapInArrow(read, "label int, terms array<int>").toArrow()
    y = found["label"].to_numpy().astype(np.float32)
    counts = dict(labels.groupBy("label").count().collect())
    share = counts.get(1, 0) / max(1, sum(counts.values()))
    index = np.full(BUCKETS, -1, np.int32)
    if not 0 < y.sum() < len(y):
        bias = np.log(max(share, 1e-9) / max(1 - share, 1e-9))
        return Model(index, float(bias), np.zeros(1), np.zeros((1, factors)))

    lists = found["terms"].combine_chunks()
    term, size = lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy())
    owner = np.repeat(np.arange(len(y)), size)
    with_1 = np.bincount(term, y[owner], BUCKETS)
    with_0 = np.bincount(term, 1 - y[owner], BUCKETS)
    rate_1, rate_0 = with_1 / y.sum(), with_0 / (len(y) - y.sum())
    both = (with_1 + with_0) / len(y)
    strength = (rate_1 - rate_0) ** 2 / np.maximum(both * (1 - both), 1 / len(y))
    chosen = np.argsort(-strength, kind="stable")[:terms]
    chosen = chosen[(strength[chosen] > 10 / len(y)) & ((with_1 + with_0)[chosen] > 1)]
    index[chosen] = np.arange(len(chosen))
    held = index[term] >= 0
    x = np.zeros((len(y), len(chosen)), np.float32)
    x[owner[held], index[term[held]]] = 1
    # The classes were drawn evenly; weights restore their shares among the labels.
    weight = np.where(y == 1, share / y.mean(), (1 - share) / (1 - y.mean())).astype(np.float32)
    return Model(index, *_fit(x, y, weight / len(y), factors, steps))


def _fit(
    x: np.ndarray, y: np.ndarray, weight: np.ndarray, factors: int, steps: int
) -> tuple[float, np.ndarray, np.ndarray]:
    """Minimise the weighted logistic loss with Adam over all rows at each step."""
    n = x.shape[1]
    weights = np.zeros((n + 1, factors + 1), np.float32)  # last row: the bias
    weights[:n, 1:] = np.random.default_rng(0).normal(0, 0.05, (n, factors))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        linear, v = weights[:n, 0], weights[:n, 1:]
        sums = x @ v
        logit = weights[n, 0] + x @ linear + ((sums**2).sum(1) - x @ (v**2).sum(1)) / 2
        error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - y) * weight
        slope = np.zeros_like(weights)
        each = x.T @ np.column_stack((error, error[:, None] * sums))
        slope[:n, 0] = each[:, 0] + 1e-5 * linear
        slope[:n, 1:] = each[:, 1:] - v * each[:, :1] + 1e-5 * v
        slope[n, 0] = error.sum()
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope**2
        weights -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return float(weights[n, 0]), weights[:n, 0].astype(float), weights[:n, 1:].astype(float)


def score(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with ``toxicity``, from 0 to 1, of each whole text.

    A null text counts as empty; an empty one gets the score of a text without
    any known term. Other columns stay; one called ``toxicity`` is replaced. The
    model has a fixed size and is sent to each executor once.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        model = shared.value

        def run(piece: Piece) -> list[pa.Array]:
            owner, bucket = _terms(piece)
            term = model.index[bucket]
            held = term >= 0
            owner, term = _distinct(owner[held], term[held].astype(np.int64), len(model.linear))
            return [pa.array(_predict(model, owner, term, len(piece.rows)))]

        return run

    return with_columns(docs, make, "toxicity double", text)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; a fifth of the ids is held out from training.

    The fold depends on the id alone, so accuracy can be measured on ``held_out`` rows.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    return score(docs, train(docs, labels.where(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )
