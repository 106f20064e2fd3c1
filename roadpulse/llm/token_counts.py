"""Token counts of the sections of a text, from one encoding of the whole.

Encoding each section on its own miscounts, because tokens form across borders.
Here the whole text is encoded once and each token's span is joined with the
spans of the sections. A token that crosses a border counts once: for the section
that holds most of its bytes, and for the first of them where they hold the same.
So the counts of the sections add up to that of the text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from roadpulse.llm.byte_bpe import shared_encoder
from roadpulse.llm.text import pieces


def attribute(tokens: np.ndarray, sections: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Section of each token, and whether it crosses a border.

    Both hold ascending bounds: token ``i`` spans ``tokens[i]`` to ``tokens[i + 1]``.
    """
    first = np.searchsorted(sections, tokens[:-1], "right") - 1
    last = np.searchsorted(sections, tokens[1:], "left") - 1
    out = first.copy()
    for i in np.flatnonzero(last > first):
        cut = np.clip(sections[first[i] : last[i] + 2], tokens[i], tokens[i + 1])
        out[i] += np.diff(cut).argmax()
    return out, last > first


def count_by_line(
    docs: DataFrame, ranks_path: str | None = None, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Rows ``(doc_id, section, start, end, n_tokens, n_crossing)`` for each line of each text.

    A line includes its line break. ``start`` and ``end`` are positions in
    characters, ``n_crossing`` counts the line's tokens that reach into another. A
    null or empty text has one section without tokens. Repeated rows are counted
    each; other columns don't matter.
    """
    encoder_of_worker = shared_encoder(docs.sparkSession, ranks_path)
    kind = docs.schema[doc_id].dataType.simpleString()
    names = [doc_id, "section", "start", "end", "n_tokens", "n_crossing"]

    def run(batches):
        encoder = encoder_of_worker()
        sizes = np.array([len(token) for token in encoder.tokens], np.int64)
        for piece in pieces(batches, text):
            # All texts of a piece at once: their bytes lie one after the other.
            texts = [
                piece.data[a:b].tobytes().decode("utf-8", "replace")
                for a, b in zip(piece.offsets, piece.offsets[1:], strict=False)
            ]
            raw = [t.encode() for t in texts]  # as the encoder sees them, also where bytes were no text
            offsets, data = np.append(0, np.cumsum([len(r) for r in raw])), np.frombuffer(b"".join(raw), np.uint8)
            packed = [encoder.encode(t) for t in texts]
            ends = np.cumsum(sizes[np.frombuffer(b"".join(packed), "<u4")])
            # A line starts with its text or after a line break within it.
            breaks = np.setdiff1d(np.flatnonzero(data == 0x0A) + 1, offsets)
            row = np.concatenate((np.arange(len(texts)), np.searchsorted(offsets, breaks, "right") - 1))
            order = np.argsort(row, kind="stable")
            row, starts = row[order], np.concatenate((offsets[:-1], breaks))[order]
            bounds, n = np.append(starts, len(data)), len(starts)
            section, crossing = attribute(np.append(0, ends), bounds)
            chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))
            parts = (
                np.arange(n) - np.searchsorted(row, row),
                chars[starts] - chars[offsets[row]],
                chars[bounds[1:]] - chars[offsets[row]],
                np.bincount(section, minlength=n),
                np.bincount(section[crossing], minlength=n),
            )
            ids = piece.rows.column(0).take(pa.array(row))
            yield pa.RecordBatch.from_arrays([ids, *(pa.array(p.astype(np.int64)) for p in parts)], names=names)

    schema = f"`{doc_id}` {kind}, " + ", ".join(f"{name} long" for name in names[1:]).replace("end", "`end`")
    return docs.select(doc_id, text).mapInArrow(run, schema)


def document_line_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the tokens of every line of every document."""
    return count_by_line(spark.read.parquet(f"{tables_dir}/documents.parquet"))
