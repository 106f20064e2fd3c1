"""License scans: find notices and identifier tags, and weigh licence expressions.

An Aho-Corasick automaton passes over each text once and finds all notice
phrases, as runs of whole words. Where it finds an identifier tag, the expression
after it (``MIT OR GPL-2.0-only WITH Classpath-exception-2.0``) is read with a
shunting-yard parser and evaluated.
"""

from __future__ import annotations

import re

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from roadpulse.llm.text import WORD_BYTES, Piece, with_columns

#: Phrases whose places are counted, with their labels.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: More phrases that name a licence or reserve rights.
NOTICE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache-2",
    "apache 2 0": "apache-2",
    "bsd license": "bsd",
    "bsd 2 clause": "bsd-2-clause",
    "bsd 3 clause": "bsd-3-clause",
    "mozilla public license": "mpl",
    "gnu lesser general public license": "lgpl",
    "gnu general public license": "gpl",
    "gnu affero general public license": "agpl",
    "creative commons attribution": "cc-by",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons zero": "cc0",
    "released into the public domain": "public-domain",
    "all rights reserved": "reserved",
}
TAG = "spdx license identifier"
_EXPRESSION = re.compile(r"SPDX-License-Identifier:[ \t]*([^\r\n]*)", re.IGNORECASE)
#: How freely a text under a licence may be reused, by the start of its label;
#: the longest start decides, and any other label counts as 0.5.
FREEDOM = {
    "mit": 1.0,
    "apache": 1.0,
    "bsd": 1.0,
    "isc": 1.0,
    "cc0": 1.0,
    "public-domain": 1.0,
    "cc-by": 0.9,
    "cc-by-sa": 0.6,
    "cc-by-nc": 0.2,
    "mpl": 0.6,
    "lgpl": 0.5,
    "gpl": 0.3,
    "agpl": 0.2,
    "reserved": 0.0,
}
_IDENTIFIER = re.compile(r"[()]|[A-Za-z0-9.+:-]+").fullmatch
_STRENGTH = {"or": 1, "and": 2, "with": 3}


def label(identifier: str) -> str:
    """The label of an identifier: lower case, without version, except for Apache's."""
    name = re.sub(r"-(only|or-later)$|\+$", "", identifier.lower())
    return "apache-2" if name.startswith("apache-2") else re.sub(r"(-\d+(\.\d+)*)$", "", name)


def freedom(name: str) -> float:
    starts = [start for start in FREEDOM if name == start or name.startswith(start + "-")]
    return FREEDOM[max(starts, key=len)] if starts else 0.5


def evaluate(expression: str) -> tuple[set[str], float] | None:
    """Labels in a licence expression, and how freely it lets a text be reused.

    ``or`` leaves the choice, so the freer side counts; ``and`` binds to both, so
    the stricter one does; an exception after ``with`` lifts a licence halfway
    to free. ``with`` binds closest, then ``and``. None if it isn't an expression.
    """
    values: list[tuple[set[str], float]] = []
    waiting: list[str] = []

    def apply(operator: str) -> None:
        (right, b), (left, a) = values.pop(), values.pop()
        if operator == "with":
            values.append((left, (a + 1) / 2))
        else:
            values.append((left | right, max(a, b) if operator == "or" else min(a, b)))

    operand = True  # whether a licence or an opening bracket comes next
    for token in re.findall(r"[()]|[^\s()]+", expression):
        word = token.lower()
        if not _IDENTIFIER(token):
            return None
        if operand != (token == "(" or word not in (*_STRENGTH, ")")):
            return None
        if token == "(":
            waiting.append(token)
        elif token == ")":
            while waiting and waiting[-1] != "(":
                apply(waiting.pop())
            if not waiting:
                return None
            waiting.pop()
        elif word in _STRENGTH:
            while waiting and _STRENGTH.get(waiting[-1], 0) >= _STRENGTH[word]:
                apply(waiting.pop())
            waiting.append(word)
            operand = True
        else:
            values.append(({label(token)}, freedom(label(token))))
            operand = False
    if operand or "(" in waiting:
        return None
    while waiting:
        apply(waiting.pop())
    return values[0]


#: Letters to lower case; every byte outside words to a space.
_PLAIN = bytes((i + 32 if 0x41 <= i <= 0x5A else i) if WORD_BYTES[i] else 0x20 for i in range(256))
_COLUMNS = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
)


def scan(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the licences of each whole text.

    Words are runs of ASCII letters, digits and non-ASCII characters, in lower
    case. ``n_base`` counts the places of the base phrases; ``first_word`` and
    ``last_word`` are their first and last starting words, from 0, or null.
    ``base_labels`` and ``labels`` (with those of other notices and of tags) are
    distinct, sorted and joined by commas. ``score`` is how freely the text may be
    reused, by its strictest notice; 0 without any. A null or empty text has no
    words and no labels. Other columns stay; those named like a new one are replaced.
    """

    def make():
        automaton = ahocorasick.Automaton()
        for phrase in {**NOTICE_PHRASES, **BASE_PHRASES, TAG: ""}:
            automaton.add_word(f" {phrase} ", phrase)
        automaton.make_automaton()

        def one(raw: bytes) -> tuple:
            words = raw.translate(_PLAIN).split()
            plain = b" %b " % b" ".join(words)
            starts, base, found, free, tagged = [], set(), set(), [], False
            for end, phrase in automaton.iter(plain.decode("latin-1")):
                if phrase == TAG:
                    tagged = True
                    continue
                name = BASE_PHRASES.get(phrase) or NOTICE_PHRASES[phrase]
                if phrase in BASE_PHRASES:
                    starts.append(end - len(phrase) - 1)
                    base.add(name)
                found.add(name)
                free.append(freedom(name))
            if tagged:
                for expression in set(_EXPRESSION.findall(raw.decode("utf-8", "replace"))):
                    if value := evaluate(expression.strip(" */#->,;.")):
                        found |= value[0]
                        free.append(value[1])
            places = []
            if starts:  # a word's number is that of the spaces before it
                spaces = np.flatnonzero(np.frombuffer(plain, np.uint8) == 0x20)
                places = np.searchsorted(spaces, starts).tolist()
            return (
                len(words),
                len(places),
                min(places, default=None),
                max(places, default=None),
                ",".join(sorted(base)),
                ",".join(sorted(found)),
                min(free, default=0.0),
            )

        def run(piece: Piece) -> list[pa.Array]:
            data = piece.data.tobytes()
            rows = [one(data[a:b]) for a, b in zip(piece.offsets, piece.offsets[1:], strict=False)]
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            return [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)]

        return run

    return with_columns(docs, make, _COLUMNS, text)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the licences that each document names."""
    return scan(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")).drop("text")
