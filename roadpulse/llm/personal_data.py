"""Personal data in texts: fixed patterns, and a conditional random field for the rest.

Patterns find well-formed e-mail and IP addresses, card and phone numbers. People
also write them in ways that no pattern lists: a phone number without country
code, with slashes, or split over words. A linear-chain conditional random field
reads the shapes of neighbouring words and labels such spans. It learns from a
small table of marked examples. A word without a digit or ``@`` can't be part of a
span, so a text falls into short runs of other words, which are decoded together
in numpy batches.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.text import NOT_SPACE, Piece, spans, with_columns

KINDS = ("email", "ip", "card", "phone")
#: Each run of characters is tried once, from its start, so that long runs take linear
#: time. The e-mail pattern also takes runs that no address follows, without its group.
_PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
#: Marked examples, ``{kind|span}``; all names, numbers and addresses are made up.
EXAMPLES = (
    "call {phone|(212) 555-0142} before noon",
    "phone {phone|212-555-0137} or write",
    "my number is {phone|212.555.0190} at home",
    "tel {phone|0212/5550123} office",
    "fax {phone|0212 555 01 88} thanks",
    "reach me at {phone|555-0119} today",
    "mobile {phone|(0171) 5550-164} evenings",
    "dial {phone|+1 (212) 555-0155} now",
    "ring {phone|+44 20 7946 0018} please",
    "phone: {phone|+49-30-5550-123}, ask for Ann",
    "mail {email|ann.lee@example.com} or call",
    "write to {email|bob_42@mail.example.org}, please",
    "contact {email|<carl@localhost>} there",
    "send it to {email|dora@example,com} soon",
    "from {email|eve.b@mail7.example.net} yesterday",
    "host {ip|192.0.2.17} went down",
    "server at {ip|198.51.100.4:8080} answers",
    "blocked {ip|203.0.113.250/24} since then",
    "from {ip|192.0.2.201}, port 22",
    "card {card|4111 1111 1111 1111} expires soon",
    "paid with {card|4012888888881881} in May",
    "charge {card|5555-5555-5555-4444} again",
    "use {card|3782 822463 10005} instead",
    "visa {card|4222.2222.2222.2220} is on file",
    "in 2019 we sold 1,204 units",
    "chapter 3 has 41 pages and 12 figures",
    "on 12.05.2021 at 10:30 the meeting began",
    "from 2020-01-31 to 2020-02-28 it rained",
    "version 2.10.3 fixes bug 8812",
    "the price rose from 12.50 to 13.75 in 1998",
    "a total of 1 000 000 people, 3.5 % more",
    "scores were 3-1, 2-2 and 0-4",
    "see sections 4.1 to 4.12, or page 99",
    "id 8f3a9c0d11 and key a81bc81bdead4e5d",
    "follow @news42 or @team on page 7",
    "token = \"4f9a01bce77d\" in line 12",
    "password=5e1c70aa9d3b44f0c2 was changed",
    "order 20210512 of 7 boxes, 300x200 mm",
    "3 eggs, 250 g flour, 1/2 cup milk @ 20 C",
    "room 101, floor 3, 1st street 42",
    "1 2 3 4 5 6 7 8 9 10 11 12",
)
_LABELS = ["O", *(f"{part}-{kind}" for kind in KINDS for part in "BI")]
_EDGE = "\"'<>[]{}*#$%&|,;:!?."


class Model(NamedTuple):
    """Scores of labels by word feature, and of a label after another."""

    features: dict[str, int]
    emission: np.ndarray
    transition: np.ndarray


def _shape(word: str) -> str:
    return re.sub(r"[a-z]+", "a", re.sub(r"[A-Z]+", "A", re.sub(r"[^\x00-\x7F]+", "u", re.sub(r"[0-9]", "9", word))))


def _features(words: list[str]) -> list[list[str]]:
    cores = [_shape(word.strip(_EDGE)) for word in words]
    around = ["^", *(re.sub("9+", "9", core) for core in cores), "$"]
    out = []
    for i, core in enumerate(cores):
        digits = core.count("9")
        out.append(
            [
                "any",
                f"shape {core[:24]}",
                f"form {around[i + 1][:24]}",
                f"digits {min(digits, 20)}",
                f"signs {''.join(sorted(set(core) - set('9aAu')))[:8]}",
                f"before {around[i][:12]} {around[i + 1][:12]}",
                f"after {around[i + 1][:12]} {around[i + 2][:12]}",
                f"letters {any(c in core for c in 'aAu')} at {'@' in core}",
            ]
        )
    return out


def _runs(text: str) -> list[list[re.Match]]:
    """Runs of neighbouring words that hold a digit or ``@``."""
    out: list[list[re.Match]] = [[]]
    for word in re.finditer(r"[^\x20\x09-\x0D]+", text):
        if re.search("[0-9@]", word[0]):
            out[-1].append(word)
        elif out[-1]:
            out.append([])
    return [run for run in out if run]


def train(examples: tuple[str, ...] = EXAMPLES, steps: int = 200) -> Model:
    """Fit the field to marked examples by gradient ascent on their likelihood."""
    runs, truth = [], []
    for example in examples:
        marks, text = [], ""
        for part in re.split(r"(\{\w+\|[^}]*\})", example):
            if mark := re.fullmatch(r"\{(\w+)\|([^}]*)\}", part):
                marks.append((len(text), len(text) + len(mark[2]), mark[1]))
                part = mark[2]
            text += part
        for run in _runs(text):
            labels = []
            for word in run:
                hit = next((m for m in marks if m[0] < word.end() and word.start() < m[1]), None)
                labels.append(
                    0 if hit is None else _LABELS.index(("B-" if word.start() <= hit[0] else "I-") + hit[2])
                )
            runs.append(_features([word[0] for word in run]))
            truth.append(labels)
    names = {name: i for i, name in enumerate(sorted({f for run in runs for word in run for f in word}))}
    n = len(_LABELS)
    emission, transition = np.zeros((len(names), n)), np.zeros((n + 1, n))  # last row: at the start
    squares = [np.full_like(emission, 1e-8), np.full_like(transition, 1e-8)]
    rows = [[[names[f] for f in word] for word in run] for run in runs]
    for _ in range(steps):
        slope_e, slope_t = -0.02 * emission, -0.02 * transition
        for run, labels in zip(rows, truth, strict=True):
            scores = np.array([emission[word].sum(0) for word in run])
            ahead = [transition[n] + scores[0]]
            for score in scores[1:]:
                ahead.append(np.logaddexp.reduce(ahead[-1][:, None] + transition[:n], axis=0) + score)
            total, back = np.logaddexp.reduce(ahead[-1]), np.zeros(n)
            for i in range(len(run) - 1, -1, -1):
                share = -np.exp(ahead[i] + back - total)
                share[labels[i]] += 1
                np.add.at(slope_e, run[i], share)
                if i:
                    onward = scores[i] + back
                    slope_t[:n] -= np.exp(ahead[i - 1][:, None] + transition[:n] + onward - total)
                    slope_t[labels[i - 1], labels[i]] += 1
                    back = np.logaddexp.reduce(transition[:n] + onward, axis=1)
                else:
                    slope_t[n] += share
        for weights, slope, square in zip((emission, transition), (slope_e, slope_t), squares, strict=True):
            square += slope**2
            weights += 0.3 * slope / np.sqrt(square)
    return Model(names, emission, transition)


def decode(model: Model, runs: list[list[str]]) -> list[np.ndarray]:
    """The likeliest labels of each run of words, by Viterbi over all runs at once."""
    order = sorted(range(len(runs)), key=lambda i: -len(runs[i]))
    sizes = np.array([len(runs[i]) for i in order], np.int64)
    starts = np.concatenate(([0], np.cumsum(sizes)))
    known, n = model.features, len(_LABELS)
    scores = np.zeros((starts[-1], n))
    for i, at in zip(order, starts, strict=False):
        for k, word in enumerate(_features(runs[i])):
            scores[at + k] = model.emission[[known[f] for f in word if f in known]].sum(0)
    best, came = model.transition[n] + scores[starts[:-1]], np.zeros((starts[-1], n), np.int8)
    for k in range(1, sizes[0] if len(sizes) else 0):
        live = int(np.searchsorted(-sizes, -k, "left"))  # runs longer than k
        ways = best[:live, :, None] + model.transition[:n]
        came[starts[:live] + k] = ways.argmax(1)
        best[:live] = ways.max(1) + scores[starts[:live] + k]
    out: list[np.ndarray] = [np.empty(0)] * len(runs)
    for row, i in enumerate(order):
        labels = np.empty(sizes[row], np.int64)
        labels[-1] = best[row].argmax()
        for k in range(sizes[row] - 1, 0, -1):
            labels[k - 1] = came[starts[row] + k, labels[k]]
        out[i] = labels
    return out


def _valid(kind: str, span: str, exact: bool) -> bool:
    """Whether a span can be of its kind. ``exact`` holds for pattern matches."""
    digits = re.sub(r"[^0-9]", "", span)
    if kind in ("card", "phone") and re.search("[A-Za-z=@]", span):
        return False
    if kind == "email":
        return exact or bool(re.search(r"[A-Za-z0-9]@[A-Za-z0-9]", span))
    if kind == "ip":
        parts = re.findall("[0-9]+", span)[:4]
        return len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts)
    if kind == "phone":
        return (9 if exact else 7) <= len(digits) <= 15
    doubled = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(digits[::-1][:19]))
    return 13 <= len(digits) <= 19 and doubled % 10 == 0


_DIGIT, _AT, _PLUS = (np.isin(np.arange(256), list(members)) for members in (b"0123456789", b"@", b"+"))


def _find(piece: Piece, model: Model) -> list[list[tuple[str, int, int, bool]]]:
    """For each text its spans ``(kind, start, end, by pattern)``, by kind and start."""
    data, offsets = piece.data, piece.offsets

    def tally(member: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.concatenate(([0], np.cumsum(member[data])))[at]

    digits, ats, pluses = (np.diff(tally(member, offsets)) for member in (_DIGIT, _AT, _PLUS))
    needed = {"email": ats > 0, "ip": digits >= 4, "card": digits >= 13, "phone": (pluses > 0) & (digits >= 9)}
    out: list[list[tuple[str, int, int, bool]]] = [[] for _ in range(len(offsets) - 1)]
    for i in np.flatnonzero((digits > 0) | (ats > 0)):
        text = data[offsets[i] : offsets[i + 1]].tobytes().decode("utf-8", "replace")
        for kind in KINDS:
            if needed[kind][i]:
                found = _PATTERNS[kind].finditer(text)
                if kind == "email":
                    found = (m for m in found if m[1])
                out[i] += [(kind, m.start(), m.end(), True) for m in found if _valid(kind, m[0], True)]

    # Words with a digit or @, in runs of neighbours of the same text.
    starts, ends = spans(data, offsets, NOT_SPACE)
    marked = np.flatnonzero(tally(_DIGIT | _AT, ends) > tally(_DIGIT | _AT, starts))
    owner = np.searchsorted(offsets, starts[marked], "right") - 1
    cut = np.flatnonzero((np.diff(marked) > 1) | (np.diff(owner) > 0)) + 1
    chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    places = np.split(marked, cut) if len(marked) else []
    runs = [[data[starts[w] : ends[w]].tobytes().decode("utf-8", "replace") for w in run] for run in places]
    firsts = owner[np.concatenate(([0], cut))] if len(marked) else []
    taken: dict[int, bytearray] = {}  # characters that the patterns found, by text
    for i, run, place, labels in zip(firsts, runs, places, decode(model, runs), strict=True):
        k = 0
        while k < len(run):
            first, name = k, _LABELS[labels[k]]
            k += 1
            if name == "O":
                continue
            while k < len(run) and _LABELS[labels[k]] == f"I-{name[2:]}":
                k += 1
            left = len(run[first]) - len(run[first].lstrip(_EDGE))
            right = len(run[k - 1].rstrip(_EDGE))
            zero = chars[offsets[i]]
            start, end = int(chars[starts[place[first]]] - zero) + left, int(chars[starts[place[k - 1]]] - zero) + right
            words = run[first:k]
            if i not in taken:
                taken[i] = bytearray(int(chars[offsets[i + 1]] - zero))
                for _, a, b, _ in out[i]:
                    taken[i][a:b] = b"\1" * (b - a)
            if start < end and 1 not in taken[i][start:end] and _valid(name[2:], " ".join(words), False):
                out[i].append((name[2:], start, end, False))
    for found in out:
        found.sort(key=lambda s: (KINDS.index(s[0]), s[1]))
    return out


_SPAN = "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"


def find(docs: DataFrame, model: Model | None = None, text: str = "text") -> DataFrame:
    """``docs`` with ``personal_data``: the spans in each whole text, by kind and start.

    Positions count characters, ends excluded. Spans of the field that touch one of a
    pattern are left out. A null or empty text has no spans. Other columns stay; one
    called ``personal_data`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model or train())
    kind = pa.list_(
        pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_pattern", pa.bool_())])
    )

    def make():
        model = shared.value
        names = ("kind", "start", "end", "by_pattern")
        return lambda piece: [
            pa.array([[dict(zip(names, s, strict=True)) for s in found] for found in _find(piece, model)], kind)
        ]

    return with_columns(docs, make, f"personal_data {_SPAN}", text)


def mask(docs: DataFrame, model: Model | None = None, text: str = "text") -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by its kind, as ``[email]``.

    Spans that overlap become one, under the name of the first. Texts without any
    span stay as they are, nulls included, and so do all other columns. In a text with a
    span, bytes that aren't UTF-8 become U+FFFD.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model or train())
    masked_text = max(docs.columns, key=len) + "_masked"  # longer than any name there is

    def make():
        model = shared.value

        def run(piece: Piece) -> list[pa.Array]:
            out = piece.rows.column(piece.rows.schema.get_field_index(text)).cast(pa.binary()).to_pylist()
            for i, found in enumerate(_find(piece, model)):
                if not found:
                    continue
                whole, parts, at = out[i].decode("utf-8", "replace"), [], 0
                for kind, start, end, _ in sorted(found, key=lambda s: s[1:3]):
                    if start >= at:
                        parts += (whole[at:start], f"[{kind}]")
                    at = max(at, end)
                out[i] = ("".join(parts) + whole[at:]).encode()
            return [pa.array(out, pa.binary())]

        return run

    masked = with_columns(docs, make, f"`{masked_text}` binary", text)
    new = F.col(f"`{masked_text}`").cast("string").alias(text)
    return masked.select(*[new if c == text else F.col(f"`{c}`") for c in docs.columns])


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find personal data in every document; count it by kind and list its places."""
    found = find(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter(by_pattern, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    by_pattern = F.filter("personal_data", lambda s: s["by_pattern"])
    return found.select(
        "doc_id",
        *map(count, KINDS),
        F.sha2(joined(by_pattern), 256).alias("base_sha256"),
        joined("personal_data").alias("spans"),
    )
