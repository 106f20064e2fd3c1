import random

import numpy as np
import pytest

from roadpulse.llm import line_dedup
from roadpulse.llm.perfect_hash import PerfectHash

SPACE = " \t\n\x0b\x0c\r"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def expected(docs, min_docs=3):
    holders = {}
    for i, text in docs.items():
        for k in {key(line) for line in (text or "").split("\n")}:
            if len(k) >= 20:
                holders.setdefault(k, set()).add(i)
    out = {}
    for i, text in docs.items():
        lines = (text or "").split("\n")
        gone = [len(h := holders.get(key(line), ())) >= min_docs and i != max(h) for line in lines]
        kept = "\n".join(line for line, g in zip(lines, gone, strict=True) if not g)
        out[i] = (kept if text is not None else None, len(lines), sum(gone))
    return out


def result(docs_frame):
    return {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in line_dedup.drop_repeated_lines(docs_frame).collect()}


@pytest.mark.parametrize("frequent", [line_dedup.FREQUENT, 8])
def test_equals_a_plain_count_of_lines(spark, monkeypatch, frequent):
    monkeypatch.setattr(line_dedup, "FREQUENT", frequent)  # 8: most lines go through the shards
    pick = random.Random(5)
    pool = [f"{w} repeated line of some length {i}" for i, w in enumerate("Ünder the BRIDGE a Cat sat on its Mat".split() * 6)]
    pool += ["short", "", "  ", "x" * 19, "y" * 20, "é" * 19, "é" * 20]
    texts = {i: "\n".join(pick.choice(["", " ", "\t"]) + pick.choice([str, str.upper])(pick.choice(pool)) for _ in range(pick.randint(1, 9))) for i in range(200)}
    texts |= {300: None, 301: "", 302: "\n\n", 303: "menu of the whole site\n" * 20_000, 304: "z" * 300_000}
    docs = spark.createDataFrame([(i, t, "other", 1) for i, t in texts.items()], "doc_id long, text string, found string, n_lines int")
    got = line_dedup.drop_repeated_lines(docs.repartition(3))
    assert got.columns == ["doc_id", "text", "found", "n_lines", "n_dropped"]
    assert result(docs.repartition(3)) == expected(texts)


def test_odd_rows(spark, odd_docs, no_docs):
    got = line_dedup.drop_repeated_lines(odd_docs)
    assert sorted(map(str, got.select(*odd_docs.columns).collect())) == sorted(map(str, odd_docs.collect()))
    assert line_dedup.drop_repeated_lines(no_docs).count() == 0
    line = "a line that is long enough"
    rows = [(None, line), (1, line), (2, line), (2, line), (3, None)]
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text, r.n_dropped) for r in got if r.doc_id != 3) == [(0, line, 0), (1, "", 1), (2, line, 0), (2, line, 0)]


def test_perfect_hash_numbers_all_keys():
    for n in (0, 1, 2, 63, 1000, 200_000):
        keys = np.unique(np.random.default_rng(n).integers(0, 2**63, n, np.uint64))
        hashed = PerfectHash.of(keys)
        assert sorted(hashed.numbers(keys)) == list(range(len(keys)))
        assert hashed.words.nbytes * 8 <= 6 * len(keys) + 1024
        assert hashed.numbers(keys + np.uint64(1)).max(initial=-1) < max(len(keys), 1)
