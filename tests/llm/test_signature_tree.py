import random
from fractions import Fraction

import pytest

from roadpulse.llm import signature_tree
from tests.llm.conftest import prose


def brute_force(rows, n, threshold):
    """Smallest id reachable over links, by comparing all pairs."""
    sets = {}
    for doc_id, text in rows:
        words = (text or "").lower().split()
        sets[doc_id] = {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and both >= threshold * len(sets[a] | sets[b]):
                old, new = sorted((group[a], group[b]), reverse=True)
                group = {i: new if g == old else g for i, g in group.items()}
    return {(i, len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("n, threshold", [(3, Fraction(9, 10)), (5, Fraction(4, 5)), (1, Fraction(1, 2))])
def test_components_equal_those_of_all_pairs(spark, n, threshold, monkeypatch):
    monkeypatch.setattr(signature_tree, "TASK_SHINGLES", 2_000)  # deal large blocks out in parts
    pick, rows = random.Random(5), []
    for family in range(25):
        words = prose(family, pick.choice([1, 3, 8, 20, 60, 150])).split()
        for _ in range(pick.choice([1, 2, 12])):
            copy = list(words)
            for _ in range(pick.choice([0, 0, 1, 2, 4])):
                copy[pick.randrange(len(copy))] = pick.choice(["neu", "alt", "x"])
            rows.append((len(rows), " ".join(copy)))
    found = signature_tree.link_documents(spark.createDataFrame(rows, "doc_id long, text string"), n, threshold)
    assert set(map(tuple, found.collect())) == brute_force(rows, n, threshold)


def test_odd_rows(odd_docs, no_docs):
    rows = signature_tree.link_documents(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in rows}
    assert found[0] == (0, 0) and found[1] == (0, 1) and found[2] == (0, 2)
    assert found[3] == found[4] == (1, 3)
    assert signature_tree.link_documents(no_docs).count() == 0
