"""Small made-up documents, odd ones among them."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, score string, token_ids string, root long"


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    syllables = "ba de fi go lu mer nos pra qui ste tor vun".split()
    return " ".join("".join(pick.choices(syllables, k=pick.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null, empty, blank, very long, equal and repeated texts; names that clash with results."""
    texts = [None, "", " \n\t ", "one", "one", prose(1, 200_000), "ÀÉ ñ 漢字 🎉 \u00a0x", "1 2 3 @ + .", "\x00\x01 a\r\nb"]
    rows = [(i, t, "en" if i % 2 else None, "s", "t", i) for i, t in enumerate(texts)]
    rows += [rows[3], (None, "no id", None, None, None, None), (50, prose(2, 60), "fr", None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
