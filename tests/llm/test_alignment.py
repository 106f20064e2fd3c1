import collections
import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from roadpulse.llm import alignment

from .conftest import prose


def test_merge_pieces_emit_each_overlap_once():
    pick = np.random.default_rng(1)
    for work in (1, 2, 3, 7, 1000):
        for _ in range(60):
            end = int(pick.integers(1, 40))
            a, b = (np.union1d(pick.integers(1, end + 1, pick.integers(0, 30)), [end]) for _ in range(2))
            starts_a, starts_b = np.append(0, a[:-1]), np.append(0, b[:-1])
            expected = [(i, j) for i in range(len(a)) for j in range(len(b)) if max(starts_a[i], starts_b[j]) < min(a[i], b[j])]
            assert sorted(zip(*map(np.ndarray.tolist, alignment.overlaps(a, b, work)), strict=True)) == expected
            assert (np.diff(alignment.path_cuts(a, b, work).sum(axis=1)) <= work).all()


def plain(texts):
    """The same by definition, with each tokenizer's own library and all pairs compared."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, alignment.MODEL_FILE))
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves
    letters = {chr(c): c for c in shown} | {chr(256 + i): c for i, c in enumerate(sorted({*range(256)} - {*shown}))}
    docs, counts = [], collections.Counter()
    for text in texts:
        ids_a = a.encode(" " + (text or ""), add_special_tokens=False).ids
        ids_b = b.encode(text or "")
        bytes_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        whole = b" " + (text or "").encode()
        if not text or b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
            docs.append(None)
            continue
        ends_a, ends_b = np.cumsum([*map(len, bytes_a)]).tolist(), np.cumsum([*map(len, bytes_b)]).tolist()
        links, groups, i, j = [], [], 0, 0
        for x, end_a in enumerate(ends_a):
            for y, end_b in enumerate(ends_b):
                if max(end_a - len(bytes_a[x]), end_b - len(bytes_b[y])) < min(end_a, end_b):
                    links.append((ids_a[x], ids_b[y]))
                if end_a == end_b:
                    groups.append(",".join(map(str, ids_a[i : x + 1])) + "|" + ",".join(map(str, ids_b[j : y + 1])))
                    i, j = x + 1, y + 1
        counts.update(links)
        docs.append((len(ids_a), len(ids_b), groups, links))
    most = collections.Counter()
    for (_, y), n in counts.items():
        most[y] = max(most[y], n)
    out = []
    for doc in docs:
        if doc is None:
            out.append((0, 0, 0, 0, 0, 0, ""))
            continue
        n_a, n_b, groups, links = doc
        n_best = sum(counts[link] == most[link[1]] for link in links)
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest()
        out.append((n_a, n_b, len(groups), len(links), n_best, sum(counts[link] for link in links), digest))
    return out


@pytest.mark.parametrize("frequent", [alignment.FREQUENT, 20])
def test_equals_all_pairs_compared(spark, tmp_path, monkeypatch, frequent):
    monkeypatch.setattr(alignment, "FREQUENT", frequent)  # 20: most pairs of ids count as rare
    monkeypatch.setattr(alignment.overlaps, "__defaults__", (50,))
    pick = random.Random(2)
    letters = [*"abcdeinorst", *" \n\t'.,-0179", *"éßñ漢あ🎉", " ", "ﬁ", " "]
    texts = [None, "", " ", "  two  spaces ", "<|endoftext|> </s> <0x0A>", "one", "one", prose(3, 150), "\x00a", "…ﬀ"]
    texts += ["".join(pick.choices(letters, k=pick.randint(1, 60))) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = alignment.document_alignments(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in found] == plain(texts)


def test_odd_rows(odd_docs, no_docs):
    got = alignment.align(odd_docs).collect()
    assert len(got) == odd_docs.count()
    assert all(r.n_groups <= min(r.n_a, r.n_b) and sum(r.times) == r.n_links for r in got)
    assert alignment.align(no_docs).count() == 0
