import hashlib
import random
import zlib

import pytest

from roadpulse.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, text, lang, source, n_chars):
    values = (None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text))
    return digest(*("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def reduce(nodes):
    """The root of some nodes, and each one's siblings as (those before, those after) by level."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for i in run:
                for leaf_ in members[i]:
                    paths[leaf_].append(([nodes[j] for j in run if j < i], [nodes[j] for j in run if j > i]))
        members = [[m for i in run for m in members[i]] for run in runs]
        nodes = [digest(*(nodes[i] for i in run)) for run in runs]
    return nodes[0], paths


def expected(rows):
    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted(r for r in rows if r[3] == s) for s in sources]
    trees = [reduce([leaf(*r) for r in group]) for group in groups]
    root, tops = reduce([subroot for subroot, _ in trees])
    out = {}
    for group, (subroot, paths), top in zip(groups, trees, tops, strict=True):
        for row, path in zip(group, paths, strict=True):
            steps, text = path + top, row[1]
            if zlib.crc32(str(row[0]).encode()) % 5 == 0 and text is not None:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            folded = leaf(row[0], text, *row[2:])
            for before, after in steps:
                folded = digest(*before, folded, *after)
            proof = digest(*(h for before, after in steps for h in before + after))
            out[row[0]] = (leaf(*row), subroot, root, proof, folded, folded == root)
    return out


@pytest.mark.parametrize("n_sources", [1, 3, 40])
def test_every_proof_equals_a_plain_tree(spark, tmp_path, n_sources):
    pick = random.Random(n_sources)
    ids = pick.sample([*range(700), *range(10**6, 10**6 + 50), -5, -40_000, 2**50], 600)
    names = [None, "", *(f"s{i}é" for i in range(n_sources))][-n_sources - (n_sources > 1) :]
    texts = [None, "", "Abc É\n", "lower", "X" * 5000]
    rows = [
        (i, pick.choice(texts), pick.choice([None, "en"]), names[0] if pick.random() < 0.6 else pick.choice(names), pick.choice([None, 7]))
        for i in ids
    ]
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r[0]: tuple(r)[1:] for r in manifest.document_proofs(spark, str(tmp_path)).collect()}
    assert found == expected(rows)


def test_a_single_document_is_its_own_root(spark, tmp_path):
    row = (3, "Text", None, None, None)
    spark.createDataFrame([row], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    (found,) = manifest.document_proofs(spark, str(tmp_path)).collect()
    assert found.leaf == found.subroot == found.root == leaf(*row)
    assert found.proof_sha256 == hashlib.sha256(b"").hexdigest()


def test_odd_rows_have_defined_places(spark):
    zero, one, two, three = (c * 64 for c in "0123")
    rows = [(1, "a", zero, "x"), (1, "a", zero, "x"), (1, "a", one, "y"), (None, "a", two, "z"), (2, None, three, "w")]
    leaves = spark.createDataFrame(rows, "id long, source string, leaf string, path string")
    got = manifest.prove(leaves).withColumn("folded", manifest.fold(manifest.F.col("leaf"), manifest.F.col("path"))).collect()
    assert len(got) == len(rows)
    fits = {(r.id, r.leaf): r.folded == r.root if r.root else None for r in got}
    assert fits == {(1, zero): True, (1, one): False, (None, two): None, (2, three): True}
    assert manifest.prove(leaves.limit(0)).count() == 0
