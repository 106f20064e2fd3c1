"""Learned operators: held-out accuracy on the given tables, and odd rows."""

import math

from pyspark.sql import functions as F

from roadpulse.llm import language, quality, toxicity
from roadpulse.llm.sampling import sample_ids
from tests.llm.conftest import prose


def test_toxicity_on_held_out_documents(spark, data_root):
    scored = toxicity.document_toxicity(spark, f"{data_root}/sf0.1").where("held_out")
    rows = scored.join(spark.read.parquet(f"{data_root}/sf0.1/labels.parquet"), "doc_id").collect()
    toxic = [r.predicted for r in rows if r.toxic]
    assert sum(toxic) >= 0.8 * len(toxic)
    assert sum(r.predicted for r in rows if not r.toxic) <= 0.01 * len(rows)


def test_a_pair_of_terms_can_weigh_more_than_both(spark):
    # Made-up labels: only "zor" together with "vek" is toxic.
    rows = [(i, f"{prose(i % 7, 12)}{' zor' * (i % 2)}{' vek' * (i // 2 % 2)}", int(i % 4 == 3)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs.drop("toxic").where("doc_id < 300"), docs.drop("text").where("doc_id < 300"))
    found = toxicity.score(docs, model).where("doc_id >= 300").collect()
    assert all((r.toxicity >= 0.5) == bool(r.toxic) for r in found)


def test_language_on_held_out_documents(spark, data_root):
    found = language.document_languages(spark, f"{data_root}/sf0.01").where("held_out")
    found = found.join(spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang"), "doc_id")
    right = found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95


def test_codewords_differ_in_many_bits():
    for n in (2, 4, 6, 40):
        codes = language.codewords(n)
        apart = [(codes[a] != codes[b]).sum() for a in range(n) for b in range(a)]
        assert min(apart) >= max(1, codes.shape[1] // 2)


def test_odd_rows(spark, odd_docs, no_docs):
    labels = odd_docs.select("doc_id", F.lit(None).cast("int").alias("toxic"))
    for docs in (odd_docs, no_docs):
        n = docs.count()
        scores = toxicity.score(docs, toxicity.train(docs, labels)).collect()
        assert len(scores) == n and all(0 <= r.toxicity <= 1 for r in scores)
        found = language.identify(docs, language.train(docs)).collect()
        assert len(found) == n
        assert {r.lang_pred for r in found if r.doc_id in (0, 1, 2, 7)} <= {"und"}
        judged = quality.judge(docs, quality.train(docs, docs.select("doc_id"))).collect()
        assert len(judged) == n and not any(r.kept for r in judged if not (r.text or "").strip())


def test_quality_counts_every_trusted_document_once(spark):
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.lit("a b").alias("text"))
    trusted = docs.where("doc_id < 25000").select("doc_id")
    ratios = quality.train(docs, trusted.union(trusted.limit(100)))
    # A bucket without any n-gram has the least ratio, which tells how many trusted ones there are: three a text.
    weight = 4 * quality.BUCKETS
    assert round(weight / math.exp(ratios.min()) - weight) == 3 * 25_000


def test_quality_measures(spark):
    eight = "a b c d e f g h"
    text = f"{eight}\nline#\nline#\n\n{eight} é"
    row = quality.judge(spark.createDataFrame([(1, text)], "doc_id long, text string"), quality.train(
        spark.createDataFrame([(1, text)], "doc_id long, text string"), spark.range(0).toDF("doc_id"))).first()
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (19, 27, 2, 1, 16)
    assert row.base_failed and not row.kept


def test_samples_take_the_smallest_hashes_of_each_group(spark):
    ids = spark.range(20_000).union(spark.range(300)).select("id", F.when(F.col("id") % 10 == 0, "few").otherwise("many").alias("kind"))
    found = sample_ids(ids, "id", "kind", 100).collect()
    hashed = ids.distinct().withColumn("hash", F.xxhash64("id")).collect()
    for kind in ("few", "many"):
        least = sorted((r for r in hashed if r.kind == kind), key=lambda r: r.hash)[:100]
        assert {r.id for r in found if r.kind == kind} == {r.id for r in least}
    assert len(found) == 200
    assert sample_ids(ids.where("id < 0"), "id", "kind", 5).count() == 0
