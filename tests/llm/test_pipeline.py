import corpus_pipeline


def test_stages_keep_clean_documents_and_their_columns(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left, n = docs, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, folder)
        assert left.columns == docs.columns, name
    out = corpus_pipeline.tokenize(spark, left, folder)
    assert 0.7 * n < out.count() < n
    assert out.where("n_tokens = 0 and length(text) > 0").count() == 0


def test_stages_on_odd_rows(spark, odd_docs, no_docs, data_root):
    for docs, left in ((odd_docs, 1), (no_docs, 0)):
        for _, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, f"{data_root}/sf0.01")
        assert docs.where("text = 'one'").count() == left


def test_one_row_of_each_group_of_copies_stays(spark, data_root):
    copies = [(3, "one", "a"), (3, "one", "a"), (4, "one", "b"), (6, "two", "c"), (6, "two", "c")]
    others = [(5, "", "d"), (5, "", "d"), (7, " \n", "e"), (7, " \n", "e"), (8, None, "f"), (8, None, "f"), (None, "one", "g"), (None, "one", "g")]
    docs = spark.createDataFrame(copies + others, "doc_id long, text string, `a.b` string")
    left = [tuple(r) for r in corpus_pipeline.drop_near_copies(spark, docs, data_root).collect()]
    assert sorted(left, key=str) == sorted([copies[0], copies[3], *others], key=str)
