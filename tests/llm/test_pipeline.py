import corpus_pipeline


def test_one_row_of_each_group_of_copies_stays(spark):
    a, b, c, d = (" ".join(f"{letter}{k}" for k in range(40)) for letter in "abcd")
    rows = [(5, a), (5, a), (7, a + " more"), (None, b), (None, b), (7, c), (8, c), (8, d), (None, d)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.keep_distinct(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=lambda r: r[1]) == [(5, a), (None, b), (7, c), (8, d)]


def test_stages_on_odd_rows(spark, scratch):
    # Made-up documents, with a made-up credential, and columns named like those that the stages make.
    passage = " ".join(f"question{k}" for k in range(30))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    extra = "row string, spans string, kept string, quality_score string, class string, Ids string"
    texts = [(None, f"see {passage} here"), (4, f"and {passage}"), (4, "clean words"), (4, None), (5, ""), (6, "my password = hunter2hunter2 ok"), (6, "my password = hunter2hunter2 ok")]
    rows = [(i, t, "en", None, 1, *"abcdef") for i, t in texts]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, n_chars long, {extra}")

    def after(stage, docs=docs):
        result = stage(spark, docs, scratch)
        assert result.columns[: len(docs.columns)] == docs.columns or stage is corpus_pipeline.to_tokens
        found = result.collect()
        assert all((r.row, r.spans, r.kept, r.quality_score, r["class"]) == tuple("abcde") for r in found)
        return sorted(((r.doc_id, r.text) for r in found), key=str)

    assert after(corpus_pipeline.keep_good) == sorted(texts, key=str)
    assert after(corpus_pipeline.drop_leaks) == sorted(texts[2:], key=str)
    assert (6, "my [secret] ok") in after(corpus_pipeline.mask_secrets) and len(after(corpus_pipeline.mask_secrets)) == len(texts)
    assert after(corpus_pipeline.to_tokens) == sorted([(i, t or "") for i, t in texts], key=str)
    assert len(after(corpus_pipeline.keep_distinct)) == 4  # null texts are empty
    assert all(stage(spark, docs.limit(0), scratch).count() == 0 for _, stage in corpus_pipeline.STAGES)


def test_run_on_whole_tables(spark, sf0001):
    result = corpus_pipeline.run(spark, sf0001)
    docs = {r.doc_id for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id").collect()}
    found = result.collect()
    assert 0 < len(found) < len(docs) and {r.doc_id for r in found} < docs and len({r.doc_id for r in found}) == len(found)
    assert all(len(r.ids) == r.n_tokens for r in found)
