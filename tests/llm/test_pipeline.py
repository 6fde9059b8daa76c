import corpus_pipeline


def test_stages_keep_clean_documents(spark, scratch_dir, prose):
    clean = [(k, prose(200 + k, 70), "en", "src", 0) for k in range(30)]
    benchmark = [(1, prose(300, 30))]
    rows = clean + [
        (50, clean[3][1].replace(clean[3][1].split()[5], "other"), "en", "src", 0), (51, clean[4][1], "en", "src", 0),
        (52, "123 456", None, None, None), (53, None, None, None, None), (54, prose(201, 20) + " " + benchmark[0][1], "en", "src", 0),
    ]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, scratch_dir).collect()
    assert {row.doc_id for row in packed} == set(range(30))


def test_empty_documents(spark, scratch_dir):
    nothing = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    nothing.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).collect() == []
