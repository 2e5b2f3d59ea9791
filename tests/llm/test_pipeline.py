import corpus_pipeline


def test_each_stage_takes_effect(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
    result = corpus_pipeline.run(spark, folder)
    assert 0 < result.count() < docs.count() and result.where("not restored").count() == 0


def test_without_language_labels_all_documents_stay(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, None)], "doc_id long, text string, lang string")
    assert corpus_pipeline.in_known_languages(spark, docs, "").count() == 2
