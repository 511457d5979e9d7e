import corpus_pipeline


from museflow.session import materialize


def test_stages_keep_the_documents_columns(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = materialize(stage(spark, docs, small_dir))
        assert kept.dtypes == docs.dtypes, name
        assert 0 < kept.count() <= docs.count()
        docs = kept


def test_run_packs_documents(spark, small_dir):
    assert corpus_pipeline.run(spark, small_dir).count() > 0
