import corpus_pipeline


def test_stages_keep_the_columns_and_most_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    rows = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, rows = rows.count(), stage(spark, rows, small_dir).checkpoint()
        assert rows.schema.simpleString() == docs.schema.simpleString(), name
        assert 0.5 * before <= rows.count() <= before, name
    packed = corpus_pipeline.STAGES[-1][1](spark, rows, small_dir)
    assert packed.select("doc_id").distinct().count() == rows.count()


def test_no_documents(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, rows, small_dir).count() == 0
