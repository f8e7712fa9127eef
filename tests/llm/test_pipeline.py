"""The corpus pipeline on stored and on odd documents."""

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_dir).checkpoint()
        assert kept.schema.simpleString() == docs.schema.simpleString()
        assert kept.count() >= 0.5 * docs.count(), name
        docs = kept
    encoded = corpus_pipeline.run(spark, small_dir)
    assert {r.doc_id for r in encoded.select("doc_id").collect()} == {r.doc_id for r in docs.select("doc_id").collect()} < ids


def test_documents_with_nulls_repeats_and_none(spark, small_dir):
    schema = spark.read.parquet(f"{small_dir}/documents.parquet").schema
    line = "a quiet line about rivers and hills"
    rows = [(1, line, "en", "web", 35), (1, line, "en", "web", 35), (None, None, None, None, None), (2, "", None, "web", 0), (3, f"{line}\nand more", "en", None, None)]
    for given in (rows, []):
        docs = spark.createDataFrame(given, schema)
        for _, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, small_dir).checkpoint()
        assert docs.count() == 0 if not given else docs.count() > 0
