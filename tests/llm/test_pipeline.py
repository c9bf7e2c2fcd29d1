"""The corpus pipeline over the small tables with nulls and repeated rows, and over empty tables."""

import corpus_pipeline


def test_stages_on_odd_and_empty_tables(spark, data_dir):
    base = f"{data_dir}/odd"
    docs = spark.read.parquet(f"{base}/documents.parquet")
    left = corpus_pipeline.run(spark, base)
    assert 0 < left.count() < docs.count() and left.where("not restored").isEmpty()
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), base).count() == 0
