"""The corpus pipeline from end to end."""

import corpus_pipeline


def test_stages_keep_columns_and_give_shards(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    result = corpus_pipeline.run(spark, odd)
    assert result.columns == [*docs.columns, "shard", "slot"]
    assert result.count() > 0.9 * docs.count()
