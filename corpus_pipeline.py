"""The corpus pipeline: from raw documents to the shards a language model is trained on.

Each stage takes (spark, documents, data folder) and returns documents with the
same columns; the last adds each row's shard and its place there. Every stage is
written out before the next one reads it, so a lost executor never costs more
than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamtally.llm import decontaminate, language, mixing, sharding, simhash
from streamtally.session import join_path, new_run_dir
from streamtally.sources.tables import read_table

SHARDS = 16


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fit no language learnt from the labelled ones."""
    return language.in_known_language(docs, language.fit(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontaminate.without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents by the target weight of their source, some twice."""
    return mixing.mix(docs)


def cut_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents into shards that all hold the same mixture."""
    return sharding.interleave(docs, SHARDS)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("mix", mix_sources),
    ("shards", cut_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each written as Parquet in the shared folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        path = join_path(folder, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
