"""Kafka records and writers.

Records are projected to the connector's columns: ``topic``, ``value`` and
optionally ``key`` and ``partition``, in the three forms a producer sends:
value only, key and value, and key and value to an explicit partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

VALUE_ONLY, KEYED, PARTITIONED = "value", "key_value", "partition_key_value"


def kafka_records(df: DataFrame, topic: Column, value: Column, key: Column | None = None,
                  partition: Column | None = None) -> DataFrame:
    """Project rows to Kafka record columns."""
    cols = [topic.alias("topic"), value.cast("string").alias("value")]
    if key is not None:
        cols.append(key.cast("string").alias("key"))
    if partition is not None:
        cols.append(partition.cast("int").alias("partition"))
    return df.select(*cols)


def write_kafka(records: DataFrame, bootstrap_servers: str, options: dict[str, str] | None = None) -> None:
    """Produce records to their topics (at-least-once). Producer tuning such
    as batch size and linger goes through ``kafka.*`` options."""
    writer = records.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()
