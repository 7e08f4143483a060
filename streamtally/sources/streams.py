"""Streaming sources: Kafka, sockets, arriving files and queue tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.session import is_folder
from streamtally.sources.tables import SCHEMAS, table_path

KAFKA_COLUMNS = ("topic", "partition", "offset", "key", "value", "timestamp")


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topics: str | list[str],
                 starting_offsets: str = "latest", group_id_prefix: str | None = None,
                 max_offsets_per_trigger: int | None = None, min_partitions: int | None = None,
                 options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to a comma-separated topic list; keys and values as strings.

    The output has the message-table columns (``create_time`` is the record
    timestamp, ``append_time`` the broker's log-append time when configured),
    so every operator written for the message table also runs on a live
    topic. Offsets are tracked by the query checkpoint. ``min_partitions``
    splits large offset ranges into more tasks, so parsing (which runs before
    any shuffle) is spread beyond the topic's partition count, and a hot
    partition is read by several tasks.
    """
    if not isinstance(topics, str):
        topics = ",".join(topics)
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topics)
              .option("startingOffsets", starting_offsets))
    if group_id_prefix:
        reader = reader.option("groupIdPrefix", group_id_prefix)
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    raw = reader.load()
    return raw.select(
        "topic", "partition", "offset",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("create_time"),
        F.col("timestamp").alias("append_time"),
    )


def socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a text socket with their arrival time. A socket can't send a
    line again, so let ``streaming.intake.LineIntake`` store them before use."""
    return (spark.readStream.format("socket").option("host", host)
            .option("port", str(port)).option("includeTimestamp", "true").load()
            .select(F.col("timestamp").alias("received_at"), F.lit(f"{host}:{port}").alias("source"), F.col("value").alias("line")))


def text_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                recursive: bool = True) -> DataFrame:
    """Lines of newly arrived text files, with the file each came from."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.load(folder).withColumn("file", F.col("_metadata.file_path"))


def table_stream(spark: SparkSession, folder: str, table: str | None = None,
                 schema: T.StructType | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files of a folder as a stream with a declared schema.

    ``table`` picks ``<table>.parquet`` inside the folder and its declared
    schema. That may be a folder of part files, which is read itself, or one
    file, which is picked by name (a file stream needs a folder as its path).
    """
    if schema is None and table is not None:
        schema = SCHEMAS[table]
    reader = spark.readStream.schema(schema)
    if table is not None:
        path = table_path(folder, table)
        if is_folder(spark, path):
            folder = path
        else:
            reader = reader.option("pathGlobFilter", f"{table}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def queue_stream(spark: SparkSession, queue_table: str, queue: str,
                 schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume one named queue from a queue table partitioned by ``queue``.

    The queue is a partition filter, so only that queue's files are read.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(queue_table).where(F.col("queue") == F.lit(queue))
