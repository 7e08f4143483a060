"""Whole-file sources: files holding one JSON array each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def json_array_files(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """One row per file: path, modified_at, body (the whole text).

    Files are read whole and in parallel, one file per task at most; the
    bodies are unpacked with ``operators.unpack.parsed_tenant_files`` or
    ``functions.json.with_parsed``, which keep unknown fields.
    """
    reader = spark.read
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("value").alias("body"))


def json_array_file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Newly arriving JSON-array files as a stream of whole bodies."""
    reader = spark.readStream.format("text").option("wholetext", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("value").alias("body"))
