"""Queries over person lines: JSON arrays of {name, sex, age} read from a socket.

A line is accepted as persons only when it is a strict JSON array of objects
and every object has a usable age (an integer, numeric text, or a decimal
truncated toward zero, within INT). Names are counted whatever the age.
Arrival batches are 20-second slices of ``received_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.text import json_drop_nulls
from streamtally.functions.times import batch_id
from streamtally.operators import counts, merge, unpack
from streamtally.sources.tables import read_table

BATCH_SECONDS = 20
NAME_QUEUE = "name-counts"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "person_lines")


def parsed_lines(lines: DataFrame) -> DataFrame:
    return unpack.parsed_person_lines(lines)


def persons_of(lines: DataFrame) -> DataFrame:
    """Persons of accepted lines: line_no, position, received_at, name, sex, age."""
    return unpack.explode_persons(parsed_lines(lines), extra=["received_at"])


def names_of(lines: DataFrame) -> DataFrame:
    """Every object's name of strictly-parsed lines, null names dropped."""
    return (unpack.explode_names(unpack.parsed_person_lines(lines, fields=["name"]))
            .where(F.col("name").isNotNull()))


def unpack_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed (name, sex, age) rows of lines whose every object has a usable age."""
    return persons_of(_lines(spark, data_dir)).select("line_no", "position", "name", "sex", "age")


def person_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that cannot be unpacked as persons, with the reason."""
    return unpack.person_rejects(parsed_lines(_lines(spark, data_dir)))


def unpack_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The name of every person object, whatever its age."""
    parsed = unpack.parsed_person_lines(_lines(spark, data_dir), fields=["name"])
    return unpack.explode_names(parsed).select("line_no", "received_at", "position", "name")


def first_seen_of(persons: DataFrame) -> DataFrame:
    """The first record (by line_no, position) of every non-null name."""
    return merge.first_per_key(persons.where(F.col("name").isNotNull()), ["name"],
                               ["line_no", "position"], ["sex", "age"])


def person_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first valid record of every person name across all lines."""
    return first_seen_of(persons_of(_lines(spark, data_dir))).select(
        "name", "sex", "age", "line_no", "position")


def registry_after(registry: DataFrame, persons: DataFrame) -> DataFrame:
    """The person table after registering the first record of every name it lacks."""
    first = first_seen_of(persons).select("name", "sex", "age")
    return merge.insert_absent(registry.select("name", "sex", "age"), first, ["name"])


def person_registry_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The person table with the first record of every new name inserted."""
    return registry_after(read_table(spark, data_dir, "person_registry"),
                          persons_of(_lines(spark, data_dir)))


def name_totals_of(names: DataFrame) -> DataFrame:
    return names.groupBy("name").agg(F.count(F.lit(1)).alias("total"))


def totals_after(stored: DataFrame, names: DataFrame) -> DataFrame:
    """Stored totals with every counted name's total replaced or inserted."""
    stored = stored.select("name", F.col("total").cast("bigint").alias("total"))
    return merge.upsert(stored, name_totals_of(names), ["name"])


def name_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name totals table after upserting the running count of every name."""
    return totals_after(read_table(spark, data_dir, "name_totals"), names_of(_lines(spark, data_dir)))


def person_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each registered person with the final running count of its name."""
    lines = _lines(spark, data_dir)
    registry = registry_after(read_table(spark, data_dir, "person_registry"), persons_of(lines))
    totals = totals_after(read_table(spark, data_dir, "name_totals"), names_of(lines))
    return registry.join(totals, "name", "left").select("name", "sex", "age", "total")


def _batched_names(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    names = names_of(lines).withColumn("batch_id", batch_id(F.col("received_at"), BATCH_SECONDS))
    batches = lines.select(batch_id(F.col("received_at"), BATCH_SECONDS).alias("batch_id")).distinct()
    return names, batches


def snapshot_of(lines: DataFrame) -> DataFrame:
    names, batches = _batched_names(lines)
    per_batch = counts.batch_counts(names, ["name"])
    changelog = counts.running_changelog(per_batch, ["name"], total_col="total")
    return counts.running_snapshot(changelog, batches, ["name"], total_col="total")


def name_running_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each arrival batch with lines, the running count of every name so far."""
    return snapshot_of(_lines(spark, data_dir))


def name_count_messages_of(lines: DataFrame) -> DataFrame:
    """After each batch, one JSON message per name seen so far with its total."""
    snap = snapshot_of(lines)
    return snap.select(F.lit(NAME_QUEUE).alias("queue"), "batch_id", "name",
                       json_drop_nulls(F.col("name"), F.col("total").alias("count")).alias("body"))


def name_count_queue_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON messages published after each batch: every name with its total."""
    return name_count_messages_of(_lines(spark, data_dir))


def window_counts_of(lines: DataFrame) -> DataFrame:
    return counts.window_counts(names_of(lines), "received_at", ["name"], "60 seconds", "20 seconds")


def name_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names counted in sliding arrival-time windows 60 s long every 20 s."""
    return window_counts_of(_lines(spark, data_dir))


def name_window_top10(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent names of every sliding window."""
    windows = window_counts_of(_lines(spark, data_dir))
    return counts.top_k_per_group(windows, ["window_start"], [F.col("n").desc(), F.col("name").asc()],
                                  k).select("window_start", "rank", "name", "n")
