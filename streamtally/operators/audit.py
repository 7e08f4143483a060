"""Delivery audits over a message table: copies, offset gaps, lateness, load.

Each audit first reduces the table to one row per record with a hash
aggregate keyed on (topic, partition, offset) — evenly spread even when one
partition is hot — and then aggregates those rows per partition or hour,
combining map-side before the second shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamtally.functions.json import OK, with_parsed
from streamtally.operators.unpack import ALERT_FIELDS

RECORD = ("topic", "partition", "offset")


def redeliveries(messages: DataFrame) -> DataFrame:
    """Records delivered more than once: topic, partition, offset, copies,
    key, append_time. Copies are equal, so key and time are grouped on."""
    return (messages.groupBy(*RECORD, "key", "append_time")
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2)
            .select(*RECORD, "copies", "key", "append_time"))


def partition_offsets(messages: DataFrame) -> DataFrame:
    """Per topic partition: rows, distinct offsets, offset range, offsets
    missing inside it, repeated rows, and first and last append time."""
    per_offset = (messages.groupBy(*RECORD)
                  .agg(F.count(F.lit(1)).alias("copies"),
                       F.min("append_time").alias("first_append"),
                       F.max("append_time").alias("last_append")))
    return (per_offset.groupBy("topic", "partition")
            .agg(F.sum("copies").cast("bigint").alias("rows"),
                 F.count(F.lit(1)).alias("records"),
                 F.min("offset").alias("min_offset"),
                 F.max("offset").alias("max_offset"),
                 F.min("first_append").alias("first_append"),
                 F.max("last_append").alias("last_append"))
            .select("topic", "partition", "rows", "records", "min_offset", "max_offset",
                    (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing"),
                    (F.col("rows") - F.col("records")).alias("repeated"),
                    "first_append", "last_append"))


def late_records(messages: DataFrame, late_seconds: int = 60) -> DataFrame:
    """Per topic and arrival hour: records, records without producer time,
    records more than ``late_seconds`` late, records stamped after arrival,
    and the greatest lag in seconds."""
    records = messages.select(*RECORD, "create_time", "append_time").distinct()
    lag = F.unix_micros("append_time") - F.unix_micros("create_time")
    return (records.select("topic", F.date_trunc("hour", "append_time").alias("hour"),
                           F.col("create_time"), lag.alias("lag"))
            .groupBy("topic", "hour")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(F.col("create_time").isNull()).alias("no_time"),
                 F.count_if(F.col("lag") > late_seconds * 1_000_000).alias("late"),
                 F.count_if(F.col("lag") < 0).alias("ahead"),
                 (F.max("lag") / F.lit(1_000_000.0)).alias("max_lag_s")))


def gateway_hours(messages: DataFrame, topic: str) -> DataFrame:
    """Per sending gateway and hour: records, UTF-8 payload bytes, alerts
    unpacked, and the gateway's share of the hour's records."""
    records = (messages.where(F.col("topic") == F.lit(topic))
               .select("partition", "offset", F.col("key").alias("gateway"),
                       F.date_trunc("hour", "append_time").alias("hour"),
                       F.coalesce(F.octet_length("value"), F.lit(0)).alias("bytes"), "value"))
    records = (with_parsed(records, "value", ALERT_FIELDS)
               .select("partition", "offset", "gateway", "hour", "bytes",
                       F.when(F.col("kind") == OK, F.size("items")).otherwise(F.lit(0)).alias("alerts"))
               .distinct())
    per_gateway = (records.groupBy("gateway", "hour")
                   .agg(F.count(F.lit(1)).alias("records"),
                        F.sum("bytes").cast("bigint").alias("bytes"),
                        F.sum("alerts").cast("bigint").alias("alerts")))
    # Shares within the hour by a window over the aggregated rows (one row
    # per gateway and hour), so the parsed records feed a single branch.
    hour_records = F.sum("records").over(Window.partitionBy("hour"))
    return per_gateway.select("gateway", "hour", "records", "bytes", "alerts",
                              (F.col("records") / hour_records).cast("double").alias("share"))
