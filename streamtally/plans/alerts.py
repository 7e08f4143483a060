"""Queries over the alert topic of the message table.

Alerts are the objects of JSON-array messages on topic ``device-alerts``;
each has a tenant (tid), monitor (mid) and device (did). Records redelivered
with the same (partition, offset) count once, and arrival batches are fixed
20-second slices of the broker's append time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.functions import times
from streamtally.functions.json import EMPTY, OK
from streamtally.operators import audit, counts, unpack
from streamtally.operators.unpack import ALERT_BATCH_SECONDS, ALERT_FIELDS, ALERT_TOPIC
from streamtally.operators.watermark import split_by_watermark
from streamtally.session import shared_root
from streamtally.sources.tables import read_table

KEYS = list(ALERT_FIELDS)


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "alert_messages")


def alerts_of(messages: DataFrame) -> DataFrame:
    return unpack.unpack_alerts(messages)


def unpack_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per alert object of accepted messages."""
    return alerts_of(_messages(spark, data_dir))


def alert_message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert messages that cannot be unpacked, each with its reason."""
    return unpack.alert_rejects(_messages(spark, data_dir))


def batch_counts_of(messages: DataFrame) -> DataFrame:
    return counts.batch_counts(alerts_of(messages), KEYS)


def alert_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts per (tid, mid, did) within each 20-second arrival batch."""
    return batch_counts_of(_messages(spark, data_dir))


def changelog_of(messages: DataFrame) -> DataFrame:
    return counts.running_changelog(batch_counts_of(messages), KEYS)


def alert_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each batch, the running count of every key that changed in it."""
    return changelog_of(_messages(spark, data_dir))


def alert_running_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each batch with alerts, the running count of every key seen so far."""
    # The per-batch counts feed three branches; checkpointing them (to the
    # shared checkpoint folder) parses the messages once instead of three times.
    shared_root(spark)
    per_batch = batch_counts_of(_messages(spark, data_dir)).checkpoint()
    changelog = counts.running_changelog(per_batch, KEYS)
    return counts.running_snapshot(changelog, per_batch.select("batch_id"), KEYS)


def micro_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival batch: records, empty and rejected messages, alerts, keys.

    One pass over the parsed records: each alert becomes a row (records are
    counted on their first alert, or once when they hold none), rows are
    aggregated per (batch, key) and then per batch, where the alert groups
    are the distinct keys.
    """
    parsed = unpack.parsed_alert_messages(_messages(spark, data_dir))
    rows = parsed.select("batch_id", "kind", F.posexplode_outer("items").alias("pos", "a"))
    is_alert = F.col("pos").isNotNull()
    per_key = (rows.groupBy("batch_id", is_alert.alias("is_alert"), F.col("a.tid"), F.col("a.mid"), F.col("a.did"))
               .agg(F.count_if(~is_alert | (F.col("pos") == 0)).alias("records"),
                    F.count_if(F.col("kind") == EMPTY).alias("empty"),
                    F.count_if((F.col("kind") != EMPTY) & (F.col("kind") != OK)).alias("rejected"),
                    F.count_if(is_alert).alias("alerts")))
    per_batch = (per_key.groupBy("batch_id")
                 .agg(*[F.sum(c).cast("bigint").alias(c) for c in ("records", "empty", "rejected", "alerts")],
                      F.count_if("is_alert").alias("keys")))
    return per_batch.select("batch_id", times.batch_start(F.col("batch_id"), ALERT_BATCH_SECONDS).alias("batch_start"),
                            "records", "empty", "rejected", "alerts", "keys")


def alert_hot_keys(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k alert keys with the most alerts, ranked."""
    totals = alerts_of(_messages(spark, data_dir)).groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n"))
    order = [F.col("n").desc(), F.col("tid").asc_nulls_first(), F.col("mid").asc_nulls_first(),
             F.col("did").asc_nulls_first()]
    return counts.top_k(totals, order, k).select("rank", *KEYS, "n")


def alert_distinct_devices_approx(spark: SparkSession, data_dir: str,
                                  lg_config_k: int = 14) -> DataFrame:
    """Per tenant: exact alerts and an HLL estimate of distinct devices.

    Each task builds a mergeable sketch per tenant, so the shuffle carries
    sketches of bounded size instead of device ids; sketches per batch can be
    stored and unioned later for dashboards. Ids get a prefix, as a sketch
    leaves out empty texts.
    """
    alerts = alerts_of(_messages(spark, data_dir))
    return (alerts.groupBy("tid")
            .agg(F.count(F.lit(1)).alias("alerts"),
                 F.hll_sketch_agg(F.concat(F.lit("did:"), "did"), lg_config_k).alias("sketch"))
            .select("tid", "alerts", F.hll_sketch_estimate("sketch").cast("bigint").alias("devices")))


def gateway_traffic_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, payload bytes and alerts per sending gateway and hour."""
    return audit.gateway_hours(_messages(spark, data_dir), ALERT_TOPIC)


def late_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and arrival hour: records produced long before arrival or
    stamped after it."""
    return audit.late_records(_messages(spark, data_dir))


def partition_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: offset range, missing offsets, repeated rows."""
    return audit.partition_offsets(_messages(spark, data_dir))


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records delivered more than once."""
    return audit.redeliveries(_messages(spark, data_dir))


def batch_preview(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """Up to ``rows`` distinct records of each arrival batch of the alert topic.

    The records to show are picked on (batch, partition, offset) alone; only
    the picked records' values are then fetched, by a join whose small side
    holds at most ``rows`` keys per batch.
    """
    records = (_messages(spark, data_dir).where(F.col("topic") == ALERT_TOPIC)
               .select(times.batch_id(F.col("append_time"), ALERT_BATCH_SECONDS).alias("batch_id"),
                       "partition", "offset", "value"))
    keys = records.select("batch_id", "partition", "offset").distinct()
    picked = counts.top_k_per_group(keys, ["batch_id"], [F.col("partition"), F.col("offset")],
                                    rows, "_pos").drop("_pos")
    return (records.join(picked, ["batch_id", "partition", "offset"], "left_semi")
            .dropDuplicates(["partition", "offset"])
            .select("batch_id", "partition", "offset", "value"))


def alert_time_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Formatted times, calendar parts and shifted instants of append time."""
    records = _messages(spark, data_dir).select("topic", "partition", "offset", "append_time").distinct()
    ts = F.col("append_time")
    return records.select(
        "topic", "partition", "offset",
        times.format_time(ts, 1).alias("f1"), times.format_time(ts, 2).alias("f2"),
        times.format_time(ts, 3).alias("f3"), times.year_text(ts).alias("year"),
        times.month_text(ts).alias("month"),
        times.format_time(times.plus_hours(ts, 8), 2).alias("plus8h"),
        times.plus_days_millis(ts, 30).alias("plus30d_ms"))


def _event_time_records(messages: DataFrame) -> DataFrame:
    timed = messages.where(F.col("create_time").isNotNull())
    parsed = unpack.parsed_alert_messages(timed, keep=["create_time", "append_time"])
    events = (timed.where(F.col("topic") == ALERT_TOPIC)
              .select("partition", "offset", times.batch_id(F.col("append_time"), ALERT_BATCH_SECONDS)
                      .alias("batch_id"), "create_time")
              .distinct())
    return split_by_watermark(parsed, "create_time", "1 minute", 600, events=events)


def alert_event_time_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts per tenant in one-minute producer-time windows, without the
    records that arrive after a ten-minute watermark."""
    kept = _event_time_records(_messages(spark, data_dir)).where("kept")
    alerts = unpack.explode_alerts(kept, extra=["create_time"])
    return counts.window_counts(alerts, "create_time", ["tid"], "1 minute").select(
        "window_start", "window_end", "tid", "n")


def watermark_dropped_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert records the ten-minute event-time watermark drops as too late."""
    dropped = _event_time_records(_messages(spark, data_dir)).where(~F.col("kept"))
    return dropped.select("partition", "offset", "batch_id", "create_time", "append_time", "watermark")


# SQL statement of the result (DuckDB dialect) over the raw tables, stating what the audit
# and time-format queries return.
PARTITION_OFFSET_AUDIT_SQL = """
WITH per_offset AS (
  SELECT topic, "partition", "offset", count(*) AS copies,
         min(append_time) AS first_append, max(append_time) AS last_append
  FROM alert_messages GROUP BY topic, "partition", "offset")
SELECT topic, "partition", CAST(sum(copies) AS BIGINT) AS "rows", CAST(count(*) AS BIGINT) AS records,
       min("offset") AS min_offset, max("offset") AS max_offset,
       CAST(max("offset") - min("offset") + 1 - count(*) AS BIGINT) AS missing,
       CAST(sum(copies) - count(*) AS BIGINT) AS repeated,
       min(first_append) AS first_append, max(last_append) AS last_append
FROM per_offset GROUP BY topic, "partition"
"""

REDELIVERY_REPORT_SQL = """
SELECT topic, "partition", "offset", CAST(count(*) AS BIGINT) AS copies, "key", append_time
FROM alert_messages GROUP BY topic, "partition", "offset", "key", append_time HAVING count(*) >= 2
"""

LATE_RECORD_REPORT_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", create_time, append_time FROM alert_messages),
l AS (SELECT topic, date_trunc('hour', append_time AT TIME ZONE 'UTC') AS hour, create_time,
             epoch_us(append_time) - epoch_us(create_time) AS lag FROM r)
SELECT topic, hour, CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE create_time IS NULL) AS BIGINT) AS no_time,
       CAST(count(*) FILTER (WHERE lag > 60000000) AS BIGINT) AS late,
       CAST(count(*) FILTER (WHERE lag < 0) AS BIGINT) AS ahead,
       CAST(max(lag) / 1000000.0 AS DOUBLE) AS max_lag_s
FROM l GROUP BY topic, hour
"""

ALERT_TIME_FORMATS_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", append_time AT TIME ZONE 'UTC' AS ts FROM alert_messages)
SELECT topic, "partition", "offset",
       strftime(ts, '%Y%m%d%H%M%S') AS f1, strftime(ts, '%Y-%m-%d %H:%M:%S') AS f2,
       strftime(ts, '%Y%m%d') AS f3, CAST(year(ts) AS VARCHAR) AS year, CAST(month(ts) AS VARCHAR) AS month,
       strftime(ts + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S') AS plus8h,
       CAST(epoch_us(ts + INTERVAL 30 DAY) // 1000 AS BIGINT) AS plus30d_ms
FROM r
"""


def gateway_redelivery_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sending gateway and arrival hour (all topics): distinct records,
    records delivered more than once, surplus copies, and the share of
    records redelivered. Finds gateways whose traffic inflates counts."""
    per_record = (_messages(spark, data_dir)
                  .groupBy("topic", "partition", "offset", F.col("key").alias("gateway"),
                           F.date_trunc("hour", "append_time").alias("hour"))
                  .agg(F.count(F.lit(1)).alias("copies")))
    return (per_record.groupBy("gateway", "hour")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(F.col("copies") > 1).alias("redelivered"),
                 F.sum(F.col("copies") - 1).cast("bigint").alias("extra_copies"))
            .withColumn("rate", (F.col("redelivered") / F.col("records")).cast("double")))


def alert_key_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per alert key: the first record that raised it (by broker time, then
    partition, offset and position), its gateway and producer time, and the
    key's alerts over the whole input. ``min_by`` combines map-side, so a
    hot key costs one row per task."""
    alerts = unpack.explode_alerts(
        unpack.parsed_alert_messages(_messages(spark, data_dir), keep=["key", "create_time", "append_time"]),
        extra=["key", "create_time", "append_time"])
    order = F.struct("append_time", "partition", "offset", "position")
    first = F.min_by(F.struct("batch_id", "partition", "offset", "key", "create_time", "append_time"), order)
    return (alerts.groupBy(*KEYS).agg(first.alias("f"), F.count(F.lit(1)).alias("alerts"))
            .select(*KEYS, F.col("f.batch_id").alias("first_batch_id"), F.col("f.partition").alias("partition"),
                    F.col("f.offset").alias("offset"), F.col("f.key").alias("gateway"),
                    F.col("f.create_time").alias("first_create_time"),
                    F.col("f.append_time").alias("first_append_time"), "alerts"))


def tenant_alert_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts per tenant and arrival minute with the tenant's running total
    for the UTC day. The running sum is a window over one row per tenant and
    minute, so a day holds at most 1,440 rows per tenant."""
    alerts = unpack.explode_alerts(
        unpack.parsed_alert_messages(_messages(spark, data_dir), keep=["append_time"]), extra=["append_time"])
    per_minute = (alerts.groupBy("tid", F.date_trunc("minute", "append_time").alias("minute"))
                  .agg(F.count(F.lit(1)).alias("n")))
    day = F.to_date("minute")
    w = (Window.partitionBy("tid", day).orderBy("minute")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per_minute.select("tid", "minute", "n", F.sum("n").over(w).cast("bigint").alias("day_total"))


def alert_key_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per alert key: batches with alerts, first and last such batch, and the
    longest silence between two consecutive batches with alerts (in batches
    and seconds; 0 for a key seen in one batch). Spots devices that stopped
    reporting. The window runs over one row per key and batch, so a hot key
    holds at most one row per batch."""
    per_batch = batch_counts_of(_messages(spark, data_dir))
    w = Window.partitionBy(*KEYS).orderBy("batch_id")
    gaps = per_batch.withColumn("gap", F.col("batch_id") - F.lag("batch_id").over(w) - 1)
    return (gaps.groupBy(*KEYS)
            .agg(F.count(F.lit(1)).alias("batches"), F.min("batch_id").alias("first_batch_id"),
                 F.max("batch_id").alias("last_batch_id"),
                 F.coalesce(F.max("gap"), F.lit(0)).cast("bigint").alias("longest_gap_batches"))
            .withColumn("longest_gap_seconds", F.col("longest_gap_batches") * F.lit(ALERT_BATCH_SECONDS)))
