"""Reports for the people who run the alert pipeline: incidents, retries, lost counters and slow queues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.operators import routing, unpack
from streamtally.plans.routing import DELIVERIES_SQL
from streamtally.session import shared_root
from streamtally.sources.tables import read_table

QUIET_SECONDS = 300
RETRY_TOPIC = "device-alerts-retry"


def incidents_of(messages: DataFrame, quiet_seconds: int = QUIET_SECONDS) -> DataFrame:
    """Alerts of one tenant and monitor, grouped until none comes for ``quiet_seconds``.

    Alerts in one slot of that length always belong together, so they are
    summed up per slot and device first; what is left of a busy series grows
    with time, not with its alerts.
    """
    timed = messages.withColumn("_at", F.col("append_time"))
    alerts = unpack.explode_alerts(unpack.parsed_alert_messages(timed, keep=["_at"]), extra=["_at"])
    length = quiet_seconds * 1_000_000
    slot = F.floor(F.unix_micros("_at") / length)
    slots = alerts.groupBy("tid", "mid", "did", slot.alias("slot")).agg(
        F.min("_at").alias("first"), F.max("_at").alias("last"), F.count("*").alias("n"))
    series = Window.partitionBy("tid", "mid").orderBy("slot")
    before = F.max("last").over(series.rangeBetween(Window.unboundedPreceding, -1))
    begins = F.min("first").over(series.rangeBetween(0, 0))
    fresh = before.isNull() | (F.unix_micros(begins) - F.unix_micros(before) > length)
    incident = F.max("_start").over(series.rangeBetween(Window.unboundedPreceding, 0))
    return (slots.withColumn("_start", F.when(fresh, F.col("slot"))).withColumn("_incident", incident)
            .groupBy("tid", "mid", "_incident")
            .agg(F.min("first").alias("started_at"), F.max("last").alias("ended_at"), F.sum("n").alias("alerts"),
                 F.countDistinct("did").alias("devices")).drop("_incident"))


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents of every tenant and monitor."""
    return incidents_of(read_table(spark, data_dir, "alert_messages"))


def monitor_pairs_of(messages: DataFrame) -> DataFrame:
    """Monitors that fire for the same tenant in the same arrival batch, and how much more often than by chance.

    A case is one tenant in one batch; a monitor fires in it once, however many
    alerts it raises, so pairs grow with the monitors of a case and not with alerts.
    """
    fired = (unpack.unpack_alerts(messages).where("tid IS NOT NULL AND mid IS NOT NULL")
             .select("batch_id", "tid", "mid").distinct().checkpoint())
    cases = fired.select("batch_id", "tid").distinct().agg(F.count("*")).scalar()
    per_monitor = fired.groupBy("mid").agg(F.count("*").alias("cases"))
    pairs = (fired.withColumnRenamed("mid", "mid_a").join(fired.withColumnRenamed("mid", "mid_b"), ["batch_id", "tid"])
             .where("mid_a < mid_b").groupBy("mid_a", "mid_b").agg(F.count("*").alias("together")))
    return (pairs.join(per_monitor.toDF("mid_a", "cases_a"), "mid_a").join(per_monitor.toDF("mid_b", "cases_b"), "mid_b")
            .select("mid_a", "mid_b", "cases_a", "cases_b", "together",
                    (F.col("together") * cases / (F.col("cases_a") * F.col("cases_b"))).alias("lift")))


def alert_monitor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitors that fire together, to trace alerts back to a common cause."""
    shared_root(spark)
    return monitor_pairs_of(read_table(spark, data_dir, "alert_messages"))


def alert_retry_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every re-sent alert message with the latest earlier original of the same text.

    Records are matched within hours; each hour also knows the last original of
    the hours before it, so one very common text is spread over many tasks.
    """
    topic = F.col("topic")
    records = (read_table(spark, data_dir, "alert_messages").where(topic.isin(unpack.ALERT_TOPIC, RETRY_TOPIC))
               .select((topic == RETRY_TOPIC).alias("retry"), "partition", "offset", "value", "append_time").distinct()
               .withColumn("hour", F.date_trunc("hour", "append_time")))
    place = F.struct("append_time", "partition", "offset")
    known = records.where(F.col("value").isNotNull()).withColumn("original", F.when(~F.col("retry"), place))
    up_to = (Window.partitionBy("value", "hour").orderBy("append_time")
             .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    near = known.withColumn("near", F.max("original").over(up_to)).where("retry")
    earlier = Window.partitionBy("value").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (known.groupBy("value", "hour").agg(F.max("original").alias("top"), F.max("retry").alias("wanted"))
             .withColumn("far", F.max("top").over(earlier)).where("wanted").select("value", "hour", "far"))
    matched = near.join(hours, ["value", "hour"]).withColumn("found", F.coalesce("near", "far"))
    delay = (F.unix_micros("append_time") - F.unix_micros("found.append_time")) / 1_000_000
    return matched.select("partition", "offset", F.col("found.partition").alias("original_partition"),
                          F.col("found.offset").alias("original_offset"), delay.alias("delay_s")).unionByName(
        records.where("retry AND value IS NULL").select("partition", "offset"), allowMissingColumns=True)


def alert_count_resets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the alert history whose running count did not rise since the row before of the same key."""
    log = read_table(spark, data_dir, "alert_log").where(F.col("times").isNotNull())
    series = Window.partitionBy("tid", "mid", "did").orderBy("id")
    return (log.select("id", "tid", "mid", "did", "times", F.lag("id").over(series).alias("previous_id"),
                       F.lag("times").over(series).alias("previous_times"))
            .where("times <= previous_times")
            .withColumn("kind", F.when(F.col("times") < F.col("previous_times"), "fell").otherwise("repeated")))


def queue_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries per queue and hour, how many were read, and how long they waited."""
    messages = read_table(spark, data_dir, "routed_messages")
    delivered = routing.route_all(messages, read_table(spark, data_dir, "bindings")).select("queue", "msg_id", "sent_at")
    reads = read_table(spark, data_dir, "queue_reads").groupBy("queue", "msg_id").agg(F.min("read_at").alias("read_at"))
    delay = F.unix_micros("read_at") - F.unix_micros("sent_at")
    return (delivered.join(reads, ["queue", "msg_id"], "left").withColumn("delay", delay)
            .groupBy("queue", F.date_trunc("hour", "sent_at").alias("hour"))
            .agg(F.count("*").alias("deliveries"), F.count("read_at").alias("read"),
                 (F.sum("delay") / F.count("delay") / 1_000_000).alias("mean_delay_s"),
                 (F.max("delay") / 1_000_000).alias("max_delay_s")))


# SQL statements of the results (DuckDB dialect).
ALERT_RETRY_MATCH_SQL = """
WITH r AS (SELECT DISTINCT topic, partition, "offset", value, append_time FROM alert_messages),
found AS (
  SELECT a.partition, a."offset", o.partition AS original_partition, o."offset" AS original_offset,
         (epoch_us(a.append_time) - epoch_us(o.append_time)) / 1000000 AS delay_s,
         row_number() OVER (PARTITION BY a.partition, a."offset"
                            ORDER BY o.append_time DESC NULLS LAST, o.partition DESC, o."offset" DESC) AS place
  FROM (SELECT * FROM r WHERE topic = 'device-alerts-retry') a
  LEFT JOIN (SELECT * FROM r WHERE topic = 'device-alerts') o ON a.value = o.value AND o.append_time <= a.append_time)
SELECT partition, "offset", original_partition, original_offset, delay_s FROM found WHERE place = 1
"""
ALERT_COUNT_RESETS_SQL = """
SELECT id, tid, mid, did, times, previous_id, previous_times,
       CASE WHEN times < previous_times THEN 'fell' ELSE 'repeated' END AS kind
FROM (SELECT *, lag(id) OVER w AS previous_id, lag(times) OVER w AS previous_times FROM alert_log
      WHERE times IS NOT NULL WINDOW w AS (PARTITION BY tid, mid, did ORDER BY id))
WHERE times <= previous_times
"""
QUEUE_LAG_SQL = DELIVERIES_SQL + """
SELECT d.queue, date_trunc('hour', d.sent_at) AS hour, count(*) AS deliveries, count(r.read_at) AS read,
       sum(epoch_us(r.read_at) - epoch_us(d.sent_at)) / count(r.read_at) / 1000000 AS mean_delay_s,
       max((epoch_us(r.read_at) - epoch_us(d.sent_at)) / 1000000) AS max_delay_s
FROM deliveries d LEFT JOIN (SELECT queue, msg_id, min(read_at) AS read_at FROM queue_reads GROUP BY ALL) r
  ON d.queue = r.queue AND d.msg_id = r.msg_id
GROUP BY ALL
"""
