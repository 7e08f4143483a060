"""Queries over published messages and broker bindings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.operators import routing, unpack
from streamtally.operators.patterns import matching_patterns
from streamtally.sources.tables import read_table

SHORT = ["msg_id", "exchange", "routing_key", "queue", "body"]
FULL = ["msg_id", "sent_at", "exchange", "routing_key", "queue", "body"]


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "routed_messages"), read_table(spark, data_dir, "bindings")


def route_direct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries of direct exchanges: queues bound with exactly the key."""
    return routing.route_direct(*_inputs(spark, data_dir)).select(*SHORT)


def route_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries of topic exchanges: one copy per queue with a matching pattern."""
    return routing.route_topic(*_inputs(spark, data_dir)).select(*SHORT)


def route_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries of fan-out exchanges: every bound queue, key ignored."""
    return routing.route_fanout(*_inputs(spark, data_dir)).select(*SHORT)


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivery of every message, routed by its exchange's kind."""
    return routing.route_all(*_inputs(spark, data_dir)).select(*FULL)


def unroutable_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published messages that reach no queue, and why."""
    messages, bindings = _inputs(spark, data_dir)
    return routing.unroutable(messages, bindings, routing.route_all(messages, bindings))


def queue_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries and first and last send time of every declared queue."""
    messages, bindings = _inputs(spark, data_dir)
    return routing.queue_depths(routing.route_all(messages, bindings), bindings)


# SQL statement of the result (DuckDB dialect): deliveries of each exchange kind, with topic
# patterns translated to regular expressions word by word.
DELIVERIES_SQL = r"""
WITH direct AS (
  SELECT m.msg_id, m.sent_at, m.exchange, m.routing_key, b.queue, m.body
  FROM routed_messages m
  JOIN (SELECT DISTINCT exchange, pattern, queue FROM bindings WHERE kind = 'direct') b
    ON m.exchange = b.exchange AND m.routing_key = b.pattern),
fanout AS (
  SELECT m.msg_id, m.sent_at, m.exchange, m.routing_key, b.queue, m.body
  FROM routed_messages m
  JOIN (SELECT DISTINCT exchange, queue FROM bindings WHERE kind = 'fanout') b ON m.exchange = b.exchange),
rx AS (
  SELECT DISTINCT exchange, queue,
         CASE WHEN coalesce(pattern, '') = '' THEN ''
              ELSE array_to_string(list_transform(string_split(pattern, '.'), lambda w:
                     CASE WHEN w = '*' THEN '\.[^.]*' WHEN w = '#' THEN '(\.[^.]*)*'
                          ELSE '\.' || regexp_replace(w, '([\\^$.|?*+()\[\]{}])', '\\\1', 'g') END), '')
         END AS body
  FROM bindings WHERE kind = 'topic'),
topic AS (
  SELECT DISTINCT m.msg_id, m.sent_at, m.exchange, m.routing_key, rx.queue, m.body
  FROM routed_messages m JOIN rx ON m.exchange = rx.exchange
  WHERE regexp_full_match(CASE WHEN m.routing_key = '' THEN '' ELSE '.' || m.routing_key END, rx.body)),
deliveries AS (SELECT * FROM direct UNION ALL SELECT * FROM topic UNION ALL SELECT * FROM fanout)
"""

ROUTE_DIRECT_SQL = DELIVERIES_SQL + "SELECT msg_id, exchange, routing_key, queue, body FROM direct"
ROUTE_TOPIC_SQL = DELIVERIES_SQL + "SELECT msg_id, exchange, routing_key, queue, body FROM topic"
ROUTE_FANOUT_SQL = DELIVERIES_SQL + "SELECT msg_id, exchange, routing_key, queue, body FROM fanout"
ROUTE_ALL_SQL = DELIVERIES_SQL + "SELECT msg_id, sent_at, exchange, routing_key, queue, body FROM deliveries"
QUEUE_DEPTHS_SQL = DELIVERIES_SQL + """
SELECT q.queue, CAST(count(d.msg_id) AS BIGINT) AS messages, min(d.sent_at) AS first_sent_at,
       max(d.sent_at) AS last_sent_at
FROM (SELECT DISTINCT queue FROM bindings) q LEFT JOIN deliveries d ON q.queue = d.queue
GROUP BY q.queue
"""
UNROUTABLE_MESSAGES_SQL = DELIVERIES_SQL + """
SELECT m.msg_id, m.exchange, m.routing_key,
       CASE WHEN m.exchange IN (SELECT exchange FROM bindings) THEN 'no_match' ELSE 'unknown_exchange' END AS reason
FROM routed_messages m WHERE m.msg_id NOT IN (SELECT msg_id FROM deliveries)
"""


def subscriptions_of(log: DataFrame) -> DataFrame:
    """The patterns that follow one device or one monitor of a tenant, from the alert history."""
    device, monitor = F.concat_ws(".", "tid", F.lit("#"), "did"), F.concat_ws(".", "tid", "mid", F.lit("*"))
    return log.dropna(subset=["tid", "mid", "did"]).select(F.explode(F.array(device, monitor)).alias("pattern")).distinct()


def subscription_counts(alerts: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Per subscription, how many alerts its pattern matches, and the first and last time of these.

    Alerts are summed up by routing key first, so a busy device costs one walk.
    """
    keys = (alerts.dropna(subset=["tid", "mid", "did"]).groupBy(F.concat_ws(".", "tid", "mid", "did").alias("key"))
            .agg(F.count("*").alias("n"), F.min("append_time").alias("first_at"), F.max("append_time").alias("last_at")).checkpoint())
    one = F.lit("alerts").alias("exchange")
    found = matching_patterns(keys.select(one, "key"), subscriptions.select(one, "pattern"))
    received = (found.join(keys, "key").groupBy("pattern")
                .agg(F.sum("n").alias("n"), F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")))
    return subscriptions.join(received, "pattern", "left").select("pattern", F.coalesce("n", F.lit(0)).alias("alerts"), "first_at", "last_at")


def alert_subscription_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every subscription to a device or monitor of the alert history receives."""
    parsed = unpack.parsed_alert_messages(read_table(spark, data_dir, "alert_messages"), keep=["append_time"])
    alerts = unpack.explode_alerts(parsed, extra=["append_time"])
    return subscription_counts(alerts, subscriptions_of(read_table(spark, data_dir, "alert_log")))
