"""Queries over the alert history log: one row per published running count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.text import json_keep_nulls
from streamtally.operators.posts import apply_posts
from streamtally.sources.jdbc import id_range_scan
from streamtally.sources.tables import read_table

KEYS = ["tid", "mid", "did"]
COLUMNS = ["id", "tid", "mid", "did", "times", "create_at", "update_at"]


def current_totals(log: DataFrame) -> DataFrame:
    """The latest running count per key (the row with the greatest id).

    The log holds totals, not increments, so nothing is summed. ``max_by``
    aggregates partially before the shuffle, so a hot key costs one row per
    task.
    """
    latest = F.max_by(F.struct("times", "create_at"), F.col("id"))
    return (log.groupBy(*KEYS).agg(latest.alias("_r"), F.count(F.lit(1)).alias("rows"))
            .select(*KEYS, F.col("_r.times").alias("times"),
                    F.col("_r.create_at").alias("last_create_at"), "rows"))


def alert_current_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert history read as current state: latest count per key."""
    return current_totals(read_table(spark, data_dir, "alert_log"))


def dedup_log(log: DataFrame) -> DataFrame:
    """Drops rows that repeat another row's values under a new id; the copy
    with the least id is kept."""
    values = ["tid", "mid", "did", "times", "create_at", "update_at"]
    return log.groupBy(*values).agg(F.min("id").alias("id")).select(*COLUMNS)


def alert_log_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert history without rows a replay wrote twice."""
    return dedup_log(read_table(spark, data_dir, "alert_log"))


def log_json(log: DataFrame) -> DataFrame:
    """Each row as pretty JSON keeping every field, null strings as ""."""
    strings = ["tid", "mid", "did", "create_at", "update_at"]
    fields = [F.col("id")] + [F.coalesce(F.col(c), F.lit("")).alias(c) for c in strings[:3]] + [
        F.col("times")] + [F.coalesce(F.col(c), F.lit("")).alias(c) for c in strings[3:]]
    return log.select("id", json_keep_nulls(*fields).alias("json"))


def alert_log_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert history rows rendered as pretty JSON with every field."""
    return log_json(read_table(spark, data_dir, "alert_log"))


def alert_log_scan(spark: SparkSession, data_dir: str, num_partitions: int | None = None) -> DataFrame:
    """The whole alert history read in parallel ranges of its id (by default
    one range per core of the cluster)."""
    n = num_partitions or spark.sparkContext.defaultParallelism
    return id_range_scan(read_table(spark, data_dir, "alert_log"), "id", n).select(*COLUMNS)


def alert_post_save(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert history after saving posted alert objects."""
    return apply_posts(read_table(spark, data_dir, "alert_log"), read_table(spark, data_dir, "alert_posts"))


# SQL statement of the result (DuckDB dialect) for the alert history queries.
ALERT_CURRENT_TOTALS_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY tid, mid, did ORDER BY id DESC) AS rn,
                  count(*) OVER (PARTITION BY tid, mid, did) AS n FROM alert_log)
SELECT tid, mid, did, times, create_at AS last_create_at, CAST(n AS BIGINT) AS "rows" FROM r WHERE rn = 1
"""

ALERT_LOG_DEDUP_SQL = """
SELECT min(id) AS id, tid, mid, did, times, create_at, update_at
FROM alert_log GROUP BY tid, mid, did, times, create_at, update_at
"""

ALERT_LOG_SCAN_SQL = """
SELECT id, tid, mid, did, times, create_at, update_at FROM alert_log
"""
