"""Queries over the ops-notes topic: comma-separated words.

Values are split the way Java's ``String.split(",")`` splits: inner empty
tokens are kept and trailing empty tokens dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.text import java_split
from streamtally.functions.times import batch_id
from streamtally.sources.tables import read_table

NOTES_TOPIC = "ops-notes"
BATCH_SECONDS = 20


def tokens_of(messages: DataFrame, topic: str = NOTES_TOPIC, seconds: int = BATCH_SECONDS) -> DataFrame:
    """One row per token: partition, offset, position, token, batch_id.

    Each record is split on the map side; the distinct that drops
    redelivered copies then runs on the token rows.
    """
    records = (messages.where((F.col("topic") == F.lit(topic)) & F.col("value").isNotNull())
               .select("partition", "offset", batch_id(F.col("append_time"), seconds).alias("batch_id"),
                       F.posexplode(java_split(F.col("value"))).alias("position", "token")))
    return records.select("partition", "offset", F.col("position").cast("int").alias("position"),
                          "token", "batch_id").distinct()


def note_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comma-separated tokens of every ops-notes record, with positions."""
    return tokens_of(read_table(spark, data_dir, "alert_messages")).select(
        "partition", "offset", "position", "token")


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each word within each 20-second arrival batch."""
    tokens = tokens_of(read_table(spark, data_dir, "alert_messages"))
    return (tokens.groupBy("batch_id", F.col("token").alias("word"))
            .agg(F.count(F.lit(1)).alias("n")))


def word_totals_excluding_one(spark: SparkSession, data_dir: str, excluded: str = "1") -> DataFrame:
    """Occurrences of each word over the whole input, without tokens equal
    to ``excluded``."""
    tokens = tokens_of(read_table(spark, data_dir, "alert_messages"))
    return (tokens.where(~F.col("token").eqNullSafe(F.lit(excluded)))
            .groupBy(F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("n")))


# SQL statement of the result (DuckDB dialect): Java-style comma splitting of ops-notes values.
_TOKENS_SQL = """
WITH r AS (SELECT DISTINCT "partition", "offset", append_time, value FROM alert_messages
           WHERE topic = 'ops-notes' AND value IS NOT NULL),
t AS (SELECT "partition", "offset", epoch_us(append_time) // 20000000 AS batch_id,
             CASE WHEN value = '' THEN ['']
                  WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[]
                  ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS tokens FROM r),
tokens AS (SELECT "partition", "offset", batch_id, CAST(generate_subscripts(tokens, 1) - 1 AS INTEGER) AS position,
                  unnest(tokens) AS token FROM t)
"""

NOTE_TOKENS_SQL = _TOKENS_SQL + 'SELECT "partition", "offset", position, token FROM tokens'
WORD_COUNTS_SQL = _TOKENS_SQL + """
SELECT CAST(batch_id AS BIGINT) AS batch_id, token AS word, CAST(count(*) AS BIGINT) AS n
FROM tokens GROUP BY batch_id, token
"""
WORD_TOTALS_EXCLUDING_ONE_SQL = _TOKENS_SQL + """
SELECT token AS word, CAST(count(*) AS BIGINT) AS n FROM tokens WHERE token <> '1' GROUP BY token
"""
