"""Event-time windows with a watermark over arrival batches.

The batch form replays the stream's rule exactly: records arrive in fixed
batches of arrival time; after batch b the watermark is the greatest event
time seen up to b minus the delay; a record of a later batch is dropped when
its window ends at or before the watermark of the previous batch with
records. The per-batch watermark table has one row per arrival batch, so it
grows with the time span, not with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def batch_watermarks(records: DataFrame, event_col: str, delay_seconds: int,
                     batch_col: str = "batch_id") -> DataFrame:
    """Per arrival batch: the watermark in force while it is processed
    (null for the first batch)."""
    per_batch = records.groupBy(batch_col).agg(F.max(event_col).alias("_max_event"))
    w = Window.orderBy(batch_col)
    seen = F.max("_max_event").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (per_batch.withColumn("_after", F.timestamp_add("SECOND", F.lit(-delay_seconds), seen))
            .withColumn("watermark", F.lag("_after").over(w))
            .select(batch_col, "watermark"))


def split_by_watermark(records: DataFrame, event_col: str, window_length: str,
                       delay_seconds: int, batch_col: str = "batch_id",
                       events: DataFrame | None = None) -> DataFrame:
    """Records with their watermark and ``kept``: whether the window of the
    event time still ends after the watermark.

    ``events`` (batch and event time of every record) may be given when it
    is cheaper to derive than ``records``, e.g. straight from the raw table
    without parsing the payloads.
    """
    marks = batch_watermarks(records if events is None else events, event_col, delay_seconds, batch_col)
    window_end = F.window(event_col, window_length).end
    return (records.join(marks, batch_col, "left")
            .withColumn("kept", F.col("watermark").isNull() | (window_end > F.col("watermark"))))


def windowed_counts_stream(stream: DataFrame, event_col: str, key: str, window_length: str,
                           delay: str) -> DataFrame:
    """The streaming form: counts per event-time window and key, emitted once
    in append mode after the watermark passes the window end; state older
    than the watermark is dropped. Run it with
    ``streamtally.streaming.jobs.EVENT_TIME_CONF`` so that late rows are
    judged by the watermark of the previous batch, as in ``split_by_watermark``."""
    return (stream.withWatermark(event_col, delay)
            .groupBy(F.window(event_col, window_length).alias("w"), key)
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    key, "n"))
