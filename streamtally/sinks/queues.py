"""A queue table: broker queues as partitions of one Parquet table.

Spark has no AMQP connector, so queues are modelled as a table partitioned
by ``queue`` (and by micro-batch epoch, which makes writes replay-safe).
Consumers read one queue as a partition-pruned stream. A real broker can be
fed with ``publish_partitions`` and a publisher supplied by the caller.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUEUE = "queue"


def write_queue(df: DataFrame, path: str, epoch: int) -> None:
    """Append (replay-safely) messages with a ``queue`` column to the table."""
    (df.withColumn("epoch", F.lit(int(epoch)).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(QUEUE, "epoch").parquet(path))


def publish_partitions(df: DataFrame, body_col: str, queue_col: str,
                       make_publisher: Callable[[], Callable[[str, str], None]]) -> None:
    """Send each row's body to its queue through a caller-supplied publisher,
    one publisher per partition (at-least-once)."""
    def send(rows: Iterable) -> None:
        publish = make_publisher()
        for row in rows:
            publish(row[queue_col], row[body_col])
    df.select(queue_col, body_col).foreachPartition(send)
