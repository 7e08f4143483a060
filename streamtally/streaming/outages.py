"""Gateways that fall silent, reported while they still are."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.session import join_path, side_by_side
from streamtally.sinks.tables import BucketTable, EpochTable


def _schema(text: str) -> T.StructType:
    return T.StructType.fromDDL(text)


class GatewayOutages:
    """Outages of gateways: more than ``quiet_seconds`` without a record.

    Every record with a key is a sign of life of the gateway it names. ``presence``
    keeps each gateway's stretches of records without such a gap, so what lies
    between two of them is an outage, and records may come in any order and
    repeatedly: a late one lengthens, joins or splits stretches. (Spark's own
    event-time timers would drop late records.) ``reports`` gets every outage once,
    in the first micro-batch that shows it, and ``ends`` the greatest record time so far.

    A micro-batch rewrites only the buckets of its own gateways. It reads the
    others' stretches, one row for each outage, to see who has fallen silent.
    """

    def __init__(self, spark: SparkSession, root: str, quiet_seconds: int = 3600):
        self.quiet = quiet_seconds
        self.presence = BucketTable(spark, join_path(root, "presence"), _schema(
            "gateway string, first_at timestamp, last_at timestamp, returned_at timestamp"), ["gateway"])
        self.reports = EpochTable(spark, join_path(root, "reports"), _schema("gateway string, last_seen_at timestamp"))
        self.ends = EpochTable(spark, join_path(root, "ends"), _schema("micros bigint"))

    def process(self, batch: DataFrame, epoch: int) -> None:
        # Records of one slot lie closer together than the limit, so their first and last say it all,
        # and a busy gateway is summed up before the shuffle.
        slot = F.floor(F.unix_micros("append_time") / (self.quiet * 1_000_000))
        slots = (batch.groupBy(F.col("key").alias("gateway"), slot.alias("_slot"))
                 .agg(F.min("append_time").alias("first_at"), F.max("append_time").alias("last_at"))
                 .drop("_slot").persist(StorageLevel.MEMORY_AND_DISK))
        last = slots.agg(F.max(F.unix_micros("last_at"))).first()[0]
        if last is not None:
            before = self._end(epoch)
            end = last if before is None else max(last, before)
            self.presence.merge(slots.where("gateway is not null"), epoch,
                                lambda prior, new: self._stretches(prior.drop("returned_at").unionByName(new)))
            known = self._outages(epoch, before)
            new = self._outages(epoch + 1, end).join(known, ["gateway", "last_seen_at"], "left_anti")
            side_by_side(batch.sparkSession, lambda: self.reports.write(new, epoch),
                         lambda: self.ends.write(batch.sparkSession.range(1).select(F.lit(end).alias("micros")), epoch))
        slots.unpersist()

    def _end(self, before: int) -> int | None:
        row = self.ends.latest(before).first()
        return None if row is None else row["micros"]

    def _stretches(self, parts: DataFrame) -> DataFrame:
        """Join parts of a gateway's presence that no outage separates."""
        own = Window.partitionBy("gateway").orderBy("first_at", "last_at")
        reached = F.max("last_at").over(own.rowsBetween(Window.unboundedPreceding, -1))
        opens = F.coalesce(F.col("first_at") > self._limit(reached), F.lit(True)).cast("int")
        return (parts.withColumn("_opens", opens).withColumn("_stretch", F.sum("_opens").over(own))
                .groupBy("gateway", "_stretch").agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
                .withColumn("returned_at", F.lead("first_at").over(Window.partitionBy("gateway").orderBy("first_at"))))

    def _limit(self, seen_at: Column) -> Column:
        return F.timestamp_add("SECOND", F.lit(self.quiet), seen_at)

    def _outages(self, before: int | None, end: int | None) -> DataFrame:
        """Outages as of an epoch, when the stream had come to ``end``."""
        silent = self._limit(F.col("last_at")) < F.timestamp_micros(F.lit(end).cast("bigint"))
        return (self.presence.read(before).where(F.col("returned_at").isNotNull() | silent)
                .select("gateway", F.col("last_at").alias("last_seen_at"), "returned_at"))

    def outages(self) -> DataFrame:
        """Every outage so far: when the gateway was last seen and when it came back, null while it is silent."""
        epochs = self.ends.epochs()
        return self._outages(None, self._end(epochs[-1] + 1) if epochs else None)
