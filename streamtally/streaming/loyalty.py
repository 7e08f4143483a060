"""Loyalty points of tenants, kept up to date as event files are uploaded."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.operators import unpack
from streamtally.session import join_path
from streamtally.sinks.tables import BucketTable, EpochTable

ORDER = "modified_at timestamp, path string, position int"
EVENT = "day date, member_id string, points bigint"


def _schema(text: str) -> T.StructType:
    return T.StructType.fromDDL(text)


class LoyaltyPoints:
    """Events, members and points per tenant and day, each event counted once.

    Of an event that was uploaded several times the first copy by modification
    time, path and position counts, even if it arrives last: what a later copy
    added is then taken back. Events without an id each count.

    ``events`` keeps the copy that counts, ``members`` the events of every
    member and day, and ``days`` the sums. A micro-batch rewrites only the
    buckets of the keys it changes, and a replay reads what was there before it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.events = BucketTable(spark, join_path(root, "events"), _schema(f"tenant_id string, event_id string, {ORDER}, {EVENT}"),
                                  ["tenant_id", "event_id"])
        self.members = BucketTable(spark, join_path(root, "members"), _schema("tenant_id string, day date, member_id string, n bigint"),
                                   ["tenant_id", "day", "member_id"])
        self.days = BucketTable(spark, join_path(root, "days"), _schema("tenant_id string, day date, events bigint, members bigint, points bigint"),
                                ["tenant_id", "day"])
        self.rejects = EpochTable(spark, join_path(root, "rejects"), _schema("path string, reason string"))

    def process(self, batch: DataFrame, epoch: int) -> None:
        parsed = unpack.parsed_tenant_files(batch, keep=["modified_at"]).persist(StorageLevel.MEMORY_AND_DISK)
        self.rejects.write(unpack.tenant_file_rejects(parsed), epoch)
        events = (unpack.tenant_events(parsed, extra=["modified_at"])
                  .withColumns({"day": F.to_date("occurred_at"), "points": F.coalesce("points", F.lit(0).cast("bigint"))})
                  .select(*self.events.schema.names))
        changes = self._changed_events(events.where("event_id is not null"), epoch).unionByName(
            events.where("event_id is null").select("tenant_id", "day", "member_id", "points", F.lit(1).alias("n")))
        per_day = self._changed_members(changes, epoch)
        self.days.merge(per_day, epoch, lambda prior, new: prior.unionByName(new).groupBy("tenant_id", "day").agg(
            *(F.sum(c).alias(c) for c in ("events", "members", "points"))).where("events > 0"))
        parsed.unpersist()

    def _changed_events(self, events: DataFrame, epoch: int) -> DataFrame:
        """Keep the first copy of each event; returns what is added (n = 1) and taken back (n = -1)."""
        order, record = F.struct("modified_at", "path", "position"), F.struct("modified_at", "path", "position", "day", "member_id", "points")
        touched = self.events.touched(events)
        prior = self.events.read(epoch, touched)
        copies = events.withColumn("_known", F.lit(False)).unionByName(prior.withColumn("_known", F.lit(True)))
        picked = (copies.groupBy("tenant_id", "event_id")
                  .agg(F.min_by(record, order).alias("now"), F.max(F.when(F.col("_known"), record)).alias("before"))
                  .persist(StorageLevel.MEMORY_AND_DISK))
        if touched:
            self.events.write(picked.select("tenant_id", "event_id", "now.*"), epoch, touched)
        signed = lambda copy, n: F.struct(*(F.col(f"{copy}.{c}").alias(c) for c in ("day", "member_id", "points")), F.lit(n).alias("n"))
        both = F.when(F.col("before").isNull(), F.array(signed("now", 1))).otherwise(F.array(signed("now", 1), signed("before", -1)))
        return picked.where("before is null or now != before").select("tenant_id", F.inline(both))

    def _changed_members(self, changes: DataFrame, epoch: int) -> DataFrame:
        """Count the events of each member and day; returns the changes of each tenant and day."""
        keys = self.members.keys
        new = (changes.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("points")).alias("points"))
               .persist(StorageLevel.MEMORY_AND_DISK))
        touched = self.members.touched(new)
        prior = self.members.read(epoch, touched).withColumn("points", F.lit(None).cast("bigint"))
        summed = (new.withColumn("before", F.lit(0)).unionByName(prior.withColumn("before", F.col("n"))).groupBy(*keys)
                  .agg(F.sum("n").alias("n"), F.sum("before").alias("before"), F.sum("points").alias("points"))
                  .persist(StorageLevel.MEMORY_AND_DISK))
        if touched:
            self.members.write(summed.where("n > 0"), epoch, touched)
        present = lambda c: (F.col(c) > 0).cast("bigint")
        come = F.when(F.col("member_id").isNotNull(), present("n") - present("before")).otherwise(0)
        return summed.where("points is not null").groupBy("tenant_id", "day").agg(
            F.sum(F.col("n") - F.col("before")).alias("events"), F.sum(come).alias("members"), F.sum("points").alias("points"))

    def balances(self) -> DataFrame:
        """One row per tenant and day with events; ``balance`` is the tenant's points up to that day, no day coming first."""
        so_far = Window.partitionBy("tenant_id").orderBy(F.col("day").asc_nulls_first())
        return self.days.read().withColumn("balance", F.sum("points").over(so_far))
