"""What stands before a job: each record taken once, and lines without a number stored and numbered."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.session import join_path
from streamtally.sinks.tables import BucketTable, EpochTable

BLOCK_BITS = 12  # offsets are looked up in blocks of 4,096
PLACE_BITS = 33  # bits that monotonically_increasing_id uses for the place in a partition
Process = Callable[[DataFrame, int], None]


class ConsumedOffsets:
    """The records that have been consumed, so that none counts twice, however late a copy comes.

    Offsets of a topic partition are nearly gapless, so they are kept as intervals
    within blocks of offsets: one short row for thousands of records. A
    micro-batch reads and rewrites only buckets that hold blocks of its own.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str] = ("topic", "partition")):
        types = {"topic": T.StringType(), "partition": T.IntegerType()}
        fields = [*((k, types[k]) for k in keys), *((c, T.LongType()) for c in ("block", "first", "last"))]
        self.keys = [*keys, "block"]
        self.intervals = BucketTable(spark, join_path(root, "consumed"), T.StructType([T.StructField(*f) for f in fields]), self.keys)

    def new_records(self, batch: DataFrame, epoch: int) -> DataFrame:
        """The records of a micro-batch that no earlier one held, each once. A replayed epoch gives the same."""
        rows = (batch.dropDuplicates([*self.keys[:-1], "offset"]).withColumn("block", F.shiftright("offset", BLOCK_BITS))
                .persist(StorageLevel.MEMORY_AND_DISK))
        touched = self.intervals.touched(rows)
        seen = self.intervals.read(epoch, touched)
        same = [rows[k] == seen[k] for k in self.keys]
        new = rows.join(seen, [*same, rows["offset"].between(seen["first"], seen["last"])], "left_anti").persist(StorageLevel.MEMORY_AND_DISK)
        spans = seen.unionByName(new.select(*self.keys, F.col("offset").alias("first"), F.col("offset").alias("last")))
        in_order = Window.partitionBy(*self.keys).orderBy("first")
        opens = F.coalesce(F.lag("last").over(in_order) + 1 < F.col("first"), F.lit(True)).cast("int")
        joined = (spans.withColumn("_opens", opens).withColumn("_span", F.sum("_opens").over(in_order)).groupBy(*self.keys, "_span")
                  .agg(F.min("first").alias("first"), F.max("last").alias("last")))
        if touched:
            self.intervals.write(joined, epoch, touched)
        rows.unpersist()
        return new.drop("block")

    def once(self, process: Process) -> Process:
        """``process`` for a stream with copies: it gets every record once."""
        def run(batch: DataFrame, epoch: int) -> None:
            process(self.new_records(batch, epoch), epoch)

        return run


class LineIntake:
    """Stores and numbers the lines of a source without numbers, then hands them on.

    ``then`` gets ``(line_no, received_at, source, line)`` read back from the
    table, so whatever it does can be done again with the same numbers. Lines are
    numbered from 1 in order of arrival; those of one instant, which must come in
    one micro-batch, by source and line.
    """

    def __init__(self, spark: SparkSession, root: str, then: Process | None = None):
        self.then = then
        self.lines = EpochTable(spark, join_path(root, "lines"), T.StructType([
            T.StructField("number", T.LongType()), T.StructField("received_at", T.TimestampType()),
            T.StructField("source", T.StringType()), T.StructField("line", T.StringType())]))

    def process(self, batch: DataFrame, epoch: int) -> None:
        if batch.isEmpty():
            return
        start = self.lines.latest(epoch).agg(F.max("number")).first()[0] or 0
        order = ["received_at", "source", "line"]
        placed = (batch.select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
                  .withColumn("_id", F.monotonically_increasing_id()).checkpoint())
        part = F.shiftright("_id", PLACE_BITS)
        before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
        sizes = placed.groupBy(part.alias("_part")).count()  # one row for each partition
        starts = sizes.select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
        number = F.lit(start + 1) + F.col("_before") + F.col("_id").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
        self.lines.write(placed.join(F.broadcast(starts), part == F.col("_part")).withColumn("number", number), epoch)
        if self.then is not None:
            self.then(self.lines.read(only=epoch).drop("epoch").withColumnRenamed("number", "line_no"), epoch)
