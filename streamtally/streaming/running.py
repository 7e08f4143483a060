"""Running totals per key over arrival batches, for streams whose records may come in any order."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.operators import merge
from streamtally.session import join_path
from streamtally.sinks.tables import BucketTable, EpochTable

L = T.LongType()


class RunningCounts:
    """Counts per key and batch, summed up over all batches so far and over the last ``recent`` ones.

    The ``totals`` table keeps for every key its total, its last batch and its
    counts in the ``recent`` batches up to that one. New counts are added to it
    and expired ones taken off, so a micro-batch costs as much as its own keys,
    however long the history. Only keys that get counts for a batch before their
    last one are summed up anew from ``increments``, which keeps every count.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[T.StructField], recent: int = 1, buckets: int = 16):
        self.keys, self.recent = [k.name for k in keys], recent
        counted = T.ArrayType(T.StructType([T.StructField("batch_id", L), T.StructField("n", L)]))
        self.increments = EpochTable(spark, join_path(root, "increments"),
                                     T.StructType([T.StructField("batch_id", L), *keys, T.StructField("n", L)]))
        self.totals = BucketTable(spark, join_path(root, "running"), T.StructType(
            [*keys, T.StructField("times", L), T.StructField("last_batch_id", L), T.StructField("latest", counted)]), self.keys, buckets)

    def _past(self, prior: DataFrame, new: DataFrame, epoch: int) -> DataFrame:
        """Earlier counts of the keys in ``new``; those of batches that no longer matter are added up."""
        firsts = new.groupBy(*self.keys).agg(F.min("batch_id").alias("_from")).withColumnsRenamed({k: f"_{k}" for k in self.keys})
        same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in self.keys]
        known = prior.join(firsts, same).persist(StorageLevel.MEMORY_AND_DISK)
        expired = F.struct((F.col("last_batch_id") - self.recent).alias("batch_id"),
                           (F.col("times") - F.aggregate("latest", F.lit(0).cast("long"), lambda s, c: s + c["n"])).alias("n"))
        past = known.where("last_batch_id <= _from").select(*self.keys, F.inline(F.concat(F.array(expired), "latest")))
        late = known.where("last_batch_id > _from").select(*(f"_{k}" for k in self.keys))
        if not late.isEmpty():
            past = past.unionByName(self.increments.read(before=epoch).join(late, same, "left_semi").select(*self.keys, "batch_id", "n"))
        return past

    def add(self, counts: DataFrame, epoch: int) -> DataFrame:
        """Add one micro-batch's ``(batch_id, keys, n)`` and return the rows that changed.

        These are ``(batch_id, keys, times, recently)`` for every batch of a key
        from the first that got new counts. A replayed epoch gives them again.
        The result is persisted; release it when it has been used.
        """
        self.increments.write(counts, epoch)
        new = self.increments.read(only=epoch).select(*self.keys, "batch_id", "n")
        touched = self.totals.touched(new)
        prior = self.totals.read(before=epoch, buckets=touched)
        both = new.withColumn("_new", F.lit(True))
        if self.totals.holds(touched, before=epoch):
            both = both.unionByName(self._past(prior, new, epoch).withColumn("_new", F.lit(False)))
        own = Window.partitionBy(*self.keys)
        summed = (both.groupBy(*self.keys, "batch_id").agg(F.sum("n").alias("n"), F.max("_new").alias("_new"))
                  .withColumns({"times": F.sum("n").over(own.orderBy("batch_id")),
                                "recently": F.sum("n").over(own.orderBy("batch_id").rangeBetween(1 - self.recent, 0)),
                                "_from": F.min(F.when(F.col("_new"), F.col("batch_id"))).over(own),
                                "_last": F.max("batch_id").over(own)})
                  .persist(StorageLevel.MEMORY_AND_DISK))
        latest = (summed.where(F.col("batch_id") > F.col("_last") - self.recent).groupBy(*self.keys)
                  .agg(F.max("times").alias("times"), F.max("batch_id").alias("last_batch_id"), F.collect_list(F.struct("batch_id", "n")).alias("latest")))
        self.totals.write(merge.upsert(prior, latest, self.keys), epoch, touched)
        return summed.where("batch_id >= _from").select("batch_id", *self.keys, "times", "recently")
