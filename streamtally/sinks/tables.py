"""Replay-safe table sinks for micro-batches.

Every micro-batch writes into its own ``epoch=<batch id>`` partition with
dynamic partition overwrite, so a batch replayed after a failure replaces
exactly what it wrote before and nothing else. Readers see the union of all
epochs, or only those before a given epoch.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.session import join_path

EPOCH = "epoch"


def _store(spark: SparkSession, path: str):
    """A path and the file system it lies in."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    place, store = _store(spark, path)
    out = store.create(place, True)
    out.write(bytearray(text, "utf-8"))
    out.close()


def _read_text(spark: SparkSession, path: str) -> str:
    place, store = _store(spark, path)
    stream = store.open(place)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def _list_numbers(spark: SparkSession, path: str, name: str = EPOCH) -> list[int]:
    """The numbers n of the folders ``name=n`` in a folder."""
    place, store = _store(spark, path)
    if not store.exists(place):
        return []
    out = []
    for status in store.listStatus(place):
        folder = status.getPath().getName()
        if status.isDirectory() and folder.startswith(f"{name}="):
            try:
                out.append(int(folder.split("=", 1)[1]))
            except ValueError:
                continue
    return sorted(out)


class EpochTable:
    """A Parquet table written one micro-batch (epoch) at a time."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType,
                 partition_by: tuple[str, ...] = ()):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = tuple(partition_by)

    def write(self, df: DataFrame, epoch: int) -> None:
        """Replace this epoch's rows with ``df``."""
        cols = [f.name for f in self.schema.fields]
        (df.select(*cols).withColumn(EPOCH, F.lit(int(epoch)).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(EPOCH, *self.partition_by).parquet(self.path))

    def epochs(self) -> list[int]:
        return _list_numbers(self.spark, self.path)

    def read(self, before: int | None = None, only: int | None = None) -> DataFrame:
        """All rows, or those of epochs before ``before``, or of one epoch."""
        schema = T.StructType(list(self.schema.fields) + [T.StructField(EPOCH, T.LongType())])
        if not self.epochs():
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.schema(schema).parquet(self.path)
        if before is not None:
            df = df.where(F.col(EPOCH) < F.lit(int(before)))
        if only is not None:
            df = df.where(F.col(EPOCH) == F.lit(int(only)))
        return df

    def latest(self, before: int) -> DataFrame:
        """The rows of the newest epoch written before ``before`` (a snapshot
        table keeps one full version per epoch)."""
        earlier = [e for e in self.epochs() if e < before]
        if not earlier:
            return self.read().limit(0).drop(EPOCH)
        return self.read(only=earlier[-1]).drop(EPOCH)


class BucketTable:
    """A keyed Parquet table in hash buckets, of which a micro-batch writes only those it changes.

    ``rows/epoch=<e>/bucket=<b>`` holds all rows of a bucket as of an epoch, and
    ``versions/epoch=<e>`` says which of these are current then. A replayed
    epoch reads the versions before it and replaces its own. Choose ``buckets``
    so that one holds no more than a task can rewrite (about 100 MB).
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str], buckets: int = 16):
        self.spark, self.path, self.schema, self.keys, self.buckets = spark, join_path(path, "rows"), schema, list(keys), buckets
        self.versions = join_path(path, "versions")

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def touched(self, rows: DataFrame) -> list[int]:
        """The buckets that the keys of ``rows`` fall into."""
        return sorted(r[0] for r in rows.select(self._bucket()).distinct().collect())  # at most ``buckets``

    def epochs(self) -> list[int]:
        """The epochs that changed the table."""
        return _list_numbers(self.spark, self.versions)

    def _current(self, before: int | None) -> dict[int, int]:
        epochs = [e for e in self.epochs() if before is None or e < before]
        text = _read_text(self.spark, join_path(self.versions, f"{EPOCH}={epochs[-1]}", "current.json")) if epochs else "{}"
        return {int(bucket): version for bucket, version in json.loads(text).items()}

    def holds(self, buckets: Iterable[int], before: int | None = None) -> bool:
        """Whether any of the buckets has been written, without reading them."""
        return not self._current(before).keys().isdisjoint(buckets)

    def read(self, before: int | None = None, buckets: Iterable[int] | None = None) -> DataFrame:
        """The table as it is, or as it was before an epoch; ``buckets`` limits it to some of them."""
        wanted = range(self.buckets) if buckets is None else set(buckets)
        paths = [join_path(self.path, f"{EPOCH}={e}", f"bucket={b}") for b, e in self._current(before).items() if b in wanted]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def write(self, rows: DataFrame, epoch: int, buckets: Iterable[int] | None = None) -> None:
        """Make ``rows`` all there is in ``buckets`` (default: in the whole table)."""
        (rows.select(*self.schema.names, self._bucket().alias("bucket"), F.lit(int(epoch)).cast("bigint").alias(EPOCH))
         .repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(EPOCH, "bucket").parquet(self.path))
        written = _list_numbers(self.spark, join_path(self.path, f"{EPOCH}={int(epoch)}"), "bucket")
        replaced = set(range(self.buckets) if buckets is None else buckets)
        current = {b: e for b, e in self._current(epoch).items() if b not in replaced} | {b: epoch for b in written if b in replaced}
        _write_text(self.spark, join_path(self.versions, f"{EPOCH}={int(epoch)}", "current.json"), json.dumps(current))

    def merge(self, changes: DataFrame, epoch: int, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Replace the buckets of the changed keys by ``combine(their rows, changes)``."""
        changes = changes.persist(StorageLevel.MEMORY_AND_DISK)
        touched = self.touched(changes)
        if touched:
            self.write(combine(self.read(epoch, touched), changes), epoch, touched)
        changes.unpersist()
