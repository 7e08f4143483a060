"""Structured Streaming jobs built from the operators.

Every job is a ``foreachBatch`` query with a checkpoint, so offsets (or the
files already read) survive restarts, and every sink is replay-safe: a
micro-batch writes its own ``epoch`` partition with dynamic overwrite, and
keyed state tables keep one snapshot per epoch. A micro-batch replayed after
a failure reads the snapshot of the epoch before it and overwrites its own
output, so the result is unchanged and nothing is counted twice.

Micro-batches without rows (such as the ones Spark runs only to advance a
watermark) write nothing; state readers take the newest earlier snapshot.

Arrival batches (``batch_id``) come from the records' arrival time, not from
micro-batch boundaries: a micro-batch may hold many batches (a backfill) or
part of one, and the running totals are the same either way.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.functions.json import EMPTY, OK, with_parsed
from streamtally.functions.text import java_split, json_drop_nulls
from streamtally.functions.times import batch_id, batch_start
from streamtally.operators import counts, merge, routing, unpack
from streamtally.operators.posts import decode_posts, post_rejects, saved_rows
from streamtally.session import join_path, side_by_side
from streamtally.sinks.queues import write_queue
from streamtally.sinks.tables import BucketTable, EpochTable
from streamtally.sinks.text import decode_archive, write_archive
from streamtally.streaming.running import RunningCounts

S, L, I = T.StringType(), T.LongType(), T.IntegerType()
ALERT_KEYS = ["tid", "mid", "did"]
MINUTE_BATCHES = 3  # arrival batches of 20 seconds in a minute
CONSUMED_EPOCH = 1 << 40  # log epochs from here on hold rows that a queue consumer added
CONSUMED_ID = 1 << 62  # and these are their ids
ARCHIVE_FILE_BYTES = 64 << 20  # about what one file of the text archive holds
ID_BUCKETS = 1024  # the most rows that one task sorts to place the blocks of ids


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


LOG_SCHEMA = _schema(("id", L), ("batch_id", L), ("tid", S), ("mid", S), ("did", S), ("times", L),
                     ("create_at", S), ("update_at", S))
TOTALS_SCHEMA = _schema(("tid", S), ("mid", S), ("did", S), ("times", L))
KEY_TOTALS_SCHEMA = _schema(("tid", S), ("mid", S), ("did", S), ("times", L),
                            ("first_batch_id", L), ("last_batch_id", L))
REJECT_SCHEMA = _schema(("partition", I), ("offset", L), ("value", S), ("reason", S))
QUEUE_ALERT_SCHEMA = _schema(("queue", S), ("batch_id", L), ("tid", S), ("mid", S), ("did", S),
                             ("body", S), ("epoch", L))
PERSON_SCHEMA = _schema(("batch_id", L), ("line_no", L), ("position", I), ("name", S), ("sex", S), ("age", I))
NAME_TOTALS_SCHEMA = _schema(("name", S), ("total", L))
REGISTERED_SCHEMA = _schema(("name", S), ("sex", S), ("age", I), ("line_no", L), ("position", I), ("batch_id", L))
NAME_CHANGE_SCHEMA = _schema(("batch_id", L), ("name", S), ("total", L), ("last_minute", L))
LINE_REJECT_SCHEMA = _schema(("line_no", L), ("line", S), ("reason", S))
QUEUE_NAME_SCHEMA = _schema(("queue", S), ("batch_id", L), ("name", S), ("body", S), ("epoch", L))
WORD_COUNT_SCHEMA = _schema(("batch_id", L), ("word", S), ("n", L))
ARCHIVE_SCHEMA = _schema(("value", S), ("epoch", L), ("batch_id", L))
DELIVERY_SCHEMA = _schema(("queue", S), ("msg_id", L), ("sent_at", T.TimestampType()), ("exchange", S),
                          ("routing_key", S), ("body", S), ("epoch", L))
ROUTED_SCHEMA = _schema(("msg_id", L), ("sent_at", T.TimestampType()), ("exchange", S),
                        ("routing_key", S), ("body", S))
POSTLOG_SCHEMA = _schema(("id", L), ("tid", S), ("mid", S), ("did", S), ("times", I),
                         ("create_at", S), ("update_at", S))
POST_REJECT_SCHEMA = _schema(("post_id", L), ("body", S), ("reason", S))


def run(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
        available_now: bool = True, processing_time: str | None = None,
        output_mode: str = "append", name: str | None = None, conf: dict[str, str] | None = None):
    """Start ``process`` on every micro-batch of ``stream``.

    ``available_now`` processes what is there and stops (backfills, tests);
    otherwise batches are started every ``processing_time``. ``conf`` holds
    session settings the query needs (see ``EVENT_TIME_CONF``). Returns the
    query; with ``available_now`` it has already finished.
    """
    for key, value in (conf or {}).items():
        stream.sparkSession.conf.set(key, value)
    writer = (stream.writeStream.foreachBatch(process).outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def stop_when_idle(query, poll_seconds: float = 5.0, timeout_seconds: float | None = None) -> None:
    """Stop a running query once the batch in flight has finished and no new
    data is waiting, so no micro-batch is cut short. A new query is left to run
    its first batch."""
    import time
    waited = 0.0
    while query.isActive:
        status = query.status
        if query.lastProgress and not status.get("isTriggerActive") and not status.get("isDataAvailable"):
            query.stop()
            break
        time.sleep(poll_seconds)
        waited += poll_seconds
        if timeout_seconds is not None and waited >= timeout_seconds:
            query.stop()
            break


# Drop late rows by the watermark of the current micro-batch (the one computed
# after the previous batch) rather than the one before it, which Spark uses
# when several stateful operators may be chained.
EVENT_TIME_CONF = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}


def dedup_records(stream: DataFrame, keys: Sequence[str], delay: str = "1 hour") -> DataFrame:
    """Drop redelivered copies of a record that arrive within ``delay`` of it.

    The watermark runs on ingestion time, which only moves forward, so no
    row is ever judged late and dropped, however out of order the source
    is; the de-duplication state is bounded by the delay.
    """
    return (stream.withColumn("_ingested", F.current_timestamp())
            .withWatermark("_ingested", delay)
            .dropDuplicatesWithinWatermark(list(keys))
            .drop("_ingested"))


def with_ids(rows: DataFrame, start: int, keys: Sequence[str]) -> DataFrame:
    """Number rows without gaps from ``start``, the same way in every replay.

    Rows are numbered within buckets of a hash of batch and keys, behind the
    rows of earlier buckets, so no single task numbers all rows.
    """
    bucket = F.pmod(F.xxhash64("batch_id", *keys), F.lit(ID_BUCKETS))
    rows = rows.withColumn("_bucket", bucket)
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("_bucket").count()
              .select("_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")))
    place = F.row_number().over(Window.partitionBy("_bucket").orderBy("batch_id", *keys))
    return (rows.withColumn("_place", place).join(F.broadcast(starts), "_bucket")
            .withColumn("id", (F.lit(start - 1) + F.col("_start") + F.col("_place")).cast("bigint"))
            .drop("_bucket", "_start", "_place"))


def newest(rows: DataFrame, version: str, keys: Sequence[str] = ALERT_KEYS) -> DataFrame:
    """Of the rows logged for one batch and key, the one with the greatest ``version``."""
    others = [c for c in rows.columns if c not in ("batch_id", *keys)]
    return (rows.groupBy("batch_id", *keys).agg(F.max_by(F.struct(*others), version).alias("_row"))
            .select("batch_id", *keys, "_row.*").select(*rows.columns))


class AlertCounter:
    """Running alert counts per (tid, mid, did), logged for every changed key.

    A running total is the sum of the increments of its batch and all earlier
    ones, so it does not matter where micro-batches are cut or in which order
    records arrive: when an earlier batch gets more alerts, the later rows of
    those keys are logged again, and the newest row counts.

    Tables under ``root``: ``log`` (the alert history, old rows as epoch -1),
    those of ``RunningCounts``, ``rejects`` (quarantined messages) and ``queues``
    (the queue table messages go to).

    ``on_figures(epoch, figures)`` is told how many records, empty and rejected
    messages and alerts each micro-batch held. They are counted while the rejects
    are written, at no further read; a replayed micro-batch tells them again.
    """

    def __init__(self, spark: SparkSession, root: str, existing_log: DataFrame | None = None,
                 seconds: int = 20, queue: str = "alert-events", topic: str = unpack.ALERT_TOPIC,
                 on_figures: Callable[[int, dict[str, int]], None] | None = None):
        self.on_figures = on_figures
        self.spark, self.root, self.seconds, self.queue, self.topic = spark, root, seconds, queue, topic
        self.log = EpochTable(spark, join_path(root, "log"), LOG_SCHEMA)
        self.counts = RunningCounts(spark, root, [T.StructField(k, S) for k in ALERT_KEYS])
        self.increments = self.counts.increments
        self.rejects = EpochTable(spark, join_path(root, "rejects"), REJECT_SCHEMA)
        self.queue_path = join_path(root, "queues")
        self.base_id = 1
        if existing_log is not None:
            top = existing_log.agg(F.max("id").alias("m")).first()["m"]
            self.base_id = (top or 0) + 1
            if -1 not in self.log.epochs():
                old = existing_log.select("id", F.lit(None).cast("bigint").alias("batch_id"), *ALERT_KEYS,
                                          F.col("times").cast("bigint").alias("times"), "create_at", "update_at")
                self.log.write(old, -1)

    def process(self, batch: DataFrame, epoch: int) -> None:
        if batch.isEmpty():
            return
        if "items" in batch.columns:
            parsed = batch.persist(StorageLevel.MEMORY_AND_DISK)
        else:
            batch = batch.withColumn("value_text", F.col("value"))
            parsed = (unpack.parsed_alert_messages(batch, self.topic, self.seconds, keep=["value_text"])
                      .persist(StorageLevel.MEMORY_AND_DISK))
        try:
            figures = Observation()
            kind, rejected = F.col("kind"), F.col("kind").isin(*unpack.REJECT_KINDS)
            observed = parsed.observe(figures, F.count(F.lit(1)).alias("records"), F.count_if(kind == EMPTY).alias("empty"),
                                      F.count_if(rejected).alias("rejected"),
                                      F.coalesce(F.sum(F.when(kind == OK, F.size("items"))), F.lit(0)).alias("alerts"))
            rejects = rejected_messages(observed)
            increments = counts.batch_counts(unpack.explode_alerts(parsed), ALERT_KEYS)
            changed, _ = side_by_side(batch.sparkSession, lambda: self.counts.add(increments, epoch), lambda: self.rejects.write(rejects, epoch))
            if self.on_figures is not None:
                self.on_figures(epoch, figures.get)
            changelog = changed.drop("recently")
            start = self.log.latest(epoch).agg(F.max("id").alias("top")).first()["top"]
            stamp = F.date_format(batch_start(F.col("batch_id") + 1, self.seconds), "yyyy-MM-dd HH:mm:ss")
            rows = (with_ids(changelog, max(self.base_id, (start or 0) + 1), ALERT_KEYS)
                    .withColumn("create_at", stamp).withColumn("update_at", stamp)
                    .persist(StorageLevel.MEMORY_AND_DISK))
            side_by_side(batch.sparkSession, lambda: self.log.write(rows, epoch),
                         lambda: write_queue(alert_messages_of(rows, self.queue), self.queue_path, epoch))
            rows.unpersist()
        finally:
            parsed.unpersist()

    def new_rows(self) -> DataFrame:
        """The rows logged since the start, one per batch and key."""
        return newest(self.log.read().where(F.col("epoch").between(0, CONSUMED_EPOCH - 1)), "epoch").drop("epoch")


def running_counts_stream(alerts: DataFrame, keys: Sequence[str] = ALERT_KEYS) -> DataFrame:
    """Running count per key kept in the streaming state store.

    In ``update`` mode every trigger emits the new total of each key seen in
    it; with one arrival batch per trigger (a processing-time trigger on a
    live topic) these are the changelog rows of that batch. State is touched
    only for the keys of the trigger, so with the RocksDB provider it scales
    to key spaces far beyond memory; use ``AlertCounter`` when a trigger may
    span several batches (backfills).
    """
    return alerts.groupBy(*keys).agg(F.count(F.lit(1)).alias("times"))


class ChangelogSink:
    """Writes each trigger's updated totals as the changelog of that trigger."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = EpochTable(spark, path, TOTALS_SCHEMA)

    def process(self, batch: DataFrame, epoch: int) -> None:
        if batch.isEmpty():
            return
        self.table.write(batch.select(*ALERT_KEYS, F.col("times").cast("bigint")), epoch)

    def rows(self) -> DataFrame:
        return self.table.read()


def alert_messages_of(rows: DataFrame, queue: str = "alert-events") -> DataFrame:
    """Queue messages of counter rows: a JSON object without id, nulls left out."""
    body = json_drop_nulls(F.col("tid").alias("tId"), F.col("mid").alias("mId"), F.col("did").alias("dId"),
                           F.col("times"), F.col("create_at").alias("createAt"),
                           F.col("update_at").alias("updateAt"))
    return rows.select(F.lit(queue).alias("queue"), "batch_id", *ALERT_KEYS, body.alias("body"))


def parsed_alert_stream(source: DataFrame, topic: str = unpack.ALERT_TOPIC, seconds: int = 20,
                        dedup_delay: str | None = "1 hour") -> DataFrame:
    """Alert records parsed as they arrive, then de-duplicated.

    With no ``dedup_delay`` copies stay; let ``ConsumedOffsets`` take them out.

    Parsing is stateless, so it runs before the de-duplication: the shuffle
    and the de-duplication state carry the compact parsed rows, and the raw
    text only of rejected messages (kept for the quarantine). Feed it to
    ``AlertCounter.process``.
    """
    records = (source.where(F.col("topic") == F.lit(topic))
               .select("partition", "offset", batch_id(F.col("append_time"), seconds).alias("batch_id"), "value"))
    parsed = with_parsed(records, "value", unpack.ALERT_FIELDS)
    parsed = (parsed.withColumn("value_text", F.when(F.col("kind").isin(*unpack.REJECT_KINDS), F.col("value")))
              .drop("value"))
    return parsed if dedup_delay is None else dedup_records(parsed, ["partition", "offset"], dedup_delay)


def rejected_messages(parsed: DataFrame) -> DataFrame:
    """The messages of a parsed alert stream that could not be unpacked, with the reason."""
    return parsed.where(F.col("kind").isin(*unpack.REJECT_KINDS)).select(
        "partition", "offset", F.col("value_text").alias("value"), F.col("kind").alias("reason"))


def message_stream(spark: SparkSession, source: DataFrame, dedup_delay: str = "1 hour") -> DataFrame:
    """A message stream with redelivered copies dropped."""
    return dedup_records(source, ["topic", "partition", "offset"], dedup_delay)


class AlertTotals:
    """A keyed table of current totals per (tid, mid, did): times, first and last
    batch with alerts. A micro-batch rewrites only the buckets of its own keys."""

    def __init__(self, spark: SparkSession, root: str, seconds: int = 20):
        self.seconds = seconds
        self.table = BucketTable(spark, join_path(root, "totals"), KEY_TOTALS_SCHEMA, ALERT_KEYS)

    def process(self, batch: DataFrame, epoch: int) -> None:
        if batch.isEmpty():
            return
        parsed = batch if "items" in batch.columns else unpack.parsed_alert_messages(batch, seconds=self.seconds)
        alerts = unpack.explode_alerts(parsed)
        delta = (alerts.groupBy(*ALERT_KEYS)
                 .agg(F.count(F.lit(1)).alias("n"), F.min("batch_id").alias("lo"), F.max("batch_id").alias("hi")))
        self.table.merge(delta, epoch, lambda prior, new: add_totals(prior, new, ALERT_KEYS))

    def current(self) -> DataFrame:
        return self.table.read()


def add_totals(prior: DataFrame, delta: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge per-key deltas (n, lo, hi) into totals (times, first/last batch)."""
    p, d = prior.alias("p"), delta.alias("d")
    cond = None
    for k in keys:
        c = F.col(f"p.{k}").eqNullSafe(F.col(f"d.{k}"))
        cond = c if cond is None else cond & c
    matched = F.col("d.n").isNotNull()
    present = F.col("p.times").isNotNull()
    return p.join(d, cond, "full_outer").select(
        *[F.when(present, F.col(f"p.{k}")).otherwise(F.col(f"d.{k}")).alias(k) for k in keys],
        (F.coalesce(F.col("p.times"), F.lit(0)) + F.coalesce(F.col("d.n"), F.lit(0))).cast("bigint").alias("times"),
        F.when(present & matched, F.least("p.first_batch_id", "d.lo"))
        .otherwise(F.coalesce("p.first_batch_id", "d.lo")).alias("first_batch_id"),
        F.when(present & matched, F.greatest("p.last_batch_id", "d.hi"))
        .otherwise(F.coalesce("p.last_batch_id", "d.hi")).alias("last_batch_id"))


class PersonJob:
    """Registers new persons, counts names and sums up their last minute, from one parse of each line.

    ``registry``: the person table; a name it lacks gets its first record.
    ``counts``: the running name counts of the stream, with the last
    ``MINUTE_BATCHES`` arrival batches kept apart. ``changes``: one row per batch
    and name counted in it. ``totals``: the stored name totals, replaced by the
    running total of every counted name. A micro-batch rewrites only the buckets
    of its own names, and lines may come in any order.
    """

    def __init__(self, spark: SparkSession, root: str, registry: DataFrame | None = None,
                 stored_totals: DataFrame | None = None, seconds: int = 20,
                 queue: str = "name-counts", register: bool = True, count: bool = True):
        self.seconds, self.queue, self.register, self.count = seconds, queue, register, count
        self.registry = BucketTable(spark, join_path(root, "person"), REGISTERED_SCHEMA, ["name"])
        self.counts = RunningCounts(spark, root, [T.StructField("name", S)], recent=MINUTE_BATCHES)
        self.changes = EpochTable(spark, join_path(root, "changes"), NAME_CHANGE_SCHEMA)
        self.totals = BucketTable(spark, join_path(root, "name_totals"), NAME_TOTALS_SCHEMA, ["name"])
        self.rejects = EpochTable(spark, join_path(root, "rejects"), LINE_REJECT_SCHEMA)
        self.queue_path = join_path(root, "queues")
        if registry is not None and -1 not in self.registry.epochs():
            unknown = [F.lit(None).cast(REGISTERED_SCHEMA[c].dataType).alias(c) for c in ("line_no", "position", "batch_id")]
            self.registry.write(registry.select("name", "sex", "age", *unknown), -1)
        if stored_totals is not None and -1 not in self.totals.epochs():
            self.totals.write(stored_totals.select("name", F.col("total").cast("bigint")), -1)

    def process(self, batch: DataFrame, epoch: int) -> None:
        if batch.isEmpty():
            return
        parsed = (unpack.parsed_person_lines(batch).withColumn("batch_id", batch_id(F.col("received_at"), self.seconds))
                  .persist(StorageLevel.MEMORY_AND_DISK))
        try:
            steps = [lambda: self.rejects.write(unpack.person_rejects(parsed), epoch)]
            if self.register:
                steps.append(lambda: self._register(parsed, epoch))
            if self.count:
                steps.append(lambda: self._count(parsed, epoch))
            side_by_side(batch.sparkSession, *steps)
        finally:
            parsed.unpersist()

    def _register(self, parsed: DataFrame, epoch: int) -> None:
        persons = unpack.explode_persons(parsed, extra=["batch_id"]).where(F.col("name").isNotNull())
        self.registry.merge(first_records(persons), epoch, lambda prior, new: first_records(prior.unionByName(new)))

    def _count(self, parsed: DataFrame, epoch: int) -> None:
        names = unpack.explode_names(parsed, extra=["batch_id"]).where(F.col("name").isNotNull())
        changed = self.counts.add(counts.batch_counts(names, ["name"]), epoch)
        self.changes.write(changed.select("batch_id", "name", F.col("times").alias("total"), F.col("recently").alias("last_minute")), epoch)
        rows = self.changes.read(only=epoch)
        totals = rows.groupBy("name").agg(F.max("total").alias("total"))
        body = json_drop_nulls(F.col("name"), F.col("total").alias("count"))
        messages = rows.select(F.lit(self.queue).alias("queue"), "batch_id", "name", body.alias("body"))
        side_by_side(parsed.sparkSession, lambda: self.totals.merge(totals, epoch, lambda prior, new: merge.upsert(prior, new, ["name"])),
                     lambda: write_queue(messages, self.queue_path, epoch))

    def person_table(self) -> DataFrame:
        return self.registry.read().select("name", "sex", "age")

    def name_totals(self) -> DataFrame:
        return self.totals.read()

    def batch_changes(self) -> DataFrame:
        """One row per batch and name counted in it: ``total`` so far, ``last_minute``, and whether it was ``registered`` then."""
        rows = newest(self.changes.read(), "epoch", ["name"]).drop("epoch")
        registered = self.registry.read().where("batch_id is not null").select("name", "batch_id", F.lit(True).alias("registered"))
        return rows.join(registered, ["name", "batch_id"], "left").fillna(False, ["registered"])


def first_records(persons: DataFrame) -> DataFrame:
    """The first record of every name and the first batch with one; records that were there before the stream come first."""
    order, record = F.struct("line_no", "position"), F.struct("sex", "age", "line_no", "position")
    first = persons.groupBy("name").agg(F.min_by(record, order).alias("_r"), F.min("batch_id").alias("_batch"))
    return first.select("name", "_r.*", F.when(F.col("_r.line_no").isNotNull(), F.col("_batch")).alias("batch_id"))


class TopicArchive:
    """Every record value of the subscribed topics as text lines, one folder
    per arrival batch (see ``streamtally.sinks.text``).

    A batch's records go to one file, as making files takes longer than filling
    them; only one with more than ``ARCHIVE_FILE_BYTES`` spreads over several. The
    files are dealt over all shuffle partitions, however few bytes they hold.
    """

    def __init__(self, root: str, topics: Sequence[str], seconds: int = 10):
        self.path, self.topics, self.seconds = join_path(root, "archive"), list(topics), seconds

    def process(self, batch: DataFrame, epoch: int) -> None:
        if batch.isEmpty():
            return
        records = (batch.where(F.col("topic").isin(*self.topics) & F.col("value").isNotNull())
                   .select(batch_id(F.col("append_time"), self.seconds).alias("batch_id"), "topic", "partition", "offset", "value"))
        files = records.groupBy("batch_id").agg(
            (F.sum(F.octet_length("value").cast("long")) / ARCHIVE_FILE_BYTES + 1).cast("long").alias("_files"))
        parts = int(batch.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        records = (records.join(F.broadcast(files), "batch_id")
                   .withColumn("_file", F.pmod(F.xxhash64("topic", "partition", "offset"), F.col("_files"))).drop("_files")
                   .repartition(parts, "batch_id", "_file").distinct().drop("_file"))
        write_archive(records, self.path, epoch)


class ArchiveWordCounts:
    """Word counts per archive batch, kept up to date as archive files arrive.

    A new file only tells which archive batches changed; those are counted anew
    from the files they hold by then. A folder that is written again therefore
    replaces its counts, and nothing is counted twice.
    """

    def __init__(self, spark: SparkSession, root: str, archive: str, topic: str):
        self.spark, self.archive, self.topic = spark, archive, topic
        self.table = EpochTable(spark, join_path(root, "counts"), WORD_COUNT_SCHEMA)

    def stream(self, max_files_per_trigger: int = 50_000) -> DataFrame:
        """The archive's lines as its files arrive.

        Every micro-batch lists the folders of the archive, so a backlog of small
        files is best read in few of them.
        """
        return (self.spark.readStream.format("text").option("basePath", self.archive)
                .option("maxFilesPerTrigger", str(max_files_per_trigger)).schema(ARCHIVE_SCHEMA).load(self.archive))

    def process(self, batch: DataFrame, epoch: int) -> None:
        changed = sorted(r["batch_id"] for r in batch.select("batch_id").distinct().collect())  # at most one per file
        if not changed:
            return
        folders = join_path(self.archive, "epoch=*", f"batch_id={{{','.join(map(str, changed))}}}")
        lines = self.spark.read.schema(ARCHIVE_SCHEMA).option("basePath", self.archive).text(folders)
        records = decode_archive(lines).where(F.col("topic") == F.lit(self.topic))
        tokens = records.select("batch_id", F.explode(java_split(F.col("value"))).alias("word"))
        self.table.write(tokens.groupBy("batch_id", "word").agg(F.count(F.lit(1)).alias("n")), epoch)

    def current(self) -> DataFrame:
        """The counts of each archive batch as last taken."""
        counted = self.table.read()
        last = counted.groupBy("batch_id").agg(F.max("epoch").alias("epoch"))
        return counted.join(last, ["batch_id", "epoch"]).select("batch_id", "word", "n")


class Router:
    """Routes every micro-batch of messages into the queue table."""

    def __init__(self, root: str, bindings: DataFrame):
        self.path = join_path(root, "queues")
        self.bindings = bindings
        # Bindings are configuration: compile them once for the whole run.
        self.rules = routing.literal_rules(bindings)

    def process(self, batch: DataFrame, epoch: int) -> None:
        if batch.isEmpty():
            return
        write_queue(routing.route_all(batch, self.bindings, self.rules), self.path, epoch)


class Quarantine:
    """Writes the rejected messages of every micro-batch, with their reason,
    to a quarantine table instead of failing the stream."""

    def __init__(self, spark: SparkSession, path: str, rejects: Callable[[DataFrame], DataFrame],
                 schema: T.StructType):
        self.table = EpochTable(spark, path, schema)
        self.rejects = rejects

    def process(self, batch: DataFrame, epoch: int) -> None:
        if batch.isEmpty():
            return
        self.table.write(self.rejects(batch), epoch)

    def rows(self) -> DataFrame:
        return self.table.read().drop("epoch")


class Collector:
    """Appends every micro-batch to a table, one epoch partition each."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.table = EpochTable(spark, path, schema)

    def process(self, batch: DataFrame, epoch: int) -> None:
        if batch.isEmpty():
            return
        self.table.write(batch, epoch)

    def rows(self) -> DataFrame:
        return self.table.read().drop("epoch")


def decode_alert_messages(messages: DataFrame) -> DataFrame:
    """Alert queue messages decoded back into alert history rows."""
    schema = "tId string, mId string, dId string, times bigint, createAt string, updateAt string"
    body = F.from_json(F.col("body"), schema)
    return messages.select("batch_id", body.alias("b")).select(
        "batch_id", F.col("b.tId").alias("tid"), F.col("b.mId").alias("mid"), F.col("b.dId").alias("did"),
        F.coalesce(F.col("b.times"), F.lit(0)).cast("bigint").alias("times"),
        F.col("b.createAt").alias("create_at"), F.col("b.updateAt").alias("update_at"))


TENANT_REJECT_SCHEMA = _schema(("path", S), ("reason", S))
TENANT_RECORD_SCHEMA = _schema(("path", S), ("position", I), ("topic", S), ("key", S), ("value", S))


class TenantReplay:
    """Replays uploaded tenant files as Kafka records routed by tenant.

    Each micro-batch of whole files is parsed once; rejected files go to the
    ``rejects`` quarantine with their reason, and every event of accepted
    files becomes a record in ``records``, its topic in a column, ready for
    ``sinks.kafka.write_kafka`` (or produced directly when ``produce`` is set).
    """

    def __init__(self, spark: SparkSession, root: str, to_records: Callable[[DataFrame], DataFrame],
                 produce: Callable[[DataFrame], None] | None = None):
        self.rejects = EpochTable(spark, join_path(root, "rejects"), TENANT_REJECT_SCHEMA)
        self.records = EpochTable(spark, join_path(root, "records"), TENANT_RECORD_SCHEMA)
        self.to_records, self.produce = to_records, produce

    def process(self, batch: DataFrame, epoch: int) -> None:
        parsed = unpack.parsed_tenant_files(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            records = self.to_records(unpack.tenant_events(parsed))
            side_by_side(batch.sparkSession, lambda: self.rejects.write(unpack.tenant_file_rejects(parsed), epoch),
                         lambda: self.records.write(records, epoch))
            if self.produce is not None:
                self.produce(self.records.read(only=epoch).drop("epoch"))
        finally:
            parsed.unpersist()


class PostSaver:
    """Saves posted alert objects into the alert history after every micro-batch,
    rewriting only the buckets of the ids it saves."""

    def __init__(self, spark: SparkSession, root: str, existing_log: DataFrame):
        self.log = BucketTable(spark, join_path(root, "log"), POSTLOG_SCHEMA, ["id"])
        self.greatest = EpochTable(spark, join_path(root, "greatest"), _schema(("id", L)))
        self.rejects = EpochTable(spark, join_path(root, "rejects"), POST_REJECT_SCHEMA)
        if -1 not in self.greatest.epochs():
            self.log.write(existing_log, -1)
            self.greatest.write(existing_log.agg(F.coalesce(F.max("id"), F.lit(0)).alias("id")), -1)

    def process(self, batch: DataFrame, epoch: int) -> None:
        if batch.isEmpty():
            return
        self.rejects.write(post_rejects(batch), epoch)
        posts = decode_posts(batch).where("is_object").persist(StorageLevel.MEMORY_AND_DISK)
        known = self.log.read(epoch, self.log.touched(posts.where("id is not null"))).select("id")
        rows = saved_rows(known, posts, self.greatest.latest(epoch).first()["id"]).persist(StorageLevel.MEMORY_AND_DISK)
        self.log.merge(rows, epoch, lambda prior, new: merge.upsert(prior, new, ["id"]))
        top = rows.select("id").unionByName(self.greatest.latest(epoch)).agg(F.max("id").alias("id"))
        self.greatest.write(top, epoch)
        rows.unpersist()
        posts.unpersist()

    def current(self) -> DataFrame:
        return self.log.read()


__all__ = ["AlertCounter", "AlertTotals", "ArchiveWordCounts", "ChangelogSink", "running_counts_stream", "Collector", "PersonJob", "PostSaver", "Quarantine", "Router",
           "TenantReplay", "TopicArchive", "add_totals", "alert_messages_of", "decode_alert_messages",
           "dedup_records", "message_stream", "parsed_alert_stream", "run", "stop_when_idle", "with_ids"]
