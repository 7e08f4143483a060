"""The streaming jobs run end to end over a folder of tables.

Each function starts the job's stream over the table's folder with an
``availableNow`` trigger (process everything, then stop), writes into a new
run folder under the shared checkpoint root, and returns what reading the
job's output tables back gives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.times import batch_id
from streamtally.operators import unpack
from streamtally.plans.alerts import changelog_of
from streamtally.plans.persons import BATCH_SECONDS, NAME_QUEUE, name_count_messages_of, persons_of
from streamtally.plans.sql import query_each_batch
from streamtally.plans.tenants import tenant_records
from streamtally.session import join_path, new_run_dir
from streamtally.sinks.kafka import KEYED, PARTITIONED, VALUE_ONLY, kafka_records
from streamtally.sinks.queues import write_queue
from streamtally.sinks.text import read_archive
from streamtally.sources.streams import queue_stream, table_stream
from streamtally.sources.tables import read_table
from streamtally.streaming import jobs
from streamtally.streaming.intake import ConsumedOffsets, LineIntake
from streamtally.streaming.loyalty import LoyaltyPoints
from streamtally.streaming.outages import GatewayOutages

ALERT_QUEUE = "alert-events"
ARCHIVE_TOPICS = ("device-alerts", "device-alerts-retry", "ops-notes")
COUNTS_TOPIC = "alert-counts"


def _run_on_messages(spark: SparkSession, data_dir: str, root: str, process, parsed: bool = False) -> None:
    """Run a job on every record of the alert messages once, however late its copies come."""
    stream = table_stream(spark, data_dir, "alert_messages")
    keys = ["partition"] if parsed else ["topic", "partition"]
    seen = ConsumedOffsets(spark, root, keys)
    jobs.run(jobs.parsed_alert_stream(stream, dedup_delay=None) if parsed else stream, seen.once(process), join_path(root, "checkpoint"))


def run_alert_counter(spark: SparkSession, data_dir: str) -> jobs.AlertCounter:
    root = new_run_dir(spark, "alert-counter")
    counter = jobs.AlertCounter(spark, root, existing_log=read_table(spark, data_dir, "alert_log"))
    _run_on_messages(spark, data_dir, root, counter.process, parsed=True)
    return counter


def alert_counter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the alert counter appends to the alert history."""
    return run_alert_counter(spark, data_dir).new_rows().select(
        "id", "batch_id", "tid", "mid", "did", "times", "create_at", "update_at")


def alert_queue_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON messages the alert counter publishes to its queue."""
    counter = run_alert_counter(spark, data_dir)
    messages = spark.read.schema(jobs.QUEUE_ALERT_SCHEMA).parquet(counter.queue_path)
    return (jobs.newest(messages.where(F.col("queue") == ALERT_QUEUE), "epoch")
            .select("queue", "batch_id", "tid", "mid", "did", "body"))


def alert_queue_consume(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert queue consumed as a stream, decoded, and appended to the alert log with new ids.

    A message may come twice, or again with a higher total; the greatest total of
    a batch and key counts, so the stream keeps no state.
    """
    counter = run_alert_counter(spark, data_dir)
    root = new_run_dir(spark, "alert-queue-consumer")
    stream = queue_stream(spark, counter.queue_path, ALERT_QUEUE, jobs.QUEUE_ALERT_SCHEMA)

    def process(batch: DataFrame, epoch: int) -> None:
        own = jobs.CONSUMED_EPOCH + epoch
        added = counter.log.read(before=own).where(F.col("epoch") >= jobs.CONSUMED_EPOCH)
        top = added.agg(F.max("id").alias("top")).first()["top"]
        counter.log.write(jobs.with_ids(batch, (top or jobs.CONSUMED_ID) + 1, jobs.ALERT_KEYS), own)

    jobs.run(jobs.decode_alert_messages(stream), process, join_path(root, "checkpoint"))
    return jobs.newest(counter.log.read().where(F.col("epoch") >= jobs.CONSUMED_EPOCH), "times").select(
        "batch_id", "tid", "mid", "did", "times", "create_at", "update_at")


def alert_current_totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed table of current alert totals after merging every batch."""
    root = new_run_dir(spark, "alert-totals")
    totals = jobs.AlertTotals(spark, root)
    _run_on_messages(spark, data_dir, root, totals.process, parsed=True)
    return totals.current().select("tid", "mid", "did", "times", "first_batch_id", "last_batch_id")


def alert_counts_to_kafka(spark: SparkSession, data_dir: str, partitions: int = 16) -> DataFrame:
    """Changed alert counts as Kafka records in the three producer forms."""
    rows = changelog_of(read_table(spark, data_dir, "alert_messages"))
    key = F.concat_ws("|", F.coalesce("tid", F.lit("")), F.coalesce("mid", F.lit("")),
                      F.coalesce("did", F.lit("")))
    value = F.to_json(F.struct(F.col("batch_id"), F.col("tid").alias("tId"), F.col("mid").alias("mId"),
                               F.col("did").alias("dId"), F.col("times")))
    records = kafka_records(rows, F.lit(COUNTS_TOPIC), value, key, F.pmod(F.xxhash64(key), F.lit(partitions)))
    no_key, no_partition = F.lit(None).cast("string"), F.lit(None).cast("int")
    forms = [(VALUE_ONLY, no_partition, no_key), (KEYED, no_partition, F.col("key")),
             (PARTITIONED, F.col("partition").cast("int"), F.col("key"))]
    return records.select("topic", "value", F.inline(F.array(*(
        F.struct(F.lit(name).alias("form"), at.alias("partition"), own.alias("key")) for name, at, own in forms)))).select(
        "form", "topic", "partition", "key", "value")



def _person_job(spark: SparkSession, data_dir: str, register: bool, count: bool) -> jobs.PersonJob:
    root = new_run_dir(spark, "person-job")
    job = jobs.PersonJob(spark, root,
                         registry=read_table(spark, data_dir, "person_registry") if register else None,
                         stored_totals=read_table(spark, data_dir, "name_totals") if count else None,
                         register=register, count=count)
    jobs.run(table_stream(spark, data_dir, "person_lines"), job.process, join_path(root, "checkpoint"))
    return job


def person_registry_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The person table after registering the first record of each new name."""
    return _person_job(spark, data_dir, True, False).person_table().select("name", "sex", "age")


def name_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The name totals table after upserting every name's running count."""
    return _person_job(spark, data_dir, False, True).name_totals().select("name", "total")


def person_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered persons with the final running count of their names."""
    job = _person_job(spark, data_dir, True, True)
    return (job.person_table().join(job.name_totals(), "name", "left")
            .select("name", "sex", "age", "total"))


def person_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival batch and name: the count so far, that of the last minute, and whether the name was registered then."""
    return _person_job(spark, data_dir, True, True).batch_changes().select("batch_id", "name", "total", "last_minute", "registered")


def batch_view_sql(spark: SparkSession, data_dir: str, view: str = "person_batch") -> DataFrame:
    """The persons of every micro-batch registered as a view, and what a SQL statement over it returned."""
    root = new_run_dir(spark, "batch-view")
    sink = jobs.Collector(spark, join_path(root, "rows"), jobs.PERSON_SCHEMA)
    persons = persons_of(table_stream(spark, data_dir, "person_lines"))
    persons = persons.withColumn("batch_id", batch_id(F.col("received_at"), BATCH_SECONDS))
    text = f"SELECT batch_id, line_no, position, name, sex, age FROM {view}"
    jobs.run(persons, query_each_batch(text, view, sink.process), join_path(root, "checkpoint"))
    return sink.rows()


def line_intake_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unnumbered lines as stored and numbered, before persons are registered and names counted from them."""
    root = new_run_dir(spark, "line-intake")
    job = jobs.PersonJob(spark, root, registry=read_table(spark, data_dir, "person_registry"),
                         stored_totals=read_table(spark, data_dir, "name_totals"))
    intake = LineIntake(spark, root, job.process)
    stream = table_stream(spark, data_dir, "person_lines").select("received_at", "source", "line")
    jobs.run(stream, intake.process, join_path(root, "checkpoint"))
    return intake.lines.read().select("number", "received_at", "source", "line")


def run_archive(spark: SparkSession, data_dir: str, topics=ARCHIVE_TOPICS) -> jobs.TopicArchive:
    root = new_run_dir(spark, "topic-archive")
    archive = jobs.TopicArchive(root, topics)
    _run_on_messages(spark, data_dir, root, archive.process)
    return archive


def topic_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record values of the subscribed topics, read back from the archive."""
    archive = run_archive(spark, data_dir)
    return read_archive(spark, archive.path).select("batch_id", "topic", "partition", "offset", "value")


def archive_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts per archive batch, reading the ops-notes archive as a
    stream of arriving files."""
    archive = run_archive(spark, data_dir, ("ops-notes",))
    root = new_run_dir(spark, "archive-words")
    words = jobs.ArchiveWordCounts(spark, root, archive.path, "ops-notes")
    jobs.run(words.stream(), words.process, join_path(root, "checkpoint"))
    return words.current()


def run_router(spark: SparkSession, data_dir: str) -> jobs.Router:
    root = new_run_dir(spark, "router")
    router = jobs.Router(root, read_table(spark, data_dir, "bindings"))
    jobs.run(table_stream(spark, data_dir, "routed_messages"), router.process, join_path(root, "checkpoint"))
    return router


def route_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivery, read back from the queue table the router writes."""
    router = run_router(spark, data_dir)
    return (spark.read.schema(jobs.DELIVERY_SCHEMA).parquet(router.path)
            .select("msg_id", "sent_at", "exchange", "routing_key", "queue", "body"))


def pager_queue_consume(spark: SparkSession, data_dir: str, queue: str = "pager") -> DataFrame:
    """One named queue consumed from the routed queue table as a stream."""
    router = run_router(spark, data_dir)
    root = new_run_dir(spark, f"{queue}-consumer")
    sink = jobs.Collector(spark, join_path(root, "messages"), jobs.ROUTED_SCHEMA)
    stream = jobs.dedup_records(queue_stream(spark, router.path, queue, jobs.DELIVERY_SCHEMA),
                                ["msg_id"], "1 day")
    jobs.run(stream.select("msg_id", "sent_at", "exchange", "routing_key", "body"), sink.process,
             join_path(root, "checkpoint"))
    return sink.rows()


def alert_message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert messages that cannot be unpacked, quarantined with their reason
    by a stream over the topic, read back from the quarantine table."""
    root = new_run_dir(spark, "alert-quarantine")
    job = jobs.Quarantine(spark, join_path(root, "rejects"), jobs.rejected_messages, jobs.REJECT_SCHEMA)
    _run_on_messages(spark, data_dir, root, job.process, parsed=True)
    return job.rows().select("partition", "offset", "value", "reason")


def person_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person lines that cannot be unpacked, quarantined with their reason."""
    root = new_run_dir(spark, "person-quarantine")
    job = jobs.Quarantine(spark, join_path(root, "rejects"),
                          lambda batch: unpack.person_rejects(unpack.parsed_person_lines(batch)),
                          jobs.LINE_REJECT_SCHEMA)
    jobs.run(table_stream(spark, data_dir, "person_lines"), job.process, join_path(root, "checkpoint"))
    return job.rows().select("line_no", "line", "reason")


def tenant_file_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded files that are not JSON arrays of objects, recorded with their
    reason in the quarantine table of the tenant replay."""
    root = new_run_dir(spark, "tenant-quarantine")
    job = jobs.TenantReplay(spark, root, tenant_records)
    jobs.run(table_stream(spark, data_dir, "tenant_files"), job.process, join_path(root, "checkpoint"))
    return job.rejects.read().select("path", "reason")


def tenant_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded tenant files replayed as Kafka records, one per event, read
    back from the records table that the job writes."""
    root = new_run_dir(spark, "tenant-replay")
    job = jobs.TenantReplay(spark, root, tenant_records)
    jobs.run(table_stream(spark, data_dir, "tenant_files"), job.process, join_path(root, "checkpoint"))
    return job.records.read().select("path", "position", "topic", "key", "value")


def loyalty_points_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tenant's loyalty points and outstanding balance by day, kept by a stream of uploaded files."""
    root = new_run_dir(spark, "loyalty")
    job = LoyaltyPoints(spark, root)
    jobs.run(table_stream(spark, data_dir, "tenant_files"), job.process, join_path(root, "checkpoint"))
    return job.balances()


def gateway_outage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gateways that sent nothing for over an hour, kept by a stream over all topics, with their return if there was one."""
    root = new_run_dir(spark, "outages")
    job = GatewayOutages(spark, root)
    jobs.run(table_stream(spark, data_dir, "alert_messages"), job.process, join_path(root, "checkpoint"))
    return job.outages()


# What the outage job returns, over the whole table at once (DuckDB dialect).
GATEWAY_OUTAGES_SQL = """
WITH seen AS (
  SELECT "key" AS gateway, append_time AS last_seen_at,
         lead(append_time) OVER (PARTITION BY "key" ORDER BY append_time) AS returned_at
  FROM alert_messages WHERE "key" IS NOT NULL)
SELECT gateway, last_seen_at, returned_at FROM seen
WHERE coalesce(returned_at, (SELECT max(append_time) FROM alert_messages)) - last_seen_at > INTERVAL 1 HOUR
"""


def name_count_queue_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The name counter's messages written to the queue table partitioned by
    queue, and read back from queue ``name-counts``."""
    root = new_run_dir(spark, "name-queue")
    path = join_path(root, "queues")
    write_queue(name_count_messages_of(read_table(spark, data_dir, "person_lines")), path, 0)
    return (spark.read.schema(jobs.QUEUE_NAME_SCHEMA).parquet(path).where(F.col("queue") == NAME_QUEUE)
            .select("queue", "batch_id", "name", "body"))


def alert_post_save(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert history after saving posts consumed as a stream."""
    root = new_run_dir(spark, "post-saver")
    saver = jobs.PostSaver(spark, root, read_table(spark, data_dir, "alert_log"))
    jobs.run(table_stream(spark, data_dir, "alert_posts"), saver.process, join_path(root, "checkpoint"))
    return saver.current()

