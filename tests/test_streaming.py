"""Streaming jobs: stream equals batch, restarts resume, replays change nothing."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from streamtally.operators import counts, unpack
from streamtally.operators.watermark import split_by_watermark, windowed_counts_stream
from streamtally.plans import alerts
from streamtally.session import join_path
from streamtally.sinks.text import read_archive, write_archive
from streamtally.sources.streams import queue_stream, table_stream
from streamtally.sources.tables import SCHEMAS
from streamtally.streaming import jobs
from tests.conftest import rows_of

UTC = dt.timezone.utc


def _write_part(df, folder, name):
    out = join_path(folder, name)
    df.coalesce(1).write.mode("overwrite").parquet(out)
    time.sleep(1.1)
    return out


def test_alert_counter_stream_equals_batch_across_restart(spark, data_root, scratch):
    source = spark.read.parquet(os.path.join(data_root, "sf0.01", "alert_messages.parquet"))
    cut = dt.datetime(2026, 5, 5, 0, 0, 0)
    landing = join_path(scratch, "landing")
    first = source.where(F.col("append_time") < F.lit(cut))
    second = source.where(F.col("append_time") >= F.lit(cut))
    _write_part(first, landing, "part1")
    counter = jobs.AlertCounter(spark, join_path(scratch, "job"))
    checkpoint = join_path(scratch, "job", "checkpoint")

    def stream():
        return jobs.message_stream(spark, spark.readStream.schema(SCHEMAS["alert_messages"])
                                   .option("recursiveFileLookup", "true").parquet(landing))
    jobs.run(stream(), counter.process, checkpoint)
    _write_part(second, landing, "part2")
    jobs.run(stream(), counter.process, checkpoint)
    got = rows_of(counter.new_rows().select("batch_id", "tid", "mid", "did", "times").collect())
    expected = rows_of(alerts.changelog_of(source).collect())
    assert got == expected
    ids = [r.id for r in counter.new_rows().select("id").collect()]
    assert len(ids) == len(set(ids))
    rejects = counter.rejects.read().count()
    assert rejects == alerts.unpack.alert_rejects(source).count()


def test_replayed_batch_changes_nothing(spark, data_root, scratch):
    source = spark.read.parquet(os.path.join(data_root, "sf0.001", "alert_messages.parquet"))
    counter = jobs.AlertCounter(spark, join_path(scratch, "job"))
    counter.process(source, 0)
    before = rows_of(counter.new_rows().collect())
    state = rows_of(counter.increments.read().collect())
    counter.process(source, 0)
    assert rows_of(counter.new_rows().collect()) == before
    assert rows_of(counter.increments.read().collect()) == state
    counter.process(source.limit(0), 1)
    assert rows_of(counter.new_rows().collect()) == before


def test_totals_upsert_matches_batch_totals(spark, data_root, scratch):
    source = spark.read.parquet(os.path.join(data_root, "sf0.001", "alert_messages.parquet"))
    totals = jobs.AlertTotals(spark, scratch)
    half = source.where(F.col("offset") % 2 == 0)
    rest = source.where(F.col("offset") % 2 == 1)
    totals.process(half, 0)
    totals.process(rest, 1)
    totals.process(rest, 1)
    got = rows_of(totals.current().collect())
    a = unpack.unpack_alerts(source)
    expected = rows_of(a.groupBy("tid", "mid", "did").agg(
        F.count(F.lit(1)).alias("times"), F.min("batch_id"), F.max("batch_id")).collect())
    assert got == expected


def test_event_time_stream_equals_batch_rule(spark, scratch):
    base = dt.datetime(2026, 5, 4, 0, 0, 0)
    rows = []  # made-up records: on-time ones and some far behind the watermark
    offset = 0
    for b in range(8):
        arrive = base + dt.timedelta(seconds=20 * b + 1)
        for lag in (0, 30, 400, 900 if b % 3 == 2 else 5):
            created = arrive - dt.timedelta(seconds=lag) + dt.timedelta(minutes=3 * b)
            rows.append(("device-alerts", 0, offset, "gw", f'[{{"tid":"t{offset % 2}"}}]', created,
                         arrive + dt.timedelta(minutes=3 * b)))
            offset += 1
    df = spark.createDataFrame(rows, SCHEMAS["alert_messages"])
    landing = join_path(scratch, "landing")
    for b in sorted({r[6] for r in rows}):
        _write_part(df.where(F.col("append_time") == F.lit(b)), landing, f"b{b:%H%M%S}")
    sink = jobs.Collector(spark, join_path(scratch, "out"), jobs._schema(
        ("window_start", jobs.T.TimestampType()), ("window_end", jobs.T.TimestampType()), ("tid", jobs.S),
        ("n", jobs.L)))
    stream = (spark.readStream.schema(SCHEMAS["alert_messages"]).option("maxFilesPerTrigger", "1")
              .option("recursiveFileLookup", "true").parquet(landing))
    alerts_stream = unpack.explode_alerts(unpack.with_parsed(
        stream.select("partition", "offset", "create_time", F.lit(0).cast("bigint").alias("batch_id"), "value"),
        "value", unpack.ALERT_FIELDS).drop("value"), extra=["create_time"])
    jobs.run(windowed_counts_stream(alerts_stream, "create_time", "tid", "1 minute", "10 minutes"),
             sink.process, join_path(scratch, "checkpoint"), conf=jobs.EVENT_TIME_CONF)
    emitted = {(r.window_start, r.tid): r.n for r in sink.rows().collect()}
    parsed = unpack.parsed_alert_messages(df, keep=["create_time", "append_time"])
    kept = split_by_watermark(parsed, "create_time", "1 minute", 600).where("kept")
    batch = {(r.window_start, r.tid): r.n for r in counts.window_counts(
        unpack.explode_alerts(kept, extra=["create_time"]), "create_time", ["tid"], "1 minute").collect()}
    assert emitted
    for key, n in emitted.items():
        assert batch[key] == n
    last_arrival = max(r[6] for r in rows)
    before_last = max(r[5] for r in rows if r[6] < last_arrival) - dt.timedelta(minutes=10)
    for key in batch:
        if key[0] + dt.timedelta(minutes=1) <= before_last:
            assert key in emitted


def test_archive_round_trip_keeps_values(spark, scratch):
    # Values made up for the test: blank, multi-line, tab, backslash and Unicode text.
    values = ["plain", "", "   ", "two\nlines", "tab\there", "back\\slash\\n", "ünï 温度", "a,,b,,", "\r\n"]
    at = dt.datetime(2026, 5, 4, 0, 0, 5)
    rows = [("ops-notes", 1, i, None, v, at, at + dt.timedelta(seconds=7 * i)) for i, v in enumerate(values)]
    rows.append(("ops-notes", 1, 99, None, None, at, at))
    df = spark.createDataFrame(rows + rows[:2], SCHEMAS["alert_messages"])
    archive = jobs.TopicArchive(scratch, ["ops-notes"])
    archive.process(df, 0)
    archive.process(df, 0)
    got = sorted((r.offset, r.value, r.batch_id) for r in read_archive(spark, archive.path).collect())
    assert None not in [v for _, v, _ in got]
    expected = sorted((i, v, int((at + dt.timedelta(seconds=7 * i)).replace(tzinfo=UTC).timestamp()) // 10)
                      for i, v in enumerate(values))
    assert got == expected


def test_queue_consumer_reads_one_queue_once(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.01")
    messages = spark.read.parquet(os.path.join(folder, "routed_messages.parquet"))
    bindings = spark.read.parquet(os.path.join(folder, "bindings.parquet"))
    router = jobs.Router(scratch, bindings)
    router.process(messages.where("msg_id % 2 = 0"), 0)
    sink = jobs.Collector(spark, join_path(scratch, "pager"), jobs.ROUTED_SCHEMA)

    def consume():
        stream = jobs.dedup_records(queue_stream(spark, router.path, "pager", jobs.DELIVERY_SCHEMA),
                                    ["msg_id"], "1 day")
        jobs.run(stream.select("msg_id", "sent_at", "exchange", "routing_key", "body"), sink.process,
                 join_path(scratch, "checkpoint"))
    consume()
    router.process(messages.where("msg_id % 2 = 1"), 1)
    router.process(messages.where("msg_id % 2 = 1"), 1)
    consume()
    got = [r.msg_id for r in sink.rows().collect()]
    expected = [r.msg_id for r in jobs.routing.route_all(messages, bindings).where("queue = 'pager'").collect()]
    assert sorted(got) == sorted(expected)


def test_person_job_parses_once_and_registers_first(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    job = jobs.PersonJob(spark, scratch, registry=spark.read.parquet(os.path.join(folder, "person_registry.parquet")),
                         stored_totals=spark.read.parquet(os.path.join(folder, "name_totals.parquet")))
    jobs.run(table_stream(spark, folder, "person_lines"), job.process, join_path(scratch, "checkpoint"))
    from streamtally.plans import persons
    batch_registry = persons.person_registry_job(spark, folder)
    assert rows_of(job.person_table().collect()) == rows_of(batch_registry.collect())
    batch_totals = persons.name_count_job(spark, folder)
    assert rows_of(job.name_totals().collect()) == rows_of(batch_totals.collect())


def test_dedup_state_in_rocksdb(spark, data_root, scratch):
    from streamtally.session import cluster_conf
    provider = "spark.sql.streaming.stateStore.providerClass"
    previous = spark.conf.get(provider, None)
    spark.conf.set(provider, cluster_conf(1)[provider])
    try:
        folder = os.path.join(data_root, "sf0.001")
        sink = jobs.Collector(spark, join_path(scratch, "out"), SCHEMAS["alert_messages"])
        stream = jobs.message_stream(spark, table_stream(spark, folder, "alert_messages"))
        jobs.run(stream, sink.process, join_path(scratch, "checkpoint"))
        source = spark.read.parquet(os.path.join(folder, "alert_messages.parquet"))
        assert sink.rows().count() == source.dropDuplicates(["topic", "partition", "offset"]).count()
    finally:
        if previous is None:
            spark.conf.unset(provider)
        else:
            spark.conf.set(provider, previous)


def test_state_store_running_counts_equal_changelog(spark, data_root, scratch):
    source = spark.read.parquet(os.path.join(data_root, "sf0.001", "alert_messages.parquet"))
    batched = unpack.unpack_alerts(source).select("batch_id").distinct().orderBy("batch_id").limit(6).collect()
    chosen = [r.batch_id for r in batched]
    records = source.withColumn("_b", unpack.batch_id(F.col("append_time"), 20))
    landing = join_path(scratch, "landing")
    for i, b in enumerate(chosen):
        _write_part(records.where(F.col("_b") == b).drop("_b"), landing, f"b{i:03d}")
    stream = (spark.readStream.schema(SCHEMAS["alert_messages"]).option("maxFilesPerTrigger", "1")
              .option("recursiveFileLookup", "true").parquet(landing))
    alerts_stream = unpack.explode_alerts(unpack.with_parsed(
        stream.where(F.col("topic") == unpack.ALERT_TOPIC)
        .select("partition", "offset", unpack.batch_id(F.col("append_time"), 20).alias("batch_id"), "value"),
        "value", unpack.ALERT_FIELDS).drop("value"))
    sink = jobs.ChangelogSink(spark, join_path(scratch, "changelog"))
    jobs.run(jobs.running_counts_stream(alerts_stream), sink.process, join_path(scratch, "checkpoint"),
             output_mode="update")
    epochs = sorted({r.epoch for r in sink.rows().collect()})
    got = rows_of((chosen[epochs.index(r.epoch)], r.tid, r.mid, r.did, r.times) for r in sink.rows().collect())
    subset = source.withColumn("_b", unpack.batch_id(F.col("append_time"), 20)).where(
        F.col("_b").isin(chosen)).drop("_b")
    assert got == rows_of(alerts.changelog_of(subset).collect())


def test_parsed_stream_counter_equals_batch(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    source = spark.read.parquet(os.path.join(folder, "alert_messages.parquet"))
    counter = jobs.AlertCounter(spark, join_path(scratch, "job"))
    jobs.run(jobs.parsed_alert_stream(table_stream(spark, folder, "alert_messages")), counter.process,
             join_path(scratch, "checkpoint"))
    got = rows_of(counter.new_rows().select("batch_id", "tid", "mid", "did", "times").collect())
    assert got == rows_of(alerts.changelog_of(source).collect())
    quarantined = rows_of(counter.rejects.read().drop("epoch").collect())
    assert quarantined == rows_of(alerts.unpack.alert_rejects(source).select(
        "partition", "offset", "value", "reason").collect())


def test_person_registry_replay_inserts_nothing_new(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    lines = spark.read.parquet(os.path.join(folder, "person_lines.parquet"))
    registry = spark.read.parquet(os.path.join(folder, "person_registry.parquet"))
    job = jobs.PersonJob(spark, scratch, registry=registry, count=False)
    job.process(lines, 0)
    once = rows_of(job.person_table().collect())
    job.process(lines, 0)
    assert rows_of(job.person_table().collect()) == once
    job.process(lines, 1)
    assert rows_of(job.person_table().collect()) == once
    assert len(once) == len({r[0] for r in once})


def test_name_counts_resume_and_replay(spark, data_root, scratch):
    from streamtally.plans import persons
    folder = os.path.join(data_root, "odd")
    lines = spark.read.parquet(os.path.join(folder, "person_lines.parquet"))
    stored = spark.read.parquet(os.path.join(folder, "name_totals.parquet"))
    cut = lines.approxQuantile("line_no", [0.5], 0.0)[0]
    job = jobs.PersonJob(spark, scratch, stored_totals=stored, register=False)
    job.process(lines.where(F.col("line_no") <= cut), 0)
    job.process(lines.where(F.col("line_no") <= cut), 0)
    job.process(lines.where(F.col("line_no") > cut), 1)
    assert rows_of(job.name_totals().collect()) == rows_of(persons.name_count_job(spark, folder).collect())


def test_post_saver_replay_and_split(spark, data_root, scratch):
    from streamtally.plans import history
    folder = os.path.join(data_root, "sf0.01")
    log = spark.read.parquet(os.path.join(folder, "alert_log.parquet"))
    posts = spark.read.parquet(os.path.join(folder, "alert_posts.parquet"))
    saver = jobs.PostSaver(spark, scratch, log)
    cut = posts.approxQuantile("post_id", [0.5], 0.0)[0]
    saver.process(posts.where(F.col("post_id") <= cut), 0)
    saver.process(posts.where(F.col("post_id") <= cut), 0)
    saver.process(posts.where(F.col("post_id") > cut), 1)
    got = saver.current().collect()
    whole = history.alert_post_save(spark, folder).collect()
    original = {r.id for r in log.collect()}
    assert rows_of(r for r in got if r.id in original) == rows_of(r for r in whole if r.id in original)
    assert rows_of(tuple(r)[1:] for r in got if r.id not in original) == rows_of(
        tuple(r)[1:] for r in whole if r.id not in original)
    assert len({r.id for r in got}) == len(got)


def test_router_replay_adds_no_second_copy(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    messages = spark.read.parquet(os.path.join(folder, "routed_messages.parquet"))
    bindings = spark.read.parquet(os.path.join(folder, "bindings.parquet"))
    router = jobs.Router(scratch, bindings)
    router.process(messages, 0)
    router.process(messages, 0)
    table = spark.read.schema(jobs.DELIVERY_SCHEMA).parquet(router.path)
    assert table.count() == table.select("msg_id", "queue").distinct().count()
    assert rows_of(table.select("msg_id", "queue").collect()) == rows_of(
        jobs.routing.route_all(messages, bindings).select("msg_id", "queue").collect())


def _as_parts(spark, source, scratch, *tables):
    """A data folder that holds each table as a folder of part files."""
    folder = join_path(scratch, "tables")
    for table in tables:
        spark.read.parquet(os.path.join(source, f"{table}.parquet")).repartition(3).write.parquet(
            join_path(folder, f"{table}.parquet"))
    return folder


@pytest.mark.parametrize("query, table", [("alert_counter_job", "alert_messages"), ("alert_queue_consume", "alert_messages"),
                                          ("alert_message_rejects", "alert_messages"), ("tenant_replay_job", "tenant_files")])
def test_streams_read_tables_of_part_files(spark, data_root, scratch, query, table):
    from streamtally.plans import jobs as plans
    source = os.path.join(data_root, "odd")
    pick = lambda df: rows_of(df.drop("id").collect())
    got = pick(getattr(plans, query)(spark, _as_parts(spark, source, scratch, table, "alert_log")))
    assert got and got == pick(getattr(plans, query)(spark, source))


def test_counter_does_not_depend_on_cuts_or_order(spark, data_root, scratch):
    source = spark.read.parquet(os.path.join(data_root, "sf0.001", "alert_messages.parquet"))
    counter = jobs.AlertCounter(spark, scratch)
    distinct = source.dropDuplicates(["topic", "partition", "offset"]).checkpoint()
    for epoch, part in enumerate((2, 0, 1)):  # every arrival batch is spread over three micro-batches
        counter.process(distinct.where(F.pmod(F.xxhash64("offset"), F.lit(3)) == part), epoch)
    rows = counter.new_rows()
    assert rows_of(rows.select("batch_id", "tid", "mid", "did", "times").collect()) == rows_of(alerts.changelog_of(source).collect())
    assert rows.select("id").distinct().count() == rows.count()


def test_archive_written_again_is_not_counted_twice(spark, scratch):
    def archive(epoch, *notes):
        rows = [(b, "ops-notes", 0, k, text) for k, (b, text) in enumerate(notes)]
        write_archive(spark.createDataFrame(rows, "batch_id long, topic string, partition int, offset long, value string"),
                      f"{scratch}/archive", epoch)

    words = jobs.ArchiveWordCounts(spark, scratch, f"{scratch}/archive", "ops-notes")
    count = lambda: (jobs.run(words.stream(1), words.process, f"{scratch}/checkpoint"), rows_of(words.current().collect()))[1]
    archive(0, (1, "a,b,a"), (2, "c"))
    assert count() == [(1, "a", 2), (1, "b", 1), (2, "c", 1)]
    archive(0, (1, "a,b,a"), (2, "c"))
    archive(1, (2, "c,d"))
    assert count() == [(1, "a", 2), (1, "b", 1), (2, "c", 2), (2, "d", 1)]


def test_observed_figures_equal_the_batch_summary(spark, sf001, scratch):
    messages = spark.read.parquet(os.path.join(sf001, "alert_messages.parquet"))
    summary = alerts.micro_batch_summary(spark, sf001).collect()
    middle = sorted(r["batch_id"] for r in summary)[len(summary) // 2]
    early = F.floor(F.unix_micros("append_time") / 20_000_000) < middle
    told = {}
    counter = jobs.AlertCounter(spark, scratch, on_figures=told.__setitem__)
    for epoch, part in enumerate([messages.where(early), messages.where(~early)]):
        counter.process(part, epoch)
    for epoch, rows in enumerate([[r for r in summary if r["batch_id"] < middle], [r for r in summary if r["batch_id"] >= middle]]):
        assert told[epoch] == {name: sum(r[name] for r in rows) for name in ("records", "empty", "rejected", "alerts")}


def test_archive_batch_is_one_file_unless_it_is_large(spark, scratch, monkeypatch):
    at = dt.datetime(2026, 5, 4, 12, 0, 1)
    rows = [("ops-notes", k, k << 18, f"note {k}", at) for k in range(8)]
    records = spark.createDataFrame(rows + rows[:2], "topic string, partition int, offset long, value string, append_time timestamp")
    files = lambda archive: [name for _, _, names in os.walk(archive.path) for name in names if name.startswith("part-")]
    archive = jobs.TopicArchive(f"{scratch}/small", ["ops-notes"])
    archive.process(records, 0)
    assert len(files(archive)) == 1
    monkeypatch.setattr(jobs, "ARCHIVE_FILE_BYTES", 4)
    large = jobs.TopicArchive(f"{scratch}/large", ["ops-notes"])
    large.process(records, 0)
    assert len(files(large)) > 1
    assert sorted(r.value for r in read_archive(spark, large.path).collect()) == [f"note {k}" for k in range(8)]
