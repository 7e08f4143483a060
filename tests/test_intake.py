"""Records taken once and lines numbered before use. All records and lines are made up for these tests."""

import datetime as dt
import random

from pyspark.sql import functions as F

from streamtally.sources.streams import text_stream
from streamtally.streaming import jobs
from streamtally.streaming.intake import ConsumedOffsets, LineIntake
from tests.conftest import rows_of


def test_a_copy_counts_once_however_late(spark, scratch):
    pick = random.Random(2)
    offsets = [(t, p, o) for t in ("a", "b") for p in (0, 1) for o in range(3000, 9500) if o % (7 + p) or o > 8000]
    pick.shuffle(offsets)
    taken = []
    for epoch, part in enumerate((offsets[:9000], offsets[9000:], offsets[::5], [("a", 0, 1), ("a", 0, 1), ("a", 0, 3501)])):
        again = pick.sample(part, len(part) // 3)
        batch = spark.createDataFrame([(*r, "v") for r in part + again], "topic string, partition int, offset long, value string")
        for _ in range(1 + (epoch == 1)):  # the second micro-batch is replayed
            seen = ConsumedOffsets(spark, scratch)  # a new object each time, as after a restart
            new = sorted(tuple(r)[:3] for r in seen.new_records(batch, epoch).collect())
        taken += new
    assert sorted(taken) == sorted({*offsets, ("a", 0, 1)})
    kept = seen.intervals.read().orderBy("topic", "partition", "first").collect()
    assert sum(r["last"] - r["first"] + 1 for r in kept) == len(taken)
    assert all((a["topic"], a["partition"], a["block"]) != (b["topic"], b["partition"], b["block"]) or a["last"] + 1 < b["first"] for a, b in zip(kept, kept[1:]))


def test_counts_ignore_a_copy_sent_days_later(spark, scratch):
    at = dt.datetime(2026, 5, 4)
    record = lambda offset, days=0: ("device-alerts", 0, offset, None, '[{"tid":"t"}]', at, at + dt.timedelta(days=days))
    counter = jobs.AlertCounter(spark, scratch)
    process = ConsumedOffsets(spark, scratch).once(counter.process)
    schema = "topic string, partition int, offset long, key string, value string, create_time timestamp, append_time timestamp"
    for epoch, rows in enumerate(([record(1), record(2)], [record(3, 2), record(1)], [record(1)])):
        process(spark.createDataFrame(rows, schema), epoch)
    assert sorted(r["times"] for r in counter.new_rows().collect()) == [2, 3]


def test_lines_keep_their_numbers(spark, scratch):
    start = dt.datetime(2026, 5, 4)
    pick = random.Random(6)
    lines = [(start + dt.timedelta(seconds=k // 5), pick.choice("xyz"), pick.choice([None, "", " ", "b", "a", "é\n", '[{"name":"n","age":1}]'])) for k in range(400)]
    order = sorted(lines, key=lambda r: (r[0], r[1], r[2] is not None, r[2] or ""))
    expected = [(k + 1, *row) for k, row in enumerate(order)]
    schema = "received_at timestamp, source string, line string"
    for cuts in ([0, 400], [0, 100, 105, 400]):
        folder = f"{scratch}/{len(cuts)}"
        for epoch, (low, high) in enumerate(zip(cuts, cuts[1:])):
            job = jobs.PersonJob(spark, folder)
            part = spark.createDataFrame(lines[low:high], schema).repartition(3)
            for _ in range(2):
                LineIntake(spark, folder, job.process).process(part, epoch)
        assert sorted(map(tuple, LineIntake(spark, folder).lines.read().drop("epoch").collect())) == expected
        assert job.name_totals().collect()[0]["total"] == sum(r[2] is not None and "name" in r[2] for r in lines)


def test_a_text_source_feeds_the_person_job(spark, scratch):
    spark.createDataFrame([('[{"name":"Ann","sex":"F","age":3}]',), ("[",), ('[{"name":"Ann","age":"x"}]',)], "value string").coalesce(1).write.text(f"{scratch}/in")
    job = jobs.PersonJob(spark, scratch)
    stream = text_stream(spark, f"{scratch}/in").select(F.current_timestamp().alias("received_at"), F.lit("file").alias("source"), F.col("value").alias("line"))
    jobs.run(stream, LineIntake(spark, scratch, job.process).process, f"{scratch}/checkpoint")
    assert rows_of(job.name_totals().collect()) == [("Ann", 2)] and rows_of(job.person_table().collect()) == [("Ann", "F", 3)]
    assert job.rejects.read().where("line_no between 1 and 3").count() == 2
