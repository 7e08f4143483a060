"""Persons, name counts and the last minute kept by one stream, against a walk over the lines. All lines are made up."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from streamtally.operators.merge import upsert
from streamtally.sinks.tables import BucketTable
from streamtally.streaming import jobs
from tests.conftest import rows_of

START = dt.datetime(2026, 5, 4)


def made_lines(n=260):
    pick = random.Random(11)
    lines = []
    for k in range(n):
        people = [{"name": pick.choice(["Ann", "ann", "Bo ", "Çem", "Di", None, f"n{pick.randrange(60)}"]), "sex": "F",
                   "age": pick.choice([30, "31", 30, 30, None])} for _ in range(pick.randrange(4))]
        text = pick.choice([json.dumps(people, ensure_ascii=False)] * 9 + ["{broken", None, ""])
        lines.append((k + 1, START + dt.timedelta(seconds=4 * k + 300 * (k > n // 2)), "s", text))
    return lines


def walk(lines, known):
    """The expected rows, line by line."""
    per_batch, first = {}, {}
    for _, at, _, text in lines:
        try:
            people = json.loads(text or "[]")
        except ValueError:
            continue
        batch = int(at.replace(tzinfo=dt.timezone.utc).timestamp() // 20)
        accepted = all(p["age"] is not None for p in people)
        for name in (p["name"] for p in people if p["name"] is not None):
            per_batch[batch, name] = per_batch.get((batch, name), 0) + 1
            if accepted and name not in known:
                first[name] = min(first.get(name, batch), batch)
    return sorted((batch, name, sum(n for (b, m), n in per_batch.items() if m == name and b <= batch),
                   sum(per_batch.get((batch - k, name), 0) for k in range(3)), first.get(name) == batch) for batch, name in per_batch)


@pytest.mark.parametrize("cuts", ["one", "in order", "any order"])
def test_rows_do_not_depend_on_cuts_order_or_restarts(spark, scratch, cuts):
    lines = made_lines()
    registry = spark.createDataFrame([("Ann", "F", 40), ("n3", None, None)], "name string, sex string, age int")
    stored = spark.createDataFrame([("Ann", 900), ("Old", 7)], "name string, total int")
    parts = {"one": [lines], "in order": [lines[:90], lines[90:93], lines[93:]], "any order": [lines[1::3], lines[::3], lines[2::3]]}[cuts]
    for epoch, part in enumerate(parts):
        job = jobs.PersonJob(spark, scratch, registry, stored)  # a new object each time, as after a restart
        frame = spark.createDataFrame(part, "line_no long, received_at timestamp, source string, line string")
        job.process(frame, epoch)
        if epoch == 1:
            job.process(frame, epoch)  # replayed after a failure
    rows = job.batch_changes().select("batch_id", "name", "total", "last_minute", "registered").collect()
    expected = walk(lines, {"Ann", "n3"})
    assert sorted(map(tuple, rows)) == expected
    last = {name: total for _, name, total, *_ in expected}
    assert dict(map(tuple, job.name_totals().collect())) == {"Ann": 900, "Old": 7} | last
    assert job.person_table().count() == 2 + sum(r[4] for r in expected)


def test_a_bucket_table_writes_only_what_changes(spark, scratch):
    table = BucketTable(spark, scratch, spark.range(1).select("id", F.lit("").alias("v")).schema, ["id"], buckets=16)
    table.write(spark.range(2000).select("id", F.lit("old").alias("v")), -1)
    change = spark.createDataFrame([(5, "new"), (9999, "new")], "id long, v string")
    for _ in range(2):
        table.merge(change, 3, lambda prior, new: upsert(prior, new, ["id"]))
    assert rows_of(table.read().where("v = 'new'").collect()) == [(5, "new"), (9999, "new")] and table.read().count() == 2001
    assert table.read(before=3).where("v = 'new'").count() == 0
    written = spark.read.parquet(table.path).where("epoch = 3")
    assert written.select("bucket").distinct().count() <= 2 and written.count() < 400
    table.merge(change.limit(0), 4, lambda prior, new: prior)
    table.merge(spark.createDataFrame([(5, "")], "id long, v string"), 5, lambda prior, new: prior.limit(0))
    assert table.read().where("id = 5").count() == 0 and table.read(before=5).count() == 2001
