"""Person queries against golden cases and a brute-force replay."""

import collections
import datetime as dt
import os

import pytest

from streamtally.plans import persons
from tests.strict_json import classify, usable_age

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 5, 4, tzinfo=UTC)
SCHEMA = "line_no bigint, received_at timestamp, source string, line string"
FIELDS = ("name", "sex", "age")


def golden(spark):
    lines = [  # made-up socket lines
        (1, T0 + dt.timedelta(seconds=5), "s1",
         '[{"name":"ann","sex":"F","age":30},{"name":"bob","sex":"M","age":41},{"name":"ann","sex":"F","age":31}]'),
        (2, T0 + dt.timedelta(seconds=25), "s1", '[{"name":"bob","sex":"M","age":"42"},{"name":"O\'Neil","sex":"M","age":19}]'),
        (3, T0 + dt.timedelta(seconds=26), "s2", '[{"name":"eve","sex":"F"}]'),
        (4, T0 + dt.timedelta(seconds=27), "s2", '[{"name":"x","age":34.9},{"name":"y","age":"x"}]'),
        (5, T0 + dt.timedelta(seconds=28), "s2", "null"),
        (6, T0 + dt.timedelta(seconds=29), "s2", '[{"name":"z","age":3000000000}]'),
    ]
    return spark.createDataFrame(lines, SCHEMA)


def test_golden_registry_and_counts(spark):
    df = golden(spark)
    registry = spark.createDataFrame([("bob", "M", 40)], "name string, sex string, age int")
    got = sorted(tuple(r) for r in persons.registry_after(registry, persons.persons_of(df)).collect())
    assert got == [("O'Neil", "M", 19), ("ann", "F", 30), ("bob", "M", 40)]
    totals = {r.name: r.total for r in persons.name_totals_of(persons.names_of(df)).collect()}
    assert totals == {"ann": 2, "bob": 2, "O'Neil": 1, "eve": 1, "x": 1, "y": 1, "z": 1}
    rejects = {r.line_no: r.reason for r in persons.unpack.person_rejects(persons.parsed_lines(df)).collect()}
    assert rejects == {3: "bad_age", 4: "bad_age", 6: "bad_age"}


def test_golden_windows(spark):
    df = golden(spark).where("line_no <= 2")
    got = collections.defaultdict(dict)
    for r in persons.window_counts_of(df).collect():
        got[int((r.window_end - T0.replace(tzinfo=None)).total_seconds())][r.name] = r.n
    assert got == {20: {"ann": 2, "bob": 1}, 40: {"ann": 2, "bob": 2, "O'Neil": 1},
                   60: {"ann": 2, "bob": 2, "O'Neil": 1}, 80: {"bob": 1, "O'Neil": 1}}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def replay(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    lines = spark.read.parquet(os.path.join(folder, "person_lines.parquet")).collect()
    out = {"folder": folder, "persons": [], "names": [], "rejects": {}, "lines": lines}
    for r in lines:
        kind, rows = classify(r.line, FIELDS)
        if kind == "ok":
            ages = [usable_age(x[2]) for x in rows]
            for pos, x in enumerate(rows):
                out["names"].append((r.line_no, r.received_at, pos, x[0]))
            if all(a is not None for a in ages):
                for pos, (x, a) in enumerate(zip(rows, ages)):
                    out["persons"].append((r.line_no, pos, x[0], x[1], a))
            else:
                out["rejects"][r.line_no] = "bad_age"
        elif kind != "empty":
            out["rejects"][r.line_no] = kind
    return out


def test_unpack_and_rejects(spark, replay):
    got = sorted(tuple(r) for r in persons.unpack_persons(spark, replay["folder"]).collect())
    assert got == sorted(replay["persons"])
    rejects = {r.line_no: r.reason for r in persons.person_line_rejects(spark, replay["folder"]).collect()}
    assert rejects == replay["rejects"]
    names = sorted((r.line_no, r.position, r.name) for r in persons.unpack_names(spark, replay["folder"]).collect())
    assert names == sorted((a, c, d) for a, b, c, d in replay["names"])


def test_first_seen_and_totals(spark, replay):
    first = {}
    for line_no, pos, name, sex, age in sorted(replay["persons"], key=lambda p: (p[0], p[1])):
        if name is not None and name not in first:
            first[name] = (name, sex, age, line_no, pos)
    got = {r.name: tuple(r) for r in persons.person_first_seen(spark, replay["folder"]).collect()}
    assert got == first
    counted = collections.Counter(n for *_, n in replay["names"] if n is not None)
    stored = {r.name: r.total for r in spark.read.parquet(os.path.join(replay["folder"], "name_totals.parquet")).collect()}
    stored.update(counted)
    got_totals = {r.name: r.total for r in persons.name_count_job(spark, replay["folder"]).collect()}
    assert got_totals == stored


def test_snapshot_and_top10(spark, replay):
    def bid(t):
        return int(t.replace(tzinfo=UTC).timestamp()) // 20
    batches = sorted({bid(r.received_at) for r in replay["lines"]})
    per_batch = collections.defaultdict(collections.Counter)
    for _, t, _, n in replay["names"]:
        if n is not None:
            per_batch[bid(t)][n] += 1
    running, expected = collections.Counter(), 0
    sample = {}
    for b in batches:
        running.update(per_batch.get(b, {}))
        expected += len(running)
        if b == batches[len(batches) // 2]:
            sample = dict(running)
            mid_batch = b
    snap = persons.name_running_snapshot(spark, replay["folder"])
    assert snap.count() == expected
    got = {r.name: r.total for r in snap.where(f"batch_id = {mid_batch}").collect()}
    assert got == sample
    top = persons.name_window_top10(spark, replay["folder"]).collect()
    windows = collections.defaultdict(list)
    for r in top:
        windows[r.window_start].append((r.rank, r.name, r.n))
    for ranked in windows.values():
        ranked.sort()
        assert [r for r, _, _ in ranked] == list(range(1, len(ranked) + 1))
        assert ranked == sorted(ranked, key=lambda x: (-x[2], x[1].encode("utf-8")))
