import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from streamtally.functions import times
from streamtally.functions.text import java_split
from streamtally.sinks.text import escape_line, unescape_line


def java_like_split(s):
    parts = s.split(",")
    while len(parts) > 1 and parts[-1] == "":
        parts.pop()
    if parts == [""] and s != "":
        return []
    return parts


@pytest.mark.parametrize("value,tokens", [
    ("a,,b,,", ["a", "", "b"]), (",", []), ("", [""]), (",a", ["", "a"]), ("a", ["a"]),
    (" ok,OK, 1 ,1,", [" ok", "OK", " 1 ", "1"]), ("a,,\n", ["a", "", "\n"]), (",,,", []),
])
def test_java_split(spark, value, tokens):
    got = spark.createDataFrame([(value,)], "v string").select(java_split(F.col("v")).alias("t")).first().t
    assert got == tokens == java_like_split(value)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("ab,\\\t\n\r é1")), max_size=12), min_size=1, max_size=8))
def test_split_and_escape_round_trip(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select("v", java_split(F.col("v")).alias("t"),
                     unescape_line(escape_line(F.col("v"))).alias("back"),
                     F.instr(escape_line(F.col("v")), "\n").alias("nl")).collect()
    for r in rows:
        assert r.t == java_like_split(r.v)
        assert r.back == r.v
        assert r.nl == 0


def test_time_functions(spark):
    df = spark.createDataFrame([(dt.datetime(2019, 7, 25, 5, 11, 17),)], "ts timestamp")
    ts = F.col("ts")
    r = df.select(times.format_time(ts, 1), times.format_time(ts, 2), times.format_time(ts, 3),
                  times.format_time(ts, 4), times.year_text(ts), times.month_text(ts),
                  times.format_time(times.plus_hours(ts, 8), 2), times.plus_days_millis(ts, 30)).first()
    assert list(r) == ["20190725051117", "2019-07-25 05:11:17", "20190725", "", "2019", "7",
                       "2019-07-25 13:11:17", 1566623477000]


def test_batch_id_floors(spark):
    df = spark.createDataFrame([(dt.datetime(1970, 1, 1, 0, 0, 19, 999999),), (dt.datetime(1970, 1, 1, 0, 0, 20),),
                                (dt.datetime(1969, 12, 31, 23, 59, 59),)], "ts timestamp")
    got = [r[0] for r in df.select(times.batch_id(F.col("ts"), 20)).collect()]
    assert got == [0, 1, -1]


def test_merge_statement_matches_null_keys():
    from streamtally.sinks.jdbc import merge_statement
    text = merge_statement("person_count", "stage", ["name"], ["name", "count"])
    assert "t.name IS NULL AND s.name IS NULL" in text
    assert "WHEN MATCHED THEN UPDATE SET count = s.count" in text
    assert "WHEN MATCHED" not in merge_statement("person", "stage", ["name"], ["name", "sex"], update=False)


def test_json_array_files_read_whole_bodies(spark, scratch):
    import os
    from streamtally.operators import unpack
    from streamtally.sources.files import json_array_files
    bodies = {"a.json": '[\n {"tenantId": "a", "n": 1},\n {"tenantId": 7},\n {"n": 2}\n]', "b.json": "{}"}
    for name, body in bodies.items():  # made-up upload files
        with open(os.path.join(scratch, name), "w") as f:
            f.write(body)
    files = json_array_files(spark, scratch)
    events = unpack.tenant_events(unpack.parsed_tenant_files(files))
    assert sorted((r.position, r.tenant_id) for r in events.collect()) == [(0, "a"), (1, "7"), (2, None)]
    rejects = unpack.tenant_file_rejects(unpack.parsed_tenant_files(files)).collect()
    assert [(os.path.basename(r.path), r.reason) for r in rejects] == [("b.json", "not_array")]


def test_mysql_merge_names_the_unique_key():
    from streamtally.sinks.jdbc import duplicate_key_statement
    assert duplicate_key_statement("person_count", "stage", ["name"], ["name", "count"]) == (
        "INSERT INTO person_count (name, count) SELECT s.name, s.count FROM stage s ON DUPLICATE KEY UPDATE count = s.count")
    assert duplicate_key_statement("person", "stage", ["name"], ["name", "sex"], update=False).endswith(
        "ON DUPLICATE KEY UPDATE name = person.name")
