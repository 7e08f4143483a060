"""Round-trip and law checks for queries whose result SQL does not state."""

import collections
import json
import os

import duckdb

from streamtally.plans import alerts, history, jobs, persons, sql
from streamtally.streaming.jobs import alert_messages_of, decode_alert_messages
from tests.conftest import rows_of


def test_adhoc_sql_equals_duckdb(spark, sf01):
    got = rows_of(sql.adhoc_sql(spark, sf01).collect())
    con = duckdb.connect()
    for t in sql.VIEWS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf01, t)}.parquet')")
    assert got == rows_of(con.execute(sql.PERSON_TOTALS_SQL).fetchall())
    named = sql.adhoc_sql(spark, sf01, "SELECT count(*) AS n FROM person_registry WHERE name = :name",
                          {"name": "O'Neil"}).first().n
    assert named >= 0


def test_kafka_forms_round_trip(spark, sf001):
    changelog = rows_of(alerts.changelog_of(alerts._messages(spark, sf001)).collect())
    records = jobs.alert_counts_to_kafka(spark, sf001).collect()
    forms = collections.defaultdict(list)
    for r in records:
        forms[r.form].append(r)
    assert set(forms) == {"value", "key_value", "partition_key_value"}
    for form, rows in forms.items():
        decoded = rows_of([(v["batch_id"], v.get("tId"), v.get("mId"), v.get("dId"), v["times"])
                           for v in (json.loads(r.value) for r in rows)])
        assert decoded == changelog
        assert all((r.key is None) == (form == "value") for r in rows)
        assert all((r.partition is None) == (form != "partition_key_value") for r in rows)


def test_queue_messages_round_trip(spark, sf001):
    rows = alerts.changelog_of(alerts._messages(spark, sf001)).withColumn("create_at", alerts.F.lit("x")) \
        .withColumn("update_at", alerts.F.lit(None).cast("string"))
    messages = alert_messages_of(rows)
    for m in messages.limit(20).collect():
        body = json.loads(m.body)
        assert "id" not in body and "updateAt" not in body
    back = decode_alert_messages(messages)
    assert rows_of(back.collect()) == rows_of(rows.select(*back.columns).collect())


def test_log_json_round_trip(spark, odd):
    log = spark.read.parquet(os.path.join(odd, "alert_log.parquet"))
    expected = {r.id: r for r in log.collect()}
    for r in history.alert_log_json(spark, odd).collect():
        doc = json.loads(r.json)
        src = expected[r.id]
        assert "\n" in r.json
        assert list(doc) == ["id", "tid", "mid", "did", "times", "create_at", "update_at"]
        for c in ("tid", "mid", "did", "create_at", "update_at"):
            assert doc[c] == ("" if src[c] is None else src[c])
        assert doc["times"] == src.times


def test_batch_view_equals_unpacked_persons(spark, odd):
    view = rows_of(jobs.batch_view_sql(spark, odd).select("line_no", "position", "name", "sex", "age").collect())
    assert view == rows_of(persons.unpack_persons(spark, odd).collect())


def test_name_messages_carry_snapshot_totals(spark, sf001):
    snap = {(r.batch_id, r.name): r.total for r in persons.name_running_snapshot(spark, sf001).collect()}
    for r in persons.name_count_queue_messages(spark, sf001).collect():
        body = json.loads(r.body)
        assert r.queue == "name-counts" and body == {"name": r.name, "count": snap[(r.batch_id, r.name)]}
