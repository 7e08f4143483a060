"""Queries compared row for row with SQL statements of their results, run on DuckDB."""

import os

import duckdb
import pytest

from streamtally.plans import alerts, history, incidents, jobs, notes, routing, students
from tests.conftest import rows_of

CASES = [
    ("alert_retry_match", incidents.alert_retry_match, incidents.ALERT_RETRY_MATCH_SQL),
    ("alert_count_resets", incidents.alert_count_resets, incidents.ALERT_COUNT_RESETS_SQL),
    ("queue_lag", incidents.queue_lag, incidents.QUEUE_LAG_SQL),
    ("gateway_outages", jobs.gateway_outage_job, jobs.GATEWAY_OUTAGES_SQL),
    ("partition_offset_audit", alerts.partition_offset_audit, alerts.PARTITION_OFFSET_AUDIT_SQL),
    ("redelivery_report", alerts.redelivery_report, alerts.REDELIVERY_REPORT_SQL),
    ("late_record_report", alerts.late_record_report, alerts.LATE_RECORD_REPORT_SQL),
    ("alert_time_formats", alerts.alert_time_formats, alerts.ALERT_TIME_FORMATS_SQL),
    ("alert_current_totals", history.alert_current_totals, history.ALERT_CURRENT_TOTALS_SQL),
    ("alert_log_dedup", history.alert_log_dedup, history.ALERT_LOG_DEDUP_SQL),
    ("alert_log_scan", history.alert_log_scan, history.ALERT_LOG_SCAN_SQL),
    ("student_scan", students.student_scan, students.STUDENT_SCAN_SQL),
    ("student_upsert_job", students.student_upsert_job, students.STUDENT_UPSERT_SQL),
    ("route_direct", routing.route_direct, routing.ROUTE_DIRECT_SQL),
    ("route_topic", routing.route_topic, routing.ROUTE_TOPIC_SQL),
    ("route_fanout", routing.route_fanout, routing.ROUTE_FANOUT_SQL),
    ("route_all", routing.deliveries, routing.ROUTE_ALL_SQL),
    ("queue_depths", routing.queue_depths, routing.QUEUE_DEPTHS_SQL),
    ("unroutable_messages", routing.unroutable_messages, routing.UNROUTABLE_MESSAGES_SQL),
    ("note_tokens", notes.note_tokens, notes.NOTE_TOKENS_SQL),
    ("word_counts", notes.word_counts, notes.WORD_COUNTS_SQL),
    ("word_totals_excluding_one", notes.word_totals_excluding_one, notes.WORD_TOTALS_EXCLUDING_ONE_SQL),
]

TABLES = ["alert_messages", "alert_log", "students", "student_writes", "routed_messages", "bindings", "queue_reads"]


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_statement(spark, data_root, folder_name, name, query, sql):
    folder = os.path.join(data_root, folder_name)
    got = query(spark, folder)
    con = duck(folder)
    result = con.execute(sql)
    expected_cols = [d[0] for d in result.description]
    expected = rows_of(result.fetchall())
    assert got.columns == expected_cols
    assert rows_of(got.collect()) == expected
