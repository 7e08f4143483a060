"""Alert queries against golden cases and a brute-force replay of the rules."""

import collections
import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from streamtally.operators import counts, unpack
from streamtally.plans import alerts
from tests.conftest import rows_of
from tests.strict_json import classify

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 5, 4, tzinfo=UTC)
KEYS = ("tid", "mid", "did")
SCHEMA = ("topic string, partition int, offset bigint, key string, value string, "
          "create_time timestamp, append_time timestamp")


def messages_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def golden_rows():
    values = [  # batch index, value (made up for the test)
        (0, '[{"tid":"t1","mid":"m1","did":"d1"},{"tid":"t1","mid":"m1","did":"d1"},{"tid":"t1","mid":"m2","did":"d1"}]'),
        (1, '[{"tid":"t1","mid":"m1","did":"d1"}]'),
        (1, "[]"),
        (2, '[{"tid":"t2","mid":"m1"},{"tid":7,"mid":"m1","did":"d1","extra":1}]'),
    ]
    rows = []
    for i, (b, v) in enumerate(values):
        at = T0 + dt.timedelta(seconds=20 * b + i)
        rows.append(("device-alerts", 0, i, "gw", v, at, at))
    rows.append(rows[0])  # a redelivered copy
    return rows


def test_changelog_golden(spark):
    df = messages_df(spark, golden_rows())
    got = sorted((r.batch_id - alerts_batch0(), r.tid, r.mid, r.did, r.times)
                 for r in alerts.changelog_of(df).collect())
    assert got == [(0, "t1", "m1", "d1", 2), (0, "t1", "m2", "d1", 1), (1, "t1", "m1", "d1", 3),
                   (2, "7", "m1", "d1", 1), (2, "t2", "m1", None, 1)]


def alerts_batch0():
    return int(T0.timestamp()) // 20


def test_snapshot_golden(spark):
    df = messages_df(spark, golden_rows())
    per_batch = alerts.batch_counts_of(df)
    snap = counts.running_snapshot(counts.running_changelog(per_batch, list(KEYS)), per_batch.select("batch_id"),
                                   list(KEYS))
    sizes = collections.Counter(r.batch_id - alerts_batch0() for r in snap.collect())
    assert sorted(sizes.items()) == [(0, 2), (1, 2), (2, 4)]


# ------------------------------------------------------------- brute force

@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def replay(request, spark, data_root):
    path = os.path.join(data_root, request.param, "alert_messages.parquet")
    records = {}
    for r in spark.read.parquet(path).where("topic = 'device-alerts'").collect():
        records[(r.partition, r.offset)] = r
    out = {"records": records, "alerts": [], "kinds": {}, "folder": os.path.join(data_root, request.param)}
    for (p, o), r in records.items():
        kind, rows = classify(r.value, KEYS)
        micros = int(r.append_time.timestamp() * 1_000_000) if r.append_time.tzinfo else None
        b = math.floor(round(r.append_time.replace(tzinfo=UTC).timestamp() * 1e6) / 20_000_000) \
            if micros is None else math.floor(micros / 20_000_000)
        out["kinds"][(p, o)] = (kind, b)
        for pos, key in enumerate(rows or []):
            out["alerts"].append((p, o, pos, b) + key)
    return out


def test_unpack_alerts_brute_force(spark, data_root, replay):
    got = sorted(tuple(r) for r in alerts.unpack_alerts(spark, replay["folder"]).collect())
    assert got == sorted(replay["alerts"])


def test_batch_counts_and_changelog_brute_force(spark, data_root, replay):
    folder = replay["folder"]
    per_batch = collections.Counter((a[3],) + a[4:] for a in replay["alerts"])
    got = {(r.batch_id, r.tid, r.mid, r.did): r.n for r in alerts.alert_batch_counts(spark, folder).collect()}
    assert got == dict(per_batch)
    assert sum(got.values()) == len(replay["alerts"])
    running, expected = collections.Counter(), {}
    for (b, *key) in sorted(per_batch, key=lambda k: (k[0], repr(k[1:]))):
        running[tuple(key)] += per_batch[(b, *key)]
        expected[(b, *key)] = running[tuple(key)]
    changelog = {(r.batch_id, r.tid, r.mid, r.did): r.times for r in alerts.alert_changelog(spark, folder).collect()}
    assert changelog == expected


def test_rejects_and_summary_brute_force(spark, data_root, replay):
    folder = replay["folder"]
    rejects = {(r.partition, r.offset): r.reason for r in alerts.alert_message_rejects(spark, folder).collect()}
    expected = {k: v[0] for k, v in replay["kinds"].items() if v[0] not in ("ok", "empty")}
    assert rejects == expected
    summary = {r.batch_id: r for r in alerts.micro_batch_summary(spark, folder).collect()}
    by_batch = collections.defaultdict(list)
    for k, (kind, b) in replay["kinds"].items():
        by_batch[b].append(kind)
    keys = collections.defaultdict(set)
    for a in replay["alerts"]:
        keys[a[3]].add(a[4:])
    alerts_per = collections.Counter(a[3] for a in replay["alerts"])
    assert set(summary) == set(by_batch)
    for b, kinds in by_batch.items():
        s = summary[b]
        assert (s.records, s.empty, s.rejected, s.alerts, s["keys"]) == (
            len(kinds), kinds.count("empty"), sum(k not in ("ok", "empty") for k in kinds),
            alerts_per[b], len(keys[b]))


def test_hot_keys_and_devices(spark, data_root, replay):
    folder = replay["folder"]
    totals = collections.Counter(a[4:] for a in replay["alerts"])

    def order(item):
        key, n = item
        return (-n,) + tuple((0, "") if v is None else (1, v) for v in key)
    expected = [(i + 1,) + key + (n,) for i, (key, n) in enumerate(sorted(totals.items(), key=order)[:100])]
    got = [tuple(r) for r in alerts.alert_hot_keys(spark, folder).orderBy("rank").collect()]
    assert got == expected
    devices = collections.defaultdict(set)
    per_tid = collections.Counter()
    for a in replay["alerts"]:
        per_tid[a[4]] += 1
        if a[6] is not None:
            devices[a[4]].add(a[6])
    for r in alerts.alert_distinct_devices_approx(spark, folder).collect():
        exact = len(devices[r.tid])
        assert r.alerts == per_tid[r.tid]
        if exact < 100:
            assert r.devices == exact
        else:
            assert abs(r.devices - exact) <= 0.05 * exact


def test_preview_takes_distinct_records(spark, data_root, replay):
    folder = replay["folder"]
    rows = alerts.batch_preview(spark, folder).collect()
    per_batch = collections.Counter(b for _, b in replay["kinds"].values())
    shown = collections.Counter(r.batch_id for r in rows)
    assert len({(r.partition, r.offset) for r in rows}) == len(rows)
    assert shown == {b: min(10, n) for b, n in per_batch.items()}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_watermark_rule_brute_force(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    recs = {}
    for r in spark.read.parquet(os.path.join(folder, "alert_messages.parquet")).where(
            "topic = 'device-alerts' and create_time is not null").collect():
        recs[(r.partition, r.offset)] = r

    def micros(t):
        return int(t.replace(tzinfo=UTC).timestamp()) * 1_000_000 + t.microsecond
    batches = collections.defaultdict(list)
    for k, r in recs.items():
        batches[micros(r.append_time) // 20_000_000].append(k)
    seen, prev_wm, dropped = None, None, set()
    for b in sorted(batches):
        for k in batches[b]:
            ct = micros(recs[k].create_time)
            window_end = (ct // 60_000_000 + 1) * 60_000_000
            if prev_wm is not None and window_end <= prev_wm:
                dropped.add(k)
        top = max(micros(recs[k].create_time) for k in batches[b])
        seen = top if seen is None else max(seen, top)
        prev_wm = seen - 600_000_000
    got = {(r.partition, r.offset) for r in alerts.watermark_dropped_records(spark, folder).collect()}
    assert got == dropped
    kept_alerts = collections.Counter()
    for k, r in recs.items():
        if k in dropped:
            continue
        kind, rows = classify(r.value, KEYS)
        start = micros(r.create_time) // 60_000_000
        for row in rows or []:
            kept_alerts[(start, row[0])] += 1
    got_counts = {(micros(r.window_start) // 60_000_000, r.tid): r.n
                  for r in alerts.alert_event_time_counts(spark, folder).collect()}
    assert got_counts == dict(kept_alerts)


def test_gateway_hours_brute_force(spark, data_root, replay):
    folder = replay["folder"]
    agg = collections.defaultdict(lambda: [0, 0, 0])
    hours = collections.Counter()
    for (p, o), r in replay["records"].items():
        hour = r.append_time.replace(minute=0, second=0, microsecond=0, tzinfo=None)
        kind, rows = classify(r.value, KEYS)
        a = agg[(r.key, hour)]
        a[0] += 1
        a[1] += len(r.value.encode("utf-8")) if r.value is not None else 0
        a[2] += len(rows or [])
        hours[hour] += 1
    got = {(r.gateway, r.hour.replace(tzinfo=None)): (r.records, r.bytes, r.alerts, round(r.share, 9))
           for r in alerts.gateway_traffic_hourly(spark, folder).collect()}
    assert got == {k: (v[0], v[1], v[2], round(v[0] / hours[k[1]], 9)) for k, v in agg.items()}


def test_unpack_drops_copies_across_files(spark):
    rows = golden_rows()
    df = messages_df(spark, rows)
    once = unpack.unpack_alerts(df).count()
    assert once == 6


def test_running_snapshot_brute_force(spark, data_root, replay):
    folder = replay["folder"]
    per_batch = collections.defaultdict(collections.Counter)
    for a in replay["alerts"]:
        per_batch[a[3]][a[4:]] += 1
    running, total, checks = collections.Counter(), 0, {}
    for i, b in enumerate(sorted(per_batch)):
        running.update(per_batch[b])
        total += len(running)
        if i % 997 == 0:
            checks[b] = dict(running)
    snap = alerts.alert_running_snapshot(spark, folder)
    assert snap.count() == total
    for b, expected in checks.items():
        got = {(r.tid, r.mid, r.did): r.times for r in snap.where(f"batch_id = {b}").collect()}
        assert got == expected


def test_added_queries_brute_force(spark, data_root, replay):
    folder = replay["folder"]
    msgs = spark.read.parquet(os.path.join(folder, "alert_messages.parquet")).collect()
    copies = collections.Counter((r.topic, r.partition, r.offset) for r in msgs)
    meta = {(r.topic, r.partition, r.offset): r for r in msgs}
    per = collections.defaultdict(lambda: [0, 0, 0])
    for k, n in copies.items():
        r = meta[k]
        g = per[(r.key, r.append_time.replace(minute=0, second=0, microsecond=0, tzinfo=None))]
        g[0] += 1
        g[1] += n > 1
        g[2] += n - 1
    got = {(r.gateway, r.hour.replace(tzinfo=None)): (r.records, r.redelivered, r.extra_copies)
           for r in alerts.gateway_redelivery_rate(spark, folder).collect()}
    assert got == {k: tuple(v) for k, v in per.items()}
    first, totals = {}, collections.Counter()
    for p, o, pos, b, *key in replay["alerts"]:
        r = replay["records"][(p, o)]
        order = (r.append_time, p, o, pos)
        totals[tuple(key)] += 1
        if tuple(key) not in first or order < first[tuple(key)][0]:
            first[tuple(key)] = (order, b, r.key)
    got = {(r.tid, r.mid, r.did): (r.first_batch_id, r.partition, r.offset, r.gateway, r.alerts)
           for r in alerts.alert_key_first_seen(spark, folder).collect()}
    assert got == {k: (v[1], v[0][1], v[0][2], v[2], totals[k]) for k, v in first.items()}
    per_minute = collections.Counter()
    for p, o, pos, b, tid, mid, did in replay["alerts"]:
        t = replay["records"][(p, o)].append_time.replace(second=0, microsecond=0, tzinfo=None)
        per_minute[(tid, t)] += 1
    running, expected = collections.Counter(), {}
    for (tid, t) in sorted(per_minute, key=lambda k: (repr(k[0]), k[1])):
        running[(tid, t.date())] += per_minute[(tid, t)]
        expected[(tid, t)] = (per_minute[(tid, t)], running[(tid, t.date())])
    got = {(r.tid, r.minute.replace(tzinfo=None)): (r.n, r.day_total)
           for r in alerts.tenant_alert_minutes(spark, folder).collect()}
    assert got == expected


def test_key_gaps_brute_force(spark, replay):
    batches = collections.defaultdict(set)
    for a in replay["alerts"]:
        batches[a[4:]].add(a[3])
    expected = {}
    for key, bs in batches.items():
        s = sorted(bs)
        gap = max([b - a - 1 for a, b in zip(s, s[1:])], default=0)
        expected[key] = (len(s), s[0], s[-1], gap, gap * 20)
    got = {(r.tid, r.mid, r.did): (r.batches, r.first_batch_id, r.last_batch_id, r.longest_gap_batches,
                                   r.longest_gap_seconds)
           for r in alerts.alert_key_gaps(spark, replay["folder"]).collect()}
    assert got == expected


def test_changelog_laws_on_random_inputs(spark):
    import random
    rng = random.Random(7)
    rows = []
    for i in range(300):  # made-up records over a few batches, with nulls and repeated keys
        b = rng.randrange(6)
        at = T0 + dt.timedelta(seconds=20 * b + rng.randrange(20))
        elems = ",".join('{"tid":%s,"mid":"m%d"}' % (rng.choice(['"t1"', '"t2"', "null", "3"]), rng.randrange(3))
                         for _ in range(rng.randrange(1, 4)))
        rows.append(("device-alerts", rng.randrange(3), i, None, "[" + elems + "]", at, at))
    rows += rows[:20]
    df = messages_df(spark, rows)
    one = rows_of(alerts.changelog_of(df.repartition(1)).collect())
    many = rows_of(alerts.changelog_of(df.repartition(7, "offset")).collect())
    assert one == many
    per_key = collections.defaultdict(list)
    for b, tid, mid, did, times in one:
        per_key[(tid, mid, did)].append((b, times))
    totals = collections.Counter((r.tid, r.mid, r.did) for r in unpack.unpack_alerts(df).collect())
    for key, seq in per_key.items():
        seq.sort()
        assert all(t1 < t2 for (_, t1), (_, t2) in zip(seq, seq[1:]))
        assert seq[-1][1] == totals[key]


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_incidents_equal_a_walk_over_the_alerts(spark, data_root, folder_name):
    from streamtally.plans import incidents
    source = spark.read.parquet(os.path.join(data_root, folder_name, "alert_messages.parquet"))
    alerts_ = unpack.explode_alerts(unpack.parsed_alert_messages(
        source.withColumn("at", F.col("append_time")), keep=["at"]), extra=["at"]).collect()
    series = {}
    for a in sorted(alerts_, key=lambda a: a["at"]):
        own = series.setdefault((a["tid"], a["mid"]), [])
        if not own or (a["at"] - own[-1][1]).total_seconds() > 300:
            own.append([a["at"], a["at"], 0, set()])
        own[-1][1] = a["at"]
        own[-1][2] += 1
        own[-1][3] |= {a["did"]} - {None}
    expected = rows_of((*k, s, e, n, len(d)) for k, own in series.items() for s, e, n, d in own)
    assert rows_of(incidents.incidents_of(source).collect()) == expected


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_monitor_pairs_equal_counted_cases(spark, data_root, folder_name):
    from streamtally.plans import incidents
    source = spark.read.parquet(os.path.join(data_root, folder_name, "alert_messages.parquet"))
    cases = collections.defaultdict(set)
    for a in unpack.unpack_alerts(source).collect():
        if a["tid"] is not None and a["mid"] is not None:
            cases[a["batch_id"], a["tid"]].add(a["mid"])
    single = collections.Counter(m for fired in cases.values() for m in fired)
    pairs = collections.Counter((a, b) for fired in cases.values() for a in fired for b in fired if a < b)
    expected = rows_of((a, b, single[a], single[b], n, n * len(cases) / (single[a] * single[b])) for (a, b), n in pairs.items())
    assert expected and rows_of(incidents.monitor_pairs_of(source).collect()) == expected
