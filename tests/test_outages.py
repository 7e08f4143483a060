"""Silent gateways found by a stream, against a walk over the records. All records are made up."""

import datetime as dt
import random

import pytest

from streamtally.session import side_by_side
from streamtally.streaming.outages import GatewayOutages
from tests.conftest import rows_of

START = dt.datetime(2026, 5, 4)
HOUR = dt.timedelta(hours=1)


def made_records(n=240):
    pick = random.Random(5)
    records = [(pick.choice(["gw-1", "gw-1", "GW-1", "gw-1 ", "", None]), START + dt.timedelta(minutes=pick.randrange(0, 60 * 60, 5)))
               for _ in range(n)]
    exact = [("edge", START), ("edge", START + HOUR), ("edge", START + 2 * HOUR + dt.timedelta(microseconds=1))]
    return records + records[:20] + exact + [(None, START + dt.timedelta(hours=62))]


def walk(records):
    end, out = max(at for _, at in records), []
    for gateway in {key for key, _ in records if key is not None}:
        times = sorted({at for key, at in records if key == gateway})
        out += [(gateway, a, b) for a, b in zip(times, [*times[1:], None]) if (b or end) - a > HOUR]
    return out


@pytest.mark.parametrize("order", ["by time", "as made"])
def test_outages_do_not_depend_on_order_cuts_or_restarts(spark, scratch, order):
    records = made_records()
    if order == "by time":
        records.sort(key=lambda r: r[1])
    cuts = [records[:70], [], records[70:75], records[75:]]
    for epoch, part in enumerate(cuts):
        frame = spark.createDataFrame(part, "key string, append_time timestamp")
        for _ in range(2 if epoch == 2 else 1):  # one micro-batch is replayed after a failure
            GatewayOutages(spark, scratch).process(frame, epoch)
    job = GatewayOutages(spark, scratch)
    expected = rows_of(walk(records))
    assert rows_of(job.outages().collect()) == expected
    reported = [(r["gateway"], r["last_seen_at"]) for r in job.reports.read().collect()]
    assert {(g, normal) for g, normal, _ in expected} <= {(g, at.isoformat()) for g, at in reported}
    if order == "by time":
        assert len(reported) == len(set(reported)) == len(expected)


def test_an_outage_is_reported_while_the_gateway_is_silent(spark, scratch):
    job = GatewayOutages(spark, scratch)
    steps = [[("a", 0), ("b", 0)], [("b", 50)], [("b", 61)], [("b", 110)], [("a", 120), ("b", 121)]]
    news = []
    for epoch, step in enumerate(steps):
        job.process(spark.createDataFrame([(k, START + dt.timedelta(minutes=m)) for k, m in step], "key string, append_time timestamp"), epoch)
        news.append([r["gateway"] for r in job.reports.read(only=epoch).collect()])
    assert news == [[], [], ["a"], [], []]
    assert rows_of(job.outages().collect()) == rows_of([("a", START, START + 2 * HOUR)])


def test_steps_side_by_side_give_results_in_order_and_raise_errors(spark):
    assert side_by_side(spark, lambda: 1, lambda: 2) == [1, 2]
    with pytest.raises(ZeroDivisionError):
        side_by_side(spark, lambda: 1, lambda: 1 / 0)
