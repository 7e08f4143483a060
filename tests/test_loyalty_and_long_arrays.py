"""Loyalty points under any order of uploads, and long JSON arrays cut into parts. All files are made up for the tests."""

import datetime as dt
import json
import random

import pytest
from streamtally.operators import unpack
from streamtally.streaming.loyalty import LoyaltyPoints

START = dt.datetime(2026, 5, 4)


def uploads():
    pick = random.Random(4)
    event = lambda: {"tenantId": pick.choice(["a", "a", "a", "b", None]), "eventId": pick.choice([None, *(f"e{k}" for k in range(25))]),
                     "memberId": pick.choice(["m1", "m2", "m3", None]), "points": pick.choice([5, -3, 10, None]),
                     "occurredAt": pick.choice([None, "2026-05-04T23:59:59Z", "2026-05-05T00:00:00Z", "2026-05-06T10:00:00Z"])}
    files = [(f"f{k:02d}", START + dt.timedelta(hours=pick.randrange(5)), json.dumps([event() for _ in range(pick.randrange(1, 9))])) for k in range(24)]
    return [*files, ("broken", START, "[{"), ("object", START, "{}"), ("none", START, "[]")]


def by_hand(files):
    counted, single = {}, []
    for path, modified, body in files:
        if not body.endswith("}]"):
            continue
        for place, e in enumerate(json.loads(body)):
            row = (e["tenantId"], e["occurredAt"] and dt.date.fromisoformat(e["occurredAt"][:10]), e["memberId"], e["points"] or 0)
            if e["eventId"] is None:
                single.append(row)
            else:
                key = e["tenantId"], e["eventId"]
                counted[key] = min(counted.get(key, ((START + dt.timedelta(days=9), "", 0), row)), ((modified, path, place), row), key=lambda c: c[0])
    rows = [*single, *(row for _, row in counted.values())]
    out, first = [], dt.date(1, 1, 1)
    for tenant, day in {r[:2] for r in rows}:
        own = [r for r in rows if r[:2] == (tenant, day)]
        until = [r for r in rows if r[0] == tenant and (r[1] or first) <= (day or first)]
        out.append((tenant, day, len(own), len({r[2] for r in own} - {None}), sum(r[3] for r in own), sum(r[3] for r in until)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("seed", [0, 1])
def test_points_do_not_depend_on_the_order_of_uploads(spark, scratch, seed):
    files = uploads()
    random.Random(seed).shuffle(files)
    for epoch, part in enumerate((files[:9], files[9:18], files[18:], [("again", START + dt.timedelta(days=1), files[3][2].replace("null", '"e1"'))])):
        job = LoyaltyPoints(spark, scratch)
        frame = spark.createDataFrame(part, "path string, modified_at timestamp, body string")
        job.process(frame, epoch)
        if epoch == 1:
            job.process(frame, epoch)
        if epoch == 2:
            assert sorted(map(tuple, job.balances().collect()), key=repr) == by_hand(files)
    assert sorted(map(tuple, job.balances().collect()), key=repr) == by_hand(files + part)
    assert {r["path"] for r in job.rejects.read().collect()} == {"broken", "object"}


def random_text(pick):
    """A JSON document, or nearly one."""
    def value(depth):
        kind = pick.randrange(8 if depth < 3 else 5)
        if kind < 5:
            return [pick.choice(['a"b', "\\", '\\"', "],[", "{", "é語", ""]), pick.randrange(99), None, True, 1.5][kind]
        return [value(depth + 1) for _ in range(pick.randrange(4))] if kind == 5 else {pick.choice('k"\\],'): value(depth + 1) for _ in range(pick.randrange(3))}

    text = json.dumps([value(1) if pick.random() < 0.05 else {"k": value(1)} for _ in range(pick.randrange(12))], ensure_ascii=pick.random() < 0.5,
                      indent=pick.choice([None, 1]))
    if pick.random() < 0.4:
        at = pick.randrange(len(text))
        text = text[:at] + pick.choice(["", ",", "]", '"', "\\", "{", " null "]) + text[at + pick.randrange(2):]
    return pick.choice(["", " \n"]) + text
