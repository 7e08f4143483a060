import json

import pytest
from pyspark.sql import functions as F

from streamtally.functions.json import with_parsed
from tests.strict_json import classify

FIELDS = ["tid", "mid", "did"]

# Malformed and edge-case messages, made up for the test.
CASES = [
    (None, "empty", None),
    ("", "empty", None),
    ("   ", "empty", None),
    ("null", "empty", None),
    ("[]", "empty", None),
    ("[{}]", "ok", [(None, None, None)]),
    ('[{"TID":"a"}]', "ok", [(None, None, None)]),
    ('[{"tid":1,"mid":true,"did":1.50}]', "ok", [("1", "true", "1.50")]),
    ('[{"tid":" a ","mid":"X","did":null}]', "ok", [(" a ", "X", None)]),
    ('{"tid":"a"}', "not_array", None),
    ('"text"', "not_array", None),
    ("[null]", "null_element", None),
    ('[{"tid":"a"},5]', "bad_element", None),
    ('[{"tid":"a"},null,5]', "null_element", None),
    ('[5,null]', "bad_element", None),
    ('[{"tid":"a"},', "broken", None),
    ("[{tid:'a'}]", "broken", None),
    ("[{'tid':'a'}]", "broken", None),
    ('[{"tid":NaN}]', "broken", None),
    ('[{"tid":"a"}] x', "broken", None),
    ('[{"tid":"a"}]\n\t \r', "ok", [("a", None, None)]),
    (' \n[{"tid":"a"}]', "ok", [("a", None, None)]),
    ('[{"tid":"温度","mid":"\\u00e9"}]', "ok", [("温度", "é", None)]),
    ('[{"tid":-2.5e3,"mid":0.10}]', "ok", [("-2.5e3", "0.10", None)]),
]


@pytest.mark.parametrize("value,kind,rows", CASES)
def test_golden_messages(spark, value, kind, rows):
    df = spark.createDataFrame([(value,)], "value string")
    got = with_parsed(df, "value", FIELDS).collect()[0]
    assert got.kind == kind
    assert (None if got["items"] is None else [tuple(r) for r in got["items"]]) == rows
    assert classify(value, FIELDS) == (kind, rows)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_matches_brute_force_on_tables(spark, data_root, folder):
    import os
    path = os.path.join(data_root, folder, "alert_messages.parquet")
    df = spark.read.parquet(path).where(F.col("topic") != "ops-notes").select("value")
    for r in with_parsed(df, "value", FIELDS).collect():
        got = (r.kind, None if r["items"] is None else [tuple(x) for x in r["items"]])
        assert got == classify(r.value, FIELDS), r.value


def test_parse_runs_once_per_row(spark):
    df = spark.createDataFrame([("[1]",)], "value string")
    plan = with_parsed(df, "value", FIELDS).where("kind = 'ok'")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson") == 1
    assert plan.count("ArrowEvalPython") == 1


def _number_texts():
    from hypothesis import strategies as st
    return st.one_of(
        st.integers(min_value=-10**20, max_value=10**20).map(str),
        st.decimals(allow_nan=False, allow_infinity=False, places=3).map(lambda d: format(d, "f")),
        st.sampled_from(["0", "-0", "1.50", "1e5", "-2.5E-3", "0.0", "10.000", "3000000000"]),
    )


def _documents():
    import json as _json
    from hypothesis import strategies as st
    scalars = st.one_of(st.none(), st.booleans(), st.text(max_size=6), _number_texts().map(lambda t: ("#num", t)))
    values = st.recursive(scalars, lambda inner: st.one_of(
        st.lists(inner, max_size=3), st.dictionaries(st.sampled_from(["tid", "mid", "did", "TID", "x"]), inner,
                                                     max_size=4)), max_leaves=8)

    def render(v):
        if isinstance(v, tuple):
            return v[1]
        if isinstance(v, list):
            return "[" + ", ".join(render(x) for x in v) + "]"
        if isinstance(v, dict):
            return "{" + ",".join(_json.dumps(k, ensure_ascii=bool(len(k) % 2)) + ":" + render(x)
                                  for k, x in v.items()) + "}"
        return _json.dumps(v, ensure_ascii=False)
    elements = st.one_of(st.dictionaries(st.sampled_from(["tid", "mid", "did", "TID", "extra"]), values, max_size=4),
                         values)
    docs = st.lists(elements, max_size=4).map(render)
    return st.one_of(docs, docs.map(lambda d: d[: max(1, len(d) // 2)]), values.map(render))


def test_random_documents_match_strict_rules(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    batch = []

    @settings(max_examples=300, deadline=None, suppress_health_check=list(HealthCheck))
    @given(_documents())
    def collect(doc):
        batch.append(doc)
    collect()
    df = spark.createDataFrame([(d,) for d in batch], "value string")

    def canon(rows):
        # Nested containers are compared as JSON values (escape spelling is free).
        if rows is None:
            return None
        def one(t):
            if isinstance(t, str) and t[:1] in "[{":
                try:
                    return ("json", json.dumps(json.loads(t), sort_keys=True))
                except ValueError:
                    return t
            return t
        return [tuple(one(t) for t in row) for row in rows]
    for r in with_parsed(df, "value", FIELDS).collect():
        got = (r.kind, canon(None if r["items"] is None else [tuple(x) for x in r["items"]]))
        kind, rows = classify(r.value, FIELDS)
        assert got == (kind, canon(rows)), r.value
    del st


def test_whole_text_must_be_one_document(spark):
    values = {'[{"tid":"a"}][{"tid":"b"}]': "broken", '{"a":1} xyz': "broken", "null xyz": "broken", "[] ]": "broken",
              '[{"tid":"a","tid":"b"}]': "ok", ' [{"tid":"a"}] ': "ok", "null": "empty", "[ ]": "empty", "1,2": "broken",
              '"a"],["b"': "broken", "[null]": "null_element", "[1]": "bad_element", "7": "not_array"}
    rows = spark.createDataFrame([(v,) for v in values], "value string")
    found = {r["value"]: r for r in with_parsed(rows, "value", ["tid"]).collect()}
    assert {v: r["kind"] for v, r in found.items()} == values
    assert found['[{"tid":"a","tid":"b"}]']["items"][0]["tid"] == "b"


def test_ages_are_cut_and_instants_are_whole(spark):
    from streamtally.functions.times import parse_instant
    from streamtally.operators.unpack import usable_int
    rows = spark.createDataFrame([("34.9999999999",), ("-3.9",), ("3000000000",), ("x",)], "v string")
    assert [r[0] for r in rows.select(usable_int(F.col("v"))).collect()] == [34, -3, None, None]
    rows = spark.createDataFrame([("12:30",), ("2026",), ("2026-05-01",), ("2026-05-01T07:41:57Z",)], "v string")
    assert [r[0] is None for r in rows.select(parse_instant(F.col("v"))).collect()] == [True, True, True, False]
