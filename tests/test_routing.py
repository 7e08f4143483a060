"""Routing against a word-by-word matcher and golden cases."""

import itertools

from streamtally.operators import routing
from streamtally.operators.patterns import matching_patterns, pattern_trie
from streamtally.plans.routing import subscription_counts, subscriptions_of


def words(s):
    return [] if s == "" else s.split(".")


def matches(pattern, key):
    p, k = words(pattern or ""), words(key)

    def go(i, j):
        if i == len(p):
            return j == len(k)
        if p[i] == "#":
            return any(go(i + 1, jj) for jj in range(j, len(k) + 1))
        if j == len(k):
            return False
        return (p[i] == "*" or p[i] == k[j]) and go(i + 1, j + 1)
    return go(0, 0)


PATTERNS = ["alert.#", "*", "#.audit", "alert.*.critical", "alert.db.#", "#", "a.#.b", "#.#", "x.*", "*.*",
            "", "a..b", "alert.", "a+b", "a|b", "(x)"]
KEYS = ["", "alert", "alert.db.critical", "alert..critical", "alert.", ".alert", "audit", "ops.audit", "x",
        "a.b", "a.c.d.b", "a..b", "Alert.db.critical", "a+b", "aab", "a|b", "(x)", "x.y", "x..", "..", "."]


def test_topic_patterns_match_word_matcher(spark):
    bindings = spark.createDataFrame([("ex", "topic", p, f"q{i}") for i, p in enumerate(PATTERNS)],
                                     "exchange string, kind string, pattern string, queue string")
    messages = spark.createDataFrame([(i, "ex", k, "b") for i, k in enumerate(KEYS)],
                                     "msg_id bigint, exchange string, routing_key string, body string")
    got = {(r.msg_id, r.queue) for r in routing.route_topic(messages, bindings).collect()}
    expected = {(i, f"q{j}") for (i, k), (j, p) in itertools.product(enumerate(KEYS), enumerate(PATTERNS))
                if matches(p, k)}
    assert got == expected


def test_golden_routes(spark):
    bindings = spark.createDataFrame([
        ("", "direct", "event", "event"), ("", "direct", "test", "test"), ("", "direct", "event", "event"),
        ("exchange-test", "topic", "bind.test", "test"), ("exchange-test", "topic", "bind.#", "bind"),
        ("exchange-test", "topic", "bind.*", "bind"), ("fan", "fanout", None, "a"), ("fan", "fanout", "", "b"),
        ("fan", "fanout", None, "a"),
    ], "exchange string, kind string, pattern string, queue string")
    rows = [(1, "", "event"), (2, "", "missing"), (3, "exchange-test", "bind.test"), (4, "exchange-test", "bind"),
            (5, "exchange-test", "bind.a.b"), (6, "exchange-test", "binder"), (7, "exchange-test", "x.bind"),
            (8, "fan", "anything"), (9, "nowhere", "event"), (10, "", "Event"), (11, "", "event ")]
    messages = spark.createDataFrame([(i, None, e, k, "body") for i, e, k in rows],
                                     "msg_id bigint, sent_at timestamp, exchange string, routing_key string, body string")
    deliveries = routing.route_all(messages, bindings)
    got = sorted((r.msg_id, r.queue) for r in deliveries.collect())
    assert got == [(1, "event"), (3, "bind"), (3, "test"), (4, "bind"), (5, "bind"), (8, "a"), (8, "b")]
    lost = {r.msg_id: r.reason for r in routing.unroutable(messages, bindings, deliveries).collect()}
    assert lost == {2: "no_match", 6: "no_match", 7: "no_match", 9: "unknown_exchange", 10: "no_match",
                    11: "no_match"}


def test_routing_plans(spark):
    bindings = spark.createDataFrame([("ex", "topic", "a.#", "q")], "exchange string, kind string, pattern string, queue string")
    messages = spark.createDataFrame([(1, "ex", "a.b", "x")], "msg_id bigint, exchange string, routing_key string, body string")
    plan = routing.route_topic(messages, bindings)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    fallback = routing.joined_route_topic(messages, bindings)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in fallback or "BroadcastExchange" in fallback


def test_literal_rules_equal_join_fallback(spark, data_root):
    import os
    for folder in ("sf0.01", "odd"):
        path = os.path.join(data_root, folder)
        messages = spark.read.parquet(os.path.join(path, "routed_messages.parquet"))
        bindings = spark.read.parquet(os.path.join(path, "bindings.parquet"))
        literal = sorted((r.msg_id, r.queue) for r in routing.route_all(messages, bindings).collect())
        joined = sorted((r.msg_id, r.queue) for r in routing.joined_route_all(messages, bindings).collect())
        assert literal == joined
        lost_literal = sorted(tuple(r) for r in routing.unroutable(messages, bindings).collect())
        lost_joined = sorted(tuple(r) for r in routing.unroutable(
            messages, bindings, routing.joined_route_all(messages, bindings)).collect())
        assert lost_literal == lost_joined


def test_join_fallback_matches_word_matcher(spark):
    bindings = spark.createDataFrame([("ex", "topic", p, f"q{i}") for i, p in enumerate(PATTERNS)],
                                     "exchange string, kind string, pattern string, queue string")
    messages = spark.createDataFrame([(i, "ex", k, "b") for i, k in enumerate(KEYS)],
                                     "msg_id bigint, exchange string, routing_key string, body string")
    got = {(r.msg_id, r.queue) for r in routing.joined_route_topic(messages, bindings).collect()}
    expected = {(i, f"q{j}") for (i, k), (j, p) in itertools.product(enumerate(KEYS), enumerate(PATTERNS))
                if matches(p, k)}
    assert got == expected


def test_random_patterns_match_word_matcher(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    word = st.sampled_from(["a", "b", "ab", "", "*", "#", "a.b"[0], "x+", "(y)", "é"])
    patterns, keys = [], []

    @settings(max_examples=60, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.lists(word, max_size=4), st.lists(st.sampled_from(["a", "b", "ab", "", "x+", "(y)", "é", "c"]),
                                                max_size=5))
    def collect(pattern_words, key_words):
        patterns.append(".".join(pattern_words))
        keys.append(".".join(key_words))
    collect()
    patterns = sorted(set(patterns))
    keys = sorted(set(keys))
    bindings = spark.createDataFrame([("ex", "topic", p, f"q{i}") for i, p in enumerate(patterns)],
                                     "exchange string, kind string, pattern string, queue string")
    messages = spark.createDataFrame([(i, "ex", k, "b") for i, k in enumerate(keys)],
                                     "msg_id bigint, exchange string, routing_key string, body string")
    expected = {(i, f"q{j}") for (i, k), (j, p) in itertools.product(enumerate(keys), enumerate(patterns))
                if matches(p, k)}
    assert {(r.msg_id, r.queue) for r in routing.route_topic(messages, bindings).collect()} == expected
    assert {(r.msg_id, r.queue) for r in routing.joined_route_topic(messages, bindings).collect()} == expected


def test_a_hundred_thousand_patterns_match_the_word_matcher(spark):
    import random
    pick = random.Random(12)
    words = [*(f"w{k}" for k in range(90)), *"*#*#*#", ""]
    patterns = {".".join(pick.choices(words, k=pick.randrange(2, 6))) for _ in range(140_000)}
    assert len(patterns) > 100_000
    keys = {".".join(pick.choices(words[:60], k=pick.randrange(5))) for _ in range(25)} | {"w1..w2", "*.w3"}
    frame = spark.createDataFrame([("e", p) for p in patterns] + [("other", "#")], "exchange string, pattern string")
    found = matching_patterns(spark.createDataFrame([("e", k) for k in keys], "exchange string, key string"), frame)
    assert {(r["key"], r["pattern"]) for r in found.collect()} == {(k, p) for k in keys for p in patterns if matches(p, k)}


def test_subscriptions_receive_what_their_patterns_match(spark):
    alerts = [("t", "m", "d", 3), ("t", "m", "e", 1), ("t", "m.x", "d", 2), ("t", None, "d", 9), ("u", "*", "d", 4), ("u", "q", "d", 5)]
    log = [("t", "m", "d"), ("t", "m", "d"), ("u", "*", "z"), (None, "m", "d"), ("v", "m", "d")]
    frame = spark.createDataFrame(alerts, "tid string, mid string, did string, append_time int")
    patterns = subscriptions_of(spark.createDataFrame(log, "tid string, mid string, did string"))
    found = sorted(map(tuple, subscription_counts(frame, patterns).collect()))
    assert found == [("t.#.d", 2, 2, 3), ("t.m.*", 2, 1, 3), ("u.#.z", 0, None, None), ("u.*.*", 2, 4, 5),
                     ("v.#.d", 0, None, None), ("v.m.*", 0, None, None)]


def test_any_word_is_tried_only_where_a_pattern_has_it(spark):
    patterns = spark.createDataFrame([("x", "a.#.d"), ("x", "a.b.*"), ("x", "c.d")], "exchange string, pattern string")
    edges, roots, _ = pattern_trie(patterns)
    assert {r["next"] for r in edges.where("_open").collect()} == {".a.#", ".a.b"}
    assert [(r["node"], r["_open"]) for r in roots.collect()] == [("", None)]
