"""Message routing by exchange kind: direct, topic and fan-out.

Bindings are broker configuration (exchange, kind, pattern, queue): a small
table. When a bounded read shows it holds at most ``LITERAL_MAX_RULES``
distinct rules, the rules are compiled into literal column expressions, so
each message gets its array of receiving queues in one map-only pass with
every regex compiled once per task. Larger binding tables are joined instead,
topic patterns as a trie (see ``patterns``).

Topic patterns become anchored regular expressions: the key and pattern are
split into words at every dot (empty words count, an empty key has no
words). A literal word must match one identical word, ``*`` exactly one
word and ``#`` zero or more. With each word written as ``.word``, a literal
becomes ``\\.word``, ``*`` becomes ``\\.[^.]*`` and ``#`` becomes
``(\\.[^.]*)*``. All patterns binding one queue to one exchange are joined
into one alternation, so a queue gets one copy however many patterns match.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.operators.patterns import matching_patterns

DIRECT, TOPIC, FANOUT = "direct", "topic", "fanout"
BROADCAST_MAX_ROWS = 100_000
# Up to this many distinct rules, bindings are compiled into literal
# expressions evaluated on each message (regexes compiled once per task, no
# join); beyond it, routing falls back to broadcast or shuffle joins.
LITERAL_MAX_RULES = 500


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast when the table is proven small by counting it."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def dotted_key(key: Column) -> Column:
    """The routing key with every word written as ``.word``."""
    return F.when(key == "", F.lit("")).otherwise(F.concat(F.lit("."), key))


def route_direct(messages: DataFrame, bindings: DataFrame) -> DataFrame:
    """Direct exchanges: every queue bound with a pattern equal to the key."""
    rules = literal_rules(bindings)
    if rules is not None:
        return deliveries_of(with_queues(messages, rules), "direct_queues")
    return joined_route_direct(messages, bindings)


def joined_route_direct(messages: DataFrame, bindings: DataFrame) -> DataFrame:
    direct = small_side(bindings.where(F.col("kind") == DIRECT)
                        .select("exchange", F.col("pattern").alias("routing_key"), "queue").distinct())
    return messages.join(direct, ["exchange", "routing_key"], "inner")


def route_fanout(messages: DataFrame, bindings: DataFrame) -> DataFrame:
    """Fan-out exchanges: every queue bound to the exchange, key ignored."""
    rules = literal_rules(bindings)
    if rules is not None:
        return deliveries_of(with_queues(messages, rules), "fanout_queues")
    return joined_route_fanout(messages, bindings)


def joined_route_fanout(messages: DataFrame, bindings: DataFrame) -> DataFrame:
    fanout = small_side(bindings.where(F.col("kind") == FANOUT).select("exchange", "queue").distinct())
    return messages.join(fanout, ["exchange"], "inner")


def route_topic(messages: DataFrame, bindings: DataFrame) -> DataFrame:
    """Topic exchanges: every queue with a matching dotted-word pattern."""
    rules = literal_rules(bindings)
    if rules is not None:
        return deliveries_of(with_queues(messages, rules), "topic_queues")
    return joined_route_topic(messages, bindings)


def joined_route_topic(messages: DataFrame, bindings: DataFrame) -> DataFrame:
    """``route_topic`` for any number of patterns: each distinct key is walked through their trie once."""
    rules = bindings.where(F.col("kind") == TOPIC).select("exchange", F.coalesce("pattern", F.lit("")).alias("pattern"), "queue").distinct()
    found = matching_patterns(messages.select("exchange", F.col("routing_key").alias("key")), rules)
    queues = small_side(found.join(rules, ["exchange", "pattern"]).select("exchange", F.col("key").alias("routing_key"), "queue").distinct())
    return messages.join(queues, ["exchange", "routing_key"]).select(*messages.columns, "queue")


def route_all(messages: DataFrame, bindings: DataFrame, rules=None) -> DataFrame:
    """Every delivery: each message routed by its exchange's kind. ``rules``
    may carry rules compiled earlier with ``literal_rules``."""
    rules = literal_rules(bindings) if rules is None else rules
    if rules is not None:
        return deliveries_of(with_queues(messages, rules))
    return joined_route_all(messages, bindings)


def joined_route_all(messages: DataFrame, bindings: DataFrame) -> DataFrame:
    """``route_all`` by joins, for binding tables too large to compile."""
    cols = list(messages.columns) + ["queue"]
    return (joined_route_direct(messages, bindings).select(*cols)
            .unionByName(joined_route_topic(messages, bindings).select(*cols))
            .unionByName(joined_route_fanout(messages, bindings).select(*cols)))


# ------------------------------------------------------------ literal rules

def topic_regex(pattern: str | None) -> str:
    """The anchored regex of a dotted-word topic pattern."""
    if not pattern:
        return "^(?:)\\z"
    parts = []
    for word in pattern.split("."):
        if word == "*":
            parts.append(r"\.[^.]*")
        elif word == "#":
            parts.append(r"(\.[^.]*)*")
        else:
            parts.append(r"\." + re.sub(r"([\\^$.|?*+()\[\]{}])", r"\\\1", word))
    return "^(?:" + "".join(parts) + ")\\z"


def literal_rules(bindings: DataFrame, max_rules: int = LITERAL_MAX_RULES):
    """The distinct rules of a small binding table, or None when it holds
    more than ``max_rules`` (checked by a bounded read)."""
    rows = (bindings.select("exchange", "kind", "pattern", "queue").distinct()
            .limit(max_rules + 1).collect())
    if len(rows) > max_rules:
        return None
    return [(r.exchange, r.kind, r.pattern, r.queue) for r in rows]


def with_queues(messages: DataFrame, rules) -> DataFrame:
    """Adds ``queues`` (distinct receiving queues per kind and overall) and
    ``known`` (the exchange has bindings), from compiled literal rules."""
    key, ex = F.col("routing_key"), F.col("exchange")
    dotted = dotted_key(key)
    by_kind = {DIRECT: [], TOPIC: [], FANOUT: []}
    topic_patterns: dict[tuple[str, str], list[str]] = {}
    for exchange, kind, pattern, queue in rules:
        if kind == DIRECT and pattern is not None:
            by_kind[DIRECT].append(F.when((ex == F.lit(exchange)) & (key == F.lit(pattern)), F.lit(queue)))
        elif kind == FANOUT:
            by_kind[FANOUT].append(F.when(ex == F.lit(exchange), F.lit(queue)))
        elif kind == TOPIC:
            topic_patterns.setdefault((exchange, queue), []).append(pattern)
    for (exchange, queue), patterns in sorted(topic_patterns.items()):
        regex = "|".join(sorted({topic_regex(p) for p in patterns}))
        by_kind[TOPIC].append(F.when((ex == F.lit(exchange)) & dotted.rlike(regex), F.lit(queue)))

    def queues(conds):
        if not conds:
            return F.array().cast("array<string>")
        return F.array_distinct(F.array_compact(F.array(*conds)))
    known = sorted({r[0] for r in rules})
    return messages.withColumns({
        "direct_queues": queues(by_kind[DIRECT]), "topic_queues": queues(by_kind[TOPIC]),
        "fanout_queues": queues(by_kind[FANOUT]),
        "known": ex.isin(*known) if known else F.lit(False),
    }).withColumn("queues", F.array_distinct(F.concat("direct_queues", "topic_queues", "fanout_queues")))


def deliveries_of(routed: DataFrame, column: str = "queues") -> DataFrame:
    cols = [c for c in routed.columns if c not in ("direct_queues", "topic_queues", "fanout_queues", "known",
                                                   "queues")]
    return routed.select(*cols, F.explode(column).alias("queue"))


def unroutable(messages: DataFrame, bindings: DataFrame, deliveries: DataFrame | None = None) -> DataFrame:
    """Messages delivered to no queue, with the reason."""
    rules = literal_rules(bindings)
    if rules is not None:
        routed = with_queues(messages, rules)
        return (routed.where(F.size("queues") == 0)
                .select("msg_id", "exchange", "routing_key",
                        F.when(F.col("known"), F.lit("no_match")).otherwise(F.lit("unknown_exchange"))
                        .alias("reason")))
    if deliveries is None:
        deliveries = joined_route_all(messages, bindings)
    known = small_side(bindings.select("exchange").distinct().withColumn("_known", F.lit(True)))
    lost = messages.join(deliveries.select("msg_id").distinct(), "msg_id", "left_anti")
    return (lost.join(known, "exchange", "left")
            .select("msg_id", "exchange", "routing_key",
                    F.when(F.col("_known"), F.lit("no_match")).otherwise(F.lit("unknown_exchange"))
                    .alias("reason")))


def queue_depths(deliveries: DataFrame, bindings: DataFrame) -> DataFrame:
    """Per declared queue: deliveries and first and last send time."""
    per_queue = (deliveries.groupBy("queue")
                 .agg(F.count(F.lit(1)).alias("messages"),
                      F.min("sent_at").alias("first_sent_at"),
                      F.max("sent_at").alias("last_sent_at")))
    queues = bindings.select("queue").distinct()
    return (queues.join(per_queue, "queue", "left")
            .select("queue", F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"),
                    "first_sent_at", "last_sent_at"))
