"""Topic patterns by the hundred thousand, matched as a trie that lies in a table.

A pattern is a path of words. Patterns that begin alike share their first edges,
so a key is matched by walking from node to node, one word at a time, with an
equi-join per word. No key is ever compared with patterns that differ from it in
an earlier word.

``*`` is an edge for any word. ``#`` stands for any number of words: its node has
an edge for any word back to itself, and whatever leads to the node before it
leads to it as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ANY = "*"
PLACE = ["exchange", "node"]


def words_of(text: Column) -> Column:
    """The words between dots; empty words count, and an empty text has none."""
    return F.when(F.coalesce(text, F.lit("")) == "", F.array().cast("array<string>")).otherwise(F.split(text, r"\.", -1))


def pattern_trie(patterns: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Edges ``(exchange, node, word, next)``, the nodes that walks start from, and ``(exchange, node, pattern)`` where patterns end.

    ``_open`` marks edges and starts that lead to a node with an edge for any word.
    """
    once = F.regexp_replace("pattern", r"(?<![^.])#(?:\.#)+(?![^.])", "#")  # several # in a row match what one does
    split = patterns.select("exchange", "pattern").distinct().withColumn("_words", words_of(once))
    node_at = lambda k: F.array_join(F.transform(F.slice("_words", 1, k), lambda w: F.concat(F.lit("."), w)), "")
    steps = F.transform("_words", lambda w, k: F.struct(w.alias("word"), node_at(k).alias("node"), node_at(k + 1).alias("next")))
    path = split.select("exchange", F.inline(steps)).distinct().checkpoint()
    hashes = path.where("word = '#'").select("exchange", "node", F.col("next").alias("_hash"))
    loops = hashes.select("exchange", F.col("_hash").alias("node"), F.lit(ANY).alias("word"), F.col("_hash").alias("next"))
    edges = path.where("word != '#'").select("exchange", "node", "word", "next").union(loops)
    skipping = edges.join(hashes.withColumnRenamed("node", "next"), ["exchange", "next"]).select("exchange", "node", "word", F.col("_hash").alias("next"))
    roots = patterns.select("exchange", F.lit("").alias("node")).distinct().union(hashes.where("node = ''").select("exchange", "_hash"))
    ends = split.select("exchange", node_at(F.size("_words")).alias("node"), "pattern")
    edges = edges.union(skipping).checkpoint()
    open_nodes = edges.where(F.col("word") == ANY).select("exchange", "node", F.lit(True).alias("_open")).distinct()
    leads = edges.join(open_nodes.withColumnRenamed("node", "next"), ["exchange", "next"], "left")
    return leads.checkpoint(), roots.join(open_nodes, PLACE, "left"), ends


def matching_patterns(keys: DataFrame, patterns: DataFrame) -> DataFrame:
    """``(exchange, key, pattern)`` for every pattern that matches a key of the same exchange.

    There are as many joins as the longest key has words, each over distinct
    pairs of key and node. An edge for any word is looked for only where there is
    one: otherwise all keys at a node would meet in one task for nothing. Starts are
    sent to the keys for the same reason; an exchange has two at most.
    """
    edges, roots, ends = pattern_trie(patterns)
    own = keys.select("exchange", "key").where("key is not null").distinct().withColumn("_words", words_of(F.col("key"))).checkpoint()
    at, arrived = own.join(F.broadcast(roots), "exchange"), None
    for k in range((own.agg(F.max(F.size("_words"))).first()[0] or 0) + 1):
        done = at.where(F.size("_words") == k).select(*PLACE, "key")
        arrived = done if arrived is None else arrived.union(done)
        own_word = F.get("_words", F.lit(k))
        word = F.explode(F.when(F.col("_open"), F.array_distinct(F.array(own_word, F.lit(ANY)))).otherwise(F.array(own_word)))
        at = (at.where(F.size("_words") > k).withColumn("word", word).drop("_open").join(edges, [*PLACE, "word"])
              .select("exchange", "key", "_words", F.col("next").alias("node"), "_open").distinct().checkpoint())
    return arrived.join(ends, PLACE).select("exchange", "key", "pattern").distinct()
