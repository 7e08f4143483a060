"""Connected components of an undirected graph, as alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_PARTS, PART_EDGES = 8, 100_000


def _large_star(edges: DataFrame) -> DataFrame:
    """Every node hands its larger neighbours to its smallest neighbour (or itself)."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame, parts: int) -> DataFrame:
    """Every node hands itself and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
    return moved.union(least.select("a", F.col("m").alias("b"))).coalesce(parts).distinct().coalesce(parts)


def connected_components(links: DataFrame, most_rounds: int = 60) -> DataFrame:
    """The component of every linked node: ``(node, component)``.

    ``links`` has two columns of comparable, non-null node keys; direction,
    repeats and self-links do not matter. ``component`` is the smallest node
    reachable. Nodes without a link to another are not returned. Each round is
    written to the checkpoint folder, so a lost executor costs one round at
    most; nothing is gathered on the driver but a count and a checksum.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    edges = (links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct()
             .checkpoint())
    state = None
    for _ in range(most_rounds):
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state or now[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state, parts = now, max(LEAST_PARTS, -(-now[0] // PART_EDGES))  # few edges in many parts would be many tiny files
        edges = _small_star(_large_star(edges.coalesce(parts)).coalesce(parts), parts).checkpoint()
    raise RuntimeError(f"components did not settle in {most_rounds} rounds")
