"""Shards that all hold the same mixture of sources.

Proportional stratified interleaving: the rows of each source are put in a
seeded random order, each row's rank is divided by its source's size, and all
rows are sorted by that fraction. Any stretch of the result holds the sources
in proportion, so shards are cut from it at equal numbers of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamtally.llm.rows import with_row_key

BUCKET_ROWS = 2_000


def ranked(rows: DataFrame, groups: Sequence[str], bucket: Column, order: Sequence[str], name: str) -> DataFrame:
    """Number the rows of each group from 0, by bucket and then ``order``, without one task per group.

    Buckets are counted first; a row's number is the rows in earlier buckets
    plus its place in its own. Buckets should hold a bounded number of rows.
    """
    rows = rows.withColumn("_bucket", bucket)
    counts = rows.groupBy(*groups, "_bucket").count()
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*(F.col(g).alias(f"_g{k}") for k, g in enumerate(groups)), F.col("_bucket").alias("_b"),
                           F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    same = F.col("_bucket") == F.col("_b")
    for k, group in enumerate(groups):
        same = same & F.col(group).eqNullSafe(F.col(f"_g{k}"))
    placed = rows.withColumn(name, F.row_number().over(Window.partitionBy(*groups, "_bucket").orderBy(*order)) - 1)
    return (placed.join(starts, same).withColumn(name, F.col(name) + F.col("_start"))
            .drop("_bucket", "_b", "_start", *(f"_g{k}" for k in range(len(groups)))))


def interleave(rows: DataFrame, shards: int, source: str = "source", seed: int = 1) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot``, the row's place in its shard (gapless from 0).

    Shards differ by one row at most, and so does each source's share of them,
    give or take rounding. Null is a source of its own. The order depends on
    the rows and ``seed`` alone; rows equal in every column may change places
    with each other. An empty table gives an empty result.
    """
    columns = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    keyed = with_row_key(rows.select(*(F.col(f"`{c}`") for c in columns)))
    sizes = keyed.groupBy(F.col(source).alias("_source")).agg(F.count("*").alias("_rows"))
    total = sizes.agg(F.sum("_rows")).first()[0] or 0
    buckets = -(-total // BUCKET_ROWS) or 1
    shuffled = keyed.withColumn("_order", F.xxhash64(F.lit(seed), "_row_a", "_row_b"))
    within = ranked(shuffled, [source], F.pmod(F.shiftright("_order", 20), F.lit(buckets)), ["_order", "_row_a"], "_rank")
    spread = within.join(F.broadcast(sizes), F.col(source).eqNullSafe(F.col("_source")))
    spread = spread.withColumn("_part", (F.col("_rank") + 0.5) / F.col("_rows"))
    placed = ranked(spread, [], F.floor(F.col("_part") * buckets), ["_part", "_source", "_order"], "_place")
    shard = F.floor(F.col("_place") * shards / F.lit(total))
    first = F.ceil(shard * F.lit(total) / shards)
    return placed.select(*(F.col(f"`{c}`") for c in columns), shard.cast("int").alias("shard"),
                         (F.col("_place") - first).cast("long").alias("slot"))
