"""Counting operators: per-batch counts, running totals, snapshots, windows.

All counts are built from per-(batch, key) partial aggregates, so a hot key
is combined map-side before any shuffle, and the running forms work on one
row per batch and key rather than on raw records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def batch_counts(rows: DataFrame, keys: Sequence[str], batch_col: str = "batch_id",
                 count_col: str = "n") -> DataFrame:
    """Rows per batch and key (null keys form their own group)."""
    return rows.groupBy(batch_col, *keys).agg(F.count(F.lit(1)).alias(count_col))


def running_changelog(counts: DataFrame, keys: Sequence[str], batch_col: str = "batch_id",
                      count_col: str = "n", total_col: str = "times",
                      prior: DataFrame | None = None, prior_col: str | None = None) -> DataFrame:
    """For each batch and key present in it, the key's total up to that batch.

    ``counts`` holds one row per batch and key. ``prior`` optionally holds
    totals carried in from earlier input (one row per key, column
    ``prior_col``), as when a stream resumes from stored state. Keys match
    null-safely. Silent keys emit nothing.
    """
    w = (Window.partitionBy(*keys).orderBy(batch_col)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = counts.withColumn(total_col, F.sum(count_col).over(w).cast("bigint"))
    if prior is not None:
        cond = [out[k].eqNullSafe(prior[k]) for k in keys]
        out = (out.join(prior, cond, "left")
               .select(*[out[c] for c in out.columns], prior[prior_col].alias("_prior"))
               .withColumn(total_col, F.col(total_col) + F.coalesce(F.col("_prior"), F.lit(0)))
               .drop("_prior"))
    return out.select(batch_col, *keys, total_col)


def running_snapshot(changelog: DataFrame, batches: DataFrame, keys: Sequence[str],
                     batch_col: str = "batch_id", total_col: str = "times") -> DataFrame:
    """After every batch in ``batches``, the total of every key seen so far.

    A changelog row holds from its batch until the key's next change. Each
    batch gets a dense index (the batch list grows with the time span, not
    with the data); a row is expanded over the indexes it holds for with
    ``sequence`` and joined back on the index, an equi-join, so no range or
    cross join is needed.

    A few short rows make very many, and these are never shuffled: the batch
    list is sent to them, and the keys are dealt over twice the shuffle partitions
    (at the same number, Spark would keep the few partitions of the changelog).
    """
    parts = 2 * int(changelog.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    indexed = (batches.select(batch_col).distinct()
               .withColumn("_idx", F.row_number().over(Window.orderBy(batch_col)) - 1)
               .withColumn("_nb", F.count(F.lit(1)).over(Window.partitionBy(F.lit(1)))))
    located = changelog.join(F.broadcast(indexed), batch_col, "inner").repartition(parts, *keys)
    w = Window.partitionBy(*keys).orderBy(batch_col)
    spans = located.withColumn("_next", F.lead("_idx").over(w))
    expanded = spans.select(
        *keys, total_col,
        F.explode(F.sequence(F.col("_idx"), F.coalesce(F.col("_next"), F.col("_nb")) - 1)).alias("_idx"))
    return (expanded.join(F.broadcast(indexed.select(batch_col, "_idx")), "_idx", "inner")
            .select(batch_col, *keys, total_col))


def window_counts(rows: DataFrame, ts_col: str, keys: Sequence[str], length: str,
                  slide: str | None = None, count_col: str = "n") -> DataFrame:
    """Counts per time window and key; sliding when ``slide`` is given.

    Windows are aligned to the epoch: [s, s + length) for every start s that
    is a multiple of ``slide``. Each row lands in length/slide windows.
    """
    win = F.window(ts_col, length, slide) if slide else F.window(ts_col, length)
    return (rows.groupBy(win.alias("w"), *keys).agg(F.count(F.lit(1)).alias(count_col))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    *keys, count_col))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows by ``order`` with their rank 1..k.

    The limit is planned as a per-partition top-k merged in one task, so only
    k rows per partition move.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first k rows of every group by ``order``, ranked 1..k.

    A ``row_number() <= k`` filter is planned with a group limit that keeps
    only k rows per group on each side of the shuffle.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
            .where(F.col(rank_col) <= k))
