"""Keyed merges: first-wins inserts, last-wins upserts, saves by id.

Plain Parquet tables have no MERGE, so a merge produces the table's next
version: rows of the target without a match, plus the incoming rows. Keys
match null-safely. Every step is a hash aggregate (partial before the
shuffle, so a hot key is combined map-side) or a hash join on the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def first_per_key(rows: DataFrame, keys: Sequence[str], order: Sequence[str],
                  values: Sequence[str]) -> DataFrame:
    """The values of the first row of every key by ``order``."""
    picked = F.min_by(F.struct(*values, *order), F.struct(*order))
    return rows.groupBy(*keys).agg(picked.alias("_r")).select(
        *keys, *[F.col(f"_r.{c}").alias(c) for c in list(values) + [o for o in order if o not in values]])


def last_per_key(rows: DataFrame, keys: Sequence[str], order: Sequence[str],
                 values: Sequence[str]) -> DataFrame:
    """The values of the last row of every key by ``order``."""
    picked = F.max_by(F.struct(*values), F.struct(*order))
    return rows.groupBy(*keys).agg(picked.alias("_r")).select(
        *keys, *[F.col(f"_r.{c}").alias(c) for c in values])


def new_keys(target: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key the target lacks (an anti join on the key)."""
    return rows.join(target.select(*keys), _null_safe(rows, target, keys), "left_anti")


def insert_absent(target: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The target plus the rows whose key it lacks; existing rows unchanged."""
    return target.unionByName(new_keys(target, rows, keys).select(*target.columns))


def upsert(target: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The target with every matching row replaced and new keys inserted.

    ``rows`` must hold at most one row per key (see ``last_per_key``).
    Re-applying the same rows gives the same table.
    """
    kept = target.join(rows.select(*keys), _null_safe(target, rows, keys), "left_anti")
    return kept.unionByName(rows.select(*target.columns))


def merge_columns(target: DataFrame, rows: DataFrame, keys: Sequence[str],
                  columns: Sequence[str]) -> DataFrame:
    """Upsert that sets only ``columns``; other target columns survive.

    A full outer join on the key: matched rows take the incoming values of
    ``columns`` and keep the rest, new keys get nulls elsewhere.
    """
    t, r = target.alias("t"), rows.alias("r")
    joined = t.join(r, _null_safe(t, r, keys), "full_outer")
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.coalesce(F.col(f"t.{c}"), F.col(f"r.{c}")).alias(c))
        elif c in columns:
            out.append(F.when(_any_present(keys, "r"), F.col(f"r.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            out.append(F.col(f"t.{c}").alias(c))
    return joined.select(*out)


def _any_present(keys: Sequence[str], alias: str) -> Column:
    cond = None
    for k in keys:
        c = F.col(f"{alias}.{k}").isNotNull()
        cond = c if cond is None else cond | c
    return cond
