"""Relational sinks over JDBC: append, insert-if-absent and upsert.

Rows are written in parallel by Spark's JDBC writer (one connection per
partition, batched inserts). Keyed merges stage the micro-batch in a table of
its own and then run one MERGE statement in the database, so the database
does the matching and a replayed batch merges to the same result.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                batch_size: int = 1000, num_partitions: int | None = None) -> None:
    """Insert every row (at-least-once on replay)."""
    writer = df.write.mode("append").option("batchsize", str(batch_size))
    if num_partitions:
        writer = writer.option("numPartitions", str(num_partitions))
    writer.jdbc(url, table, properties=properties or {})


def merge_statement(target: str, staging: str, keys: Sequence[str], columns: Sequence[str],
                    update: bool = True) -> str:
    """A standard MERGE of ``staging`` into ``target`` on ``keys``.

    With ``update`` matched rows take the staged values (upsert); without it
    only absent keys are inserted (first record wins).
    """
    on = " AND ".join(f"(t.{k} = s.{k} OR (t.{k} IS NULL AND s.{k} IS NULL))" for k in keys)
    others = [c for c in columns if c not in keys]
    sets = ", ".join(f"{c} = s.{c}" for c in others)
    cols = ", ".join(columns)
    vals = ", ".join(f"s.{c}" for c in columns)
    text = f"MERGE INTO {target} t USING {staging} s ON {on} "
    if update and others:
        text += f"WHEN MATCHED THEN UPDATE SET {sets} "
    return text + f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({vals})"


def duplicate_key_statement(target: str, staging: str, keys: Sequence[str], columns: Sequence[str],
                            update: bool = True) -> str:
    """The same merge for MySQL, which has no MERGE; ``keys`` must be a unique key of ``target``."""
    others = [c for c in columns if c not in keys]
    changes = [f"{c} = s.{c}" for c in others] if update and others else [f"{keys[0]} = {target}.{keys[0]}"]
    return (f"INSERT INTO {target} ({', '.join(columns)}) SELECT {', '.join(f's.{c}' for c in columns)} "
            f"FROM {staging} s ON DUPLICATE KEY UPDATE {', '.join(changes)}")


def _execute(df: DataFrame, url: str, statement: str, properties: dict[str, str]) -> None:
    jvm = df.sparkSession.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.createStatement().executeUpdate(statement)
    finally:
        conn.close()


def jdbc_merge(df: DataFrame, url: str, table: str, keys: Sequence[str],
               properties: dict[str, str] | None = None, update: bool = True,
               column_types: str | None = None) -> None:
    """Stage ``df`` (one row per key) and merge it into ``table``.

    ``update=True`` is an upsert (the stored value is replaced, not added to);
    ``update=False`` inserts only keys the table lacks. The staging table is
    made for this call under a fresh name and dropped after the merge.
    """
    props = dict(properties or {})
    staging = f"{table}_stage_{uuid.uuid4().hex[:12]}"
    writer = df.write.mode("errorifexists")
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, staging, properties=props)
    try:
        statement = duplicate_key_statement if url.startswith("jdbc:mysql:") else merge_statement
        _execute(df, url, statement(table, staging, keys, df.columns, update), props)
    finally:
        _execute(df, url, f"DROP TABLE {staging}", props)
