"""Relational sources: JDBC tables read in parallel ranges of a key.

``id_ranges`` splits a numeric column's range into strides the way Spark's
JDBC source does: the first range also takes everything below, the last
everything above and the nulls, so no row is lost or read twice however the
range is divided.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def id_ranges(lower: int, upper: int, num_partitions: int) -> list[tuple[int | None, int | None]]:
    """Half-open [lo, hi) strides covering everything; None means unbounded."""
    num_partitions = max(1, min(num_partitions, max(1, upper - lower)))
    if num_partitions == 1:
        return [(None, None)]
    stride = (upper - lower) // num_partitions
    bounds = [lower + i * stride for i in range(1, num_partitions)]
    edges = [None, *bounds, None]
    return list(zip(edges[:-1], edges[1:]))


def range_predicate(column: Column, lo: int | None, hi: int | None) -> Column:
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (column >= F.lit(lo))
    if hi is not None:
        cond = cond & (column < F.lit(hi))
    if hi is None:
        cond = cond | column.isNull()
    return cond


def range_predicates_sql(column: str, lower: int, upper: int, num_partitions: int) -> list[str]:
    """The same strides as SQL predicates, for ``spark.read.jdbc(predicates=...)``."""
    out = []
    for lo, hi in id_ranges(lower, upper, num_partitions):
        parts = []
        if lo is not None:
            parts.append(f"{column} >= {lo}")
        if hi is not None:
            parts.append(f"{column} < {hi}")
        text = " AND ".join(parts) or "1=1"
        if hi is None:
            text = f"({text}) OR {column} IS NULL"
        out.append(text)
    return out


def jdbc_table(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
               num_partitions: int, properties: dict[str, str] | None = None,
               fetch_size: int = 10_000) -> DataFrame:
    """Read a JDBC table in ``num_partitions`` parallel ranges of ``column``."""
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    return spark.read.jdbc(url, table, predicates=range_predicates_sql(column, lower, upper, num_partitions),
                           properties=props)


def id_range_scan(df: DataFrame, column: str, num_partitions: int) -> DataFrame:
    """Read a table once and deal its rows into ranges of ``column``, one per partition.

    Spark samples the column for the bounds, so ranges hold about equally many
    rows even where ids have gaps.
    """
    return df.repartitionByRange(num_partitions, column)
