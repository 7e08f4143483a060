"""Declared schemas and readers for the workload's Parquet tables.

Schemas are fixed in code and applied on read, so a stream over the same
folder sees the same types and a scan reads only the columns a query uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from streamtally.session import join_path

S, I, L, TS = T.StringType(), T.IntegerType(), T.LongType(), T.TimestampType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "alert_messages": _schema(("topic", S), ("partition", I), ("offset", L), ("key", S),
                              ("value", S), ("create_time", TS), ("append_time", TS)),
    "person_lines": _schema(("line_no", L), ("received_at", TS), ("source", S), ("line", S)),
    "person_registry": _schema(("name", S), ("sex", S), ("age", I)),
    "name_totals": _schema(("name", S), ("total", I)),
    "tenant_files": _schema(("path", S), ("modified_at", TS), ("body", S)),
    "routed_messages": _schema(("msg_id", L), ("sent_at", TS), ("exchange", S),
                               ("routing_key", S), ("body", S)),
    "queue_reads": _schema(("read_id", L), ("queue", S), ("msg_id", L), ("consumer", S), ("read_at", TS)),
    "bindings": _schema(("exchange", S), ("kind", S), ("pattern", S), ("queue", S)),
    "alert_log": _schema(("id", L), ("tid", S), ("mid", S), ("did", S), ("times", I),
                         ("create_at", S), ("update_at", S)),
    "alert_posts": _schema(("post_id", L), ("posted_at", TS), ("body", S)),
    "students": T.StructType([
        T.StructField("id_card_num", L),
        T.StructField("column1", _schema(("Name", S), ("identy_num", S))),
        T.StructField("column2", _schema(("Age", I))),
    ]),
    "student_writes": _schema(("write_id", L), ("written_at", TS), ("id_card_num", L),
                              ("name", S), ("age", I), ("identy_num", S)),
}


def table_path(data_dir: str, name: str) -> str:
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
