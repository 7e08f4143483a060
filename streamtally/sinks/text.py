"""Text archive: one line per record, one folder per arrival batch.

A line holds ``topic<TAB>partition<TAB>offset<TAB>value`` with backslash,
tab, line feed and carriage return escaped in the value, so any value,
including multi-line ones, reads back unchanged. Folders are
``epoch=<e>/batch_id=<b>``: every micro-batch writes (and on replay
rewrites) only its own epoch folder, so no batch overwrites another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def escape_line(value: Column) -> Column:
    out = F.replace(value, F.lit("\\"), F.lit("\\\\"))
    for raw, esc in (("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r")):
        out = F.replace(out, F.lit(raw), F.lit(esc))
    return out


def unescape_line(text: Column) -> Column:
    """Inverse of ``escape_line``. Splitting at escaped backslashes first
    leaves pieces in which every backslash starts a tab, line-feed or
    carriage-return escape."""
    def unescape_piece(piece: Column) -> Column:
        for raw, esc in (("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r")):
            piece = F.replace(piece, F.lit(esc), F.lit(raw))
        return piece
    pieces = F.split(text, r"\\\\", -1)
    return F.array_join(F.transform(pieces, unescape_piece), "\\")


def write_archive(records: DataFrame, path: str, epoch: int) -> None:
    """Write records (batch_id, topic, partition, offset, value) as lines."""
    line = F.concat_ws("\t", F.col("topic"), F.col("partition").cast("string"),
                       F.col("offset").cast("string"), escape_line(F.col("value")))
    (records.select("batch_id", line.alias("value"))
     .write.mode("overwrite").partitionBy("batch_id").text(f"{path.rstrip('/')}/epoch={int(epoch)}"))


def decode_archive(lines: DataFrame) -> DataFrame:
    """Archive lines (with batch_id from their folder) as records."""
    parts = F.split(F.col("value"), "\t", 4)
    return lines.select(F.col("batch_id").cast("bigint").alias("batch_id"), parts[0].alias("topic"),
                        parts[1].cast("int").alias("partition"), parts[2].cast("bigint").alias("offset"),
                        unescape_line(parts[3]).alias("value"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    return decode_archive(spark.read.text(path))
