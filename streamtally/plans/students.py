"""Queries over the wide-column student table (column families as structs)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.operators import merge
from streamtally.session import join_path, new_run_dir
from streamtally.sources.tables import read_table


def flatten_families(students: DataFrame) -> DataFrame:
    """Family-qualified columns as plain ones; a null family gives nulls."""
    return students.select("id_card_num", F.col("column2.Age").alias("age"),
                           F.col("column1.Name").alias("name"),
                           F.col("column1.identy_num").alias("identy_num"))


def to_families(flat: DataFrame) -> DataFrame:
    """Plain columns packed back into their column families."""
    return flat.select("id_card_num",
                       F.struct(F.col("name").alias("Name"), F.col("identy_num").alias("identy_num"))
                       .alias("column1"),
                       F.struct(F.col("age").alias("Age")).alias("column2"))


def student_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The student table with its column families flattened."""
    return flatten_families(read_table(spark, data_dir, "students"))


def upsert_students(students: DataFrame, writes: DataFrame) -> DataFrame:
    """The flattened table after applying row writes by row key.

    Writes apply in (written_at, write_id) order and each sets all three
    fields, so the last write per row decides them; ``max_by`` picks it with
    a partial aggregate, so a row written very often costs one row per task.
    Applying the same writes again gives the same table.
    """
    last = merge.last_per_key(writes, ["id_card_num"], ["written_at", "write_id"],
                              ["name", "age", "identy_num"])
    flat = flatten_families(students).select("id_card_num", "name", "age", "identy_num")
    return merge.upsert(flat, last.select("id_card_num", "name", "age", "identy_num"), ["id_card_num"])


def student_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row writes applied to the student table, written with its column families and read back flattened."""
    rows = upsert_students(read_table(spark, data_dir, "students"), read_table(spark, data_dir, "student_writes"))
    return (flatten_families(_written(spark, to_families(rows), "students"))
            .select("id_card_num", "name", "age", "identy_num"))


def student_versions(students: DataFrame, writes: DataFrame) -> DataFrame:
    """Every version of each row, with the time from which and until which it was valid.

    The stored row comes first and has no start. Of several writes to a row at
    the same time the one with the greatest ``write_id`` stands, and a write that
    changes nothing opens no version. A family without any value is null.
    """
    fields = ["name", "age", "identy_num"]
    stored = flatten_families(students).select("id_card_num", F.lit(None).cast("timestamp").alias("valid_from"), *fields)
    written = merge.last_per_key(writes, ["id_card_num", "written_at"], ["write_id"], fields).select(
        "id_card_num", F.col("written_at").alias("valid_from"), *fields)
    history = Window.partitionBy("id_card_num").orderBy(F.col("valid_from").asc_nulls_first())
    values = F.struct(*fields)
    versions = (stored.unionByName(written).withColumn("_before", F.lag(values).over(history))
                .where(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(values))
                .withColumn("valid_to", F.lead("valid_from").over(history)))
    return versions.select(
        "id_card_num", "valid_from", "valid_to",
        F.when(F.coalesce("name", "identy_num").isNotNull(), F.struct(F.col("name").alias("Name"), "identy_num")).alias("column1"),
        F.when(F.col("age").isNotNull(), F.struct(F.col("age").alias("Age"))).alias("column2"))


def student_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All versions of the student rows, written to a table with the column families and read back."""
    return _written(spark, student_versions(read_table(spark, data_dir, "students"),
                                            read_table(spark, data_dir, "student_writes")), "student-history")


def _written(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    path = join_path(new_run_dir(spark, name), "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


# SQL statement of the result (DuckDB dialect) for the student table queries.
STUDENT_SCAN_SQL = """
SELECT id_card_num, column2.Age AS age, column1.Name AS name, column1.identy_num AS identy_num FROM students
"""

STUDENT_UPSERT_SQL = """
WITH last AS (
  SELECT id_card_num, name, age, identy_num FROM (
    SELECT *, row_number() OVER (PARTITION BY id_card_num ORDER BY written_at DESC, write_id DESC) AS rn
    FROM student_writes) WHERE rn = 1)
SELECT s.id_card_num, s.column1.Name AS name, s.column2.Age AS age, s.column1.identy_num AS identy_num
FROM students s WHERE s.id_card_num NOT IN (SELECT id_card_num FROM last)
UNION ALL
SELECT id_card_num, name, age, identy_num FROM last
"""
