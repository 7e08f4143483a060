"""SQL over registered result tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from streamtally.sources.tables import read_table

# A default question over the registered tables: per sex, the registered
# persons, how many have a stored name total, and the sum of those totals.
PERSON_TOTALS_SQL = """
SELECT r.sex,
       count(*) AS persons,
       count(t.name) AS with_total,
       coalesce(sum(t.total), 0) AS total
FROM person_registry r
LEFT JOIN name_totals t ON r.name = t.name
GROUP BY r.sex
"""

VIEWS = ("alert_log", "person_registry", "name_totals")


def query(spark: SparkSession, text: str, views: Mapping[str, DataFrame],
          args: Mapping[str, object] | None = None) -> DataFrame:
    """Register ``views`` and run ``text`` with named parameters ``args``.

    Values are bound as parameters (``:name`` markers), never pasted into the
    text, so names such as O'Neil need no quoting.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text, args=dict(args) if args else None)


def adhoc_sql(spark: SparkSession, data_dir: str, text: str = PERSON_TOTALS_SQL,
              args: Mapping[str, object] | None = None) -> DataFrame:
    """A caller's SQL over the alert log, person registry and name totals."""
    views = {name: read_table(spark, data_dir, name) for name in VIEWS}
    return query(spark, text, views, args)


def preview(df: DataFrame, rows: int = 20, order: list[str] | None = None) -> DataFrame:
    """The first rows of a table; repeatable when ``order`` is given."""
    if order:
        df = df.orderBy(*order)
    return df.limit(rows)


def query_each_batch(text: str, view: str, sink: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that registers each micro-batch as ``view``
    and passes the result of ``text`` over it to ``sink``."""
    def process(batch: DataFrame, epoch: int) -> None:
        batch.createOrReplaceTempView(view)
        sink(batch.sparkSession.sql(text), epoch)
    return process


def console_preview(stream: DataFrame, rows: int = 10, checkpoint: str | None = None):
    """Print up to ``rows`` records of every micro-batch (for a quick look)."""
    writer = stream.writeStream.format("console").option("numRows", str(rows)).option("truncate", "false")
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.start()
