"""Keep each delivered record once, however late or often it is delivered.

Identical deliveries of a record share its arrival time.  A micro-batch is
therefore compared only with what is stored for its own arrival days, and no
record is dropped for coming late.  Tables are partitioned by arrival day
first and by micro-batch last: a batch that runs again after a failure
replaces its own output.  A table and its query's checkpoint belong together.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.operators.logs import RECORD_KEY, with_ingest_day


def create_table(spark: SparkSession, path: str, schema: str) -> None:
    """Make sure that the table's folder is there, so that the first batch can read it."""
    spark.createDataFrame([], schema).write.mode("append").partitionBy("ingest_dt").parquet(path)


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(f"{schema}, batch bigint").parquet(path)


def replace_batch(rows: DataFrame, batch_id: int, by: list[str]):
    """A writer for a micro-batch's part of a table that is partitioned by the columns ``by``."""
    writer = rows.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
    return writer.option("partitionOverwriteMode", "dynamic").partitionBy(*by, "batch")


def store_new(
    path: str,
    schema: str,
    by: list[str],
    parse: Callable[[DataFrame], DataFrame],
    then: Callable[[DataFrame, int], None] | None = None,
):
    """A ``foreachBatch`` function that appends the records that no earlier batch has stored.

    ``parse`` turns the batch's log records into rows of the table, with their
    key and ``ingest_dt``.  The arrival days come from the records themselves,
    so that each is parsed once and no parsed text is kept in memory.  ``then``
    gets what was stored.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        days = [r[0] for r in with_ingest_day(batch).select("ingest_dt").distinct().collect()]  # one row for each arrival day
        stored = read_table(spark, path, schema).where(F.col("ingest_dt").isin(days))
        earlier = stored.where(F.col("batch") < batch_id).select(*RECORD_KEY)
        # Copies meet before any are compared: sorting each input split first would drop next to nothing.
        once = parse(batch).repartition(*RECORD_KEY).dropDuplicates(RECORD_KEY)
        replace_batch(once.join(earlier, RECORD_KEY, "left_anti"), batch_id, by).parquet(path)
        if then:
            now = read_table(spark, path, schema).where(F.col("ingest_dt").isin(days) & (F.col("batch") == batch_id))
            then(now.drop("batch"), batch_id)

    return store
