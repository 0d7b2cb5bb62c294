"""Reading the document tables and keeping intermediate results."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.session import new_run_dir

#: A table of more rows than this is joined by a shuffle.
MOST_BROADCAST = 1_000_000


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet")


def texts(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone, with a null text read as empty."""
    return documents.select(
        documents["doc_id"].cast("long").alias("doc_id"),
        F.coalesce(documents["text"], F.lit("")).alias("text"),
    )


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    This cuts the lineage: work that several later steps read is not repeated,
    and survives the loss of any executor.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def few(rows: DataFrame) -> DataFrame:
    """``rows`` worked out once, and broadcast if there are few."""
    rows = written(rows, "few-rows")
    return F.broadcast(rows) if rows.count() <= MOST_BROADCAST else rows


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out only once however often it is used."""
    return F.get(F.transform(F.array(value), lambda v: use(v)), F.lit(0))
