"""Runs that each take in what has arrived on the log topic since the last one.

A run's folder keeps the next offset of every topic partition after each run.  Before
a run reads anything, it notes where it will stop, so a run that failed is repeated over
the same records.  Positions are saved last, after everything else is written.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MARKS = "topic string, partition int, next_offset bigint"

Marks = dict[tuple[str, int], int]


class Run(NamedTuple):
    number: int
    records: DataFrame
    ends: Marks


def _read(spark: SparkSession, path: str, run: int) -> Marks:
    rows = spark.read.schema(f"{MARKS}, run int").parquet(path).where(F.col("run") == run)
    return {(r["topic"], r["partition"]): r["next_offset"] for r in rows.collect()}  # one row for each topic partition


def _write(spark: SparkSession, path: str, run: int, marks: Marks) -> None:
    """Write the marks of a run unless it has some."""
    spark.createDataFrame([(*k, n) for k, n in marks.items()], MARKS).coalesce(1).write.mode("ignore").parquet(f"{path}/run={run}")


def _any(conditions: list[Column]) -> Column:
    return reduce(Column.__or__, conditions, F.lit(False))


def start_run(records: DataFrame, folder: str, first: Marks | None = None) -> Run:
    """The next run of ``folder``: the records from its saved positions to the end of the log as it is now.

    The first run starts at ``first``, and partitions without a position are read from their start.
    The conditions are plain comparisons, one for each topic partition, and reach the scan.
    """
    spark, saved = records.sparkSession, f"{folder}/positions"
    _write(spark, saved, 0, first or {})
    number = 1 + (spark.read.schema(f"{MARKS}, run int").parquet(saved).agg(F.max("run")).first()[0] or 0)
    starts = _read(spark, saved, number - 1)
    at = {k: (F.col("topic") == k[0]) & (F.col("partition") == k[1]) for k in starts}
    unread = records.where(~_any([at[k] & (F.col("offset") < n) for k, n in starts.items()]))
    found = unread.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset")).collect()
    _write(spark, f"{folder}/planned", number, {(r["topic"], r["partition"]): r["next_offset"] for r in found})
    ends = _read(spark, f"{folder}/planned", number)
    taken = [(F.col("topic") == t) & (F.col("partition") == p) & (F.col("offset") >= starts.get((t, p), 0)) & (F.col("offset") < n) for (t, p), n in ends.items()]
    return Run(number, records.where(_any(taken)), starts | ends)


def finish_run(spark: SparkSession, run: Run, folder: str) -> None:
    """Save the positions after ``run``; call it when all its results are written."""
    _write(spark, f"{folder}/positions", run.number, run.ends)


def saved_marks(spark: SparkSession, folder: str) -> DataFrame:
    """The positions after the last finished run."""
    marks = spark.read.schema(f"{MARKS}, run int").parquet(f"{folder}/positions")
    return marks.join(F.broadcast(marks.agg(F.max("run").alias("run"))), "run").drop("run")
