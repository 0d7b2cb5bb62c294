"""Stored tables that each run brings up to date with the records that are new on the log topic.

* ``append_new_launches`` adds facts of device-days that the table lacks and leaves stored ones alone.
* ``take_in`` keeps three tables right whatever arrives late: the first launch of each
  device and day, the first launch ever of each user, and the launches per day.  It rewrites only
  the days that new records change.

Both can be repeated after a failure at any point.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.operators import activity as A
from shopmetrics.operators import facts as FT
from shopmetrics.operators import logs as L
from shopmetrics.operators import runs as R
from shopmetrics.plans.logs import LAUNCHES_SQL
from shopmetrics.session import run_scope, shared_dir
from shopmetrics.sources.tables import FACT_COLUMNS, FACT_SCHEMA, read_fact_table, read_log_records, read_table

CHANGES = "dt string, added bigint, replaced bigint, facts bigint, run int"
USER_ORDER = ["dt", "ts", "mid", "ar", "ch", "vc"]


def append_new_launches(records: DataFrame, folder: str, first: R.Marks | None = None, stored: DataFrame | None = None) -> DataFrame:
    """Append first launches among the new records for device-days the table lacks; returns the appended facts.

    The table starts with the facts ``stored``, and the first run at the positions ``first``.  Each run
    writes to its own part of a day, so that repeating it replaces what it left unfinished.
    """
    spark = records.sparkSession
    shared_dir(spark)
    start = stored if stored is not None else spark.createDataFrame([], FACT_SCHEMA)
    start.select(*FACT_COLUMNS, F.lit(0).alias("run")).hint("rebalance", "dt").write.mode("ignore").partitionBy("dt", "run").parquet(f"{folder}/facts")
    run = R.start_run(records, folder, first)
    facts = A.first_launch(L.launches(run.records)).checkpoint()
    known = facts_by_run(spark, folder).where(F.col("dt").isin(FT.days_of(facts)) & (F.col("run") < run.number))
    new = FT.unseen_facts(facts, known).checkpoint()
    placed = new.withColumn("run", F.lit(run.number)).hint("rebalance", "dt")
    placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dt", "run").parquet(f"{folder}/facts")
    R.finish_run(spark, run, folder)
    return new


def facts_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """The table of ``append_new_launches``, each fact with the number of the run that appended it."""
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FACT_SCHEMA)
    return spark.read.schema(f"{columns}, run int").parquet(f"{folder}/facts").select(*FACT_COLUMNS, "run")


# ---------------------------------------------------------------- maintained tables


def take_in(records: DataFrame, folder: str) -> DataFrame:
    """Bring the tables in ``folder`` up to date; returns ``dt, added, replaced, facts, run`` for each day whose facts changed."""
    spark = records.sparkSession
    shared_dir(spark)
    none = spark.createDataFrame([], FACT_SCHEMA)
    for table in ("facts", "users"):
        none.write.mode("ignore").partitionBy("dt").parquet(f"{folder}/{table}")
    run = R.start_run(records, folder)
    if not run.records.take(1) and run.number > 1:
        return spark.createDataFrame([], CHANGES)
    launches = L.project_launches(run.records).checkpoint()
    launches.groupBy("dt").agg(F.count("*").alias("launches")).coalesce(1).write.mode("overwrite").parquet(f"{folder}/launches/run={run.number}")

    merged = FT.first_of(launches, read_fact_table(spark, f"{folder}/facts").where(F.col("dt").isin(FT.days_of(launches))), ["dt", "mid"], ["ts", "uid", "ar", "ch", "vc"]).checkpoint()
    added = F.count_if(F.col("before").isNull())
    replaced = F.count_if(F.col("before").isNotNull() & ~F.col("fact").eqNullSafe(F.col("before")))
    changes = merged.groupBy("fact.dt").agg(added.alias("added"), replaced.alias("replaced"), F.count("*").alias("facts"))
    changes.where("added + replaced > 0").coalesce(1).write.mode("ignore").parquet(f"{folder}/changes/run={run.number}")
    changes = spark.read.schema(CHANGES).parquet(f"{folder}/changes").where(F.col("run") == run.number)
    FT.write_facts(merged.select("fact.*").where(F.col("dt").isin(FT.days_of(changes))), f"{folder}/facts")

    _merge_users(launches, f"{folder}/users")
    R.finish_run(spark, run, folder)
    return changes


def take_in_history(history: DataFrame, folder: str) -> None:
    """Let facts from before the logs count for the first launches of users; only the first call reads them."""
    spark, mark = history.sparkSession, f"{folder}/history"
    spark.createDataFrame([], "facts bigint").write.mode("ignore").parquet(mark)
    if not spark.read.schema("facts bigint").parquet(mark).take(1):
        _merge_users(history, f"{folder}/users")
        history.agg(F.count("*").alias("facts")).write.mode("append").parquet(mark)


def _merge_users(rows: DataFrame, path: str) -> None:
    """Keep the first launch of each user in ``path``, partitioned by its day."""
    spark, stored = rows.sparkSession, read_fact_table(rows.sparkSession, path)
    firsts = FT.first_of(rows.where(F.col("uid").isNotNull()), stored.limit(0), ["uid"], USER_ORDER).select("fact.*").checkpoint()
    known = stored.join(firsts.select("uid"), "uid", "left_semi").select(*FACT_COLUMNS)
    moved = FT.first_of(firsts, known, ["uid"], USER_ORDER).where(~F.col("fact").eqNullSafe(F.col("before"))).checkpoint()
    days = FT.days_of(moved.select(F.explode(F.array("fact.dt", "before.dt")).alias("dt")).where("dt is not null"))
    stay = stored.where(F.col("dt").isin(days)).join(moved.select("fact.uid"), "uid", "left_anti").select(*FACT_COLUMNS)
    after = stay.union(moved.select("fact.*")).checkpoint()
    FT.write_facts(after, path)
    emptied = sorted(set(days) - set(FT.days_of(after)))
    if emptied:
        FT.clear_days(spark, path, emptied)


def current_tables(spark: SparkSession, data_dir: str) -> str:
    """The folder of this application's tables for the logs of ``data_dir``, after taking in what is new there.

    The first call parses all logs, later ones only new records.
    """
    folder = f"{shared_dir(spark)}/shopmetrics/tables/{run_scope(spark)}-{hashlib.sha256(data_dir.encode()).hexdigest()[:16]}"
    take_in(read_log_records(spark, data_dir), folder)
    return folder


def current_users(spark: SparkSession, data_dir: str) -> str:
    """``current_tables`` with the facts stored before the logs in the table of users."""
    folder = current_tables(spark, data_dir)
    take_in_history(read_table(spark, data_dir, "dau_history"), folder)
    return folder


def user_first_launch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's first launch ever, with the channel and area where they were won."""
    users = read_fact_table(spark, f"{current_users(spark, data_dir)}/users")
    return users.select("uid", "dt", "mid", "ar", "ch", "vc", "ts")


# Reference SQL (DuckDB).

USER_FIRST_LAUNCH_SQL = LAUNCHES_SQL + """, every AS (
  SELECT uid, dt, mid, ar, ch, vc, ts FROM launches UNION ALL SELECT uid, dt, mid, ar, ch, vc, ts FROM dau_history
)
SELECT uid, dt, mid, ar, ch, vc, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY uid ORDER BY dt, ts, mid NULLS LAST, ar NULLS LAST, ch NULLS LAST, vc NULLS LAST) AS rn
  FROM every WHERE uid IS NOT NULL) WHERE rn = 1"""
