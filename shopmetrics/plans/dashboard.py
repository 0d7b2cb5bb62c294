"""Dashboard panels: totals, the hourly panel and the metric tiles.

All read stored tables, after bringing them up to date with the newest records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.functions import time as TM
from shopmetrics.operators import activity as A
from shopmetrics.plans.logs import LAUNCHES_SQL
from shopmetrics.plans.upkeep import current_tables, current_users
from shopmetrics.sources.tables import read_fact_table

DEFAULT_DAY = "2026-06-02"
METRICS = [("launch", "Launches"), ("dau", "Daily active devices"), ("user", "New users")]


def _per_day(spark: SparkSession, folder: str, days: list[str]) -> DataFrame:
    """``id, dt, value``: launches, active devices and new users of some days, from stored tables."""
    kept = F.col("dt").isin(days)
    launches = spark.read.schema("dt string, launches bigint").parquet(f"{folder}/launches").where(kept)
    counts = [launches.groupBy("dt").agg(F.sum("launches").alias("value")).select(F.lit("launch").alias("id"), "dt", "value")]
    for name, table in (("dau", "facts"), ("user", "users")):
        rows = read_fact_table(spark, f"{folder}/{table}").where(kept)
        counts.append(rows.groupBy("dt").agg(F.count("*").alias("value")).select(F.lit(name).alias("id"), "dt", "value"))
    return counts[0].union(counts[1]).union(counts[2])


def _metrics(spark: SparkSession, data_dir: str, d: str) -> DataFrame:
    """``id, name, today, yesterday`` for each metric, 0 for days without data."""
    y = TM.day_before(TM.check_date(d))
    names = spark.createDataFrame(METRICS, "id string, name string")
    of_day = [F.coalesce(F.sum(F.when(F.col("dt") == day, F.col("value"))), F.lit(0)).alias(label) for day, label in ((d, "today"), (y, "yesterday"))]
    return names.join(_per_day(spark, current_users(spark, data_dir), [d, y]), "id", "left").groupBy("id", "name").agg(*of_day)


def dashboard_totals(spark: SparkSession, data_dir: str, d: str = DEFAULT_DAY) -> DataFrame:
    """Two metric rows for a day: daily active devices, then new users."""
    return _metrics(spark, data_dir, d).where("id <> 'launch'").select("id", "name", F.col("today").alias("value")).orderBy("id")


def dashboard_hourly(spark: SparkSession, data_dir: str, d: str = DEFAULT_DAY) -> DataFrame:
    """Dense 24-hour first-launch counts of a day and the day before, from the fact table."""
    d = TM.check_date(d)
    two_days = read_fact_table(spark, f"{current_tables(spark, data_dir)}/facts").where(F.col("dt").isin(d, TM.day_before(d)))
    by_hour = two_days.groupBy("dt", "hr").agg(F.count(F.lit(1)).alias("value"))
    return A.dense_hours_vs_yesterday(by_hour, d)


def dashboard_tiles(spark: SparkSession, data_dir: str, d: str = DEFAULT_DAY) -> DataFrame:
    """Launches, daily active devices and new users for a day, against the day before."""
    change = F.when(F.col("yesterday") != 0, A.change_pct(F.col("today"), F.col("yesterday")))
    return _metrics(spark, data_dir, d).select("id", "name", "today", "yesterday", change.alias("change_pct"))


# Reference SQL (DuckDB) for the same panels.
_Y = f"strftime(DATE '{DEFAULT_DAY}' - INTERVAL 1 DAY, '%Y-%m-%d')"

_FIRSTS = f""", user_first AS (
  SELECT uid, min(dt) AS first_dt FROM (
    SELECT uid, dt FROM launches UNION ALL SELECT uid, dt FROM dau_history) WHERE uid IS NOT NULL GROUP BY uid
)"""

DASHBOARD_TOTALS_SQL = LAUNCHES_SQL + _FIRSTS + f"""
SELECT 'dau' AS id, 'Daily active devices' AS name,
  (SELECT count(DISTINCT mid) FROM launches WHERE dt = '{DEFAULT_DAY}') AS value
UNION ALL
SELECT 'user', 'New users', (SELECT count(*) FROM user_first WHERE first_dt = '{DEFAULT_DAY}')"""

DASHBOARD_HOURLY_SQL = LAUNCHES_SQL + f"""
SELECT lpad(CAST(h.h AS VARCHAR), 2, '0') AS hr,
  (SELECT count(*) FROM facts f WHERE f.dt = {_Y} AND CAST(f.hr AS INTEGER) = h.h) AS yesterday,
  (SELECT count(*) FROM facts f WHERE f.dt = '{DEFAULT_DAY}' AND CAST(f.hr AS INTEGER) = h.h) AS today
FROM range(24) h(h)"""

DASHBOARD_TILES_SQL = LAUNCHES_SQL + _FIRSTS + f""", m AS (
  SELECT 'launch' AS id, 'Launches' AS name,
    (SELECT count(*) FROM launches WHERE dt = '{DEFAULT_DAY}') AS today,
    (SELECT count(*) FROM launches WHERE dt = {_Y}) AS yesterday
  UNION ALL SELECT 'dau', 'Daily active devices',
    (SELECT count(DISTINCT mid) FROM launches WHERE dt = '{DEFAULT_DAY}'),
    (SELECT count(DISTINCT mid) FROM launches WHERE dt = {_Y})
  UNION ALL SELECT 'user', 'New users',
    (SELECT count(*) FROM user_first WHERE first_dt = '{DEFAULT_DAY}'),
    (SELECT count(*) FROM user_first WHERE first_dt = {_Y})
)
SELECT id, name, today, yesterday,
  CASE WHEN yesterday <> 0 THEN (today - yesterday) / yesterday * 100 END AS change_pct FROM m"""
