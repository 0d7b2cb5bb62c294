"""Daily-active-device queries computed straight from the raw logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopmetrics.functions import time as TM
from shopmetrics.operators import activity as A
from shopmetrics.operators import logs as L
from shopmetrics.plans.logs import LAUNCHES_SQL
from shopmetrics.sources.tables import read_log_records, read_table

DEFAULT_DAY = "2026-06-02"


def launches(spark: SparkSession, data_dir: str, tz: str = "UTC", keep_arrival: bool = False) -> DataFrame:
    return L.launches(read_log_records(spark, data_dir), tz, keep_arrival=keep_arrival)


def launches_from(spark: SparkSession, data_dir: str, d: str) -> DataFrame:
    """All launches of day ``d`` and later, and some earlier ones."""
    return L.launches(L.arrived_for(read_log_records(spark, data_dir), TM.check_date(d)))


def first_launch(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    """Each device's first launch of each day: the daily-active fact."""
    return A.first_launch(launches(spark, data_dir, tz))


def dau_total(spark: SparkSession, data_dir: str, d: str = DEFAULT_DAY) -> DataFrame:
    """Daily active devices on one day."""
    return A.dau_total(launches_from(spark, data_dir, d), d)


def dau_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily active devices for every day with launches."""
    return A.dau_by_day(launches(spark, data_dir))


def dau_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices per day and hour of first launch."""
    return A.dau_by_hour(launches(spark, data_dir))


def hourly_vs_yesterday(spark: SparkSession, data_dir: str, d: str = DEFAULT_DAY) -> DataFrame:
    """Sparse hourly first-launch counts of a day and the day before."""
    return A.hourly_vs_yesterday(A.dau_by_hour(launches_from(spark, data_dir, TM.day_before(d))), d)


def cumulative_dau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running daily-active count through each hour."""
    return A.cumulative_by_hour(A.dau_by_hour(launches(spark, data_dir)))


def hourly_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct devices launching in each hour."""
    return A.hourly_active(launches(spark, data_dir))


def hourly_active_vs_yesterday(spark: SparkSession, data_dir: str, d: str = DEFAULT_DAY) -> DataFrame:
    """Dense 24-hour series of hourly active devices, a day against the day before."""
    return A.dense_hours_vs_yesterday(A.hourly_active(launches_from(spark, data_dir, TM.day_before(d))), d)


def day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage change of daily active devices against the calendar day before."""
    return A.day_over_day(A.dau_by_day(launches(spark, data_dir)))


def previous_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fact day with the calendar day before."""
    return A.previous_days(launches(spark, data_dir))


def new_users(spark: SparkSession, data_dir: str, d: str = DEFAULT_DAY) -> DataFrame:
    """Users whose first launch ever, logs and sink together, is day ``d``."""
    history = read_table(spark, data_dir, "dau_history")
    return A.new_users(launches(spark, data_dir), history, d)


def new_users_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """New users for every day."""
    history = read_table(spark, data_dir, "dau_history")
    return A.new_users_by_day(launches(spark, data_dir), history)


def launch_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Launches per day before removing repeats."""
    return A.launch_count(launches(spark, data_dir))


def top_terms(spark: SparkSession, data_dir: str, d: str = DEFAULT_DAY, field: str = "hr", n: int = 24) -> DataFrame:
    """Most frequent values of a fact field on a day."""
    return A.top_terms(A.first_launch(launches_from(spark, data_dir, d)), d, field, n)


def dau_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily active devices per day and channel of the kept first launch."""
    return A.dau_by_attribute(A.first_launch(launches(spark, data_dir)), "ch")


def dau_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily active devices per day and app version of the kept first launch."""
    return A.dau_by_attribute(A.first_launch(launches(spark, data_dir)), "vc")


def dau_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily active devices per day and province."""
    facts = A.first_launch(launches(spark, data_dir))
    return A.dau_by_province(facts, read_table(spark, data_dir, "provinces"))


def late_launch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Launches arriving over 25 hours late, per event day."""
    return A.late_launch_report(launches(spark, data_dir, keep_arrival=True))


def approx_dau_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based daily active devices per day."""
    return A.approx_distinct_devices(launches(spark, data_dir), ["dt"])


def approx_hourly_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct launching devices per day and hour."""
    return A.approx_distinct_devices(launches(spark, data_dir), ["dt", "hr"])


def event_vs_ingest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts per event day and arrival day of the kept launch."""
    return A.event_vs_ingest_day(launches(spark, data_dir, keep_arrival=True))


def facts_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each daily fact as a JSON document."""
    return A.facts_to_json(A.first_launch(launches(spark, data_dir)))


# Reference SQL (DuckDB) for the same queries; tests compare the plans with it.

FIRST_LAUNCH_SQL = LAUNCHES_SQL + "\nSELECT * FROM facts"

DAU_TOTAL_SQL = LAUNCHES_SQL + f"""
SELECT '{DEFAULT_DAY}' AS dt, count(DISTINCT mid) AS value FROM launches WHERE dt = '{DEFAULT_DAY}'"""

DAU_BY_DAY_SQL = LAUNCHES_SQL + "\nSELECT dt, count(DISTINCT mid) AS value FROM launches GROUP BY dt"

DAU_BY_HOUR_SQL = LAUNCHES_SQL + "\nSELECT dt, hr, count(*) AS value FROM facts GROUP BY dt, hr"

HOURLY_VS_YESTERDAY_SQL = LAUNCHES_SQL + f"""
SELECT CASE WHEN dt = '{DEFAULT_DAY}' THEN 'today' ELSE 'yesterday' END AS day, hr, count(*) AS value
FROM facts WHERE dt IN ('{DEFAULT_DAY}', strftime(DATE '{DEFAULT_DAY}' - INTERVAL 1 DAY, '%Y-%m-%d'))
GROUP BY 1, hr"""

CUMULATIVE_DAU_SQL = LAUNCHES_SQL + """
SELECT d.dt, lpad(CAST(h.h AS VARCHAR), 2, '0') AS hr,
  (SELECT count(*) FROM facts f WHERE f.dt = d.dt AND CAST(f.hr AS INTEGER) <= h.h) AS value
FROM (SELECT DISTINCT dt FROM facts) d, range(24) h(h)"""

HOURLY_ACTIVE_SQL = LAUNCHES_SQL + "\nSELECT dt, hr, count(DISTINCT mid) AS value FROM launches GROUP BY dt, hr"

HOURLY_ACTIVE_VS_YESTERDAY_SQL = LAUNCHES_SQL + f"""
SELECT lpad(CAST(h.h AS VARCHAR), 2, '0') AS hr,
  (SELECT count(DISTINCT mid) FROM launches l WHERE l.dt = strftime(DATE '{DEFAULT_DAY}' - INTERVAL 1 DAY, '%Y-%m-%d')
     AND CAST(l.hr AS INTEGER) = h.h) AS yesterday,
  (SELECT count(DISTINCT mid) FROM launches l WHERE l.dt = '{DEFAULT_DAY}' AND CAST(l.hr AS INTEGER) = h.h) AS today
FROM range(24) h(h)"""

DAY_OVER_DAY_SQL = LAUNCHES_SQL + """, daily AS (
  SELECT dt, count(DISTINCT mid) AS value FROM launches GROUP BY dt
)
SELECT a.dt, a.value, b.value AS previous,
  CASE WHEN b.value <> 0 THEN (a.value - b.value) / b.value * 100 END AS change_pct
FROM daily a LEFT JOIN daily b ON b.dt = strftime(CAST(a.dt AS DATE) - INTERVAL 1 DAY, '%Y-%m-%d')"""

PREVIOUS_DAY_SQL = LAUNCHES_SQL + """
SELECT DISTINCT dt, strftime(CAST(dt AS DATE) - INTERVAL 1 DAY, '%Y-%m-%d') AS previous_dt FROM facts"""

USER_DAYS_SQL = LAUNCHES_SQL + """, user_first AS (
  SELECT uid, min(dt) AS first_dt FROM (
    SELECT uid, dt FROM launches UNION ALL SELECT uid, dt FROM dau_history) WHERE uid IS NOT NULL GROUP BY uid
)"""

NEW_USERS_SQL = USER_DAYS_SQL + f"""
SELECT '{DEFAULT_DAY}' AS dt, count(*) FILTER (WHERE first_dt = '{DEFAULT_DAY}') AS value FROM user_first"""

NEW_USERS_BY_DAY_SQL = USER_DAYS_SQL + "\nSELECT first_dt AS dt, count(*) AS value FROM user_first GROUP BY first_dt"

LAUNCH_COUNT_SQL = LAUNCHES_SQL + "\nSELECT dt, count(*) AS launches FROM launches GROUP BY dt"

TOP_TERMS_SQL = LAUNCHES_SQL + f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, hr) AS INTEGER) AS rank, hr AS value, count(*) AS count
FROM facts WHERE dt = '{DEFAULT_DAY}' AND hr IS NOT NULL GROUP BY hr ORDER BY rank LIMIT 24"""

DAU_BY_PROVINCE_SQL = LAUNCHES_SQL + """
SELECT f.dt, p.province_id, coalesce(p.name, 'unknown') AS name, count(*) AS value
FROM facts f LEFT JOIN provinces p ON p.area_code = f.ar GROUP BY 1, 2, 3"""

LATE_LAUNCH_REPORT_SQL = LAUNCHES_SQL + """, marked AS (
  SELECT dt, mid, CAST(epoch_us("timestamp") AS HUGEINT) - CAST(ts AS HUGEINT) * 1000 > 90000000000 AS late FROM launches
), per_device AS (
  SELECT dt, mid, count(*) FILTER (WHERE late) AS late_n, bool_and(late) AS only_late FROM marked GROUP BY dt, mid
)
SELECT dt, sum(late_n) AS late_launches, count(*) FILTER (WHERE only_late) AS late_only_devices
FROM per_device GROUP BY dt HAVING sum(late_n) > 0"""

EVENT_VS_INGEST_DAY_SQL = LAUNCHES_SQL + """, kept AS (
  SELECT l.dt, l.mid, min(l."timestamp") AS arrived
  FROM launches l JOIN facts f ON f.dt = l.dt AND f.mid = l.mid AND f.ts = l.ts GROUP BY l.dt, l.mid
)
SELECT dt, strftime(CAST(arrived AT TIME ZONE 'UTC' AS DATE), '%Y-%m-%d') AS ingest_dt, count(*) AS facts
FROM kept GROUP BY 1, 2"""
FACT_KEYS_SQL = LAUNCHES_SQL + "\nSELECT dt, mid FROM facts"

DAU_BY_CHANNEL_SQL = LAUNCHES_SQL + "\nSELECT dt, ch, count(*) AS value FROM facts GROUP BY dt, ch"

DAU_BY_VERSION_SQL = LAUNCHES_SQL + "\nSELECT dt, vc, count(*) AS value FROM facts GROUP BY dt, vc"
