"""Queries on how people use the app, from the raw logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.functions import time as TM
from shopmetrics.operators import accounts as AC
from shopmetrics.operators import behaviour as B
from shopmetrics.operators import forecast as FC
from shopmetrics.operators import logs as L
from shopmetrics.plans.logs import LAUNCHES_SQL, RECORDS_SQL
from shopmetrics.plans.sales import SALE_DETAIL_SQL, sale_detail
from shopmetrics.sources.tables import read_log_records, read_table


def app_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Each device's visits, with their length, launches and other events."""
    return B.app_sessions(read_log_records(spark, data_dir), gap_minutes * 60_000)


def page_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Steps from page to page per day."""
    return B.page_flow(read_log_records(spark, data_dir))


def sku_views_to_sales(spark: SparkSession, data_dir: str, page: str = "good_detail") -> DataFrame:
    """Views of each product against units sold, to find products looked at but not bought."""
    return B.sku_views_to_sales(read_log_records(spark, data_dir), read_table(spark, data_dir, "skus"), sale_detail(spark, data_dir), page)


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each day's new users come back, by days since."""
    return B.user_retention(L.launches(read_log_records(spark, data_dir)), read_table(spark, data_dir, "dau_history"))


def purchase_funnel(spark: SparkSession, data_dir: str, pages: tuple[str, ...] = ("good_detail", "cart", "trade", "payment"), gap_minutes: int = 30) -> DataFrame:
    """How many visits get from a product page to payment."""
    return B.purchase_funnel(read_log_records(spark, data_dir), list(pages), gap_minutes * 60_000)


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices tied together by shared users, over logs and stored facts."""
    launches = L.launches(read_log_records(spark, data_dir)).select("mid", "uid")
    return AC.linked_accounts(launches.union(read_table(spark, data_dir, "dau_history").select("mid", "uid")))


def return_forecast(spark: SparkSession, data_dir: str, c: str = "2026-06-21") -> DataFrame:
    """The chance of each device known on day ``c`` to launch again within a week, and whether it did."""
    launches = L.launches(read_log_records(spark, data_dir), keep_arrival=True)
    history = read_table(spark, data_dir, "dau_history").select("mid", "dt", F.col("dt").alias("arrived"))
    return FC.return_forecast(launches.select("mid", "dt", TM.utc_day_of_timestamp(F.col("timestamp")).alias("arrived")).union(history), TM.check_date(c))


# Reference SQL (DuckDB) for the same queries.

_TIMED = """ts IS NOT NULL AND ts >= -62135596800000 AND ts <= epoch_us("timestamp") // 1000 + 3600000"""

APP_SESSIONS_SQL = RECORDS_SQL + f""", seen AS (
  SELECT mid, ts, count(*) FILTER (WHERE route = 'start') AS launches, count(*) FILTER (WHERE route = 'event') AS events
  FROM routed WHERE route <> 'reject' AND mid <> '' AND {_TIMED} GROUP BY mid, ts
), begun AS (
  SELECT *, CASE WHEN launches > 0 OR coalesce(ts - lag(ts) OVER (PARTITION BY mid ORDER BY ts) > 1800000, true) THEN 1 ELSE 0 END AS b FROM seen
), numbered AS (SELECT *, sum(b) OVER (PARTITION BY mid ORDER BY ts) AS visit FROM begun)
SELECT mid, min(ts) AS start_ts, max(ts) AS end_ts, sum(launches) AS launches, sum(events) AS events FROM numbered GROUP BY mid, visit"""

_PAGES = RECORDS_SQL + """, pages AS (
  SELECT *, CASE WHEN json_type(oj, '$.page') = 'OBJECT' THEN json_extract(oj, '$.page') END AS page FROM routed WHERE route = 'event'
), viewed AS (
  SELECT mid, ts, "timestamp", json_extract_string(page, '$.page_id') AS page_id, json_extract_string(page, '$.last_page_id') AS last_page_id,
    json_extract_string(page, '$.item') AS item, json_extract_string(page, '$.item_type') AS item_type,
    TRY_CAST(json_extract_string(page, '$.during_time') AS BIGINT) AS during_time
  FROM pages
)"""

PURCHASE_FUNNEL_SQL = _PAGES + ", visits AS (" + APP_SESSIONS_SQL.removeprefix(RECORDS_SQL).lstrip(", ").replace("seen AS", "WITH seen AS", 1) + f"""
), views AS (
  SELECT DISTINCT v.mid, v.start_ts, w.ts, w.page_id FROM visits v JOIN viewed w ON w.mid = v.mid AND w.ts BETWEEN v.start_ts AND v.end_ts WHERE {_TIMED}
), one AS (SELECT mid, start_ts, min(ts) AS ts FROM views WHERE page_id = 'good_detail' GROUP BY ALL
), two AS (SELECT mid, start_ts, min(w.ts) AS ts FROM one o JOIN views w USING (mid, start_ts) WHERE w.ts > o.ts AND page_id = 'cart' GROUP BY ALL
), three AS (SELECT mid, start_ts, min(w.ts) AS ts FROM two o JOIN views w USING (mid, start_ts) WHERE w.ts > o.ts AND page_id = 'trade' GROUP BY ALL
), four AS (SELECT mid, start_ts, min(w.ts) AS ts FROM three o JOIN views w USING (mid, start_ts) WHERE w.ts > o.ts AND page_id = 'payment' GROUP BY ALL
), reached AS (
  SELECT 1 AS step, * FROM one UNION ALL SELECT 2, * FROM two UNION ALL SELECT 3, * FROM three UNION ALL SELECT 4, * FROM four
), days AS (SELECT DISTINCT strftime(make_timestamp(start_ts * 1000), '%Y-%m-%d') AS dt FROM visits)
SELECT d.dt, s.step, s.page_id, count(r.mid) AS visits, count(DISTINCT r.mid) AS devices
FROM days d CROSS JOIN (VALUES (1, 'good_detail'), (2, 'cart'), (3, 'trade'), (4, 'payment')) s(step, page_id)
LEFT JOIN reached r ON r.step = s.step AND strftime(make_timestamp(r.start_ts * 1000), '%Y-%m-%d') = d.dt GROUP BY ALL"""

PAGE_FLOW_SQL = _PAGES + f"""
SELECT strftime(make_timestamp(ts * 1000), '%Y-%m-%d') AS dt, last_page_id, page_id, count(*) AS views,
  count(DISTINCT nullif(mid, '')) AS devices, coalesce(sum(during_time), 0) AS during_time
FROM viewed WHERE page_id IS NOT NULL AND {_TIMED} GROUP BY ALL"""

SKU_VIEWS_TO_SALES_SQL = _PAGES + """, listed AS (
  SELECT mid, unnest(list_distinct(string_split(item, ','))) AS sku FROM viewed WHERE page_id = 'good_detail' AND item_type = 'sku_ids'
), views AS (SELECT sku, count(*) AS views, count(DISTINCT nullif(mid, '')) AS devices FROM listed GROUP BY sku
), """ + SALE_DETAIL_SQL.strip().removeprefix("WITH ") + """, sold AS (SELECT sku_id, sum(sku_num) AS sku_num FROM detail GROUP BY sku_id)
SELECT s.sku_id, coalesce(v.views, 0) AS views, coalesce(v.devices, 0) AS devices, coalesce(d.sku_num, 0) AS sku_num
FROM skus s LEFT JOIN views v ON v.sku = CAST(s.sku_id AS VARCHAR) LEFT JOIN sold d ON d.sku_id = s.sku_id"""

USER_RETENTION_SQL = LAUNCHES_SQL + """, days AS (
  SELECT DISTINCT uid, dt FROM (SELECT uid, dt FROM launches UNION ALL SELECT uid, dt FROM dau_history) WHERE uid IS NOT NULL
), firsts AS (SELECT uid, dt, min(dt) OVER (PARTITION BY uid) AS first_dt FROM days
), counted AS (SELECT first_dt, date_diff('day', CAST(first_dt AS DATE), CAST(dt AS DATE)) AS days_after, count(*) AS users FROM firsts GROUP BY ALL)
SELECT first_dt, days_after, users, users / max(users) FILTER (WHERE days_after = 0) OVER (PARTITION BY first_dt) AS share FROM counted"""
