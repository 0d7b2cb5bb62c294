"""Sales queries over order lines, orders, buyers, products and provinces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopmetrics.operators import sales as SA
from shopmetrics.sources.tables import read_table

DEFAULT_DAY = "2026-06-02"


def sale_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per order line with buyer and product attributes."""
    return SA.sale_detail(
        read_table(spark, data_dir, "order_details"),
        read_table(spark, data_dir, "shop_orders"),
        read_table(spark, data_dir, "shop_users"),
        read_table(spark, data_dir, "skus"),
    )


def _matches(spark: SparkSession, data_dir: str, d: str, k: str) -> DataFrame:
    return SA.search_matches(sale_detail(spark, data_dir), d, k)


def sale_detail_search(
    spark: SparkSession, data_dir: str, d: str = DEFAULT_DAY, k: str = "", offset: int = 0, size: int = 20
) -> DataFrame:
    """One page of a day's order lines matching a keyword, with the unpaged total."""
    return SA.search_page(_matches(spark, data_dir, d, k), d, offset, size)


def search_sales_total(spark: SparkSession, data_dir: str, d: str = DEFAULT_DAY, k: str = "") -> DataFrame:
    """Number of a day's order lines matching a keyword."""
    return SA.search_total(_matches(spark, data_dir, d, k), d)


def sales_by_age(spark: SparkSession, data_dir: str, d: str = DEFAULT_DAY, k: str = "") -> DataFrame:
    """Matches per buyer age band."""
    return SA.by_age(_matches(spark, data_dir, d, k))


def sales_by_gender(spark: SparkSession, data_dir: str, d: str = DEFAULT_DAY, k: str = "") -> DataFrame:
    """Matches per buyer gender."""
    return SA.by_gender(_matches(spark, data_dir, d, k))


def sales_stats_panel(spark: SparkSession, data_dir: str, d: str = DEFAULT_DAY, k: str = "") -> DataFrame:
    """Total plus age and gender breakdowns of one search."""
    return SA.stats_panel(_matches(spark, data_dir, d, k))


def sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold per province, zero-filled."""
    return SA.by_region(sale_detail(spark, data_dir), read_table(spark, data_dir, "provinces"))


def region_bands(spark: SparkSession, data_dir: str, lo: int = 0, hi: int = 600, n: int = 6) -> DataFrame:
    """Map legend band of each province's units."""
    return SA.region_bands(sales_by_region(spark, data_dir), lo, hi, n)


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold per top-level category."""
    return SA.by_category(sale_detail(spark, data_dir))


def user_sku_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, orders and amount per day, buyer and product."""
    return SA.user_sku_daily(sale_detail(spark, data_dir))


# Reference SQL (DuckDB) for the same queries.
SALE_DETAIL_SQL = """
WITH lines AS (SELECT DISTINCT order_detail_id, order_id, sku_id, order_price, sku_num FROM order_details),
detail AS (
  SELECT l.order_detail_id, l.order_id, o.user_id, l.sku_id, u.gender AS user_gender,
    CAST(CASE WHEN u.birthday IS NULL THEN NULL ELSE
      year(d.dt) - year(u.birthday) - CASE WHEN month(d.dt) * 100 + day(d.dt) <
        (CASE WHEN month(u.birthday) = 2 AND day(u.birthday) = 29
               AND NOT (year(d.dt) % 4 = 0 AND (year(d.dt) % 100 <> 0 OR year(d.dt) % 400 = 0))
              THEN 228 ELSE month(u.birthday) * 100 + day(u.birthday) END) THEN 1 ELSE 0 END END AS INTEGER) AS user_age,
    u.user_level, s.price AS sku_price, s.sku_name, s.tm_id AS sku_tm_id, strftime(d.dt, '%Y-%m-%d') AS dt,
    s.category1_name AS sku_category1_name, l.sku_num,
    CAST(l.order_price * l.sku_num AS DECIMAL(18,2)) AS order_amount, o.province_id AS region_id
  FROM lines l
  JOIN shop_orders o ON o.order_id = l.order_id
  JOIN shop_users u ON u.user_id = o.user_id
  JOIN skus s ON s.sku_id = l.sku_id
  CROSS JOIN LATERAL (SELECT CAST(o.create_time AT TIME ZONE 'UTC' AS DATE) AS dt) d
)"""

SALE_DETAIL_ALL_SQL = SALE_DETAIL_SQL + "\nSELECT * FROM detail"

_DAY = f"dt = '{DEFAULT_DAY}'"

SEARCH_SALES_TOTAL_SQL = SALE_DETAIL_SQL + f"\nSELECT '{DEFAULT_DAY}' AS dt, count(*) AS total FROM detail WHERE {_DAY}"

SALE_DETAIL_SEARCH_SQL = SALE_DETAIL_SQL + f"""
SELECT * FROM (SELECT *, count(*) OVER () AS total FROM detail WHERE {_DAY}) ORDER BY order_detail_id LIMIT 20"""

SALES_BY_AGE_SQL = SALE_DETAIL_SQL + f""", m AS (SELECT * FROM detail WHERE {_DAY}),
bands AS (
  SELECT 'under 20' AS name, count(*) FILTER (WHERE user_age < 20) AS value FROM m
  UNION ALL SELECT '20 to 30', count(*) FILTER (WHERE user_age BETWEEN 20 AND 30) FROM m
  UNION ALL SELECT 'over 30', count(*) FILTER (WHERE user_age > 30) FROM m
  UNION ALL SELECT 'unknown', count(*) FILTER (WHERE user_age IS NULL) FROM m
)
SELECT name, value, CASE WHEN (SELECT count(*) FROM m) > 0 THEN value / (SELECT count(*) FROM m) END AS share
FROM bands WHERE name <> 'unknown' OR value > 0"""

SALES_BY_GENDER_SQL = SALE_DETAIL_SQL + f""", m AS (SELECT * FROM detail WHERE {_DAY}),
g AS (
  SELECT 'male' AS name, count(*) FILTER (WHERE user_gender = 'M') AS value FROM m
  UNION ALL SELECT 'female', count(*) FILTER (WHERE user_gender = 'F') FROM m
  UNION ALL SELECT 'unknown', count(*) FILTER (WHERE user_gender IS NULL OR user_gender NOT IN ('M', 'F')) FROM m
)
SELECT name, value, CASE WHEN (SELECT count(*) FROM m) > 0 THEN value / (SELECT count(*) FROM m) END AS share
FROM g WHERE name <> 'unknown' OR value > 0"""

SALES_BY_REGION_SQL = SALE_DETAIL_SQL + """
SELECT p.province_id, p.name, coalesce(sum(d.sku_num), 0) AS value
FROM provinces p LEFT JOIN detail d ON d.region_id = p.province_id GROUP BY p.province_id, p.name"""

REGION_BANDS_SQL = SALE_DETAIL_SQL + """, r AS (
  SELECT p.province_id, p.name, coalesce(sum(d.sku_num), 0) AS value
  FROM provinces p LEFT JOIN detail d ON d.region_id = p.province_id GROUP BY p.province_id, p.name
)
SELECT province_id, name, value,
  CAST(CASE WHEN value < 0 THEN 0 WHEN value >= 600 THEN 7 ELSE 1 + floor(value / 100) END AS INTEGER) AS band FROM r"""

SALES_BY_CATEGORY_SQL = SALE_DETAIL_SQL + "\nSELECT sku_category1_name AS name, sum(sku_num) AS num FROM detail GROUP BY 1"

USER_SKU_DAILY_SQL = SALE_DETAIL_SQL + """
SELECT dt, user_id, sku_id, sum(sku_num) AS sku_num, count(DISTINCT order_id) AS order_count,
  CAST(sum(order_amount) AS DECIMAL(18,2)) AS order_amount FROM detail GROUP BY 1, 2, 3"""

SALES_STATS_PANEL_SQL = SALE_DETAIL_SQL + f""", m AS (SELECT * FROM detail WHERE {_DAY}),
parts AS (
  SELECT 'total' AS section, 'total' AS name, count(*) AS value FROM m
  UNION ALL SELECT 'age', 'under 20', count(*) FILTER (WHERE user_age < 20) FROM m
  UNION ALL SELECT 'age', '20 to 30', count(*) FILTER (WHERE user_age BETWEEN 20 AND 30) FROM m
  UNION ALL SELECT 'age', 'over 30', count(*) FILTER (WHERE user_age > 30) FROM m
  UNION ALL SELECT 'age', 'unknown', count(*) FILTER (WHERE user_age IS NULL) FROM m
  UNION ALL SELECT 'gender', 'male', count(*) FILTER (WHERE user_gender = 'M') FROM m
  UNION ALL SELECT 'gender', 'female', count(*) FILTER (WHERE user_gender = 'F') FROM m
  UNION ALL SELECT 'gender', 'unknown', count(*) FILTER (WHERE user_gender IS NULL OR user_gender NOT IN ('M', 'F')) FROM m
)
SELECT section, name, value,
  CASE WHEN section <> 'total' AND (SELECT count(*) FROM m) > 0 THEN value / (SELECT count(*) FROM m) END AS share
FROM parts WHERE name <> 'unknown' OR value > 0"""
