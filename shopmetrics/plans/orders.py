"""Queries on orders: products bought together, and the channels that bring buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopmetrics.operators import logs as L
from shopmetrics.operators import orders as O
from shopmetrics.plans.logs import LAUNCHES_SQL
from shopmetrics.plans.sales import SALE_DETAIL_SQL, sale_detail
from shopmetrics.sources.tables import read_log_records, read_table


def bought_together(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The products most often bought in the same orders as each product."""
    return O.bought_together(sale_detail(spark, data_dir), n)


def sales_by_channel(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Sales by the channel of the buyer's last app launch before the order."""
    launches = L.launches(read_log_records(spark, data_dir))
    return O.sales_by_channel(sale_detail(spark, data_dir), read_table(spark, data_dir, "shop_orders"), launches, days)


# Reference SQL (DuckDB) for the same queries.

BOUGHT_TOGETHER_SQL = SALE_DETAIL_SQL + """, baskets AS (SELECT DISTINCT order_id, sku_id FROM detail
), pairs AS (
  SELECT a.sku_id, b.sku_id AS other_sku_id, count(*) AS orders FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.sku_id <> b.sku_id GROUP BY ALL
), ranked AS (SELECT *, row_number() OVER (PARTITION BY sku_id ORDER BY orders DESC, other_sku_id) AS rank FROM pairs)
SELECT sku_id, rank, other_sku_id, orders, orders / (SELECT count(*) FROM baskets b WHERE b.sku_id = r.sku_id) AS share FROM ranked r WHERE rank <= 10"""

SALES_BY_CHANNEL_SQL = LAUNCHES_SQL + ", " + SALE_DETAIL_SQL.strip().removeprefix("WITH ") + """, bought AS (
  SELECT d.order_id, d.dt, CAST(o.user_id AS VARCHAR) AS uid, epoch_us(o.create_time) AS t, sum(sku_num) AS sku_num, sum(order_amount) AS order_amount
  FROM detail d JOIN shop_orders o ON o.order_id = d.order_id GROUP BY ALL
), credits AS (
  SELECT b.order_id, l.ch, row_number() OVER (PARTITION BY b.order_id ORDER BY l.ts DESC, l.ch NULLS LAST) AS n
  FROM bought b JOIN launches l ON l.uid = b.uid AND l.ts * 1000 BETWEEN b.t - 604800000000 AND b.t
)
SELECT b.dt, c.order_id IS NOT NULL AS credited, c.ch, count(*) AS orders, sum(sku_num) AS sku_num, sum(order_amount) AS order_amount
FROM bought b LEFT JOIN credits c ON c.order_id = b.order_id AND c.n = 1 GROUP BY ALL"""
