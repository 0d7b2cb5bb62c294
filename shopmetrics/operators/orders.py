"""What orders tell about products and channels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def bought_together(detail: DataFrame, n: int = 10) -> DataFrame:
    """For each product the ``n`` others that most often share an order with it.

    Each pair is counted one way round and turned afterwards, which halves the rows to shuffle.
    """
    baskets = detail.select("order_id", "sku_id").distinct()
    both = baskets.join(baskets.withColumnRenamed("sku_id", "other_sku_id"), "order_id").where("sku_id < other_sku_id")
    pairs = both.groupBy("sku_id", "other_sku_id").agg(F.count("*").alias("orders"))
    turned = pairs.select(F.explode(F.array(F.struct("sku_id", "other_sku_id", "orders"), F.struct(F.col("other_sku_id").alias("sku_id"), F.col("sku_id").alias("other_sku_id"), "orders"))).alias("p")).select("p.*")
    best = Window.partitionBy("sku_id").orderBy(F.desc("orders"), "other_sku_id")
    top = turned.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
    sold = baskets.groupBy("sku_id").agg(F.count("*").alias("baskets"))
    return top.join(sold, "sku_id").select("sku_id", "rank", "other_sku_id", "orders", (F.col("orders") / F.col("baskets")).alias("share"))


def sales_by_channel(detail: DataFrame, orders: DataFrame, launches: DataFrame, days: int = 7) -> DataFrame:
    """Orders, units and amounts by the channel of the buyer's last launch in the ``days`` before each order.

    Launches and orders of a user are cut into spans of ``days``.  A launch also stands in the
    span after its own, so that each span can be worked through alone, in order of time.
    """
    width = days * MICROS_PER_DAY
    sums = detail.groupBy("order_id", "dt").agg(F.sum("sku_num").alias("sku_num"), F.sum("order_amount").alias("order_amount"))
    bought = sums.join(orders.select("order_id", F.col("user_id").cast("string").alias("uid"), F.unix_micros("create_time").alias("at")), "order_id")
    seen = launches.where("uid is not null").groupBy("uid", (F.col("ts") * 1000).alias("at")).agg(F.min("ch").alias("ch"))
    span = F.floor(F.col("at") / width)
    seen = seen.select("uid", "at", F.struct("at", "ch").alias("launch"), F.explode(F.array(span, span + 1)).alias("span"))
    rows = seen.unionByName(bought.withColumn("span", span), allowMissingColumns=True)
    so_far = Window.partitionBy("uid", "span").orderBy("at", F.col("order_id").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    last = rows.withColumn("launch", F.last("launch", ignorenulls=True).over(so_far)).where("order_id is not null")
    credited = F.coalesce(F.col("launch.at") >= F.col("at") - width, F.lit(False))
    placed = last.withColumn("credited", credited).withColumn("ch", F.when(F.col("credited"), F.col("launch.ch")))
    return placed.groupBy("dt", "credited", "ch").agg(
        F.count("*").alias("orders"), F.sum("sku_num").cast("long").alias("sku_num"), F.sum("order_amount").cast("decimal(28,2)").alias("order_amount")
    )
