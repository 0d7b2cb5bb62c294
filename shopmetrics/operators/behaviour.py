"""How people use the app: visits, steps between pages, product views and returning users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmetrics.functions import time as TM
from shopmetrics.operators import logs as L

GAP_MS = 30 * TM.MS_PER_MINUTE


def app_sessions(records: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Visits of each device: its launches and other events until a launch or a pause of more than ``gap_ms``.

    A device's records are cut into spans of time, so that a very busy one is
    spread over many tasks.  Visits inside a span are complete.  Only the first and
    the last of each span can go on in another, and these few are joined up per device.
    """
    span = max(gap_ms, TM.MS_PER_HOUR)
    parsed = L.parse_records(records).where(F.col("route").isin("start", "event") & L.has_valid_time() & (F.col("mid") != ""))
    placed = parsed.select(*L.RECORD_KEY, "mid", "ts", "route", F.floor(F.col("ts") / span).alias("span"))
    counted = placed.repartition("mid", "span").distinct().groupBy("mid", "span", "ts").agg(
        F.count_if(F.col("route") == "start").alias("launches"), F.count_if(F.col("route") == "event").alias("events")
    )
    in_span = Window.partitionBy("mid", "span").orderBy("ts")
    begins = (F.col("launches") > 0) | (F.col("ts") - F.lag("ts").over(in_span) > gap_ms)
    numbered = counted.withColumn("_begins", F.coalesce(begins, F.lit(False))).withColumn("_first", F.row_number().over(in_span) == 1)
    numbered = numbered.withColumn("part", F.sum((F.col("_begins") & ~F.col("_first")).cast("int")).over(in_span))
    parts = numbered.groupBy("mid", "span", "part").agg(*_session_sums("ts", "ts"), F.bool_or(F.col("_first") & F.col("_begins")).alias("launched"))
    parts = parts.withColumn("last", F.max("part").over(Window.partitionBy("mid", "span")))
    inner = (F.col("part") > 0) & (F.col("part") < F.col("last"))
    columns = ["mid", "start_ts", "end_ts", "launches", "events"]

    by_time = Window.partitionBy("mid").orderBy("start_ts")
    pause = F.coalesce(F.col("start_ts") - F.lag("end_ts").over(by_time) > gap_ms, F.lit(True))
    edges = parts.where(~inner).withColumn("_new", ((F.col("part") > 0) | F.col("launched") | pause).cast("int"))
    joined = edges.withColumn("visit", F.sum("_new").over(by_time)).groupBy("mid", "visit").agg(*_session_sums("start_ts", "end_ts"))
    return parts.where(inner).select(*columns).union(joined.select(*columns))


def _session_sums(first: str, last: str) -> list[Column]:
    return [F.min(first).alias("start_ts"), F.max(last).alias("end_ts"), F.sum("launches").alias("launches"), F.sum("events").alias("events")]


def page_flow(records: DataFrame) -> DataFrame:
    """Views, devices and time spent per day for each step from one page to the next."""
    views = L.parse_records(records).where((F.col("route") == "event") & F.col("page_id").isNotNull() & L.has_valid_time())
    each = views.select(*L.RECORD_KEY, TM.day_string(F.col("ts")).alias("dt"), "last_page_id", "page_id", "mid", "during_time").distinct()
    step = ["dt", "last_page_id", "page_id"]
    by_device = each.groupBy(*step, "mid").agg(F.count("*").alias("views"), F.sum(F.coalesce("during_time", F.lit(0))).alias("during_time"))
    return by_device.groupBy(*step).agg(
        F.sum("views").alias("views"), F.count_if(F.col("mid") != "").alias("devices"), F.sum("during_time").alias("during_time")
    )


def purchase_funnel(records: DataFrame, pages: list[str], gap_ms: int = GAP_MS) -> DataFrame:
    """Per day and step, the visits that saw the first ``step`` of ``pages`` one after the other, and their devices.

    Views meet their visit by device and hour, so a busy device is spread over many tasks.
    """
    span = max(gap_ms, TM.MS_PER_HOUR)
    hours = F.explode(F.sequence(F.floor(F.col("start_ts") / span), F.floor(F.col("end_ts") / span)))
    visits = app_sessions(records, gap_ms).select("mid", "start_ts", "end_ts", hours.alias("span"))
    viewed = L.parse_records(records).where((F.col("route") == "event") & F.col("page_id").isin(pages) & L.has_valid_time())
    views = viewed.select("mid", "ts", "page_id", F.floor(F.col("ts") / span).alias("span")).distinct()
    seen = visits.join(views.withColumnRenamed("mid", "_mid").withColumnRenamed("span", "_span"), (F.col("mid") == F.col("_mid")) & (F.col("span") == F.col("_span")) & F.col("ts").between(F.col("start_ts"), F.col("end_ts")), "left")

    earlier = Window.partitionBy("mid", "start_ts").orderBy("ts").rangeBetween(Window.unboundedPreceding, -1)
    seen, steps = seen.withColumn("_0", F.lit(True)), range(1, len(pages) + 1)
    for k in steps:
        before = F.col("_0") if k == 1 else F.coalesce(F.max(f"_{k - 1}").over(earlier), F.lit(False))
        seen = seen.withColumn(f"_{k}", F.coalesce(F.col("page_id") == pages[k - 1], F.lit(False)) & before)
    reached = seen.groupBy("mid", "start_ts").agg(*(F.max(f"_{k}").alias(f"_{k}") for k in steps))
    by_device = reached.groupBy(TM.day_string(F.col("start_ts")).alias("dt"), "mid").agg(*(F.count_if(f"_{k}").alias(f"_{k}") for k in steps))
    daily = by_device.groupBy("dt").agg(F.array(*(F.struct(F.lit(k).alias("step"), F.lit(pages[k - 1]).alias("page_id"), F.sum(f"_{k}").alias("visits"), F.count_if(F.col(f"_{k}") > 0).alias("devices")) for k in steps)).alias("steps"))
    return daily.select("dt", F.inline("steps"))


def sku_views(records: DataFrame, page: str = "good_detail") -> DataFrame:
    """``sku, views, devices``: how often each product id, as text, was in the list of a product page.

    Views are counted per device first, so a product that everybody looks at is no burden for one task.
    """
    seen = L.parse_records(records).where((F.col("route") == "event") & (F.col("page_id") == page) & (F.col("item_type") == "sku_ids"))
    lists = seen.select(*L.RECORD_KEY, "mid", "item").distinct()
    each = lists.select("mid", F.explode(F.array_distinct(F.split("item", ","))).alias("sku"))
    by_device = each.groupBy("sku", "mid").agg(F.count("*").alias("views"))
    return by_device.groupBy("sku").agg(F.sum("views").alias("views"), F.count_if(F.col("mid") != "").alias("devices"))


def sku_views_to_sales(records: DataFrame, skus: DataFrame, sales: DataFrame, page: str = "good_detail") -> DataFrame:
    """Every product with its views in the app and the units sold; 0 where there are none."""
    sold = sales.groupBy("sku_id").agg(F.sum("sku_num").alias("sku_num"))
    products = skus.select("sku_id", F.col("sku_id").cast("string").alias("sku"))
    both = products.join(sku_views(records, page), "sku", "left").join(sold, "sku_id", "left")
    return both.select("sku_id", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("views", "devices", "sku_num")))


def user_retention(launches: DataFrame, history: DataFrame) -> DataFrame:
    """For the users first seen on each day, how many launched again after any number of days."""
    both = launches.select("uid", "dt").union(history.select("uid", "dt")).where(F.col("uid").isNotNull())
    days = both.groupBy("uid").agg(F.collect_set("dt").alias("days"))  # no more than there are calendar days
    after = days.select(F.array_min("days").alias("first_dt"), F.explode("days").alias("dt"))
    counted = after.groupBy("first_dt", F.date_diff(F.to_date("dt"), F.to_date("first_dt")).alias("days_after")).agg(F.count("*").alias("users"))
    won = F.max(F.when(F.col("days_after") == 0, F.col("users"))).over(Window.partitionBy("first_dt"))
    return counted.withColumn("share", F.col("users") / won)
