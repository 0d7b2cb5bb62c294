"""Sales breakdowns over order lines joined with orders, buyers and products.

``sale_detail`` is the wide base row.  Lines join their order on
``order_id`` (a few lines per order, never skewed).  The buyer and product
joins are salted for the most frequent buyers and products: a wholesale
buyer or a best-selling product can hold a large share of all lines, and
salting spreads its lines over many tasks instead of one.  Every breakdown
aggregates with a partial aggregate before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmetrics.functions import text as TX
from shopmetrics.functions import time as TM
from shopmetrics.operators.joins import salted_join, top_keys
from shopmetrics.operators.ranking import page

SALE_COLUMNS = [
    "order_detail_id",
    "order_id",
    "user_id",
    "sku_id",
    "user_gender",
    "user_age",
    "user_level",
    "sku_price",
    "sku_name",
    "sku_tm_id",
    "dt",
    "sku_category1_name",
    "sku_num",
    "order_amount",
    "region_id",
]

AGE_BANDS = ["under 20", "20 to 30", "over 30"]
GENDERS = {"male": "M", "female": "F"}


def _is_leap(year: Column) -> Column:
    return ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)


def age_on(birthday: Column, day: Column) -> Column:
    """Whole years from ``birthday`` to ``day``; a 29 February birthday
    completes its year on 28 February of a common year."""
    b_md = F.month(birthday) * 100 + F.dayofmonth(birthday)
    b_md = F.when((b_md == 229) & ~_is_leap(F.year(day)), F.lit(228)).otherwise(b_md)
    d_md = F.month(day) * 100 + F.dayofmonth(day)
    years = F.year(day) - F.year(birthday) - F.when(d_md < b_md, 1).otherwise(0)
    return years.cast("int")


def sale_detail(
    order_details: DataFrame, orders: DataFrame, users: DataFrame, skus: DataFrame
) -> DataFrame:
    """One wide row per distinct order line whose order, buyer and product exist."""
    lines = order_details.select("order_detail_id", "order_id", "sku_id", "order_price", "sku_num").distinct()
    o = orders.select(
        "order_id",
        "user_id",
        F.col("province_id").alias("region_id"),
        TM.utc_day_of_timestamp(F.col("create_time")).alias("dt"),
    )
    u = users.select(
        "user_id", F.col("gender").alias("user_gender"), "user_level", F.col("birthday").alias("_birthday")
    )
    s = skus.select(
        "sku_id",
        F.col("price").alias("sku_price"),
        "sku_name",
        F.col("tm_id").alias("sku_tm_id"),
        F.col("category1_name").alias("sku_category1_name"),
    )
    with_order = lines.join(o, "order_id")
    hot_buyers = top_keys(orders.select("user_id"), "user_id")
    hot_products = top_keys(order_details.select("sku_id"), "sku_id")
    with_buyer = salted_join(with_order, u, "user_id", hot_buyers, salt_from=["order_detail_id"])
    joined = salted_join(with_buyer, s, "sku_id", hot_products, salt_from=["order_detail_id"])
    return joined.select(
        "order_detail_id",
        "order_id",
        "user_id",
        "sku_id",
        "user_gender",
        age_on(F.col("_birthday"), F.to_date("dt")).alias("user_age"),
        "user_level",
        "sku_price",
        "sku_name",
        "sku_tm_id",
        "dt",
        "sku_category1_name",
        "sku_num",
        (F.col("order_price") * F.col("sku_num")).cast("decimal(18,2)").alias("order_amount"),
        "region_id",
    )


def keyword_match(name: Column, keyword: str) -> Column:
    """Empty keyword matches everything; otherwise names sharing a token."""
    if keyword == "":
        return F.lit(True)
    return TX.shares_token(name, keyword)


def search_matches(detail: DataFrame, d: str, keyword: str = "") -> DataFrame:
    """Order lines of day ``d`` whose product name matches ``keyword``."""
    d = TM.check_date(d)
    return detail.where((F.col("dt") == d) & keyword_match(F.col("sku_name"), keyword))


def search_total(matches: DataFrame, d: str) -> DataFrame:
    """Number of matches (one row, 0 when none)."""
    return matches.agg(F.count(F.lit(1)).alias("total")).select(F.lit(d).alias("dt"), "total")


def search_page(matches: DataFrame, d: str, offset: int = 0, size: int = 20) -> DataFrame:
    """One page of matches by ``order_detail_id`` with the unpaged total on every row.

    The page is cut as in ``ranking.page``; the total is a one-row aggregate
    joined on the day.
    """
    rows = page(matches, [F.col("order_detail_id").asc()], offset, size)
    return rows.join(search_total(matches, d), "dt").select(*SALE_COLUMNS, "total")


def _band_counts(matches: DataFrame, age: bool = True, gender: bool = True) -> DataFrame:
    """One row: total matches and the counts of the age bands and/or genders, in one aggregate."""
    a, g = F.col("user_age"), F.col("user_gender")
    aggs = [F.count(F.lit(1)).alias("total")]
    if age:
        aggs += [
            F.count(F.when(a < 20, 1)).alias("age_a"),
            F.count(F.when((a >= 20) & (a <= 30), 1)).alias("age_b"),
            F.count(F.when(a > 30, 1)).alias("age_c"),
            F.count(F.when(a.isNull(), 1)).alias("age_u"),
        ]
    if gender:
        aggs += [F.count(F.when(g == GENDERS["male"], 1)).alias("g_m"), F.count(F.when(g == GENDERS["female"], 1)).alias("g_f")]
    counts = matches.agg(*aggs)
    return counts.withColumn("g_u", F.col("total") - F.col("g_m") - F.col("g_f")) if gender else counts


def _rows(counts: DataFrame, parts: list[tuple[str, str, str]]) -> DataFrame:
    """(section, name, value, share) rows from the one-row counts; 'unknown' rows only when non-empty."""
    rows = [F.struct(F.lit(sec).alias("section"), F.lit(name).alias("name"), F.col(c).alias("value")) for sec, name, c in parts]
    long = counts.select("total", F.inline(F.array(*rows)))
    kept = long.where((F.col("name") != "unknown") | (F.col("value") > 0))
    share = F.when(
        F.col("section") != "total", F.try_divide(F.col("value").cast("double"), F.col("total").cast("double"))
    )
    return kept.select("section", "name", "value", share.alias("share"))


AGE_PARTS = [("age", AGE_BANDS[0], "age_a"), ("age", AGE_BANDS[1], "age_b"), ("age", AGE_BANDS[2], "age_c"), ("age", "unknown", "age_u")]
GENDER_PARTS = [("gender", "male", "g_m"), ("gender", "female", "g_f"), ("gender", "unknown", "g_u")]


def by_age(matches: DataFrame) -> DataFrame:
    """Count and share of matches per buyer age band; 'unknown' only when non-empty."""
    return _rows(_band_counts(matches, gender=False), AGE_PARTS).drop("section")


def by_gender(matches: DataFrame) -> DataFrame:
    """Count and share of matches per buyer gender; 'unknown' only when non-empty."""
    return _rows(_band_counts(matches, age=False), GENDER_PARTS).drop("section")


def stats_panel(matches: DataFrame) -> DataFrame:
    """Total matches plus the age and gender breakdowns, from one aggregate."""
    return _rows(_band_counts(matches), [("total", "total", "total"), *AGE_PARTS, *GENDER_PARTS])


def by_region(detail: DataFrame, provinces: DataFrame) -> DataFrame:
    """Units sold per province, 0 for provinces without sales."""
    units = detail.where(F.col("region_id").isNotNull()).groupBy(F.col("region_id").alias("province_id")).agg(
        F.sum("sku_num").alias("_units")
    )
    return provinces.select("province_id", "name").join(units, "province_id", "left").select(
        "province_id", "name", F.coalesce("_units", F.lit(0)).cast("bigint").alias("value")
    )


def region_bands(by_region_df: DataFrame, lo: int = 0, hi: int = 600, n: int = 6) -> DataFrame:
    """Equal-width legend band of each province's units: 0 below ``lo``, n+1 from ``hi``."""
    return by_region_df.select(
        "province_id", "name", "value", F.width_bucket(F.col("value"), F.lit(lo), F.lit(hi), F.lit(n)).cast("int").alias("band")
    )


def by_category(detail: DataFrame) -> DataFrame:
    """Units sold per top-level category."""
    return detail.groupBy(F.col("sku_category1_name").alias("name")).agg(F.sum("sku_num").alias("num"))


def user_sku_daily(detail: DataFrame) -> DataFrame:
    """Per day, buyer and product: units, distinct orders and amount spent."""
    return detail.groupBy("dt", "user_id", "sku_id").agg(
        F.sum("sku_num").alias("sku_num"),
        F.count_distinct("order_id").alias("order_count"),
        F.sum("order_amount").cast("decimal(18,2)").alias("order_amount"),
    )
