"""Daily-active-device facts and the metrics read from them.

The fact is each device's first launch of the day.  Counting metrics avoid
materialising it where they can: distinct devices per day or hour are
two-level hash aggregates (a partial aggregate on every task, then a final
one after the shuffle), so a single very busy device collapses to one row per
task before anything moves across the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmetrics.functions import time as TM
from shopmetrics.operators.logs import LAUNCH_COLUMNS

HOURS = [f"{h:02d}" for h in range(24)]

# Order that picks the kept launch of a device-day: earliest event time,
# then user, area, channel and version ascending with nulls last.
def first_launch_order() -> list[Column]:
    return [
        F.col("ts").asc(),
        F.col("uid").asc_nulls_last(),
        F.col("ar").asc_nulls_last(),
        F.col("ch").asc_nulls_last(),
        F.col("vc").asc_nulls_last(),
    ]


def first_launch(launches: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Keep each device's first launch of each day, whole row.

    ``row_number() == 1`` plans a partial group limit before the shuffle and
    a final one after it, so each task forwards at most one row per
    (dt, mid): a device that sends a large share of all logs cannot
    overload the task that owns its key.
    """
    keep = LAUNCH_COLUMNS + (extra or [])
    w = Window.partitionBy("dt", "mid").orderBy(*first_launch_order())
    return (
        launches.select(*keep)
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select(*keep)
    )


def dau_by_day(launches: DataFrame) -> DataFrame:
    """Distinct launching devices per day."""
    return launches.groupBy("dt").agg(F.count_distinct("mid").alias("value"))


def dau_total(launches: DataFrame, d: str) -> DataFrame:
    """Distinct launching devices on day ``d``: always one row, 0 for an empty day."""
    d = TM.check_date(d)
    day = launches.where(F.col("dt") == d)
    return day.agg(F.count_distinct("mid").alias("value")).select(F.lit(d).alias("dt"), "value")


def first_launch_times(launches: DataFrame, tz: str = "UTC") -> DataFrame:
    """(dt, mid, first ts) via a hash aggregate; the hour of first launch derives from it."""
    firsts = launches.groupBy("dt", "mid").agg(F.min("ts").alias("ts"))
    return firsts.withColumn("hr", TM.hour_string(TM.local_millis(F.col("ts"), tz)))


def dau_by_hour(launches: DataFrame, tz: str = "UTC") -> DataFrame:
    """Devices per day and hour of their first launch; only hours with devices."""
    return (
        first_launch_times(launches, tz)
        .groupBy("dt", "hr")
        .agg(F.count(F.lit(1)).alias("value"))
    )


def hourly_vs_yesterday(by_hour: DataFrame, d: str) -> DataFrame:
    """Sparse hourly rows of day ``d`` and the day before, labelled today / yesterday."""
    today, yesterday = TM.check_date(d), TM.day_before(d)
    rows = by_hour.where(F.col("dt").isin(today, yesterday) & (F.col("value") > 0))
    label = F.when(F.col("dt") == today, "today").otherwise("yesterday")
    return rows.select(label.alias("day"), "hr", "value")


def cumulative_by_hour(by_hour: DataFrame) -> DataFrame:
    """Running device count through each of the 24 hours of every day with facts.

    Each (dt, hr, n) row is spread over the 24 hours of its day, adding n
    to hours hr..23 and 0 before, so every day gets all 24 rows.  One
    generator and one hash aggregate, with no window over a whole day.
    """
    hour = F.explode(F.sequence(F.lit(0), F.lit(23))).alias("h")
    spread = by_hour.select("dt", F.col("hr").cast("int").alias("_hr"), "value", hour)
    part = F.when(F.col("h") >= F.col("_hr"), F.col("value")).otherwise(F.lit(0))
    return (
        spread.groupBy("dt", "h")
        .agg(F.sum(part).alias("value"))
        .select("dt", F.lpad(F.col("h").cast("string"), 2, "0").alias("hr"), F.col("value").cast("bigint").alias("value"))
    )


def hourly_active(launches: DataFrame) -> DataFrame:
    """Distinct devices launching in each hour; a device can count in several hours."""
    return launches.groupBy("dt", "hr").agg(F.count_distinct("mid").alias("value"))


def dense_hours_vs_yesterday(by_hour: DataFrame, d: str) -> DataFrame:
    """24 rows (hr, yesterday, today) from sparse per-hour values, zero-filled.

    Only the two days are aggregated; the result is pivoted by conditional
    sums and joined onto the fixed 24-hour axis.
    """
    today, yesterday = TM.check_date(d), TM.day_before(d)
    two_days = by_hour.where(F.col("dt").isin(today, yesterday))
    sparse = two_days.groupBy("hr").agg(
        F.sum(F.when(F.col("dt") == yesterday, F.col("value"))).alias("yesterday"),
        F.sum(F.when(F.col("dt") == today, F.col("value"))).alias("today"),
    )
    spark = by_hour.sparkSession
    axis = spark.createDataFrame([(h,) for h in HOURS], "hr string")
    return (
        axis.join(F.broadcast(sparse), "hr", "left")
        .select(
            "hr",
            F.coalesce("yesterday", F.lit(0)).cast("bigint").alias("yesterday"),
            F.coalesce("today", F.lit(0)).cast("bigint").alias("today"),
        )
    )


def change_pct(value: Column, previous: Column) -> Column:
    """(value - previous) / previous * 100; null when previous is null or 0."""
    return F.try_divide((value - previous).cast("double"), previous.cast("double")) * F.lit(100.0)


def day_over_day(daily: DataFrame) -> DataFrame:
    """Each day's value with the calendar day before's; missing days are never skipped.

    Every daily row is emitted twice, as itself and as the previous value of
    the next calendar day; one hash aggregate pairs them, with no self-join.
    """
    day = F.to_date("dt")
    both = daily.select(
        F.inline(
            F.array(
                F.struct(F.col("dt").alias("dt"), F.col("value").alias("cur"), F.lit(None).cast("bigint").alias("prev")),
                F.struct(
                    F.date_add(day, 1).cast("string").alias("dt"),
                    F.lit(None).cast("bigint").alias("cur"),
                    F.col("value").alias("prev"),
                ),
            )
        )
    )
    paired = both.groupBy("dt").agg(F.max("cur").alias("value"), F.max("prev").alias("previous"))
    return paired.where(F.col("value").isNotNull()).select(
        "dt",
        "value",
        "previous",
        F.when(F.col("previous") != 0, change_pct(F.col("value"), F.col("previous"))).alias("change_pct"),
    )


def previous_days(facts: DataFrame) -> DataFrame:
    """Each distinct fact day with the calendar day before it."""
    days = facts.select("dt").distinct()
    return days.select("dt", TM.previous_day(F.col("dt")).alias("previous_dt"))


def user_first_days(launches: DataFrame, history: DataFrame, until: str | None = None) -> DataFrame:
    """First launch day of every non-null user, from logs and stored facts together.

    With ``until`` only days up to it are read; a user's first day is at or
    before ``until`` exactly when it is among those rows.
    """
    days = launches.select("uid", "dt").unionByName(history.select("uid", "dt"))
    days = days.where(F.col("uid").isNotNull())
    if until is not None:
        days = days.where(F.col("dt") <= until)
    return days.groupBy("uid").agg(F.min("dt").alias("first_dt"))


def new_users_by_day(launches: DataFrame, history: DataFrame) -> DataFrame:
    """Users whose first launch ever falls on each day."""
    firsts = user_first_days(launches, history)
    return firsts.groupBy(F.col("first_dt").alias("dt")).agg(F.count(F.lit(1)).alias("value"))


def new_users(launches: DataFrame, history: DataFrame, d: str) -> DataFrame:
    """Users whose first launch ever is day ``d``: one row, 0 when none."""
    d = TM.check_date(d)
    firsts = user_first_days(launches, history, until=d)
    return firsts.agg(F.count(F.when(F.col("first_dt") == d, 1)).alias("value")).select(
        F.lit(d).alias("dt"), "value"
    )


def launch_count(launches: DataFrame) -> DataFrame:
    """Launch records per day, each (topic, partition, offset) once."""
    per_record = launches.select("topic", "partition", "offset", "dt").distinct()
    return per_record.groupBy("dt").agg(F.count(F.lit(1)).alias("launches"))


def top_terms(facts: DataFrame, d: str, field: str = "hr", n: int = 24) -> DataFrame:
    """The ``n`` most frequent non-null values of ``field`` among day ``d``'s facts.

    A top-k: the group count is a hash aggregate, and only ``n`` rows per
    task reach the final ordering.
    """
    if field not in ("hr", "ar", "ch", "vc"):
        raise ValueError(f"unsupported field {field!r}")
    d = TM.check_date(d)
    counts = (
        facts.where((F.col("dt") == d) & F.col(field).isNotNull())
        .groupBy(F.col(field).alias("value"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    order = [F.col("count").desc(), F.col("value").asc()]
    top = counts.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "value", "count"
    )


def dau_by_attribute(facts: DataFrame, field: str) -> DataFrame:
    """Facts per day and value of a fact attribute (channel, version, area); null is its own group."""
    if field not in ("ar", "ch", "vc"):
        raise ValueError(f"unsupported field {field!r}")
    return facts.groupBy("dt", field).agg(F.count(F.lit(1)).alias("value"))


def dau_by_province(facts: DataFrame, provinces: DataFrame) -> DataFrame:
    """Facts per day and province; unmatched or null areas go to 'unknown'.

    The per-(dt, area) counts are aggregated first, so the join meets one
    row per area and day instead of one per device.
    """
    per_area = facts.groupBy("dt", "ar").agg(F.count(F.lit(1)).alias("n"))
    dim = provinces.select("province_id", F.col("name").alias("_pname"), F.col("area_code").alias("ar"))
    joined = per_area.join(dim, "ar", "left")
    return joined.groupBy(
        "dt",
        "province_id",
        F.coalesce(F.col("_pname"), F.lit("unknown")).alias("name"),
    ).agg(F.sum("n").alias("value"))


LATE_AFTER_HOURS = 25


def late_launch_report(launches_with_arrival: DataFrame) -> DataFrame:
    """Per event day: launches arriving over 25 hours after they happened, and devices seen only late."""
    late = TM.arrived_more_than(F.col("timestamp"), F.col("ts"), LATE_AFTER_HOURS)
    per_record = launches_with_arrival.select(
        "topic", "partition", "offset", "dt", "mid", late.alias("late")
    ).distinct()
    per_device = per_record.groupBy("dt", "mid").agg(
        F.count(F.when(F.col("late"), 1)).alias("late_n"),
        F.bool_and("late").alias("only_late"),
    )
    report = per_device.groupBy("dt").agg(
        F.sum("late_n").alias("late_launches"),
        F.count(F.when(F.col("only_late"), 1)).alias("late_only_devices"),
    )
    return report.where(F.col("late_launches") > 0)


def approx_distinct_devices(launches: DataFrame, keys: list[str], lg_config_k: int = 16) -> DataFrame:
    """Approximate distinct devices per group from mergeable HLL sketches.

    ``hll_sketch_agg`` keeps an exact coupon list while a group is small and
    switches to a fixed-size HLL array (2**lg_config_k slots) beyond that, so
    small groups come out exact and large ones within about
    1.04 / sqrt(2**lg_config_k) relative standard error (0.4% for 16).  The
    sketches are partial-aggregated on every task and merged after the
    shuffle; the same sketches can be stored and unioned into coarser periods.
    """
    per = launches.groupBy(*keys).agg(F.hll_sketch_agg("mid", lg_config_k).alias("_sketch"))
    return per.select(*keys, F.hll_sketch_estimate("_sketch").alias("value"))


def event_vs_ingest_day(launches_with_arrival: DataFrame) -> DataFrame:
    """Facts per (event day, arrival day of the kept launch).

    The kept launch has the device-day's least ``ts``; among launches with
    that ``ts`` the earliest arrival counts.  Two hash aggregates find it:
    the earliest arrival per (dt, mid, ts), then ``min_by`` over ``ts``,
    which is exact because each ``ts`` is unique after the first step.
    """
    per_ts = launches_with_arrival.groupBy("dt", "mid", "ts").agg(F.min("timestamp").alias("_arrived"))
    kept = per_ts.groupBy("dt", "mid").agg(F.min_by("_arrived", "ts").alias("_arrived"))
    return kept.groupBy("dt", TM.utc_day_of_timestamp(F.col("_arrived")).alias("ingest_dt")).agg(
        F.count(F.lit(1)).alias("facts")
    )


def facts_to_json(facts: DataFrame) -> DataFrame:
    """Each fact as a compact JSON document; null members are left out."""
    doc = F.to_json(F.struct(*[F.col(c) for c in LAUNCH_COLUMNS]), {"ignoreNullFields": "true"})
    return facts.select("dt", "mid", doc.alias("doc"))
