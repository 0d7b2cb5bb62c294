"""Hand-worked answers for the launch log: routing, rejects, daily and hourly
counts, new users, time zones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopmetrics.operators import activity as A
from shopmetrics.operators import logs as L
from tests import logs_fixture as LF


def _pairs(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_routes_partition_the_input(spark):
    got = dict(_pairs(L.route_counts(LF.records(spark)), "route", "records"))
    assert got == {"start": 9, "event": 2, "reject": 1}


def test_rejects_have_one_reason_each(spark):
    got = _pairs(L.log_rejects(LF.records(spark)), "offset", "reason")
    assert got == [(10, "bad_json"), (11, "no_mid")]


def test_rejects_and_launches_cover_all_starts(spark):
    recs = LF.records(spark)
    starts = L.parse_records(recs).where(F.col("route") == "start").count()
    rejected_starts = L.log_rejects(recs).where(F.col("reason") != "bad_json").count()
    assert L.project_launches(recs).count() + rejected_starts == starts


def test_daily_counts(spark):
    launches = L.launches(LF.records(spark))
    assert dict(_pairs(A.launch_count(launches), "dt", "launches")) == {"2021-04-07": 4, "2021-04-08": 4}
    assert dict(_pairs(A.dau_by_day(launches), "dt", "value")) == {"2021-04-07": 3, "2021-04-08": 3}


def test_first_launch_keeps_the_earliest_row_whole(spark):
    facts = A.first_launch(L.launches(LF.records(spark)))
    m1 = facts.where((F.col("mid") == "m1") & (F.col("dt") == "2021-04-07")).collect()
    assert [(r.hr, r.mi, r.uid) for r in m1] == [("08", "05", "u1")]
    assert facts.count() == 6


def test_first_launch_is_idempotent_and_order_free(spark):
    launches = L.launches(LF.records(spark))
    once = A.first_launch(launches)
    twice = A.first_launch(once)
    assert sorted(once.collect()) == sorted(twice.collect())
    shuffled = A.first_launch(launches.unionByName(launches).orderBy(F.rand(7)))
    assert sorted(once.collect()) == sorted(shuffled.collect())


def test_hours_of_first_launch_and_hourly_active(spark):
    launches = L.launches(LF.records(spark))
    by_hour = _pairs(A.dau_by_hour(launches), "dt", "hr", "value")
    assert by_hour == [
        ("2021-04-07", "08", 1),
        ("2021-04-07", "23", 2),
        ("2021-04-08", "00", 1),
        ("2021-04-08", "09", 2),
    ]
    active = _pairs(A.hourly_active(launches), "dt", "hr", "value")
    assert active == [
        ("2021-04-07", "08", 1),
        ("2021-04-07", "09", 1),
        ("2021-04-07", "23", 2),
        ("2021-04-08", "00", 1),
        ("2021-04-08", "09", 2),
        ("2021-04-08", "22", 1),
    ]


def test_cumulative_reaches_the_daily_total(spark):
    cumulative = A.cumulative_by_hour(A.dau_by_hour(L.launches(LF.records(spark))))
    rows = {(r.dt, r.hr): r.value for r in cumulative.collect()}
    assert len(rows) == 48
    assert rows[("2021-04-07", "07")] == 0 and rows[("2021-04-07", "08")] == 1
    assert rows[("2021-04-07", "23")] == 3 and rows[("2021-04-08", "23")] == 3


def test_new_users_skip_null_and_count_once(spark):
    launches = L.launches(LF.records(spark))
    history = spark.createDataFrame([], "uid string, dt string")
    got = dict(_pairs(A.new_users_by_day(launches, history), "dt", "value"))
    assert got == {"2021-04-07": 2, "2021-04-08": 1}
    assert A.new_users(launches, history, "2021-04-08").collect()[0].value == 1


def test_time_zone_moves_days(spark):
    launches = L.launches(LF.records(spark), tz="Asia/Shanghai")
    got = dict(_pairs(A.dau_by_day(launches), "dt", "value"))
    assert got == {"2021-04-07": 1, "2021-04-08": 4, "2021-04-09": 1}


def test_empty_day_gives_zero_and_dense_zero_hours(spark):
    launches = L.launches(LF.records(spark))
    assert A.dau_total(launches, "2021-05-01").collect()[0].value == 0
    assert A.hourly_vs_yesterday(A.dau_by_hour(launches), "2021-05-01").count() == 0
    dense = A.dense_hours_vs_yesterday(A.dau_by_hour(launches), "2021-05-01").collect()
    assert len(dense) == 24 and all(r.today == 0 and r.yesterday == 0 for r in dense)


def test_dense_hours_sum_to_totals(spark):
    launches = L.launches(LF.records(spark))
    dense = A.dense_hours_vs_yesterday(A.dau_by_hour(launches), "2021-04-08").collect()
    assert sum(r.today for r in dense) == 3 and sum(r.yesterday for r in dense) == 3


def test_future_event_time_is_rejected(spark):
    from shopmetrics.sources.tables import SCHEMAS

    # Made-up records: the second is stamped two hours after it arrived.
    arrival = LF.ARRIVAL
    rows = [
        ("t", 0, 0, None, LF._log("a", "u", int(arrival.timestamp() * 1000) + 3_600_000), arrival),
        ("t", 0, 1, None, LF._log("b", "u", int(arrival.timestamp() * 1000) + 7_200_000), arrival),
    ]
    recs = spark.createDataFrame(rows, SCHEMAS["log_records"])
    assert _pairs(L.log_rejects(recs), "offset", "reason") == [(1, "future_ts")]


@pytest.mark.parametrize(
    "day,expected", [("2024-03-01", "2024-02-29"), ("2021-01-01", "2020-12-31")]
)
def test_previous_day(spark, day, expected):
    df = spark.createDataFrame([(day,)], "dt string")
    assert A.previous_days(df).collect()[0].previous_dt == expected


def test_previous_day_rejects_invalid_dates(spark):
    df = spark.createDataFrame([("2021-02-30",)], "dt string")
    with pytest.raises(Exception):
        A.previous_days(df).collect()


def test_day_over_day_uses_the_calendar_day(spark):
    daily = spark.createDataFrame(
        [("2021-01-01", 4), ("2021-01-02", 5), ("2021-01-04", 2)], "dt string, value long"
    )
    got = {r.dt: r.change_pct for r in A.day_over_day(daily).collect()}
    assert got == {"2021-01-01": None, "2021-01-02": 25.0, "2021-01-04": None}


def test_approximate_counts_match_small_groups_exactly(spark):
    launches = L.launches(LF.records(spark))
    exact = dict(_pairs(A.dau_by_day(launches), "dt", "value"))
    approx = dict(_pairs(A.approx_distinct_devices(launches, ["dt"]), "dt", "value"))
    assert approx == exact


def test_facts_to_json_round_trips(spark):
    import json

    facts = A.first_launch(L.launches(LF.records(spark)))
    docs = {(r.dt, r.mid): json.loads(r.doc) for r in A.facts_to_json(facts).collect()}
    for r in facts.collect():
        doc = docs[(r.dt, r.mid)]
        assert {k: v for k, v in r.asDict().items() if v is not None} == doc
    assert "uid" not in docs[("2021-04-07", "m5")]


def test_late_boundary_is_exact_to_the_microsecond(spark):
    from shopmetrics.sources.tables import SCHEMAS

    # Made-up launches arriving exactly 25 h, and 25 h plus half a millisecond, after their event time.
    event = LF.ms(7, 10, 0)
    base = dt.datetime.fromtimestamp(event / 1000, tz=dt.timezone.utc) + dt.timedelta(hours=25)
    rows = [
        ("t", 0, 0, None, LF._log("a", "u", event), base),
        ("t", 0, 1, None, LF._log("b", "u", event), base + dt.timedelta(microseconds=500)),
    ]
    recs = spark.createDataFrame(rows, SCHEMAS["log_records"])
    got = A.late_launch_report(L.launches(recs, keep_arrival=True)).collect()
    assert [(r.late_launches, r.late_only_devices) for r in got] == [(1, 1)]


def test_approximate_counts_stay_within_bound_for_large_groups(spark):
    # Made-up launches: 300,000 distinct devices on one day, each launching twice.
    ids = spark.range(300_000).select(F.concat(F.lit("mid_"), F.col("id").cast("string")).alias("mid"))
    launches = ids.unionByName(ids).withColumn("dt", F.lit("2021-04-07"))
    est = A.approx_distinct_devices(launches, ["dt"]).collect()[0].value
    assert abs(est - 300_000) <= 0.01 * 300_000


def test_time_parts_follow_daylight_saving(spark):
    from shopmetrics.functions import time as TM

    # 2021-03-14: New York moves from UTC-5 to UTC-4 at 07:00 UTC.
    switch = dt_march(14) + 7 * 3_600_000
    rows = [(switch - 1,), (switch,)]
    df = spark.createDataFrame(rows, "ts long")
    local = TM.local_millis(F.col("ts"), "America/New_York")
    got = [
        (r.d, r.h, r.m)
        for r in df.select(
            TM.day_string(local).alias("d"), TM.hour_string(local).alias("h"), TM.minute_string(local).alias("m")
        ).collect()
    ]
    assert got == [("2021-03-14", "01", "59"), ("2021-03-14", "03", "00")]


def dt_march(day: int) -> int:
    return int(dt.datetime(2021, 3, day, tzinfo=dt.timezone.utc).timestamp() * 1000)
