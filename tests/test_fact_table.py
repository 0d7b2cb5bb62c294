"""Writes to the day-partitioned fact table: overwrite by day, append of
unseen device-days, and backfill of a day range.  Rows are made up."""

from __future__ import annotations

from shopmetrics.operators import facts as FT
from shopmetrics.session import new_run_dir
from shopmetrics.sources.tables import FACT_SCHEMA, read_fact_table


def fact(spark, rows):
    return spark.createDataFrame(
        [(mid, "u", "a", "c", "v", dt, "10", "00", 1) for mid, dt in rows], FACT_SCHEMA
    )


def keys(df):
    return sorted((r.dt, r.mid) for r in df.select("dt", "mid").collect())


def test_overwrite_replaces_only_written_days(spark):
    path = new_run_dir(spark, "facts-test")
    assert FT.write_facts(fact(spark, [("a", "2021-01-01"), ("b", "2021-01-02")]), path) == 2
    FT.write_facts(fact(spark, [("c", "2021-01-02")]), path)
    assert keys(read_fact_table(spark, path)) == [("2021-01-01", "a"), ("2021-01-02", "c")]
    counts = {r.dt: r.rows for r in FT.rows_per_day(spark, path).collect()}
    assert counts == {"2021-01-01": 1, "2021-01-02": 1}


def test_append_adds_only_unseen_device_days(spark):
    path = new_run_dir(spark, "facts-test")
    FT.write_facts(fact(spark, [("a", "2021-01-01")]), path)
    new, n = FT.append_unseen(fact(spark, [("a", "2021-01-01"), ("a", "2021-01-02"), ("b", "2021-01-01")]), path)
    assert n == 2 and keys(new) == [("2021-01-01", "b"), ("2021-01-02", "a")]
    again, n2 = FT.append_unseen(fact(spark, [("a", "2021-01-01"), ("a", "2021-01-02")]), path)
    assert n2 == 0 and again.count() == 0
    assert len(keys(read_fact_table(spark, path))) == 3


def test_rebuild_replaces_the_range_and_empties_days_without_facts(spark):
    path = new_run_dir(spark, "facts-test")
    FT.write_facts(fact(spark, [("a", "2021-01-01"), ("b", "2021-01-02"), ("c", "2021-01-03"), ("d", "2021-01-04")]), path)
    rebuilt = fact(spark, [("x", "2021-01-02"), ("y", "2021-01-09")])
    FT.rebuild_days(rebuilt, path, "2021-01-02", "2021-01-03")
    assert keys(read_fact_table(spark, path)) == [("2021-01-01", "a"), ("2021-01-02", "x"), ("2021-01-04", "d")]
    FT.rebuild_days(rebuilt, path, "2021-01-02", "2021-01-03")
    assert keys(read_fact_table(spark, path)) == [("2021-01-01", "a"), ("2021-01-02", "x"), ("2021-01-04", "d")]
