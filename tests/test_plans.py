"""Plan shapes that matter at scale: pruning, partial aggregation before
shuffles, group limits, one JSON parse per record, and no Python in the
data path."""

from __future__ import annotations

import contextlib
import io

import pytest

from shopmetrics.plans import activity, jobs, sales, search

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def operators(plan: str) -> str:
    return plan.split("\n\n")[0]


def test_each_record_is_parsed_once(spark, sf01):
    plan = plan_of(activity.dau_by_day(spark, sf01))
    blocks = [b for b in plan.split("\n\n") if b.startswith("(")]
    filters = [b for b in blocks if b.split("\n")[0].split(" ", 1)[1].startswith("Filter")]
    assert all("from_json" not in b for b in filters)
    typed_parses = sum(b.count("from_json(StructField(common,StructType") for b in blocks)
    assert typed_parses == 1
    fallback = [b for b in blocks if "from_json(StructField(common,StringType" in b]
    assert len(fallback) == 1 and "CASE WHEN" in fallback[0] and "END" in fallback[0]


def test_first_launch_limits_groups_on_both_sides_of_one_shuffle(spark, sf01):
    ops = operators(plan_of(activity.first_launch(spark, sf01)))
    assert ops.count("WindowGroupLimit") == 2
    between = ops.split("WindowGroupLimit")[1]
    assert "Exchange" in between


def test_distinct_counts_are_hash_aggregates(spark, sf01):
    ops = operators(plan_of(activity.dau_by_day(spark, sf01)))
    assert "HashAggregate" in ops and "SortAggregate" not in ops
    ops = operators(plan_of(activity.event_vs_ingest_day(spark, sf01)))
    assert "SortAggregate" not in ops


def test_scan_day_prunes_partitions(spark, sf01):
    plan = plan_of(jobs.scan_day(spark, sf01, "2026-06-02"))
    assert "PartitionFilters: [isnotnull(dt" in plan and "= 2026-06-02)" in plan


def test_one_day_panels_push_arrival_times_to_the_scan(spark, sf01):
    for query in (activity.dau_total, activity.hourly_vs_yesterday, activity.hourly_active_vs_yesterday, activity.top_terms):
        pushed = [line for line in plan_of(query(spark, sf01)).split("\n") if line.startswith("PushedFilters")]
        assert any("GreaterThanOrEqual(timestamp" in line for line in pushed)


def test_pages_are_top_k(spark, sf01):
    ops = operators(plan_of(search.movie_search(spark, sf01)))
    assert "TakeOrderedAndProject" in ops


def test_sales_scans_are_pruned(spark, sf01):
    plan = plan_of(sales.sale_detail(spark, sf01))
    assert "ReadSchema: struct<user_id:bigint,user_level:int,birthday:date,gender:string>" in plan
