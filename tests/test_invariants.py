"""Laws that tie the activity metrics together, checked on the sf0.01 tables."""

from __future__ import annotations

from collections import defaultdict

from shopmetrics.operators import activity as A
from shopmetrics.operators import logs as L
from shopmetrics.sources.tables import read_log_records


def test_activity_metrics_agree(spark, sf01):
    launches = L.launches(read_log_records(spark, sf01)).cache()
    try:
        daily = {r.dt: r.value for r in A.dau_by_day(launches).collect()}
        by_hour = {(r.dt, r.hr): r.value for r in A.dau_by_hour(launches).collect()}
        active = {(r.dt, r.hr): r.value for r in A.hourly_active(launches).collect()}
        cumulative = {(r.dt, r.hr): r.value for r in A.cumulative_by_hour(A.dau_by_hour(launches)).collect()}
        counts = {r.dt: r.launches for r in A.launch_count(launches).collect()}
        facts = A.first_launch(launches).count()
    finally:
        launches.unpersist()

    per_day = defaultdict(int)
    for (d, _), v in by_hour.items():
        per_day[d] += v
    assert dict(per_day) == daily
    assert sum(daily.values()) == facts
    for key, v in by_hour.items():
        assert active[key] >= v
    for d, v in daily.items():
        assert cumulative[(d, "23")] == v
        series = [cumulative[(d, f"{h:02d}")] for h in range(24)]
        assert series == sorted(series)
        assert counts[d] >= v
