"""Resuming from committed read positions."""

from __future__ import annotations

import json

from shopmetrics.operators import offsets as OF
from shopmetrics.operators.runs import saved_marks
from shopmetrics.plans import jobs
from shopmetrics.session import new_run_dir
from shopmetrics.sources.tables import read_table


def test_second_run_after_commit_reads_nothing(spark, sf01):
    out = new_run_dir(spark, "resume-test")
    appended = jobs.resume_from_offsets(spark, sf01, out)
    assert appended.count() > 0
    marks = saved_marks(spark, out)
    records = read_table(spark, sf01, "log_records")
    assert OF.records_from_marks(records, marks).count() == 0
    assert jobs.resume_from_offsets(spark, sf01, out).count() == 0
    old = read_table(spark, sf01, "offset_marks")
    moved = {(r.topic, r.partition): r.next_offset for r in marks.collect()}
    for r in old.collect():
        assert moved[(r.topic, r.partition)] >= r.next_offset


def test_append_reports_rows_per_day(spark, sf01):
    out = new_run_dir(spark, "append-test")
    appended = jobs.incremental_dau_append(spark, sf01, out)
    report = {r.dt: r.rows for r in spark.read.parquet(f"{out}/write_counts").collect()}
    per_day = {r.dt: r["count"] for r in appended.groupBy("dt").count().collect()}
    assert report == per_day and sum(report.values()) == appended.count()
