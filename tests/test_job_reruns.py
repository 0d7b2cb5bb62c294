"""Jobs that write can run again on the folder they wrote to."""

from __future__ import annotations

from shopmetrics.operators.logs import routed_records
from shopmetrics.operators.offsets import read_from_offsets
from shopmetrics.operators.ranking import page
from shopmetrics.plans import jobs
from shopmetrics.sources.tables import SCHEMAS
from tests import logs_fixture


def test_second_append_adds_nothing(spark, sf001, tmp_path):
    out = str(tmp_path / "sink")
    assert jobs.incremental_dau_append(spark, sf001, out=out).count() > 0
    assert jobs.incremental_dau_append(spark, sf001, out=out).count() == 0


def test_new_launches_show_up_in_the_next_scan_of_a_day(spark, tmp_path):
    source, table = str(tmp_path / "logs"), str(tmp_path / "logs" / "log_records.parquet")
    logs_fixture.records(spark, {1}).write.parquet(table)
    assert {r.mid for r in jobs.scan_day(spark, source, "2021-04-07").collect()} == {"m1", "m2"}
    logs_fixture.records(spark, {3}).write.mode("append").parquet(table)
    assert {r.mid for r in jobs.scan_day(spark, source, "2021-04-07").collect()} == {"m1", "m2", "m5"}
    assert jobs.scan_day(spark, source, "2021-04-20").count() == 0


def test_rank_is_a_long(spark):
    df = spark.range(5)
    assert dict(page(df, [df["id"].asc()], 1, 2).dtypes)["rank"] == "bigint"


def test_texts_are_compared_only_where_copies_meet(spark):
    rows = [("t", p, o, None, '{"start":{}}', None) for p in range(2) for o in (1, 2, 2)]
    records = spark.createDataFrame(rows, SCHEMAS["log_records"])
    marks = spark.createDataFrame([("t", 0, 2)], SCHEMAS["offset_marks"])
    got = read_from_offsets(records, marks)
    assert sorted((r.partition, r.offset) for r in got.collect()) == [(0, 2), (1, 1), (1, 2)]
    for df in (got, routed_records(records, keep_value=True)):
        plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
        assert plan.rindex("HashAggregate") < plan.index("Exchange hashpartitioning")


def test_archive_is_compressed_and_verbatim(spark, tmp_path):
    texts = ['{"start":{},"ts":1}', ' {"page": {} } ']
    rows = [(t, "mall-start", "2026-06-01") for t in texts]
    jobs.write_archive(spark.createDataFrame(rows, "value string, dest string, ingest_dt string"), str(tmp_path / "archive"))
    files = list((tmp_path / "archive" / "ingest_dt=2026-06-01").glob("part-*"))
    assert files and all(f.name.endswith(".gz") for f in files)
    assert sorted(r.value for r in spark.read.text(str(tmp_path / "archive")).collect()) == sorted(texts)
