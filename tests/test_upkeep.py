"""Tables kept up to date run by run: what each run takes in, and what a repeated or late one changes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shopmetrics.operators import activity as A
from shopmetrics.operators import logs as L
from shopmetrics.operators import runs as R
from shopmetrics.plans import upkeep
from shopmetrics.session import new_run_dir
from shopmetrics.sources.tables import read_fact_table, read_table
from tests.conftest import assert_same_rows, rows_of_spark


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_users_match_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(upkeep.user_first_launch(spark, data_dir), upkeep.USER_FIRST_LAUNCH_SQL, data_dir)


def parts(spark, data_dir, n=3):
    """The log as it stood at ``n`` points in time, partition 5 appearing last."""
    records = read_table(spark, data_dir, "log_records")
    ends = {r["partition"]: r["m"] for r in records.groupBy("partition").agg(F.max("offset").alias("m")).collect()}
    share = F.element_at(F.create_map(*(F.lit(v) for p, m in ends.items() for v in (p, m))), F.col("partition"))
    return [records.where((F.col("offset") <= share * i / n) & ((F.col("partition") != 5) | (i == n))) for i in range(1, n + 1)]


def test_tables_grow_to_what_one_run_gives(spark, sf001):
    folder, history = new_run_dir(spark, "upkeep-test"), read_table(spark, sf001, "dau_history")
    *_, whole = logs = parts(spark, sf001)
    changes = [upkeep.take_in(part, folder).collect() for part in logs]
    facts = A.first_launch(L.launches(whole))
    assert rows_of_spark(read_fact_table(spark, f"{folder}/facts")) == rows_of_spark(facts)
    assert sum(r["added"] for run in changes for r in run) == facts.count() and any(r["replaced"] for run in changes for r in run)
    last = {r["dt"]: r["facts"] for run in changes for r in run}
    assert last == {r["dt"]: r["count"] for r in facts.groupBy("dt").count().collect()}
    assert upkeep.take_in(whole, folder).count() == 0
    once = new_run_dir(spark, "upkeep-test")
    upkeep.take_in_history(history, folder)
    upkeep.take_in(whole, once)
    upkeep.take_in_history(history, once)
    upkeep.take_in_history(history, once)
    assert rows_of_spark(read_fact_table(spark, f"{folder}/users")) == rows_of_spark(read_fact_table(spark, f"{once}/users"))


def test_appending_runs_again_after_a_failure(spark, sf001, monkeypatch):
    folder = new_run_dir(spark, "upkeep-test")
    first, _, whole = parts(spark, sf001)
    upkeep.append_new_launches(first, folder)

    def fail(*_):
        raise RuntimeError("lost before the positions were saved")

    with monkeypatch.context() as broken:
        broken.setattr(R, "finish_run", fail)
        with pytest.raises(RuntimeError):
            upkeep.append_new_launches(whole, folder)
    again = upkeep.append_new_launches(whole, folder)
    table = upkeep.facts_by_run(spark, folder)
    assert again.count() == table.where("run = 2").count() > 0
    keys = rows_of_spark(table.select("dt", "mid"))
    assert keys == rows_of_spark(L.launches(whole).select("dt", "mid").distinct())
    assert upkeep.append_new_launches(whole, folder).count() == 0
