"""Write jobs, offsets and dashboard panels against their DuckDB reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shopmetrics.plans import dashboard as PB
from shopmetrics.plans import jobs as PJ
from shopmetrics.plans import search as PD
from tests.conftest import assert_same_rows


def _actors_as_json(fn):
    def run(spark, data_dir):
        return fn(spark, data_dir).withColumn("actorList", F.to_json("actorList", {"ignoreNullFields": "false"}))

    run.__name__ = fn.__name__
    return run


CASES = [
    (PJ.collect_app_logs, PJ.COLLECT_APP_LOGS_SQL),
    (PJ.archive_logs, PJ.ARCHIVE_LOGS_SQL),
    (PJ.write_topics, PJ.WRITE_TOPICS_SQL),
    (PJ.batch_dau_facts, PJ.BATCH_DAU_FACTS_SQL),
    (PJ.write_counts, PJ.WRITE_COUNTS_SQL),
    (PJ.scan_day, PJ.SCAN_DAY_SQL),
    (PJ.incremental_dau_append, PJ.INCREMENTAL_DAU_APPEND_SQL),
    (PJ.sink_dau_by_day, PJ.SINK_DAU_BY_DAY_SQL),
    (PJ.sink_duplicates, PJ.SINK_DUPLICATES_SQL),
    (PJ.rebuild_dau_days, PJ.REBUILD_DAU_DAYS_SQL),
    (PJ.read_from_offsets, PJ.READ_FROM_OFFSETS_SQL),
    (PJ.offset_marks_next, PJ.OFFSET_MARKS_NEXT_SQL),
    (PJ.resume_from_offsets, PJ.RESUME_FROM_OFFSETS_SQL),
    (PB.dashboard_totals, PB.DASHBOARD_TOTALS_SQL),
    (PB.dashboard_hourly, PB.DASHBOARD_HOURLY_SQL),
    (PB.dashboard_tiles, PB.DASHBOARD_TILES_SQL),
    (_actors_as_json(PD.movie_upsert), PD.MOVIE_UPSERT_SQL),
    (_actors_as_json(PD.get_documents), PD.GET_DOCUMENTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(query(spark, data_dir), sql, data_dir)
