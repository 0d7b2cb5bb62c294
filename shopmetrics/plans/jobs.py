"""Batch jobs that write tables: the log collector, the daily fact table and
its incremental, resumable and backfill variants.

Each job takes the input folder and an output folder.  When no output folder
is given, a fresh one is made under the session's shared folder
(``spark.checkpoint.dir``), so runs never collide.  Every job returns what a
caller would read back from what it wrote.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.functions.time import check_date
from shopmetrics.operators import activity as A
from shopmetrics.operators import facts as FT
from shopmetrics.operators import logs as L
from shopmetrics.operators import offsets as OF
from shopmetrics.plans.logs import LAUNCHES_SQL, RECORDS_SQL
from shopmetrics.plans.upkeep import append_new_launches, current_tables
from shopmetrics.session import new_run_dir, shared_dir
from shopmetrics.sources.tables import FACT_COLUMNS, read_fact_table, read_log_records, read_table

DEFAULT_DAY = "2026-06-02"


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log_records(spark, data_dir)


# ---------------------------------------------------------------- collector

def write_routed(records: DataFrame, out: str) -> None:
    """Each distinct record written once, into the folder of its destination.

    ``dest=mall-start`` and ``dest=mall-event`` are the topic folders
    (texts unchanged, unkeyed) and ``dest=quarantine`` holds rejects with
    their reason.  One parse and one write; the written table then serves
    every later step of the job, which cuts the lineage without another copy.
    """
    routed = L.with_destination(L.routed_records(records, keep_value=True))
    routed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dest").parquet(out)


def read_routed(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(L.ROUTED_SCHEMA).parquet(out)


def write_archive(routed: DataFrame, out: str) -> None:
    """Every parsed log text verbatim, as gzipped text files partitioned by arrival day."""
    kept = routed.where(F.col("dest") != L.QUARANTINE).select("value", "ingest_dt").hint("rebalance", "ingest_dt")
    kept.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("ingest_dt").text(out, compression="gzip")


def collect_app_logs(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Collector: route every record to its topic folder or the quarantine, and archive by arrival day."""
    out = out or new_run_dir(spark, "collector")
    write_routed(_records(spark, data_dir), f"{out}/routed")
    routed = read_routed(spark, f"{out}/routed")
    write_archive(routed, f"{out}/archive")
    return routed.select("topic", "partition", "offset", L.route_of_destination(F.col("dest")).alias("route"), "ingest_dt")


def archive_logs(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Archive parsed logs by arrival day and report records per day."""
    out = out or new_run_dir(spark, "archive")
    write_routed(_records(spark, data_dir), f"{out}/routed")
    routed = read_routed(spark, f"{out}/routed")
    write_archive(routed, f"{out}/archive")
    kept = routed.where(F.col("dest") != L.QUARANTINE)
    return kept.groupBy("ingest_dt").agg(F.count(F.lit(1)).alias("records"))


def write_topics(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Publish launches and events to their topic folders and report records per topic."""
    out = out or new_run_dir(spark, "topics")
    write_routed(_records(spark, data_dir), out)
    routed = read_routed(spark, out).select(L.route_of_destination(F.col("dest")).alias("route"))
    return L.topic_counts(routed)


# ---------------------------------------------------------------- daily facts


def build_fact_table(spark: SparkSession, data_dir: str, out: str, tz: str = "UTC") -> int:
    """Write first launches of all logs partitioned by day, plus the launch quarantine.

    Records are parsed once: launches and rejected launches (with their
    text) are checkpointed together, and both writes read that checkpoint.
    Returns the number of facts written.
    """
    shared_dir(spark)
    parsed = L.with_launch_times(L.parse_records(_records(spark, data_dir), keep_value=True), tz)
    starts = L.with_ingest_day(parsed).where(F.col("route") == "start").select(
        "topic",
        "partition",
        "offset",
        "reason",
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
        "ingest_dt",
        *L.LAUNCH_COLUMNS,
    ).checkpoint(eager=True)
    rejected = starts.where(F.col("reason").isNotNull())
    rejected.select("topic", "partition", "offset", "reason", "value", "ingest_dt").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("ingest_dt").parquet(f"{out}/quarantine")
    launches = starts.where(F.col("reason").isNull())
    return FT.write_facts(A.first_launch(launches), f"{out}/facts")


def batch_dau_facts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Batch job: write the daily fact table and read it back."""
    out = out or new_run_dir(spark, "dau")
    build_fact_table(spark, data_dir, out)
    return read_fact_table(spark, f"{out}/facts")


def write_counts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Rows written into each day partition by the batch fact job."""
    out = out or new_run_dir(spark, "dau")
    build_fact_table(spark, data_dir, out)
    return FT.rows_per_day(spark, f"{out}/facts")


def scan_day(spark: SparkSession, data_dir: str, d: str = DEFAULT_DAY) -> DataFrame:
    """All facts of one day, read from the day's partition of the table that is kept up to date."""
    d = check_date(d)
    return read_fact_table(spark, f"{current_tables(spark, data_dir)}/facts").where(F.col("dt") == d)


def seed_sink(spark: SparkSession, data_dir: str, out: str) -> str:
    """Copy the stored facts (``dau_history``) into a day-partitioned sink at ``out``, unless there is one already."""
    history = read_table(spark, data_dir, "dau_history")
    history.select(*FACT_COLUMNS).hint("rebalance", "dt").write.mode("ignore").partitionBy("dt").parquet(out)
    return out


def append_with_report(facts: DataFrame, run: str) -> DataFrame:
    """Append unseen facts to ``run/facts`` and record rows per day under ``run/write_counts``.

    The report is computed from the checkpointed new rows, so it describes
    exactly what this write carried.  Returns the appended rows.
    """
    new, _ = FT.append_unseen(facts, f"{run}/facts")
    report = new.groupBy("dt").agg(F.count(F.lit(1)).alias("rows"))
    report.withColumn("written_at", F.lit(time.time_ns())).write.mode("append").parquet(f"{run}/write_counts")
    return new


def incremental_dau_append(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Append first launches for device-days the sink lacks; returns the appended rows."""
    run = out or new_run_dir(spark, "sink")
    seed_sink(spark, data_dir, f"{run}/facts")
    facts = A.first_launch(L.launches(_records(spark, data_dir)))
    return append_with_report(facts, run)


def sink_dau_by_day(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Daily active devices read from the sink after the incremental append."""
    run = out or new_run_dir(spark, "sink")
    incremental_dau_append(spark, data_dir, run)
    stored = read_fact_table(spark, f"{run}/facts")
    return stored.groupBy("dt").agg(F.count_distinct("mid").alias("value"))


def sink_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device-days the stored table holds more than once."""
    history = read_table(spark, data_dir, "dau_history")
    per_key = history.groupBy("dt", "mid").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(F.struct(*FACT_COLUMNS)).alias("distinct_rows"),
    )
    return per_key.where(F.col("copies") > 1)


def rebuild_dau_days(
    spark: SparkSession, data_dir: str, a: str = "2026-05-30", b: str = "2026-06-03", out: str | None = None
) -> DataFrame:
    """Backfill days a..b of a sink seeded from ``dau_history``; returns those days."""
    sink = seed_sink(spark, data_dir, out or f"{new_run_dir(spark, 'rebuild')}/facts")
    facts = A.first_launch(L.launches(_records(spark, data_dir)))
    FT.rebuild_days(facts, sink, a, b)
    return read_fact_table(spark, sink).where(F.col("dt").between(a, b))


# ---------------------------------------------------------------- offsets


def read_from_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records from the committed marks on."""
    return OF.read_from_offsets(_records(spark, data_dir), read_table(spark, data_dir, "offset_marks"))


def offset_marks_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marks to commit after consuming every record."""
    return OF.next_marks(_records(spark, data_dir), read_table(spark, data_dir, "offset_marks"))


def resume_from_offsets(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Append new facts from the committed marks on, then save where the run ended.

    The first run on ``out`` starts at the marks of ``offset_marks`` with the facts of
    ``dau_history``, later ones where the last one ended.
    """
    marks = {(r["topic"], r["partition"]): r["next_offset"] for r in read_table(spark, data_dir, "offset_marks").collect()}
    return append_new_launches(_records(spark, data_dir), out or new_run_dir(spark, "resume"), marks, read_table(spark, data_dir, "dau_history"))


# Reference SQL (DuckDB) for the same queries.

COLLECT_APP_LOGS_SQL = RECORDS_SQL + """
SELECT topic, "partition", "offset", route, ingest_dt FROM routed"""

ARCHIVE_LOGS_SQL = RECORDS_SQL + """
SELECT ingest_dt, count(*) AS records FROM routed WHERE route <> 'reject' GROUP BY ingest_dt"""

WRITE_TOPICS_SQL = RECORDS_SQL + """
SELECT t.topic, count(r.route) AS records
FROM (VALUES ('mall-start', 'start'), ('mall-event', 'event')) t(topic, route)
LEFT JOIN routed r ON r.route = t.route GROUP BY t.topic"""

BATCH_DAU_FACTS_SQL = LAUNCHES_SQL + "\nSELECT * FROM facts"

WRITE_COUNTS_SQL = LAUNCHES_SQL + "\nSELECT dt, count(*) AS rows FROM facts GROUP BY dt"

SCAN_DAY_SQL = LAUNCHES_SQL + f"\nSELECT * FROM facts WHERE dt = '{DEFAULT_DAY}'"

INCREMENTAL_DAU_APPEND_SQL = LAUNCHES_SQL + """
SELECT * FROM facts f WHERE NOT EXISTS (SELECT 1 FROM dau_history h WHERE h.dt = f.dt AND h.mid = f.mid)"""

SINK_DAU_BY_DAY_SQL = LAUNCHES_SQL + """
SELECT dt, count(DISTINCT mid) AS value FROM (
  SELECT dt, mid FROM dau_history
  UNION ALL
  SELECT dt, mid FROM facts f WHERE NOT EXISTS (SELECT 1 FROM dau_history h WHERE h.dt = f.dt AND h.mid = f.mid))
GROUP BY dt"""

SINK_DUPLICATES_SQL = """
SELECT dt, mid, count(*) AS copies, count(DISTINCT (mid, uid, ar, ch, vc, dt, hr, mi, ts)) AS distinct_rows
FROM dau_history GROUP BY dt, mid HAVING count(*) > 1"""

REBUILD_DAU_DAYS_SQL = LAUNCHES_SQL + "\nSELECT * FROM facts WHERE dt BETWEEN '2026-05-30' AND '2026-06-03'"

READ_FROM_OFFSETS_SQL = """
SELECT DISTINCT r.topic, r."partition", r."offset", r.value, r."timestamp"
FROM log_records r LEFT JOIN offset_marks m ON m.topic = r.topic AND m."partition" = r."partition"
WHERE m.next_offset IS NULL OR r."offset" >= m.next_offset"""

OFFSET_MARKS_NEXT_SQL = """
SELECT coalesce(m.topic, c.topic) AS topic, coalesce(m."partition", c."partition") AS "partition",
  greatest(m.next_offset, c.seen) AS next_offset
FROM offset_marks m FULL OUTER JOIN
  (SELECT topic, "partition", max("offset") + 1 AS seen FROM log_records GROUP BY 1, 2) c
  ON c.topic = m.topic AND c."partition" = m."partition"
"""

RESUME_FROM_OFFSETS_SQL = LAUNCHES_SQL.replace(
    "SELECT DISTINCT topic, \"partition\", \"offset\", \"timestamp\", value FROM log_records",
    """SELECT DISTINCT r.topic, r."partition", r."offset", r."timestamp", r.value FROM log_records r
  LEFT JOIN offset_marks m ON m.topic = r.topic AND m."partition" = r."partition"
  WHERE m.next_offset IS NULL OR r."offset" >= m.next_offset""",
) + """
SELECT * FROM facts f WHERE NOT EXISTS (SELECT 1 FROM dau_history h WHERE h.dt = f.dt AND h.mid = f.mid)"""
