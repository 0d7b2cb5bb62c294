"""Streaming collector: route each arriving log to its topic folder, the
arrival-day archive or the quarantine, continuously and restartably.

Each record is stored once, however late it is read (see ``deliveries``).
``routed`` holds the records by arrival day and destination: the two topic
folders and the quarantine.  ``archive`` holds the texts by arrival day, gzipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopmetrics.operators import logs as L
from shopmetrics.streaming import deliveries as D


def routed(records: DataFrame) -> DataFrame:
    """Every delivery in the at-rest layout, with its arrival day and text."""
    return L.with_destination(L.with_ingest_day(L.parse_records(records, keep_value=True)))


def start_collector(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start the collector; outputs land under ``out/routed`` and ``out/archive``."""

    def archive(stored: DataFrame, batch_id: int) -> None:
        kept = stored.where(F.col("dest") != L.QUARANTINE).select("value", "ingest_dt")
        D.replace_batch(kept, batch_id, ["ingest_dt"]).text(f"{out}/archive", compression="gzip")

    D.create_table(records.sparkSession, f"{out}/routed", L.ROUTED_SCHEMA)
    return (
        records.writeStream.foreachBatch(D.store_new(f"{out}/routed", L.ROUTED_SCHEMA, ["ingest_dt", "dest"], routed, archive))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "3 seconds"}))
        .start()
    )


def read_routes(spark: SparkSession, out: str) -> DataFrame:
    """Route and arrival day of every record the collector has written."""
    routed = D.read_table(spark, f"{out}/routed", L.ROUTED_SCHEMA)
    return routed.select("topic", "partition", "offset", L.route_of_destination(F.col("dest")).alias("route"), "ingest_dt")
