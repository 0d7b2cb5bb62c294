"""Writes to the day-partitioned daily-active fact table.

The table is plain Parquet partitioned by ``dt``; readers pass an explicit
schema so ``dt`` stays text and day filters prune partitions.

* ``write_facts`` replaces exactly the days present in the written rows
  (dynamic partition overwrite), so rerunning a batch leaves no duplicates.
* ``unseen_facts`` keeps facts whose (dt, mid) the table does not hold; the
  anti-join reads only the days being appended, because the join on ``dt``
  lets Spark prune the table's partitions at run time.
* ``rebuild_days`` replaces a closed range of days, removing days that no
  longer have any facts.

Every write reports its row count through an ``Observation``: the count is
gathered while the rows are written, with no second pass over the data.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shopmetrics.functions import time as TM
from shopmetrics.sources.tables import FACT_COLUMNS, read_fact_table


def write_facts(facts: DataFrame, path: str, mode: str = "overwrite") -> int:
    """Write facts partitioned by ``dt``; returns the number of rows written.

    With ``mode="overwrite"`` only the days present in ``facts`` are replaced.
    The rows are rebalanced by day first, so each day is written by a few
    tasks as files of a sensible size (adaptive execution splits a heavy day
    across tasks and merges light ones) instead of one small file per task
    and day.
    """
    obs = Observation(f"fact_write_{uuid.uuid4().hex}")
    observed = facts.select(*FACT_COLUMNS).observe(obs, F.count(F.lit(1)).alias("rows")).hint("rebalance", "dt")
    (
        observed.write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("dt")
        .parquet(path)
    )
    try:
        return int(obs.get["rows"])
    except Exception:
        # The write succeeded but no task ran, so no metric was reported: nothing was written.
        return 0


def rows_per_day(spark: SparkSession, path: str, days: list[str] | None = None) -> DataFrame:
    """Rows stored per ``dt`` partition, read from file metadata only."""
    table = read_fact_table(spark, path)
    if days is not None:
        table = table.where(F.col("dt").isin(days))
    return table.groupBy("dt").agg(F.count(F.lit(1)).alias("rows"))


def unseen_facts(facts: DataFrame, table: DataFrame) -> DataFrame:
    """Facts whose (dt, mid) the stored table does not already hold."""
    return facts.join(table.select("dt", "mid"), ["dt", "mid"], "left_anti").select(*FACT_COLUMNS)


def days_of(facts: DataFrame) -> list[str]:
    """Distinct days of a set of facts.

    The list is bounded by the calendar days one run covers, not by the
    number of rows, and is used to prune the stored table's partitions.
    """
    return sorted(r["dt"] for r in facts.select("dt").distinct().collect())


def append_unseen(facts: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Append facts for device-days the table lacks; returns (appended rows, count).

    The facts are checkpointed first; the stored table is then read only for
    the days they cover (an anti-join gets no run-time partition pruning, so
    the day list is applied as a partition filter).  The new rows are
    checkpointed before the write, so the anti-join is never re-evaluated
    against a table that already contains them.
    """
    spark = facts.sparkSession
    facts = facts.checkpoint(eager=True)
    stored = read_fact_table(spark, path).where(F.col("dt").isin(days_of(facts)))
    new = unseen_facts(facts, stored).checkpoint(eager=True)
    written = write_facts(new, path, mode="append")
    return new, written


def first_of(rows: DataFrame, stored: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """``fact, before``: for each ``key`` of ``rows``, the first of its rows there and in ``stored``, and the stored one.

    Rows are ordered by the columns ``order``, nulls last.
    """
    rank = F.struct(*(c for name in order for c in (F.col(f"fact.{name}").isNull(), F.col(f"fact.{name}"))))
    fact = F.struct(*FACT_COLUMNS).alias("fact")
    both = rows.select(fact, F.lit(False).alias("_old")).union(stored.select(fact, F.lit(True)))
    merged = both.groupBy(*(F.col(f"fact.{k}") for k in key)).agg(
        F.min_by("fact", rank).alias("fact"), F.min_by(F.when(F.col("_old"), F.col("fact")), F.when(F.col("_old"), rank)).alias("before")
    )
    return merged.select("fact", "before")


def _day_list(a: str, b: str) -> list[str]:
    first, last = _dt.date.fromisoformat(TM.check_date(a)), _dt.date.fromisoformat(TM.check_date(b))
    if last < first:
        raise ValueError("the range ends before it starts")
    return [(first + _dt.timedelta(days=i)).isoformat() for i in range((last - first).days + 1)]


def rebuild_days(facts: DataFrame, path: str, a: str, b: str) -> int:
    """Replace days ``a``..``b`` of the table with ``facts`` of those days.

    Days that have facts are replaced by dynamic partition overwrite.  A day
    in the range without any fact is overwritten with an empty result
    through a static-partition ``INSERT OVERWRITE`` on a temporary catalog
    entry for the table, which empties that one partition.
    """
    spark = facts.sparkSession
    days = _day_list(a, b)
    in_range = facts.where(F.col("dt").between(a, b))
    written = write_facts(in_range, path, mode="overwrite")
    stored_days = {r["dt"] for r in rows_per_day(spark, path, days).select("dt").collect()}
    rebuilt = {r["dt"] for r in in_range.select("dt").distinct().collect()}
    stale = sorted(stored_days - rebuilt)
    if stale:
        clear_days(spark, path, stale)
    return written


def clear_days(spark: SparkSession, path: str, days: list[str]) -> None:
    """Empty the partitions of ``days``."""
    name = f"facts_{uuid.uuid4().hex}"
    cols = ", ".join(f"{c} STRING" for c in FACT_COLUMNS if c not in ("ts", "dt"))
    spark.sql(
        f"CREATE TABLE {name} ({cols}, ts BIGINT, dt STRING) USING parquet PARTITIONED BY (dt) LOCATION '{path}'"
    )
    try:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        empty = ", ".join(
            f"CAST(NULL AS {'BIGINT' if c == 'ts' else 'STRING'}) AS {c}" for c in FACT_COLUMNS if c != "dt"
        )
        for day in days:
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (dt = '{day}') SELECT {empty} FROM range(0)")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
