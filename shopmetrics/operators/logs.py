"""Parsing, routing and validation of raw app-log records.

Every record of the log topic gets one route: ``reject`` when its value is
not a JSON object, ``start`` (a launch) when it has a non-null ``start``
member, ``event`` otherwise.  Launches additionally need a device id and a
valid event time; launches that lack them are quarantined with a reason.

Each record's JSON is parsed once (see ``parse_records``); later filters
on route or reason cannot make Spark parse it again.

The topic delivers some records twice as identical rows.  Operators that
count records deduplicate on ``(topic, partition, offset)`` after the record
has been reduced to a few narrow columns.  Only the collector, which must
write every text exactly once, carries the text through its deduplication.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmetrics.functions import json_logs as J
from shopmetrics.functions import time as TM

RECORD_KEY = ["topic", "partition", "offset"]
ROUTES = ["start", "event", "reject"]
LAUNCH_COLUMNS = ["mid", "uid", "ar", "ch", "vc", "dt", "hr", "mi", "ts"]

# A launch may be stamped at most this long after the record arrived.
MAX_CLOCK_SKEW_MS = 3_600_000
# 0001-01-01: an earlier time has no calendar day.
FIRST_DAY_MS = -62_135_596_800_000


def _once(*fields: Column) -> Column:
    """Materialise expressions as generator output.

    Filters on a generator's output cannot be pushed below it, so an
    expensive expression computed this way (a JSON parse) runs exactly once
    per row, even when later steps filter on its fields.
    """
    return F.inline(F.array(F.struct(*fields)))


def parse_records(records: DataFrame, keep_value: bool = False) -> DataFrame:
    """One row per input row with route, reject reason and typed log fields.

    Columns: topic, partition, offset, timestamp, [value,] route, reason,
    the eight ``common`` members, has_start, page_id, last_page_id, item,
    item_type, during_time, ts.

    The typed parse runs once per record; only records it flags are parsed
    again as raw text, to tell invalid text from an object whose ``common``
    or ``page`` is not an object.  Both results are produced as generator
    output so that no later filter can duplicate the work.
    """
    carried = [*RECORD_KEY, "timestamp", *(["value"] if keep_value else [])]
    inner = [*RECORD_KEY, "timestamp", "value"]
    fast = records.select(*inner, _once(J.typed(F.col("value")).alias("_fast")))
    clean = F.col("_fast").isNotNull() & F.col(f"_fast.{J.CORRUPT}").isNull()
    checked = fast.select(
        *inner,
        "_fast",
        _once(clean.alias("_clean"), F.when(~clean, J.envelope(F.col("value"))).alias("_raw")),
    )
    clean, raw, typed = F.col("_clean"), F.col("_raw"), F.col("_fast")
    members = checked.select(
        *carried,
        _once(
            (clean | (raw.isNotNull() & raw[J.CORRUPT].isNull())).alias("_obj"),
            F.when(clean, J.has_start(typed)).otherwise(J.has_start(raw)).alias("_start"),
            F.when(clean, typed["common"]).otherwise(J.member_object(raw["common"], J.COMMON_SCHEMA)).alias("_common"),
            F.when(clean, typed["page"]).otherwise(J.member_object(raw["page"], J.PAGE_SCHEMA)).alias("_page"),
            J.integer_or_null(F.when(clean, typed["ts"]).otherwise(raw["ts"])).alias("ts"),
        ),
    )
    obj, start, page = F.col("_obj"), F.col("_start"), F.col("_page")
    route = F.when(~obj, "reject").when(start, "start").otherwise("event")
    mid = F.col("_common.mid")
    reason = (
        F.when(~obj, "bad_json")
        .when(~start, None)
        .when(mid.isNull() | (mid == ""), "no_mid")
        .when(F.col("ts").isNull() | (F.col("ts") < FIRST_DAY_MS), "no_ts")
        .when(F.col("ts") > F.unix_millis("timestamp") + MAX_CLOCK_SKEW_MS, "future_ts")
    )
    return members.select(
        *carried,
        route.alias("route"),
        reason.alias("reason"),
        *[F.col("_common")[c].alias(c) for c in J.COMMON_FIELDS],
        F.when(obj, start).alias("has_start"),
        *[page[c].alias(c) for c in ("page_id", "last_page_id", "item", "item_type")],
        J.integer_or_null(page["during_time"]).alias("during_time"),
        F.col("ts"),
    )


def has_valid_time() -> Column:
    """Whether a parsed record has an event time on some calendar day, and none far ahead of its arrival."""
    return F.col("ts").isNotNull() & (F.col("ts") >= FIRST_DAY_MS) & (F.col("ts") <= F.unix_millis("timestamp") + MAX_CLOCK_SKEW_MS)


def parse_logs(records: DataFrame) -> DataFrame:
    """Typed fields of every record whose value is a JSON object, once per record."""
    parsed = parse_records(records).where(F.col("route") != "reject")
    return parsed.select(
        *RECORD_KEY, *J.COMMON_FIELDS, "has_start", "page_id", "during_time", "ts"
    ).distinct()


def with_ingest_day(df: DataFrame) -> DataFrame:
    """Add ``ingest_dt``, the UTC arrival day of the record."""
    return df.withColumn("ingest_dt", TM.utc_day_of_timestamp(F.col("timestamp")))


def once_each(rows: DataFrame) -> DataFrame:
    """Distinct rows that carry the text of a record.

    Copies of a record meet before any are compared.  Comparing the rows of
    each input split first would hold nearly all of its text in memory and
    drop next to nothing.
    """
    return rows.repartition(*RECORD_KEY).distinct()


def routed_records(records: DataFrame, keep_value: bool = False) -> DataFrame:
    """Route, reason and arrival day per distinct record (narrow unless ``keep_value``)."""
    parsed = with_ingest_day(parse_records(records, keep_value=keep_value))
    cols = [*RECORD_KEY, "route", "reason", "ingest_dt"] + (["value"] if keep_value else [])
    routed = parsed.select(*cols)
    return once_each(routed) if keep_value else routed.distinct()


def route_counts(records: DataFrame) -> DataFrame:
    """Records per route; all three routes appear, with 0 when empty."""
    per_record = parse_records(records).select(*RECORD_KEY, "route").distinct()
    totals = per_record.agg(
        *[F.count(F.when(F.col("route") == r, 1)).alias(r) for r in ROUTES]
    )
    return totals.select(
        F.inline(
            F.array(*[F.struct(F.lit(r).alias("route"), F.col(r).alias("records")) for r in ROUTES])
        )
    )


def log_rejects(records: DataFrame) -> DataFrame:
    """Quarantined records with their original text and the first reason that applies."""
    parsed = parse_records(records, keep_value=True).where(F.col("reason").isNotNull())
    return parsed.select(*RECORD_KEY, "reason", "value").distinct()


def with_launch_times(parsed: DataFrame, tz: str = "UTC") -> DataFrame:
    """Add dt, hr and mi of ``ts`` in zone ``tz`` to parsed records; rejected ones, whose ``ts`` can be any number, have none."""
    local = TM.local_millis(F.when(F.col("reason").isNull() & (F.col("route") == "start"), F.col("ts")), tz)
    return parsed.select(
        "*",
        TM.day_string(local).alias("dt"),
        TM.hour_string(local).alias("hr"),
        TM.minute_string(local).alias("mi"),
    )


def arrived_for(records: DataFrame, day: str) -> DataFrame:
    """Records that can hold valid launches of the UTC day ``day`` or later.

    Only those that arrived too early before it are left out; the condition
    reaches the scan, so that they are not parsed.
    """
    start = datetime.datetime.fromisoformat(day).replace(tzinfo=datetime.timezone.utc)
    earliest = start - datetime.timedelta(milliseconds=MAX_CLOCK_SKEW_MS)
    return records.where(F.col("timestamp").isNull() | (F.col("timestamp") >= F.lit(earliest)))


def may_be_launches(records: DataFrame) -> DataFrame:
    """Records whose text can have a ``start`` member, spelled out or with escaped letters; no other needs a parse."""
    value = F.col("value")
    return records.where(value.contains("start") | value.contains("\\u"))


def launches(records: DataFrame, tz: str = "UTC", keep_arrival: bool = False) -> DataFrame:
    """Valid launches with device, user, area, channel, version and time parts.

    One row per input row: repeated deliveries are not removed here, because
    every metric built on launches either deduplicates on its own key or
    counts distinct devices.
    """
    parsed = parse_records(may_be_launches(records)).where((F.col("route") == "start") & F.col("reason").isNull())
    return with_launch_times(parsed, tz).select(
        *RECORD_KEY, *(["timestamp"] if keep_arrival else []), *LAUNCH_COLUMNS
    )


def project_launches(records: DataFrame, tz: str = "UTC") -> DataFrame:
    """Flat launch rows, one per distinct record."""
    return launches(records, tz).distinct()


def with_time_parts(records: DataFrame, tz: str = "Asia/Shanghai") -> DataFrame:
    """Each launch's epoch time split into local day, hour and minute of ``tz``."""
    return launches(records, tz).select(*RECORD_KEY, "ts", "dt", "hr", "mi").distinct()


TOPIC_OF_ROUTE = {"start": "mall-start", "event": "mall-event"}


def topic_of_route(route: Column) -> Column:
    """Destination topic of a routed record; rejects have none."""
    return F.when(route == "start", TOPIC_OF_ROUTE["start"]).when(route == "event", TOPIC_OF_ROUTE["event"])


def topic_counts(routed: DataFrame) -> DataFrame:
    """Records published per destination topic; both topics appear, with 0 when empty."""
    totals = routed.agg(
        *[F.count(F.when(F.col("route") == r, 1)).alias(r) for r in ("start", "event")]
    )
    return totals.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(t).alias("topic"), F.col(r).alias("records"))
                    for r, t in TOPIC_OF_ROUTE.items()
                ]
            )
        )
    )


def quality_report(routed: DataFrame) -> DataFrame:
    """Rejects per arrival day and reason, with their share of that day's records."""
    per_day = routed.groupBy("ingest_dt").agg(
        F.count(F.lit(1)).alias("_day_records"),
        F.count(F.when(F.col("reason") == "bad_json", 1)).alias("bad_json"),
        F.count(F.when(F.col("reason") == "no_mid", 1)).alias("no_mid"),
        F.count(F.when(F.col("reason") == "no_ts", 1)).alias("no_ts"),
        F.count(F.when(F.col("reason") == "future_ts", 1)).alias("future_ts"),
    )
    reasons = ["bad_json", "no_mid", "no_ts", "future_ts"]
    long = per_day.select(
        "ingest_dt",
        "_day_records",
        F.inline(F.array(*[F.struct(F.lit(r).alias("reason"), F.col(r).alias("rejects")) for r in reasons])),
    )
    return long.where(F.col("rejects") > 0).select(
        "ingest_dt", "reason", "rejects", (F.col("rejects") / F.col("_day_records")).alias("share")
    )


# Layout of routed records at rest: one folder per destination, the two
# topic folders and the quarantine.
QUARANTINE = "quarantine"
ROUTED_SCHEMA = (
    "key string, value string, reason string, ingest_dt string, topic string, partition int, offset bigint, dest string"
)


def with_destination(routed: DataFrame) -> DataFrame:
    """Routed records in the at-rest layout: unkeyed text, reason, arrival day, source position, destination."""
    dest = F.coalesce(topic_of_route(F.col("route")), F.lit(QUARANTINE))
    return routed.select(
        F.lit(None).cast("string").alias("key"),
        "value",
        "reason",
        "ingest_dt",
        "topic",
        "partition",
        "offset",
        dest.alias("dest"),
    )


def route_of_destination(dest: Column) -> Column:
    """The route a destination folder holds."""
    return F.when(dest == TOPIC_OF_ROUTE["start"], "start").when(dest == TOPIC_OF_ROUTE["event"], "event").otherwise(
        "reject"
    )
