"""A hand-made launch log covering the edge cases of routing, validation,
day boundaries, late and duplicate launches.  All of it is made up for the
tests.  Times are UTC in April 2021; each batch is one arrival file."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from shopmetrics.sources.tables import SCHEMAS


def ms(day: int, hh: int, mm: int, ss: int = 0, milli: int = 0) -> int:
    t = dt.datetime(2021, 4, day, hh, mm, ss, milli * 1000, tzinfo=dt.timezone.utc)
    return int(t.timestamp() * 1000)


def _log(mid, uid, ts, start="{}", quoted=False, common=True):
    parts = []
    if common:
        parts.append('"common":' + json.dumps({"ar": "110000", "ch": "web", "mid": mid, "uid": uid, "vc": "v1"}))
    if start == "{}":
        parts.append('"start":{}')
    elif start == "null":
        parts.append('"start":null')
    else:
        parts.append('"page":{"page_id":"home","during_time":5}')
    parts.append(f'"ts":"{ts}"' if quoted else f'"ts":{ts}')
    return "{" + ",".join(parts) + "}"


# (batch, value) in delivery order.
LAUNCH_LOG = [
    (1, _log("m1", "u1", ms(7, 9, 15))),
    (1, _log("m2", "u2", ms(7, 23, 59, 59, 999))),
    (1, _log("m3", "u3", ms(7, 10, 0), start="absent")),
    (2, _log("m1", "u1", ms(7, 8, 5))),
    (2, _log("m2", "u2", ms(8, 0, 0))),
    (2, _log("m4", "u1", ms(8, 9, 30))),
    (3, _log("m4", "u1", ms(8, 22, 0))),
    (3, _log("m5", None, ms(7, 23, 30))),
    (3, _log("m6", "u6", ms(8, 9, 45), start="null")),
    (3, _log("m7", "u7", ms(8, 9, 50), quoted=True)),
    (3, "{bad"),
    (3, _log(None, None, ms(8, 11, 0), common=False)),
]

ARRIVAL = dt.datetime(2021, 4, 9, 0, 0, tzinfo=dt.timezone.utc)


def records(spark: SparkSession, batches: set[int] | None = None) -> DataFrame:
    rows = [
        ("app-log", 0, i, None, value, ARRIVAL + dt.timedelta(minutes=i))
        for i, (batch, value) in enumerate(LAUNCH_LOG)
        if batches is None or batch in batches
    ]
    return spark.createDataFrame(rows, SCHEMAS["log_records"])
