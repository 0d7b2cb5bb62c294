"""Calendar helpers over epoch milliseconds and timestamps.

Day, hour and minute are computed with integer arithmetic on the epoch value
(shifted into the wanted zone first), so results never depend on the
session time zone and stay inside generated code.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000
MS_PER_MINUTE = 60_000
US_PER_DAY = 86_400_000_000

# Epoch milliseconds whose microsecond value still fits in a BIGINT.
_SAFE_MS = 9_000_000_000_000_000 // 1000


def local_millis(ts_ms: Column, tz: str = "UTC") -> Column:
    """Epoch milliseconds shifted by the offset of zone ``tz`` at that instant."""
    if tz.upper() in ("UTC", "Z", "GMT", "ETC/UTC"):
        return ts_ms
    shifted = F.unix_millis(F.from_utc_timestamp(F.timestamp_millis(ts_ms), tz))
    return F.when(ts_ms.between(-_SAFE_MS, _SAFE_MS), shifted).otherwise(ts_ms)


def _floor_div(x: Column, d: int) -> Column:
    return ((x - F.pmod(x, F.lit(d))) / F.lit(d)).cast("bigint")


def arrived_more_than(arrival: Column, ts_ms: Column, hours: int) -> Column:
    """True when TIMESTAMP ``arrival`` is more than ``hours`` after epoch-ms ``ts_ms``.

    Compared exactly at microsecond precision without multiplying ``ts_ms``
    (which could overflow): ``arrival_us - 1000 * ts > h`` holds exactly when
    ``ts < ceil((arrival_us - h) / 1000)``.
    """
    bound = F.unix_micros(arrival) - F.lit(hours * 3_600_000_000)
    return ts_ms < -_floor_div(-bound, 1000)


def day_string(local_ms: Column) -> Column:
    """``yyyy-MM-dd`` of a local epoch-millisecond value."""
    return F.date_from_unix_date(_floor_div(local_ms, MS_PER_DAY).cast("int")).cast("string")


def hour_string(local_ms: Column) -> Column:
    """``HH`` (00..23) of a local epoch-millisecond value."""
    return F.lpad(_floor_div(F.pmod(local_ms, F.lit(MS_PER_DAY)), MS_PER_HOUR).cast("string"), 2, "0")


def minute_string(local_ms: Column) -> Column:
    """``mm`` (00..59) of a local epoch-millisecond value."""
    return F.lpad(_floor_div(F.pmod(local_ms, F.lit(MS_PER_HOUR)), MS_PER_MINUTE).cast("string"), 2, "0")


def utc_day_of_timestamp(ts: Column) -> Column:
    """UTC ``yyyy-MM-dd`` of a TIMESTAMP, whatever the session zone."""
    micros = F.unix_micros(ts)
    days = ((micros - F.pmod(micros, F.lit(US_PER_DAY))) / F.lit(US_PER_DAY)).cast("int")
    return F.date_from_unix_date(days).cast("string")


def previous_day(day: Column) -> Column:
    """Calendar day before a ``yyyy-MM-dd`` string; an invalid date raises an error."""
    parsed = F.try_to_date(day, "yyyy-MM-dd")
    checked = F.when(
        day.isNotNull() & (parsed.isNull() | (parsed.cast("string") != day)),
        F.raise_error(F.concat(F.lit("invalid date: "), day)).cast("date"),
    ).otherwise(parsed)
    return F.date_sub(checked, 1).cast("string")


def check_date(d: str) -> str:
    """Validate an ISO ``yyyy-MM-dd`` date parameter before it enters a plan."""
    try:
        parsed = _dt.date.fromisoformat(d)
    except (TypeError, ValueError) as err:
        raise ValueError(f"not a valid ISO date: {d!r}") from err
    if parsed.isoformat() != d:
        raise ValueError(f"not a valid ISO date: {d!r}")
    return d


def day_before(d: str) -> str:
    """Calendar day before ISO date ``d``."""
    return (_dt.date.fromisoformat(check_date(d)) - _dt.timedelta(days=1)).isoformat()
