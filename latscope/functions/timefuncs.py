"""Time-zone and bucketing helpers.

Data timestamps are ``timestamp_ntz`` values holding UTC.  Reports speak in
local time: a local day starts at local midnight, which for Asia/Jakarta
(UTC+7) is 17:00 UTC of the previous date.  ``convert_timezone`` works on
NTZ values directly and does not pass through the session time zone, so the
results do not depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_to_utc(local_ts, tz: str) -> Column:
    """Local wall-clock time (NTZ) in ``tz`` to the UTC instant (NTZ)."""
    return F.convert_timezone(F.lit(tz), F.lit("UTC"), _col(local_ts))


def utc_to_local(utc_ts, tz: str) -> Column:
    """UTC instant (NTZ) to wall-clock time in ``tz`` (NTZ)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), _col(utc_ts))


def local_day(utc_ts, tz: str) -> Column:
    """Local calendar date of a UTC instant; in UTC+7, 17:00 UTC starts the next day."""
    return F.to_date(utc_to_local(utc_ts, tz))


def minute_bucket(utc_ts) -> Column:
    """Start of the UTC minute holding ``utc_ts``, kept as timestamp_ntz."""
    return F.window(_col(utc_ts), "1 minute")["start"]


def parse_utc_text(text) -> Column:
    """Exported bucket time, UTC text ``yyyy-MM-dd HH:mm:ss``, to timestamp_ntz.

    Text that does not match the pattern, or names no real instant, gives NULL.
    """
    text = _col(text)
    return F.when(text.rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$"), text.try_cast("timestamp_ntz"))


def local_to_utc_text(local_text: str, tz: str) -> Column:
    """``2024-09-08T00:00:00`` local to ``2024-09-07T17:00:00Z`` (for Asia/Jakarta)."""
    ts = F.to_timestamp_ntz(F.lit(local_text), F.lit("yyyy-MM-dd'T'HH:mm:ss"))
    return F.date_format(local_to_utc(ts, tz), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def ntz_literal(value: dt.datetime | dt.date) -> Column:
    """A timestamp_ntz literal of a wall-clock value.

    Built from text: ``F.lit(datetime)`` makes a session-zone timestamp, and
    casting that to NTZ would shift it by the session zone.
    """
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def utc_bounds(local_range: tuple[dt.datetime, dt.datetime], tz: str) -> tuple[Column, Column]:
    """UTC literal bounds of a local ``[start, end)`` range.

    The expressions are foldable, so Catalyst turns them into literals and the
    comparison on the raw ``ts`` column is pushed to the Parquet scan.
    """
    start, end = local_range
    lo = local_to_utc(ntz_literal(start), tz)
    hi = local_to_utc(ntz_literal(end), tz)
    return lo, hi


def micros_between(start, end) -> Column:
    """Microseconds from one NTZ instant to another, whatever the session zone."""
    span = _col(end) - _col(start)
    whole = [F.extract(F.lit(unit), span).cast("long") for unit in ("DAY", "HOUR", "MINUTE")]
    minutes = (whole[0] * 24 + whole[1]) * 60 + whole[2]
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), span) * 1_000_000).cast("long")
