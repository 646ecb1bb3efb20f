"""Time expressions that do not depend on the session time zone.

Buckets are floors of epoch microseconds, so a 5-minute bucket, an hour or a
minute means the same instant whatever `spark.sql.session.timeZone` says.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKET_SECONDS = 300


def floor_ts(ts: Column, seconds: int) -> Column:
    """Floor a timestamp to a multiple of `seconds` since the epoch (UTC)."""
    step = seconds * 1_000_000
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def bucket5(ts: Column) -> Column:
    """Five-minute UTC bucket start."""
    return floor_ts(ts, BUCKET_SECONDS)


def hour_start(ts: Column) -> Column:
    return floor_ts(ts, 3600)


def minute_start(ts: Column) -> Column:
    return floor_ts(ts, 60)


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def local_date(ts: Column, offset_hours: int) -> Column:
    """Calendar date of a timestamp at a fixed UTC offset."""
    shifted = F.unix_micros(ts) + F.lit(offset_hours * 3_600_000_000)
    return F.date_from_unix_date(F.floor(shifted / F.lit(86_400_000_000)).cast("int"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Elapsed seconds, with fractions, as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def ts_lit(value) -> Column:
    """A timestamp literal from a datetime or an ISO text, read as UTC."""
    return F.timestamp_micros(F.lit(to_micros(value)))


def to_micros(value) -> int:
    """Epoch microseconds of a datetime (naive means UTC) or an ISO text."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    delta = value - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def to_datetime(value) -> _dt.datetime:
    """An aware UTC datetime from a datetime or ISO text."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return value.astimezone(_dt.timezone.utc)
