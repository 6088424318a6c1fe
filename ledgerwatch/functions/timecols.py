"""Timestamp helpers: epoch-aligned buckets, clock arithmetic, ISO parsing.

Insert times are wall-clock ``timestamp_ntz`` values and broker times are
instants; every helper here gives the same answer whatever the session's
time zone. Wall-clock arithmetic is done against a wall-clock epoch
(``timestamp_diff`` / ``timestamp_add``), instant arithmetic on epoch
micro- or seconds, and literals are built from text, never from a Python
datetime (whose conversion depends on the local zone).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event times the producer writes: date, 'T' or one space, time, an optional
# fraction of 1 to 6 digits and an optional 'Z'.
ISO_EVENT_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?$"

_EPOCH_NTZ = "1970-01-01 00:00:00"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _epoch() -> Column:
    return F.lit(_EPOCH_NTZ).cast("timestamp_ntz")


def ntz_micros(ts: Column | str) -> Column:
    """Microseconds of a wall-clock timestamp since the wall-clock epoch."""
    return F.timestamp_diff("MICROSECOND", _epoch(), _col(ts))


def ntz_from_micros(us: Column) -> Column:
    """The wall-clock timestamp ``us`` microseconds after the epoch."""
    return F.timestamp_add("MICROSECOND", us, _epoch())


def instant_micros(ts: Column | str) -> Column:
    """Microseconds of an instant (timestamp with zone) since the epoch."""
    return F.unix_micros(_col(ts))


def floor_ntz(ts: Column | str, seconds: int) -> Column:
    """Floor a timestamp_ntz to an epoch-aligned multiple of ``seconds``."""
    us = ntz_micros(ts)
    return ntz_from_micros(us - F.pmod(us, F.lit(seconds * 1_000_000)))


def floor_instant_hour(ts: Column | str) -> Column:
    """An instant floored to its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / F.lit(3600)) * F.lit(3600))


def clock_literal(now: dt.datetime) -> Column:
    """An injected clock as a timestamp_ntz literal (its wall-clock fields)."""
    return F.lit(now.replace(tzinfo=None).strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def minus_micros(now: dt.datetime, us: Column) -> Column:
    """``now - us`` microseconds, as timestamp_ntz."""
    return F.timestamp_add("MICROSECOND", -us, clock_literal(now))


def parse_event_time(text: Column | str) -> Column:
    """Producer event time as a UTC instant, whatever the session zone; other text gives null."""
    text = _col(text)
    normalized = F.concat(F.regexp_replace(F.regexp_replace(text, "Z$", ""), " ", "T"), F.lit("Z"))
    return F.when(text.rlike(ISO_EVENT_TIME), F.try_to_timestamp(normalized))
