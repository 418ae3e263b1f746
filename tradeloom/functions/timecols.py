"""Time helpers that work on zoneless (TIMESTAMP_NTZ) columns.

All event times in the library are zoneless UTC wall-clock values. Buckets are
computed with integer arithmetic on epoch seconds, so results do not depend on
the session time zone and stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

def epoch() -> Column:
    """1970-01-01 00:00:00 as a zoneless timestamp literal."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")

# Bucket widths, in seconds, for the units the reports use.
UNIT_SECONDS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}


def unit_seconds(unit: str) -> int:
    """Width of a bucket unit; rejects unknown or plural spellings."""
    try:
        return UNIT_SECONDS[unit]
    except KeyError:
        raise ValueError(f"unknown time unit {unit!r}; use one of {sorted(UNIT_SECONDS)}") from None


def floor_div(x: Column, d: int) -> Column:
    """Exact integer floor division of a bigint column by a positive constant."""
    return ((x - F.pmod(x, F.lit(d))) / F.lit(d)).cast("bigint")


def from_epoch_seconds(seconds: Column) -> Column:
    """Zoneless timestamp of whole epoch seconds."""
    return F.timestamp_add("SECOND", seconds, epoch())


def from_epoch_millis(millis: Column) -> Column:
    """Zoneless timestamp of epoch milliseconds."""
    return F.timestamp_add("MILLISECOND", millis, epoch())


def epoch_seconds(ts: Column) -> Column:
    """Whole epoch seconds of a zoneless timestamp, rounded down."""
    return floor_div(epoch_millis(ts), 1000)


def epoch_millis(ts: Column) -> Column:
    """Epoch milliseconds of a zoneless timestamp (sub-millisecond part dropped)."""
    return F.timestamp_diff("MILLISECOND", epoch(), ts)


def truncate(ts: Column, unit: str) -> Column:
    """Start of the bucket holding ``ts``; zoneless, independent of the session zone."""
    width = unit_seconds(unit)
    secs = epoch_seconds(ts)
    return from_epoch_seconds(secs - F.pmod(secs, F.lit(width)))


def time_label(ts: Column) -> Column:
    """Time of day as ``HH:MM:SS``."""
    return F.substring(ts.cast("string"), 12, 8)


def as_timestamp(value) -> Column:
    """A literal zoneless timestamp from a datetime or ISO text.

    The literal is built from text, so neither the Python nor the session time
    zone shifts it.
    """
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
