"""Timestamp helpers for zone-less (``timestamp_ntz``) columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_text(c: Column) -> Column:
    """ISO-8601 text of a timestamp: ``T`` separator, six fraction digits, or
    none when the fraction is zero (``2026-01-02T03:04:05.120000``).

    Built from the zone-free string cast, so the session time zone never
    shifts the wall time.
    """
    text = F.regexp_replace(c.cast("timestamp_ntz").cast("string"), " ", "T")
    return F.when(F.length(text) > 19, F.rpad(text, 26, "0")).otherwise(text)


def duration_micros(start: Column, end: Column) -> Column:
    """Signed whole microseconds from ``start`` to ``end``."""
    return F.timestamp_diff("MICROSECOND", start, end)


def duration_seconds(start: Column, end: Column) -> Column:
    """Signed seconds with microsecond fraction from ``start`` to ``end``."""
    return duration_micros(start, end) / F.lit(1_000_000.0)


def mean_seconds(micros: Column) -> Column:
    """Mean of microsecond durations in seconds.

    The sum is exact (decimal) and divided once, so the result does not
    depend on how rows are split between tasks.
    """
    total = F.sum(micros.cast("decimal(38,0)"))
    return (total / F.count(micros)).cast("double") / F.lit(1_000_000.0)


def ntz_literal(value: dt.datetime | str) -> Column:
    """A ``timestamp_ntz`` literal that does not pass through the session zone."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")


def arrival_seconds(store_id: Column) -> Column:
    """Arrival second encoded in a document store id: its first 8 hex digits
    are seconds since 1970."""
    return F.conv(F.substring(store_id, 1, 8), 16, 10).cast("long")


def arrived_before(store_id: Column, moment: dt.datetime) -> Column:
    """Whether a document arrived before ``moment`` (naive UTC).  Ids sort by
    arrival, so a plain comparison, which a Parquet scan can skip row groups by,
    rules out most later ones; upper-case digits sort lower and need the exact one."""
    seconds = epoch_seconds(moment)
    return (store_id < F.lit(f"{seconds:08x}")) & (arrival_seconds(store_id) < F.lit(seconds))


def epoch_seconds(value: dt.datetime) -> int:
    """Seconds since 1970 of a naive UTC datetime."""
    return int(value.replace(tzinfo=dt.timezone.utc).timestamp())
