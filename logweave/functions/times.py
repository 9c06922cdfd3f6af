"""Rendering instants as day strings and epoch milliseconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stamp_day(ts: Column | str) -> Column:
    """UTC calendar day of an instant as ``yyyy-MM-dd`` (session zone is UTC).

    A year after 9999 has a plus sign, one before 0 a minus sign.
    """
    return _as_col(ts).cast("timestamp").cast("date").cast("string")


def stamp_epoch_ms(ts: Column | str) -> Column:
    """Whole milliseconds since the Unix epoch, sub-millisecond digits dropped."""
    return F.unix_millis(_as_col(ts).cast("timestamp"))


# The whole days that a timestamp, which counts microseconds in 64 bits, can hold.
DAY_MS = 86_400_000
MAX_EPOCH_MS = 2**63 // 1000 // DAY_MS * DAY_MS - 1
MIN_EPOCH_MS = -MAX_EPOCH_MS - 1


def epoch_ms_to_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds as a timestamp; null beyond the days that a timestamp can hold."""
    ms = _as_col(ms)
    return F.timestamp_millis(F.when(ms.between(MIN_EPOCH_MS, MAX_EPOCH_MS), ms))
