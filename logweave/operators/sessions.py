"""Sessions of device activity: runs of events without a long pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.operators.windows import SLICE_BITS, count_points, previous_points


def sessionize(events: DataFrame, key: str, time_ms: str, gap_ms: int, slice_bits: int = SLICE_BITS) -> DataFrame:
    """``(key, session_start_ms, session_end_ms, events)`` per session.

    An event opens a session when it is the key's first or comes more than
    ``gap_ms`` after the previous event.  Sessions are summed up within fixed
    slices of time first; one that began in an earlier slice has no start there
    yet and takes the latest one before it.  So only sessions, not events, of a
    very active key meet in one task.
    """
    seen = previous_points(count_points(events, [key], time_ms, slice_bits), [key], time_ms)
    # Null where there is no event before, or one too long ago for a 64-bit difference.
    pause = F.try_subtract(F.col(time_ms), F.col("previous"))
    opened = F.when(F.coalesce(pause > gap_ms, F.lit(True)), F.col(time_ms))
    in_slice = Window.partitionBy(key, "_slice").orderBy(time_ms)
    parts = seen.withColumn("_start", F.max(opened).over(in_slice)).groupBy(key, "_slice", "_start").agg(
        F.max(time_ms).alias("_end"), F.sum("copies").alias("_events"))
    in_order = Window.partitionBy(key).orderBy("_slice", F.col("_start").asc_nulls_first())
    return parts.withColumn("session_start_ms", F.max("_start").over(in_order)).groupBy(key, "session_start_ms").agg(
        F.max("_end").alias("session_end_ms"), F.sum("_events").alias("events"))


def with_slice(events: DataFrame, time_ms: str, slice_bits: int = SLICE_BITS) -> DataFrame:
    """Add ``time_slice``, which cuts time into equal parts of 2**slice_bits ms."""
    return events.withColumn("time_slice", F.shiftright(time_ms, slice_bits))


def sessions_by_slice(events: DataFrame, key: str, time_ms: str, gap_ms: int) -> DataFrame:
    """The sessions of :func:`sessionize`, for events that have a ``time_slice`` (see :func:`with_slice`).

    Everything that looks at single events is done by key and slice.  From a
    table that is bucketed by these two, events are therefore not shuffled, only
    the parts of sessions that each slice holds.  Keys and times must not be null.
    """
    in_slice = Window.partitionBy(key, "time_slice").orderBy(time_ms)
    long_after = lambda at, before: F.coalesce(F.try_subtract(at, before) > gap_ms, F.lit(True))
    before = F.col("_before")
    # Null up to the first long pause: what came before is in another slice.
    opened = F.when(before.isNotNull() & long_after(F.col(time_ms), before), F.col(time_ms))
    parts = (events.select(key, "time_slice", time_ms).withColumn("_before", F.lag(time_ms).over(in_slice))
             .withColumn("_opened", F.max(opened).over(in_slice)).groupBy(key, "time_slice", "_opened")
             .agg(F.min(time_ms).alias("_first"), F.max(time_ms).alias("_last"), F.count(F.lit(1)).alias("_events")))
    in_order = Window.partitionBy(key).orderBy("_first")
    starts = parts.withColumn("_start", F.when(long_after(F.col("_first"), F.lag("_last").over(in_order)), F.col("_first")))
    return starts.withColumn("session_start_ms", F.max("_start").over(in_order)).groupBy(key, "session_start_ms").agg(
        F.max("_last").alias("session_end_ms"), F.sum("_events").alias("events"))
