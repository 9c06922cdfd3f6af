"""How far users get along a list of steps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BITS = 16


def funnel(events: DataFrame, group: str, user: str, name: str, time_ms: str, steps: Sequence[str],
           slice_bits: int = SLICE_BITS) -> DataFrame:
    """``(group, step, name, users)``: how many users of each group reach each of the ``steps``, in order.

    A user reaches a step with an event of each step so far, none of them
    earlier than the one before; other events may lie between, and equal times
    are in order.  Steps count from 1 and have different names.  Every group of
    ``events`` has all steps, also those that nobody reaches.

    A user's events are summed up in slices of 2**slice_bits ms first: for each
    step that a user may have reached before, the one reached after.  A slice
    has a bounded number of distinct events and the slices of a user are few, so
    no task gets all events of a very active one.
    """
    if len(set(steps)) != len(steps) or not steps:
        raise ValueError("a funnel needs one step or more, with different names")
    n = len(steps)
    at = F.array_position(F.array(*[F.lit(s) for s in steps]), F.col(name)) - 1
    rows = events.select(group, user, F.col(time_ms).alias("_time"), F.when(at >= 0, at).alias("_step"))
    used = F.col("_step").isNotNull()
    # In order of time, and of steps where times are equal.
    point = F.col("_time").bitwiseAND((1 << slice_bits) - 1) * n + F.col("_step")
    slices = rows.groupBy(group, user, F.when(used, F.shiftright("_time", slice_bits)).alias("_slice")).agg(
        F.sort_array(F.collect_set(point)).alias("_points"))
    start = F.array(*[F.lit(k).cast("long") for k in range(n)])
    moves = F.aggregate("_points", start, lambda reached, p: F.transform(
        reached, lambda r: F.when(r == F.pmod(p, F.lit(n)), r + 1).otherwise(r)))
    users = slices.select(group, user, "_slice", moves.alias("_moves")).groupBy(group, user).agg(
        F.sort_array(F.collect_list(F.struct("_slice", "_moves"))).alias("_slices"))
    reached = F.aggregate("_slices", F.lit(0).cast("long"), lambda r, s: F.coalesce(F.get(s["_moves"], r.cast("int")), r))
    counts = users.select(group, reached.alias("_reached")).groupBy(group).agg(*[
        F.count_if(F.col("_reached") > k).alias(f"_{k}") for k in range(n)])
    listed = F.array(*[F.struct(F.lit(k + 1).alias("step"), F.lit(s).alias(name), F.col(f"_{k}").alias("users"))
                       for k, s in enumerate(steps)])
    return counts.select(group, F.inline(listed))
