"""Mergeable distinct-count estimates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# log2 of the sketch's bucket count.  At 14 the relative standard error is
# about 0.8%, so a 5% bound is six standard errors; below a few thousand
# distinct values the sketch keeps exact hash coupons and the count is exact.
SKETCH_LG_K = 14


def approx_distinct(c: Column | str, lg_k: int = SKETCH_LG_K) -> Column:
    """Estimated number of distinct non-null values, as a long.

    A HyperLogLog sketch is built per group and partition and merged after
    the shuffle, so only fixed-size sketches cross the network.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("bigint")


def distinct_sketch(c: Column | str, lg_k: int = SKETCH_LG_K) -> Column:
    """The sketch behind :func:`approx_distinct`, to be stored and merged later."""
    return F.hll_sketch_agg(c, lg_k)


def merged_estimate(sketches: Column | str) -> Column:
    """Estimated number of distinct values over several stored sketches, as a long."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketches)).cast("bigint")
