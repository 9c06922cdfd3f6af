"""Looking back along the rows of a key, also where one key holds much of the data.

A window over a whole key would sort a hot key in one task.  Here the order
column is a whole number, and every key is cut into slices of ``2**SLICE_BITS``
consecutive numbers (about 70 minutes of milliseconds).  A slice holds at most
that many different numbers, however large the table, and what crosses from one
slice into the next comes from a small table of one row per key and slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

SLICE_BITS = 22
# Rows that one task makes at a time from rows counted together.
COPIES = 1 << 16


def _with_slice(df: DataFrame, order: str, slice_bits: int) -> DataFrame:
    return df.withColumn("_slice", F.shiftright(F.col(order).cast("bigint"), slice_bits))


def _slices_before(keys: list[str], descending: bool = False) -> WindowSpec:
    order = F.col("_slice").desc_nulls_last() if descending else F.col("_slice").asc_nulls_first()
    return Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)


def _from_earlier_slices(points: DataFrame, keys: list[str], greatest: Column, out: str) -> DataFrame:
    """``(keys, _slice, out)``: the greatest value in a key's earlier slices, for all but its first slice."""
    before = _slices_before(keys)
    per_slice = points.groupBy(*keys, "_slice").agg(F.max(greatest).alias("_max"))
    return per_slice.select(*keys, "_slice", F.max("_max").over(before).alias(out),
                            F.count(F.lit(1)).over(before).alias("_earlier")).where("_earlier > 0").drop("_earlier")


def count_points(df: DataFrame, keys: list[str], order: str, slice_bits: int = SLICE_BITS) -> DataFrame:
    """``(keys, order, copies, _slice)``: the different rows of ``(keys, order)``, counted."""
    points = df.groupBy(*keys, order).agg(F.count(F.lit(1)).alias("copies"))
    # True of every group: with it, all uses of the result need the same
    # columns, so that Spark evaluates and shuffles the input once.
    return _with_slice(points.where(F.col("copies") > 0), order, slice_bits)


def previous_points(points: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Add to :func:`count_points` the number before (``previous``) and whether there is none (``is_first``)."""
    edges = _from_earlier_slices(points, keys, F.col(order), order).withColumn("copies", F.lit(0).cast("bigint"))
    in_slice = Window.partitionBy(*keys, "_slice").orderBy(F.col(order).asc_nulls_first())
    return (points.unionByName(edges)
            .withColumn("previous", F.lag(order).over(in_slice))
            .withColumn("is_first", F.row_number().over(in_slice) == 1)
            .where(F.col("copies") > 0))


def lag_by_key(df: DataFrame, keys: list[str], order: str, out: str, default: int | None = 0,
               slice_bits: int = SLICE_BITS) -> DataFrame:
    """``(keys, order, out)`` for every row: ``out`` is the ``order`` of the row just before.

    Rows are taken within the same ``keys``, ascending by ``order`` with nulls
    first.  The first row of a key gets ``default``; a previous null gives null.
    Rows with the same ``(keys, order)`` are counted first and written out again
    at the end, in parts, so not even a third of a table gathers in one task.
    """
    points = count_points(df, keys, order, slice_bits)
    kind = df.schema[order].dataType
    before = F.when(F.col("is_first"), F.lit(default)).otherwise(F.col("previous"))
    copy = F.explode(F.sequence(F.lit(1), F.least("copies", F.lit(COPIES)).cast("int"))).alias("_copy")
    first_copies = previous_points(points, keys, order).select(*keys, order, before.alias("_before"), copy)
    rows = first_copies.select(
        *keys, order, F.when(F.col("_copy") == 1, F.col("_before")).otherwise(F.col(order)).cast(kind).alias(out))
    # All further copies follow an equal row.
    start = F.explode(F.sequence(F.lit(COPIES).cast("bigint"), F.col("copies") - 1, F.lit(COPIES).cast("bigint")))
    parts = (points.where(F.col("copies") > COPIES).select(*keys, order, "copies", start.alias("_start"))
             .repartition(*keys, order, "_start"))
    end = F.least(F.col("_start") + COPIES, F.col("copies")) - 1
    further = parts.select(*keys, order, F.col(order).alias(out), F.explode(F.sequence("_start", end)).alias("_copy"))
    return rows.unionByName(further.drop("_copy"))


def running_max_by_key(points: DataFrame, keys: list[str], order: str, value: str, out: str,
                       slice_bits: int = SLICE_BITS) -> DataFrame:
    """Add ``out``: the greatest non-null ``value`` of the key up to and including this row by ``order``.

    ``(keys, order)`` must be unique.
    """
    points = _with_slice(points, order, slice_bits)
    edges = _from_earlier_slices(points, keys, F.col(value), value).withColumn("_edge", F.lit(True))
    upto = (Window.partitionBy(*keys, "_slice").orderBy(F.col("_edge").desc_nulls_last(), F.col(order).asc_nulls_first())
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (points.unionByName(edges, allowMissingColumns=True).withColumn(out, F.max(value).over(upto))
            .where(F.col("_edge").isNull()).drop("_edge", "_slice"))


def row_number_by_key(df: DataFrame, keys: list[str], order: str, out: str, descending: bool = False,
                      slice_bits: int = SLICE_BITS) -> DataFrame:
    """Add ``out``: the 0-based position of each row within its key by ``order``.

    ``order`` must be unique within a key.  Each slice numbers its rows and adds
    the number of rows in the slices before it.
    """
    rows = _with_slice(df, order, slice_bits)
    direction = F.col(order).desc_nulls_last() if descending else F.col(order).asc_nulls_first()
    in_slice = Window.partitionBy(*keys, "_slice").orderBy(direction)
    sizes = rows.groupBy(*keys, "_slice").agg(F.count(F.lit(1)).alias("_n"))
    before = F.coalesce(F.sum("_n").over(_slices_before(keys, descending)), F.lit(0))
    offsets = sizes.select(*[F.col(k).alias(f"_c_{k}") for k in keys + ["_slice"]], before.alias("_before"))
    same = F.lit(True)
    for k in keys + ["_slice"]:
        same = same & F.col(k).eqNullSafe(F.col(f"_c_{k}"))
    numbered = rows.withColumn("_local", F.row_number().over(in_slice) - 1).join(offsets, on=same)
    return numbered.select(*df.columns, (F.col("_local") + F.col("_before")).cast("bigint").alias(out))
