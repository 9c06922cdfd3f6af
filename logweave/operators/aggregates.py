"""User aggregates for SQL that are merged from partial results.

Spark sends all rows of a group to one task before a Python aggregate sees them.
An aggregate registered here works in two steps instead: a table function turns
the rows of each input split into one buffer per group, and a second function
merges these buffers.  Only buffers are shuffled.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type

#: Groups that a task holds at once; beyond that, it passes its buffers on early.
MAX_GROUPS = 100_000


@dataclass(frozen=True)
class Aggregate:
    """An aggregate in four steps over buffers of type ``buffer_type``.

    ``update`` adds a batch of rows to a buffer, ``merge`` combines two buffers in
    either order, and ``finish`` turns the last one into a ``result_type``.
    ``start`` is the buffer of no rows.  A buffer is a plain value, or a
    dictionary for a struct; ``update`` and ``merge`` return a new one.
    """

    start: Any
    update: Callable[[Any, pa.RecordBatch], Any]
    merge: Callable[[Any, Any], Any]
    finish: Callable[[Any], Any]
    buffer_type: str
    result_type: str


def _by_group(batch: pa.RecordBatch, keys: list[str]) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """The rows of each group, nulls being a group of their own."""
    if not keys:
        yield (), batch
        return
    values = list(zip(*(batch[k].to_pylist() for k in keys), strict=True))
    places: dict[tuple, list[int]] = {}
    for i, value in enumerate(values):
        places.setdefault(value, []).append(i)
    for value, rows in places.items():
        yield value, batch.take(pa.array(rows))


def _partial_class(aggregate: Aggregate, keys: list[str], schema: pa.Schema) -> type:
    class Partial:
        """Rows of a table to one buffer per group and input split."""

        def __init__(self) -> None:
            self.buffers: dict[tuple, Any] = {}

        def _flush(self) -> pa.Table:
            rows = [{**dict(zip(keys, group, strict=True)), "buffer": buffer} for group, buffer in self.buffers.items()]
            self.buffers = {}
            return pa.Table.from_pylist(rows, schema)

        def eval(self, rows: pa.RecordBatch) -> Iterator[pa.Table]:
            for group, own in _by_group(rows, keys):
                self.buffers[group] = aggregate.update(self.buffers.get(group, aggregate.start), own)
            if len(self.buffers) >= MAX_GROUPS:
                yield self._flush()

        def terminate(self) -> Iterator[pa.Table]:
            if self.buffers:
                yield self._flush()

    return Partial


def register_aggregate(spark: SparkSession, name: str, aggregate: Aggregate, keys: str = "") -> None:
    """Register a user aggregate for SQL.

    ``keys`` declares the columns to group by, for example ``"city string"``.
    They and the columns that ``update`` reads come from a table argument::

        SELECT city, name(collect_list(buffer)) AS result
        FROM name_partial(TABLE(SELECT city, amount FROM sales))
        GROUP BY city

    Without a GROUP BY there is one row, also for an empty table.
    """
    fields = T.StructType.fromDDL(f"{keys}, buffer {aggregate.buffer_type}" if keys else f"buffer {aggregate.buffer_type}")
    partial = _partial_class(aggregate, fields.names[:-1], to_arrow_schema(fields))
    spark.udtf.register(f"{name}_partial", F.arrow_udtf(partial, returnType=fields))
    kind = to_arrow_type(T.StructType.fromDDL(f"result {aggregate.result_type}")["result"].dataType)

    @F.arrow_udf(aggregate.result_type)
    def merged(groups: pa.Array) -> pa.Array:
        return pa.array([aggregate.finish(reduce(aggregate.merge, buffers, aggregate.start))
                         for buffers in groups.to_pylist()], kind)

    spark.udf.register(name, merged)


def count_containing(needle: str, column: str = "name") -> Aggregate:
    """``needle`` followed by the number of texts that contain it; nulls don't count."""
    def update(count: int, rows: pa.RecordBatch) -> int:
        return count + (pc.sum(pc.match_substring(rows[column], needle)).as_py() or 0)

    return Aggregate(0, update, operator.add, lambda count: f"{needle}{count}", "bigint", "string")


def count_names_containing(spark: SparkSession, people: DataFrame, needle: str = "zhangsan") -> DataFrame:
    """One row ``result``: :func:`count_containing` over the names, called in SQL."""
    register_aggregate(spark, "count_containing", count_containing(needle))
    people.createOrReplaceTempView("people")
    return spark.sql("""
        SELECT count_containing(collect_list(buffer)) AS result
        FROM count_containing_partial(TABLE(SELECT name, age FROM people))""")
