"""Small table-shaping operators used across jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def sql_over_view(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Name each DataFrame as a temporary view and run ``query`` over them."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


def project_nested(df: DataFrame, *paths: str) -> DataFrame:
    """Select struct fields by dotted path; each output takes the leaf name."""
    return df.select(*[F.col(p).alias(p.split(".")[-1]) for p in paths])


def project_aliased(df: DataFrame, **paths: str) -> DataFrame:
    """Select columns or nested fields under new names (``new=path``)."""
    return df.select(*[F.col(p).alias(name) for name, p in paths.items()])


def pair_with_weight(df: DataFrame, key: str, weight: int = 1) -> DataFrame:
    """``(key, weight)`` rows, the input of a keyed sum."""
    return df.select(F.col(key), F.lit(weight).alias("weight"))


def rebalance(df: DataFrame, n: int) -> DataFrame:
    """Round-robin the rows into ``n`` partitions; contents are unchanged."""
    return df.repartition(n)


def explode_structs(df: DataFrame, column: str, keep: list[str] | None = None) -> DataFrame:
    """One row per element of an array of structs, fields as columns; null
    or empty arrays give no row."""
    return df.select(*(keep or []), F.inline(F.col(column)))


def preview(df: DataFrame, n: int = 20, order: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows, in a repeatable order when ``order`` is given."""
    return (df.orderBy(*[F.col(c).asc_nulls_first() for c in order]) if order else df).limit(n)


def reduce_pairs_by_key(df: DataFrame, key: str, first: str, second: str) -> DataFrame:
    """Reduce the pairs ``(first, second)`` of each key to one pair ``(key, c1, c2)``.

    Several pairs give the sum of the greater number of each, and the smallest
    number of all.  A key's only pair stays as it is.  Null keys are one group, and
    pairs with a null are left out.  The order of merging makes no difference, so
    Spark combines pairs before the shuffle.
    """
    pairs = df.where(F.col(first).isNotNull() & F.col(second).isNotNull())
    alone = F.count(F.lit(1)) == 1
    return pairs.groupBy(F.col(key).alias(key)).agg(
        F.when(alone, F.min(first)).otherwise(F.sum(F.greatest(first, second))).cast("bigint").alias("c1"),
        F.when(alone, F.min(second)).otherwise(F.min(F.least(first, second))).cast("bigint").alias("c2"))
