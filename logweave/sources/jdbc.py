"""Relational tables over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int | None = None, **options: str) -> DataFrame:
    """Read a table, split into ``num_partitions`` range queries on a numeric
    column so the read runs in parallel."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()


def sink_jdbc_append(df: DataFrame, url: str, table: str, **options: str) -> None:
    """Append rows to a table; each task writes its own partition in batches."""
    writer = df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save()
