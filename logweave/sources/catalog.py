"""Catalog tables: external partitioned tables and managed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _mkdirs(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)


def drop_table_if_exists(spark: SparkSession, name: str) -> None:
    """Drop a table definition; an external table's files stay where they are."""
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")


def create_external_table(spark: SparkSession, name: str, schema: StructType,
                          partition_by: list[str], location: str) -> None:
    """Declare a Parquet table over ``location``, partitioned by ``partition_by``,
    and register the partition folders already present there."""
    _mkdirs(spark, location)
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = ", ".join(f"`{p}`" for p in partition_by)
    spark.sql(f"CREATE TABLE {_quote(name)} ({cols}) USING parquet "
              f"PARTITIONED BY ({parts}) LOCATION '{location}'")
    spark.catalog.recoverPartitions(name)


def overwrite_partitions(df: DataFrame, name: str) -> None:
    """Insert into a partitioned table, replacing only the partitions the rows
    carry; other partitions keep their files.  Loading the same rows twice
    leaves the table as it was."""
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode", None)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        target = spark.table(name).columns
        df.select(*target).write.insertInto(name, overwrite=True)
    finally:
        if previous is None:
            spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
        else:
            spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def save_as_new_table(df: DataFrame, name: str) -> DataFrame:
    """Persist ``df`` as a managed table; fails, writing nothing, if it exists."""
    df.write.mode("errorifexists").saveAsTable(name)
    return df.sparkSession.table(name)


def save_bucketed(df: DataFrame, name: str, by: list[str], sort_by: list[str], location: str,
                  buckets: int | None = None) -> DataFrame:
    """Save ``df`` as a table over ``location`` whose rows lie together by the columns ``by``.

    Grouping, joining or windows by these columns then read the table without a
    shuffle.  Each of the ``buckets`` is one sorted file; by default there are as
    many as shuffle partitions.  Fails, writing nothing, if the table exists.
    """
    spark = df.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (df.repartition(buckets, *by).write.mode("errorifexists").format("parquet").option("path", location)
     .bucketBy(buckets, by).sortBy(sort_by).saveAsTable(name))
    return spark.table(name)
