"""Reading the Parquet tables a job works on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweave.session import fresh_dir, table_path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` from a folder of Parquet tables (``<root>/<name>.parquet``)."""
    return spark.read.parquet(table_path(root, name))


def read_stream_table(spark: SparkSession, root: str, name: str,
                      max_bytes_per_trigger: int | None = None) -> DataFrame:
    """The same table as a file stream: every file under its path, once."""
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).format("parquet")
    # Old files count too, such as those that land after a long pause.
    reader = reader.option("maxFileAge", "36500d")
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isFile():
        # A file stream watches folders: watch the parent, admit only this file.
        return reader.option("pathGlobFilter", hpath.getName()).load(str(hpath.getParent()))
    return reader.load(path)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below the shared root and read it back.

    Later jobs then start from files that every executor can read, so a lost
    executor costs no recomputation of what came before.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
