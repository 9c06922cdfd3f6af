"""Plain text files: one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_text(spark: SparkSession, path: str, min_partitions: int | None = None) -> DataFrame:
    """One ``value`` row per ``\\n``-terminated line; a CR before it is kept.

    With ``min_partitions``, a scan that yields fewer splits is spread over
    that many partitions.
    """
    df = spark.read.format("text").option("lineSep", "\n").load(path)
    if min_partitions and df.rdd.getNumPartitions() < min_partitions:
        df = df.repartition(min_partitions)
    return df


def _partitioned_by(spark: SparkSession, root: str, column: str) -> tuple[bool, str]:
    """Whether ``root`` holds ``column=...`` folders, and its qualified path.

    Only the top level of ``root`` is listed, on the driver.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(root)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    qualified = fs.makeQualified(hpath).toString().rstrip("/")
    names = [status.getPath().getName() for status in fs.listStatus(hpath)]
    return any(n.startswith(column + "=") for n in names), qualified


def read_log_files(spark: SparkSession, root: str, file_column: str = "log_file",
                   streaming: bool = False, max_files_per_trigger: int | None = None,
                   max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Log files below ``root`` as ``(log_file, line)``.

    ``log_file`` is taken from a ``<file_column>=...`` folder level when the
    files are laid out that way; otherwise every file below ``root`` is read
    and ``log_file`` is its path relative to ``root``.  Lines are split on
    ``\\n`` only, so a trailing CR stays part of the line.  A stream takes files
    in batches limited by their number or by their size.
    """
    partitioned, qualified = _partitioned_by(spark, root, file_column)
    batch_reader = spark.read.format("text").option("lineSep", "\n")
    if not partitioned:
        batch_reader = batch_reader.option("recursiveFileLookup", "true")
    if streaming:
        # Old files count too, such as those that land after a long pause.
        reader = spark.readStream.format("text").option("lineSep", "\n").option("maxFileAge", "36500d")
        if not partitioned:
            reader = reader.option("recursiveFileLookup", "true")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        if max_bytes_per_trigger:
            reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
        df = reader.schema(batch_reader.load(root).schema).load(root)
    else:
        df = batch_reader.load(root)
    if partitioned:
        return df.select(F.col(file_column).alias("log_file"), F.col("value").alias("line"))
    prefix = "^" + "\\Q" + qualified + "/\\E"
    rel = F.regexp_replace(F.col("_metadata.file_path"), prefix, "")
    return df.select(rel.alias("log_file"), F.col("value").alias("line"))
