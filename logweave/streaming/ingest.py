"""Restartable ingestion of app log files into a day-partitioned event table.

New log files are picked up as a file stream.  Every micro-batch writes its
events under ``dt=<day>/batch_id=<n>`` and its rejected lines under
``batch_id=<n>`` of the quarantine, both with dynamic partition overwrite:
a batch replayed after a failure replaces exactly its own folders, and the
stream checkpoint guarantees every file is taken once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.operators import applog as ops
from logweave.streaming import sinks


def _overwrite_dynamic(df: DataFrame, path: str, partition_by: list[str]) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def ingest_app_logs(spark: SparkSession, lines: DataFrame, table: str, quarantine: str,
                    checkpoint: str) -> None:
    """Run the ingestion stream over ``lines`` (``log_file, line``) to its end."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        rows = ops.wide_events(batch).select(*ops.WIDE_COLUMNS, "reason", "line").persist()
        stamp = F.lit(batch_id).cast("bigint").alias("batch_id")
        events = rows.where(F.col("reason").isNull()).select(*ops.WIDE_COLUMNS, stamp)
        _overwrite_dynamic(events, table, ["dt", "batch_id"])
        bad = rows.where(F.col("reason").isNotNull()).select("log_file", "line", "reason", stamp)
        _overwrite_dynamic(bad, quarantine, ["batch_id"])
        rows.unpersist()

    sinks.run_to_end(lines, checkpoint, "append", per_batch)


def read_event_table(spark: SparkSession, table: str) -> DataFrame:
    """The event table as written by :func:`ingest_app_logs` (``dt`` as text)."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ops.WIDE_COLUMNS if c not in ("dt", "kv")] + [
        T.StructField("kv", T.MapType(T.StringType(), T.StringType())),
        T.StructField("dt", T.StringType()), T.StructField("batch_id", T.LongType())])
    sinks.ensure_dir(spark, table)
    return spark.read.schema(schema).parquet(table).select(*ops.WIDE_COLUMNS)


FIRST_UPLOAD_SCHEMA = ("digest binary, log_file string, landed_at timestamp, server_time string, mid_id string, "
                       "user_id string, en string, ett string, id bigint")


def ingest_first_uploads(spark: SparkSession, lines: DataFrame, landings: DataFrame, table: str, checkpoint: str) -> None:
    """Store the events of each uploaded line once, under the file that brought it first.

    ``lines`` is a stream of ``(log_file, line)`` that brings files in the order in
    which they landed: by ``landed_at`` in ``landings``, then by name.  Lines of a
    file without a landing are left out.  Equal lines, in the same file or in
    others, count once.

    Every event is stored with the digest of its line, so the table itself tells
    which lines earlier batches have stored; only that column is read for it.  A
    batch that is repeated after a stop overwrites its own folder.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        uploads = ops.line_events(batch, keep=("log_file",)).join(landings.select("log_file", "landed_at").distinct(), "log_file")
        content = F.struct(*[c for c in uploads.columns if c != "digest"])
        first = uploads.groupBy("digest").agg(F.min_by(content, F.struct("landed_at", "log_file")).alias("c")).select("digest", "c.*").persist()
        stored = sinks.read_batches(spark, table, T.StructType.fromDDL(FIRST_UPLOAD_SCHEMA)).where(F.col("batch_id") < batch_id)
        # The batch is the smaller side, so what is stored need not be shuffled.
        again = stored.select("digest").join(first.select("digest"), "digest", "left_semi").distinct()
        fresh = first.join(again, "digest", "left_anti")
        ops.explode_lines(fresh, "digest", "log_file", "landed_at", *ops.EVENT_FIELDS).write.mode("overwrite").parquet(
            f"{table}/batch_id={batch_id}")
        first.unpersist()

    sinks.run_to_end(lines, checkpoint, "append", per_batch)


def read_first_uploads(spark: SparkSession, table: str) -> DataFrame:
    """The events stored by :func:`ingest_first_uploads`."""
    return sinks.read_batches(spark, table, T.StructType.fromDDL(FIRST_UPLOAD_SCHEMA)).drop("digest", "batch_id")
