"""Visits: a user's clicks without a long pause, followed as they arrive.

Visits that a later click may still join are open.  Every micro-batch adds its
clicks to the open visits of the batch before, gives out those that are over,
and stores the others for the next one.  So open visits survive a stop, and a
batch that is repeated after a failure starts from the same ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.streaming import sinks

_PLACE = "struct<us: bigint, partition: int, offset: bigint>"
_VISIT = (f"user_id bigint, first {_PLACE}, last {_PLACE}, clicks bigint, pages array<bigint>, "
          "channel string, registered boolean")
PAUSE_MINUTES = 30
#: How far behind the newest click a visit's end waits, and a late click may lie.
DELAY_US = 60_000_000


def _new_clicks(clicks: DataFrame, before: DataFrame) -> DataFrame:
    """Each click once, without those that the visits in ``before`` have counted."""
    place = F.struct(F.unix_micros("timestamp").alias("us"), F.col("partition").cast("int").alias("partition"), "offset")
    placed = clicks.where(F.col("user_id").isNotNull()).select("user_id", place.alias("place"), "page_id", "channel", "action")
    newest = before.agg(F.max("last.us")).first()[0]
    if newest is not None:
        counted = before.select(F.col("user_id").alias("known"), "last")
        placed = (placed.where(F.col("place.us") >= newest - DELAY_US).join(counted, F.col("user_id") == F.col("known"), "left")
                  .where(F.col("last").isNull() | (F.col("place") > F.col("last"))).drop("known", "last"))
    return placed.dropDuplicates(["user_id", "place"])


def _add_clicks(before: DataFrame, clicks: DataFrame, pause_us: int) -> DataFrame:
    """The visits that result from ``before`` and later clicks."""
    # Clicks in one slice as long as the pause share a visit, so a busy user has few rows to put in order.
    pieces = clicks.groupBy("user_id", F.floor(F.col("place.us") / F.lit(pause_us)).alias("slice")).agg(
        F.min("place").alias("first"), F.max("place").alias("last"), F.count(F.lit(1)).alias("clicks"),
        F.collect_set("page_id").alias("pages"), F.min_by("channel", "place").alias("channel"),
        F.bool_or(F.coalesce(F.col("action") == "Register", F.lit(False))).alias("registered")).drop("slice")
    in_order = Window.partitionBy("user_id").orderBy("first")
    opens = F.col("first.us") - F.lag("last.us").over(in_order) > pause_us
    runs = before.unionByName(pieces).withColumn("opens", opens).withColumn("run", F.count_if("opens").over(in_order))
    return runs.groupBy("user_id", "run").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("clicks").alias("clicks"),
        F.array_distinct(F.flatten(F.collect_list("pages"))).alias("pages"), F.min_by("channel", "first").alias("channel"),
        F.bool_or("registered").alias("registered")).drop("run")


def follow_visits(spark: SparkSession, clicks: DataFrame, path: str, checkpoint: str, pause_minutes: int = PAUSE_MINUTES) -> None:
    """Split a stream of clicks into visits until its input ends.

    ``clicks`` has ``user_id, timestamp, partition, offset, page_id, channel,
    action`` and comes in order of ``timestamp``.  A pause of more than
    ``pause_minutes`` starts a new visit.  Closed visits are written to ``path``,
    a folder for each batch; open ones stay in ``checkpoint``.  A record
    delivered twice counts once.
    """
    pause_us = pause_minutes * 60_000_000

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        before = _open_visits(batch.sparkSession, checkpoint).where(F.col("batch_id") == batch_id - 1).drop("batch_id")
        visits = _add_clicks(before, _new_clicks(batch, before), pause_us).persist()
        newest = visits.agg(F.max("last.us")).first()[0] or 0
        over = F.col("last.us") + pause_us < newest - DELAY_US
        sinks.batch_folder_writer(path)(visits.where(over), batch_id)
        sinks.batch_folder_writer(f"{checkpoint}/open-visits")(visits.where(~over), batch_id)
        visits.unpersist()

    sinks.run_to_end(clicks, checkpoint, "append", per_batch)


def _open_visits(spark: SparkSession, checkpoint: str) -> DataFrame:
    return sinks.read_batches(spark, f"{checkpoint}/open-visits", T.StructType.fromDDL(_VISIT))


def read_visits(spark: SparkSession, path: str, checkpoint: str) -> DataFrame:
    """All visits that :func:`follow_visits` has found so far, closed and open."""
    still_open = _open_visits(spark, checkpoint)
    # The newest click's visit is open, so every batch since the first click has one.
    newest = still_open.agg(F.max("batch_id")).first()[0]
    closed = sinks.read_batches(spark, path, T.StructType.fromDDL(_VISIT)).where(F.col("batch_id") <= F.lit(newest))
    visits = closed.unionByName(still_open.where(F.col("batch_id") == F.lit(newest)))
    return visits.select("user_id", F.timestamp_micros("first.us").alias("start_ts"), F.timestamp_micros("last.us").alias("end_ts"),
                         "clicks", F.size("pages").cast("bigint").alias("pages"), F.col("channel").alias("entry_channel"), "registered")
