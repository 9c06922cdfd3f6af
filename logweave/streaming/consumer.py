"""Topic consumers that track their own positions.

Records have the columns of a message-log source (``topic, partition, offset,
key, value, timestamp``).  A consumer writes the output of a batch first and
saves its positions afterwards, both under the batch's id: a batch that is read
again after a stop replaces its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.functions.text import decode_utf8, split_fields
from logweave.operators import records as rec
from logweave.operators import tokens as tok
from logweave.session import shared_root
from logweave.streaming import sinks

RANGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("from_offset", T.LongType()), T.StructField("until_offset", T.LongType()),
])
LEDGER_SCHEMA = T.StructType([
    T.StructField("group_id", T.StringType()), T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()), T.StructField("next_offset", T.LongType()),
    T.StructField("batch_id", T.LongType()), T.StructField("saved_at", T.TimestampType()),
])
COUNT_SCHEMA = T.StructType([T.StructField("word", T.StringType()), T.StructField("n", T.LongType())])
BATCH_COUNT_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType()), *COUNT_SCHEMA.fields])


def _words(records: DataFrame, sep: str, *keep: str) -> DataFrame:
    text = records.where(F.col("value").isNotNull()).select(*keep, decode_utf8(F.col("value")).alias("line"))
    return text.select(*keep, F.explode(split_fields(F.col("line"), sep)).alias("word"))


def committed_ranges(spark: SparkSession, path: str) -> DataFrame:
    """Offset ranges committed so far, with the batch that read them."""
    return sinks.read_batches(spark, path, RANGE_SCHEMA)


def new_records(batch: DataFrame, batch_id: int, commits: str) -> DataFrame:
    """The records of a micro-batch whose offsets no earlier one has committed, each once."""
    done = committed_ranges(batch.sparkSession, commits).where(F.col("batch_id") < batch_id)
    return rec.outside_runs(batch, done).distinct()


def commit(records: DataFrame, batch_id: int, commits: str) -> None:
    """Save the offset ranges that a micro-batch has read."""
    rec.offset_runs(records).write.mode("overwrite").parquet(f"{commits}/batch_id={batch_id}")


def word_count_with_commits(spark: SparkSession, records: DataFrame, topic: str, sep: str,
                            out: str, commits: str, checkpoint: str) -> DataFrame:
    """Count words of a streamed topic from its earliest offsets, committing each
    batch's offset ranges after its counts are written; returns the totals.

    An offset counts once, however often and in whatever order it arrives.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        own = batch.where(F.col("topic") == topic).select("topic", "partition", "offset", "value")
        fresh = new_records(own, batch_id, commits).persist()
        tok.word_count(_words(fresh, sep)).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
        commit(fresh, batch_id, commits)
        fresh.unpersist()

    sinks.run_to_end(records, checkpoint, "append", per_batch)
    counts = sinks.read_batches(spark, out, COUNT_SCHEMA)
    return counts.groupBy("word").agg(F.sum("n").cast("bigint").alias("n"))


def read_from_ledger(spark: SparkSession, records: DataFrame, ends: DataFrame, saved: DataFrame, group: str,
                     topic: str, sep: str, per_batch: int, out: str, ledger: str, batches: int) -> bool:
    """Read up to ``batches`` batches past the group's positions; False if none is left.

    A batch takes at most ``per_batch`` offsets of each partition up to its end
    in ``ends``.  Every batch has its own counts in ``out`` and, once those are
    written, one row per partition in ``ledger``.  Batches are numbered on from
    the greatest saved id, so after a stop the same ones are written anew.
    """
    own = saved.where((F.col("group_id") == group) & (F.col("topic") == topic))
    history = own.select(*LEDGER_SCHEMA.names).unionByName(ledger_rows(spark, ledger))
    first = history.agg(F.coalesce(F.max("batch_id"), F.lit(-1)) + 1).first()[0]
    start = F.coalesce("next_offset", F.lit(0)).cast("bigint")
    ahead = ends.join(rec.latest_positions(history), on=["topic", "partition"], how="left").select(
        "topic", "partition", start.alias("next_offset"),
        F.least("end_offset", start + per_batch * batches).alias("end_offset")).where("next_offset < end_offset")
    if ahead.isEmpty():
        return False
    pending = (records.select("topic", "partition", "offset", "value").join(ahead, on=["topic", "partition"])
               .where((F.col("offset") >= F.col("next_offset")) & (F.col("offset") < F.col("end_offset"))).distinct())
    batch_id = F.floor((F.col("offset") - F.col("next_offset")) / per_batch) + first
    words = _words(pending.withColumn("batch_id", batch_id), sep, "batch_id")
    counts = words.groupBy("batch_id", "word").agg(F.count(F.lit(1)).alias("n"))
    counts.write.mode("overwrite").parquet(f"{out}/first_batch={first}")
    positions = rec.rate_limited_ranges(ahead, per_batch).select(
        F.lit(group).alias("group_id"), "topic", "partition", F.col("until_offset").alias("next_offset"),
        (F.col("batch") + first).alias("batch_id"), F.current_timestamp().alias("saved_at"))
    positions.write.mode("overwrite").parquet(f"{ledger}/first_batch={first}")
    return True


def word_counts_by_batch(spark: SparkSession, records: DataFrame, saved: DataFrame, group: str, topic: str,
                         sep: str, per_batch: int, out: str, ledger: str, batches: int = 4096) -> DataFrame:
    """Resume a consumer from its saved positions, read to the log's end, and count each batch's tokens.

    Positions are the group's newest ones (greatest batch id per partition) in
    ``saved`` and in its own ``ledger``; partitions never saved start at 0.  The
    log is read in batches of at most ``per_batch`` records per partition (see
    :func:`read_from_ledger`); one scan serves up to ``batches`` of them.

    Returns ``(batch, word, n)``; ``batch`` counts from 0, the first one in ``ledger``.
    """
    shared_root(spark)
    records = records.where(F.col("topic") == topic)
    ends = rec.end_offsets(records).checkpoint()
    while read_from_ledger(spark, records, ends, saved, group, topic, sep, per_batch, out, ledger, batches):
        pass
    first = ledger_rows(spark, ledger).agg(F.min("batch_id")).scalar()
    return sinks.read_finished(spark, out, BATCH_COUNT_SCHEMA).select(
        (F.col("batch_id") - first).alias("batch"), "word", "n")


def word_count_from_ledger(spark: SparkSession, records: DataFrame, saved: DataFrame, group: str, topic: str,
                           sep: str, per_batch: int, out: str, ledger: str, batches: int = 4096) -> DataFrame:
    """The sums over all batches of :func:`word_counts_by_batch`."""
    counts = word_counts_by_batch(spark, records, saved, group, topic, sep, per_batch, out, ledger, batches)
    return counts.groupBy("word").agg(F.sum("n").cast("bigint").alias("n"))


def ledger_rows(spark: SparkSession, path: str) -> DataFrame:
    """The positions that a consumer has saved in its ledger."""
    return sinks.read_finished(spark, path, LEDGER_SCHEMA)
