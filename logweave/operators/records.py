"""Message-log records ``(topic, partition, offset, key, value, timestamp)``.

Covers de-duplication of redelivered records, decoding, audit of offsets,
consumer positions kept in a ledger, lag, and rate-limited batch plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.text import decode_utf8
from logweave.functions.times import stamp_day, stamp_epoch_ms
from logweave.session import shared_root

RECORD_KEY = ["topic", "partition", "offset"]
OFFSETS_PER_RUN = 65536


def dedup_records(records: DataFrame) -> DataFrame:
    """One row per ``(topic, partition, offset)``.

    A log redelivers whole records, so rows sharing a position are identical
    copies and a whole-row distinct keeps exactly one per position.  Unlike a
    keyed dedupe that must pick a first value of the binary columns (a
    sort-based aggregate), the distinct runs as a hash aggregate that also
    drops copies map-side.
    """
    return records.distinct()


def dedup_positions(records: DataFrame, *columns: str) -> DataFrame:
    """One row per position carrying only ``columns``.

    Selecting the needed columns before the distinct keeps the shuffle to
    the bytes the caller uses (a binary value need not travel when only the
    append time is wanted).
    """
    keep = [c for c in RECORD_KEY if c not in columns] + list(columns)
    return records.select(*keep).distinct()


def decode_records(records: DataFrame) -> DataFrame:
    """Key and value as UTF-8 text (invalid bytes become U+FFFD)."""
    return records.select("topic", "partition", "offset",
                          decode_utf8(F.col("key")).alias("key_text"),
                          decode_utf8(F.col("value")).alias("value_text"))


def stamp_records(records: DataFrame) -> DataFrame:
    """Append time as a UTC day and as whole epoch milliseconds."""
    return records.select("topic", "partition", "offset",
                          stamp_day(F.col("timestamp")).alias("day"),
                          stamp_epoch_ms(F.col("timestamp")).alias("epoch_ms"))


def offset_audit(records: DataFrame) -> DataFrame:
    """Per topic partition: rows, distinct offsets, extremes, repeats and holes."""
    agg = records.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("offset").alias("distinct_offsets"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"))
    return agg.select(
        "topic", "partition", "rows", "distinct_offsets", "min_offset", "max_offset",
        (F.col("rows") - F.col("distinct_offsets")).alias("repeats"),
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("distinct_offsets")).alias("missing"))


def end_offsets(records: DataFrame) -> DataFrame:
    """``(topic, partition, end_offset)``: one past the greatest offset."""
    return records.groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("end_offset"))


def latest_positions(ledger: DataFrame) -> DataFrame:
    """Each group's saved position per partition: the write with the greatest
    ``batch_id`` wins, so a later reset to 0 beats an earlier, larger value."""
    return ledger.groupBy("group_id", "topic", "partition").agg(
        F.max_by("next_offset", "batch_id").alias("next_offset"))


def current_positions(ledger: DataFrame, records: DataFrame) -> DataFrame:
    """Every ``(group, topic)`` of the ledger crossed with the topic's partitions
    (those in the log plus those the group saved), unsaved ones at 0."""
    saved = latest_positions(ledger)
    groups = ledger.select("group_id", "topic").distinct()
    log_parts = records.select("topic", "partition").distinct()
    # Partitions of a topic are joined to its groups by topic: an equi-join
    # whose output is one row per group and partition.
    parts = (groups.join(log_parts, on="topic")
             .unionByName(saved.select("group_id", "topic", "partition"))
             .distinct())
    return (parts.join(saved, on=["group_id", "topic", "partition"], how="left")
            .select("group_id", "topic", "partition",
                    F.coalesce(F.col("next_offset"), F.lit(0)).cast("bigint").alias("next_offset")))


def consumer_lag(ledger: DataFrame, records: DataFrame) -> DataFrame:
    """Position, log end and lag (end minus position) per group and partition."""
    pos = current_positions(ledger, records)
    ends = end_offsets(records)
    out = pos.join(ends, on=["topic", "partition"], how="left")
    end = F.coalesce(F.col("end_offset"), F.lit(0)).cast("bigint")
    return out.select("group_id", "topic", "partition", "next_offset", end.alias("end_offset"),
                      (end - F.col("next_offset")).alias("lag"))


def rate_limited_ranges(lag: DataFrame, per_batch: int = 50,
                        batches_per_chunk: int = 4096) -> DataFrame:
    """Offset ranges a consumer capped at ``per_batch`` records per partition
    reads, batch by batch, when the whole backlog is available at once.

    Batch ``k`` of a partition reads ``[s + k*cap, min(e, s + (k+1)*cap))``.
    A partition's batches are generated in chunks that are spread over the
    cluster before being expanded, so a deep backlog does not become one
    task's work.
    """
    backlog = lag.where(F.col("end_offset") > F.col("next_offset")).select(
        "topic", "partition", F.col("next_offset").alias("s"), F.col("end_offset").alias("e"),
        F.ceil((F.col("end_offset") - F.col("next_offset")) / F.lit(per_batch))
        .cast("bigint").alias("nb"))
    chunks = backlog.select(
        "*", F.explode(F.sequence(F.lit(0).cast("bigint"),
                                  F.floor((F.col("nb") - 1) / F.lit(batches_per_chunk)).cast("bigint")))
        .alias("chunk"))
    n = int(lag.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = chunks.repartition(n, "topic", "partition", "chunk")
    first_k = F.col("chunk") * F.lit(batches_per_chunk)
    last_k = F.least(first_k + F.lit(batches_per_chunk - 1), F.col("nb") - 1)
    batches = spread.select("*", F.explode(F.sequence(first_k, last_k)).alias("batch"))
    start = F.col("s") + F.col("batch") * F.lit(per_batch)
    return batches.select(
        "batch", "topic", "partition", start.alias("from_offset"),
        F.least(F.col("e"), start + F.lit(per_batch)).alias("until_offset"))


def offset_runs(records: DataFrame) -> DataFrame:
    """``(topic, partition, from_offset, until_offset)``: runs of consecutive offsets.

    Runs also end at every multiple of ``OFFSETS_PER_RUN``, so that a partition
    with many records is not one task's work.
    """
    cut = F.floor(F.col("offset") / OFFSETS_PER_RUN)
    in_order = Window.partitionBy("topic", "partition", "_cut").orderBy("offset")
    numbered = (records.select(*RECORD_KEY).distinct().withColumn("_cut", cut)
                .withColumn("_run", F.col("offset") - F.row_number().over(in_order)))
    return numbered.groupBy("topic", "partition", "_cut", "_run").agg(
        F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset")).drop("_cut", "_run")


def outside_runs(records: DataFrame, runs: DataFrame) -> DataFrame:
    """The records whose offset is in none of the ``runs`` of :func:`offset_runs`."""
    r, o = records.alias("r"), runs.alias("o")
    same = ((F.col("r.topic") == F.col("o.topic")) & (F.col("r.partition") == F.col("o.partition"))
            & (F.floor(F.col("r.offset") / OFFSETS_PER_RUN) == F.floor(F.col("o.from_offset") / OFFSETS_PER_RUN))
            & (F.col("r.offset") >= F.col("o.from_offset")) & (F.col("r.offset") < F.col("o.until_offset")))
    return r.join(o, on=same, how="left_anti")


def records_from_positions(records: DataFrame, positions: DataFrame, max_broadcast: int = 500_000) -> DataFrame:
    """Records at or past each partition's position, each offset once.

    Up to ``max_broadcast`` positions are sent to every task, so that records
    are not shuffled by their few partitions; more are joined by a shuffle.
    """
    shared_root(records.sparkSession)
    pos = positions.select("topic", "partition", "next_offset").checkpoint()
    if pos.count() <= max_broadcast:
        pos = F.broadcast(pos)
    return (records.join(pos, on=["topic", "partition"])
            .where(F.col("offset") >= F.col("next_offset"))
            .drop("next_offset").distinct())
