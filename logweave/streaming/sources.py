"""Stream sources and sinks for live deployments.

The jobs take any streaming DataFrame with the right columns; these
helpers build the usual ones.  A socket source and a Kafka source need a
live endpoint (and the Kafka connector on the classpath).
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def stream_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP text socket, with their arrival time."""
    lines = spark.readStream.format("socket").option("host", host).option("port", port).load()
    return lines.select(F.current_timestamp().alias("arrival_ts"), F.col("value").alias("line"))


def stream_subscribe(spark: SparkSession, servers: str, topics: str,
                     starting: str = "earliest", max_per_trigger: int | None = None) -> DataFrame:
    """All partitions of the topics, from the earliest offsets when nothing
    is saved; ``max_per_trigger`` caps records per micro-batch in total."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topics).option("startingOffsets", starting))
    if max_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
    return reader.load()


def assign_offsets_json(positions: DataFrame) -> str:
    """``startingOffsets`` JSON from a positions table (one row per partition).

    Positions are one row per topic partition, so the table is small by
    construction and is read on the driver.
    """
    spec: dict[str, dict[str, int]] = {}
    for row in positions.select("topic", "partition", "next_offset").collect():
        spec.setdefault(row.topic, {})[str(row.partition)] = int(row.next_offset)
    return json.dumps(spec)


def stream_assign(spark: SparkSession, servers: str, positions: DataFrame,
                  max_per_trigger: int | None = None) -> DataFrame:
    """Named partitions from saved positions (inclusive)."""
    spec = assign_offsets_json(positions)
    assign = {t: [int(p) for p in parts] for t, parts in json.loads(spec).items()}
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("assign", json.dumps(assign)).option("startingOffsets", spec))
    if max_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
    return reader.load()


def sink_records(df: DataFrame, servers: str, topic: str, checkpoint: str | None = None):
    """Publish ``(key, value[, partition])`` rows to a topic, batch or stream."""
    if df.isStreaming:
        return (df.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
                .option("topic", topic).option("checkpointLocation", checkpoint).start())
    df.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
    return None
