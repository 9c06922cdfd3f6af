"""The history of hash records by day, kept up to date from later writes alone.

A history lives in a folder.  Each extension adds three tables to it: the rows
that it closed, the record that every key has now, and the types of the keys it
saw first.  Closed rows are never written again, and the log before an
extension is never read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.keyed import known_writes
from logweave.streaming.sinks import read_finished

_RECORD = "array<struct<field: string, value: string>>"
_TABLES = {"closed": f"key string, first_dt string, last_dt string, record {_RECORD}",
           "latest": f"key string, first_dt string, last_dt string, record {_RECORD}, upto string",
           "types": "key string, type string"}


def _read(spark: SparkSession, path: str, table: str, extension: int) -> DataFrame:
    """One of the tables after an extension: all rows written so far or, of ``latest``, those of the extension."""
    schema = spark.createDataFrame([], f"{_TABLES[table]}, extension long").schema
    own = F.col("extension") == extension if table == "latest" else F.col("extension") <= extension
    return read_finished(spark, f"{path}/{table}", schema).where(own).drop("extension")


def _write(rows: DataFrame, path: str, table: str, extension: int) -> None:
    rows.withColumn("extension", F.lit(extension).cast("long")).write.mode("overwrite").parquet(f"{path}/{table}/{extension}")


def _finished(spark: SparkSession, path: str) -> int:
    """The number of finished extensions."""
    schema = spark.createDataFrame([], "extension long").schema
    return read_finished(spark, f"{path}/latest", schema).agg(F.coalesce(F.max("extension"), F.lit(0))).first()[0]


def _changed(record: Column, fields: Column) -> Column:
    """A record, sorted by field, after a day's writes."""
    names = F.transform(fields, lambda f: f["field"])
    return F.array_sort(F.concat(F.filter(record, lambda f: ~F.array_contains(names, f["field"])), fields))


def _versions(latest: Column, days: Column) -> Column:
    """The record that a key had, if any, and one for each day that changed it: ``first_dt, last_dt, record``."""
    none = F.array().cast(f"array<struct<first_dt: string, record: {_RECORD}>>")
    start = F.when(latest.isNotNull(), F.array(latest)).otherwise(none)

    def add(found: Column, day: Column) -> Column:
        before = F.coalesce(F.try_element_at(found, F.lit(-1))["record"], F.array().cast(_RECORD))
        after = _changed(before, day["fields"])
        return F.when(after == before, found).otherwise(
            F.concat(found, F.array(F.struct(day["dt"].alias("first_dt"), after.alias("record")))))

    def dated(found: Column) -> Column:
        until = lambda i: F.date_sub(F.to_date(F.get(found, i + 1)["first_dt"]), 1).cast("string")
        return F.transform(found, lambda v, i: F.struct(v["first_dt"], until(i).alias("last_dt"), v["record"]))

    return F.aggregate(days, start, add, dated)


def extend_history(spark: SparkSession, log: DataFrame, path: str) -> None:
    """Add the days of a change log that come after those in the history at ``path``.

    An empty or missing folder starts a new history.  Writes are in order of their
    UTC day, then of ``seq``.  A key has the type of its first write; that holds for
    all later extensions.  Extending by a log without new days changes nothing.
    """
    done = _finished(spark, path)
    new, latest = done + 1, _read(spark, path, "latest", done)
    upto = latest.agg(F.max("upto")).first()[0]
    writes = known_writes(log).withColumn("dt", F.date_format("written_at", "yyyy-MM-dd"))
    if upto is not None:
        writes = writes.where(F.col("dt") > upto)
    last = writes.agg(F.max("dt")).first()[0]
    if last is None:
        return
    first_types = writes.groupBy("key").agg(F.min_by("type", F.struct("dt", "seq")).alias("type"))
    _write(first_types.join(_read(spark, path, "types", done), "key", "left_anti"), path, "types", new)
    hashes = _read(spark, path, "types", new).where(F.col("type") == "hash").select("key")
    fields = (writes.where((F.col("type") == "hash") & F.col("field").isNotNull()).groupBy("key", "dt", "field")
              .agg(F.max_by("value", "seq").alias("value")).join(hashes, "key", "left_semi"))
    days = fields.groupBy("key", "dt").agg(F.collect_list(F.struct("field", "value")).alias("fields"))
    days = days.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("dt", "fields"))).alias("days"))
    had = F.when(F.col("record").isNotNull(), F.struct("first_dt", "record"))
    versions = _versions(had, F.coalesce("days", F.array().cast(days.schema["days"].dataType)))
    rows = latest.drop("last_dt").join(days, "key", "full").select("key", F.explode(versions).alias("v")).select("key", "v.*").persist()
    _write(rows.where(F.col("last_dt").isNotNull()), path, "closed", new)
    # This table comes last: an extension that was stopped before is done anew, under the same number.
    _write(rows.where(F.col("last_dt").isNull()).withColumn("upto", F.lit(last)), path, "latest", new)
    rows.unpersist()


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """``(key, first_dt, last_dt, fields)``: each hash record with the days on whose end it held.

    ``last_dt`` is null for a key's latest record.
    """
    done = _finished(spark, path)
    rows = _read(spark, path, "closed", done).unionByName(_read(spark, path, "latest", done).drop("upto"))
    return rows.select("key", "first_dt", "last_dt", F.map_from_entries("record").alias("fields"))
