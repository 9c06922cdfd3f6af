"""Jobs over raw app log lines (table ``app_log_lines``: ``log_file, line``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.functions.applog import epoch_ms_day
from logweave.functions.json import json_string, keep_where
from logweave.functions.sketch import approx_distinct
from logweave.functions.text import to_long_strict
from logweave.operators import applog as ops
from logweave.operators import crashes
from logweave.operators.arrivals import arrival_progress
from logweave.operators.components import linked_groups
from logweave.operators.day_summaries import estimate_shared, summarise_days
from logweave.operators.funnel import funnel
from logweave.operators.ranking import top_n_per_group
from logweave.operators.sessions import sessionize, sessions_by_slice, with_slice
from logweave.operators.together import top_together
from logweave.operators.udfs import register_log_payload_function
from logweave.operators.windows import lag_by_key
from logweave.session import fresh_dir
from logweave.sources.catalog import (
    create_external_table, drop_table_if_exists, overwrite_partitions, save_bucketed,
)
from logweave.sources.json_schema import schema_report
from logweave.sources.tables import read_table

LOG_TABLE = "app_log_lines"


def _lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, LOG_TABLE)


def flag_valid_log_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Each line split into prefix and payload, flagged valid when it has
    exactly two fields and a non-blank payload."""
    return ops.flag_lines(_lines(spark, tables))


def sql_payload_function(spark: SparkSession, tables: str) -> DataFrame:
    """The payload extraction registered as SQL function ``log_payload`` and
    applied from SQL to every line of a named view."""
    register_log_payload_function(spark)
    _lines(spark, tables).createOrReplaceTempView("app_log_lines")
    return spark.sql("SELECT log_file, line, log_payload(line) AS payload FROM app_log_lines")


def extract_event_array(spark: SparkSession, tables: str) -> DataFrame:
    """JSON text of each payload's event array; ``''`` for an invalid line."""
    return ops.event_array_text(_lines(spark, tables))


def event_array_element(spark: SparkSession, tables: str, i: int = 1) -> DataFrame:
    """Element ``i`` (from 0) of each payload's event array as JSON text."""
    return ops.event_array_element(_lines(spark, tables), i)


def reparse_event_array(spark: SparkSession, tables: str) -> DataFrame:
    """All event elements of all payloads as ``(en, ett, kv)``."""
    return ops.reparse_elements(_lines(spark, tables))


def flatten_app_events_table(spark: SparkSession, tables: str) -> DataFrame:
    """One row per reported event, read straight from the line table."""
    return ops.flatten_events(_lines(spark, tables))


def dedup_app_events(spark: SparkSession, tables: str) -> DataFrame:
    """Events of each distinct line text, with the line's server time."""
    return ops.flatten_distinct_events(_lines(spark, tables))


def _dated_events(spark: SparkSession, tables: str, *columns: str) -> DataFrame:
    events = ops.flatten_distinct_events(_lines(spark, tables), "server_time", *columns)
    return events.withColumn("dt", epoch_ms_day(F.col("server_time")))


def daily_event_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Events and distinct devices per server day and event name."""
    events = _dated_events(spark, tables, "en", "mid_id").where(F.col("dt").isNotNull())
    return events.groupBy("dt", "en").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("mid_id").alias("devices"))


def _device_lines(spark: SparkSession, tables: str) -> DataFrame:
    split = ops.split_lines(_lines(spark, tables)).where(F.col("payload").isNotNull())
    parsed = ops.parse_payload(split, "cm struct<mid:variant>")
    mid = json_string(F.col("doc.cm.mid"))
    rows = (parsed.where(epoch_ms_day(F.col("prefix")).isNotNull())
            .select(epoch_ms_day(F.col("prefix")).alias("dt"),
                    mid.alias("mid")))
    return keep_where(rows, F.col("mid").isNotNull())


def daily_active_devices(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct devices with a parsable payload, and their lines, per server day."""
    rows = _device_lines(spark, tables)
    return rows.groupBy("dt").agg(F.count_distinct("mid").alias("devices"),
                                  F.count(F.lit(1)).alias("lines"))


def daily_active_devices_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Like ``daily_active_devices`` with a sketch estimate of devices.

    Sketches merge map-side, so the job shuffles one fixed-size sketch per
    day and partition instead of the device ids.
    """
    rows = _device_lines(spark, tables)
    return rows.groupBy("dt").agg(approx_distinct("mid").alias("devices_est"),
                                  F.count(F.lit(1)).alias("lines"))


def shared_devices_approx(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """Estimated devices that any two days have in common, from stored summaries of the days."""
    path = path or fresh_dir(spark, "day-summaries")
    summarise_days(_device_lines(spark, tables), path)
    return estimate_shared(spark, path)


def event_delay_quantiles(spark: SparkSession, tables: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of upload delay per server day and event.

    ``percentile_approx`` keeps a mergeable quantile summary per group; its
    rank error is at most ``events / accuracy``.
    """
    events = _dated_events(spark, tables, "en", "ett")
    server = to_long_strict(F.col("server_time"))
    ett = to_long_strict(F.col("ett"))
    delays = (events.select("dt", "en", (server - ett).alias("delay_ms"))
              .where(F.col("delay_ms").isNotNull() & F.col("dt").isNotNull()))
    q = F.percentile_approx("delay_ms", [0.5, 0.9, 0.99], accuracy)
    return (delays.groupBy("dt", "en")
            .agg(F.count(F.lit(1)).alias("events"), q.alias("_q"))
            .select("dt", "en", "events",
                    F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p90_ms"),
                    F.col("_q")[2].alias("p99_ms")))


def device_event_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Each event with the device's previous event time (0 for its first)."""
    events = ops.flatten_distinct_events(_lines(spark, tables), "mid_id", "ett")
    rows = keep_where(events.select("mid_id", to_long_strict(F.col("ett")).alias("ett_ms")),
                      F.col("mid_id").isNotNull() & F.col("ett_ms").isNotNull())
    return lag_by_key(rows, ["mid_id"], "ett_ms", "prev_ett_ms", default=0)


def top_devices_per_day(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    """The ``n`` devices with most events on each server day."""
    events = keep_where(_dated_events(spark, tables, "mid_id").where(F.col("dt").isNotNull()),
                        F.col("mid_id").isNotNull())
    counts = events.groupBy("dt", "mid_id").agg(F.count(F.lit(1)).alias("events"))
    ranked = top_n_per_group(counts, ["dt"], [F.col("events").desc(), F.col("mid_id").asc()],
                             n)
    return ranked.select("dt", "rank", "mid_id", "events")


def favorites_per_course(spark: SparkSession, tables: str) -> DataFrame:
    """Favorites events and distinct favoriting users per course."""
    rows = ops.distinct_favorites(_lines(spark, tables), "course_id", "userid")
    return rows.groupBy("course_id").agg(F.count(F.lit(1)).alias("favorites"),
                                         F.count_distinct("userid").alias("users"))


def courses_favorited_together(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    """For each course, the ``n`` others most often favorited by the same users.

    User 0 stands for every device without a signed-in user, and is left out.
    """
    marks = ops.distinct_favorites(_lines(spark, tables), "course_id", "userid")
    ranked = top_together(keep_where(marks, F.col("userid") != 0), "course_id", "userid", n)
    return ranked.select(F.col("item").alias("course_id"), "rank", F.col("other").alias("other_course_id"), "users")


def kv_member_inventory(spark: SparkSession, tables: str) -> DataFrame:
    """Per event name and kv member: how many events carry it, non-null, numeric.

    The kv object is re-read as a variant map so each member keeps its JSON
    kind; all counts are map-side combined sums.
    """
    split = ops.split_lines(_lines(spark, tables)).where(F.col("payload").isNotNull())
    events = ops.explode_events(ops.parse_payload(split, "et variant"), "map<string,variant>")
    members = events.select(F.col("ev.en").alias("en"),
                            F.explode(F.col("ev.kv")).alias("member", "v"))
    kind = F.schema_of_variant(F.col("v"))
    numeric = (kind.isin("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT")
               | kind.startswith("DECIMAL"))
    return members.groupBy("en", "member").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(~F.is_variant_null(F.col("v"))).alias("non_null"),
        F.count_if(numeric).alias("numeric"))


def preview_app_events(spark: SparkSession, tables: str, n: int = 20) -> DataFrame:
    """The first ``n`` flattened events in a repeatable order (nulls first).

    ``orderBy(...).limit(n)`` plans as a top-k: each partition keeps ``n``
    rows and only those reach the final merge.
    """
    events = ops.flatten_events(_lines(spark, tables))
    order = [F.col(c).asc_nulls_first() for c in ["mid_id", "user_id", "en", "ett", "id"]]
    return events.orderBy(*order).limit(n)


def quarantine_bad_log_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Lines that cannot yield events, with a reason code."""
    return ops.quarantine_reasons(_lines(spark, tables))


def app_log_schema_report(spark: SparkSession, tables: str) -> DataFrame:
    """Schema discovered across all payloads, one row per leaf path."""
    payloads = ops.split_lines(_lines(spark, tables)).where(F.col("payload").isNotNull())
    return schema_report(spark, payloads, "payload", skip_blank=False)


FAVORITES_TABLE = "dwd_favorites_log"


def _favorites_schema():
    fields = [T.StructField(c, T.IntegerType() if c in ("id", "course_id", "userid")
                            else T.StringType()) for c in ops.FAVORITES_COLUMNS]
    return T.StructType(fields + [T.StructField("dt", T.StringType())])


def load_favorites(spark: SparkSession, lines: DataFrame, location: str,
                   table: str = FAVORITES_TABLE) -> DataFrame:
    """Load favorites events into the day-partitioned external table.

    The table definition is dropped (files kept) and declared again over
    ``location``; partitions already there are registered; only the days
    present in this load are overwritten, so loading a day twice leaves the
    table unchanged.
    """
    drop_table_if_exists(spark, table)
    create_external_table(spark, table, _favorites_schema(), ["dt"], location)
    overwrite_partitions(ops.favorites_rows(lines), table)
    return spark.table(table)


def load_favorites_by_day(spark: SparkSession, tables: str, location: str | None = None,
                          table: str = FAVORITES_TABLE) -> DataFrame:
    """Favorites events loaded into a 22-column table partitioned by ``dt``."""
    location = location or fresh_dir(spark, "favorites")
    return load_favorites(spark, _lines(spark, tables), location, table)


def recreate_favorites_table(spark: SparkSession, tables: str, location: str | None = None,
                             table: str = FAVORITES_TABLE) -> DataFrame:
    """Load the favorites table, drop its definition, declare it again over the
    same location, and show what it then holds (all partitions recovered)."""
    location = location or fresh_dir(spark, "favorites")
    load_favorites(spark, _lines(spark, tables), location, table)
    drop_table_if_exists(spark, table)
    create_external_table(spark, table, _favorites_schema(), ["dt"], location)
    return spark.table(table).select("mid_id", "user_id", "id", "course_id", "userid",
                                     "add_time", "server_time", "dt")


def app_events_wide(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """The full event table, written partitioned by ``dt``.

    One pass parses every line and writes its events below ``status=good``, or
    the line and a reason below ``status=rejected``, which is the quarantine.
    Returns the events read back.
    """
    path = path or fresh_dir(spark, "app-events")
    status = F.when(F.col("reason").isNull(), F.lit("good")).otherwise(F.lit("rejected"))
    wide = ops.wide_events(ops.spread_lines(_lines(spark, tables))).withColumn("status", status)
    wide.write.mode("overwrite").partitionBy("status", "dt").parquet(path)
    # Read with the written schema: partition values would otherwise be
    # inferred, and day strings would come back as dates.
    return spark.read.schema(wide.schema).parquet(path).where(F.col("status") == "good").select(*ops.WIDE_COLUMNS)


def app_events_daily_rollup(spark: SparkSession, tables: str, first_dt: str | None = None,
                            last_dt: str | None = None, path: str | None = None) -> DataFrame:
    """Events, devices and users per server day and event name.

    Writes the full event table and counts from that, so raw lines are parsed
    once; only the days from ``first_dt`` to ``last_dt`` (both included) are read.
    """
    events = app_events_wide(spark, tables, path)
    return ops.roll_up_events(events, first_dt, last_dt)


def app_version_health(spark: SparkSession, tables: str) -> DataFrame:
    """Devices per app version, and the share of them that sent no error event."""
    return ops.version_health(_lines(spark, tables))


def device_retention(spark: SparkSession, tables: str) -> DataFrame:
    """For each day's new devices: how many are active that many days later."""
    return ops.retention(_device_lines(spark, tables))


SESSION_GAP_MS = 30 * 60 * 1000


def _timed_events(spark: SparkSession, tables: str, *columns: str) -> DataFrame:
    events = ops.flatten_distinct_events(_lines(spark, tables), "mid_id", "ett", *columns)
    return keep_where(events.select("mid_id", to_long_strict(F.col("ett")).alias("ett_ms"), *columns),
                      F.col("mid_id").isNotNull() & F.col("ett_ms").isNotNull())


def device_sessions(spark: SparkSession, tables: str, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Sessions per device: events (distinct lines, integer event times) with
    no pause longer than ``gap_ms`` (30 minutes by default)."""
    return sessionize(_timed_events(spark, tables), "mid_id", "ett_ms", gap_ms)


def store_events_by_device(spark: SparkSession, tables: str, table: str, location: str,
                           buckets: int | None = None) -> DataFrame:
    """Save the events of distinct lines as a table bucketed by device and time slice.

    A device alone would be a poor bucket: the busiest one sends a tenth of all lines.
    """
    events = with_slice(_timed_events(spark, tables, "server_time", "user_id", "en", "id"), "ett_ms")
    return save_bucketed(events, table, ["mid_id", "time_slice"], ["mid_id", "time_slice", "ett_ms"], location, buckets)


def stored_device_sessions(spark: SparkSession, tables: str, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """The sessions of :func:`device_sessions`, read from an event table that is stored by device."""
    location = fresh_dir(spark, "events-by-device")
    name = location.rpartition("/")[2].replace("-", "_")
    return sessions_by_slice(store_events_by_device(spark, tables, name, location), "mid_id", "ett_ms", gap_ms)


def top_courses_per_day(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    """The ``n`` most favorited courses of each server day (distinct lines;
    ties by course id; events without a course id left out)."""
    rows = ops.distinct_favorites(_lines(spark, tables), "dt", "course_id").where(F.col("course_id").isNotNull())
    counts = rows.groupBy("dt", "course_id").agg(F.count(F.lit(1)).alias("favorites"))
    ranked = top_n_per_group(counts, ["dt"], [F.col("favorites").desc(), F.col("course_id").asc()],
                             n)
    return ranked.select("dt", "rank", "course_id", "favorites")


def crash_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Which crash hits most devices: reported errors by the place in the code where they arose."""
    return crashes.crash_groups(_lines(spark, tables))


def day_arrival_progress(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each server day's log had landed by each later day, to tell when its reports are complete."""
    return arrival_progress(_lines(spark, tables), read_table(spark, tables, "log_files"))


FUNNEL_STEPS = ("display", "newsdetail", "favorites")


def engagement_funnel(spark: SparkSession, tables: str, steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """Per server day: how many devices get from seeing an item to reading it and to adding a favorite."""
    # Repeated lines change nothing here, so they needn't be found.
    events = ops.explode_lines(ops.line_events(_lines(spark, tables), "server_time", "mid_id", "en", "ett"),
                               "server_time", "mid_id", "en", "ett")
    rows = keep_where(events.select(epoch_ms_day(F.col("server_time")).alias("dt"), "mid_id", "en",
                                    to_long_strict(F.col("ett")).alias("ett_ms")),
                      F.col("dt").isNotNull() & F.col("mid_id").isNotNull() & F.col("ett_ms").isNotNull())
    return funnel(rows, "dt", "mid_id", "en", "ett_ms", steps).withColumnRenamed("users", "devices")


def linked_devices(spark: SparkSession, tables: str) -> DataFrame:
    """Devices grouped by the users they share, so that reports can count people rather than devices.

    User 0 stands for every device without a signed-in user, and ties none.
    """
    split = ops.split_lines(_lines(spark, tables)).where(F.col("payload").isNotNull())
    cm = ops.parse_payload(split, "cm struct<mid:variant,uid:variant>").select(
        json_string(F.col("doc.cm.mid")).alias("mid_id"), json_string(F.col("doc.cm.uid")).alias("uid"))
    ties = cm.select("mid_id", F.when(~F.col("uid").isin("", "0"), F.col("uid")).alias("uid"))
    return linked_groups(ties, "mid_id", "uid").toDF("mid_id", "group_id", "devices", "users")
