"""App log lines: validity, payload parsing, event flattening and loading.

A raw line is ``<server_time>|<payload>`` where the payload is one JSON
object ``{"cm": {common fields}, "ap": ..., "et": [event, ...]}``.  Every
operator here is a narrow transformation of the line (no shuffle) except
those that de-duplicate lines, so they scale with the number of input
splits and run unchanged on a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.applog import (
    epoch_ms_day, log_field_count, log_payload, log_prefix, payload_is_valid,
)
from logweave.functions.json import json_elements, json_string, with_object
from logweave.functions.text import is_blank, to_long_strict

# The 15 text fields of ``cm`` beyond the device and user ids, in table order.
CM_TEXT_FIELDS = [
    "version_code", "version_name", "lang", "source", "os", "area", "model", "brand",
    "sdk_version", "gmail", "height_width", "app_time", "network", "lng", "lat",
]

# Only what the flat event rows need; a narrow schema keeps the parse cheap.
# Events stay variants, so one of an unexpected kind doesn't affect the others.
NARROW_PAYLOAD = "cm struct<mid:string,uid:string>, et variant"
WIDE_PAYLOAD = ("cm struct<" + ",".join(f"{f}:string" for f in ["mid", "uid"] + CM_TEXT_FIELDS)
                + ">, ap string, et variant")


def split_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``prefix``, ``payload``, ``n_fields`` (capped at 3) and ``valid``."""
    c = F.col(line)
    return (lines.withColumn("prefix", log_prefix(c))
            .withColumn("payload", log_payload(c))
            .withColumn("n_fields", log_field_count(c))
            .withColumn("valid", payload_is_valid(F.col("n_fields"), F.col("payload"))))


def parse_payload(df: DataFrame, schema: str = NARROW_PAYLOAD,
                  payload: str = "payload") -> DataFrame:
    """Parse the payload once into ``doc``, null where it is no JSON object."""
    return with_object(df, payload, schema, "doc")


def explode_events(parsed: DataFrame, kv_type: str = "map<string,string>",
                   rejected: Column | None = None) -> DataFrame:
    """One row per element of ``doc.et``, with ``ev`` holding ``en``, ``ett`` and ``kv``.

    An element that is no object gives a row of nulls.  A ``rejected`` line
    gives one row, without an event.

    ``posexplode_outer`` plus a position filter keeps the parse in a single
    projection; a bare ``explode`` makes the optimizer copy ``from_json``
    into an inferred not-empty filter.
    """
    elements, used = json_elements(F.col("doc.et")), F.col("ev_pos").isNotNull()
    if rejected is not None:
        elements, used = F.when(~rejected, elements), used | rejected
    events = parsed.select("*", F.posexplode_outer(elements).alias("ev_pos", "ev")).where(used)
    member = lambda name, kind: F.try_variant_get(F.col("ev"), f"$.{name}", kind).alias(name)
    return events.withColumn("ev", F.struct(member("en", "string"), member("ett", "string"), member("kv", kv_type)))


def kv_long(key: str) -> Column:
    """A kv member as a 64-bit integer; quoted integers count, others are null."""
    return to_long_strict(F.element_at(F.col("ev.kv"), F.lit(key)))


def kv_int(key: str) -> Column:
    """A kv member as a 32-bit integer; null when not an in-range integer."""
    return kv_long(key).try_cast("int")


def flatten_events(lines: DataFrame, line: str = "line") -> DataFrame:
    """Raw log lines to ``(mid_id, user_id, en, ett, id)``, one row per event.

    Lines without a payload, or whose payload is no JSON object, give no
    rows; otherwise each ``et`` element gives one row whether or not the
    line passed the two-field check.  ``id`` is ``kv.id`` as a long.
    """
    events = explode_events(parse_payload(split_lines(lines, line)))
    return events.select(
        F.col("doc.cm.mid").alias("mid_id"),
        F.col("doc.cm.uid").alias("user_id"),
        F.col("ev.en").alias("en"),
        F.col("ev.ett").alias("ett"),
        kv_long("id").alias("id"),
    )


def with_digest(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``digest``, the SHA-256 of the line's text.

    It stands for the text where repeated lines are found, so the text itself
    stays out of shuffles.
    """
    return lines.withColumn("digest", F.unhex(F.sha2(F.col(line), 256)))


EVENT_FIELDS = ("server_time", "mid_id", "user_id", "en", "ett", "id")


def line_events(lines: DataFrame, *columns: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per line: its ``digest``, the ``columns`` that belong to it, and the rest of them per event in ``events``.

    ``columns`` are some of EVENT_FIELDS, by default all.  ``events`` is null where
    there are none to read.  Columns named in ``keep`` are carried along.
    """
    columns = columns or EVENT_FIELDS
    text = lambda event, path: F.try_variant_get(event, path, "string")
    of_event = {"en": lambda e: text(e, "$.en"), "ett": lambda e: text(e, "$.ett"),
                "id": lambda e: to_long_strict(text(e, "$.kv.id"))}
    of_line = {"server_time": F.col("prefix"), "mid_id": F.col("doc.cm.mid"), "user_id": F.col("doc.cm.uid")}
    member = lambda e: F.struct(*[of_event[c](e).alias(c) for c in columns if c in of_event] or [F.lit(True).alias("seen")])
    parsed = parse_payload(split_lines(with_digest(lines)))
    return parsed.select("digest", *keep, *[of_line[c].alias(c) for c in columns if c in of_line],
                         F.transform(json_elements(F.col("doc.et")), member).alias("events"))


def explode_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """``columns`` for each event of :func:`line_events`."""
    # As in explode_events, no filter may reach the parse.
    events = lines.select("*", F.posexplode_outer("events").alias("_at", "_event")).where(F.col("_at").isNotNull())
    return events.select(*[F.col(c) if c in lines.columns else F.col("_event")[c].alias(c) for c in columns])


def flatten_distinct_events(lines: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of the events of each distinct line text; by default all EVENT_FIELDS.

    Repeated uploads of a line (same text, any file) count once; two equal
    events inside one line both stay.  ``server_time`` is the line's prefix.
    Lines are compared before their events are spread, so one row per line is
    shuffled.
    """
    columns = columns or EVENT_FIELDS
    return explode_lines(line_events(lines, *columns).distinct(), *columns)


def flag_lines(lines: DataFrame) -> DataFrame:
    """``(log_file, line, prefix, payload, valid)`` for every line."""
    return split_lines(lines).select("log_file", "line", "prefix", "payload", "valid")


def event_array_text(lines: DataFrame) -> DataFrame:
    """JSON text of each payload's ``et`` member, ``''`` for an invalid line."""
    # The parse gets its own column so the expressions below share one parse.
    parsed = parse_payload(split_lines(lines), "ap string, et variant")
    et = F.col("doc.et")
    return parsed.select(
        "log_file", "line",
        F.when(F.col("valid"), F.when(~F.is_variant_null(et), F.to_json(et))).otherwise(F.lit("")).alias("et_text"),
        F.when(F.col("valid"), F.col("doc.ap")).alias("ap"),
    )


def event_array_element(lines: DataFrame, i: int = 1) -> DataFrame:
    """Element ``i`` (from 0) of each payload's ``et`` array as JSON text."""
    parsed = parse_payload(split_lines(lines), "et variant")
    arr = json_elements(F.col("doc.et"))
    element = F.get(arr, F.lit(i))
    return parsed.select(
        "log_file", "line",
        F.when(~F.is_variant_null(element), F.to_json(element)).alias("element"),
        F.when(arr.isNotNull(), F.size(arr)).alias("n_events"),
    )


def _reason() -> Column:
    """The first check that a parsed line fails; null if its events can be read."""
    return (F.when(F.col("n_fields") < 2, F.lit("no_payload"))
            .when(F.col("n_fields") > 2, F.lit("extra_fields"))
            .when(is_blank(F.col("payload")), F.lit("blank_payload"))
            .when(F.col("doc").isNull(), F.lit("bad_json"))
            .when(json_elements(F.col("doc.et")).isNull(), F.lit("no_events")))


def quarantine_reasons(lines: DataFrame) -> DataFrame:
    """Lines that cannot yield events, each with its first failing check."""
    parsed = parse_payload(split_lines(lines), "et variant")
    # Zero or one reason per line; a generator keeps the parse from being
    # copied into a pushed-down filter.
    return parsed.select("log_file", "line",
                         F.explode(F.array_compact(F.array(_reason()))).alias("reason"))


def spread_lines(lines: DataFrame, mb: int = 64) -> DataFrame:
    """Deal lines out by server day, to tasks of about ``mb`` MB of text each.

    Events are several times as large as their lines, and a task sorts them
    when it writes them by day.  So its memory must not depend on how lines were
    stored.  As a task gets lines of few days, it also writes few files.
    """
    size = lines.agg(F.sum(F.octet_length("line"))).first()[0] or 0
    return lines.repartitionByRange(size // (mb << 20) + 1, epoch_ms_day(log_prefix(F.col("line"))), F.xxhash64("log_file", "line"))


WIDE_COLUMNS = ["log_file", "server_time", "dt", "ap", "mid_id", "user_id", *CM_TEXT_FIELDS, "en", "ett", "kv"]


def wide_events(lines: DataFrame) -> DataFrame:
    """All events with every common field, and the lines that cannot yield any, from one parse.

    ``reason`` is null for an event.  A rejected line has one row, with its
    ``reason`` and its text in ``line``, which is null for events.
    """
    parsed = parse_payload(split_lines(lines), WIDE_PAYLOAD).withColumn("reason", _reason())
    events = explode_events(parsed, rejected=F.col("reason").isNotNull())
    return events.select(
        "log_file",
        F.col("prefix").alias("server_time"),
        epoch_ms_day(F.col("prefix")).alias("dt"),
        F.col("doc.ap").alias("ap"),
        F.col("doc.cm.mid").alias("mid_id"),
        F.col("doc.cm.uid").alias("user_id"),
        *[F.col(f"doc.cm.{f}").alias(f) for f in CM_TEXT_FIELDS],
        F.col("ev.en").alias("en"),
        F.col("ev.ett").alias("ett"),
        F.col("ev.kv").alias("kv"),
        "reason", F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"),
    )


FAVORITES_COLUMNS = (["mid_id", "user_id"] + CM_TEXT_FIELDS
                     + ["id", "course_id", "userid", "add_time", "server_time"])


def favorites_rows(lines: DataFrame, event_name: str = "favorites",
                   id_type: str = "int", keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows of the favorites table: one per event named ``event_name`` exactly.

    ``id``, ``course_id`` and ``userid`` come from ``kv`` as 32-bit integers
    (``id_type="bigint"`` keeps 64 bits); ``dt`` is the UTC day of the
    prefix, and lines whose prefix is not an integer are left out.  Columns
    named in ``keep`` are carried along.
    """
    parsed = parse_payload(split_lines(lines), WIDE_PAYLOAD)
    events = explode_events(parsed).where(F.col("ev.en") == F.lit(event_name))
    to_num = kv_int if id_type == "int" else kv_long
    out = events.select(
        *keep,
        F.col("doc.cm.mid").alias("mid_id"),
        F.col("doc.cm.uid").alias("user_id"),
        *[F.col(f"doc.cm.{f}").alias(f) for f in CM_TEXT_FIELDS],
        to_num("id").alias("id"),
        to_num("course_id").alias("course_id"),
        to_num("userid").alias("userid"),
        F.element_at(F.col("ev.kv"), F.lit("add_time")).alias("add_time"),
        F.col("prefix").alias("server_time"),
        epoch_ms_day(F.col("prefix")).alias("dt"),
    )
    return out.where(F.col("dt").isNotNull())


def distinct_favorites(lines: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of the favorites of each distinct line text, ids as longs."""
    place = ("digest", "ev_pos")
    rows = favorites_rows(with_digest(lines), id_type="bigint", keep=place)
    return rows.select(*place, *columns).distinct().select(*columns)


def reparse_elements(lines: DataFrame) -> DataFrame:
    """Every ``et`` element of every JSON-object payload: ``(en, ett, kv)``."""
    events = explode_events(parse_payload(split_lines(lines)))
    return events.select(F.col("ev.en").alias("en"), F.col("ev.ett").alias("ett"),
                         F.col("ev.kv").alias("kv"))


def roll_up_events(events: DataFrame, first_dt: str | None = None, last_dt: str | None = None) -> DataFrame:
    """Events, distinct devices and distinct users per ``(dt, en)`` of an event table."""
    if first_dt is not None:
        events = events.where(F.col("dt") >= first_dt)
    if last_dt is not None:
        events = events.where(F.col("dt") <= last_dt)
    return events.where(F.col("dt").isNotNull()).groupBy("dt", "en").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("mid_id").alias("devices"),
        F.count_distinct("user_id").alias("users"))


def version_health(lines: DataFrame) -> DataFrame:
    """Devices and error events per ``version_name``, each distinct line once.

    Lines are reduced to one row per version and device before versions are
    counted, so a busy device weighs no more than any other.
    """
    parsed = parse_payload(split_lines(with_digest(lines)), "cm struct<mid:variant,version_name:string>, et variant")
    errors = F.size(F.filter(json_elements(F.col("doc.et")), lambda e: F.coalesce(
        F.try_variant_get(e, "$.en", "string") == "error", F.lit(False))))
    rows = parsed.select("digest", F.col("doc.cm.version_name").alias("version_name"), json_string(F.col("doc.cm.mid")).alias("mid"),
                         F.greatest(F.coalesce(errors, F.lit(0)), F.lit(0)).alias("errors")).distinct()
    devices = rows.groupBy("version_name", "mid").agg(F.sum("errors").alias("errors")).where(F.col("mid").isNotNull())
    failing = F.count_if(F.col("errors") > 0)
    total = F.count(F.lit(1))
    return devices.groupBy("version_name").agg(
        total.alias("devices"), F.sum("errors").alias("errors"), failing.alias("error_devices"),
        ((total - failing) / total).alias("error_free_share"))


def retention(device_days: DataFrame) -> DataFrame:
    """Devices active ``days_after`` their first day, for rows ``(dt, mid)``."""
    # A device has at most one entry per day, so its set stays small.
    devices = device_days.groupBy("mid").agg(F.min("dt").alias("first_dt"), F.collect_set("dt").alias("days"))
    counts = (devices.select("first_dt", F.explode("days").alias("dt"))
              .groupBy("first_dt", F.date_diff(F.to_date("dt"), F.to_date("first_dt")).alias("days_after"))
              .agg(F.count(F.lit(1)).alias("devices")))
    cohort = F.max(F.when(F.col("days_after") == 0, F.col("devices"))).over(Window.partitionBy("first_dt"))
    return counts.select("first_dt", "days_after", cohort.alias("cohort_devices"), "devices")
