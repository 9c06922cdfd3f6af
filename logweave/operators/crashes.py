"""Crashes that apps report, grouped by where in the code they arose."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions.json import json_elements
from logweave.operators.applog import parse_payload, split_lines, with_digest

#: The first line of a stack trace that names a place, up to its file and line number.
_FRAME = r"(?:^|\n)[ \t]*at ([^(\n]*)"


def top_frame(trace: Column) -> Column:
    """The method named first in a stack trace; null if there is none."""
    return F.when(trace.rlike(_FRAME), F.regexp_extract(trace, _FRAME, 1))


def crash_groups(lines: DataFrame) -> DataFrame:
    """Error events, devices and app versions per ``(error, frame)``, each distinct line text once.

    ``frame`` leaves out file names and line numbers, so one crash stays one
    group when code above it moves.  Stack traces are cut down to it before
    lines are compared, so they stay out of shuffles.
    """
    parsed = parse_payload(split_lines(with_digest(lines)), "cm struct<mid:string,version_name:string>, et variant")
    text = lambda event, path: F.try_variant_get(event, path, "string")
    errors = F.filter(json_elements(F.col("doc.et")), lambda e: text(e, "$.en") == "error")
    places = F.transform(errors, lambda e: F.struct(text(e, "$.kv.errorBrief").alias("error"),
                                                    top_frame(text(e, "$.kv.errorDetail")).alias("frame")))
    sent = parsed.select("digest", F.col("doc.cm.mid").alias("mid"), F.col("doc.cm.version_name").alias("version"),
                         places.alias("places")).distinct()
    return sent.select("mid", "version", F.inline("places")).groupBy("error", "frame").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("mid").alias("devices"),
        F.count_distinct("version").alias("versions"))
