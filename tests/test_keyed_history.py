"""The history of hash records, built at once and extended day by day."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logweave.operators.keyed_history import extend_history, read_history
from logweave.session import fresh_dir

KINDS = {"SET": "string", "LPUSH": "list", "HSET": "hash"}


def _brute(log):
    writes = sorted({(str(r.day), r.seq, r.key, KINDS[r.cmd.upper()], r.field, r.value) for r in log if r.cmd.upper() in KINDS},
                    key=lambda w: w[:2])
    types, records, rows = {}, {}, {}
    for day in sorted({w[0] for w in writes}):
        before = {k: dict(v) for k, v in records.items()}
        for _, _, key, kind, field, value in (w for w in writes if w[0] == day):
            if types.setdefault(key, kind) == kind == "hash" and field is not None:
                records.setdefault(key, {})[field] = value
        for key, record in records.items():
            if record != before.get(key):
                if key in rows:
                    rows[key][-1][1] = str(dt.date.fromisoformat(day) - dt.timedelta(days=1))
                rows.setdefault(key, []).append([day, None, dict(record)])
    return sorted((key, first, last or "", sorted(record.items())) for key, found in rows.items() for first, last, record in found)


def _rows(df):
    return sorted((r.key, r.first_dt, r.last_dt or "", sorted(r.fields.items())) for r in df.collect())


def _log(spark, tables):
    return spark.read.parquet(f"{tables}/kv_commands.parquet")


def test_types_hold_and_unchanged_days_give_no_row(spark):
    at = lambda day: dt.datetime(2026, 6, day, 12, tzinfo=dt.timezone.utc)
    rows = [(9, "u", "HSET", "a", "1", at(1)), (2, "u", "hset", "a", "1", at(2)), (3, "u", "HSET", "a", "2", at(4)),
            (4, "u", "HSET", "a", "1", at(4)), (5, "u", "HSET", "b", "", at(5)), (6, "s", "SET", None, "x", at(1)),
            (7, "s", "HSET", "a", "1", at(5)), (8, "n", "HSET", None, "1", at(5))]
    log = spark.createDataFrame(rows, "seq long, key string, cmd string, field string, value string, written_at timestamp")
    path = fresh_dir(spark, "test-history")
    for day in range(1, 6):
        extend_history(spark, log.where(F.dayofmonth("written_at") == day), path)
    assert _rows(read_history(spark, path)) == [("u", "2026-06-01", "2026-06-04", [("a", "1")]), ("u", "2026-06-05", "", [("a", "1"), ("b", "")])]


def test_empty_log(spark):
    path = fresh_dir(spark, "test-history")
    log = spark.createDataFrame([], "seq long, key string, cmd string, field string, value string, written_at timestamp")
    extend_history(spark, log, path)
    assert read_history(spark, path).collect() == []
