"""Visits followed in a stream of clicks."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from logweave.session import fresh_dir
from logweave.streaming import visits
from logweave.streaming.visits import follow_visits, read_visits

SCHEMA = "user_id bigint, timestamp timestamp, partition int, offset bigint, page_id bigint, channel string, action string"


def _at(minute: float) -> dt.datetime:
    return dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute)


# Made-up clicks (user, minute, offset, page, channel, action), in the order of the files that bring them.
FILES = [
    [(1, 0, 0, 5, "search", "View"), (1, 30, 1, 5, "mail", "View"), (2, 1, 2, 7, "mail", "Register")],
    [(1, 60, 3, 6, "mail", "register"), (1, 60, 3, 6, "mail", "register"), (3, 90.1, 4, 1, None, "View")],
    [(1, 60, 3, 6, "mail", "register"), (1, 90.01, 5, 9, "ads", "View"), (2, 120, 6, 7, "ads", "View"), (None, 121, 7, 1, "x", "View")],
]
WANT = {(1, 0.0, 60.0, 3, 2, "search", False), (1, 90.01, 90.01, 1, 1, "ads", False), (2, 1.0, 1.0, 1, 1, "mail", True),
        (2, 120.0, 120.0, 1, 1, "ads", False), (3, 90.1, 90.1, 1, 1, None, False)}


def test_open_visits_survive_a_stop(spark, tmp_path):
    folder, base = str(tmp_path / "clicks"), fresh_dir(spark, "test-visits")

    def run(files):
        for i in files:
            rows = [(u, _at(m), 0, o, p, c, a) for u, m, o, p, c, a in FILES[i]]
            spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)
            for name in os.listdir(folder):
                if name.startswith("part-") and os.path.getmtime(f"{folder}/{name}") > 1.7e9:
                    os.utime(f"{folder}/{name}", (1e9 + i, 1e9 + i))
        clicks = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)
        follow_visits(spark, clicks, f"{base}/closed", f"{base}/checkpoint")
        minute = lambda c: F.round((F.unix_micros(c) - int(_at(0).timestamp()) * 1_000_000) / 60_000_000, 3).alias(c)
        found = [tuple(r) for r in read_visits(spark, f"{base}/closed", f"{base}/checkpoint").select(
            "user_id", minute("start_ts"), minute("end_ts"), "clicks", "pages", "entry_channel", "registered").collect()]
        assert len(found) == len(set(found))
        return set(found)

    assert run([0]) == {(1, 0.0, 30.0, 2, 1, "search", False), (2, 1.0, 1.0, 1, 1, "mail", True)}
    assert run([1]) == {(1, 0.0, 60.0, 3, 2, "search", False), (2, 1.0, 1.0, 1, 1, "mail", True), (3, 90.1, 90.1, 1, 1, None, False)}
    closed = spark.read.parquet(f"{base}/closed")
    assert [r.user_id for r in closed.collect()] == [2]  # given out by its timer, without another click
    assert run([2]) == WANT
    assert run([]) == WANT


def test_users_are_not_handled_one_by_one(spark):
    """Millions of users have a click or two each, so a call into Python for each would take hours."""
    clicks = spark.createDataFrame([(u, _at(m), 0, o, p, c, a) for u, m, o, p, c, a in FILES[0]], SCHEMA)
    none = spark.createDataFrame([], visits._VISIT)
    found = visits._add_clicks(none, visits._new_clicks(clicks, none), 30 * 60_000_000)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan
    assert sorted((r.user_id, r.clicks, r.pages) for r in found.collect()) == [(1, 2, [5]), (2, 1, [7])]
