"""Funnels, linked devices, crash places and arrivals, against plain-Python versions."""

from __future__ import annotations

import datetime
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from logweave.operators import arrivals, crashes
from logweave.operators.components import linked_groups
from logweave.operators.funnel import funnel
from logweave.operators.sessions import sessions_by_slice, with_slice
from logweave.plans import applog
from logweave.session import fresh_dir


def _reached(events, steps):
    """Steps reached by one user's events, taking the earliest event that fits each time."""
    last = float("-inf")
    for k, step in enumerate(steps):
        fits = [at for name, at in events if name == step and at >= last]
        if not fits:
            return k
        last = min(fits)
    return len(steps)


@pytest.mark.parametrize("steps", [["a"], ["b", "a"], ["a", "b", "c", "d"]])
@pytest.mark.parametrize("slice_bits", [0, 3, 16])
def test_funnel(spark, steps, slice_bits):
    made = random.Random(7)
    rows = [(made.choice("xy"), made.randrange(30), made.choice("abcdef"), made.randrange(-20, 40)) for _ in range(500)]
    rows += [("z", 1, "f", 5), ("z", 2, None, 5), *rows[:50]]
    got = funnel(spark.createDataFrame(rows, "day string, who int, en string, at long"), "day", "who", "en", "at", steps, slice_bits)
    far = Counter()
    for day, who in {r[:2] for r in rows}:
        reached = _reached([r[2:] for r in rows if r[:2] == (day, who)], steps)
        far.update((day, k) for k in range(1, reached + 1))
    assert {(r.day, r.step): (r.en, r.users) for r in got.collect()} == {
        (day, k + 1): (s, far[day, k + 1]) for day in "xyz" for k, s in enumerate(steps)}


def test_funnel_needs_different_steps(spark):
    with pytest.raises(ValueError):
        funnel(spark.range(1), "id", "id", "id", "id", ["a", "a"])


def test_linked_groups(spark):
    chain = [(f"m{k:03}", f"u{k + d}") for k in range(100) for d in (0, 1)]
    hub = [(f"h{k}", "shared") for k in range(300)]
    ties = [*chain, *hub, *hub[:9], ("alone", None), ("own", "u-own"), (None, "nobody"), ("h5", None)]
    got = {r.mid: tuple(r)[1:] for r in linked_groups(spark.createDataFrame(ties, "mid string, uid string"), "mid", "uid").collect()}
    assert got == {**{m: ("m000", 100, 101) for m, _ in chain}, **{m: ("h0", 300, 1) for m, _ in hub},
                   "alone": ("alone", 1, 0), "own": ("own", 1, 1)}
    assert linked_groups(spark.createDataFrame([], "mid string, uid string"), "mid", "uid").count() == 0


def test_first_frame_of_a_trace(spark):
    # Made-up stack traces.
    traces = {"E: x\n\tat a.B.run(B.java:7)\n\tat c.D.go(D.java:1)": "a.B.run", "at top": "top", "look at this": None, "": None,
              None: None, "x\n  at \nat b.C(": "", "E\r\n \t at k.L.m\r\n": "k.L.m\r", "atlas\nat(x)": None}
    got = spark.createDataFrame([(t,) for t in traces], "trace string").select("trace", crashes.top_frame(F.col("trace")).alias("frame"))
    assert {r.trace: r.frame for r in got.collect()} == traces


def test_lines_count_when_they_first_land(spark):
    day = lambda d: datetime.datetime(1970, 1, d, 12, tzinfo=datetime.timezone.utc)
    lines = spark.createDataFrame([("f1", "5|a"), ("f1", "5|a"), ("f2", "5|a"), ("f1", "6|b"), ("f2", "7|c"), ("gone", "8|d"), ("f2", "x|e")],
                                  "log_file string, line string")
    files = spark.createDataFrame([("f1", day(3)), ("f2", day(2)), ("f2", day(2))], "log_file string, landed_at timestamp")
    assert sorted(tuple(r) for r in arrivals.arrival_progress(lines, files).collect()) == [
        ("1970-01-01", "1970-01-02", 2, 2 / 3), ("1970-01-01", "1970-01-03", 1, 1.0)]


@pytest.mark.parametrize("slice_bits", [0, 4, 22])
def test_sessions_by_slice(spark, slice_bits):
    made = random.Random(slice_bits)
    rows = [(made.choice("abc"), made.randrange(-300, 300)) for _ in range(150)] + [("d", -2 ** 63), ("d", 2 ** 63 - 1), ("d", 2 ** 63 - 1)]
    want = []
    for who in "abcd":
        for at in sorted(t for k, t in rows if k == who):
            if want and want[-1][0] == who and at - want[-1][2] <= 7:
                want[-1][2:] = [at, want[-1][3] + 1]
            else:
                want.append([who, at, at, 1])
    events = with_slice(spark.createDataFrame(rows, "who string, at long"), "at", slice_bits)
    assert sorted(map(list, sessions_by_slice(events, "who", "at", 7).collect())) == want


def test_sessions_from_the_stored_table_shuffle_no_events(spark, small):
    location = fresh_dir(spark, "bucketed")
    events = applog.store_events_by_device(spark, small, location.rpartition("/")[2].replace("-", "_"), location, buckets=4)
    plan = sessions_by_slice(events, "mid_id", "ett_ms", 1000)._jdf.queryExecution().executedPlan().toString()
    above, below = plan.split("Exchange hashpartitioning")
    assert "Bucketed: true" in below and below.count("Window") == 2 and "HashAggregate" in below
