"""Click parsing, click analytics and click tokens against plain Python."""

from __future__ import annotations

import collections
import datetime as dt

import pytest

from logweave.plans import records
from tests import brute
from tests.helpers import assert_same, bag


@pytest.fixture(scope="module", params=["small", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_parse_and_reject(spark, tables):
    good, bad = brute.classify_clicks(tables)
    assert_same(bag(records.parse_click_records(spark, tables).collect()),
                bag([g[:8] for g in good]))
    assert_same(bag(records.bad_click_records(spark, tables).collect()), bag(bad))


def test_daily_counts_top_pages_gaps_hours(spark, tables):
    good, _ = brute.classify_clicks(tables)
    clicks = collections.Counter((g[2], g[6], g[7]) for g in good)
    users = collections.defaultdict(set)
    for g in good:
        users[(g[2], g[6], g[7])].add(g[4])
    want = [(*k, n, len(users[k])) for k, n in clicks.items()]
    assert_same(bag(records.daily_channel_action_counts(spark, tables).collect()), bag(want))

    per_page = collections.Counter((g[2], g[5]) for g in good)
    by_day = collections.defaultdict(list)
    for (day, page), n in per_page.items():
        by_day[day].append((-n, page))
    top = [(day, i + 1, page, -neg) for day, lst in by_day.items()
           for i, (neg, page) in enumerate(sorted(lst)[:10])]
    assert_same(bag(records.top_pages_per_day(spark, tables).collect()), bag(top))

    per_user = collections.defaultdict(list)
    for g in good:
        per_user[g[4]].append(g[3])
    gaps = []
    for user, times in per_user.items():
        prev = 0
        for t in sorted(times):
            gaps.append((user, t, prev))
            prev = t
    assert_same(bag(records.click_gap_per_user(spark, tables).collect()), bag(gaps))

    hours = collections.Counter()
    hour_users = collections.defaultdict(set)
    for g in good:
        h = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=g[3] // 3_600_000 * 3_600_000)
        hours[h] += 1
        hour_users[h].add(g[4])
    want = [(h, n, len(hour_users[h])) for h, n in hours.items()]
    assert_same(bag(records.hourly_unique_users(spark, tables).collect()), bag(want))
    approx = {r[0].replace(tzinfo=None): (r[1], r[2])
              for r in records.hourly_unique_users_approx(spark, tables).collect()}
    assert set(approx) == set(hours)
    for h, n in hours.items():
        exact = len(hour_users[h])
        assert approx[h][0] == n
        assert abs(approx[h][1] - exact) <= 0.05 * exact


def test_token_self_join_reduce(spark, tables):
    counts = collections.Counter()
    for r in brute.unique_records(tables, "user_clicks"):
        if r["value"] is not None:
            counts.update(brute.jvm_split(r["value"].decode("utf-8", "replace"), "\t"))
    want = [(w, n * n, 1) for w, n in counts.items()]
    assert_same(bag(records.token_self_join_reduce(spark, tables).collect()), bag(want))
    assert records.distinct_token_count(spark, tables).collect()[0][0] == len(counts)


def test_closed_form_equals_literal_join(spark):
    # The token list "a b a" joined with itself: 5 pairs, reduced per token.
    from pyspark.sql import functions as F
    from logweave.operators.tokens import self_join_reduce, tokenize
    lines = spark.createDataFrame([("a b a",), ("c",), ("",)], "line string")
    tokens = tokenize(lines, "line", " ")
    pairs = tokens.select("word", F.lit(1).alias("v"))
    joined = pairs.alias("l").join(pairs.alias("r"), on="word")
    assert joined.count() == 5 + 1 + 1
    literal = joined.groupBy("word").agg(
        F.sum(F.greatest(F.col("l.v"), F.col("r.v"))).cast("bigint").alias("c1"),
        F.min(F.least(F.col("l.v"), F.col("r.v"))).cast("bigint").alias("c2"))
    assert bag(self_join_reduce(tokens).collect()) == bag(literal.collect())
    assert bag(self_join_reduce(tokens).collect()) == bag([("a", 4, 1), ("b", 1, 1), ("c", 1, 1), ("", 1, 1)])


def test_profiles_join(spark, tables):
    from tests.helpers import duck
    from logweave.plans import keyed_sql
    hashes = {k: dict(v) for k, v in duck(tables, keyed_sql.KV_HASH_SNAPSHOT)}
    good, _ = brute.classify_clicks(tables)
    want = []
    for g in good:
        h = hashes.get("user:" + str(g[4]))
        want.append((g[0], g[1], g[4], g[5], h.get("city") if h else None, h.get("level") if h else None))
    assert_same(bag(records.clicks_with_user_profile(spark, tables).collect()), bag(want))


def test_unconsumed_records(spark, tables):
    positions = {}
    for r in brute.rows(tables, "consumer_positions"):
        if r["group_id"] == "clicks-wordcount":
            k = (r["topic"], r["partition"])
            if k not in positions or r["batch_id"] > positions[k][0]:
                positions[k] = (r["batch_id"], r["next_offset"])
    topics = {r["topic"] for r in brute.rows(tables, "consumer_positions") if r["group_id"] == "clicks-wordcount"}
    want = []
    for r in brute.unique_records(tables):
        if r["topic"] in topics and r["offset"] >= positions.get((r["topic"], r["partition"]), (0, 0))[1]:
            dec = [None if x is None else x.decode("utf-8", "replace") for x in (r["key"], r["value"])]
            want.append((r["topic"], r["partition"], r["offset"], *dec, r["timestamp"]))
    assert_same(bag(records.unconsumed_records(spark, tables).collect()), bag(want))


def test_stamp_times_truncate_to_milliseconds(spark):
    from logweave.operators.records import stamp_records
    df = spark.createDataFrame([("t", 0, 0, dt.datetime(2026, 6, 30, 23, 59, 59, 999999))],
                               "topic string, partition int, offset bigint, timestamp timestamp")
    row = stamp_records(df).first()
    assert row.day == "2026-06-30" and row.epoch_ms == 1782863999999
