"""Items marked by the same users, against a count of all pairs."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from logweave.operators import together


def _brute(marks, n):
    by_user = defaultdict(set)
    for item, user in marks:
        if item is not None and user is not None:
            by_user[user].add(item)
    counts = defaultdict(Counter)
    for items in by_user.values():
        for a in items:
            counts[a].update(items - {a})
    return {(a, rank + 1, b, users) for a, c in counts.items()
            for rank, (b, users) in enumerate(sorted(c.items(), key=lambda x: (-x[1], x[0]))[:n])}


@pytest.mark.parametrize("few_items,block_items", [(200, 2048), (5, 2048), (3, 7)])
def test_users_with_few_and_with_many_items(spark, monkeypatch, few_items, block_items):
    monkeypatch.setattr(together, "BLOCK_ITEMS", block_items)
    made = random.Random(few_items)
    marks = [(made.randint(1, 60) ** 2, user) for user in range(40) for _ in range(made.choice((1, 2, 4, 30)))]
    marks += marks[:50] + [(None, 1), (3, None), (-4, 99), (2 ** 40, 99)]
    df = spark.createDataFrame(marks, "item long, who long").repartition(6)
    got = [tuple(r) for r in together.top_together(df, "item", "who", 4, few_items).collect()]
    assert len(got) == len(set(got))
    assert set(got) == _brute(marks, 4)


def test_one_user_with_very_many_items(spark):
    everything = spark.range(12_000).select(F.col("id").alias("item"), F.lit(1).alias("who"))
    pair = spark.createDataFrame([(5, 2), (9000, 2)], "item long, who long")
    ranked = together.top_together(everything.union(pair), "item", "who", 2)
    assert ranked.count() == 24_000
    assert {tuple(r) for r in ranked.where("item in (5, 9000, 11999)").collect()} == {
        (5, 1, 9000, 2), (5, 2, 0, 1), (9000, 1, 5, 2), (9000, 2, 0, 1), (11999, 1, 0, 1), (11999, 2, 1, 1)}


def test_no_marks(spark):
    assert together.top_together(spark.createDataFrame([], "item long, who long"), "item", "who").collect() == []
