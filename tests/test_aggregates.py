"""User aggregates merged from partial results, and the pair reducer."""

from __future__ import annotations

import functools
import itertools
import math

import pyarrow.compute as pc

from logweave.operators import aggregates
from logweave.operators.tables import reduce_pairs_by_key
from tests.helpers import bag


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_only_buffers_are_shuffled(spark):
    people = spark.createDataFrame([("zhangsan", 1), ("lisi", 2), (None, 3), ("zhangsanfeng", 4)] * 50, "name string, age int")
    found = aggregates.count_names_containing(spark, people.coalesce(3))
    above_partial = _plan(found).split("ArrowEvalPythonUDTF")
    assert len(above_partial) == 2 and "Exchange" in above_partial[0] and "Exchange" not in above_partial[1]
    assert found.first().result == "zhangsan100"
    buffers = spark.sql("SELECT buffer FROM count_containing_partial(TABLE(SELECT name, age FROM people))")
    assert buffers.count() <= 3
    assert aggregates.count_names_containing(spark, people.where("false")).first().result == "zhangsan0"


# Mean and spread from count, mean and sum of squares: partial results that can't simply be added.
def _update(buffer, rows):
    x = rows["amount"].drop_null()
    if not len(x):
        return buffer
    mean = pc.mean(x).as_py()
    return _merge(buffer, {"n": len(x), "mean": mean, "m2": pc.sum(pc.power(pc.subtract(x, mean), 2)).as_py()})


def _merge(a, b):
    n = a["n"] + b["n"]
    if not n:
        return a
    d = b["mean"] - a["mean"]
    return {"n": n, "mean": a["mean"] + d * b["n"] / n, "m2": a["m2"] + b["m2"] + d * d * a["n"] * b["n"] / n}


SPREAD = aggregates.Aggregate({"n": 0, "mean": 0.0, "m2": 0.0}, _update, _merge,
                              lambda b: math.sqrt(b["m2"] / b["n"]) if b["n"] else None,
                              "struct<n: long, mean: double, m2: double>", "double")


def test_groups_with_struct_buffers(spark, monkeypatch):
    rows = [(city, kind, float(i * i % 17)) for i in range(300) for city, kind in [("a", 1), ("b", None), (None, 2)]]
    rows += [("empty", 1, None)]
    spark.createDataFrame(rows, "city string, kind int, amount double").repartition(5).createOrReplaceTempView("sales")
    query = """SELECT city, kind, round(spread(collect_list(buffer)), 9)
               FROM spread_partial(TABLE(SELECT city, kind, amount FROM sales)) GROUP BY city, kind"""
    want = spark.sql("SELECT city, kind, round(stddev_pop(amount), 9) FROM sales GROUP BY city, kind").collect()
    for most in (aggregates.MAX_GROUPS, 1):  # the second passes buffers on after every batch
        monkeypatch.setattr(aggregates, "MAX_GROUPS", most)
        aggregates.register_aggregate(spark, "spread", SPREAD, "city string, kind int")
        assert bag(spark.sql(query).collect()) == bag(want)


def _fold(pairs):
    """The pairs merged one after the other; a lone pair is never merged."""
    step = lambda total, p: (total[0] + max(p), min(total[1], *p))
    return pairs[0] if len(pairs) == 1 else functools.reduce(step, pairs[1:], (max(pairs[0]), min(pairs[0])))


def test_pairs_in_any_order(spark):
    by_key = {"a": [(70, 90), (60, 50)], "b": [(40, 80)], None: [(1, 2), (1, 2)], "neg": [(-5, -7)], "big": [(2 ** 40, 1)] * 3}
    want = {(k, *_fold(pairs)) for k, pairs in by_key.items()}
    rows = [(k, *p) for k, pairs in by_key.items() for p in pairs] + [("a", None, 100), ("gone", 1, None)]
    for order in itertools.islice(itertools.permutations(rows), 0, 40000, 20000):
        df = spark.createDataFrame(order, "k string, x long, y long").repartition(3)
        assert {tuple(r) for r in reduce_pairs_by_key(df, "k", "x", "y").collect()} == want
