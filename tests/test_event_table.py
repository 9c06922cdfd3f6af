"""How log lines are dealt out before their events are written by day."""

from __future__ import annotations

from pyspark.sql import functions as F

from logweave.operators.applog import spread_lines


def test_a_large_file_is_spread_by_day(spark):
    """Made-up lines of 1 KB on ten days, all in one partition."""
    day = F.lit(1_780_000_000_000) + F.col("id") % 10 * 86_400_000
    lines = spark.range(0, 6000, 1, 1).select(F.lit("a.log").alias("log_file"), F.concat_ws("|", day, F.rpad(F.col("id").cast("string"), 1000, " ")).alias("line"))
    spread = spread_lines(lines, mb=1).withColumn("task", F.spark_partition_id())
    assert sorted(r.line for r in spread.collect()) == sorted(r.line for r in lines.collect())
    tasks = spread.groupBy("task").agg(F.count(F.lit(1)).alias("n"), F.count_distinct(F.substring("line", 1, 13)).alias("days")).collect()
    assert len(tasks) == 6
    assert max(t.n for t in tasks) < 2000 and max(t.days for t in tasks) <= 4
