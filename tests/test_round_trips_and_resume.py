"""Exact round trips and consumers stopped and resumed."""

from __future__ import annotations

from pyspark.sql import functions as F

from logweave.operators import clicks as clk
from logweave.plans import records
from tests.helpers import bag


def test_click_log_round_trip(spark, odd):
    parsed = records.parse_click_records(spark, odd)
    rendered = records.format_click_records(spark, odd)
    assert rendered.select("key").distinct().count() == parsed.count()
    keys = sorted(int(r.key.split("-")[1]) for r in rendered.collect())
    assert keys == list(range(1, parsed.count() + 1))
    as_records = rendered.select(F.lit(0).alias("partition"),
                                 F.monotonically_increasing_id().alias("offset"),
                                 F.col("value").cast("binary").alias("value"))
    again = clk.good_clicks(clk.classify_clicks(as_records)).drop("partition", "offset")
    assert bag(again.collect()) == bag(parsed.drop("partition", "offset").collect())


def test_commit_consumer_resumes_without_loss_or_repeats(spark, tmp_path):
    from logweave.streaming.consumer import committed_ranges, word_count_with_commits
    schema = "topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp"
    src = tmp_path / "log"

    def land(name, rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(src / name))

    def run():
        stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
                  .option("recursiveFileLookup", "true").parquet(str(src)))
        return word_count_with_commits(spark, stream, "t", " ", str(tmp_path / "out"),
                                       str(tmp_path / "commits"), str(tmp_path / "ck"))

    land("a", [("t", 0, 0, None, b"a b", None), ("t", 0, 1, None, b"a", None),
               ("u", 0, 0, None, b"skip me", None)])
    assert bag(run().collect()) == bag([("a", 2), ("b", 1)])
    # A redelivered offset arrives with new ones; the redelivery counts once.
    land("b", [("t", 0, 1, None, b"a", None), ("t", 0, 2, None, b"c", None),
               ("t", 1, 0, None, None, None)])
    assert bag(run().collect()) == bag([("a", 2), ("b", 1), ("c", 1)])
    assert bag(run().collect()) == bag([("a", 2), ("b", 1), ("c", 1)])
    ranges = bag(committed_ranges(spark, str(tmp_path / "commits"))
                 .select("partition", "from_offset", "until_offset").collect())
    assert ranges == bag([(0, 0, 2), (0, 2, 3), (1, 0, 1)])
