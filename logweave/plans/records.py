"""Jobs over a message-log dump (``topic_records``) and consumer positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.text import decode_utf8
from logweave.operators import clicks as clk
from logweave.operators import keyed
from logweave.operators import records as ops
from logweave.operators import tokens as tok
from logweave.session import fresh_dir
from logweave.sources.tables import read_table


def _records(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "topic_records")


def _ledger(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "consumer_positions")


def dedup_topic_records(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """One row per (topic, partition, offset), written as Parquet by topic."""
    path = path or fresh_dir(spark, "topic-compacted")
    compacted = ops.dedup_records(_records(spark, tables))
    compacted.write.mode("overwrite").partitionBy("topic").parquet(path)
    back = spark.read.schema(compacted.schema).parquet(path)
    return back.select("topic", "partition", "offset", "key", "value", "timestamp")


def offset_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Redelivered and missing offsets per topic partition."""
    return ops.offset_audit(_records(spark, tables))


def stamp_record_times(spark: SparkSession, tables: str) -> DataFrame:
    """Each record's append time as a UTC day and epoch milliseconds."""
    return ops.stamp_records(ops.dedup_positions(_records(spark, tables), "timestamp"))


def current_positions(spark: SparkSession, tables: str) -> DataFrame:
    """Each group's position per topic partition, unsaved partitions at 0."""
    return ops.current_positions(_ledger(spark, tables), _records(spark, tables))


def consumer_lag(spark: SparkSession, tables: str) -> DataFrame:
    """Log end offset minus the group's position, per partition."""
    return ops.consumer_lag(_ledger(spark, tables), _records(spark, tables))


def rate_limited_offset_ranges(spark: SparkSession, tables: str, group: str = "clicks-wordcount",
                               per_batch: int = 50) -> DataFrame:
    """Per-batch offset ranges of a consumer capped at ``per_batch`` records
    per partition and batch, starting from its saved positions."""
    lag = ops.consumer_lag(_ledger(spark, tables), _records(spark, tables))
    return ops.rate_limited_ranges(lag.where(F.col("group_id") == group), per_batch)


def unconsumed_records(spark: SparkSession, tables: str, group: str = "clicks-wordcount") -> DataFrame:
    """Records the group has not consumed yet, decoded, each offset once."""
    positions = ops.current_positions(_ledger(spark, tables), _records(spark, tables))
    pending = ops.records_from_positions(_records(spark, tables),
                                         positions.where(F.col("group_id") == group))
    return pending.select("topic", "partition", "offset",
                          decode_utf8(F.col("key")).alias("key"),
                          decode_utf8(F.col("value")).alias("value"), "timestamp")


def _clicks_classified(spark: SparkSession, tables: str) -> DataFrame:
    return clk.classify_clicks(clk.click_records(_records(spark, tables), columns=("value",)))


def parse_click_records(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """Typed click rows; rejected records go to a quarantine beside them.

    One pass parses every record and writes it under ``status=good`` or
    ``status=rejected``; the good rows are read back from their folder and
    the other folder is the quarantine (see :func:`bad_click_records`).
    """
    path = path or fresh_dir(spark, "clicks-parsed")
    status = F.when(F.col("reason").isNull(), F.lit("good")).otherwise(F.lit("rejected"))
    classified = _clicks_classified(spark, tables).withColumn("status", status)
    classified.write.mode("overwrite").partitionBy("status").parquet(path)
    good = spark.read.schema(classified.schema).parquet(path).where(F.col("status") == "good")
    return good.select("partition", "offset", *clk.CLICK_FIELDS)


def bad_click_records(spark: SparkSession, tables: str) -> DataFrame:
    """Click records that fail parsing, with the first failing reason."""
    return clk.bad_clicks(_clicks_classified(spark, tables))


def _clicks(spark: SparkSession, tables: str) -> DataFrame:
    return clk.good_clicks(_clicks_classified(spark, tables))


def daily_channel_action_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Clicks and distinct users per reported day, channel and action."""
    return clk.daily_channel_action_counts(_clicks(spark, tables))


def top_pages_per_day(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    """The ``n`` most clicked pages of each reported day."""
    return clk.top_pages_per_day(_clicks(spark, tables), n)


def click_gap_per_user(spark: SparkSession, tables: str) -> DataFrame:
    """Each click with the user's previous click time (0 for the first)."""
    return clk.click_gaps(_clicks(spark, tables))


def registration_attribution(spark: SparkSession, tables: str) -> DataFrame:
    """Each registration with the channel through which its user last viewed a page.

    Records are parsed once and written; both sides of the lookup read that.
    """
    return clk.attribute_registrations(parse_click_records(spark, tables))


def hourly_unique_users(spark: SparkSession, tables: str) -> DataFrame:
    """Clicks and exact distinct users per UTC hour."""
    return clk.hourly_unique_users(_clicks(spark, tables))


def hourly_unique_users_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Clicks and estimated distinct users per UTC hour."""
    return clk.hourly_unique_users_approx(_clicks(spark, tables))


def clicks_with_user_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Each click with the user's current city and level from the key/value store."""
    log = read_table(spark, tables, "kv_commands")
    return clk.with_user_profile(_clicks(spark, tables), keyed.hash_records(log))


def _click_tokens(spark: SparkSession, tables: str) -> DataFrame:
    records = clk.click_records(_records(spark, tables), columns=("value",)) \
        .where(F.col("value").isNotNull())
    text = records.select(decode_utf8(F.col("value")).alias("line"))
    return tok.tokenize(text, "line", "\t")


def token_self_join_reduce(spark: SparkSession, tables: str) -> DataFrame:
    """Tab-separated click tokens joined with themselves and reduced, per token."""
    return tok.self_join_reduce(_click_tokens(spark, tables))


def distinct_token_count(spark: SparkSession, tables: str) -> DataFrame:
    """Number of distinct tab-separated click tokens."""
    return tok.distinct_tokens(_click_tokens(spark, tables))


def format_click_records(spark: SparkSession, tables: str) -> DataFrame:
    """Parsed clicks rendered back as keyed topic records (``key-N`` and six
    tab-separated fields), the form a click producer publishes; parsing the
    values again gives the same clicks."""
    return clk.format_click_log(clk.good_clicks(_clicks_classified(spark, tables)))
