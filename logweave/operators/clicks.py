"""Click records: six tab-separated fields carried in a topic's values.

Fields: ``day, epoch_ms, user_id, page_id, channel, action``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.sketch import approx_distinct
from logweave.functions.text import decode_utf8, split_fields, to_long_strict
from logweave.functions.times import epoch_ms_to_timestamp
from logweave.operators.ranking import top_n_per_group
from logweave.operators.records import dedup_positions
from logweave.operators.windows import lag_by_key, row_number_by_key, running_max_by_key

CLICK_FIELDS = ["day", "epoch_ms", "user_id", "page_id", "channel", "action"]
NUMERIC_FIELDS = ["epoch_ms", "user_id", "page_id"]


def click_records(records: DataFrame, topic: str = "user_clicks",
                  columns: tuple[str, ...] = ("value", "timestamp")) -> DataFrame:
    """The topic's records, each ``(partition, offset)`` once, with ``columns``."""
    return dedup_positions(records.where(F.col("topic") == topic), *columns)


def classify_clicks(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parse every click value; ``reason`` is null for a good record.

    Checks in order: ``null_value``, ``field_count`` (not six fields) and
    ``bad_number`` (epoch_ms, user_id or page_id not a 64-bit integer).
    Columns named in ``keep`` are carried along.
    """
    keep = keep or []
    text = decode_utf8(F.col("value"))
    parsed = records.select("partition", "offset", *keep, text.alias("value_text"),
                            split_fields(text, "\t").alias("_f"))
    nums = {name: to_long_strict(F.get(F.col("_f"), i))
            for i, name in enumerate(CLICK_FIELDS) if name in NUMERIC_FIELDS}
    all_nums = nums["epoch_ms"].isNotNull() & nums["user_id"].isNotNull() \
        & nums["page_id"].isNotNull()
    reason = (F.when(F.col("value_text").isNull(), F.lit("null_value"))
              .when(F.size("_f") != 6, F.lit("field_count"))
              .when(~all_nums, F.lit("bad_number")))
    cols = [nums[n].alias(n) if n in nums else F.get(F.col("_f"), i).alias(n)
            for i, n in enumerate(CLICK_FIELDS)]
    return parsed.select("partition", "offset", *keep, "value_text", *cols, reason.alias("reason"))


def good_clicks(classified: DataFrame) -> DataFrame:
    return (classified.where(F.col("reason").isNull())
            .select("partition", "offset", *CLICK_FIELDS))


def bad_clicks(classified: DataFrame) -> DataFrame:
    return (classified.where(F.col("reason").isNotNull())
            .select("partition", "offset", "value_text", "reason"))


def daily_channel_action_counts(clicks: DataFrame) -> DataFrame:
    return clicks.groupBy("day", "channel", "action").agg(
        F.count(F.lit(1)).alias("clicks"), F.count_distinct("user_id").alias("users"))


def top_pages_per_day(clicks: DataFrame, n: int = 10) -> DataFrame:
    counts = clicks.groupBy("day", "page_id").agg(F.count(F.lit(1)).alias("clicks"))
    ranked = top_n_per_group(counts, ["day"], [F.col("clicks").desc(), F.col("page_id").asc()],
                             n)
    return ranked.select("day", F.col("rank").cast("int"), "page_id", "clicks")


def click_gaps(clicks: DataFrame) -> DataFrame:
    rows = clicks.select("user_id", "epoch_ms")
    return lag_by_key(rows, ["user_id"], "epoch_ms", "prev_epoch_ms", default=0)


def click_hour(clicks: DataFrame) -> DataFrame:
    hour = F.date_trunc("hour", epoch_ms_to_timestamp("epoch_ms"))
    return clicks.withColumn("hour_start", hour).where(F.col("hour_start").isNotNull())


def hourly_unique_users(clicks: DataFrame) -> DataFrame:
    return click_hour(clicks).groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("clicks"), F.count_distinct("user_id").alias("users"))


def hourly_unique_users_approx(clicks: DataFrame) -> DataFrame:
    """Sketch estimate of distinct users per hour (well inside 5% per row)."""
    return click_hour(clicks).groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("clicks"), approx_distinct("user_id").alias("users_est"))


def with_user_profile(clicks: DataFrame, hashes: DataFrame,
                      fields: tuple[str, str] = ("city", "level")) -> DataFrame:
    """Each click with fields of hash key ``user:<user_id>`` (null when absent).

    A left join on the exact key text; AQE picks broadcast or shuffle by the
    hash table's runtime size and splits a hot user on the click side.
    """
    profiles = hashes.select(F.col("key").alias("_key"),
                             *[F.try_element_at(F.col("fields"), F.lit(f)).alias(f) for f in fields])
    keyed = clicks.withColumn("_key", F.concat(F.lit("user:"), F.col("user_id").cast("string")))
    return (keyed.join(profiles, on="_key", how="left")
            .select("partition", "offset", "user_id", "page_id", *fields))


def attribute_registrations(clicks: DataFrame) -> DataFrame:
    """Each ``Register`` click with the channel and time of the user's last ``View`` until then.

    Of views at one time, the greatest ``(partition, offset)`` counts.  Both
    columns are null without a view.  A user's clicks are first reduced to one
    row per time.
    """
    view = F.when(F.col("action") == "View", F.struct("epoch_ms", "partition", "offset", "channel"))
    moments = (clicks.where(F.col("action").isin("View", "Register"))
               .groupBy("user_id", "epoch_ms").agg(F.max(view).alias("_here")))
    latest = running_max_by_key(moments, ["user_id"], "epoch_ms", "_here", "_view").drop("_here")
    registered = clicks.where(F.col("action") == "Register")
    return registered.join(latest, on=["user_id", "epoch_ms"]).select(
        "partition", "offset", "user_id", "epoch_ms", "channel",
        F.col("_view.channel").alias("view_channel"), F.col("_view.epoch_ms").alias("view_epoch_ms"))


def format_click_log(clicks: DataFrame, key_from: int = 1) -> DataFrame:
    """Clicks rendered as keyed records: ``key-N`` and six tab-separated fields.

    ``N`` counts from ``key_from`` in ``(partition, offset)`` order.  Slices of
    offsets are numbered apart, so no single task sees every row.
    """
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in CLICK_FIELDS]
    body = F.concat_ws("\t", *fields)
    keyed = clicks.withColumn("_all", F.lit(0)).withColumn(
        "_order", F.col("partition").cast("bigint") * F.lit(1 << 40) + F.col("offset"))
    numbered = row_number_by_key(keyed, ["_all"], "_order", "_n")
    return numbered.select(F.concat(F.lit("key-"), (F.col("_n") + key_from).cast("string")).alias("key"),
                           body.alias("value"))
