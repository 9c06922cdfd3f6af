"""How long a day's log lines take to land."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.applog import epoch_ms_day, log_prefix
from logweave.operators.applog import with_digest


def arrival_progress(lines: DataFrame, landings: DataFrame) -> DataFrame:
    """Lines of each server day by the day they landed, and the share of them there by then.

    ``landings`` says when each ``log_file`` landed.  A line text counts once,
    when the first file with it landed; lines in files that haven't landed
    don't count, nor do those without a server time.
    """
    landed = landings.groupBy("log_file").agg(F.min("landed_at").alias("landed_at"))
    dated = with_digest(lines).select("digest", "log_file", epoch_ms_day(log_prefix("line")).alias("dt"))
    first = (dated.where(F.col("dt").isNotNull()).join(landed, "log_file")
             .groupBy("dt", "digest").agg(F.min("landed_at").alias("landed_at")))
    days = first.groupBy("dt", F.date_format("landed_at", "yyyy-MM-dd").alias("landed_dt")).agg(
        F.count(F.lit(1)).alias("lines"))
    of_day = Window.partitionBy("dt")
    return days.withColumn("landed_share", F.sum("lines").over(of_day.orderBy("landed_dt")) / F.sum("lines").over(of_day))
