"""Word counts over a stream of text lines.

The transformations are the same as for a batch of lines; only the
grouping adds a time window.  Arrival time plays the role of the
processing-time batches of a socket receiver: a 5-second tumbling window
on arrival time is exactly the set of words of one 5-second batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions.sketch import distinct_sketch, merged_estimate
from logweave.functions.text import split_fields

BATCH = "5 seconds"


def stream_words(lines: DataFrame, time_col: str = "arrival_ts", line: str = "line",
                 sep: str = " ") -> DataFrame:
    """``(ts, word)`` for each token of each line (JVM split semantics)."""
    return lines.select(F.col(time_col).cast("timestamp").alias("ts"),
                        F.explode(split_fields(F.col(line), sep)).alias("word"))


def batch_word_counts(words: DataFrame, every: str = BATCH) -> DataFrame:
    """Counts that reset every batch: a tumbling window on arrival time.

    Applied to each micro-batch of a stream, the counts add up to those of the
    whole stream, in whatever order its input is read.  So nothing is late, and
    no state is kept.
    """
    return (words.groupBy(F.window("ts", every).alias("w"), "word")
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("w.start").alias("batch_start"), "word", "n"))


def sliding_word_counts(words: DataFrame, length: str = "15 seconds",
                        slide: str = BATCH) -> DataFrame:
    """Counts over the last ``length``, every ``slide``; absent words omitted.

    They add up over micro-batches like :func:`batch_word_counts`.
    """
    return (words.groupBy(F.window("ts", length, slide).alias("w"), "word")
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "word", "n"))


def added_up(counts: DataFrame) -> DataFrame:
    """The sums of the ``n`` that the micro-batches have written for the same words and windows."""
    keys = [c for c in counts.columns if c not in ("n", "batch_id")]
    return counts.groupBy(*keys).agg(F.sum("n").alias("n"))


def running_word_counts(words: DataFrame) -> DataFrame:
    """Totals since the start; every word stays in state for good."""
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def windowed_counts_with_watermark(rows: DataFrame, event_col: str, key: str,
                                   window: str, delay: str, out_key: str | None = None,
                                   count_col: str = "n") -> DataFrame:
    """Event-time window counts that drop rows later than the watermark.

    In append mode each window is emitted once, when the watermark (greatest
    event time of earlier batches minus ``delay``) passes its end, and its
    state is dropped; rows whose window already ended before the watermark
    are discarded.
    """
    return (rows.withWatermark(event_col, delay)
            .groupBy(F.window(event_col, window).alias("w"), F.col(key).alias(out_key or key))
            .agg(F.count(F.lit(1)).alias(count_col))
            .select(F.col("w.start").alias("window_start"), out_key or key, count_col))


def word_sketches(words: DataFrame, every: str = "1 minute") -> DataFrame:
    """A mergeable sketch of the distinct words, and the number of tokens, per window."""
    return (words.groupBy(F.window("ts", every).alias("w"))
            .agg(distinct_sketch("word").alias("sketch"), F.count(F.lit(1)).alias("tokens"))
            .select(F.col("w.start").alias("minute_start"), "sketch", "tokens"))


def distinct_words_per_window(sketches: DataFrame) -> DataFrame:
    """Estimated distinct words and exact tokens per window, merged over micro-batches."""
    return sketches.groupBy("minute_start").agg(
        merged_estimate("sketch").alias("words_est"), F.sum("tokens").alias("tokens"))


def keep_zero_sliding_counts(batch_counts: DataFrame, last_batch: Column, slide_seconds: int = 5,
                             slides_per_window: int = 3, chunk: int = 4096) -> DataFrame:
    """Sliding counts in which every word ever seen stays, with 0 once gone.

    ``batch_counts`` holds ``(batch_start, word, n)`` per arrival batch, and
    ``last_batch`` is the start of the last one with a line, even one without words.  For
    each window end ``e`` from the end of the first batch with data to
    ``slides_per_window - 1`` slides past ``last_batch``, every word first seen
    at or before ``e`` gets one row with its count over the window ending at
    ``e``.  The output is words times slides by definition; each word's run
    of window ends is generated in chunks spread over the cluster.
    """
    step = F.expr(f"INTERVAL {slide_seconds} SECONDS")
    ends = batch_counts.select("word", (F.col("batch_start") + step).alias("b_end"), "n")
    lookahead = F.explode(F.sequence(F.lit(0), F.lit(slides_per_window - 1))).alias("_k")
    spread = ends.select("word", "n", F.col("b_end"), lookahead)
    window_end = F.col("b_end") + F.expr(f"INTERVAL {slide_seconds} SECONDS") * F.col("_k")
    sums = (spread.select("word", "n", window_end.alias("window_end"))
            .groupBy("word", "window_end").agg(F.sum("n").cast("bigint").alias("n")))
    last_end = last_batch + step \
        + F.expr(f"INTERVAL {slide_seconds * (slides_per_window - 1)} SECONDS")
    first = ends.groupBy("word").agg(F.min("b_end").alias("first_end"))
    span_us = slide_seconds * 1_000_000
    n_slides = ((F.unix_micros(last_end) - F.unix_micros(F.col("first_end"))) / span_us + 1) \
        .cast("bigint")
    chunks = first.select("word", "first_end", n_slides.alias("_n"),
                          F.explode(F.sequence(F.lit(0).cast("bigint"),
                                               F.floor((n_slides - 1) / chunk).cast("bigint")))
                          .alias("_c"))
    parts = int(batch_counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = chunks.repartition(parts, "word", "_c")
    lo = F.col("_c") * chunk
    hi = F.least(lo + chunk - 1, F.col("_n") - 1)
    grid = chunks.select("word", "first_end", F.explode(F.sequence(lo, hi)).alias("_i"))
    grid = grid.select("word", F.timestamp_micros(
        F.unix_micros(F.col("first_end")) + F.col("_i") * F.lit(span_us)).alias("window_end"))
    return (grid.join(sums, on=["word", "window_end"], how="left")
            .select("window_end", "word", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))
