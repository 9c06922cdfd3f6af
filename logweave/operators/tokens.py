"""Tokens of text lines: splitting, counting and the token self-join reduce."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.text import split_fields


def tokenize(lines: DataFrame, line: str = "line", sep: str = " ",
             keep: list[str] | None = None) -> DataFrame:
    """One row per token with its 0-based ``pos``; JVM split semantics."""
    keep = keep or []
    return lines.select(*keep, F.posexplode(split_fields(F.col(line), sep)).alias("pos", "word")) \
        .withColumn("pos", F.col("pos").cast("int"))


def word_count(tokens: DataFrame, word: str = "word") -> DataFrame:
    """``(word, n)``; counts combine map-side before the shuffle."""
    return tokens.groupBy(word).agg(F.count(F.lit(1)).alias("n"))


def self_join_reduce(tokens: DataFrame, word: str = "word") -> DataFrame:
    """Closed form of joining the token list with itself and reducing the pairs.

    A token seen ``n`` times joins into ``n*n`` pairs ``(1, 1)``; summing the
    pair maxima gives ``n*n`` and the minimum of the pair minima is 1.  The
    literal join would emit ``n*n`` rows per token (billions for a common
    token), so it is computed from the counts.
    """
    counts = word_count(tokens, word)
    return counts.select(F.col(word).alias("word"),
                         (F.col("n") * F.col("n")).cast("bigint").alias("c1"),
                         F.lit(1).cast("bigint").alias("c2"))


def distinct_tokens(tokens: DataFrame, word: str = "word") -> DataFrame:
    return tokens.agg(F.count_distinct(F.col(word)).alias("tokens"))
