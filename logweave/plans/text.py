"""Batch jobs over text lines (table ``text_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweave.operators import tokens as tok
from logweave.sources.tables import read_table


def split_line_tokens(spark: SparkSession, tables: str, sep: str = " ") -> DataFrame:
    """Every token of every line with its position; JVM split edge cases kept."""
    lines = read_table(spark, tables, "text_lines")
    return tok.tokenize(lines, "line", sep, keep=["arrival_ts", "host"])


def word_count_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Occurrences of each space-separated word over all lines."""
    lines = read_table(spark, tables, "text_lines")
    return tok.word_count(tok.tokenize(lines, "line", " "))
