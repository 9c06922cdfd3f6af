"""Top-n per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, group_cols: list[str], order: list[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group under a total ``order``.

    Spark keeps only the first ``n`` rows of each group in every partition
    before the shuffle, so a huge group doesn't gather in one task.  ``order``
    must be total (end with a unique tie-breaker) for ranks to be stable.
    """
    ranked = df.withColumn(rank_col, F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order)))
    return ranked.where(F.col(rank_col) <= n)
