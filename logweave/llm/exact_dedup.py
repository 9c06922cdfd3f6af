"""Exact duplicates by sorting document contents.

Spark samples splitters from the normalised texts and range-partitions the
rows by them; each partition is sorted externally, which puts equal texts
side by side, and a window compares every row's whole bytes with those of the
row before it.  Document ids are dealt into slices behind the text in the sort
key, so a text with millions of copies spreads over many partitions; the
copies' slices are then put together by digest, one row per slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.tables import fold_ascii_case, stored

SLICES = 64
SPLITTER_CHARS = 64


def _sorted_runs(docs: DataFrame, id_col: str, text: Column, keep: str, slices: int) -> DataFrame:
    """One row per document with its digest and the winner of its sorted run."""
    rows = docs.select(F.col(id_col).alias("id"),
                       fold_ascii_case(F.coalesce(text, F.lit(""))).alias("norm"),
                       F.pmod(F.xxhash64(id_col), F.lit(slices)).cast("int").alias("slice"))
    best_first = F.col("id").desc_nulls_last() if keep == "largest" else F.col("id").asc_nulls_last()
    # Spark gathers sampled splitters on the driver, so they hold only the start
    # of a text.  The sort and the comparison use all of it.
    rows = rows.withColumn("opening", F.left("norm", F.lit(SPLITTER_CHARS)))
    run = Window.partitionBy("opening", "slice", "norm").orderBy(best_first)
    whole = run.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (rows.repartitionByRange("opening", "slice")
            .select("id", "slice",
                    F.row_number().over(run).alias("place"),
                    F.first("id").over(whole).alias("run_best"),
                    F.count(F.lit(1)).over(whole).alias("run_size"),
                    F.sha2(F.col("norm").cast("binary"), 256).alias("text_sha256")))


def group_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 keep: str = "smallest", slices: int = SLICES) -> DataFrame:
    """Find equal texts and the row that stays of each.

    Texts are equal when they are identical after lower-casing A-Z only.
    Returns one row per input row: ``id_col``, ``keep_id`` (the smallest or
    largest id among the copies, as ``keep`` says), ``group_size``, ``kept``
    and ``text_sha256`` (of the normalised text in UTF-8).

    A null text counts as empty.  Of rows that repeat an id and a text, one is
    kept.  A null id loses against any other; where all ids of a text are null,
    one row stays and ``keep_id`` is null.  Other columns are ignored.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    runs = stored(_sorted_runs(docs, id_col, F.col(text_col), keep, slices), "copies-runs")
    best_first = F.col("run_best").desc_nulls_last() if keep == "largest" else F.col("run_best").asc_nulls_last()
    # At most one row per slice and text, so these windows stay small.
    text = Window.partitionBy("text_sha256").orderBy(best_first, "slice")
    whole = text.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    groups = (runs.where(F.col("place") == 1)
              .select("text_sha256", "slice",
                      F.first("run_best").over(whole).alias("keep_id"),
                      F.sum("run_size").over(whole).alias("group_size"),
                      (F.row_number().over(text) == 1).alias("winning")))
    return (runs.join(groups, ["text_sha256", "slice"])
            .select(F.col("id").alias(id_col), "keep_id", "group_size",
                    (F.col("winning") & (F.col("place") == 1)).alias("kept"), "text_sha256"))
