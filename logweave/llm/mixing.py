"""Mixing sources to target weights.

Words are summed per source, each source's share of the mix is worked out on
that small table, and every document is then taken ``floor(rate)`` times plus
once more with the probability of the remaining fraction.  The draw is a hash
of the document's id, so reruns and retried tasks agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.tables import broadcast_up_to, stored

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
#: Sources up to which their table is broadcast; more are joined by a shuffle.
MAX_BROADCAST_SOURCES = 100_000
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS,
                   max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Share all words out over the sources.

    ``sizes`` has one row per ``source`` with its ``source_size``.  Sources in
    code-point order, null last, take the ``weights`` in turn.  A target stops
    at ``max_repeats`` times its source's size, and what is left over goes to
    the others by weight until none is above.  That end point is where every
    open source gets the same words per unit of weight, so one pass over the
    sources in the order in which they fill up finds it.
    """
    # One row per source: these windows see the sources, never the documents.
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sizes.select(
        "source", "source_size", (F.lit(float(max_repeats)) * F.col("source_size")).alias("most"),
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                     (turn % len(weights) + 1).cast("int")).alias("weight"))
    fills = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = fills.rowsBetween(Window.unboundedPreceding, -1)
    after = fills.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    # The first source that does not fill up sets the level for all after it.
    opened = weighted.withColumn("level", level).withColumn(
        "level", F.min(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.struct(
            (F.col("most") / F.col("weight")).alias("fill"), "level"))).over(everything)["level"])
    return opened.select("source", "source_size", F.least(
        "most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))).alias("target"))


def _sizes(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    return stored(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "mix-sizes")


def _shares(sized: DataFrame, weights: Sequence[float], max_repeats: float) -> DataFrame:
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(sizes, weights, max_repeats), "mix-targets")
    return broadcast_up_to(targets.withColumnRenamed("source", "mixed_source"), MAX_BROADCAST_SOURCES)


def _copies(key: Column, seed: int) -> Column:
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    # The hash's upper 53 bits as a number from 0 up to, but not including, 1.
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / F.lit(float(2 ** 53))
    return F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")


def plan_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             weights: Sequence[float] = WEIGHTS, max_repeats: float = MAX_REPEATS, seed: int = 17) -> DataFrame:
    """How often each document enters the mix.

    Returns one row per input row: ``id_col``, ``source``, ``size`` (its
    words), ``source_size``, ``target`` and ``copies``.  A null text has no
    words, and a source without words has the target 0 and gives no copies.
    A null source is a source of its own.  Rows of one source that repeat an id
    share its draw, and so do rows with a null id.
    """
    sized = _sizes(docs, id_col, text_col, source_col)
    planned = sized.join(_shares(sized, weights, max_repeats), F.col("source").eqNullSafe(F.col("mixed_source")))
    return planned.select(F.col("id").alias(id_col), "source", "size", "source_size", "target",
                          _copies(F.col("id"), seed).alias("copies"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: Sequence[float] = WEIGHTS, max_repeats: float = MAX_REPEATS, seed: int = 17) -> DataFrame:
    """The mix itself: the columns of ``docs``, each row as often as :func:`plan_mix` says."""
    shares = _shares(_sizes(docs, id_col, text_col, source_col), weights, max_repeats)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return (rows.join(shares, F.col("row")[source_col].eqNullSafe(F.col("mixed_source")))
            .select("row", F.explode(F.sequence(F.lit(0), _copies(F.col("row")[id_col], seed))).alias("copy"))
            .where(F.col("copy") > 0).select("row.*"))
