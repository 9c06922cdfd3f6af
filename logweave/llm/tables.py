"""Helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.sources.tables import stored

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def broadcast_up_to(table: DataFrame, max_rows: int, max_bytes: int = 128 << 20) -> DataFrame:
    """Mark a stored table for broadcast if it has at most ``max_rows`` rows and ``max_bytes`` of content.

    A larger table is returned unmarked, and Spark joins it by a shuffle.
    Content is measured as JSON.
    """
    if table.count() > max_rows:
        return table
    size = table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return F.broadcast(table) if (size or 0) <= max_bytes else table


def fold_ascii_case(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def document_key(id_col: str, text_col: str = "text") -> Column:
    """A document's id with a digest of its text: in order of ids, those without one last."""
    text = F.col(text_col)
    return F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"),
                    F.xxhash64(text).alias("digest"), F.xxhash64(F.lit(1), text).alias("second_digest"))


def drop_documents(docs: DataFrame, dropped: DataFrame, id_col: str, text_col: str = "text", one_each: bool = False,
                   max_broadcast: int = 500_000) -> DataFrame:
    """The rows of ``docs`` whose ``document_key`` is not in the stored table ``dropped``, in its only column.

    Rows that share an id, or have none, are told apart by their texts.  Rows
    that are equal in every column count once.  With ``one_each``, so do rows
    that share an id and a text: the smallest by all columns stays.  Columns may
    have any names.
    """
    keyed = docs.select(document_key(id_col, text_col).alias("own"), F.struct("*").alias("row"))
    gone = broadcast_up_to(dropped.toDF("gone").distinct(), max_broadcast)
    left = keyed.join(gone, F.col("own") == F.col("gone"), "left_anti")
    repeated = stored(keyed.groupBy(F.col("own").alias("again")).agg(F.count(F.lit(1)).alias("n"))
                      .where(F.col("n") > 1).select("again"), "repeated-documents")
    if repeated.isEmpty():
        return left.select("row.*")
    again = broadcast_up_to(repeated, max_broadcast)
    same = F.col("own") == F.col("again")
    copies = left.join(again, same, "left_semi")
    copies = copies.groupBy("own").agg(F.min("row").alias("row")) if one_each else copies.select("own", "row").distinct()
    return left.join(again, same, "left_anti").unionByName(copies).select("row.*")
