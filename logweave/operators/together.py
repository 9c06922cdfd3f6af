"""Items that the same users marked, as a basis for recommendations."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.operators.ranking import top_n_per_group
from logweave.session import shared_root

#: Items of a user up to which pairs are spread as rows.
FEW_ITEMS = 200
#: Items on each side of a table of counts, and counts that one task adds up.
BLOCK_ITEMS, BLOCK_COUNTS = 2048, 200_000_000
_RANKED = "item long, other long, users long"


def _block(item: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(item), F.lit(blocks)).cast("int")


def _count_in_blocks(users: DataFrame, counted: DataFrame, blocks: int, n: int) -> DataFrame:
    """For each item, the ``n`` most frequent others of every block, from whole item lists and counts so far.

    A task has one table of counts for the items of two blocks.  So a user's
    list is never spread into pairs, however long it is.
    """
    def add_up(lists: pa.Table, known: pa.Table) -> pa.Table:
        a, b = ([r.values.to_numpy() for r in lists[side].combine_chunks()] for side in ("a", "b"))
        own, others = (np.unique(np.concatenate([*lists_, known[name].to_numpy()])) for lists_, name in ((a, "item"), (b, "other")))
        counts = np.zeros((len(own), len(others)), np.int64)
        counts[np.searchsorted(own, known["item"]), np.searchsorted(others, known["other"])] = known["users"]
        for mine, theirs in zip(a, b, strict=True):
            counts[np.ix_(np.searchsorted(own, mine), np.searchsorted(others, theirs))] += 1
        counts[own[:, None] == others] = 0
        # Equal counts stay in order of items.
        best = np.argsort(-counts, axis=1, kind="stable")[:, :n]
        row = np.repeat(np.arange(len(own)), best.shape[1])
        found = counts[row, best.ravel()]
        return pa.table({"item": own[row], "other": others[best.ravel()], "users": found}).filter(pa.array(found > 0))

    of_block = F.transform(F.sequence(F.lit(0), F.lit(blocks - 1)), lambda k: F.filter("items", lambda x: _block(x, blocks) == k))
    lists = (users.select(of_block.alias("parts")).select("parts", F.posexplode("parts").alias("i", "a"))
             .select("i", "a", F.posexplode("parts").alias("j", "b")).where((F.size("a") > 0) & (F.size("b") > 0)))
    known = counted.select(_block(F.col("item"), blocks).alias("i"), _block(F.col("other"), blocks).alias("j"), "item", "other", "users")
    return lists.groupBy("i", "j").cogroup(known.groupBy("i", "j")).applyInArrow(add_up, _RANKED)


def top_together(marks: DataFrame, item: str, user: str, n: int = 10, few_items: int = FEW_ITEMS) -> DataFrame:
    """For each item, the ``n`` others that most of its users marked too: ``(item, rank, other, users)``.

    ``marks`` has one row or more per item and user, both whole numbers; rows with
    a null are left out.  Equal numbers of users are ranked by ``other``.  Items
    that share no user with any other have no row.
    """
    shared_root(marks.sparkSession)
    rows = marks.select(F.col(item).cast("long").alias("item"), F.col(user).alias("user")).dropna().distinct()
    users = rows.groupBy("user").agg(F.collect_list("item").alias("items")).where(F.size("items") > 1).checkpoint()
    pairs = users.where(F.size("items") <= few_items).select("items", F.explode("items").alias("item")).select(
        "item", F.explode("items").alias("other")).where(F.col("item") != F.col("other"))
    counted = pairs.groupBy("item", "other").agg(F.count(F.lit(1)).alias("users"))
    busy = users.where(F.size("items") > few_items)
    work = busy.agg(F.sum(F.pow(F.size("items"), F.lit(2)))).first()[0]
    if work:
        busy_items = busy.select(F.explode("items").alias("at")).distinct().checkpoint()
        blocks = max(math.ceil(busy_items.count() / BLOCK_ITEMS), math.ceil(math.sqrt(work / BLOCK_COUNTS)))
        mine, theirs = busy_items.alias("mine"), busy_items.alias("theirs")
        counted = counted.join(mine, F.col("item") == F.col("mine.at"), "left").join(theirs, F.col("other") == F.col("theirs.at"), "left")
        counted = counted.select("item", "other", "users", (F.col("mine.at").isNotNull() & F.col("theirs.at").isNotNull()).alias("open")).checkpoint()
        counted = counted.where(~F.col("open")).drop("open").unionByName(_count_in_blocks(busy, counted.where("open"), blocks, n))
    ranked = top_n_per_group(counted, ["item"], [F.col("users").desc(), F.col("other").asc()], n)
    return ranked.select("item", "rank", "other", "users")
