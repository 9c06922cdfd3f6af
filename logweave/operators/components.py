"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.sources.tables import stored


def _nearest(edges: DataFrame) -> DataFrame:
    """For every node, the smallest of itself and its neighbours."""
    return edges.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m")).withColumnRenamed("u", "at")


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of a table of links ``(u, v)`` with its component.

    Returns ``node`` and ``root``, the smallest node reachable from it.  Links
    may repeat, point either way or join a node to itself; those with a null
    end are ignored.

    Alternates two steps until nothing changes: hang each node's larger
    neighbours on the smallest node near it, then its smaller ones.  Links only
    ever get replaced, so their number never grows, and the rounds rise with
    the logarithm of a component's length.
    """
    loops = links.where(F.col("u") == F.col("v")).select(F.col("u").alias("node"))
    edges = stored(links.where(F.col("u") != F.col("v")).select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links")
    state = None
    while True:
        both = _both_ways(edges)
        larger = (both.where(F.col("v") > F.col("u")).join(_nearest(both), F.col("u") == F.col("at"))
                  .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        larger = stored(larger, "links")
        smaller = (larger.join(_nearest(larger), F.col("u") == F.col("at"))
                   .select(F.explode(F.array(F.struct("u", F.col("m").alias("v")),
                                             F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
                   .select("e.*").where(F.col("u") != F.col("v")).distinct())
        edges = stored(smaller, "links")
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state:
            break
        state = now
    nodes = edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
    roots = edges.select(F.col("v").alias("node")).unionByName(loops)
    return (nodes.unionByName(roots.select("node", F.col("node").alias("root")))
            .groupBy("node").agg(F.min("root").alias("root")))


def linked_groups(ties: DataFrame, member: str, by: str) -> DataFrame:
    """Group members that share a tie, directly or through others.

    ``ties`` has a row or more for every member, with null in ``by`` where
    nothing ties it.  Returns ``member``, ``group_id`` (the group's smallest
    member), and the group's numbers of ``members`` and ``ties``.  A member
    without ties is a group of its own.
    """
    known = stored(ties.select(F.col(member).alias("member"), F.col(by).alias("by")).where(F.col(member).isNotNull()).distinct(), "ties")
    # Each tie hangs its members on the smallest of them: a link per row, however many share it.
    hubs = stored(known.where(F.col("by").isNotNull()).groupBy("by").agg(F.min("member").alias("hub")), "hubs")
    roots = connected_components(known.join(hubs, "by").select(F.col("member").alias("u"), F.col("hub").alias("v")))
    roots = stored(roots.select(F.col("node").alias("member"), F.col("root").alias("group_id")), "roots")
    placed = (known.select("member").distinct().join(roots, "member", "left")
              .select("member", F.coalesce("group_id", "member").alias("group_id")))
    members = placed.groupBy("group_id").agg(F.count(F.lit(1)).alias("members"))
    shared = hubs.join(roots, F.col("hub") == F.col("member")).groupBy("group_id").agg(F.count(F.lit(1)).alias("ties"))
    sizes = members.join(shared, "group_id", "left").select("group_id", "members", F.coalesce("ties", F.lit(0)).alias("ties"))
    return placed.join(sizes, "group_id").select(F.col("member").alias(member), "group_id", "members", "ties")
