"""Links and connected groups of rows that share buckets, without comparing all pairs.

``link_buckets`` first compares the members of each bucket with the one of
lowest id, which joins most near-equal rows at once.  A bucket is done when
all its members belong to one connected group.  In the others, the few
members outside the largest group are compared, some at a time, with the
members of other groups, and then leave the bucket.  The distance is a metric,
so two members whose distances to the bucket's first pivot differ by more than
the limit need no comparison, and members of one group never do.  No link
between two groups is lost.

``connected_groups`` contracts a graph step by step: every node moves to the
neighbour that is lowest by id or in a random order, and edges between moved
nodes remain, until none is left.  The number of steps grows with the logarithm of
the longest chain.

Both read ids and buckets only, keep each step as a table in the shared
folder, and leave hot buckets to joins whose partitions Spark can split.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from autovalue.llm.storage import stored
from autovalue.operators.ranking import small_or_plain

LATER_PIVOTS = 256


def link_buckets(members: DataFrame, distance: Callable[[DataFrame], DataFrame], limit: float,
                 likely: Callable[[str, str], Column] | None = None, pivots: int = LATER_PIVOTS,
                 found: DataFrame | None = None) -> DataFrame:
    """Pairs ``id``, ``pivot`` within ``limit``; their groups are those of all such pairs that share a bucket.

    ``members`` has ``bucket`` and ``id``, best without the many
    buckets of one.  ``distance`` adds ``distance`` to a table of distinct ``id`` and
    ``pivot``, which it may read several times; pairs it leaves out are far apart, and a
    distance of over twice the limit may be given as any lower bound above that.
    ``likely`` makes a condition on two id columns that a pair must also meet; it
    replaces the rule on distances to the first pivot, so ``distance`` need not be
    a metric then, only above zero, and exact only up to the limit.  ``pivots``
    bounds how many members of a bucket meet the others at a time.  ``found`` holds links
    known before, which come back with the others; ``likely`` may leave out the pairs compared for them.
    """
    first = members.groupBy("bucket").agg(F.min("id").alias("pivot"), F.count("*").alias("size")).filter("size > 1")
    members = stored(members.join(first, "bucket"), "members")
    near_first = members.filter((F.col("id") > F.col("pivot")) & (likely("id", "pivot") if likely else F.lit(True)))
    known = stored(distance(near_first.select("id", "pivot").distinct()), "distances")
    # A bucket of two is done, since its only pair has been compared.
    members = members.filter("size > 2").join(known, ["id", "pivot"], "left").select(
        "bucket", "id", F.when(F.col("id") == F.col("pivot"), 0.0).otherwise(F.coalesce("distance", F.lit(1.0))).alias("far"))
    links = known.filter(F.col("distance") <= limit).select("id", "pivot")
    if found is not None:
        links = links.unionByName(found)
    while True:
        grouped = stored(members.join(connected_groups(links), "id", "left").select(
            "bucket", "id", "far", F.coalesce("group", "id").alias("group")), "grouped")
        largest = grouped.groupBy("bucket", "group").agg(F.count("*").alias("n")).groupBy("bucket").agg(
            F.max_by("group", F.struct("n", "group")).alias("largest"), F.count("*").alias("groups"))
        grouped = stored(grouped.join(largest.filter("groups > 1"), "bucket"), "open")
        if grouped.isEmpty():
            return links
        order = Window.partitionBy("bucket").orderBy("id")
        chosen = stored(grouped.filter(F.col("group") != F.col("largest")).withColumn("n", F.row_number().over(order))
                        .filter(F.col("n") <= pivots).select(
            "bucket", F.col("id").alias("pivot"), F.col("group").alias("pivot_group"), F.col("far").alias("pivot_far")),
            "pivots")
        # Pairs with the first pivot, which alone is at distance zero, have been compared.
        near = (likely("id", "pivot") & (F.least("far", "pivot_far") > 0) if likely
                else F.abs(F.col("far") - F.col("pivot_far")) <= limit)
        possible = (F.col("group") != F.col("pivot_group")) & near
        pairs = grouped.join(chosen, "bucket").filter(possible).select(
            F.greatest("id", "pivot").alias("id"), F.least("id", "pivot").alias("pivot")).distinct()
        near_later = stored(distance(pairs).filter(F.col("distance") <= limit).select("id", "pivot"), "links")
        links = links.unionByName(near_later)
        members = grouped.join(chosen.select("bucket", F.col("pivot").alias("id")), ["bucket", "id"], "left_anti").select(
            "bucket", "id", "far")


def connected_groups(links: DataFrame, a: str = "id", b: str = "pivot") -> DataFrame:
    """``id`` and ``group``, the lowest id of its connected group, for every id with a link."""
    edges = links.select(F.col(a).alias("a"), F.col(b).alias("b"))
    groups, turn = None, 0
    while True:
        # By id, the neighbours of one node join within two steps.  In a random order, about a third of a chain's
        # nodes are lowest among their neighbours, whatever their ids.
        drawn = turn > 1 and turn % 2 == 0
        rank = lambda c: F.struct((F.xxhash64(F.lit(turn), c) if drawn else F.lit(0)).alias("rank"), F.col(c).alias("id"))
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        move = stored(both.groupBy("a").agg(F.min(rank("b")).alias("to")).select(
            "a", F.least("to", rank("a"))["id"].alias("to")), "moves")
        if groups is None:
            groups = move.select(F.col("a").alias("id"), F.col("to").alias("group"))
        else:
            groups = stored(groups.join(move.withColumnRenamed("a", "group"), "group", "left").select(
                "id", F.coalesce("to", "group").alias("group")), "groups")
        edges = stored(
            edges.join(move.withColumnRenamed("to", "x"), "a")
            .join(move.select(F.col("a").alias("b"), F.col("to").alias("y")), "b")
            .filter("x != y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "edges")
        turn += 1
        if edges.isEmpty():
            break
    lowest = small_or_plain(stored(groups.groupBy("group").agg(F.min("id").alias("lowest")), "lowest"))
    return groups.join(lowest, "group").select("id", F.col("lowest").alias("group"))
