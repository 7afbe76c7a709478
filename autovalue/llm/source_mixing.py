"""Mix documents from several sources to target shares of words.

Every source gets a target number of words.  Its documents are put in an
order fixed by a hash and cut into blocks of about equal size; whole passes
over the source, the first part of one more pass and a last document that
fits the rest meet the target, so no
document is taken more often than its source's passes plus one.

The taken blocks are dealt to output shards by a splitting tree: each node
holds an exact number of blocks of every source and sends a random half of
them to either child, which splits the source quotas as a multivariate
hypergeometric draw.  Shards thus hold disjoint blocks in near-target shares,
and each is shuffled on its own.

Everything runs on built-in functions.  Only the block plan is broadcast: its
rows are bounded by ``MOST_BLOCKS`` plus the number of sources.

A null source is a source of its own.  Null, empty and blank texts hold no
words; they follow their source's passes.  Rows with equal ids are taken
together.  An empty table gives an empty mix, and other columns are kept
whatever their names.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from autovalue.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
SOURCE_WEIGHTS = (5, 2, 1)
MOST_PASSES = 3
MOST_BLOCKS = 16_384
BROADCAST_SOURCES = 100_000
SHARD_WORDS = 1 << 24
SEED = 17


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def place(doc_id: str) -> Column:
    """A document's place in its source's order: a number from 0 up to 2^62."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(SEED), doc_id), 2)


def block_of(at: Column, blocks: Column) -> Column:
    return F.least(F.floor(at / float(2**62) * blocks), blocks - 1)


def source_targets(sized: DataFrame, share: float = 1.0, weights: tuple[int, ...] = SOURCE_WEIGHTS,
                   most_passes: int = MOST_PASSES) -> DataFrame:
    """Words and target of every source.

    Sources in code-point order, null last, take the weights in turn and
    share ``share`` of all words.  A target stops at ``most_passes`` times its
    source's words.  Sources that stop are those with the least room per
    weight, so running sums in that order give the common rate of the others.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    total = Window.partitionBy()
    ranked = sources.select(
        "*", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")).alias("weight"),
        (F.col("source_size") * most_passes).alias("room"), (F.sum("source_size").over(total) * share).alias("all"))
    order = Window.orderBy(F.col("room") / F.col("weight"), F.asc_nulls_last("source"))
    rated = ranked.withColumn("rate", (
        F.col("all") - F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
    free = F.col("room") > F.col("rate") * F.col("weight")
    common = F.min_by(F.when(free, F.col("rate")), F.when(free, F.col("room") / F.col("weight"))).over(total)
    return rated.select("source", "source_size",
                        F.when(free, common * F.col("weight")).otherwise(F.col("room")).cast("double").alias("target"))


def source_plan(sized: DataFrame, targets: DataFrame, most_blocks: int = MOST_BLOCKS) -> DataFrame:
    """Number of blocks, whole passes and the last place of one more pass, for every source.

    The last place comes from running sums over the source's blocks, then
    over the documents of the one block in which the target is met.
    """
    share = F.col("source_size") / F.greatest(F.sum("source_size").over(Window.partitionBy()), F.lit(1))
    sources = targets.select(
        "*", F.greatest(F.floor(share * most_blocks), F.lit(1)).alias("blocks"),
        F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).alias("passes"))
    sources = sources.withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
    known = sources.select(F.col("source").alias("s"), "blocks", "rest")
    documents = sized.join(F.broadcast(known), F.col("source").eqNullSafe(F.col("s"))).select(
        "source", "size", "at", "rest", block_of(F.col("at"), F.col("blocks")).alias("block"))
    before = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = documents.groupBy("source", "block", "rest").agg(F.sum("size").alias("size")).withColumn(
        "before", F.coalesce(F.sum("size").over(before), F.lit(0)))
    edge = blocks.filter((F.col("before") < F.col("rest")) & (F.col("before") + F.col("size") >= F.col("rest"))).select(
        F.col("source").alias("edge_source"), F.col("block").alias("edge_block"), "before")
    inside = documents.join(F.broadcast(edge), F.col("source").eqNullSafe(F.col("edge_source"))
                            & (F.col("block") == F.col("edge_block")))
    until = Window.partitionBy("source").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    kept = F.when(F.col("before") + F.sum("size").over(until) <= F.col("rest"), F.col("at"))
    last = stored(inside.select("edge_source", "at", "size", "before", kept.alias("kept")).groupBy("edge_source", "before").agg(
        F.coalesce(F.max("kept"), F.min("at") - 1).alias("last"),
        F.coalesce(F.sum(F.when(F.col("kept").isNotNull(), F.col("size"))), F.lit(0)).alias("inside")), "last")
    sources = sources.join(last, F.col("source").eqNullSafe(F.col("edge_source")), "left").withColumn(
        "gap", F.col("rest") - F.coalesce(F.col("before") + F.col("inside"), F.lit(0)))
    # One more document, the one that fills the rest best, if any does better than none.
    gaps = sources.select(F.col("source").alias("gap_source"), "gap", F.coalesce("last", F.lit(-1)).alias("after"))
    miss = F.abs(F.col("size") - F.col("gap"))
    filler = sized.join(F.broadcast(gaps), F.col("source").eqNullSafe(F.col("gap_source")) & (F.col("at") > F.col("after"))
                        & (miss < F.col("gap"))).groupBy("gap_source").agg(F.min_by("at", F.struct(miss, "at")).alias("extra"))
    return sources.join(filler, F.col("source").eqNullSafe(F.col("gap_source")), "left").select(
        "source", "source_size", "target", "blocks", "passes", F.coalesce("last", F.lit(-1)).alias("last"),
        F.coalesce("extra", F.lit(-1)).alias("extra"))


def block_shards(sources: DataFrame, shards: int) -> DataFrame:
    """The shard of every taken block and pass, by a tree that halves the blocks ``log2(shards)`` times."""
    taken = sources.select("source", "blocks", "last", "extra", "passes", F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("passes"))).alias("turn"))
    end = F.when(F.col("turn") < F.col("passes"), F.col("blocks") - 1).otherwise(
        F.when(F.col("last") >= 0, block_of(F.col("last"), F.col("blocks"))).otherwise(-1))
    none = F.array().cast("array<bigint>")
    run = F.when(end >= 0, F.sequence(F.lit(0).cast("long"), F.greatest(end, F.lit(0)))).otherwise(none)
    extra = F.when((F.col("turn") == F.col("passes")) & (F.col("extra") >= 0),
                   F.array(block_of(F.col("extra"), F.col("blocks")))).otherwise(none)
    slots = taken.select("source", "turn", F.explode(F.array_union(run, extra)).alias("block"), F.lit(0).alias("node"))
    for level in range(int(math.log2(shards))):
        drawn = Window.partitionBy("node").orderBy(F.xxhash64(F.lit(SEED + level), "source", "turn", "block"),
                                                   "source", "turn", "block")
        whole = F.count("*").over(Window.partitionBy("node"))
        slots = slots.withColumn("node", F.col("node") * 2 + (F.row_number().over(drawn) * 2 > whole + 1).cast("int"))
    return slots.groupBy("source", "block").agg(F.sort_array(F.collect_list(F.struct("turn", "node"))).alias("turns"))


def take(df: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", share: float = 1.0,
         weights: tuple[int, ...] = SOURCE_WEIGHTS, shard_words: int = SHARD_WORDS) -> tuple[DataFrame, DataFrame, int]:
    """Sizes of all documents, the plan of what the mix takes, and the number of shards.

    The first result has doc_id, source, size and ``at``; the second one row
    per source and block with the shards of each pass.
    """
    sized = stored(df.select(F.col(doc_id).alias("doc_id"), F.col(source).cast("string").alias("source"),
                             word_count(text).alias("size"), place(doc_id).alias("at")), "sizes")
    words = sized.agg(F.sum("size")).first()[0] or 0
    shards = 2 ** max(0, min(12, math.ceil(math.log2(max(1, words * share / shard_words)))))
    sources = stored(source_plan(sized, source_targets(sized, share, weights)), "sources")
    turns = block_shards(sources, shards).select(F.col("source").alias("s"), F.col("block").alias("b"), "turns")
    plan = sources.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    plan = plan.join(turns, F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b")), "left").select(
        "source", "block", "blocks", "source_size", "target", "passes", "last", "extra", "turns")
    return sized, stored(plan, "plan"), shards


def with_turns(rows: DataFrame, source: Column, at: Column, plan: DataFrame) -> DataFrame:
    """Add the plan's figures and ``shards``, the shard of each time a row is taken."""
    small = plan.select("source").distinct().count() <= BROADCAST_SOURCES
    hint = F.broadcast if small else (lambda df: df)
    counts = hint(plan.filter("block = 0").select(F.col("source").alias("_s"), F.col("blocks").alias("_n")))
    rows = rows.join(counts, source.eqNullSafe(F.col("_s")), "left")
    blocks = hint(plan.select(F.col("source").alias("_p"), F.col("block").alias("_b"), F.struct(
        "source_size", "target", "passes", "last", "extra", "turns").alias("_plan")))
    rows = rows.join(blocks, source.eqNullSafe(F.col("_p")) & (block_of(at, F.col("_n")) == F.col("_b")), "left")
    taken = F.filter("_plan.turns", lambda t: (t["turn"] < F.col("_plan.passes")) | (at <= F.col("_plan.last"))
                     | (at == F.col("_plan.extra")))
    return rows.withColumn("_shards", F.coalesce(F.transform(taken, lambda t: t["node"]), F.array().cast("array<int>")))


def mix_shares(df: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", **options) -> DataFrame:
    """What the mix takes of every document, without its text."""
    sized, plan, _ = take(df, doc_id, text, source, **options)
    return with_turns(sized, F.col("source"), F.col("at"), plan).select(
        "doc_id", "size", F.col("_plan.source_size").alias("source_size"), F.col("_plan.target").alias("target"),
        (F.col("size") * F.size("_shards")).alias("taken"), F.col("_shards").alias("shards"))


def mix_documents(df: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", **options) -> DataFrame:
    """The mixed rows, a copy for each time they are taken; each shard lies shuffled in one partition."""
    _, plan, shards = take(df, doc_id, text, source, **options)
    whole = df.select(F.struct("*").alias("_row"), F.col(source).cast("string").alias("_source"), place(doc_id).alias("_at"))
    copies = with_turns(whole, F.col("_source"), F.col("_at"), plan).select(
        "_row", "_at", F.posexplode("_shards").alias("_copy", "_shard"))
    return (copies.repartition(shards, "_shard")
            .sortWithinPartitions("_shard", F.xxhash64(F.lit(SEED + 1), "_at", "_copy")).select("_row.*"))
