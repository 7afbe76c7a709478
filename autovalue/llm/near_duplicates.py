"""Near-duplicate documents by BagMinHash.

A text is the bag of its runs of five words.  A bag's signature holds, for
each of its registers, the first arrival of Poisson processes that run over
the bag's weights.  Weights are cut into levels of doubling width; the
process of a level is shared by all bags that reach into it, and arrivals
above a bag's own weight are left out.  Two signatures agree in a register
with a probability equal to the weighted Jaccard similarity of the bags.

Signatures are cut into bands; texts that agree in a whole band are
candidates, and the overlap of their full bags decides.  At a similarity of
0.8 a pair shares a band with a probability above 0.9999.

Large groups of near copies are described by their differences from a common
centre.  Most texts link to the centre itself; two others are only compared if
their differences overlap enough, which rules out nearly all pairs and loses
none that is similar.

Texts with equal bags are joined first, so copies cost one comparison.  A
text of one to four words is one run.  Null and blank texts have no words and
are never duplicates.  Rows with equal ids get one group, the lowest of their
texts' groups.  An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autovalue.llm.linking import connected_groups, link_buckets
from autovalue.llm.storage import stored
from autovalue.llm.text_arrays import HASH_BASE, Texts, chunks, mix, windows
from autovalue.operators.ranking import small_or_plain

RUN_WORDS = 5
SIMILARITY = 0.8
BANDS = 24
BAND_REGISTERS = 5
BROADCAST_PAIRS = 2_000_000
# Few pairs of near copies pass the comparison of their differences, so many texts can meet the others at a time.
PIVOTS = 10_000


def bags(column: pa.Array, width: int = RUN_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, codes and counts of the distinct word runs of every text, in ascending order."""
    texts = Texts(column)
    words = texts.words()
    code, first = windows(words, width)
    row = words.row[first]
    size = np.bincount(words.row, minlength=texts.rows)
    short = np.flatnonzero((size > 0) & (size < width))
    if len(short):
        begin = np.searchsorted(words.row, short)
        own = np.array([int(np.bitwise_xor.reduce(mix(words.hash[b:b + size[r]] + np.arange(size[r], dtype=np.uint64))))
                        for r, b in zip(short, begin)], np.uint64)
        row, code = np.concatenate([row, short]), np.concatenate([code, own])
    order = np.lexsort((code, row))
    row, code = row[order], code[order]
    new = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (code[1:] != code[:-1])])) if len(row) else row
    return row[new], code[new], np.diff(np.concatenate([new, [len(row)]]))


def signatures(row: np.ndarray, code: np.ndarray, count: np.ndarray, rows: int, registers: int) -> np.ndarray:
    """First arrivals of each register for every bag (infinite for an empty one)."""
    first = np.full(rows * registers, np.inf)
    level = [(np.arange(len(row)), np.zeros(len(row)), np.ones(len(row)))]
    floor = 1
    while (more := np.flatnonzero(count > floor)).size:
        level.append((more, np.full(len(more), float(floor)), np.full(len(more), float(floor))))
        floor *= 2
    item, low, width = (np.concatenate(x) for x in zip(*level))
    seed, weight, at = mix(code[item] + mix(low.astype(np.uint64) + np.uint64(1))), count[item], row[item]
    time, drawn, points = np.zeros(len(item)), 0, 1
    live = np.arange(len(item))
    while len(live):
        turn = np.arange(drawn, drawn + points, dtype=np.uint64) * HASH_BASE
        draw = mix(seed[live, None] + turn)
        arrival = time[live, None] + np.cumsum(
            -np.log(((draw >> np.uint64(11)).astype(float) + 0.5) / 2**53) / width[live, None], axis=1)
        draw = mix(draw ^ HASH_BASE)
        register = at[live, None] * registers + ((draw & np.uint64(0xFFFFFFFF)) % np.uint64(registers)).astype(np.int64)
        height = low[live, None] + (draw >> np.uint64(32)).astype(float) / 2**32 * width[live, None]
        use = (height < weight[live, None]) & (arrival < first[register])
        np.minimum.at(first, register[use], arrival[use])
        time[live] = arrival[:, -1]
        latest = first.reshape(rows, registers).max(axis=1)
        live = live[time[live] < latest[at[live]]]
        drawn, points = drawn + points, min(2 * points, 32)
    return first.reshape(rows, registers)


def signed(df: DataFrame, bands: int = BANDS, registers: int = BAND_REGISTERS) -> DataFrame:
    """Signature bands, bag and bag digest of every text with words.

    A bag is kept as sorted 32-bit codes, one for each occurrence of a run.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            row, code, count = bags(batch.column("text"))
            n = batch.num_rows
            first = signatures(row, code, count, n, bands * registers).view(np.uint64).reshape(n, bands, registers)
            key = np.zeros((n, bands), np.uint64) + np.arange(bands, dtype=np.uint64)
            for k in range(registers):
                key = mix(key * HASH_BASE + first[:, :, k])
            turn = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
            each = (mix(np.repeat(code, count) + turn.astype(np.uint64) * HASH_BASE) >> np.uint64(32)).astype(np.uint32)
            cut = np.searchsorted(np.repeat(row, count), np.arange(n + 1))
            held = [np.sort(each[a:b]).tobytes() for a, b in zip(cut, cut[1:])]
            full = np.flatnonzero(np.diff(cut))
            yield pa.RecordBatch.from_arrays([
                batch.column("id").take(pa.array(full)),
                pa.array([hashlib.blake2b(held[i], digest_size=16).digest() for i in full], pa.binary()),
                pa.ListArray.from_arrays(pa.array(np.arange(len(full) + 1, dtype=np.int32) * bands),
                                         pa.array(key[full].view(np.int64).ravel())),
                pa.array([held[i] for i in full], pa.binary())], ["id", "digest", "bands", "bag"])

    return df.mapInArrow(build, "id long, digest binary, bands array<long>, bag binary")


def joined_bags(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``id``, ``pivot`` and both bags of every pair."""
    pairs, held = stored(pairs, "pairs"), texts.select("id", "bag")
    small = pairs.count() <= BROADCAST_PAIRS
    hint = F.broadcast if small else (lambda df: df)
    left = held.join(hint(pairs), "id").select("id", "pivot", "bag")
    right = held.join(hint(pairs.select(F.col("pivot").alias("id")).distinct()), "id").select(
        F.col("id").alias("pivot"), F.col("bag").alias("other"))
    return left.join(right, "pivot")


def shared(bag: pa.Scalar, other: pa.Scalar) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Two sorted bags, and which codes of the first are in the second."""
    a, b = (np.frombuffer(x.as_buffer(), np.uint32) for x in (bag, other))
    return a, b, b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a


def bag_distances(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Weighted Jaccard distance of the full bags of every pair."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for x, y in zip(batch.column("bag"), batch.column("other")):
                a, b, both = shared(x, y)
                out.append(1 - both.sum() / (len(a) + len(b) - both.sum()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("pivot"), pa.array(out, pa.float64())],
                                             ["id", "pivot", "distance"])

    return joined_bags(pairs, texts).mapInArrow(build, "id long, pivot long, distance double")


def against_centres(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Describe each text of a shared bucket by its difference from a typical text near it.

    The centre of a bucket is its text with the most neighbours over all
    buckets; a text takes the most connected of its buckets' centres.  ``node``
    holds the text's rank by neighbours, its id, its centre, its number of runs,
    how many of them the centre has, and the codes of the others.  A text with
    less than half in common has no centre.
    """
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    crowded = stored(members.join(small_or_plain(stored(sizes, "sizes")), "bucket"), "crowded")
    known = stored(crowded.groupBy("id").agg(F.sum("n").alias("near")), "neighbours")
    joined = crowded.join(known, "id").select("bucket", F.struct("near", "id").alias("text"))
    best = joined.groupBy("bucket").agg(F.max("text").alias("best"))
    pairs = joined.join(best, "bucket").groupBy("text").agg(F.max("best").alias("best")).select(
        F.col("text.id").alias("id"), F.col("best.id").alias("pivot"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, common, own = [], [], []
            for x, y in zip(batch.column("bag"), batch.column("other")):
                a, _, both = shared(x, y)
                size.append(len(a))
                common.append(int(both.sum()))
                own.append(a[~both].view(np.int32) if 2 * common[-1] >= len(a) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("pivot"), pa.array(size, pa.int64()), pa.array(common, pa.int64()),
                 pa.array(own, pa.list_(pa.int32()))], ["id", "pivot", "size", "common", "own"])

    found = joined_bags(pairs, texts).mapInArrow(build, "id long, pivot long, size long, common long, own array<int>")
    nodes = found.join(known, "id").select("id", F.struct(
        (-F.col("near")).alias("rank"), "id", F.when(F.col("own").isNotNull(), F.col("pivot")).alias("centre"),
        "size", "common", "own").alias("node"))
    return crowded.select("bucket", "id").distinct().join(stored(nodes.distinct(), "nodes"), "id").select("bucket", F.col("node").alias("id"))


def can_be_similar(similarity: float):
    """Whether two nodes can share enough runs: those of a common centre that both have, and others in both."""

    def condition(a: str, b: str) -> Column:
        x, y = F.col(a), F.col(b)
        needed = (x["size"] + y["size"]) * (similarity / (1 + similarity)) - 1e-6
        central = F.least(x["common"], y["common"])
        others = F.least(x["size"] - x["common"], y["size"] - y["common"])
        return F.when(x["centre"] == y["centre"], (central >= needed) | (
            (central + others >= needed) & (central + F.size(F.array_intersect(x["own"], y["own"])) >= needed))).otherwise(True)

    return condition


def near_links(members: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Links between similar texts that share a bucket, as many as it takes to connect their groups."""

    def distance(pairs: DataFrame) -> DataFrame:
        pairs = stored(pairs, "node-pairs")
        # Repeated ids give a pair more than one distance.
        found = bag_distances(pairs.select("id.id", F.col("pivot.id").alias("pivot")).distinct(), texts).groupBy(
            F.col("id").alias("a"), F.col("pivot").alias("b")).agg(F.min("distance").alias("distance"))
        return pairs.join(found, (F.col("id.id") == F.col("a")) & (F.col("pivot.id") == F.col("b"))).select("id", "pivot", "distance")

    links = link_buckets(against_centres(members, texts), distance, 1 - similarity + 1e-9, can_be_similar(similarity), PIVOTS)
    return links.select("id.id", F.col("pivot.id").alias("pivot"))


def near_duplicate_groups(df: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id`` and ``group``, its lowest id, of every document."""
    texts = df.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    found = stored(signed(texts), "signatures")
    classes = stored(found.groupBy("digest").agg(F.min_by("bands", "id").alias("bands"), F.min("id").alias("id")), "classes")
    members = classes.select("id", F.explode("bands").alias("bucket"))
    groups = connected_groups(near_links(members, found, similarity)).withColumnRenamed("id", "first")
    known = classes.select("digest", F.col("id").alias("first")).join(groups, "first", "left")
    held = found.select("id", "digest").join(known, "digest").groupBy("id").agg(
        F.min(F.coalesce("group", "first")).alias("group"))
    return texts.select("id").join(held, "id", "left").select(
        F.col("id").alias("doc_id"), F.coalesce("group", "id").alias("group"))


def first_of_groups(df: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """The rows whose id is the lowest of their group, with all columns."""
    groups = near_duplicate_groups(df, doc_id, text, similarity)
    gone = stored(groups.filter(F.col("doc_id") != F.col("group")).select(F.col("doc_id").alias("_gone")), "copies")
    hint = F.broadcast if gone.count() <= BROADCAST_PAIRS else (lambda df: df)
    return df.join(hint(gone), F.col(doc_id) == F.col("_gone"), "left_anti")
