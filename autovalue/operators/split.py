"""Exact, reproducible hold-out split by key hash, without a global sort.

Each row's rank is the order of ``h = md5('<seed>:' || key)``; the first
``ceil(fraction * n)`` rows by ``h`` are the test split.  Instead of sorting
all rows, the cutoff is found from prefix histograms of ``h``: count rows per
3-hex-digit prefix (at most 4,096 counts reach the driver, and each map task
shuffles at most 4,096 partial counts), locate the bucket holding rank
``k``, and refine inside that bucket with three more digits per level until
it is small enough to list its distinct hashes.  Every level is a
partial-then-final aggregate over the key column only.

Rows with equal ``h`` are copies of one listing.  When the cutoff falls
inside such a group, exactly the missing number of copies must go to test.
The copies are told apart by their physical position: per-partition counts
of the boundary group (one number per input partition) give the partitions
that are fully test, and one positional threshold splits the partition in
between.  This needs the input to be a deterministic, scan-rooted plan (a
Parquet table plus narrow transformations), which is how the training
workflow calls it.  No single task ever holds the whole group.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from autovalue import params

_PREFIX_STEP = 3
_HASH_HEX = 32


def split_hash(key: Column, seed: int = params.SPLIT_SEED) -> Column:
    """Lowercase hex MD5 of ``'<seed>:'`` followed by the key in decimal."""
    return F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))


def test_size(n: int, fraction: float) -> int:
    """``ceil(fraction * n)`` computed exactly on the decimal fraction."""
    return math.ceil(Fraction(repr(fraction)) * n)


@dataclass(frozen=True)
class HashSplit:
    """A fitted split: which hashes, and which copies at the boundary, are test rows."""

    key: str
    seed: int
    n: int
    k: int
    cutoff: str | None = None          # boundary hash; rows below it are test
    boundary_copies: int = 0           # copies of the boundary hash in the input
    boundary_test: int = 0             # how many of them are test rows
    full_partitions_before: int = -1   # boundary copies in partitions < this id are test
    threshold_position: int = -1       # ... and in that partition, positions <= this

    def flag(self, df: DataFrame, out: str = "is_test") -> DataFrame:
        """``df`` with a boolean ``out`` column; row order and partitioning unchanged."""
        h = split_hash(F.col(self.key), self.seed)
        if self.k == 0:
            return df.withColumn(out, F.lit(False))
        if self.k >= self.n:
            return df.withColumn(out, F.lit(True))
        if self.boundary_test == self.boundary_copies:
            return df.withColumn(out, h <= F.lit(self.cutoff))
        pid, pos = "_split_pid", "_split_pos"
        marked = df.withColumn(pid, F.spark_partition_id()).withColumn(pos, F.monotonically_increasing_id())
        at_boundary = (F.col(pid) < self.full_partitions_before) | (
            (F.col(pid) == self.full_partitions_before) & (F.col(pos) <= self.threshold_position))
        flag = F.when(h < F.lit(self.cutoff), True).when(h > F.lit(self.cutoff), False).otherwise(at_boundary)
        return marked.withColumn(out, flag).drop(pid, pos)


def fit_hash_split(df: DataFrame, key: str = "listing_id", fraction: float = params.TEST_FRACTION,
                   seed: int = params.SPLIT_SEED, leaf_rows: int = 100_000,
                   chosen: Callable[[Column], DataFrame] | None = None) -> HashSplit:
    """Find the exact cutoff of the hash order for a ``fraction`` test split.

    ``chosen`` gives the rows of ``df`` that meet a condition on the key.  It
    saves time where ``df`` is costly to compute, if it tests the key first.
    """
    chosen = chosen or df.filter
    h = split_hash(F.col(key), seed)

    def within(bucket: str) -> DataFrame:
        return chosen(F.substring(h, 1, len(bucket)) == bucket).select(h.alias("_h"))

    plen = _PREFIX_STEP
    counts = _prefix_counts(df.select(h.alias("_h")), plen)
    n = sum(c for _, c in counts)
    k = test_size(n, fraction)
    if k == 0 or k >= n:
        return HashSplit(key, seed, n, k)

    below = 0
    while True:
        bucket, count, before = _locate(counts, k - below)
        below += before
        if count <= leaf_rows or plen >= _HASH_HEX:
            break
        plen = min(plen + _PREFIX_STEP, _HASH_HEX)
        counts = _prefix_counts(within(bucket), plen)

    if plen >= _HASH_HEX:
        cutoff, copies = bucket, count
    else:
        exact = sorted((r["_h"], r["count"]) for r in
                       within(bucket).groupBy("_h").count().collect())
        cutoff, copies, before = _locate(exact, k - below)
        below += before
    need = k - below
    if need == copies:
        return HashSplit(key, seed, n, k, cutoff, copies, need)
    return _split_boundary_group(df, key, seed, n, k, cutoff, copies, need)


def _prefix_counts(hashed: DataFrame, plen: int) -> list[tuple[str, int]]:
    out = hashed.groupBy(F.substring("_h", 1, plen).alias("p")).count().collect()
    return sorted((r["p"], r["count"]) for r in out)


def _locate(counts: list[tuple[str, int]], rank: int) -> tuple[str, int, int]:
    """The (value, count) holding the ``rank``-th row, and the rows before it."""
    before = 0
    for value, c in counts:
        if before + c >= rank:
            return value, c, before
        before += c
    raise AssertionError("rank beyond the counted rows")


def _split_boundary_group(df: DataFrame, key: str, seed: int, n: int, k: int,
                          cutoff: str, copies: int, need: int) -> HashSplit:
    marked = (df.withColumn("_split_pid", F.spark_partition_id())
                .withColumn("_split_pos", F.monotonically_increasing_id())
                .select(split_hash(F.col(key), seed).alias("_h"), "_split_pid", "_split_pos")
                .filter(F.col("_h") == cutoff))
    per_partition = sorted((r["_split_pid"], r["count"]) for r in marked.groupBy("_split_pid").count().collect())
    remaining = need
    for pid, c in per_partition:
        if remaining < c:
            break
        remaining -= c
    threshold = -1
    if remaining > 0:
        # The position of the remaining-th boundary copy inside that one
        # partition: a rank over the copies of a single input partition.
        rank = F.row_number().over(Window.partitionBy("_split_pid").orderBy("_split_pos"))
        threshold = (marked.filter(F.col("_split_pid") == pid).withColumn("_rank", rank)
                     .filter(F.col("_rank") == remaining).first()["_split_pos"])
    return HashSplit(key, seed, n, k, cutoff, copies, need, pid, threshold)
