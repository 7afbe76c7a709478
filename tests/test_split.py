"""The hash split: exact size, disjointness, independence from partitioning, copies at the cutoff."""

from __future__ import annotations

import hashlib
import math

import pytest
from pyspark.sql import functions as F

from autovalue.operators import split


def expected_test_ids(ids, fraction=0.2, seed=42):
    order = sorted(ids, key=lambda i: hashlib.md5(f"{seed}:{i}".encode()).hexdigest())
    return order[: math.ceil(fraction * len(ids))]


def flagged(spark, ids, partitions, tmp, leaf_rows=100_000, fraction=0.2):
    path = f"{tmp}/ids_{partitions}"
    spark.createDataFrame([(i,) for i in ids], "listing_id long").repartition(partitions).write.parquet(path)
    df = spark.read.parquet(path)
    hs = split.fit_hash_split(df, fraction=fraction, leaf_rows=leaf_rows)
    return hs, hs.flag(df)


@pytest.mark.parametrize("leaf_rows", [100_000, 3])
def test_exact_size_and_members(spark, scratch_dir, leaf_rows):
    ids = list(range(1000, 1814))
    hs, df = flagged(spark, ids, 3, scratch_dir, leaf_rows)
    test = sorted(r["listing_id"] for r in df.filter("is_test").collect())
    assert hs.k == 163 and len(test) == 163
    assert test == sorted(expected_test_ids(ids))
    assert df.filter(~F.col("is_test")).count() == 651


def test_independent_of_partitioning(spark, scratch_dir):
    ids = list(range(5000))
    results = []
    for parts in (1, 4, 7):
        _, df = flagged(spark, ids, parts, scratch_dir)
        results.append(sorted((r["listing_id"], r["is_test"]) for r in df.collect()))
    assert results[0] == results[1] == results[2]


def test_copies_at_the_cutoff_are_split_exactly(spark, scratch_dir):
    ids = list(range(200))
    boundary = expected_test_ids(ids, 0.2)[-1]
    # Eleven copies of the boundary listing, spread over several files: the
    # test split must take exactly as many of them as its size requires.
    rows = ids + [boundary] * 10
    for parts in (1, 3, 5):
        hs, df = flagged(spark, rows, parts, f"{scratch_dir}/p{parts}")
        k = math.ceil(0.2 * len(rows))
        assert hs.k == k
        assert df.filter("is_test").count() == k
        before = len([i for i in expected_test_ids(ids, 0.2)[:-1]])
        assert df.filter(F.col("is_test") & (F.col("listing_id") == boundary)).count() == k - before
        assert df.count() == len(rows)


def test_extreme_fractions(spark, scratch_dir):
    ids = list(range(10))
    hs, df = flagged(spark, ids, 2, scratch_dir, fraction=0.0)
    assert df.filter("is_test").count() == 0
    hs, df = flagged(spark, ids, 2, scratch_dir + "/b", fraction=1.0)
    assert df.filter("is_test").count() == 10
    assert split.test_size(814, 0.2) == 163 and split.test_size(5, 0.2) == 1


def test_only_ids_near_the_cutoff_are_computed_again(spark):
    ids, sizes = spark.range(5000).withColumnRenamed("id", "listing_id"), []

    def chosen(condition):
        sizes.append(ids.filter(condition).count())
        return ids.filter(condition)

    assert split.fit_hash_split(ids, chosen=chosen) == split.fit_hash_split(ids)
    assert len(sizes) == 1 and 0 < sizes[0] < 50
