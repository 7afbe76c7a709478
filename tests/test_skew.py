"""A hot key holding a third of the rows: encoders, the split and reconciliation stay exact and pre-aggregate."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from autovalue.operators import encoding, reconcile, split


def _hash(i: int) -> str:
    return hashlib.md5(f"42:{i}".encode()).hexdigest()


def test_hot_group_of_copies_at_the_cutoff(spark, scratch_dir):
    unique = list(range(1, 2001))
    hot = 5000
    copies = 1000
    before = sum(1 for i in unique if _hash(i) < _hash(hot))
    n = len(unique) + copies
    # Pick the fraction so the cutoff falls in the middle of the hot group.
    fraction = round((before + copies // 2) / n, 4)
    rows = [(i, f"c{i % 7}", 100 + i) for i in unique] + [(hot, "Maruti", 777)] * copies
    path = scratch_dir + "/hot"
    spark.createDataFrame(rows, "listing_id long, company string, Price long").repartition(6).write.parquet(path)
    df = spark.read.parquet(path)
    hs = split.fit_hash_split(df, fraction=fraction)
    assert hs.k == split.test_size(n, fraction) and before < hs.k < before + copies
    assert hs.boundary_copies == copies
    flagged = hs.flag(df)
    assert flagged.filter("is_test").count() == hs.k
    assert flagged.filter(F.col("is_test") & (F.col("listing_id") == hot)).count() == hs.k - before


def test_hot_company_encoding_and_plan(spark):
    rows = [("Maruti", 300)] * 1000 + [(f"c{i % 50}", 100 + i) for i in range(2000)]
    df = spark.createDataFrame(rows, "company string, Price long").repartition(8)
    enc = encoding.fit_target_encoding(df, "company")
    got = {r["category"]: (r["n"], r["mean_price"]) for r in enc.table().collect()}
    assert got["Maruti"] == (1000, 300.0) and len(got) == 51
    plan = df.groupBy("company").agg(F.sum("Price"))._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in plan


def test_hot_tuple_reconciliation(spark):
    s = "company string, year int, Price long, kms_driven long"
    hot = ("Maruti", 2015, 400000, 30000)
    a = spark.createDataFrame([hot] * 3000 + [("A", 2010, 1, 1)], s).repartition(8)
    b = spark.createDataFrame([hot] * 2999 + [("A", 2010, 1, 1)], s).repartition(3)
    r = reconcile.reconcile(a, b).first()
    assert (r["match"], r["clean_rows"], r["golden_rows"], r["differing_tuples"]) == (False, 3001, 3000, 1)
    plan = reconcile.tuple_counts(a, b)._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in plan
