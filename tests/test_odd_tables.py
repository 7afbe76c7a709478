"""The odd copy of the tables (nulls, repeated rows and keys): strict jobs fail, drop mode trains and scores."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from autovalue.operators import scoring
from autovalue.plans import listings, training
from autovalue.sources.tables import read_listings, read_requests, read_vendor_listings


def test_strict_cleaning_fails(spark, odd_dir):
    with pytest.raises(PySparkException):
        listings.drop_audit(spark, odd_dir).collect()


def test_drop_mode_training_and_scoring(spark, odd_dir, scratch_dir):
    raw = read_listings(spark, odd_dir)
    run = training.run_training(spark, raw, scratch_dir + "/train", read_vendor_listings(spark, odd_dir),
                                scratch_dir + "/bundle", strict=False)
    audit = spark.read.parquet(scratch_dir + "/train/drop_audit").collect()
    assert audit[0]["rows_in"] == raw.count()
    assert audit[0]["rows_in"] == audit[0]["rows_kept"] + sum(r["rows_dropped"] for r in audit)
    assert {r["reason"]: r["rows_dropped"] for r in audit}["invalid_price"] > 0
    n = run.rows.flagged.count()
    assert n == audit[0]["rows_kept"] and run.rows.test.count() == run.rows.split.k
    assert run.model.fit.r2 is not None and 0 < run.model.fit.r2 < 1
    req = read_requests(spark, odd_dir)
    scored = scoring.score_requests(req, run.model)
    assert scored.count() == req.count()
    bad = scored.filter(F.col("error").isNull() & (F.col("price").isNull() | F.isnan("price"))).count()
    assert bad == 0
    assert scored.filter(F.col("error").isNotNull() & F.col("price").isNotNull()).count() == 0
