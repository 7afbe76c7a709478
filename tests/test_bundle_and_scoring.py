"""Model bundles round-trip; missing and damaged bundles fail differently; request checks and scoring."""

from __future__ import annotations

import glob
import math
import os
import shutil

import pytest
from pyspark.sql import functions as F

from autovalue.errors import BundleCorruptError, BundleNotFoundError
from autovalue.functions.requests import low_confidence
from autovalue.operators import scoring
from autovalue.operators.model import fit_price_model
from autovalue.sources import bundle

TRAIN = "company string, model string, year int, kms_driven long, fuel_type string, Price long"
REQ = "request_id long, requested_at timestamp, company string, model string, year int, kms_driven long, " \
      "fuel_type string"


@pytest.fixture(scope="module")
def model(spark):
    # Made-up training listings for the test.
    rows = [("Maruti", "Swift", 2015, 35000, "Petrol", 450000), ("Maruti", "Alto", 2012, 60000, "Petrol", 200000),
            ("Tata", "Nano", 2014, 20000, "Diesel", 120000), ("Tata", "Nexon", 2019, 15000, "Diesel", 900000),
            ("Audi", "A4", 2017, 40000, "Diesel", 2500000), ("Maruti", "Swift", 2018, 10000, "Diesel", 650000)]
    return fit_price_model(spark.createDataFrame(rows, TRAIN))


def requests(spark):
    rows = [  # company, model, year, kms, fuel, expected error
        ("Maruti", "Swift", 2015, 35000, "Petrol", None),
        ("Unknown", "Unknown", 1990, 0, "Diesel", None),
        ("Audi", "A4", 2026, 1000000, "Diesel", None),
        ("", "", 1989, -1, "LPG", "company"),
        (None, "Nano", 2015, 100, "Petrol", "company"),
        ("Tata", "", 2015, 100, "Petrol", "model"),
        ("Tata", "Nano", 2027, 100, "Petrol", "year"),
        ("Tata", "Nano", None, 100, "Petrol", "year"),
        ("Tata", "Nano", 2015, 1000001, "Petrol", "kms_driven"),
        ("Tata", "Nano", 2015, None, "Petrol", "kms_driven"),
        ("Tata", "Nano", 2015, 100, "LPG", "fuel_type"),
        ("Tata", "Nano", 2015, 100, "petrol", "fuel_type"),
        ("   ", "   ", 2015, 100, "Petrol", None),
    ]
    df = spark.createDataFrame([(i, None, *r[:5]) for i, r in enumerate(rows)], REQ)
    return df, [r[5] for r in rows]


def test_validation_order(spark, model):
    df, expected = requests(spark)
    got = [r["error"] for r in scoring.validate_requests(df, model.vocabulary).orderBy("request_id").collect()]
    assert got == expected


def test_scoring_prices_only_valid_requests(spark, model):
    df, expected = requests(spark)
    out = scoring.score_requests(df, model).orderBy("request_id").collect()
    assert [r["price"] is None for r in out] == [e is not None for e in expected]
    assert [r["low_confidence"] for r in out][:3] == [False, False, True]
    unknown = out[1]
    c = model.fit.coefficients
    lin = model.fit.intercept + c[0] * 1990 + c[1] * 0 + (c[2] + c[3]) * model.global_mean + c[4]
    assert unknown["price"] == pytest.approx(math.expm1(lin), rel=1e-9)
    assert out[12]["company"] == "   "


def test_low_confidence_is_exact(spark):
    df = spark.createDataFrame([("Audi",), ("audi",), ("Audi ",), (None,), ("Land",), ("BMW",)], "company string")
    assert [r[0] for r in df.select(low_confidence(F.col("company"))).collect()] == [True, False, False, False,
                                                                                  True, True]


def test_error_summary_has_six_rows(spark, model):
    df, expected = requests(spark)
    got = {r["error"]: r["requests"] for r in scoring.error_summary(
        scoring.validate_requests(df, model.vocabulary)).collect()}
    assert set(got) == {"company", "model", "year", "kms_driven", "fuel_type", None}
    assert got == {k: expected.count(k) for k in got}


def test_bundle_round_trip(spark, model, scratch_dir):
    path = scratch_dir + "/bundle"
    bundle.save_bundle(spark, model, path)
    bundle.save_bundle(spark, model, path)
    loaded = bundle.load_bundle(spark, path)
    assert loaded.vocabulary == model.vocabulary and loaded.feature_names == model.feature_names
    assert loaded.fit.coefficients == model.fit.coefficients and loaded.global_mean == model.global_mean
    df, _ = requests(spark)
    a = [r["price"] for r in scoring.score_requests(df, model).orderBy("request_id").collect()]
    b = [r["price"] for r in scoring.score_requests(df, loaded).orderBy("request_id").collect()]
    assert a == b


def test_missing_and_damaged_bundles(spark, model, scratch_dir):
    with pytest.raises(BundleNotFoundError):
        bundle.load_bundle(spark, scratch_dir + "/nothing-here")
    os.makedirs(scratch_dir + "/empty")
    with pytest.raises(BundleNotFoundError):
        bundle.load_bundle(spark, scratch_dir + "/empty")
    path = scratch_dir + "/damaged"
    bundle.save_bundle(spark, model, path)
    for part in glob.glob(path + "/*/terms/*.parquet"):
        with open(part, "wb") as f:
            f.write(b"not a parquet file")  # deliberately corrupted for the test
    with pytest.raises(BundleCorruptError):
        bundle.load_bundle(spark, path)
    other = scratch_dir + "/mixed"
    bundle.save_bundle(spark, model, other)
    bundle.save_bundle(spark, model, scratch_dir + "/newer")
    for part in glob.glob(scratch_dir + "/newer/*/lookups/*.parquet"):
        shutil.copyfile(part, glob.glob(other + "/*/lookups")[0] + "/extra-" + os.path.basename(part))
    with pytest.raises(BundleCorruptError):
        bundle.load_bundle(spark, other)
