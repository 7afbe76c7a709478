"""Encoders, one-hot, least squares, metrics, histogram and reconciliation on small hand-made inputs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from autovalue.errors import NotFittedError
from autovalue.operators import encoding, features, reconcile, regression
from autovalue.operators.model import fit_price_model


def test_target_encoding_values(spark):
    train = spark.createDataFrame([("A", 100), ("A", 200), ("B", 600), (None, 300)], "company string, Price long")
    enc = encoding.fit_target_encoding(train, "company")
    assert enc.global_mean == 300.0 and enc.size == 2
    got = {r["category"]: r for r in enc.table().collect()}
    assert math.isclose(got["A"]["encoded"], 275.0)
    assert math.isclose(got["B"]["encoded"], (600 + 10 * 300) / 11)
    assert got["A"]["n"] == 2 and got["A"]["mean_price"] == 150.0
    rows = spark.createDataFrame([("A",), ("C",), (None,), ("a",)], "company string")
    out = [r["company_encoded"] for r in enc.apply(rows).orderBy(F.col("company").asc_nulls_last()).collect()]
    assert out == [275.0, 300.0, 300.0, 300.0]


def test_unfitted_encoder_raises(spark):
    with pytest.raises(NotFittedError):
        encoding.unfitted("company").apply(spark.createDataFrame([("A",)], "company string"))


def test_encoding_lies_between_mean_and_global_mean(spark):
    rng = np.random.default_rng(7)
    data = [(str(rng.integers(0, 5)), int(rng.integers(1, 1000))) for _ in range(300)]
    enc = encoding.fit_target_encoding(spark.createDataFrame(data, "company string, Price long"), "company")
    for r in enc.table().collect():
        lo, hi = sorted((r["mean_price"], r["global_mean"]))
        assert lo - 1e-9 <= r["encoded"] <= hi + 1e-9


def test_one_hot_unseen_is_all_zero(spark):
    df = spark.createDataFrame([(1, "Petrol"), (2, "CNG"), (3, None)], "listing_id long, fuel_type string")
    long = features.one_hot_long(df, ["Diesel", "Petrol"]).collect()
    got = {(r["listing_id"], r["fuel_value"]): r["indicator"] for r in long}
    assert got == {(1, "Diesel"): 0.0, (1, "Petrol"): 1.0, (2, "Diesel"): 0.0, (2, "Petrol"): 0.0,
                   (3, "Diesel"): 0.0, (3, "Petrol"): 0.0}


def test_dummies_only_fit_is_minimum_norm(spark):
    # Log labels Diesel 1, Diesel 1, Petrol 3 -> intercept 2, coefficients -1 and +1.
    df = spark.createDataFrame([(1.0, 0.0, 1.0), (1.0, 0.0, 1.0), (0.0, 1.0, 3.0)], "d double, p double, y double")
    fit = regression.fit_least_squares(df, ["d", "p"], "y", one_hot=[0, 1])
    assert fit.intercept == pytest.approx(2.0)
    assert fit.coefficients == pytest.approx((-1.0, 1.0))
    assert fit.r2 == pytest.approx(1.0)


def test_fit_matches_numpy_lstsq(spark):
    rng = np.random.default_rng(3)
    n = 400
    x1, x2 = rng.normal(2000, 5, n), rng.normal(5e4, 2e4, n)
    lvl = rng.integers(0, 3, n)
    d = np.eye(3)[lvl]
    y = 0.1 * x1 - 2e-6 * x2 + d @ np.array([0.3, -0.2, 0.5]) + rng.normal(0, 0.1, n)
    rows = [(float(a), float(b), *map(float, dd), float(t)) for a, b, dd, t in zip(x1, x2, d, y)]
    df = spark.createDataFrame(rows, "x1 double, x2 double, d0 double, d1 double, d2 double, y double")
    fit = regression.fit_least_squares(df, ["x1", "x2", "d0", "d1", "d2"], "y", one_hot=[2, 3, 4])
    X = np.column_stack([x1, x2, d])
    Xc, yc = X - X.mean(0), y - y.mean()
    beta = np.linalg.lstsq(Xc, yc, rcond=None)[0]
    assert np.allclose(fit.coefficients, beta, rtol=1e-7, atol=1e-10)
    assert fit.intercept == pytest.approx(y.mean() - X.mean(0) @ beta, rel=1e-8)
    assert sum(fit.coefficients[2:]) == pytest.approx(0.0, abs=1e-9)
    # The grouped moments give the same system as the covariance aggregate.
    df2 = spark.createDataFrame([(float(a), float(b), float(t), str(k)) for a, b, t, k in zip(x1, x2, y, lvl)],
                                "x1 double, x2 double, y double, lvl string")
    n2, mean2, cov2 = regression.moments_with_levels(
        regression.level_sums(df2, ["x1", "x2", "y"], [2000.0, 5e4, 0.0], "lvl"), 3, [2000.0, 5e4, 0.0], ["0", "1", "2"])
    n1, mean1, cov1 = regression.moments(df, ["x1", "x2", "y", "d0", "d1", "d2"])
    assert n1 == n2 and np.allclose(mean1, mean2) and np.allclose(cov1, cov2, rtol=1e-9, atol=1e-9)


def test_price_model_predicts_on_unseen_fuel(spark):
    # Made-up training listings for the test.
    rows = [("A", "m1", 2010, 1000, "Diesel", 100000), ("A", "m1", 2012, 2000, "Diesel", 150000),
            ("B", "m2", 2015, 500, "Petrol", 400000), ("B", "m3", 2016, 700, "Petrol", 500000),
            ("C", "m4", 2011, 9000, "Diesel", 90000), ("C", "m4", 2018, 100, "Petrol", 700000)]
    train = spark.createDataFrame(rows, "company string, model string, year int, kms_driven long, "
                                        "fuel_type string, Price long")
    pm = fit_price_model(train)
    assert pm.vocabulary == ["Diesel", "Petrol"] and pm.feature_names[-2:] == ["fuel_Diesel", "fuel_Petrol"]
    assert sum(pm.fit.coefficients[4:]) == pytest.approx(0.0, abs=1e-9)
    req = spark.createDataFrame([("Z", "zz", 2014, 800, "CNG")], "company string, model string, year int, "
                                                               "kms_driven long, fuel_type string")
    p = pm.predict(req).first()["predicted"]
    c = pm.fit.coefficients
    expect = math.expm1(pm.fit.intercept + c[0] * 2014 + c[1] * 800 + (c[2] + c[3]) * pm.global_mean)
    assert p == pytest.approx(expect, rel=1e-9)


def test_reconcile_is_multiset_equality(spark):
    s = "company string, year int, Price long, kms_driven long"
    x, y = ("A", 2014, 100, 10), (None, 2015, 200, 20)
    a = spark.createDataFrame([x, x, y], s)
    assert reconcile.reconcile(a, spark.createDataFrame([y, x, x], s)).first()["match"] is True
    r = reconcile.reconcile(a, spark.createDataFrame([x, y, y], s)).first()
    assert (r["match"], r["clean_rows"], r["golden_rows"], r["differing_tuples"]) == (False, 3, 3, 2)
    diff = {(d["company"], d["clean_count"], d["golden_count"])
            for d in reconcile.golden_differences(a, spark.createDataFrame([x, y, y], s)).collect()}
    assert diff == {("A", 2, 1), (None, 1, 2)}
