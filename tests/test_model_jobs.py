"""Model-dependent jobs against a brute-force fit: DuckDB builds the design rows, NumPy solves and scores."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pytest

from autovalue.plans import scoring, training
from autovalue.plans import expected_sql as sql
from tests.conftest import assert_same_rows

TABLES = ("car_listings", "vendor_listings", "price_requests", "model_catalog")
BASE = ["year", "kms_driven", "company_encoded", "model_encoded"]


@pytest.fixture(scope="module")
def brute(tables_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t)}.parquet')")
    vocab = [r[0] for r in con.execute(sql.VOCABULARY_SQL).fetchall()]

    def matrix(df):
        dummies = np.column_stack([(df["fuel_type"] == v).to_numpy(float) for v in vocab])
        return np.column_stack([df[c].to_numpy(float) for c in BASE] + [dummies])

    train = con.execute(sql.TRAINING_DESIGN_SQL).df()
    X, y = matrix(train), train["label"].to_numpy(float)
    Xc, yc = X - X.mean(0), y - y.mean()
    beta = np.linalg.lstsq(Xc, yc, rcond=None)[0]
    b0 = y.mean() - X.mean(0) @ beta
    rows = con.execute(sql.ALL_ROWS_DESIGN_SQL).df()
    rows["predicted"] = np.expm1(b0 + matrix(rows) @ beta)
    req = con.execute(sql.REQUEST_DESIGN_SQL).df()
    valid = req["error"].isna()
    req["price"] = np.where(valid, np.expm1(b0 + matrix(req) @ beta), np.nan)
    fitted = b0 + X @ beta
    train_r2 = 1 - ((y - fitted) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    con.close()
    return dict(vocab=vocab, beta=beta, b0=b0, rows=rows, test=rows[rows["is_test"]], req=req, train=train,
                train_r2=train_r2)


def metrics(actual, predicted):
    r = actual - predicted
    mse = float((r ** 2).mean())
    sst = float(((actual - actual.mean()) ** 2).sum())
    r2 = (None if len(r) < 2 else (1.0 if sst == 0 and not r.any() else 0.0) if sst == 0
          else 1 - float((r ** 2).sum()) / sst)
    return len(r), float(np.abs(r).mean()), mse, math.sqrt(mse), r2


def test_ols_fit(spark, tables_dir, brute):
    got = training.ols_fit(spark, tables_dir).orderBy("position").collect()
    names = ["intercept"] + BASE + ["fuel_" + v for v in brute["vocab"]]
    assert [r["feature"] for r in got] == names
    want = np.concatenate([[brute["b0"]], brute["beta"]])
    for r, w in zip(got, want):
        assert math.isclose(r["coefficient"], w, rel_tol=1e-6, abs_tol=1e-9)
    assert abs(sum(r["coefficient"] for r in got if r["feature"].startswith("fuel_"))) < 1e-9


def test_train_r2_and_summary(spark, tables_dir, brute):
    r = training.train_r2(spark, tables_dir).first()
    assert r["rows"] == len(brute["train"]) and r["r2"] == pytest.approx(brute["train_r2"], rel=1e-6)
    s = training.train_price_model(spark, tables_dir).first()
    assert s["train_rows"] == len(brute["train"]) and s["test_rows"] == len(brute["test"])
    assert s["rows_kept"] == len(brute["rows"]) and s["n_features"] == 4 + len(brute["vocab"])
    assert s["train_r2"] == pytest.approx(brute["train_r2"], rel=1e-6)
    assert s["global_mean"] == pytest.approx(brute["train"]["Price"].mean(), rel=1e-9)
    assert s["company_categories"] == brute["train"]["company"].nunique()
    assert s["golden_match"] is False


def test_scored_listings(spark, tables_dir, brute):
    rows = brute["rows"]
    got = training.score_clean_listings(spark, tables_dir).select("listing_id", "Price", "predicted", "is_test")
    assert_same_rows(got.collect(), list(zip(rows["listing_id"], rows["Price"], rows["predicted"], rows["is_test"])))


def test_request_jobs(spark, tables_dir, brute):
    req = brute["req"]
    got = scoring.score_requests(spark, tables_dir).select("request_id", "error", "price").collect()
    want = [(i, None if isinstance(e, float) else e, None if math.isnan(p) else p)
            for i, e, p in zip(req["request_id"], req["error"], req["price"])]
    assert_same_rows(got, want)
    rt = scoring.model_roundtrip(spark, tables_dir).collect()
    assert len(rt) == len(req) and all(r["same"] for r in rt)
    feats = scoring.request_features(spark, tables_dir).collect()
    valid = req[req["error"].isna()]
    fuel = [tuple(float(f == v) for v in brute["vocab"]) for f in valid["fuel_type"]]
    assert_same_rows(feats, list(zip(valid["request_id"], valid["year"], valid["kms_driven"],
                                     valid["company_encoded"], valid["model_encoded"], fuel)))
