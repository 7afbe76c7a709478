"""Refitted models against a separate NumPy fit for each quarter and fold."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from autovalue.plans import backtests, market
from autovalue.plans.listings import prepared_rows
from autovalue.sources.tables import read_listings
from tests.conftest import assert_same_rows


def fit_and_price(train: pd.DataFrame, rows: pd.DataFrame, smoothing: float) -> np.ndarray:
    """Encode, fit by ``lstsq`` and price, all on one machine."""
    mean, fuels = train["Price"].mean(), sorted(train["fuel_type"].dropna().unique())

    def design(df):
        columns = [df["year"].astype(float), df["kms_driven"].astype(float)]
        for c in ("company", "model"):
            by = train.groupby(c)["Price"].agg(["count", "mean"])
            columns.append(df[c].map((by["count"] * by["mean"] + smoothing * mean) / (by["count"] + smoothing)).astype(float).fillna(mean))
        return np.column_stack([*columns, *((df["fuel_type"] == f).astype(float) for f in fuels)])

    x, y = design(train), np.log1p(train["Price"].astype(float))
    scale = np.maximum(x.std(axis=0), 1e-12)
    scale[4:] = 1
    slopes = np.linalg.lstsq((x - x.mean(0)) / scale, y - y.mean(), rcond=None)[0] / scale
    # The indicators sum to one; their coefficients are centred, as the smallest solution has them.
    shift = slopes[4:].mean()
    slopes[4:] -= shift
    start = y.mean() - x.mean(0) @ slopes
    return np.expm1(start + design(rows) @ slopes)


def errors(actual, predicted):
    r = actual - predicted
    spread = ((actual - actual.mean()) ** 2).sum()
    return float(np.abs(r).mean()), float(np.sqrt((r ** 2).mean())), float(1 - (r ** 2).sum() / spread)


@pytest.fixture(scope="module")
def ads(spark, tables_dir):
    df = prepared_rows(read_listings(spark, tables_dir))
    known = df.withColumn("day", F.floor(F.unix_seconds("posted_at") / 86400)).toPandas()
    day = pd.to_datetime(known["day"], unit="D")
    return df, known.assign(quarter=day.dt.year * 4 + day.dt.quarter - 1)


def test_backtest_equals_a_fit_for_each_quarter(spark, ads):
    df, rows = ads
    rows, want = rows[rows["posted_at"].notna()], []
    for quarter, test in rows.groupby("quarter"):
        train = rows[rows["quarter"] < quarter]
        if len(train) >= 100:
            actual = test["Price"].astype(float).to_numpy()
            want.append((dt.date(int(quarter) // 4, int(quarter) % 4 * 3 + 1, 1), len(train), len(test),
                         *errors(actual, fit_and_price(train, test, 10))))
    assert len(want) > 3
    assert_same_rows(backtests.backtest(df).collect(), want, rel=1e-5)


def test_later_ads_never_change_a_quarter(spark, ads):
    df, _ = ads
    early = {tuple(r) for r in backtests.backtest(df.filter("posted_at < '2025-01-01' or posted_at is null")).collect()}
    late = {r["quarter_start"]: r for r in backtests.backtest(df).collect()}
    assert early and all(np.allclose(r[1:], late[r[0]][1:]) for r in early)
    assert backtests.backtest(df.filter("false")).count() == 0


def test_smoothing_is_measured_across_folds(spark, ads):
    df, rows = ads
    fold, want = rows["listing_id"] % 5, []
    for smoothing in (0.0, 10.0):
        priced = np.zeros(len(rows))
        for k in range(5):
            own = (fold == k).to_numpy()
            priced[own] = fit_and_price(rows[~own], rows[own], smoothing)
        want.append((smoothing, len(rows), *errors(rows["Price"].astype(float).to_numpy(), priced)))
    assert_same_rows(backtests.cross_validate(df, (0.0, 10.0)).collect(), want, rel=1e-5)
    assert backtests.cross_validate(df.filter("listing_id % 5 = 2")).count() == 0


def test_best_deals_leave_out_typos(spark, tables_dir):
    ads = market.distinct_ads(spark, tables_dir)
    rows = ads.toPandas()
    fold = rows["listing_id"] % 5
    rows["estimate"] = 0.0
    for k in range(5):
        rows.loc[fold == k, "estimate"] = fit_and_price(rows[fold != k], rows[fold == k], 10)
    rows["discount"] = 1 - (1 + rows["Price"]) / (1 + rows["estimate"])
    like = rows.groupby(["company", "model", "year"])["Price"]
    median, n = like.transform("median"), like.transform("size")
    typo = (rows["Price"] != median) & ((rows["Price"] >= 5 * median) | (5 * rows["Price"] <= median))
    left = rows[(rows["discount"] > 0) & (n >= 5) & ~typo].sort_values(["company", "discount", "listing_id"], ascending=[True, False, True])
    left = left.assign(rank=left.groupby("company").cumcount() + 1)
    left = left[left["rank"] <= 10]
    assert len(left) > 20
    want = left[["company", "rank", "listing_id", "model", "year", "Price", "estimate", "discount"]].itertuples(index=False, name=None)
    assert_same_rows(backtests.best_deals(spark, tables_dir).collect(), list(want), rel=1e-5)
