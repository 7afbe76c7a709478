"""Market evidence on made-up ads, with one car that holds most of them, against plain Python."""

from __future__ import annotations

import random
import statistics

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from autovalue.operators import comparables, market
from autovalue.operators.ml import PriceEstimator
from autovalue.operators.ranking import percentiles
from autovalue.plans import market as jobs
from tests.conftest import assert_same_rows

AD = "listing_id long, company string, model string, fuel_type string, year int, kms_driven long, Price long"
REQUEST = "request_id long, company string, model string, fuel_type string, year int, kms_driven long"


@given(st.lists(st.integers(-50, 50), min_size=1, max_size=40), st.data())
@settings(max_examples=200, deadline=None)
def test_selection_in_slices(values, data):
    ends = data.draw(st.lists(st.tuples(st.integers(0, len(values)), st.integers(0, len(values))).filter(lambda x: x[0] != x[1]),
                              min_size=1, max_size=10))
    cut = np.sort(np.array(ends), axis=1)
    place = np.array([data.draw(st.integers(0, b - a - 1)) for a, b in cut.tolist()])
    found = comparables.select_in_slices(np.array(values), cut[:, 0], cut[:, 1], place)
    assert found.tolist() == [sorted(values[a:b])[k] for (a, b), k in zip(cut.tolist(), place.tolist())]


def made_up_ads(n=4000):
    draw = random.Random(4)
    return [(i, *(("Maruti", "Swift", "Petrol") if i % 3 else draw.choice([("Audi", "A4", "Diesel"), (None, "A4", "Diesel"),
                                                                            ("audi", "A4", "Diesel"), ("Audi", None, "Diesel")])),
             2010 + draw.randint(0, 4), draw.choice([0, 9999, 10000, 20001, draw.randint(0, 60000)]), draw.randint(1, 900))
            for i in range(n)]


def test_comparable_ads_of_a_hot_car(spark, monkeypatch):
    monkeypatch.setattr(comparables, "TASK_ROWS", 2000)
    ads, draw = made_up_ads(), random.Random(5)
    asked = [(i, *draw.choice([("Maruti", "Swift", "Petrol"), ("Audi", "A4", "Diesel"), ("audi", "A4", "Diesel"), (None, "A4", "Diesel"),
                               ("Audi", "A4", "CNG")]), draw.choice([None, 1989, 2010, 2012, 2015, 2**31 - 1]),
              draw.choice([None, -1, 0, 10000, 19999, 30000, 2**40])) for i in range(300)]
    asked += asked[:20]
    want = []
    for request, *car, year, kms in asked:
        prices = [a[6] for a in ads if None not in (*car, year, kms) and [*a[1:4]] == car
                  and abs(a[4] - year) <= 1 and abs(a[5] - kms) <= 10000]
        want.append((request, len(prices), *((min(prices), float(statistics.median(prices)), max(prices)) if prices else (None,) * 3)))
    found = comparables.comparable_ads(spark.createDataFrame(asked, REQUEST), spark.createDataFrame(ads, AD))
    assert sum(w[1] > 100 for w in want) > 20
    assert_same_rows(found.collect(), want)


def test_percentiles_of_a_hot_group_and_of_all(spark):
    values = [(g, float(v)) for g, n in (("hot", 5000), ("one", 1), ("two", 2)) for v in np.random.default_rng(n).normal(size=n).round(2)]
    df = spark.createDataFrame(values, "g string, v double")
    found = {r["g"]: r for r in percentiles(df, "v", {"lo": 0.1, "mid": 0.5, "top": 1.0}, ["g"]).collect()}
    for g in ("hot", "one", "two"):
        own = [v for name, v in values if name == g]
        assert np.allclose([found[g]["lo"], found[g]["mid"], found[g]["top"]], np.quantile(own, [0.1, 0.5, 1])) and found[g]["size"] == len(own)
    assert np.isclose(percentiles(df, "v", {"lo": 0.1}).first()["lo"], np.quantile([v for _, v in values], 0.1))
    assert percentiles(df.filter("false"), "v", {"lo": 0.1}).count() == 0


def test_suspect_prices_with_bounds(spark):
    prices = [100] * 2000 + [500, 499, 20, 21]
    rows = [(i, "A", "b", "Petrol", 2012, 5, p) for i, p in enumerate(prices)]
    rows += [(9000 + i, "A", "b", "Petrol", 2013, 5, p) for i, p in enumerate([1, 1, 1, 90])]      # too few to judge
    rows += [(9100 + i, None, "b", "Petrol", 2012, 5, 10**6) for i in range(5)]
    rows += [(9200 + i, "free", "b", "Petrol", 2012, 5, p) for i, p in enumerate([0, 0, 0, 0, 7])]
    found = market.suspect_prices(spark.createDataFrame(rows, AD)).collect()
    assert {(r["listing_id"], r["ads"], r["median_price"]) for r in found} == {(2000, 2004, 100.0), (2002, 2004, 100.0), (9204, 5, 0.0)}


def test_price_ranges_of_small_and_unknown_companies(spark):
    errors = [("big", i / 100) for i in range(101)] + [("small", 5.0)] * 29 + [(None, -5.0)]
    scored = spark.createDataFrame([(1, "big", 99.0), (2, "small", 99.0), (3, None, 99.0), (4, "big", None)],
                                   "request_id long, company string, price double")
    rows = {r["request_id"]: r for r in market.price_ranges(scored, spark.createDataFrame(errors, "company string, error double")).collect()}
    lo, hi = np.quantile([e for _, e in errors], [0.1, 0.9])
    assert np.isclose(rows[1]["low"], 100 * np.exp(0.1) - 1) and rows[1]["basis_rows"] == 101
    assert all(np.allclose([rows[i]["low"], rows[i]["high"]], 100 * np.exp([lo, hi]) - 1) and rows[i]["basis_rows"] == 131 for i in (2, 3))
    assert [*rows[4]][1:] == [None] * 4


def test_drift_without_requests(spark):
    train = spark.createDataFrame([("A", "x"), ("A", "x"), (None, "x")], "company string, fuel_type string")
    names = ("requests", "train_rows", "request_share", "train_share")
    found = market.share_drift(train.filter("false"), train, ["company", "fuel_type"], names).collect()
    assert_same_rows(found, [("A", "x", 0, 2, None, 2 / 3, None), (None, "x", 0, 1, None, 1 / 3, None)])


def test_restored_chain_gives_the_same_estimates(spark, tables_dir, scratch_dir):
    ads = jobs.distinct_ads(spark, tables_dir)
    fitted = jobs.Pipeline(stages=[PriceEstimator(outputCol="estimate")]).fit(ads)
    fitted.save(scratch_dir + "/chain")
    chain = PipelineModel.load(scratch_dir + "/chain")
    both = chain.transform(fitted.transform(ads).withColumnRenamed("estimate", "before"))
    assert both.filter(F.abs(F.col("estimate") - F.col("before")) > 1e-9 * F.abs("before")).isEmpty()
