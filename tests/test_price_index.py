"""The price index against a dense least-squares fit, and daily figures through stops and late requests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from autovalue.operators.model import fit_price_model
from autovalue.operators.price_index import price_index
from autovalue.plans import market
from autovalue.plans.listings import prepared_rows
from autovalue.sources.tables import read_listings, read_requests
from autovalue.streaming import daily
from autovalue.workspace import ensure_checkpoint_dir
from tests.conftest import assert_same_rows


def test_index_equals_a_dense_fit(spark, tables_dir):
    ads = market.distinct_ads(spark, tables_dir).dropna(subset=["company", "model", "posted_at"]).withColumn(
        "month", F.date_format("posted_at", "yyyy-MM-01").cast("date")).toPandas()
    months, at = np.unique(ads["month"], return_inverse=True)
    group = ads.groupby(["company", "model", "year", "fuel_type"]).ngroup().to_numpy()
    design = np.zeros((len(ads), len(months) + group.max() + 1))
    design[np.arange(len(ads)), at] = design[np.arange(len(ads)), len(months) + group] = 1
    effect = np.linalg.lstsq(design, np.log1p(ads["Price"].astype(float)), rcond=None)[0]
    want = [(m, int((at == i).sum()), float(100 * np.exp(effect[i] - effect[0]))) for i, m in enumerate(months)]
    assert len(want) > 5
    assert_same_rows(market.price_index(spark, tables_dir).collect(), want)


def test_months_without_a_link(spark):
    ensure_checkpoint_dir(spark)
    rows = [(1, "a", 9), (2, "a", 19), (2, "b", 5), (3, "b", 11), (4, "c", 7), (5, "c", 7), (6, "d", 1)]
    ads = spark.createDataFrame(rows, "month int, car string, Price long")
    found = {r["month"]: r["price_index"] for r in price_index(ads, "month", ["car"]).collect()}
    assert found == {1: pytest.approx(100), 2: pytest.approx(200), 3: pytest.approx(400), 4: None, 5: None, 6: None}
    assert price_index(ads.filter("false"), "month", ["car"]).count() == 0


def test_daily_figures_with_retries_late_requests_and_a_stop(spark, tables_dir, scratch_dir, monkeypatch):
    model = fit_price_model(prepared_rows(read_listings(spark, tables_dir)))
    requests, source = read_requests(spark, tables_dir), scratch_dir + "/requests"
    for part in ("request_id % 3 > 0", "request_id % 3 = 0", "request_id % 7 = 0"):      # the last holds retries only
        requests.filter(part).coalesce(1).write.mode("append").parquet(source)
    write, calls = daily.write_batch, []

    def stops_once(batch, tables, number, folder):
        write(batch, tables, number, folder)
        calls.append(number)
        if len(calls) == 2:
            raise RuntimeError("stopped before the checkpoint")

    def run():
        daily.start_daily_figures(spark, source, model, scratch_dir + "/out", scratch_dir + "/checkpoint",
                                  max_files_per_trigger=1).awaitTermination()

    monkeypatch.setattr(daily, "write_batch", stops_once)
    with pytest.raises(Exception, match="stopped before the checkpoint"):
        run()
    run()
    days = daily.daily_sums(requests.dropDuplicates(["request_id"]), model)
    want = days.select("day", "requests", "refused", "fallback", F.try_divide("total", "priced"))
    assert_same_rows(daily.read_days(spark, scratch_dir + "/out").collect(), want.collect())
