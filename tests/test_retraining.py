"""Saved state follows its input, and models survive a retrain."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from autovalue.operators import profiling
from autovalue.operators.model import fit_price_model
from autovalue.sources import bundle
from tests.conftest import assert_same_rows


def many_fuels(spark, levels=600):
    # Made-up ads: one more fuel word than a small fixed limit would hold.
    i = F.col("id")
    return spark.range(levels * 5).select(
        F.concat(F.lit("fuel"), i % levels).alias("fuel_type"), F.concat(F.lit("c"), i % 7).alias("company"),
        F.concat(F.lit("m"), i % 31).alias("model"), (1996 + i % 25).cast("int").alias("year"),
        (1000 + (i * 7919) % 90000).alias("kms_driven"), (50000 + (i * 104729) % 900000).alias("Price"))


def test_any_number_of_fuel_types(spark):
    rows = many_fuels(spark)
    model = fit_price_model(rows)
    assert len(model.vocabulary) == 600
    errors = model.predict(rows).select(F.log1p("predicted") - F.log1p("Price"))
    assert abs(errors.agg(F.avg(errors.columns[0])).first()[0]) < 1e-9


def test_prices_beyond_a_64_bit_sum(spark):
    rows = many_fuels(spark, 3).withColumn("Price", F.lit(5 * 10**18))
    assert fit_price_model(rows).global_mean == 5e18


def copy_tables(source, target, *names):
    for name in names:
        shutil.copyfile(os.path.join(source, name + ".parquet"), os.path.join(target, name + ".parquet"))


def test_loaded_model_survives_a_new_save(spark, scratch_dir):
    rows, path = many_fuels(spark, 4), scratch_dir + "/bundle"
    bundle.save_bundle(spark, fit_price_model(rows), path)
    loaded = bundle.load_bundle(spark, path)
    bundle.save_bundle(spark, fit_price_model(rows.limit(10)), path)
    assert loaded.predict(rows).filter("predicted is null").isEmpty()
    bundle.save_bundle(spark, loaded, path)
    assert bundle.load_bundle(spark, path).training_rows == loaded.training_rows


def test_late_listings_without_shared_shuffles(spark, tables_dir):
    raw = spark.read.parquet(tables_dir + "/car_listings.parquet")
    want = profiling.late_listings(raw).collect()
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        assert_same_rows(profiling.late_listings(raw, rows_per_bucket=200).collect(), want)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
