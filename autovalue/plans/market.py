"""Market evidence beside the price model: comparable ads, price ranges, outliers, the price guide and drift."""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autovalue.functions.dates import first_day, utc_month
from autovalue.operators import comparables, explain, market, scoring
from autovalue.operators.ml import PriceEstimator
from autovalue.operators.price_index import price_index as index_of
from autovalue.plans.listings import prepared_rows
from autovalue.plans.training import ensure_bundle, model_rows, predictions, split_of_tables
from autovalue.sources.tables import read_listings, read_requests
from autovalue.workspace import Workspace, ensure_checkpoint_dir, stored


def distinct_ads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean ads with their model, each once however often it was scraped."""
    return prepared_rows(read_listings(spark, tables_dir)).dropDuplicates(["listing_id"])


def comparable_ads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many ads like each requested car there are, and what they cost."""
    return comparables.comparable_ads(read_requests(spark, tables_dir), distinct_ads(spark, tables_dir))


def request_price_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The price of each request with the range that held-out errors of its company make likely."""
    model = ensure_bundle(spark, tables_dir)
    held_out = predictions(model_rows(spark, tables_dir, model).test, model, ("company",))
    errors = held_out.select("company", (F.log1p("actual") - F.log1p("predicted")).alias("error"))
    return market.price_ranges(scoring.score_requests(read_requests(spark, tables_dir), model), stored(errors, "errors"))


def suspect_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ads priced far from like cars, such as tenfold typos, for review before training."""
    ads = distinct_ads(spark, tables_dir).select("listing_id", "company", "model", "year", "Price")
    return market.suspect_prices(stored(ads, "ads"))


def price_guide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A guide to what each car of the market costs, written as a table.

    The chain from car to price is fitted, saved as one pipeline and restored;
    the restored one prices each car at its typical distance.
    """
    ws = Workspace(spark, tables_dir)
    folder = ws.path("price_guide", uuid.uuid4().hex)
    fitted = Pipeline(stages=[PriceEstimator(outputCol="estimate")]).fit(split_of_tables(spark, tables_dir).train)
    fitted.save(folder + "/chain")
    chain = PipelineModel.load(folder + "/chain")
    ads = distinct_ads(spark, tables_dir).select("company", "model", "year", "fuel_type", "kms_driven", "Price")
    cars = market.typical_cars(stored(ads, "ads"))
    guide = chain.transform(cars.withColumn("kms_driven", F.col("typical_kms"))).select(
        "company", "model", "year", "fuel_type", "ads", "typical_kms", "asking_price", "estimate")
    guide.write.parquet(folder + "/guide")
    return spark.read.parquet(folder + "/guide")


def request_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each company and fuel type's share of valid requests against its share of the training rows."""
    model = ensure_bundle(spark, tables_dir)
    valid = scoring.validate_requests(read_requests(spark, tables_dir), model.vocabulary).filter("error is null")
    return market.share_drift(valid, model_rows(spark, tables_dir, model).train, ["company", "fuel_type"],
                              ("requests", "train_rows", "request_share", "train_share"))


def price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How asking prices of like cars moved month by month, whatever the mix of cars on offer."""
    ensure_checkpoint_dir(spark)
    ads = distinct_ads(spark, tables_dir).dropna(subset=["company", "model", "posted_at"])
    found = index_of(ads.withColumn("period", utc_month(F.col("posted_at"))), "period", ["company", "model", "year", "fuel_type"])
    return found.select(first_day(F.col("period"), 12).alias("month"), "ads", "price_index")


def estimate_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far year, distance, company, model and fuel type move each valid request from the average car's price."""
    model = ensure_bundle(spark, tables_dir)
    average = explain.average_car(model, model_rows(spark, tables_dir, model).train)
    return explain.breakdown(scoring.score_requests(read_requests(spark, tables_dir), model), model, average)
