"""Streaming jobs over the ad and request tables, with checkpoints in the shared workspace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from autovalue.plans.training import ensure_bundle
from autovalue.sources.tables import stream_source_path
from autovalue.streaming import daily
from autovalue.streaming import listings as ads
from autovalue.streaming import requests as streams
from autovalue.workspace import Workspace


def score_requests_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the request table through the saved model until all input is scored; return the sink."""
    ws = Workspace(spark, tables_dir)
    model = ensure_bundle(spark, tables_dir)
    sink, ckpt = ws.path("streams", "scored_requests"), ws.path("streams", "scored_requests_checkpoint")
    streams.start_scoring(spark, stream_source_path(tables_dir, "price_requests"), model, sink, ckpt).awaitTermination()
    return streams.read_scored(spark, sink, model)


def request_errors_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running request error counts over the request stream, after all input is processed."""
    ws = Workspace(spark, tables_dir)
    model = ensure_bundle(spark, tables_dir)
    table, ckpt = ws.path("streams", "request_errors"), ws.path("streams", "request_errors_checkpoint")
    streams.start_error_counts(spark, stream_source_path(tables_dir, "price_requests"), model.vocabulary,
                               table, ckpt).awaitTermination()
    return streams.error_counts_table(spark, table)


def _cleaned_ads(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    ws = Workspace(spark, tables_dir)
    folder = ws.path("streams", "listings")
    ads.start_cleaning(spark, stream_source_path(tables_dir, "car_listings"), folder,
                       ws.path("streams", "listings_checkpoint")).awaitTermination()
    return ads.read_ads(spark, folder, table)


def listings_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the ads as a stream until all input is processed; return the clean ones, each once."""
    return _cleaned_ads(spark, tables_dir, "clean")


def rejected_listings_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The other table of the same stream: ads that cleaning rejects, each once, with their reason."""
    return _cleaned_ads(spark, tables_dir, "rejected")


def daily_estimates_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily volume, refusals, fallbacks and mean estimate of the served model, after all requests are processed."""
    ws = Workspace(spark, tables_dir)
    model = ensure_bundle(spark, tables_dir)
    folder = ws.path("streams", "daily_estimates")
    daily.start_daily_figures(spark, stream_source_path(tables_dir, "price_requests"), model, folder,
                              ws.path("streams", "daily_estimates_checkpoint")).awaitTermination()
    return daily.read_days(spark, folder)
