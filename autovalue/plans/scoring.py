"""Request validation, scoring and model round-trip jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autovalue.functions.requests import low_confidence
from autovalue.operators import scoring
from autovalue.plans.training import ensure_bundle, run_training
from autovalue.sources import bundle
from autovalue.sources.tables import read_listings, read_requests, find_vendor_listings
from autovalue.workspace import Workspace


def validate_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = ensure_bundle(spark, tables_dir)
    return scoring.validate_requests(read_requests(spark, tables_dir), model.vocabulary).select("request_id", "error")


def request_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = ensure_bundle(spark, tables_dir)
    return scoring.error_summary(scoring.validate_requests(read_requests(spark, tables_dir), model.vocabulary))


def low_confidence_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    req = read_requests(spark, tables_dir)
    return req.select("request_id", "company", low_confidence(F.col("company")).alias("low_confidence"))


def score_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the request table with the saved bundle; the scored rows are written, then read back."""
    ws = Workspace(spark, tables_dir)
    model = ensure_bundle(spark, tables_dir)
    out = ws.path("scored_requests")
    scoring.score_requests(read_requests(spark, tables_dir), model).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def request_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.request_features(read_requests(spark, tables_dir), ensure_bundle(spark, tables_dir))


def encoding_fallback_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.encoding_fallbacks(read_requests(spark, tables_dir), ensure_bundle(spark, tables_dir))


def model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, save to a fresh folder, load back and compare request prices of both models."""
    ws = Workspace(spark, tables_dir)
    run_id = uuid.uuid4().hex[:12]
    path = ws.path("roundtrip", run_id, "bundle")
    run = run_training(spark, read_listings(spark, tables_dir), ws.path("roundtrip", run_id, "training"),
                       find_vendor_listings(spark, tables_dir), path)
    loaded = bundle.load_bundle(spark, path)
    req = read_requests(spark, tables_dir)
    # Both models price the same rows side by side: two narrow scoring
    # passes, no join and no shuffle of the requests.
    fitted = scoring.score_requests(req, run.model).select(*req.columns, F.col("price").alias("price_fitted"))
    both = scoring.score_requests(fitted, loaded).withColumnRenamed("price", "price_loaded")
    pf, pl = F.col("price_fitted"), F.col("price_loaded")
    same = (pf.isNull() & pl.isNull()) | (F.abs(pf - pl) <= F.lit(1e-9) * F.greatest(F.abs(pf), F.abs(pl)))
    return both.select("request_id", "price_fitted", "price_loaded", F.coalesce(same, F.lit(False)).alias("same"))
