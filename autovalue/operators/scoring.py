"""Validation and pricing of request tables or streams.

Scoring is narrow: a projection plus two lookup joins that are broadcast
when the fitted lookups are small, so request rows are never shuffled and
the same plan runs on a batch table or a stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autovalue import params
from autovalue.functions.requests import low_confidence, request_error
from autovalue.operators.model import PriceModel

SCORED_COLUMNS = ("request_id", "requested_at", "company", "model", "year", "kms_driven", "fuel_type",
                  "error", "price", "low_confidence")


def validate_requests(df: DataFrame, vocabulary: Sequence[str], out: str = "error", **bounds) -> DataFrame:
    """Add ``error``, the first failing check per request (null when valid)."""
    return df.withColumn(out, request_error(F.col("company"), F.col("model"), F.col("year"),
                                            F.col("kms_driven"), F.col("fuel_type"), vocabulary, **bounds))


def error_summary(validated: DataFrame, error: str = "error") -> DataFrame:
    """Exactly one row per error value (null for valid requests), zeros included; one global aggregate."""
    e = F.col(error)
    names = list(params.REQUEST_ERRORS)
    counts = validated.agg(F.count_if(e.isNull()).alias("_valid"),
                           *[F.count_if(e == n).alias(f"_e{i}") for i, n in enumerate(names)])
    rows = F.array(*[F.struct(F.lit(n).alias("error"), F.col(f"_e{i}").alias("requests"))
                     for i, n in enumerate(names)],
                   F.struct(F.lit(None).cast("string").alias("error"), F.col("_valid").alias("requests")))
    return counts.select(F.inline(rows)).select("error", F.col("requests").cast("bigint"))


def score_requests(requests: DataFrame, model: PriceModel) -> DataFrame:
    """Validate, price valid requests (null price otherwise) and flag low-confidence brands.

    Request columns are echoed unchanged; ``model`` is the request's own model
    field, used as given.
    """
    validated = validate_requests(requests, model.vocabulary)
    priced = model.encode(validated)
    price = F.when(F.col("error").isNull(), F.expm1(model.linear()))
    return priced.select(*[c for c in requests.columns],
                         "error", price.alias("price"), low_confidence(F.col("company")).alias("low_confidence"))


def request_features(requests: DataFrame, model: PriceModel) -> DataFrame:
    """Feature rows the model sees for each valid request, in training order."""
    valid = validate_requests(requests, model.vocabulary).filter(F.col("error").isNull())
    feats = model.features(valid)
    return feats.select("request_id", "year", "kms_driven", "company_encoded", "model_encoded", "fuel")


def encoding_fallbacks(requests: DataFrame, model: PriceModel) -> DataFrame:
    """Valid requests, and how many of them encode company or model as the global mean."""
    valid = validate_requests(requests, model.vocabulary).filter(F.col("error").isNull())
    marked = valid.select("company", "model")
    marked = mark_seen(marked, model.company, "company", "_c_seen")
    marked = mark_seen(marked, model.model, "model", "_m_seen")
    counts = marked.agg(F.count(F.lit(1)).alias("valid_requests"),
                        F.count_if(F.col("_c_seen").isNull()).alias("_cf"),
                        F.count_if(F.col("_m_seen").isNull()).alias("_mf"))
    rows = F.array(F.struct(F.lit("company").alias("field"), F.col("_cf").alias("fallback")),
                   F.struct(F.lit("model").alias("field"), F.col("_mf").alias("fallback")))
    return counts.select(F.inline(rows), "valid_requests").select(
        "field", F.col("valid_requests").cast("bigint"), F.col("fallback").cast("bigint"))


def mark_seen(df: DataFrame, enc, column: str, out: str) -> DataFrame:
    """Add ``out``: true where the encoder has exactly this category, else null."""
    key = f"_{out}_key"
    lk = enc.lookup.select(F.col("category").alias(key), F.lit(True).alias(out))
    if enc.size <= params.BROADCAST_MAX_ROWS:
        lk = F.broadcast(lk)
    return df.join(lk, df[column] == lk[key], "left").drop(key)
