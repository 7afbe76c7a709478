"""Model word extraction, one-hot indicators, feature rows and the log target."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autovalue import params
from autovalue.functions import text

BASE_FEATURES = ("year", "kms_driven", "company_encoded", "model_encoded")


def extract_model(df: DataFrame, name: str = "name", company: str = "company", out: str = "model",
                  sub_brand_companies: Sequence[str] = params.SUB_BRAND_COMPANIES) -> DataFrame:
    """Add the model word of each (truncated) title.

    The word array is its own projection, so the regex runs once per row
    (Catalyst keeps an expensive expression from being inlined into each of
    its uses).
    """
    words = "_title_words"
    return (df.withColumn(words, text.title_words(F.col(name)))
              .withColumn(out, text.model_from_words(F.col(words), F.col(company), sub_brand_companies))
              .drop(words))


def feature_names(vocabulary: Sequence[str]) -> list[str]:
    """Ordered feature names: the four base features, then ``fuel_<value>`` per vocabulary entry."""
    return list(BASE_FEATURES) + ["fuel_" + v for v in vocabulary]


def indicators(fuel: Column, vocabulary: Sequence[str]) -> list[Column]:
    """1.0 where ``fuel`` equals the value exactly, else 0.0 (null gives 0.0)."""
    return [fuel.eqNullSafe(v).cast("double") for v in vocabulary]


def one_hot_long(df: DataFrame, vocabulary: Sequence[str], key: str = "listing_id",
                 fuel: str = "fuel_type") -> DataFrame:
    """One row per (row, vocabulary value) with its indicator, from a generator, not a join."""
    pairs = F.array(*[F.struct(F.lit(v).alias("fuel_value"), ind.alias("indicator"))
                      for v, ind in zip(vocabulary, indicators(F.col(fuel), vocabulary))])
    if not vocabulary:
        return df.select(key, F.lit(None).cast("string").alias("fuel_value"),
                         F.lit(None).cast("double").alias("indicator")).where(F.lit(False))
    return df.select(key, F.inline(pairs))


def log_target(price: Column) -> Column:
    """The regression label, ``ln(1 + price)``."""
    return F.log1p(price.cast("double"))


def from_log(value: Column) -> Column:
    """Undo the log target: ``exp(value) - 1``, no clipping or bias correction."""
    return F.expm1(value)
