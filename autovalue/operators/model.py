"""The fitted price model: two target encoders, a fuel vocabulary and a linear fit.

One object serves training diagnostics, hold-out evaluation, batch scoring
and streams: ``features`` builds the feature columns in the frozen training
order and ``predict`` adds ``exp(linear) - 1``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autovalue import params
from autovalue.operators import encoding, features, regression


@dataclass
class PriceModel:
    vocabulary: list[str]
    company: encoding.TargetEncoding
    model: encoding.TargetEncoding
    fit: regression.LinearFit
    training_rows: int
    # Folder of the clean rows, with their ``is_test`` flag, that the model
    # was fitted on (set by the training job; kept in saved bundles).
    split_table: str | None = None

    @property
    def feature_names(self) -> list[str]:
        return features.feature_names(self.vocabulary)

    @property
    def global_mean(self) -> float:
        return self.company.global_mean

    def encode(self, df: DataFrame, company: str = "company", model: str = "model") -> DataFrame:
        """Add ``company_encoded`` and ``model_encoded`` (global mean for unseen or null values)."""
        df = self.company.apply(df, company, "company_encoded")
        return self.model.apply(df, model, "model_encoded")

    def dense_columns(self, year: str = "year", kms: str = "kms_driven") -> list[Column]:
        return [F.col(year).cast("double"), F.col(kms).cast("double"), F.col("company_encoded"), F.col("model_encoded")]

    def feature_columns(self, year: str = "year", kms: str = "kms_driven", fuel: str = "fuel_type") -> list[Column]:
        """Feature expressions in training order over an encoded frame."""
        return [*self.dense_columns(year, kms), *features.indicators(F.col(fuel), self.vocabulary)]

    def features(self, df: DataFrame, company: str = "company", model: str = "model", year: str = "year",
                 kms: str = "kms_driven", fuel: str = "fuel_type") -> DataFrame:
        """Encoded frame with ``year``/``kms_driven`` as doubles and ``fuel``, the indicator array."""
        enc = self.encode(df, company, model)
        cols = self.feature_columns(year, kms, fuel)
        return enc.withColumn("_fuel_array", F.array(*cols[4:]) if cols[4:] else F.array().cast("array<double>")) \
                  .withColumn(year, cols[0]).withColumn(kms, cols[1]).withColumnRenamed("_fuel_array", "fuel")

    def linear(self, year: str = "year", kms: str = "kms_driven", fuel: str = "fuel_type") -> Column:
        """The log price.  One lookup finds the coefficient of the row's fuel, however many there are."""
        dense = self.dense_columns(year, kms)
        own = dict(zip(self.vocabulary, self.fit.coefficients[len(dense):]))
        if not own:
            return self.fit.linear(dense)
        levels = F.map_from_arrays(F.lit([*own]), F.lit([*map(float, own.values())]))
        return self.fit.linear(dense) + F.coalesce(F.try_element_at(levels, F.col(fuel)), F.lit(0.0))

    def predict(self, df: DataFrame, out: str = "predicted", company: str = "company", model: str = "model",
                year: str = "year", kms: str = "kms_driven", fuel: str = "fuel_type") -> DataFrame:
        """Add ``out = exp(intercept + coefficients . features) - 1``; encodings are dropped again."""
        enc = self.encode(df, company, model)
        return enc.withColumn(out, features.from_log(self.linear(year, kms, fuel))) \
                  .drop("company_encoded", "model_encoded")


def fit_price_model(train: DataFrame, smoothing: float = params.SMOOTHING,
                    company: str = "company", model: str = "model", fuel: str = "fuel_type",
                    target: str = "Price", year: str = "year", kms: str = "kms_driven") -> PriceModel:
    """Fit encoders and vocabulary, then least squares on ``log1p(target)``.

    Two passes over the training rows: the grouping-sets pass of the
    encoders (which also sums the dense features, giving the centring
    shifts), and one moment aggregate grouped by fuel type.
    """
    label = features.log_target(F.col(target))
    extra = {"year": F.col(year).cast("double"), "kms": F.col(kms).cast("double"), "label": label}
    encoders, vocabulary, rows, gm, sums = encoding.fit_encoders(
        train, [company, model], fuel, target, smoothing, extra_sums=extra)
    pm = PriceModel(vocabulary, encoders[company], encoders[model], regression.LinearFit(0.0, (), 0, None), rows)
    enc = pm.encode(train, company, model)
    dense = ["_x0", "_x1", "_x2", "_x3", "_y"]
    design = enc.select(F.col(year).cast("double").alias("_x0"), F.col(kms).cast("double").alias("_x1"),
                        F.col("company_encoded").alias("_x2"), F.col("model_encoded").alias("_x3"),
                        label.alias("_y"), F.col(fuel).alias("_fuel"))
    if rows:
        shifts = [sums["year"] / rows, sums["kms"] / rows, gm, gm, sums["label"] / rows]
    else:
        shifts = [0.0] * 5
    groups = regression.level_sums(design, dense, shifts, "_fuel")
    pm.fit = fit_from_level_sums(groups, shifts, vocabulary)
    return pm


def fit_from_level_sums(groups: list, shifts: Sequence[float], vocabulary: Sequence[str]) -> regression.LinearFit:
    """Least squares from the sums of the four dense features and the label for each fuel type."""
    fit = regression.fit_within_levels(groups, len(shifts), shifts, vocabulary)
    if fit is not None:
        return fit
    n, mean, cov = regression.moments_with_levels(groups, len(shifts), shifts, vocabulary)
    # Reorder [dense features, label, indicators] to [features..., label].
    k, v = 4, len(vocabulary)
    order = list(range(k)) + list(range(k + 1, k + 1 + v)) + [k]
    mean, cov = mean[order], cov[np.ix_(order, order)]
    return regression.fit_from_moments(n, mean, cov, list(range(k, k + v)))
