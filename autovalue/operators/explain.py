"""How far each feature moves an estimate from the average car's price."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autovalue.operators import features
from autovalue.operators.model import PriceModel

FACTORS = ("year_factor", "kms_factor", "company_factor", "model_factor")


@dataclass(frozen=True)
class AverageCar:
    """Mean of the dense features, and of the fuel indicators' total effect, over the training rows."""

    dense: tuple[float, ...]
    fuel: float


def average_car(model: PriceModel, train: DataFrame) -> AverageCar:
    """One aggregate by fuel type; repeated rows count each time."""
    encoded = model.encode(train)
    groups = encoded.groupBy("fuel_type").agg(F.count("*").alias("n"), F.array(*[F.sum(c) for c in model.dense_columns()]).alias("sums")).collect()
    rows, own = sum(g["n"] for g in groups), dict(zip(model.vocabulary, model.fit.coefficients[4:]))
    return AverageCar(tuple(sum(g["sums"][i] for g in groups) / rows for i in range(4)),
                      sum(own.get(g["fuel_type"], 0.0) * g["n"] for g in groups) / rows)


def breakdown(scored: DataFrame, model: PriceModel, average: AverageCar) -> DataFrame:
    """The average price and five factors of each scored request that has a price.

    ``1 + average_price`` times the factors is ``1 + price``.
    """
    encoded, slopes = model.encode(scored.filter("price is not null")), model.fit.coefficients[:4]
    start = model.fit.intercept + sum(c * m for c, m in zip(slopes, average.dense)) + average.fuel
    moves = [F.exp(F.lit(c) * (x - F.lit(m))).alias(name)
             for name, c, x, m in zip(FACTORS, slopes, model.dense_columns(), average.dense)]
    rest = model.linear() - model.fit.linear(model.dense_columns())
    return encoded.select("request_id", "price", features.from_log(F.lit(start)).alias("average_price"), *moves,
                          F.exp(rest - F.lit(average.fuel)).alias("fuel_factor"))
