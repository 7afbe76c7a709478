"""Many price models, each fitted on its own parts of the rows, from one pass over them.

Rows belong to parts, such as quarters or folds.  Everything that a fit needs
(encodings, vocabulary and least squares) follows from sums for each company,
model, fuel type and part.  These sums are taken once; each model adds up
those of its own parts, so no fit reads the rows again and hot companies
shrink to a few rows before any shuffle.

The encodings are constant within such a group, so their products with the
other features are products of sums.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autovalue.operators import encoding, features
from autovalue.operators.model import fit_from_level_sums
from autovalue.operators.ranking import small_or_plain
from autovalue.workspace import stored

CATEGORY = ("company", "model")
DENSE = {"0": "year", "1": "kms_driven", "4": "label"}      # positions among the fit's dense columns


@dataclass(frozen=True)
class Plan:
    """One model to fit: its number, the parts that train it and its smoothing weight."""

    fit: int
    parts: Sequence[int]
    smoothing: float


@dataclass
class Refits:
    """Fitted models by number: their terms and both lookups."""

    terms: DataFrame              # fit, global_mean, training_rows, slopes, fuels
    lookups: dict[str, DataFrame]  # company and model: fit, category, encoded

    def predict(self, rows: DataFrame, out: str = "predicted") -> DataFrame:
        """Price each row by the model that its column ``fit`` names; rows without such a model go."""
        rows = rows.join(F.broadcast(self.terms), "fit")
        for column, lookup in self.lookups.items():
            rows = rows.join(lookup.withColumnsRenamed({"category": column, "encoded": f"{column}_encoded"}), ["fit", column], "left")
        dense = [F.col("year").cast("double"), F.col("kms_driven").cast("double"),
                 *(F.coalesce(f"{c}_encoded", "global_mean") for c in CATEGORY)]
        linear = F.get("slopes", F.lit(0)) + F.coalesce(F.try_element_at("fuels", "fuel_type"), F.lit(0.0))
        for i, x in enumerate(dense):
            linear = linear + F.get("slopes", F.lit(i + 1)) * x
        return rows.withColumn(out, features.from_log(linear)).drop(*self.terms.drop("fit", "training_rows").columns,
                                                                    *(f"{c}_encoded" for c in self.lookups))


def part_sums(rows: DataFrame, part: str, shifts: dict[str, float]) -> DataFrame:
    """Counts, prices and shifted sums of year, distance and log price, and of their products, for each group and part."""
    values = {"0": F.col("year"), "1": F.col("kms_driven"), "4": features.log_target(F.col("Price"))}
    z = {k: v - F.lit(shifts[k]) for k, v in values.items()}
    return rows.groupBy(*CATEGORY, "fuel_type", F.col(part).alias("part")).agg(
        F.count("*").alias("n"), F.sum(F.col("Price").cast("decimal(38,0)")).alias("total"),
        *[F.sum(v).alias(f"s{k}") for k, v in z.items()],
        *[F.sum(z[i] * z[j]).alias(f"p{i}_{j}") for i in z for j in z if i <= j])


def refit(rows: DataFrame, part: str, plans: Sequence[Plan]) -> Refits:
    """Fit all planned models on clean rows whose column ``part`` holds whole numbers.

    Plans without any training row give no model.
    """
    spark = rows.sparkSession
    means = rows.agg(F.avg("year"), F.avg("kms_driven"), F.avg(features.log_target(F.col("Price")))).first()
    shifts = dict(zip(DENSE, (float(m or 0) for m in means)))
    sums = stored(part_sums(rows, part, shifts), "part-sums")
    uses = spark.createDataFrame([(p.fit, k, float(p.smoothing)) for p in plans for k in p.parts], "fit int, part long, smoothing double")
    adds = [c for c in sums.columns if c not in (*CATEGORY, "fuel_type", "part")]
    cells = stored(sums.join(F.broadcast(uses), "part").groupBy("fit", "smoothing", *CATEGORY, "fuel_type").agg(
        *[F.sum(c).alias(c) for c in adds]), "fit-sums")
    global_mean = (F.sum("total").cast("double") / F.sum("n")).alias("global_mean")
    overall = F.broadcast(stored(cells.groupBy("fit").agg(global_mean, F.sum("n").alias("training_rows")), "overall"))

    lookups = {}
    for column in CATEGORY:
        mean = F.col("total").cast("double") / F.col("n")
        seen = cells.filter(F.col(column).isNotNull()).groupBy("fit", "smoothing", F.col(column).alias("category")).agg(
            F.sum("n").alias("n"), F.sum("total").alias("total")).join(overall, "fit")
        lookups[column] = small_or_plain(stored(seen.select("fit", "category", encoding.smoothed(
            F.col("n"), mean, F.col("global_mean"), F.col("smoothing")).alias("encoded")), column + "-encodings"))
        cells = cells.join(lookups[column].withColumnRenamed("category", column), ["fit", column], "left").withColumnRenamed(
            "encoded", f"_{column}")
    levels = defaultdict(list)
    for row in level_sums(cells.join(overall, "fit")).collect():
        levels[row["fit"]].append(row)
    terms = []
    for fit, groups in levels.items():
        vocabulary = sorted(g["_level"] for g in groups if g["_level"] is not None)
        found = fit_from_level_sums(groups, [shifts["0"], shifts["1"], groups[0]["mean"], groups[0]["mean"], shifts["4"]], vocabulary)
        slopes = [found.intercept, *found.coefficients[:4]]
        terms.append((fit, [float(s) for s in slopes], dict(zip(vocabulary, map(float, found.coefficients[4:])))))
    solved = spark.createDataFrame(terms, "fit int, slopes array<double>, fuels map<string,double>")
    return Refits(stored(solved.join(overall, "fit"), "terms"), lookups)


def level_sums(cells: DataFrame) -> DataFrame:
    """The sums of each model and fuel type that least squares needs, encodings shifted by the global mean."""
    shifted = {str(i + 2): F.coalesce(F.col(f"_{c}") - F.col("global_mean"), F.lit(0.0)) for i, c in enumerate(CATEGORY)}

    def product(i: str, j: str) -> Column:
        if i in shifted and j in shifted:
            return F.col("n") * shifted[i] * shifted[j]
        if i in shifted or j in shifted:
            return shifted.get(i, F.lit(1.0)) * shifted.get(j, F.lit(1.0)) * F.col(f"s{j if i in shifted else i}")
        return F.col(f"p{i}_{j}")

    columns = [str(i) for i in range(5)]
    return cells.groupBy("fit", F.col("fuel_type").alias("_level")).agg(
        F.max("global_mean").alias("mean"), F.sum("n").alias("n"),
        *[F.sum(F.col("n") * shifted[i] if i in shifted else F.col(f"s{i}")).alias(f"s{i}") for i in columns],
        *[F.sum(product(i, j)).alias(f"p{i}_{j}") for i in columns for j in columns if i <= j])
