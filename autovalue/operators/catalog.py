"""The company-to-models catalog: options per company, derivation from listings, gaps and lookups.

The catalog document is small and does not grow with the listings; joins
against it are broadcast after checking its size.  Listing-side work
(distinct pairs per company) is a two-level aggregate, so a dominant company
is de-duplicated map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autovalue import params

CATALOG_TYPE = "map<string,array<string>>"


def _size_checked(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.count() <= params.BROADCAST_MAX_ROWS else df


def catalog_options(catalog: DataFrame, body: str = "body") -> DataFrame:
    """One row per company key: its model array in document order and its 1-based sorted position."""
    doc = catalog.select(F.from_json(F.col(body), CATALOG_TYPE).alias("_m"))
    keyed = doc.select(F.array_sort(F.map_keys("_m")).alias("_sorted"), F.explode("_m").alias("company", "models"))
    return keyed.select("company", "models",
                        F.array_position("_sorted", F.col("company")).cast("int").alias("position"))


def catalog_pairs(catalog: DataFrame, body: str = "body") -> DataFrame:
    """One row per listed model: company, its 1-based place in the company's array, model."""
    doc = catalog.select(F.explode(F.from_json(F.col(body), CATALOG_TYPE)).alias("company", "_models"))
    return doc.select("company", F.posexplode("_models").alias("_pos", "model")).select(
        "company", (F.col("_pos") + 1).cast("int").alias("position"), "model")


def catalog_from_listings(clean: DataFrame) -> DataFrame:
    """Each non-null company with its distinct non-null models in code-point order."""
    pairs = clean.filter(F.col("company").isNotNull()).select("company", "model").distinct()
    return pairs.groupBy("company").agg(F.array_sort(F.collect_list("model")).alias("models"))


def catalog_gaps(catalog_rows: DataFrame, clean: DataFrame) -> DataFrame:
    """Distinct (company, model) pairs found on exactly one side, with that side's name."""
    shipped = catalog_rows.select("company", "model", F.lit(1).alias("_cat"), F.lit(0).alias("_lst"))
    listed = clean.filter(F.col("company").isNotNull()).select("company", "model", F.lit(0).alias("_cat"), F.lit(1).alias("_lst"))
    sides = shipped.unionByName(listed).groupBy("company", "model").agg(
        F.max("_cat").alias("_c"), F.max("_lst").alias("_l"), F.count("model").alias("_named"))
    # Null models go by a count: a filter on the key itself would be pushed below the grouping
    # and derive each ad's model a second time.
    return sides.filter((F.col("_c") != F.col("_l")) & (F.col("_named") > 0)).select(
        "company", "model", F.when(F.col("_c") == 1, "catalog_only").otherwise("listings_only").alias("side"))


def request_model_options(requests: DataFrame, options: DataFrame) -> DataFrame:
    """Each request with the catalog models of its exactly equal company, or an empty array."""
    lk = _size_checked(options.select(F.col("company").alias("_key"), F.col("models").alias("_models")))
    joined = requests.join(lk, requests["company"] == lk["_key"], "left")
    return joined.select("request_id", "company",
                         F.coalesce(F.col("_models"), F.array().cast("array<string>")).alias("models"))


def request_catalog_check(requests: DataFrame, catalog_rows: DataFrame) -> DataFrame:
    """Each request with whether its exact (company, model) pair is offered by the catalog."""
    pairs = _size_checked(catalog_rows.select(F.col("company").alias("_c"), F.col("model").alias("_m"))
                          .distinct().withColumn("_hit", F.lit(True)))
    joined = requests.join(pairs, (requests["company"] == pairs["_c"]) & (requests["model"] == pairs["_m"]), "left")
    return joined.select("request_id", "company", "model",
                         F.coalesce(F.col("_hit"), F.lit(False)).alias("in_catalog"))
