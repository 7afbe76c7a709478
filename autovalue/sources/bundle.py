"""Saving and loading the fitted price model as a folder of Parquet tables.

Every save writes a new folder, named by the bundle's id, and then adds one
row to the list of bundles:

- ``<id>/lookups``: one row per encoded category, ``(bundle_id, encoder, category, n, mean_price, encoded)``;
- ``<id>/terms``: intercept, coefficients with their feature names, and the vocabulary, by position;
- ``manifest``: one row per save with the id, its time, global mean, smoothing, the part sizes and
  the folder of the split clean rows the model was fitted on.

The newest row of the manifest names the current bundle.  Earlier parts stay,
so a loaded model or a running stream keeps scoring through a retrain, and an
interrupted save leaves the last bundle in use.  All I/O goes through Spark,
so the folder can live on any cluster file system.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autovalue.errors import BundleCorruptError, BundleNotFoundError
from autovalue.operators.encoding import TargetEncoding
from autovalue.operators.model import PriceModel
from autovalue.operators.regression import LinearFit

FORMAT = "autovalue-price-bundle/1"

TERMS_SCHEMA = "bundle_id string, kind string, position int, name string, value double"
MANIFEST_SCHEMA = ("bundle_id string, format string, global_mean double, smoothing double, training_rows bigint, "
                   "n_terms int, n_company bigint, n_model bigint, train_r2 double, split_table string, saved_at bigint")


def save_bundle(spark: SparkSession, model: PriceModel, path: str) -> str:
    """Write ``model`` to ``path``, as the current bundle there; returns the new bundle id."""
    bundle_id = uuid.uuid4().hex
    lookups = None
    for name, enc in (("company", model.company), ("model", model.model)):
        part = enc.lookup.select(F.lit(bundle_id).alias("bundle_id"), F.lit(name).alias("encoder"),
                                 "category", "n", "mean_price", "encoded")
        lookups = part if lookups is None else lookups.unionByName(part)
    lookups.write.parquet(f"{path}/{bundle_id}/lookups")

    terms = [(bundle_id, "intercept", 0, "intercept", float(model.fit.intercept))]
    terms += [(bundle_id, "coefficient", i + 1, n, float(c))
              for i, (n, c) in enumerate(zip(model.feature_names, model.fit.coefficients))]
    terms += [(bundle_id, "vocabulary", i + 1, v, None) for i, v in enumerate(model.vocabulary)]
    spark.createDataFrame(terms, TERMS_SCHEMA).coalesce(1).write.parquet(f"{path}/{bundle_id}/terms")

    manifest = [(bundle_id, FORMAT, float(model.global_mean), float(model.company.smoothing),
                 int(model.training_rows), len(terms), int(model.company.size), int(model.model.size),
                 model.fit.r2, model.split_table, time.time_ns())]
    spark.createDataFrame(manifest, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(path + "/manifest")
    return bundle_id


def _not_found(e: Exception) -> bool:
    cond = getattr(e, "getCondition", None) or getattr(e, "getErrorClass", None)
    try:
        return (cond() or "") == "PATH_NOT_FOUND"
    except Exception:
        return "PATH_NOT_FOUND" in str(e)


def load_bundle(spark: SparkSession, path: str) -> PriceModel:
    """Restore a saved bundle.

    Raises ``BundleNotFoundError`` when ``path`` holds no bundle, and
    ``BundleCorruptError`` when one is there but unreadable or inconsistent.
    """
    try:
        rows = spark.read.schema(MANIFEST_SCHEMA).parquet(path + "/manifest").orderBy(F.desc("saved_at")).limit(1).collect()
    except AnalysisException as e:
        if _not_found(e):
            raise BundleNotFoundError(f"no model bundle at {path}") from e
        raise BundleCorruptError(f"unreadable bundle manifest at {path}: {e}") from e
    except Exception as e:
        raise BundleCorruptError(f"unreadable bundle manifest at {path}: {e}") from e
    try:
        if len(rows) != 1 or rows[0]["format"] != FORMAT:
            raise BundleCorruptError(f"bad bundle manifest at {path}")
        man = rows[0]
        bid = man["bundle_id"]
        terms = spark.read.parquet(f"{path}/{bid}/terms").collect()
        lookups = spark.read.parquet(f"{path}/{bid}/lookups")
        parts = lookups.groupBy("encoder", (F.col("bundle_id") == bid).alias("ours")).count().collect()
        sizes = {r["encoder"]: r["count"] for r in parts if r["ours"]}
        foreign = sum(r["count"] for r in parts if not r["ours"])
    except BundleCorruptError:
        raise
    except Exception as e:
        raise BundleCorruptError(f"damaged model bundle at {path}: {e}") from e
    if (len(terms) != man["n_terms"] or any(t["bundle_id"] != bid for t in terms) or foreign
            or sizes.get("company", 0) != man["n_company"] or sizes.get("model", 0) != man["n_model"]):
        raise BundleCorruptError(f"inconsistent model bundle at {path}")

    by_kind: dict[str, list] = {}
    for t in terms:
        by_kind.setdefault(t["kind"], []).append(t)
    intercept = by_kind["intercept"][0]["value"]
    coefficients = tuple(t["value"] for t in sorted(by_kind.get("coefficient", []), key=lambda t: t["position"]))
    vocabulary = [t["name"] for t in sorted(by_kind.get("vocabulary", []), key=lambda t: t["position"])]

    def encoder(name: str, size: int) -> TargetEncoding:
        lk: DataFrame = lookups.filter(F.col("encoder") == name).select("category", "n", "mean_price", "encoded")
        return TargetEncoding(name, man["smoothing"], man["global_mean"], lk, size)

    return PriceModel(vocabulary, encoder("company", man["n_company"]), encoder("model", man["n_model"]),
                      LinearFit(intercept, coefficients, man["training_rows"], man["train_r2"]),
                      man["training_rows"], man["split_table"])
