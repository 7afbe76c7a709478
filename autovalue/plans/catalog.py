"""Catalog jobs: options per company, the catalog derived from listings, gaps and request checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from autovalue.operators import catalog
from autovalue.plans.listings import prepared_rows
from autovalue.sources.tables import read_catalog, read_listings, read_requests
from autovalue.workspace import Workspace


def scan_catalog_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.catalog_pairs(read_catalog(spark, tables_dir))


def catalog_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.catalog_options(read_catalog(spark, tables_dir))


def catalog_from_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company-to-models catalog of all clean listings; written as a table, then read back."""
    ws = Workspace(spark, tables_dir)
    out = ws.path("catalog_from_listings")
    catalog.catalog_from_listings(prepared_rows(read_listings(spark, tables_dir))).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def catalog_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = catalog.catalog_pairs(read_catalog(spark, tables_dir))
    return catalog.catalog_gaps(rows, prepared_rows(read_listings(spark, tables_dir)))


def request_model_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    options = catalog.catalog_options(read_catalog(spark, tables_dir))
    return catalog.request_model_options(read_requests(spark, tables_dir), options)


def request_catalog_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = catalog.catalog_pairs(read_catalog(spark, tables_dir))
    return catalog.request_catalog_check(read_requests(spark, tables_dir), rows)
