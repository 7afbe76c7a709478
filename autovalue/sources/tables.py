"""Input tables of the marketplace data, read from Parquet with fixed schemas."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LISTINGS_SCHEMA = T.StructType([
    T.StructField("listing_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("year", T.StringType()),
    T.StructField("Price", T.StringType()),
    T.StructField("kms_driven", T.StringType()),
    T.StructField("fuel_type", T.StringType()),
    T.StructField("posted_at", T.TimestampType()),
])

VENDOR_SCHEMA = T.StructType([
    T.StructField("vendor_row", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("Price", T.LongType()),
    T.StructField("kms_driven", T.LongType()),
    T.StructField("fuel_type", T.StringType()),
])

REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("company", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("kms_driven", T.LongType()),
    T.StructField("fuel_type", T.StringType()),
])

CATALOG_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_source_path(tables_dir: str, name: str) -> str:
    """A path a file stream source accepts for ``<name>.parquet``, whether a file or a folder.

    The streaming file source needs a folder or a glob pattern.  ``[x]`` on
    the first letter is a glob that matches exactly the same name, so a
    single-file table and a folder of part files both work.
    """
    return f"{tables_dir.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its own schema."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "car_listings")


def read_vendor_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "vendor_listings")


def find_vendor_listings(spark: SparkSession, tables_dir: str) -> DataFrame | None:
    """The vendor's copy, or None where the folder has none: training then skips the reconciliation."""
    try:
        return read_vendor_listings(spark, tables_dir)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price requests with the fixed request schema (no schema inference)."""
    return spark.read.schema(REQUESTS_SCHEMA).parquet(table_path(tables_dir, "price_requests"))


def read_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_catalog")
