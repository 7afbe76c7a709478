"""Cleaning, audit, reconciliation and profiling jobs over raw listings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autovalue import params
from autovalue.operators import cleaning, features, profiling, reconcile, split
from autovalue.sources.tables import read_listings, read_vendor_listings
from autovalue.workspace import Workspace


def prepared_rows(raw: DataFrame, strict: bool = True) -> DataFrame:
    """Clean rows with the derived ``model`` column, computed lazily (one narrow stage)."""
    return features.extract_model(cleaning.clean_listings(raw, strict=strict))


@dataclass
class Prepared:
    clean: DataFrame          # the written clean table, read back
    audit: DataFrame          # the written audit, read back
    rows_in: int
    rows_kept: int
    split: split.HashSplit | None = None


def run_prepare(spark: SparkSession, raw: DataFrame, out_dir: str, strict: bool = True,
                split_fraction: float | None = None, split_seed: int = params.SPLIT_SEED) -> Prepared:
    """Clean ``raw``, write the clean rows (with ``model``) and the drop audit under ``out_dir``.

    The audit aggregate runs first: it reads only the rule columns and, in
    strict mode, fails on a junk price before any output is touched, so a
    failing run writes nothing.  The clean table is then written once and
    read back, which cuts the lineage for everything downstream.  With
    ``split_fraction`` the hold-out split is fitted on the clean rows first
    (from their ids alone) and the table is written partitioned by
    ``is_test``, so training and evaluation each read only their own files
    and the clean rows are still written a single time.
    """
    cleaning.require_columns(raw)
    reasons = params.STRICT_REASONS if strict else params.DROP_MODE_REASONS
    tagged = cleaning.tag_listings(raw, strict=strict)
    audit_rows = cleaning.drop_audit(tagged, reasons).collect()
    clean = features.extract_model(cleaning.typed_clean(tagged))
    fitted_split = None
    if split_fraction is None:
        clean.write.mode("overwrite").parquet(out_dir + "/clean_listings")
    else:
        fitted_split = split.fit_hash_split(clean, "listing_id", split_fraction, split_seed,
                                            chosen=lambda ids: cleaning.clean_listings(raw.filter(ids), strict=strict))
        fitted_split.flag(clean).write.mode("overwrite").partitionBy("is_test").parquet(out_dir + "/clean_listings")
    audit_schema = "step int, reason string, rows_dropped bigint, rows_in bigint, rows_kept bigint"
    spark.createDataFrame([tuple(r) for r in audit_rows], audit_schema).coalesce(1) \
        .write.mode("overwrite").parquet(out_dir + "/drop_audit")
    rows_in = audit_rows[0]["rows_in"] if audit_rows else 0
    rows_kept = audit_rows[0]["rows_kept"] if audit_rows else 0
    table = spark.read.parquet(out_dir + "/clean_listings")
    if fitted_split is not None:
        table = table.withColumn("is_test", F.col("is_test").cast("boolean"))
    return Prepared(table, spark.read.parquet(out_dir + "/drop_audit"), rows_in, rows_kept, fitted_split)


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_listings(spark, tables_dir)


def null_na_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw listings with the reader's NA words nulled in the six text columns."""
    return cleaning.null_na_tokens(_raw(spark, tables_dir))


def require_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(column, present)`` for the six required columns, from the schema alone."""
    df = _raw(spark, tables_dir)
    return spark.createDataFrame(cleaning.column_presence(df.columns), "column string, present boolean")


def clean_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_year(cleaning.null_na_tokens(_raw(spark, tables_dir)))


def clean_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_price(clean_year(spark, tables_dir), strict=True)


def clean_kms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_kms(clean_price(spark, tables_dir))


def drop_missing_fuel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.drop_missing_fuel(clean_kms(spark, tables_dir))


def truncate_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.truncate_name(drop_missing_fuel(spark, tables_dir))


def drop_rare_fuel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.drop_rare_fuel(truncate_name(spark, tables_dir))


def clean_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rules in order, strict price mode."""
    return cleaning.clean_listings(_raw(spark, tables_dir), strict=True)


def drop_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-rule drop counts of strict cleaning, in rule order."""
    tagged = cleaning.tag_listings(_raw(spark, tables_dir), strict=True)
    return cleaning.drop_audit(tagged, params.STRICT_REASONS)


def clean_listings_drop_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop-mode cleaning: writes clean rows and the six-rule audit, returns the audit."""
    ws = Workspace(spark, tables_dir)
    return run_prepare(spark, read_listings(spark, tables_dir), ws.path("drop_mode"), strict=False).audit


def listing_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of dropped rows with their first failing rule; written, then read back."""
    ws = Workspace(spark, tables_dir)
    out = ws.path("listing_rejects")
    cleaning.rejected_listings(_raw(spark, tables_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def extract_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = cleaning.clean_listings(_raw(spark, tables_dir), strict=True)
    return features.extract_model(clean).select("listing_id", "name", "company", "model")


def prepare_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean and enrich raw ads, write them and their audit; returns the written clean rows."""
    ws = Workspace(spark, tables_dir)
    return run_prepare(spark, read_listings(spark, tables_dir), ws.path("prepared"), strict=True).clean


def reconcile_golden(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = cleaning.clean_listings(_raw(spark, tables_dir), strict=True)
    return reconcile.reconcile(clean, read_vendor_listings(spark, tables_dir))


def golden_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = cleaning.clean_listings(_raw(spark, tables_dir), strict=True)
    return reconcile.golden_differences(clean, read_vendor_listings(spark, tables_dir))


def listing_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.cardinality(prepared_rows(_raw(spark, tables_dir)))


def approx_listing_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.approx_cardinality(prepared_rows(_raw(spark, tables_dir)))


def price_skewness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.price_skewness(prepared_rows(_raw(spark, tables_dir)))


def brand_price_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.brand_price_summary(prepared_rows(_raw(spark, tables_dir)))




def duplicate_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw ads that the scrape holds more than once, with their copy counts."""
    return profiling.duplicate_listings(read_listings(spark, tables_dir))


def price_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean clean asking price per company and car age, the depreciation behind the year coefficient."""
    return profiling.price_by_age(prepared_rows(_raw(spark, tables_dir)))


def late_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw ads posted more than a day before an ad scraped earlier, with the lag."""
    return profiling.late_listings(read_listings(spark, tables_dir))
