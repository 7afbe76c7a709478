"""Multiset comparison of clean listings with an independently cleaned copy.

Both sides are tagged and unioned, then one grouped aggregate counts every
(company, year, Price, kms_driven) tuple on each side.  Equal to
``exceptAll`` in both directions, in a single shuffle whose map-side partial
aggregation collapses repeated tuples.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPARED = ("company", "year", "Price", "kms_driven")
_TYPES = {"company": "string", "year": "int", "Price": "bigint", "kms_driven": "bigint"}


def tuple_counts(clean: DataFrame, golden: DataFrame, columns: Sequence[str] = COMPARED) -> DataFrame:
    """Per distinct tuple: ``clean_count`` and ``golden_count`` (nulls group with nulls)."""
    def side(df, c, g):
        return df.select(*[F.col(x).cast(_TYPES.get(x, "string")).alias(x) for x in columns],
                         F.lit(c).alias("_c"), F.lit(g).alias("_g"))
    both = side(clean, 1, 0).unionByName(side(golden, 0, 1))
    return both.groupBy(*columns).agg(F.sum("_c").cast("bigint").alias("clean_count"),
                                      F.sum("_g").cast("bigint").alias("golden_count"))


def golden_differences(clean: DataFrame, golden: DataFrame, columns: Sequence[str] = COMPARED) -> DataFrame:
    counts = tuple_counts(clean, golden, columns)
    return counts.filter(F.col("clean_count") != F.col("golden_count"))


def reconcile(clean: DataFrame, golden: DataFrame, columns: Sequence[str] = COMPARED) -> DataFrame:
    """One row: match, clean_rows, golden_rows, differing_tuples."""
    counts = tuple_counts(clean, golden, columns)
    summary = counts.agg(
        F.coalesce(F.sum("clean_count"), F.lit(0)).cast("bigint").alias("clean_rows"),
        F.coalesce(F.sum("golden_count"), F.lit(0)).cast("bigint").alias("golden_rows"),
        F.count_if(F.col("clean_count") != F.col("golden_count")).cast("bigint").alias("differing_tuples"))
    match = (F.col("clean_rows") == F.col("golden_rows")) & (F.col("differing_tuples") == 0)
    return summary.select(match.alias("match"), "clean_rows", "golden_rows", "differing_tuples")
