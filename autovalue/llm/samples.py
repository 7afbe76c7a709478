"""Bounded samples of labelled rows for fitting models on the Spark driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autovalue.operators.ranking import small_or_plain

STEPS = 1 << 30


def fold(doc_id: str, folds: int) -> Column:
    """CRC-32 of the id's text modulo ``folds``: a split that every run repeats."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def bounded_sample(rows: DataFrame, key: str, most: int, label: str | None = None) -> DataFrame:
    """About ``most`` rows, or all if there are fewer, picked by a hash of the key.

    With a ``label`` column the bound holds for each of its values.
    """
    drawn = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(STEPS))
    if label is None:
        n = rows.count()
        return rows if n <= most else rows.filter(drawn < int(STEPS * most / n))
    share = rows.groupBy(F.col(label).alias("_label")).agg((F.lit(float(STEPS * most)) / F.count("*")).alias("_most"))
    return rows.join(small_or_plain(share), F.col(label) == F.col("_label")).filter(drawn < F.col("_most")).drop("_label", "_most")
