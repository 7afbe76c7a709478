"""Exact positions, medians and percentiles without sorting a group in one task.

Rows are dealt to partitions by ranges of the sort columns, so a large group
spreads over many tasks, and sorted there.  The counts of each partition give
the number of rows before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from autovalue import params
from autovalue.workspace import stored


def small_or_plain(df: DataFrame, most: int = params.BROADCAST_MAX_ROWS) -> DataFrame:
    """The table with a broadcast hint if it has at most ``most`` rows."""
    return F.broadcast(df) if df.count() <= most else df


def ranked(rows: DataFrame, order: Sequence[Column], groups: Sequence[str] = ()) -> DataFrame:
    """Add ``rank``, a row's place in its group from 0, and ``size``, the group's number of rows.

    ``groups`` names columns without nulls; without any, all rows are one group.
    Rows that tie in all of ``order`` get places in any order.
    """
    keys = [*(F.col(g).asc() for g in groups), *order]
    placed = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                    .withColumn("_place", F.monotonically_increasing_id()), "sorted")
    # The upper bits of a place are its partition.
    placed = placed.withColumn("_part", F.shiftright("_place", 33))
    parts = placed.groupBy("_part", *groups).agg(F.min("_place").alias("_first"), F.count("*").alias("_rows"))
    whole = Window.partitionBy(*(groups or [F.lit(0)]))
    before = F.sum("_rows").over(whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    parts = stored(parts.select("_part", *groups, (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"),
                                F.sum("_rows").over(whole).alias("size")), "parts")
    return placed.join(small_or_plain(parts), ["_part", *groups]).select(
        *rows.columns, (F.col("_place") + F.col("_shift")).alias("rank"), "size")


def percentiles(rows: DataFrame, value: str, fractions: dict[str, float], groups: Sequence[str] = ()) -> DataFrame:
    """Exact percentiles of ``value``, interpolated between neighbours, and ``size`` for every group.

    ``fractions`` names a result column for each fraction; 0.5 gives the
    median.  At most two rows a group and fraction are gathered.
    """
    placed = ranked(rows.select(*groups, value), [F.col(value).asc()], groups)
    columns, near = [], F.lit(False)
    for name, fraction in fractions.items():
        at = F.lit(fraction) * (F.col("size") - 1)
        weight = F.greatest(1 - F.abs(F.col("rank") - at), F.lit(0.0))
        near = near | (weight > 0)
        columns.append(F.sum(weight * F.col(value)).alias(name))
    return placed.filter(near).groupBy(*groups, "size").agg(*columns)
