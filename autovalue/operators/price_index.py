"""A price index from like cars, whatever the mix of cars on offer.

Log prices are split by least squares into an effect of the period and one of
the group of like cars.  The groups' effects are eliminated group by group,
which leaves a system with one unknown for each period; Spark adds it up from
the counts and sums of every group and period, and the driver solves it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def period_system(cells: DataFrame, groups: Sequence[str], periods: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Matrix and right side of the periods' effects; ``cells`` has period, n and total for each group.

    A group gathers one row for each of its periods.
    """
    index = {p: i for i, p in enumerate(periods)}

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system = np.zeros((len(index), len(index) + 1))
        for batch in batches:
            for cell in batch.column("cells").to_pylist():
                at = [index[c["period"]] for c in cell]
                n, total = (np.array([c[k] for c in cell], float) for k in ("n", "total"))
                system[np.ix_(at, at)] += np.diag(n) - np.outer(n, n) / n.sum()
                system[at, -1] += total - n * total.sum() / n.sum()
        row, column = np.nonzero(system)
        yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(column), pa.array(system[row, column])], ["row", "col", "value"])

    held = cells.groupBy(*groups).agg(F.collect_list(F.struct("period", "n", "total")).alias("cells")).select("cells")
    system = np.zeros((len(periods), len(periods) + 1))
    for r in held.mapInArrow(build, "row long, col long, value double").groupBy("row", "col").agg(F.sum("value").alias("value")).collect():
        system[r["row"], r["col"]] = r["value"]
    return system[:, :-1], system[:, -1]


def linked_to_first(matrix: np.ndarray) -> np.ndarray:
    """Numbers of the periods that a chain of like cars links to the first."""
    found = np.zeros(len(matrix), bool)
    found[:1] = True
    while True:
        more = found | (matrix[:, found] < -1e-12).any(axis=1)
        if (more == found).all():
            return np.flatnonzero(found)
        found = more


def price_index(ads: DataFrame, period: str, groups: Sequence[str], price: str = "Price") -> DataFrame:
    """``period``, ``ads`` and ``price_index``, 100 in the first period; null where nothing links a period to it."""
    label = F.log1p(F.col(price).cast("double"))
    cells = ads.groupBy(*groups, F.col(period).cast("long").alias("period")).agg(F.count("*").alias("n"), F.sum(label).alias("total"))
    cells = cells.checkpoint()
    counts = dict(sorted(tuple(r) for r in cells.groupBy("period").agg(F.sum("n")).collect()))
    rows = []
    if counts:
        matrix, right = period_system(cells, groups, [*counts])
        linked, effect = linked_to_first(matrix), np.full(len(counts), np.nan)
        effect[0], rest = 0.0, linked[1:]
        if len(rest):
            effect[rest] = np.linalg.solve(matrix[np.ix_(rest, rest)], right[rest])
        rows = [(p, n, None if np.isnan(e) else float(100 * np.exp(e))) for (p, n), e in zip(counts.items(), effect)]
    return ads.sparkSession.createDataFrame(rows, f"{period} long, ads long, price_index double")
