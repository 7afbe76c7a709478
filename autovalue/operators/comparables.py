"""Asking prices of the ads comparable to each requested car.

An ad is comparable if company, model and fuel type are equal and year and
distance are close.  Ads and requests meet in cells: one car of one year in one
band of distances.  Each ad goes to the cells of the neighbouring years and
bands, so a request finds all it needs in its own cell, and cells that nobody
asks for are left out.

Pairs of ads and requests are never listed.  A cell's ads lie in order of
distance, so a request is a slice of them, and the lowest, median and highest
price of all slices are found together, bit by bit of the prices' ranks.  The
work grows with the ads plus the requests, however popular a car is.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autovalue.operators.ranking import small_or_plain
from autovalue.workspace import stored

YEARS = 1
KMS = 10_000
TASK_ROWS = 1_000_000
CAR = ("company", "model", "fuel_type")
SUMMARY = "request_id long, comparables long, lowest_price long, median_price double, highest_price long"


def select_in_slices(values: np.ndarray, start: np.ndarray, end: np.ndarray, place: np.ndarray) -> np.ndarray:
    """The value at ``place``, from 0, in ascending order of each slice ``values[start:end]``.

    Runs over the bits of the values' ranks from the highest.  The ranks are
    kept sorted by the bits read so far, so a slice stays a slice.
    """
    known, rank = np.unique(values, return_inverse=True)
    found = np.zeros(len(place), np.int64)
    for bit in range(int(len(known)).bit_length() - 1, -1, -1):
        one = (rank >> bit) & 1 == 1
        zeros = np.concatenate([[0], np.cumsum(~one)])
        here = zeros[end] - zeros[start]
        up = place >= here
        found |= up.astype(np.int64) << bit
        place = np.where(up, place - here, place)
        start, end = (np.where(up, zeros[-1] + x - zeros[x], zeros[x]) for x in (start, end))
        rank = np.concatenate([rank[~one], rank[one]])
    return known[found]


def slices(ad_cell: np.ndarray, ad_kms: np.ndarray, cell: np.ndarray, kms: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each request's ads begin and end among ads sorted by cell and distance."""
    known = np.unique(ad_kms)
    step = len(known) + 1
    cells, code = np.unique(np.concatenate([ad_cell, cell]), return_inverse=True)
    ads = code[:len(ad_cell)] * step + np.searchsorted(known, ad_kms)
    own = code[len(ad_cell):] * step
    return (np.searchsorted(ads, own + np.searchsorted(known, kms - reach, "left")),
            np.searchsorted(ads, own + np.searchsorted(known, kms + reach, "right")))


def summarise_prices(requests: pa.Table, ads: pa.Table, reach: int) -> pa.Table:
    """Count, lowest, median and highest price of the comparable ads of every request."""
    ad_cell, ad_kms, price = (ads.column(c).to_numpy() for c in ("cell", "kms", "price"))
    order = np.lexsort((ad_kms, ad_cell))
    start, end = slices(ad_cell[order], ad_kms[order], *(requests.column(c).to_numpy() for c in ("cell", "kms")), reach)
    count = end - start
    some = count > 0
    start, end, n = start[some], end[some], count[some]
    price = price[order]
    low, left, right, high = (select_in_slices(price, start, end, at) if len(n) else np.zeros(0, np.int64)
                              for at in (0 * n, (n - 1) // 2, n // 2, n - 1))

    def spread(values: np.ndarray) -> pa.Array:
        out = np.zeros(len(count), values.dtype)
        out[some] = values
        return pa.array(out, mask=~some)

    return pa.table({"request_id": requests.column("request_id"), "comparables": pa.array(count), "lowest_price": spread(low),
                     "median_price": spread((left.astype(float) + right) / 2), "highest_price": spread(high)})


def band(kms: Column, width: int) -> Column:
    """Number of the band of distances, exact for any whole number."""
    return ((kms - F.pmod(kms, F.lit(width))) / width).cast("long")


def comparable_ads(requests: DataFrame, ads: DataFrame, years: int = YEARS, kms: int = KMS) -> DataFrame:
    """One row for each request with the number and prices of its comparable ads.

    ``ads`` should hold each ad once.  Nulls match nothing; a request without
    comparable ads has 0 of them and null prices.
    """
    cell = [*CAR, "year", "band"]
    asked = requests.select("request_id", *CAR, F.col("year").cast("long").alias("year"), F.col("kms_driven").alias("kms"),
                            band(F.col("kms_driven"), kms).alias("band"))
    cells = stored(asked.select(*cell).dropna().distinct().withColumn("cell", F.monotonically_increasing_id()), "cells")
    cells = small_or_plain(cells)
    near = ads.select(*CAR, F.col("kms_driven").alias("kms"), F.col("Price").alias("price"),
                      F.explode(F.array(*[F.col("year").cast("long") + i for i in range(-years, years + 1)])).alias("year"),
                      band(F.col("kms_driven"), kms).alias("own"))
    near = stored(near.select("*", F.explode(F.array(*[F.col("own") + i for i in (-1, 0, 1)])).alias("band"))
                  .join(cells, cell).select("cell", "kms", "price"), "near")
    found = asked.join(cells, cell, "left").select("request_id", "cell", "kms")
    tasks = max(1, math.ceil(near.count() / TASK_ROWS))
    dealt = F.pmod(F.xxhash64("cell"), F.lit(tasks)).alias("task")
    matched = found.filter("cell is not null").groupBy(dealt).cogroup(near.groupBy(dealt)).applyInArrow(
        lambda left, right: summarise_prices(left, right, kms), SUMMARY)
    alone = found.filter("cell is null").select(
        "request_id", F.lit(0).cast("long").alias("comparables"), F.lit(None).cast("long").alias("lowest_price"),
        F.lit(None).cast("double").alias("median_price"), F.lit(None).cast("long").alias("highest_price"))
    return matched.unionByName(alone)
