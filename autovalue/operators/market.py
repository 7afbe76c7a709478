"""Price ranges, outliers, medians of like cars and shares of two sides, all exact."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autovalue.operators.ranking import percentiles, small_or_plain

RANGE = {"lo": 0.1, "hi": 0.9}
LEAST_BASIS = 30
LEAST_ADS = 5
FACTOR = 5


def price_ranges(scored: DataFrame, errors: DataFrame, least_basis: int = LEAST_BASIS) -> DataFrame:
    """A likely price range for each scored request.

    ``errors`` has the company and the log error of held-out estimates.  A
    request takes the spread of its own company's errors, or that of all of
    them if its company has fewer than ``least_basis``.
    """
    everyone = percentiles(errors, "error", RANGE).first()
    lo, hi, rows = (everyone["lo"], everyone["hi"], everyone["size"]) if everyone else (None, None, 0)
    own = percentiles(errors.filter("company is not null"), "error", RANGE, ["company"]).filter(F.col("size") >= least_basis)
    own = small_or_plain(own.select(F.col("company").alias("_company"), "lo", "hi", "size"))
    joined = scored.join(own, F.col("company") == F.col("_company"), "left")
    priced = F.col("price").isNotNull()

    def bound(spread: str, of_all: float | None) -> Column:
        return (1 + F.col("price")) * F.exp(F.coalesce(F.col(spread), F.lit(of_all).cast("double"))) - 1

    return joined.select("request_id", "price", bound("lo", lo).alias("low"), bound("hi", hi).alias("high"),
                         F.when(priced, F.coalesce("size", F.lit(rows))).cast("long").alias("basis_rows"))


def against_like_cars(ads: DataFrame, everyone: DataFrame, groups: Sequence[str] = ("company", "model", "year"),
                      least_ads: int = LEAST_ADS) -> DataFrame:
    """Add ``ads`` and ``median_price`` of like cars among ``everyone`` to ads that have at least ``least_ads`` of them.

    Null groups are left out.
    """
    medians = percentiles(everyone.dropna(subset=[*groups]), "Price", {"median_price": 0.5}, groups)
    medians = medians.withColumnRenamed("size", "ads").filter(F.col("ads") >= least_ads)
    return ads.join(small_or_plain(medians), [*groups])


def far_from_median(factor: int = FACTOR) -> Column:
    """Whether a price is at least ``factor`` times above or below the median, and not equal to it."""
    price, median = F.col("Price"), F.col("median_price")
    return (price != median) & ((price >= factor * median) | (factor * price <= median))


def suspect_prices(ads: DataFrame, groups: Sequence[str] = ("company", "model", "year"), least_ads: int = LEAST_ADS,
                   factor: int = FACTOR) -> DataFrame:
    """Ads priced far from like cars; reads ``ads`` twice, so pass a stored table."""
    return against_like_cars(ads, ads, groups, least_ads).filter(far_from_median(factor)).select(
        "listing_id", *groups, "Price", "ads", "median_price")


def typical_cars(ads: DataFrame, groups: Sequence[str] = ("company", "model", "year", "fuel_type")) -> DataFrame:
    """Number of ads, median distance and median price of every group of like cars; reads ``ads`` twice."""
    like = ads.dropna(subset=[*groups])
    kms = percentiles(like, "kms_driven", {"typical_kms": 0.5}, groups).withColumnRenamed("size", "ads")
    return kms.join(percentiles(like, "Price", {"asking_price": 0.5}, groups).drop("size"), [*groups])


def share_drift(now: DataFrame, before: DataFrame, columns: Sequence[str], names: tuple[str, str, str, str]) -> DataFrame:
    """Compare how rows are spread over the values of ``columns`` on two sides.

    ``names`` are the columns for both counts and both shares.  Nulls form
    values of their own, a value missing on a side counts 0 there, and shares of
    an empty side are null.
    """
    sides = now.select(*columns, F.lit(1).alias("_now")).unionByName(before.select(*columns, F.lit(0).alias("_now")))
    counts = sides.groupBy(*columns).agg(F.sum("_now").alias(names[0]), F.sum(1 - F.col("_now")).alias(names[1]))
    total = counts.agg(F.sum(names[0]), F.sum(names[1])).first()
    shares = [F.col(n) / F.lit(t or None).cast("double") for n, t in zip(names, total)]
    return counts.select(*columns, *names[:2], shares[0].alias(names[2]), shares[1].alias(names[3]),
                         (shares[0] - shares[1]).alias("drift"))
