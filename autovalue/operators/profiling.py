"""Profiles of clean listings: cardinalities, price skew and per-brand smoothed means."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from autovalue import params


def cardinality(clean: DataFrame) -> DataFrame:
    """Exact distinct non-null truncated names, models and companies, with the row count."""
    return clean.agg(F.count(F.lit(1)).alias("rows"),
                     F.countDistinct("name").alias("names"),
                     F.countDistinct("model").alias("models"),
                     F.countDistinct("company").alias("companies"))


def approx_cardinality(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of the same counts: one pass, fixed memory per task."""
    return clean.agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                     *[F.approx_count_distinct(c, rsd).cast("double").alias(a)
                       for c, a in (("name", "names"), ("model", "models"), ("company", "companies"))])


def adjusted_skewness(x: Column) -> Column:
    """Sample skewness ``sqrt(n(n-1))/(n-2) * m3/m2^1.5``; null below three rows or for zero spread."""
    n = F.count(x)
    return F.when((n < 3) | (F.var_pop(x) == 0), F.lit(None).cast("double")).otherwise(
        F.skewness(x) * F.sqrt(n * (n - 1)) / (n - 2))


def price_skewness(clean: DataFrame, price: str = "Price") -> DataFrame:
    p = F.col(price).cast("double")
    return clean.agg(F.count(F.lit(1)).cast("bigint").alias("n"),
                     adjusted_skewness(p).alias("skew_price"),
                     adjusted_skewness(F.log1p(p)).alias("skew_log_price"))


def brand_price_summary(clean: DataFrame, company: str = "company", price: str = "Price",
                        smoothing: float = params.SMOOTHING) -> DataFrame:
    """Per non-null company: rows, mean price and the smoothed mean against all clean rows."""
    per = clean.groupBy(company).agg(F.count(F.lit(1)).cast("bigint").alias("n"), F.count(price).alias("_priced"),
                                     F.sum(F.col(price).cast("double")).alias("_total"))
    # The mean over all rows comes from the brands' sums, one row per brand.
    everything = Window.partitionBy()
    mean = F.coalesce(F.try_divide(F.sum("_total").over(everything), F.sum("_priced").over(everything)), F.lit(0.0))
    return per.withColumn("_mean", mean).filter(F.col(company).isNotNull()).withColumn(
        "mean_price", F.try_divide("_total", "_priced")).select(
        company, "n", "mean_price",
        ((F.col("n") * F.col("mean_price") + smoothing * F.col("_mean")) / (F.col("n") + smoothing)).alias("encoded"))


def duplicate_listings(raw: DataFrame, key: str = "listing_id") -> DataFrame:
    """Ads scraped more than once: ``(listing_id, company, copies)`` for every key seen twice or more.

    Copies of one ad are identical rows, so the company of any copy stands
    for all of them.  Partial aggregation keeps a heavily repeated ad to one
    row per task before the shuffle.
    """
    counts = raw.groupBy(key).agg(F.count(F.lit(1)).cast("bigint").alias("copies"),
                                  F.first("company").alias("company"))
    return counts.filter(F.col("copies") > 1).select(key, "company", "copies")


def price_by_age(clean: DataFrame, price: str = "Price") -> DataFrame:
    """Depreciation table: per company and car age at posting (posting year minus model year), rows and mean price.

    The posting year is taken in the session time zone.  Listings without a
    posting time or a company are left out.
    """
    age = (F.year("posted_at") - F.col("year")).cast("int")
    rows = clean.filter(F.col("posted_at").isNotNull() & F.col("company").isNotNull())
    return rows.groupBy("company", age.alias("age")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), F.avg(price).alias("mean_price"))


MOST_PARTS = 4096


def late_listings(raw: DataFrame, min_lag_days: float = 1.0, rows_per_bucket: int = 1_000_000,
                  key: str = "listing_id", posted: str = "posted_at") -> DataFrame:
    """Ads posted well before ads scraped earlier: ``(listing_id, posted_at, latest_before, lag_days)``.

    ``latest_before`` is the latest posting time among ads with a smaller
    ``listing_id`` (ids ascend with scrape order); an ad is late when it was
    posted more than ``min_lag_days`` before that.  Copies of an ad count
    once, and ads without a posting time are skipped.

    The running maximum needs no global sort: id boundaries that cut the ads
    into parts of about ``rows_per_bucket`` rows, ``MOST_PARTS`` at most, are
    computed once and used as constants.  Each part's maximum is taken, a
    prefix maximum over those values gives the latest time before each part,
    and a window inside each part finishes the job.
    """
    ads = raw.filter(F.col(posted).isNotNull()).select(key, posted).distinct()
    parts = min(MOST_PARTS, -(-ads.count() // rows_per_bucket))
    cuts = ads.approxQuantile(key, [i / parts for i in range(1, parts)], 0.25 / parts) if parts > 1 else []
    edges = [float("-inf"), *sorted(set(cuts)), float("inf")]
    if len(edges) > 2:
        ranged = Bucketizer(splits=edges, inputCol="_id", outputCol="_bucket").transform(
            ads.withColumn("_id", F.col(key).cast("double"))).drop("_id")
    else:
        ranged = ads.withColumn("_bucket", F.lit(0.0))
    per_bucket = ranged.groupBy("_bucket").agg(F.max(posted).alias("_bucket_max"))
    # At most MOST_PARTS rows: this window is small, and its result is broadcast.
    before = per_bucket.select("_bucket", F.max("_bucket_max").over(
        Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)).alias("_before_bucket"))
    joined = ranged.join(F.broadcast(before), "_bucket")
    within = F.max(posted).over(Window.partitionBy("_bucket").orderBy(key)
                                .rowsBetween(Window.unboundedPreceding, -1))
    latest = F.greatest(within, F.col("_before_bucket"))
    lag = (F.unix_micros(F.col("latest_before")) - F.unix_micros(F.col(posted))) / F.lit(86_400_000_000.0)
    out = joined.withColumn("latest_before", latest).withColumn("lag_days", lag)
    return out.filter(F.col("lag_days") > min_lag_days).select(key, posted, "latest_before", "lag_days")
