"""Models fitted on parts of the ads: backtests over time, smoothing by cross-validation, and best deals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from autovalue import params
from autovalue.functions.dates import first_day, utc_quarter
from autovalue.operators import evaluation, market
from autovalue.operators.refits import Plan, refit
from autovalue.plans.listings import prepared_rows
from autovalue.plans.market import distinct_ads
from autovalue.plans.training import split_of_tables
from autovalue.sources.tables import read_listings
from autovalue.workspace import stored

MODEL_COLUMNS = ("company", "model", "year", "kms_driven", "fuel_type", "Price")
LEAST_TRAINING_ROWS = 100
FOLDS = 5
SMOOTHINGS = (0.0, 1.0, 10.0, 100.0, 1000.0)
DEALS = 10


def backtest(ads: DataFrame, smoothing: float = params.SMOOTHING, least_rows: int = LEAST_TRAINING_ROWS) -> DataFrame:
    """Price each quarter's ads by a model of all ads posted before it.

    Returns the errors of every quarter that has ads and at least
    ``least_rows`` before it.  Ads without a posting time take no part.
    """
    rows = stored(ads.filter("posted_at is not null").select(*MODEL_COLUMNS, utc_quarter(F.col("posted_at")).alias("fit")), "quarters")
    counts = sorted(tuple(r) for r in rows.groupBy("fit").count().collect())
    plans, before = [], 0
    for i, (quarter, n) in enumerate(counts):
        if before >= least_rows:
            plans.append(Plan(quarter, [q for q, _ in counts[:i]], smoothing))
        before += n
    models = refit(rows, "fit", plans)
    scored = models.predict(rows)
    metrics = evaluation.metrics_by(scored.withColumn("key", F.struct("fit", "training_rows")), "key", "Price")
    fit = F.col("key.fit")
    return metrics.select(first_day(fit, 4).alias("quarter_start"),
                          F.col("key.training_rows").alias("train_rows"), F.col("n").alias("test_rows"), "mae", "rmse", "r2")


def quarterly_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well a model of all earlier ads prices each new quarter's ads."""
    return backtest(prepared_rows(read_listings(spark, tables_dir)))


def cross_validate(rows: DataFrame, smoothings: tuple[float, ...] = SMOOTHINGS, folds: int = FOLDS) -> DataFrame:
    """Errors over all rows for each smoothing, every row priced by a model of the other folds.

    The fold is the id's remainder, so copies of an ad share one.  Without
    rows in two folds there is no result.
    """
    rows = stored(rows.select(*MODEL_COLUMNS, F.pmod("listing_id", F.lit(folds)).alias("fold")), "folds")
    plans = [Plan(s * folds + k, [j for j in range(folds) if j != k], weight)
             for s, weight in enumerate(smoothings) for k in range(folds)]
    each = rows.select("*", F.explode(F.array(*[F.lit(s) for s in range(len(smoothings))])).alias("choice"))
    scored = refit(rows, "fold", plans).predict(each.withColumn("fit", (F.col("choice") * folds + F.col("fold")).cast("int")))
    return evaluation.metrics_by(scored, "choice", "Price").select(
        F.get(F.array(*map(F.lit, smoothings)), F.col("choice")).alias("smoothing"), "n", "mae", "rmse", "r2")


def tune_smoothing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly the company and model encodings should be smoothed, measured on the training rows alone."""
    return cross_validate(split_of_tables(spark, tables_dir).train)


def bargains(ads: DataFrame, most: int = DEALS, folds: int = FOLDS) -> DataFrame:
    """Each company's ads priced furthest below an estimate of a model that never saw them.

    Ads that look like price typos, or have too few like cars to tell, are
    left out, but they count in the fits.  Pass a stored table with each ad once.
    """
    rows = ads.withColumn("fit", F.pmod("listing_id", F.lit(folds)).cast("int"))
    models = refit(rows, "fit", [Plan(k, [j for j in range(folds) if j != k], params.SMOOTHING) for k in range(folds)])
    priced = models.predict(rows, "estimate").withColumn("discount", 1 - (1 + F.col("Price")) / (1 + F.col("estimate")))
    usual = market.against_like_cars(priced.filter("discount > 0"), ads).filter(~market.far_from_median())
    order = Window.partitionBy("company").orderBy(F.desc("discount"), "listing_id")
    return usual.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most).select(
        "company", "rank", "listing_id", "model", "year", "Price", "estimate", "discount")


def best_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best-value ads of each company."""
    return bargains(stored(distinct_ads(spark, tables_dir).select("listing_id", *MODEL_COLUMNS), "ads"))
