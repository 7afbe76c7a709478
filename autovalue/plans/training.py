"""Split, encoding, feature and least-squares jobs, and the end-to-end training run."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autovalue import params
from autovalue.errors import BundleNotFoundError
from autovalue.operators import encoding, features, reconcile, split
from autovalue.operators.model import PriceModel, fit_price_model
from autovalue.operators.evaluation import r2_column
from autovalue.plans.listings import run_prepare
from autovalue.sources import bundle
from autovalue.sources.tables import read_listings, find_vendor_listings
from autovalue.workspace import Workspace


@dataclass
class SplitRows:
    flagged: DataFrame        # clean rows with ``is_test``
    split: split.HashSplit | None

    @property
    def train(self) -> DataFrame:
        return self.flagged.filter(~F.col("is_test"))

    @property
    def test(self) -> DataFrame:
        return self.flagged.filter(F.col("is_test"))


def split_rows(clean: DataFrame, fraction: float = params.TEST_FRACTION, seed: int = params.SPLIT_SEED) -> SplitRows:
    hs = split.fit_hash_split(clean, "listing_id", fraction, seed)
    return SplitRows(hs.flag(clean), hs)


def split_of_tables(spark: SparkSession, tables_dir: str) -> SplitRows:
    """The hold-out split of the clean listings of ``tables_dir``.

    It is written once for each version of the tables, in one pass that keeps
    training and test rows in separate files, and read back by every job that
    needs it.  The audit is written last and marks a complete split.
    """
    path = Workspace(spark, tables_dir).path("split")
    try:
        spark.read.parquet(path + "/drop_audit")
    except AnalysisException:
        run_prepare(spark, read_listings(spark, tables_dir), path, split_fraction=params.TEST_FRACTION)
    return SplitRows(read_split(spark, path + "/clean_listings"), None)


def fitted_on_tables(spark: SparkSession, tables_dir: str) -> tuple[SplitRows, PriceModel]:
    """A fresh split of ``tables_dir`` and the price model fitted on its training rows (nothing saved)."""
    rows = split_of_tables(spark, tables_dir)
    return rows, fit_price_model(rows.train)


@dataclass
class TrainingRun:
    rows: SplitRows
    model: PriceModel
    rows_in: int
    rows_kept: int
    golden_match: bool | None
    bundle_path: str | None


def run_training(spark: SparkSession, raw: DataFrame, out_dir: str, golden: DataFrame | None = None,
                 bundle_path: str | None = None, strict: bool = True) -> TrainingRun:
    """Clean (writing clean rows and audit), reconcile, split, fit, and save the bundle.

    The clean table is written once, partitioned by the hold-out flag, and
    every later step reads it back, so the encoder pass and the moment pass
    each scan only the training files, with only the columns they need.  A false reconciliation never stops training.
    With ``strict=False`` listings with junk prices are dropped (and counted
    in the audit) instead of failing the run.
    """
    prep = run_prepare(spark, raw, out_dir, strict=strict, split_fraction=params.TEST_FRACTION)
    golden_match = None
    if golden is not None:
        golden_match = bool(reconcile.reconcile(prep.clean, golden).first()["match"])
    rows = SplitRows(prep.clean, prep.split)
    model = fit_price_model(rows.train)
    model.split_table = out_dir + "/clean_listings"
    if bundle_path:
        bundle.save_bundle(spark, model, bundle_path)
    return TrainingRun(rows, model, prep.rows_in, prep.rows_kept, golden_match, bundle_path)


def read_split(spark: SparkSession, path: str) -> DataFrame:
    """A written split table with ``is_test`` typed back to boolean (filters on it still prune files)."""
    return spark.read.parquet(path).withColumn("is_test", F.col("is_test").cast("boolean"))


def model_rows(spark: SparkSession, tables_dir: str, model: PriceModel) -> SplitRows:
    """The split a saved model was fitted on, or a fresh split of the same tables if it is gone."""
    if model.split_table:
        try:
            return SplitRows(read_split(spark, model.split_table), None)
        except AnalysisException:
            pass
    return split_of_tables(spark, tables_dir)


def training_summary(spark: SparkSession, run: TrainingRun) -> DataFrame:
    m = run.model
    row = (int(run.rows_in), int(run.rows_kept), int(m.training_rows), int(run.rows.split.k),
           int(m.company.size), int(m.model.size), m.global_mean, len(m.feature_names), m.fit.r2, run.golden_match)
    schema = ("rows_in bigint, rows_kept bigint, train_rows bigint, test_rows bigint, company_categories bigint, "
              "model_categories bigint, global_mean double, n_features int, train_r2 double, golden_match boolean")
    return spark.createDataFrame([row], schema)


def train_price_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train from raw ads with the vendor copy as reconciliation, save the bundle, return the summary row."""
    ws = Workspace(spark, tables_dir)
    run = run_training(spark, read_listings(spark, tables_dir), ws.path("training", uuid.uuid4().hex),
                       find_vendor_listings(spark, tables_dir), ws.path("bundle"))
    return training_summary(spark, run)


def ensure_bundle(spark: SparkSession, tables_dir: str) -> PriceModel:
    """The saved bundle for these tables; trained and saved first if there is none."""
    ws = Workspace(spark, tables_dir)
    try:
        return bundle.load_bundle(spark, ws.path("bundle"))
    except BundleNotFoundError:
        train_price_model(spark, tables_dir)
        return bundle.load_bundle(spark, ws.path("bundle"))


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_of_tables(spark, tables_dir).flagged.select("listing_id", "is_test")


def split_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two rows, train and test: row count and mean price; one global aggregate."""
    t = F.col("is_test")
    agg = split_of_tables(spark, tables_dir).flagged.agg(
        F.count_if(~t).alias("_ntr"), F.avg(F.when(~t, F.col("Price"))).alias("_mtr"),
        F.count_if(t).alias("_nte"), F.avg(F.when(t, F.col("Price"))).alias("_mte"))
    rows = F.array(F.struct(F.lit("train").alias("split"), F.col("_ntr").alias("rows"), F.col("_mtr").alias("mean_price")),
                   F.struct(F.lit("test").alias("split"), F.col("_nte").alias("rows"), F.col("_mte").alias("mean_price")))
    return agg.select(F.inline(rows)).select("split", F.col("rows").cast("bigint"), "mean_price")


def _encoder(spark: SparkSession, tables_dir: str, column: str) -> DataFrame:
    return encoding.fit_target_encoding(split_of_tables(spark, tables_dir).train, column).table()


def target_encode_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The smoothed price encoding of ``company``, the first category column of the model."""
    return _encoder(spark, tables_dir, "company")


def company_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _encoder(spark, tables_dir, "company")


def model_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _encoder(spark, tables_dir, "model")


def target_encode_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = split_of_tables(spark, tables_dir)
    encoders, _, _, _ = encoding.fit_encoders(rows.train, ["company", "model"], None)
    enc = encoders["model"].apply(encoders["company"].apply(rows.test, "company", "company_encoded"),
                                  "model", "model_encoded")
    return enc.select("listing_id", "company_encoded", "model_encoded")


def _vocabulary(spark: SparkSession, tables_dir: str) -> list[str]:
    rows = split_of_tables(spark, tables_dir)
    return encoding.fit_encoders(rows.train, [], "fuel_type")[1]


def category_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encoding.vocabulary_table(spark, _vocabulary(spark, tables_dir))


def feature_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = features.feature_names(_vocabulary(spark, tables_dir))
    return spark.createDataFrame([(i + 1, n) for i, n in enumerate(names)], "position int, name string")


def one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = split_of_tables(spark, tables_dir)
    vocab = encoding.fit_encoders(rows.train, [], "fuel_type")[1]
    return features.one_hot_long(rows.test, vocab)


def feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows, model = fitted_on_tables(spark, tables_dir)
    return model.features(rows.test).select("listing_id", "year", "kms_driven", "company_encoded",
                                            "model_encoded", "fuel")


def log_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    label = features.log_target(F.col("Price"))
    return split_of_tables(spark, tables_dir).train.select(
        "listing_id", "Price", label.alias("label"), features.from_log(label).alias("back"))


def coefficient_table(spark: SparkSession, model: PriceModel) -> DataFrame:
    terms = [(0, "intercept", float(model.fit.intercept))]
    terms += [(i + 1, n, float(c)) for i, (n, c) in enumerate(zip(model.feature_names, model.fit.coefficients))]
    return spark.createDataFrame(terms, "position int, feature string, coefficient double")


def ols_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coefficient_table(spark, fitted_on_tables(spark, tables_dir)[1])


def train_r2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """R² on the log scale over the training rows, recomputed from the fitted values."""
    rows, model = fitted_on_tables(spark, tables_dir)
    enc = model.encode(rows.train)
    return enc.agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                   r2_column(features.log_target(F.col("Price")), model.linear()).alias("r2"))


def predict_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows, model = fitted_on_tables(spark, tables_dir)
    return predictions(rows.test, model)


def predictions(rows: DataFrame, model: PriceModel | Transformer, keep: tuple[str, ...] = (),
                predicted: str = "predicted") -> DataFrame:
    """``listing_id, actual, predicted`` (plus ``keep`` columns) for clean rows.

    Any fitted ``pyspark.ml`` transformer works too; ``predicted`` names the
    column in which it puts the price.
    """
    rows = rows.withColumn("actual", F.col("Price").cast("double"))
    out = model.transform(rows) if isinstance(model, Transformer) else model.predict(rows)
    return out.select("listing_id", *keep, "actual", F.col(predicted).alias("predicted"))


def score_clean_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean row re-priced by the saved model, with the split it was fitted on; written, then read back."""
    ws = Workspace(spark, tables_dir)
    model = ensure_bundle(spark, tables_dir)
    rows = model_rows(spark, tables_dir, model)
    out = model.predict(rows.flagged).select("listing_id", "company", "model", "Price", "predicted", "is_test")
    path = ws.path("scored_listings")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def model_save(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit, save the bundle (replacing the earlier one) and return its saved terms."""
    ws = Workspace(spark, tables_dir)
    _, model = fitted_on_tables(spark, tables_dir)
    bundle_id = bundle.save_bundle(spark, model, ws.path("bundle"))
    return spark.read.parquet(ws.path("bundle", bundle_id, "terms"))


def model_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the saved bundle (training it first if none exists) and return its coefficient table."""
    return coefficient_table(spark, ensure_bundle(spark, tables_dir))
