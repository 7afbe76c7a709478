"""A price model that follows bends and interactions: trees on top of least squares.

The trees are boosted on what the linear model leaves over on the log scale,
from the same features.  They are kept only if they lower the training error,
so the result never fits worse than least squares.  Like the linear model it is
a ``pyspark.ml`` stage that can be saved, restored and evaluated.
"""

from __future__ import annotations

import math

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autovalue.operators import features
from autovalue.operators.model import PriceModel, fit_price_model
from autovalue.sources.bundle import load_bundle, save_bundle
from autovalue.workspace import stored

TREES = 10
DEPTH = 5
STEP = 0.3
# So many rows go to one task while trees are fitted; the trainer keeps each task's rows in memory, at some 450 bytes each.
TASK_ROWS = 500_000


class _Corrected(Params):
    outputCol = Param(Params._dummy(), "outputCol", "column receiving the estimated price", typeConverter=TypeConverters.toString)
    useTrees = Param(Params._dummy(), "useTrees", "whether the trees lowered the training error", typeConverter=TypeConverters.toBoolean)

    def __init__(self):
        super().__init__()
        self._setDefault(outputCol="predicted", useTrees=True)


class BoostedPriceEstimator(Estimator, _Corrected):
    """Fits least squares and then trees on its log residuals; expects the columns of ``PriceEstimator``."""

    def __init__(self, outputCol: str = "predicted"):
        super().__init__()
        self._set(outputCol=outputCol)

    def _fit(self, dataset: DataFrame) -> BoostedPriceModel:
        linear = fit_price_model(dataset)
        label = features.log_target(F.col("Price"))
        design = stored(with_design(linear, dataset).select("_design", (label - F.col("_linear")).alias("left")), "design")
        trees = GBTRegressor(featuresCol="_design", labelCol="left", predictionCol="_bend", maxIter=TREES, maxDepth=DEPTH,
                             stepSize=STEP, seed=1).fit(in_small_tasks(design))
        before, after = trees.transform(design).agg(
            F.sum(F.col("left") ** 2), F.sum((F.col("left") - F.col("_bend")) ** 2)).first()
        fitted = BoostedPriceModel(linear, trees)
        return fitted._set(outputCol=self.getOrDefault(self.outputCol), useTrees=after < before)


def in_small_tasks(rows: DataFrame, most: int = TASK_ROWS) -> DataFrame:
    """The rows dealt evenly over tasks of about ``most``; a table of no more than that stays as it is.

    Files are packed into tasks by their compressed size, which says little about the size in memory.
    """
    tasks = math.ceil(rows.count() / most)
    return rows.repartition(tasks) if tasks > 1 else rows


def with_design(linear: PriceModel, rows: DataFrame) -> DataFrame:
    """Add ``_design``, the model's features in training order, and ``_linear``, its log price."""
    encoded = linear.encode(rows)
    return encoded.withColumns({"_design": array_to_vector(F.array(*linear.feature_columns())), "_linear": linear.linear()}).drop(
        "company_encoded", "model_encoded")


class BoostedPriceModel(Model, _Corrected, MLWritable, MLReadable):
    """Adds ``outputCol``, the price of the linear model corrected by the trees."""

    def __init__(self, linear: PriceModel | None = None, trees: GBTRegressionModel | None = None):
        super().__init__()
        self.linear, self.trees = linear, trees

    def _transform(self, dataset: DataFrame) -> DataFrame:
        rows, total = with_design(self.linear, dataset), F.col("_linear")
        if self.getOrDefault(self.useTrees):
            rows, total = self.trees.transform(rows), total + F.col("_bend")
        return rows.withColumn(self.getOrDefault(self.outputCol), features.from_log(total)).drop("_design", "_linear", "_bend")

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader()


class _Writer(MLWriter):
    def __init__(self, instance: BoostedPriceModel):
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.instance, path, self.sparkSession)
        save_bundle(self.sparkSession, self.instance.linear, path + "/bundle")
        self.instance.trees.save(path + "/trees")


class _Reader(MLReader):
    def load(self, path: str) -> BoostedPriceModel:
        stage = BoostedPriceModel(load_bundle(self.sparkSession, path + "/bundle"), GBTRegressionModel.load(path + "/trees"))
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        stage._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(stage, metadata)
        return stage
