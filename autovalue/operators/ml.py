"""The price model as ``pyspark.ml`` stages, so it composes with ``Pipeline`` and ML persistence.

``PriceEstimator.fit`` runs the same two-pass fit as ``fit_price_model``;
``PriceModelTransformer.transform`` adds the estimated price to a batch or
streaming DataFrame.  Saving writes the stage's parameters and, in the folder
``bundle``, the Parquet bundle of ``autovalue.sources.bundle``; a saved
``PipelineModel`` that holds the stage loads in one step.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame

from autovalue import params
from autovalue.operators.model import PriceModel, fit_price_model
from autovalue.sources.bundle import load_bundle, save_bundle


class _HasPriceParams(Params):
    smoothing = Param(Params._dummy(), "smoothing", "target-encoding smoothing weight",
                      typeConverter=TypeConverters.toFloat)
    outputCol = Param(Params._dummy(), "outputCol", "column receiving the estimated price",
                      typeConverter=TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(smoothing=params.SMOOTHING, outputCol="predicted")


class PriceEstimator(Estimator, _HasPriceParams):
    """Fits target encoders, the fuel vocabulary and least squares on ``log1p(Price)``.

    Expects the clean-listing columns ``company``, ``model``, ``year``,
    ``kms_driven``, ``fuel_type`` and ``Price``.
    """

    def __init__(self, smoothing: float = params.SMOOTHING, outputCol: str = "predicted"):
        super().__init__()
        self._set(smoothing=smoothing, outputCol=outputCol)

    def _fit(self, dataset: DataFrame) -> PriceModelTransformer:
        fitted = fit_price_model(dataset, smoothing=self.getOrDefault(self.smoothing))
        return PriceModelTransformer(fitted, self.getOrDefault(self.outputCol))


class PriceModelTransformer(Model, _HasPriceParams, MLWritable, MLReadable):
    """Adds ``outputCol`` = ``exp(linear) - 1`` for every row; works on streams too."""

    def __init__(self, model: PriceModel | None = None, outputCol: str = "predicted"):
        super().__init__()
        self.model = model
        self._set(outputCol=outputCol)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.model.predict(dataset, out=self.getOrDefault(self.outputCol))

    def write(self) -> MLWriter:
        return _BundleWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _BundleReader()


class _BundleWriter(MLWriter):
    def __init__(self, instance: PriceModelTransformer):
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.instance, path, self.sparkSession)
        save_bundle(self.sparkSession, self.instance.model, path + "/bundle")


class _BundleReader(MLReader):
    def load(self, path: str) -> PriceModelTransformer:
        stage = PriceModelTransformer(load_bundle(self.sparkSession, path + "/bundle"))
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        stage._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(stage, metadata)
        return stage
