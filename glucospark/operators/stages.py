"""The preparation of contexts and the forecast as Spark ML stages.

A ``PipelineModel`` of these stages holds everything between raw readings and a
forecast in mg/dL. It is saved and loaded like any other Spark ML model, so a session
that scores needs neither the training data nor the code that fitted it.
"""

from __future__ import annotations

import json

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glucospark.operators.features import with_iob
from glucospark.operators.linear import LinearForecaster
from glucospark.operators.scaling import ChannelPCAModel, ChannelScalerModel, TargetScalerModel


class FittedStage(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """One column computed from another with fitted values, which are kept as JSON."""

    def __init__(self, input_col: str = "x", output_col: str = "x", fitted: str = "{}"):
        super().__init__()
        self.fitted = Param(self, "fitted", "fitted values as JSON", TypeConverters.toString)
        self._set(inputCol=input_col, outputCol=output_col, fitted=fitted)

    def computed(self, column: Column, fitted: str) -> Column:
        raise NotImplementedError

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getOutputCol(), self.computed(F.col(self.getInputCol()), self.getOrDefault("fitted")))


class InsulinOnBoard(FittedStage):
    """Adds insulin on board as the last channel."""

    def computed(self, column: Column, fitted: str) -> Column:
        return with_iob(column)


class ScaledChannels(FittedStage):
    def computed(self, column: Column, fitted: str) -> Column:
        return ChannelScalerModel.from_json(fitted).transform_col(column)


class PrincipalChannels(FittedStage):
    def computed(self, column: Column, fitted: str) -> Column:
        return ChannelPCAModel.from_json(fitted).transform_col(column)


class FlatVector(FittedStage):
    """All values of a matrix, row after row, as the vector that Spark's own models read."""

    def computed(self, column: Column, fitted: str) -> Column:
        return array_to_vector(F.flatten(column))


class WeightedForecast(FittedStage):
    """Scaled forecasts: for each horizon an intercept plus the weighted features."""

    def computed(self, column: Column, fitted: str) -> Column:
        rows = F.from_json(F.lit(fitted), "array<array<double>>")
        one = F.concat(F.array(F.lit(1.0)), F.flatten(column))
        weigh = lambda x: F.transform(rows, lambda w: F.aggregate(F.zip_with(x, w, lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b))
        return F.transform(F.array(one), weigh)[0]


class UnscaledForecast(FittedStage):
    """Forecasts in mg/dL."""

    def computed(self, column: Column, fitted: str) -> Column:
        return TargetScalerModel.from_json(fitted).inverse_col(column)


def forecast_pipeline(model: LinearForecaster, output_col: str = "predicted_cgm") -> PipelineModel:
    """A forecaster and its preparation as one model that reads raw contexts from ``x``, which it leaves as they are."""
    features = model.features
    weights = [[b, *w] for b, w in zip(model.intercept.tolist(), model.weights.tolist())]
    stages: list[Transformer] = [InsulinOnBoard("x", output_col)] if features.spec.iob else []
    stages.append(ScaledChannels(output_col if stages else "x", output_col, features.channel_scaler.to_json()))
    if features.pca:
        stages.append(PrincipalChannels(output_col, output_col, features.pca.to_json()))
    stages.append(WeightedForecast(output_col, output_col, json.dumps(weights)))
    return PipelineModel([*stages, UnscaledForecast(output_col, output_col, features.target_scaler.to_json())])
