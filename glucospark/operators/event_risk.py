"""The risk that glucose will be low or high within the coming hour.

Each event has a logistic regression on a window's prepared context. It minimises the
mean negative log-likelihood plus ``PENALTY`` times the sum of squared weights. An
event that all windows have gets a risk of 1, and one that none has a risk of 0.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glucospark.operators.features import FeaturePipelineModel
from glucospark.operators.glucose import is_high, is_low
from glucospark.operators.linear import PENALTY
from glucospark.operators.stages import FlatVector, InsulinOnBoard, PrincipalChannels, ScaledChannels


def hour_events() -> dict[str, Column]:
    """Whether glucose is low, or high, at any time in the hour ``y``."""
    return {"low_event": F.exists("y", is_low), "high_event": F.exists("y", is_high)}


def fit_event_risks(windows: DataFrame, features: FeaturePipelineModel, events: dict[str, Column]) -> PipelineModel:
    """One model of all events: it reads contexts from ``x`` and adds a vector ``<event>_chances`` for each."""
    prepare = [InsulinOnBoard("x", "features")] if features.spec.iob else []
    prepare.append(ScaledChannels("features" if prepare else "x", "features", features.channel_scaler.to_json()))
    if features.pca:
        prepare.append(PrincipalChannels("features", "features", features.pca.to_json()))
    prepare = PipelineModel([*prepare, FlatVector("features", "features")])
    labelled = windows.select("x", *(happened.cast("double").alias(name) for name, happened in events.items()))
    prepared = prepare.transform(labelled).drop("x").persist()
    try:
        # Spark halves the penalty.
        fits = [
            LogisticRegression(
                labelCol=name, regParam=2 * PENALTY, standardization=False, tol=1e-12, maxIter=1000,
                probabilityCol=f"{name}_chances", rawPredictionCol=f"{name}_odds", predictionCol=f"{name}_predicted",
            ).fit(prepared)
            for name in events
        ]
    finally:
        prepared.unpersist()
    return PipelineModel([*prepare.stages, *fits])
