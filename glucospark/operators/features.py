"""Per-variant feature pipelines: optional IOB channel, scaling, optional PCA.

| variant        | IOB | PCA    | inputs | positions  | dropout |
| -------------- | --- | ------ | ------ | ---------- | ------- |
| base           | no  | no     | 4      | sinusoidal | 0.1     |
| iob            | yes | no     | 5      | sinusoidal | 0.2     |
| pca            | no  | 4 to 2 | 2      | sinusoidal | 0.2     |
| rope           | no  | no     | 4      | rotary     | 0.2     |
| rope_iob_pca   | yes | 5 to 3 | 3      | rotary     | 0.2     |

Every statistic is fitted on the training split only and then applied to all
splits as column expressions.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glucospark.operators.insulin import append_channel, window_iob
from glucospark.operators.scaling import (
    ChannelPCA,
    ChannelPCAModel,
    ChannelScaler,
    ChannelScalerModel,
    TargetScaler,
    TargetScalerModel,
)

CHANNEL_NAMES = ["cgm", "basal", "meal_bolus", "bolus"]
IOB_CHANNEL_NAMES = CHANNEL_NAMES + ["iob"]


@dataclass(frozen=True)
class VariantSpec:
    name: str
    iob: bool
    pca: int | None
    positions: str
    dropout: float

    @property
    def raw_channels(self) -> int:
        return 5 if self.iob else 4

    @property
    def width(self) -> int:
        return self.pca or self.raw_channels


VARIANTS = {
    "base": VariantSpec("base", False, None, "sinusoidal", 0.1),
    "iob": VariantSpec("iob", True, None, "sinusoidal", 0.2),
    "pca": VariantSpec("pca", False, 2, "sinusoidal", 0.2),
    "rope": VariantSpec("rope", False, None, "rotary", 0.2),
    "rope_iob_pca": VariantSpec("rope_iob_pca", True, 3, "rotary", 0.2),
}


def with_iob(x: Column | str) -> Column:
    """The context matrix with in-window IOB appended as channel 4."""
    return append_channel(x, window_iob(x))


@dataclass
class FeaturePipelineModel:
    variant: str
    channel_scaler: ChannelScalerModel
    pca: ChannelPCAModel | None
    target_scaler: TargetScalerModel

    @property
    def spec(self) -> VariantSpec:
        return VARIANTS[self.variant]

    def raw_col(self, x: Column | str) -> Column:
        return with_iob(x) if self.spec.iob else (F.col(x) if isinstance(x, str) else x)

    def features_col(self, x: Column | str) -> Column:
        scaled = self.channel_scaler.transform_col(self.raw_col(x))
        return self.pca.transform_col(scaled) if self.pca else scaled

    def to_json(self) -> str:
        return json.dumps({
            "variant": self.variant,
            "channel_scaler": self.channel_scaler.to_json(),
            "pca": self.pca.to_json() if self.pca else None,
            "target_scaler": self.target_scaler.to_json(),
        })

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(self.to_json(),)], "value string").coalesce(1).write.text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeaturePipelineModel:
        return cls.from_json(spark.read.text(path).first().value)

    @classmethod
    def from_json(cls, text: str) -> FeaturePipelineModel:
        d = json.loads(text)
        return cls(
            d["variant"],
            ChannelScalerModel.from_json(d["channel_scaler"]),
            ChannelPCAModel.from_json(d["pca"]) if d["pca"] else None,
            TargetScalerModel.from_json(d["target_scaler"]),
        )


class FeaturePipeline:
    """Fits the statistics of one variant on a training DataFrame with ``x`` and ``y``."""

    def __init__(self, variant: str):
        self.spec = VARIANTS[variant]

    def fit(self, train: DataFrame, x_col: str = "x", y_col: str = "y", fitted: Iterable[FeaturePipelineModel] = ()) -> FeaturePipelineModel:
        """``fitted`` are models of other variants on the same ``train``, whose statistics are not worked out again."""
        fitted = list(fitted)
        raw = train.select((with_iob(x_col) if self.spec.iob else F.col(x_col)).alias("r"), F.col(y_col).alias("y"))
        scaler = next((m.channel_scaler for m in fitted if m.spec.iob == self.spec.iob), None) or ChannelScaler(self.spec.raw_channels).fit(raw, "r")
        pca = None
        if self.spec.pca:
            scaled = raw.select(scaler.transform_col("r").alias("xs"))
            pca = ChannelPCA(self.spec.pca, self.spec.raw_channels).fit(scaled, "xs")
        target = fitted[0].target_scaler if fitted else TargetScaler().fit(raw, "y")
        return FeaturePipelineModel(self.spec.name, scaler, pca, target)
