"""Fitted feature transforms: channel scaler, target scaler and channel PCA.

Each is fitted with one distributed aggregate over the training split and
applied as a column expression with the fitted numbers inlined as literals, so
applying a model never shuffles and stays inside generated code.

* ``ChannelScaler``: mean and population standard deviation per channel, pooled
  over every context step; a constant channel gets scale 1.
* ``TargetScaler``: one mean and scale pooled over all horizon values.
* ``ChannelPCA``: components of the sample covariance (divide by count - 1) of
  the per-step channel vectors, largest variance first, each signed so that its
  largest-magnitude loading is positive. The covariance is an aggregate; only
  the C x C matrix reaches the driver for the eigen-decomposition.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _nonzero_scale(std: float | None) -> float:
    return 1.0 if std is None or std == 0.0 or not np.isfinite(std) else float(std)


def _require_rows(n: int, what: str) -> None:
    if n == 0:
        raise ValueError(f"cannot fit {what}: the training split is empty")


@dataclass
class ChannelScalerModel:
    mean: list[float]
    scale: list[float]
    n: int

    def transform_col(self, x: Column | str) -> Column:
        """(x - mean) / scale for every step of a context matrix."""
        mean, scale = self.mean, self.scale
        return F.transform(
            _col(x),
            lambda r: F.array(*[(r[c] - F.lit(mean[c])) / F.lit(scale[c]) for c in range(len(mean))]),
        )

    def inverse_col(self, xs: Column | str) -> Column:
        mean, scale = self.mean, self.scale
        return F.transform(
            _col(xs),
            lambda r: F.array(*[r[c] * F.lit(scale[c]) + F.lit(mean[c]) for c in range(len(mean))]),
        )

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> ChannelScalerModel:
        return cls(**json.loads(text))


class ChannelScaler:
    def __init__(self, channels: int):
        self.channels = channels

    def fit(self, df: DataFrame, x_col: str = "x") -> ChannelScalerModel:
        steps = df.select(F.explode(x_col).alias("s"))
        aggs = [F.count(F.lit(1)).alias("n")]
        for c in range(self.channels):
            aggs += [F.avg(F.col("s")[c]).alias(f"m{c}"), F.stddev_pop(F.col("s")[c]).alias(f"d{c}")]
        row = steps.agg(*aggs).first()
        _require_rows(row["n"], "channel scaler")
        return ChannelScalerModel(
            [float(row[f"m{c}"]) for c in range(self.channels)],
            [_nonzero_scale(row[f"d{c}"]) for c in range(self.channels)],
            int(row["n"]),
        )


@dataclass
class TargetScalerModel:
    mean: float
    scale: float
    n: int

    def transform_col(self, y: Column | str) -> Column:
        return F.transform(_col(y), lambda v: (v - F.lit(self.mean)) / F.lit(self.scale))

    def inverse_col(self, ys: Column | str) -> Column:
        return F.transform(_col(ys), lambda v: v * F.lit(self.scale) + F.lit(self.mean))

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> TargetScalerModel:
        return cls(**json.loads(text))


class TargetScaler:
    def fit(self, df: DataFrame, y_col: str = "y") -> TargetScalerModel:
        row = df.select(F.explode(y_col).alias("v")).agg(
            F.count(F.lit(1)).alias("n"), F.avg("v").alias("m"), F.stddev_pop("v").alias("d")
        ).first()
        _require_rows(row["n"], "target scaler")
        return TargetScalerModel(float(row["m"]), _nonzero_scale(row["d"]), int(row["n"]))


@dataclass
class ChannelPCAModel:
    mean: list[float]
    components: list[list[float]]  # k rows of C loadings
    explained_variance: list[float]

    def transform_col(self, xs: Column | str) -> Column:
        """Centre each step on the fitted mean and project it on the k components."""
        mean, comps = self.mean, self.components

        def project(r):
            return F.array(*[
                reduce_sum([(r[c] - F.lit(mean[c])) * F.lit(comp[c]) for c in range(len(mean))])
                for comp in comps
            ])

        return F.transform(_col(xs), project)

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> ChannelPCAModel:
        return cls(**json.loads(text))


def reduce_sum(cols: list[Column]) -> Column:
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total


def principal_components(cov: np.ndarray, k: int) -> tuple[list[list[float]], list[float]]:
    """The ``k`` components of a covariance with the largest variances, and those variances."""
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1][:k]
    comps = []
    for idx in order:
        v = vectors[:, idx]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        comps.append([float(a) for a in v])
    return comps, [float(values[i]) for i in order]


class ChannelPCA:
    def __init__(self, k: int, channels: int):
        self.k = k
        self.channels = channels

    def fit(self, df: DataFrame, xs_col: str = "xs") -> ChannelPCAModel:
        s = F.col("s")
        c_n = self.channels
        aggs = [F.count(F.lit(1)).alias("n")]
        aggs += [F.avg(s[c]).alias(f"m{c}") for c in range(c_n)]
        aggs += [F.covar_samp(s[i], s[j]).alias(f"c{i}_{j}") for i in range(c_n) for j in range(i, c_n)]
        row = df.select(F.explode(xs_col).alias("s")).agg(*aggs).first()
        _require_rows(row["n"], "channel PCA")
        cov = np.zeros((c_n, c_n))
        for i in range(c_n):
            for j in range(i, c_n):
                cov[i, j] = cov[j, i] = row[f"c{i}_{j}"] or 0.0
        comps, variances = principal_components(cov, self.k)
        return ChannelPCAModel([float(row[f"m{c}"]) for c in range(c_n)], comps, variances)
