"""Forecast-error aggregates in mg/dL, shared by every accuracy report.

* mae  = mean |actual - predicted|
* rmse = sqrt(mean (actual - predicted)^2)
* ape  = 100 * mean |(actual - predicted) / (actual + 1e-8)|

The small epsilon is added to the signed actual value; it keeps the error finite
for an actual of zero and changes no other value noticeably.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

APE_EPSILON = 1e-8


def error_aggregates(actual: str = "actual", predicted: str = "predicted") -> list[Column]:
    """``pairs``, ``mae``, ``rmse`` and ``ape`` as aggregate columns."""
    diff = F.col(actual) - F.col(predicted)
    return [
        F.count(F.lit(1)).alias("pairs"),
        F.avg(F.abs(diff)).alias("mae"),
        F.sqrt(F.avg(diff * diff)).alias("rmse"),
        (F.lit(100.0) * F.avg(F.abs(diff / (F.col(actual) + F.lit(APE_EPSILON))))).alias("ape"),
    ]
