"""A linear forecaster fitted to the mean absolute error.

The objective of a horizon is the mean absolute scaled error plus ``PENALTY`` times the
sum of squared weights. It has corners, so it is approached through smooth ones: each
absolute error ``|r|`` is rounded off to ``sqrt(r * r + width * width)``, and the
width shrinks as the fit settles. Each step solves least squares that the errors of
the last pass reweight, and a second pass picks the best of several step lengths. All
horizons share the passes.

The errors of a pass also give a bound below which no weights can bring the objective
(its dual value). The fit ends when every horizon is within ``TOLERANCE`` of its bound,
which proves the result without knowing the best weights.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glucospark.operators.features import FeaturePipelineModel
from glucospark.operators.linear import PENALTY, LinearForecaster, feature_map
from glucospark.operators.sums import summed

TOLERANCE = 5e-4
MOST_PASSES = 200
STEP_LENGTHS = 0.5 ** np.arange(12)


@dataclass
class AbsoluteErrorFit:
    forecaster: LinearForecaster
    objective: np.ndarray  # a value for each horizon
    history: list[np.ndarray]  # the objective of each horizon after each pass over the windows


@dataclass
class _Pass:
    """What one pass over the windows tells about one horizon."""

    error: float
    bound: float
    slope: np.ndarray
    curvature: np.ndarray


class _TrainingRows:
    """Training windows, and the sums over them that the fit needs."""

    def __init__(self, windows: DataFrame, features: FeaturePipelineModel, context_steps: int):
        self.rows = windows.select(F.flatten("x").alias("x"), features.target_scaler.transform_col("y").alias("y"))
        self.prepare = feature_map(features, context_steps)

    def errors(self, weights: np.ndarray, widths: np.ndarray) -> list[_Pass]:
        """A pass at ``weights``, which hold an intercept and weights for each horizon."""
        matrix, offset = self.prepare

        def measure(x: np.ndarray, y: np.ndarray) -> np.ndarray:
            x = np.hstack([np.ones((len(x), 1)), x @ matrix.T + offset])
            sums = [[len(x)], x.sum(axis=0)]
            for h, r in enumerate((y - x @ weights.T).T):
                smooth = np.sqrt(r * r + widths[h] ** 2)
                pull = r / smooth
                sums += [[np.abs(r).sum(), pull @ y[:, h], y[:, h].sum()], pull @ x, ((x * (widths[h] ** 2 / smooth**3)[:, None]).T @ x).ravel()]
            return np.concatenate(sums)

        sums, size = summed(self.rows, measure), weights.shape[1]
        n, ones, sums = sums[0], sums[1 : 1 + size] / sums[0], sums[1 + size :].reshape(len(weights), -1) / sums[0]
        found = []
        for error, pulled, target, *rest in sums:
            pull, curvature = np.array(rest[:size]), np.array(rest[size:]).reshape(size, size)
            # Pulls that add up to nothing and are at most one are a point of the dual problem.
            mean = pull[0]
            fair = (pull - mean * ones)[1:] / (1 + abs(mean))
            bound = (pulled - mean * target) / (1 + abs(mean)) - fair @ fair / (4 * PENALTY)
            found.append(_Pass(error, bound, pull, curvature))
        return found

    def smooth_errors(self, weights: np.ndarray, steps: np.ndarray, widths: np.ndarray) -> np.ndarray:
        """The mean smooth error of each horizon (row) at each step length (column)."""
        matrix, offset = self.prepare

        def measure(x: np.ndarray, y: np.ndarray) -> np.ndarray:
            x = np.hstack([np.ones((len(x), 1)), x @ matrix.T + offset])
            errors = (y - x @ weights.T)[:, :, None] - (x @ steps.T)[:, :, None] * STEP_LENGTHS
            return np.append(np.sqrt(errors**2 + widths[:, None] ** 2).sum(axis=0).ravel(), len(x))

        sums = summed(self.rows, measure)
        return sums[:-1].reshape(len(weights), -1) / sums[-1]


def fit_absolute_error(windows: DataFrame, start: LinearForecaster) -> AbsoluteErrorFit:
    """Fit on windows with ``x`` and ``y``, starting from a forecaster with the same features."""
    rows = _TrainingRows(windows, start.features, start.context_steps)
    weights = np.column_stack([start.intercept, start.weights])
    penalised = np.append(0.0, np.full(weights.shape[1] - 1, PENALTY))
    penalty = lambda w: (penalised * w * w).sum(axis=-1)
    best, least = weights.copy(), np.full(len(weights), np.inf)
    bound, history, widths = np.full(len(weights), -np.inf), [], np.full(len(weights), 0.25)
    while True:
        found = rows.errors(weights, widths)
        objective = np.array([f.error for f in found]) + penalty(weights)
        better = objective < least
        best[better], least[better] = weights[better], objective[better]
        bound = np.maximum(bound, [f.bound for f in found])
        history.append(least.copy())
        unsettled = least - bound > TOLERANCE * least
        if not unsettled.any() or len(history) >= MOST_PASSES:
            return AbsoluteErrorFit(LinearForecaster(start.features, start.context_steps, best[:, 0], best[:, 1:]), least, history)
        steps, gain = np.zeros_like(weights), np.zeros(len(weights))
        for h in np.flatnonzero(unsettled):
            slope = 2 * penalised * weights[h] - found[h].slope
            steps[h] = -np.linalg.solve(found[h].curvature + np.diag(2 * penalised + 1e-12), slope)
            gain[h] = -slope @ steps[h] / 2
        tried = rows.smooth_errors(weights, steps, widths) + penalty(weights[:, None] + STEP_LENGTHS[:, None] * steps[:, None])
        history.append(least.copy())
        chosen = tried.argmin(axis=1)
        weights = weights + STEP_LENGTHS[chosen, None] * steps
        settled = (gain < 0.1 * widths) | (chosen == 0)
        widths = np.where(settled & unsettled, np.maximum(widths / 2, TOLERANCE / 4 * least), widths)
