"""Intervals of errors over patients, from resamples that all groups share.

Readings of one patient resemble each other, so it is patients that are drawn anew, not
pairs. How often a resample draws a patient follows from a hash of both, as a Poisson
number with mean one: no list of patients is needed, each is dealt with where its rows
are, and every group sees the same draws.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glucospark.operators.sums import summed

RESAMPLES = 2000
#: Patients whose draws are held at once.
BLOCK = 500
#: Chances that a patient is drawn at most 0, 1, 2, ... times.
DRAWN_AT_MOST = np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 12)]))


def draws(patients: np.ndarray, resamples: int) -> np.ndarray:
    """How often each resample (column) draws each patient (row), from 64-bit hashes of the patients."""
    mixed = patients.astype(np.int64).view(np.uint64)[:, None] ^ (np.arange(1, resamples + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return np.searchsorted(DRAWN_AT_MOST, (mixed >> np.uint64(11)) * 2.0**-53)


def resampled_means(pairs: DataFrame, value: F.Column, groups: list[str], resamples: int = RESAMPLES) -> tuple[list[tuple], np.ndarray]:
    """The groups of ``pairs`` (few, in order), and the mean of ``value`` in each resample: a row for each group.

    A resample without any pair of a group has no mean for it. ``pairs`` has ``pt_id``.
    """
    patients = pairs.groupBy("pt_id", *groups).agg(F.count("*").cast("double").alias("n"), F.sum(value).alias("sum"))
    found = sorted(tuple(r) for r in pairs.select(*groups).distinct().collect())
    if not found:
        return [], np.zeros((0, resamples))
    named = (F.struct(*(F.lit(v).alias(name) for name, v in zip(groups, group))) for group in found)
    place = F.array_position(F.array(*named), F.struct(*groups))

    def measure(patient: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        sums = np.zeros((len(found), 2, resamples))
        for at in range(0, len(patient), BLOCK):
            drawn, part = draws(patient[at : at + BLOCK].ravel(), resamples), numbers[at : at + BLOCK]
            for group in range(len(found)):
                rows = part[:, 0] == group + 1
                sums[group] += part[rows, 1:].T @ drawn[rows]
        return sums.ravel()

    rows = patients.select(F.array(F.xxhash64("pt_id")).alias("patient"), F.array(place.cast("double"), "n", "sum").alias("numbers"))
    sums = summed(rows, measure).reshape(len(found), 2, resamples)
    with np.errstate(invalid="ignore", divide="ignore"):
        return found, sums[:, 1] / sums[:, 0]
