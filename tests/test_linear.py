"""The linear forecaster on made-up windows, and the jobs built on it."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from glucospark.operators.glucose import glucose_episodes

STEPS = 6


@pytest.fixture(scope="module")
def made_windows(spark):
    random = np.random.default_rng(1)
    x = random.normal(120, 30, (80, STEPS, 4))
    y = x[:, -1, :1] + 0.2 * x[:, 0, 1:2] + random.normal(0, 1, (80, 12))
    return x, y, spark.createDataFrame([(a.tolist(), b.tolist()) for a, b in zip(x, y)], "x array<array<double>>, y array<double>")


def test_episodes_cross_midnight_and_end_at_pauses(spark):
    times = ["2021-01-01 23:50", "2021-01-01 23:55", "2021-01-02 00:05", "2021-01-02 00:21", "2021-01-02 00:30"]
    readings = spark.createDataFrame([(1, t, 60.0 + i) for i, t in enumerate(times)], "pt_id long, ts string, cgm double")
    rows = glucose_episodes(readings.withColumn("ts", F.col("ts").cast("timestamp_ntz"))).collect()
    assert [(str(r.start_ts), str(r.end_ts), r.kind, r.readings, r.extreme_cgm) for r in rows] == [
        ("2021-01-01 23:50:00", "2021-01-02 00:05:00", "low", 3, 60.0)
    ]
