"""Event risks and personal forecasters against conditions that only the right weights meet."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from glucospark.operators.personal import  subject_splits

STEPS = 5
WINDOWS = "subject_id bigint, day date, window_idx bigint, start_ts timestamp_ntz, x array<array<double>>, y array<double>"


def made_windows(spark, sizes, seed=3):
    random = np.random.default_rng(seed)
    rows = []
    for subject, n in sizes.items():
        start = dt.datetime(2021, 1, 1)
        for i in range(n):
            x = random.normal(120, 40, (STEPS, 4))
            y = x[-1, 0] + (subject or 0) * 3 + random.normal(0, 5, 12)
            rows.append((subject, start.date(), i % 3, start + dt.timedelta(hours=i // 2), x.tolist(), y.tolist()))
    return rows, spark.createDataFrame(rows, WINDOWS)


def test_each_subject_is_split_by_time(spark):
    rows, windows = made_windows(spark, {None: 9, 1: 1, 2: 2, 3: 25})
    parts = subject_splits(windows.repartition(4)).collect()
    expected = set()
    for subject in (2, 3):
        own = sorted((r[3], r[2]) for r in rows if r[0] == subject)
        train, unused = len(own) * 8 // 10, len(own) // 10
        expected |= {(subject, *k, "train") for k in own[:train]} | {(subject, *k, "test") for k in own[train + unused :]}
    assert {(r.subject_id, r.start_ts, r.window_idx, r.part) for r in parts} == expected and len(parts) == len(expected)
