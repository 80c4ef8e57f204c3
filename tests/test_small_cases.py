"""Small exact cases built in the tests: timestamps, windows, IOB, splits, scalers, PCA, metrics."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from glucospark.functions.device_time import parse_device_time, reject_reason
from glucospark.functions.metrics import error_aggregates
from glucospark.operators import insulin, split, windows
from glucospark.operators.ordering import with_global_position
from glucospark.operators.scaling import ChannelPCA, ChannelScaler
from glucospark.plans.evaluation import glucose_range

TIME_CASES = [
    ("1/2/2020 3:04:05 PM", dt.datetime(2020, 1, 2, 15, 4, 5), None),
    ("01/02/2020 12:00:00 AM", dt.datetime(2020, 1, 2, 0, 0), None),
    ("1/2/2020 12:00:00 PM", dt.datetime(2020, 1, 2, 12, 0), None),
    ("3/8/2020 2:30:00 AM", dt.datetime(2020, 3, 8, 2, 30), None),
    ("3/14/2021 2:30:00 AM", dt.datetime(2021, 3, 14, 2, 30), None),
    ("1/2/2020 3:04:05 pm", None, "pattern"),
    ("1/2/2020 3:04:05 PM ", None, "pattern"),
    ("1/2/2020", None, "pattern"),
    ("2020-01-02 15:04:05", None, "pattern"),
    ("2/30/2020 1:00:00 AM", None, "calendar"),
    ("2/29/2021 1:00:00 AM", None, "calendar"),
    ("1/2/2020 13:00:00 PM", None, "calendar"),
    ("1/2/2020 0:30:00 AM", None, "calendar"),
    ("1/2/2020 3:04:60 AM", None, "calendar"),
    (None, None, "null"),
]


def test_device_time_parsing(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(t,) for t, _, _ in TIME_CASES], "s string")
        out = df.select("s", parse_device_time("s").alias("ts")).withColumn("why", reject_reason("s", "ts"))
        got = {r["s"]: (r["ts"], r["why"]) for r in out.collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for text, ts, why in TIME_CASES:
        assert got[text] == (ts, why), text


def _day(spark, n, subject=1, day="2021-05-01", null_cgm_at=None, gap_after=None):
    base = dt.datetime.fromisoformat(day)
    rows = []
    for i in range(n):
        minutes = 5 * i + (120 if gap_after is not None and i > gap_after else 0)
        ts = base + dt.timedelta(minutes=minutes)
        cgm = None if null_cgm_at == i else 100.0 + i
        rows.append((i, ts, subject, ts, ts.date(), cgm, 0.0, 0.0, 0.0))
    return spark.createDataFrame(
        rows,
        "record_id long, upload_ts timestamp_ntz, subject_id long, ts timestamp_ntz, day date, "
        "cgm double, basal double, meal_bolus double, bolus double",
    )


@pytest.mark.parametrize("steps,expected", [(30, 6), (60, 4), (120, 2)])
def test_full_day_window_counts(spark, steps, expected):
    assert windows.build_sequences(_day(spark, 288), steps).count() == expected


def test_partial_bucket_and_null_cgm(spark):
    assert windows.build_sequences(_day(spark, 131), 120).count() == 0
    assert windows.build_sequences(_day(spark, 132), 120).count() == 1
    kept = windows.build_sequences(_day(spark, 288, null_cgm_at=10), 60)
    assert sorted(r["window_idx"] for r in kept.collect()) == [1, 2, 3]


def test_windows_restart_at_midnight_and_ignore_gaps(spark):
    two_days = _day(spark, 40, day="2021-05-01").unionByName(_day(spark, 32, day="2021-05-02"))
    assert windows.build_sequences(two_days, 60).count() == 0
    assert windows.build_sequences(_day(spark, 72, gap_after=30), 60).count() == 1


def _iob_of(spark, doses):
    df = spark.createDataFrame([(1, i, float(d)) for i, d in enumerate(doses)], "s long, t long, b double")
    out = insulin.insulin_on_board(df, "b", ["s"], ["t"]).orderBy("t")
    return [r["iob"] for r in out.collect()]


def test_iob_single_dose_decays_linearly(spark):
    iob = _iob_of(spark, [6.0] + [0.0] * 59)
    for step, want in [(0, 6), (1, 5.875), (12, 4.5), (24, 3), (47, 0.125), (48, 0)]:
        assert iob[step] == pytest.approx(want)


def test_iob_constant_dose_plateau(spark):
    iob = _iob_of(spark, [1.0] * 80)
    assert all(v == pytest.approx(24.5) for v in iob[47:])


def test_window_iob_ignores_earlier_windows(spark):
    x = [[100.0, 0.0, 0.0, 0.0]] * 60
    df = spark.createDataFrame([(x,)], "x array<array<double>>")
    iob = df.select(insulin.window_iob("x").alias("i")).first()["i"]
    assert iob == [0.0] * 60
    x2 = [[100.0, 0.0, 6.0, 0.0]] + [[100.0, 0.0, 0.0, 0.0]] * 59
    iob2 = spark.createDataFrame([(x2,)], "x array<array<double>>").select(insulin.window_iob("x").alias("i")).first()["i"]
    assert iob2[0] == pytest.approx(6) and iob2[12] == pytest.approx(4.5) and iob2[48] == 0


@pytest.mark.parametrize("n,sizes", [(0, (0, 0, 0)), (1, (0, 0, 1)), (9, (7, 0, 2)), (10, (8, 1, 1)),
                                     (79407, (63525, 7940, 7942)), (35643, (28514, 3564, 3565)),
                                     (8637, (6909, 863, 865))])
def test_split_sizes(n, sizes):
    assert split.split_sizes(n) == sizes


def test_global_position_with_heavy_ties(spark):
    # A third of the rows share one start time; the order falls back to the tie breakers.
    rows = [(i, dt.datetime(2021, 1, 1) if i % 3 == 0 else dt.datetime(2021, 1, 1) + dt.timedelta(minutes=i))
            for i in range(3000)]
    df = spark.createDataFrame(rows, "k long, t timestamp_ntz")
    out = with_global_position(df, [F.col("t"), F.col("k")], rows_per_range=400).collect()
    want = sorted(rows, key=lambda r: (r[1], r[0]))
    got = sorted(out, key=lambda r: r["pos"])
    assert [r["pos"] for r in got] == list(range(1, 3001))
    assert [r["k"] for r in got] == [k for k, _ in want]


def test_temporal_split_of_ten_windows(spark):
    rows = [(1, dt.date(2021, 5, 1), i, dt.datetime(2021, 5, 1, i)) for i in range(10)]
    df = spark.createDataFrame(rows, "subject_id long, day date, window_idx long, start_ts timestamp_ntz")
    ts = split.temporal_split(df)
    labels = [r["s"] for r in df.select("window_idx", ts.split_expr.alias("s")).orderBy("window_idx").collect()]
    assert labels == ["train"] * 8 + ["val"] + ["test"]
    assert (ts.n_train, ts.n_val, ts.n_test) == (8, 1, 1)


def test_channel_scaler_population_scale_and_constant_channel(spark):
    x = [[[1.0, 5.0]], [[2.0, 5.0]], [[3.0, 5.0]], [[4.0, 5.0]]]
    df = spark.createDataFrame([(v,) for v in x], "x array<array<double>>")
    m = ChannelScaler(2).fit(df)
    assert m.mean == pytest.approx([2.5, 5.0])
    assert m.scale == pytest.approx([1.118034, 1.0], rel=1e-6)
    scaled = df.select(m.transform_col("x").alias("s")).collect()
    assert all(r["s"][0][1] == 0.0 for r in scaled)


def test_channel_pca_example(spark):
    pts = [[[12.0, 10.0]], [[10.0, 11.0]], [[8.0, 10.0]], [[10.0, 9.0]]]
    df = spark.createDataFrame([(p,) for p in pts], "xs array<array<double>>")
    m = ChannelPCA(1, 2).fit(df)
    assert m.components[0] == pytest.approx([1.0, 0.0], abs=1e-12)
    assert m.explained_variance[0] == pytest.approx(8 / 3)
    scores = [r["p"][0][0] for r in df.select(m.transform_col("xs").alias("p")).collect()]
    assert scores == pytest.approx([2.0, 0.0, -2.0, 0.0])


def test_channel_pca_matches_numpy(spark):
    rng = np.random.default_rng(3)
    pts = rng.normal(size=(200, 3)) @ np.array([[2.0, 0.3, 0.0], [0.0, 1.0, 0.5], [0.0, 0.0, 0.2]])
    df = spark.createDataFrame([([list(map(float, p))],) for p in pts], "xs array<array<double>>")
    m = ChannelPCA(2, 3).fit(df)
    vals, vecs = np.linalg.eigh(np.cov(pts.T))
    for j, idx in enumerate(np.argsort(vals)[::-1][:2]):
        v = vecs[:, idx] * np.sign(vecs[np.argmax(np.abs(vecs[:, idx])), idx])
        assert m.components[j] == pytest.approx(list(v), abs=1e-9)
        assert m.explained_variance[j] == pytest.approx(vals[idx])


def test_error_metrics(spark):
    df = spark.createDataFrame([(100.0, 110.0), (200.0, 180.0), (50.0, 50.0), (150.0, 180.0)], "actual double, predicted double")
    r = df.agg(*error_aggregates()).first()
    assert (r["pairs"], r["mae"]) == (4, pytest.approx(15.0))
    assert r["rmse"] == pytest.approx(18.708287, rel=1e-7)
    assert r["ape"] == pytest.approx(10.0, rel=1e-7)


def test_glucose_range_edges(spark):
    df = spark.createDataFrame([(69.9,), (70.0,), (180.0,), (180.1,), (40.0,), (400.0,)], "actual double")
    got = [r[0] for r in df.select(glucose_range()).collect()]
    assert got == ["below_70", "70_to_180", "70_to_180", "above_180", "below_70", "above_180"]


def test_insulin_on_board_does_not_depend_on_blocks(spark):
    rng = np.random.default_rng(3)
    rows = [(s, i, float(rng.integers(0, 5))) for s in (None, 1, 2) for i in range(330 if s is None else 70)]
    df = spark.createDataFrame(rows, "subject_id long, i long, dose double").repartition(4)
    for rows_per_block in (50, 200_000):
        found = insulin.insulin_on_board(df, "dose", ["subject_id"], ["i"], rows_per_block=rows_per_block).collect()
        assert len(found) == len(rows)
        doses = {s: [d for k, _, d in rows if k == s] for s in (None, 1, 2)}
        for r in found:
            given = doses[r.subject_id]
            assert r.iob == pytest.approx(sum(given[r.i - k] * (1 - k / 48) for k in range(min(r.i, 48) + 1)))
