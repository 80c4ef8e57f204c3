"""Stored summaries, nightly forecasts and error intervals against plain computations."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from glucospark.operators import cleaning, site_profiles
from glucospark.operators.resampling import resampled_means
from glucospark.operators.versions import VersionedTable
from glucospark.plans import incremental
from glucospark.session import new_table_path
from glucospark.sources import tables


def test_site_profiles_hold_their_bounds_after_a_restart(spark, sf0001):
    log = tables.device_log(spark, sf0001)
    table = VersionedTable(spark, new_table_path(spark, "summaries"), column="batch")
    early = incremental.update_summaries(table, log.where("upload_ts < '2021-07-01'"))
    late = incremental.update_summaries(table, log)
    assert early and late and max(early) < min(late) and incremental.update_summaries(table, log) == []
    profiles = site_profiles.site_profiles(table.read(site_profiles.SUMMARY)).collect()
    parsed = cleaning.with_device_time(log).where("ts IS NOT NULL AND cgm_val IS NOT NULL AND NOT isnan(cgm_val)")
    rows = parsed.select("site_id", F.to_date("ts").alias("day"), "pt_id", "cgm_val").toPandas()
    assert {(r.site_id, r.day) for r in profiles} == set(zip(rows["site_id"], rows["day"]))
    for r in profiles:
        near = rows[(rows["site_id"] == r.site_id) & (rows["day"] <= r.day) & (rows["day"] > r.day - dt.timedelta(days=14))]
        assert (r.readings, r.patients) == (len(near), near["pt_id"].nunique())
        for name, share in site_profiles.SHARES.items():
            assert (near["cgm_val"] == r[name]).any()
            assert (near["cgm_val"] <= r[name]).mean() >= share - 0.01 and (near["cgm_val"] < r[name]).mean() <= share + 0.01


def test_intervals_equal_drawing_patients(spark):
    random = np.random.default_rng(9)
    patients = np.repeat(np.arange(40), random.integers(1, 20, 40))
    errors = random.gamma(3, 4, 40)[patients] + random.random(len(patients))
    kinds = np.where(random.random(len(patients)) < 0.5, "a", "b")
    pairs = spark.createDataFrame(list(zip(patients.tolist(), kinds.tolist(), errors.tolist())), "pt_id long, kind string, error double")
    found, means = resampled_means(pairs.repartition(3), F.col("error"), ["kind"])
    assert found == [("a",), ("b",)]
    drawn = random.multinomial(40, np.full(40, 1 / 40), 20_000)[:, patients]
    for kind, mean in zip("ab", means):
        chosen = kinds == kind
        want = np.percentile((drawn[:, chosen] @ errors[chosen]) / drawn[:, chosen].sum(axis=1), [2.5, 97.5])
        assert np.abs(np.percentile(mean, [2.5, 97.5]) - want).max() < 0.2 * np.diff(want)[0]
