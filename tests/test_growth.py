"""Steps whose cost must not grow faster than their input."""

import re

import numpy as np
import pyarrow as pa

from glucospark.operators import profiles
from glucospark.operators.features import FeaturePipeline
from glucospark.operators.versions import latest_per_key
from glucospark.plans import incremental


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_readings_are_shuffled_once_for_all_uploads(spark):
    received = spark.range(1).selectExpr(
        "id AS record_id", "TIMESTAMP_NTZ'2021-05-01 00:00:00' AS upload_ts", "id + 7 AS subject_id", "TIMESTAMP_NTZ'2021-05-01 00:00:00' AS ts",
        "date_add(DATE'2021-05-01', int(id)) AS day", "100D AS cgm", "0D AS basal", "0D AS meal_bolus", "0D AS bolus", "explode(array('1', '2', '3')) AS batch",
    )
    versions = incremental.rebuilt_days(received, ["1"])
    assert sorted(r.version for r in versions.collect()) == ["2", "3"]
    assert len(re.findall(r"Exchange \w+partitioning", plan(incremental.rebuilt_days(received, [])))) == 1


def test_larger_logs_are_dealt_to_more_tasks(spark):
    log = lambda splits: spark.range(0, 100, 1, splits).selectExpr("id % 60 AS pt_id", "string(id % 60) AS device_dt_tm", "id AS record_id", "1D AS cgm_val")
    tasks = [int(re.search(r"hashpartitioning\(pt_id.*?, (\d+)\)", plan(profiles.duplicate_readings(log(n))))[1]) for n in (2, 40)]
    assert tasks[1] == 20 * tasks[0]
    assert profiles.duplicate_readings(log(2)).where("rows = 2 AND kind = 'reupload'").count() == 40


def test_latest_rows_of_larger_tables_are_dealt_to_more_tasks(spark):
    table = lambda splits: spark.range(0, 100, 1, splits).selectExpr("id % 60 AS record_id", "id AS upload_ts", "string(id) AS note")
    newest = [latest_per_key(table(n), ["record_id"], ["upload_ts"]) for n in (2, 40)]
    tasks = [int(re.search(r"hashpartitioning\(record_id.*?, (\d+)\)", plan(df))[1]) for df in newest]
    assert tasks[1] == 20 * tasks[0]
    assert sorted(r.upload_ts for r in newest[0].collect()) == list(range(40, 100))


def test_variants_share_statistics(spark):
    rng = np.random.default_rng(2)
    rows = [(x.tolist(), x[:12, 0].tolist()) for x in rng.normal(100, 20, (5, 60, 4))]
    train = spark.createDataFrame(rows, "x array<array<double>>, y array<double>").coalesce(1).cache()
    base = FeaturePipeline("base").fit(train)
    assert FeaturePipeline("pca").fit(train, fitted=[base]) == FeaturePipeline("pca").fit(train)
    shared = FeaturePipeline("iob").fit(train, fitted=[base])
    assert shared == FeaturePipeline("iob").fit(train) and shared.target_scaler is base.target_scaler
