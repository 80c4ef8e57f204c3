"""Accuracy of deployed forecasts, scored against the glucose measured later."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glucospark.functions.metrics import error_aggregates
from glucospark.operators import evaluation
from glucospark.operators.glucose import HIGH_GLUCOSE, LOW_GLUCOSE
from glucospark.operators.resampling import resampled_means
from glucospark.plans.readings import DEDUPE_DEVICE_RECORDS_SQL, VALID_TS_SQL
from glucospark.session import materialize
from glucospark.sources import tables

_FORECAST_PAIRS_WIDE_SQL = f"""
WITH fc AS (
  SELECT DISTINCT ON (forecast_id) * FROM forecast_log
  WHERE predicted_cgm IS NOT NULL AND len(predicted_cgm) = 12
    AND len(list_filter(predicted_cgm, lambda v: v IS NULL)) = 0
), ex AS (
  SELECT forecast_id, pt_id, variant, context_steps, model_version, issued_ts,
         CAST(h AS INTEGER) AS horizon, issued_ts + to_minutes(CAST(5 * h AS BIGINT)) AS target_ts,
         predicted_cgm[h] AS predicted
  FROM fc, range(1, 13) AS r(h)
), cur AS ({DEDUPE_DEVICE_RECORDS_SQL}),
m AS (
  SELECT pt_id, ts, min(cgm_val) AS actual, min(site_id) AS site_id
  FROM (SELECT pt_id, site_id, cgm_val, {VALID_TS_SQL} AS ts FROM cur) AS v
  WHERE ts IS NOT NULL AND pt_id IS NOT NULL AND cgm_val IS NOT NULL
  GROUP BY pt_id, ts HAVING count(DISTINCT cgm_val) = 1
)
SELECT ex.*, m.actual, m.site_id FROM ex JOIN m ON m.pt_id = ex.pt_id AND m.ts = ex.target_ts
"""

FORECAST_PAIRS_SQL = f"""
SELECT forecast_id, pt_id, variant, context_steps, horizon, target_ts, predicted, actual
FROM ({_FORECAST_PAIRS_WIDE_SQL}) AS p
"""

_ERRORS = """count(*) AS pairs, avg(abs(actual - predicted)) AS mae,
       sqrt(avg((actual - predicted) * (actual - predicted))) AS rmse,
       100 * avg(abs((actual - predicted) / (actual + 1e-8))) AS ape"""

STORED_FORECAST_ACCURACY_SQL = f"""
SELECT variant, context_steps, {_ERRORS} FROM ({_FORECAST_PAIRS_WIDE_SQL}) AS p GROUP BY variant, context_steps
"""

ERROR_BY_HORIZON_SQL = f"""
SELECT variant, horizon, 5 * horizon AS lead_minutes, {_ERRORS}
FROM ({_FORECAST_PAIRS_WIDE_SQL}) AS p GROUP BY variant, horizon
"""

ERROR_BY_PATIENT_SQL = f"""
WITH g AS (SELECT pt_id, variant, count(DISTINCT forecast_id) AS forecasts, {_ERRORS}
           FROM ({_FORECAST_PAIRS_WIDE_SQL}) AS p GROUP BY pt_id, variant)
SELECT pt_id, variant, forecasts, CAST(rank() OVER (PARTITION BY variant ORDER BY mae DESC) AS INTEGER) AS rank_in_variant,
       pairs, mae, rmse, ape FROM g
"""

ERROR_BY_SITE_AND_HOUR_SQL = f"""
WITH g AS (SELECT site_id, CAST(hour(target_ts) AS INTEGER) AS hour, {_ERRORS}
           FROM ({_FORECAST_PAIRS_WIDE_SQL}) AS p GROUP BY site_id, hour(target_ts))
SELECT g.site_id, s.site_name, g.hour, pairs, mae, rmse, ape FROM g LEFT JOIN sites s ON s.site_id = g.site_id
"""

FORECAST_ACCURACY_BY_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', issued_ts) AS DATE) AS month, model_version, variant, {_ERRORS}
FROM ({_FORECAST_PAIRS_WIDE_SQL}) AS p GROUP BY ALL
"""

ERROR_BY_GLUCOSE_RANGE_SQL = f"""
SELECT variant,
       CASE WHEN actual < 70 THEN 'below_70' WHEN actual <= 180 THEN '70_to_180' ELSE 'above_180' END
         AS glucose_range,
       {_ERRORS}
FROM ({_FORECAST_PAIRS_WIDE_SQL}) AS p GROUP BY ALL
"""

INVALID_FORECASTS_REPORT_SQL = """
WITH per AS (SELECT forecast_id, count(*) AS rows, any_value(variant) AS variant,
                    any_value(predicted_cgm) AS p FROM forecast_log GROUP BY forecast_id)
SELECT variant,
       CASE WHEN p IS NULL THEN 'null' WHEN len(p) <> 12 THEN 'length'
            WHEN len(list_filter(p, lambda v: v IS NULL)) > 0 THEN 'null_value' ELSE 'ok' END AS reason,
       count(*) AS forecasts, sum(rows - 1) AS duplicate_rows
FROM per GROUP BY ALL
"""


def _pairs(spark: SparkSession, data_dir: str, keep: list[str] | None = None) -> DataFrame:
    return evaluation.forecast_pairs(
        tables.forecast_log(spark, data_dir), tables.device_log(spark, data_dir), keep
    )


ERROR_INTERVALS = (
    "variant string, context_steps int, patients bigint, pairs bigint, mae double, "
    "mae_low double, mae_high double, gap_low double, gap_high double"
)


def forecast_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored forecast value beside the glucose measured at its target time."""
    return _pairs(spark, data_dir).select(
        "forecast_id", "pt_id", "variant", "context_steps", "horizon", "target_ts", "predicted", "actual"
    )


def stored_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, RMSE and APE of deployed forecasts per variant and context length."""
    return _pairs(spark, data_dir).groupBy("variant", "context_steps").agg(*error_aggregates())


def error_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast error per variant and lead time."""
    agg = _pairs(spark, data_dir).groupBy("variant", "horizon").agg(*error_aggregates())
    return agg.select(
        "variant", "horizon", (F.col("horizon") * 5).cast("int").alias("lead_minutes"),
        "pairs", "mae", "rmse", "ape",
    )


def error_by_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-patient forecast error of each variant, ranked worst first within the variant."""
    agg = _pairs(spark, data_dir).groupBy("pt_id", "variant").agg(
        F.count_distinct("forecast_id").alias("forecasts"), *error_aggregates()
    )
    rank = F.rank().over(Window.partitionBy("variant").orderBy(F.col("mae").desc()))
    return agg.select(
        "pt_id", "variant", "forecasts", rank.cast("int").alias("rank_in_variant"),
        "pairs", "mae", "rmse", "ape",
    )


def error_by_site_and_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast error by trial site and hour of the target time."""
    agg = _pairs(spark, data_dir).groupBy(
        "site_id", F.hour("target_ts").cast("int").alias("hour")
    ).agg(*error_aggregates())
    named = agg.join(tables.sites(spark, data_dir).select("site_id", "site_name"), "site_id", "left")
    return named.select("site_id", "site_name", "hour", "pairs", "mae", "rmse", "ape")


def forecast_accuracy_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly accuracy per model version and variant."""
    pairs = _pairs(spark, data_dir, ["model_version"])
    return pairs.groupBy(
        F.trunc(F.to_date("issued_ts"), "month").alias("month"), "model_version", "variant"
    ).agg(*error_aggregates())


def glucose_range(actual: str = "actual") -> F.Column:
    """The measured glucose band of a forecast pair."""
    a = F.col(actual)
    return (
        F.when(a < LOW_GLUCOSE, F.lit("below_70"))
        .when(a <= HIGH_GLUCOSE, F.lit("70_to_180"))
        .otherwise(F.lit("above_180"))
    )


def error_by_glucose_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast error per variant within each measured glucose band.

    Errors at low glucose matter most clinically and are hidden by an overall
    mean dominated by in-range readings, so each band is reported on its own.
    """
    return _pairs(spark, data_dir).groupBy(
        "variant", glucose_range().alias("glucose_range")
    ).agg(*error_aggregates())


def invalid_forecasts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored forecasts by scorability and reason, with duplicate row counts."""
    return evaluation.invalid_forecasts(tables.forecast_log(spark, data_dir))


def approx_forecast_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile of absolute forecast error per variant and horizon."""
    pairs = _pairs(spark, data_dir).withColumn("e", F.abs(F.col("actual") - F.col("predicted")))
    agg = pairs.groupBy("variant", "horizon").agg(
        F.count(F.lit(1)).alias("pairs"), F.percentile_approx("e", [0.5, 0.9], 10000).alias("q")
    )
    return agg.select("variant", "horizon", "pairs", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def forecast_error_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The error of each deployed variant with an interval over patients, and its gap to the best variant."""
    error = F.abs(F.col("actual") - F.col("predicted"))
    pairs = _pairs(spark, data_dir).select("pt_id", "variant", "context_steps", error.alias("error"))
    pairs = materialize(pairs.where(~F.isnan("error") & (F.col("error") < float("inf"))), "forecast-errors")
    groups = ["context_steps", "variant"]
    exact = {
        (r.context_steps, r.variant): r
        for r in pairs.groupBy(*groups).agg(F.count_distinct("pt_id").alias("patients"), F.count("*").alias("pairs"), F.avg("error").alias("mae")).collect()
    }
    found, means = resampled_means(pairs, F.col("error"), groups)
    rows = []
    for group, mean in zip(found, means):
        best = min((g for g in found if g[0] == group[0]), key=lambda g: (exact[g].mae, g[1]))
        gap = mean - means[found.index(best)]
        bounds = [float(b) for values in (mean, gap) for b in np.nanpercentile(values, [2.5, 97.5])]
        rows.append((group[1], group[0], exact[group].patients, exact[group].pairs, exact[group].mae, *bounds))
    return spark.createDataFrame(rows, ERROR_INTERVALS)
