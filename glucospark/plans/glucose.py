"""Jobs on glucose outside the target range: episodes, time in range, and forecasts as warnings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from glucospark.operators import glucose
from glucospark.plans import evaluation
from glucospark.plans.readings import DEDUPE_DEVICE_RECORDS_SQL, VALID_TS_SQL
from glucospark.sources import tables

_READINGS_SQL = f"""
SELECT pt_id, ts, min(cgm_val) AS cgm
FROM (SELECT pt_id, cgm_val, {VALID_TS_SQL} AS ts FROM ({DEDUPE_DEVICE_RECORDS_SQL}) AS current) AS v
WHERE ts IS NOT NULL AND pt_id IS NOT NULL AND cgm_val IS NOT NULL AND NOT isnan(cgm_val)
GROUP BY pt_id, ts HAVING min(cgm_val) = max(cgm_val)
"""

GLUCOSE_EPISODES_SQL = f"""
WITH k AS (
  SELECT *, CASE WHEN cgm < 70 THEN 'low' WHEN cgm > 180 THEN 'high' ELSE 'in range' END AS kind FROM ({_READINGS_SQL}) AS r
), b AS (
  SELECT *, CASE WHEN kind = lag(kind) OVER w AND ts - lag(ts) OVER w <= INTERVAL 15 MINUTE THEN 0 ELSE 1 END AS begins
  FROM k WINDOW w AS (PARTITION BY pt_id ORDER BY ts)
), n AS (SELECT *, sum(begins) OVER (PARTITION BY pt_id ORDER BY ts) AS run FROM b)
SELECT pt_id, min(ts) AS start_ts, max(ts) AS end_ts, kind, count(*) AS readings,
       CASE WHEN kind = 'low' THEN min(cgm) ELSE max(cgm) END AS extreme_cgm
FROM n WHERE kind <> 'in range' GROUP BY pt_id, run, kind HAVING max(ts) - min(ts) >= INTERVAL 15 MINUTE
"""

TIME_IN_RANGE_BY_PATIENT_SQL = f"""
SELECT r.pt_id, any_value(a.arm) AS arm, count(*) AS readings,
       avg(CASE WHEN cgm < 70 THEN 1.0 ELSE 0.0 END) AS below_share,
       avg(CASE WHEN cgm BETWEEN 70 AND 180 THEN 1.0 ELSE 0.0 END) AS in_range_share,
       avg(CASE WHEN cgm > 180 THEN 1.0 ELSE 0.0 END) AS above_share, avg(cgm) AS mean_cgm
FROM ({_READINGS_SQL}) AS r
LEFT JOIN (SELECT pt_id, min(trim(arm)) AS arm FROM patients GROUP BY pt_id) AS a ON a.pt_id = r.pt_id
GROUP BY r.pt_id
"""

GLUCOSE_ALERT_ACCURACY_SQL = f"""
WITH f AS (
  SELECT variant, forecast_id, kind,
         bool_or(CASE WHEN kind = 'low' THEN predicted < 70 ELSE predicted > 180 AND NOT isnan(predicted) END) AS warns,
         bool_or(CASE WHEN kind = 'low' THEN actual < 70 ELSE actual > 180 AND NOT isnan(actual) END) AS event
  FROM ({evaluation.FORECAST_PAIRS_SQL}) AS p CROSS JOIN (VALUES ('low'), ('high')) AS k(kind)
  GROUP BY variant, forecast_id, kind
), c AS (
  SELECT variant, kind, count(*) AS forecasts, count(*) FILTER (warns) AS warnings, count(*) FILTER (event) AS events,
         count(*) FILTER (warns AND event) AS hits
  FROM f GROUP BY variant, kind
)
SELECT *, hits / nullif(events, 0) AS sensitivity, hits / nullif(warnings, 0) AS precision FROM c
"""


def glucose_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every patient's episodes of low and high glucose."""
    return glucose.glucose_episodes(glucose.glucose_readings(tables.device_log(spark, data_dir)))


def time_in_range_by_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares of readings below, within and above the target range, with the trial arm."""
    readings = glucose.glucose_readings(tables.device_log(spark, data_dir))
    return glucose.time_in_range(readings, tables.patients(spark, data_dir))


def glucose_alert_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each deployed variant would have warned of low or high glucose in the next hour."""
    return glucose.alert_accuracy(evaluation.forecast_pairs(spark, data_dir))
