"""Scoring stored forecasts against the glucose measured afterwards.

A stored forecast is ``predicted_cgm`` (12 values) issued at the device time of
its last context reading. Horizon ``h`` targets device time
``issued_ts + 5h minutes``; the actual value is the single distinct non-NULL
glucose reading of that patient at that time in the current (deduplicated) log.
Times with no reading, or with conflicting readings, yield no pair.

Plan: forecasts are exploded to one row per horizon and joined to readings
aggregated per (pt_id, ts) - an equi-join shuffled on the patient and the exact
time, so a heavy patient spreads over many partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glucospark.functions.device_time import parse_device_time
from glucospark.operators.cleaning import dedupe_records

HORIZON = 12
STEP_MINUTES = 5


def forecast_status(predicted: str = "predicted_cgm") -> F.Column:
    p = F.col(predicted)
    return (
        F.when(p.isNull(), "null")
        .when(F.size(p) != HORIZON, "length")
        .when(F.exists(p, lambda v: v.isNull()), "null_value")
        .otherwise("ok")
    )


def stored_forecasts(forecast_log: DataFrame) -> DataFrame:
    """One row per forecast_id whose prediction holds exactly 12 non-NULL values."""
    distinct = forecast_log.dropDuplicates(["forecast_id"])
    return distinct.filter(forecast_status() == "ok")


def measured_glucose(device_log: DataFrame) -> DataFrame:
    """Unambiguous glucose per (pt_id, device time) from the current log state."""
    current = dedupe_records(device_log, ["record_id", "pt_id", "site_id", "device_dt_tm", "cgm_val", "upload_ts"])
    valid = current.select(
        "pt_id", "site_id", "cgm_val", parse_device_time("device_dt_tm").alias("ts")
    ).filter(F.col("ts").isNotNull() & F.col("pt_id").isNotNull() & F.col("cgm_val").isNotNull())
    per_time = valid.groupBy("pt_id", "ts").agg(
        F.min("cgm_val").alias("actual"),
        F.max("cgm_val").alias("_hi"),
        F.min("site_id").alias("site_id"),
    )
    return per_time.filter(F.col("actual") == F.col("_hi")).drop("_hi")


def forecast_pairs(forecast_log: DataFrame, device_log: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per (forecast_id, horizon) with a measured actual value."""
    extra = keep or []
    fc = stored_forecasts(forecast_log).select(
        "forecast_id", "pt_id", "variant", "context_steps", "issued_ts", *extra,
        F.posexplode("predicted_cgm").alias("i", "predicted"),
    )
    fc = fc.withColumn("horizon", (F.col("i") + 1).cast("int")).withColumn(
        "target_ts", F.timestamp_add("MINUTE", F.col("horizon") * STEP_MINUTES, F.col("issued_ts"))
    )
    actual = measured_glucose(device_log).withColumnRenamed("ts", "target_ts")
    return fc.join(actual, ["pt_id", "target_ts"], "inner").select(
        "forecast_id", "pt_id", "variant", "context_steps", "horizon", "target_ts",
        "predicted", "actual", "issued_ts", "site_id", *extra,
    )


def invalid_forecasts(forecast_log: DataFrame) -> DataFrame:
    per_id = forecast_log.groupBy("forecast_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.first("variant").alias("variant"),
        F.first("predicted_cgm").alias("predicted_cgm"),
    )
    return per_id.withColumn("reason", forecast_status()).groupBy("variant", "reason").agg(
        F.count(F.lit(1)).alias("forecasts"),
        F.sum(F.col("rows") - 1).cast("long").alias("duplicate_rows"),
    )
