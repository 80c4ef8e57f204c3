"""Glucose readings of each patient, and their episodes outside the target range."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glucospark.functions.device_time import parse_device_time
from glucospark.operators.cleaning import dedupe_records

# Consensus bounds of the target range in mg/dL; both belong to it.
LOW_GLUCOSE = 70
HIGH_GLUCOSE = 180
#: Longest pause between two readings of an episode, and the shortest episode.
EPISODE_MINUTES = 15


def is_low(value: Column) -> Column:
    return value < LOW_GLUCOSE


def is_high(value: Column) -> Column:
    """Above the target range; NaN, which Spark orders above all numbers, is not."""
    return (value > HIGH_GLUCOSE) & ~F.isnan(value)


def glucose_readings(device_log: DataFrame) -> DataFrame:
    """``pt_id, ts, cgm``: one row per patient and time, without times whose values differ."""
    current = dedupe_records(device_log, ["record_id", "pt_id", "device_dt_tm", "cgm_val", "upload_ts"])
    valid = current.select("pt_id", parse_device_time("device_dt_tm").alias("ts"), "cgm_val").where(
        F.col("ts").isNotNull() & F.col("pt_id").isNotNull() & F.col("cgm_val").isNotNull() & ~F.isnan("cgm_val")
    )
    per_time = valid.groupBy("pt_id", "ts").agg(F.min("cgm_val").alias("cgm"), F.max("cgm_val").alias("most"))
    return per_time.where("cgm = most").drop("most")


def merged_runs(runs: DataFrame, *within: str) -> DataFrame:
    """Join successive runs of one kind that follow each other closely, within each group."""
    in_order = Window.partitionBy(*within).orderBy("start_ts")
    same = (F.lag("kind").over(in_order) == F.col("kind")) & (
        F.col("start_ts") <= F.timestamp_add("MINUTE", F.lit(EPISODE_MINUTES), F.lag("end_ts").over(in_order))
    )
    begins = runs.withColumn("begins", F.when(same, 0).otherwise(1))
    return begins.withColumn("run", F.sum("begins").over(in_order)).groupBy(*within, "run", "kind").agg(
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        F.sum("readings").alias("readings"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
    ).drop("run")


def glucose_episodes(readings: DataFrame) -> DataFrame:
    """Longest runs of low or of high readings that last at least ``EPISODE_MINUTES``.

    Runs are first formed within each patient-day and then joined across midnight,
    so that a task never sorts all readings of a patient, only that patient's runs.
    """
    kind = F.when(is_low(F.col("cgm")), "low").when(is_high(F.col("cgm")), "high").otherwise("in range")
    single = readings.select(
        "pt_id", F.to_date("ts").alias("day"), kind.alias("kind"), F.col("ts").alias("start_ts"), F.col("ts").alias("end_ts"),
        F.lit(1).cast("long").alias("readings"), F.col("cgm").alias("lowest"), F.col("cgm").alias("highest"),
    )
    runs = merged_runs(merged_runs(single, "pt_id", "day").drop("day"), "pt_id")
    lasting = F.col("end_ts") >= F.timestamp_add("MINUTE", F.lit(EPISODE_MINUTES), F.col("start_ts"))
    return runs.where((F.col("kind") != "in range") & lasting).select(
        "pt_id", "start_ts", "end_ts", "kind", "readings",
        F.when(F.col("kind") == "low", F.col("lowest")).otherwise(F.col("highest")).alias("extreme_cgm"),
    )


def time_in_range(readings: DataFrame, patients: DataFrame) -> DataFrame:
    """Shares of each patient's readings below, in and above the target range, with the trial arm."""
    low, high = is_low(F.col("cgm")), is_high(F.col("cgm"))
    shares = readings.groupBy("pt_id").agg(
        F.count("*").alias("readings"),
        F.avg(low.cast("double")).alias("below_share"),
        F.avg((~low & ~high).cast("double")).alias("in_range_share"),
        F.avg(high.cast("double")).alias("above_share"),
        F.avg("cgm").alias("mean_cgm"),
    )
    arms = patients.groupBy("pt_id").agg(F.min(F.trim("arm")).alias("arm"))
    return shares.join(arms, "pt_id", "left").select(
        "pt_id", "arm", "readings", "below_share", "in_range_share", "above_share", "mean_cgm"
    )


def alert_accuracy(pairs: DataFrame) -> DataFrame:
    """How often forecasts that warn of low or high glucose were followed by it, per variant.

    ``pairs`` holds ``forecast_id, variant, predicted, actual``, a row per horizon.
    """
    per_forecast = pairs.groupBy("variant", "forecast_id").agg(*(
        F.bool_or(test(F.col(value))).alias(f"{kind}_{value}")
        for kind, test in (("low", is_low), ("high", is_high))
        for value in ("predicted", "actual")
    ))
    kinds = F.array(*(
        F.struct(F.lit(kind).alias("kind"), F.col(f"{kind}_predicted").alias("warns"), F.col(f"{kind}_actual").alias("event"))
        for kind in ("low", "high")
    ))
    counts = per_forecast.select("variant", F.inline(kinds)).groupBy("variant", "kind").agg(
        F.count("*").alias("forecasts"),
        F.count_if("warns").alias("warnings"),
        F.count_if("event").alias("events"),
        F.count_if(F.col("warns") & F.col("event")).alias("hits"),
    )
    return counts.select(
        "*", F.try_divide("hits", "events").alias("sensitivity"), F.try_divide("hits", "warnings").alias("precision")
    )
