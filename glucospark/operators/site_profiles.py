"""Glucose profiles of sites from stored summaries instead of readings.

Each day of uploads leaves one summary for every site and device day it concerns: the
number of readings, a quantile sketch of their glucose, and a distinct-count sketch of
their patients. Summaries of the same days add up, whichever uploads they come from,
so a profile of any period merges a few small rows and never reads the log again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUMMARY = "site_id bigint, day date, readings bigint, glucose binary, patients binary"
#: With this many values a quantile sketch of any size has a rank error of about 0.3 %.
SKETCH_SIZE = 1000
#: 2 ** 14 registers: a standard error of 0.8 %; small numbers are exact.
PATIENT_BITS = 14
SHARES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def daily_summaries(readings: DataFrame) -> DataFrame:
    """One summary for each ``batch``, ``site_id`` and ``day`` of readings with ``subject_id`` and ``cgm``."""
    known = readings.where("cgm IS NOT NULL AND NOT isnan(cgm)")
    return known.groupBy("batch", "site_id", "day").agg(
        F.count("*").alias("readings"),
        F.kll_sketch_agg_double("cgm", SKETCH_SIZE).alias("glucose"),
        F.hll_sketch_agg("subject_id", PATIENT_BITS).alias("patients"),
    )


def site_profiles(summaries: DataFrame, days: int = 14) -> DataFrame:
    """For every site and day with a reading, the profile of that day and those before it, ``days`` in all."""
    ahead = F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("ahead")
    reached = summaries.select("site_id", F.col("day").alias("on"), "readings", "glucose", "patients", ahead)
    merged = reached.groupBy("site_id", F.date_add("on", F.col("ahead")).alias("day")).agg(
        F.min("ahead").alias("nearest"),
        F.sum("readings").alias("readings"),
        F.kll_merge_agg_double("glucose", SKETCH_SIZE).alias("glucose"),
        F.hll_sketch_estimate(F.hll_union_agg("patients")).alias("patients"),
    )
    quantiles = [F.kll_sketch_get_quantile_double("glucose", F.lit(share)).alias(name) for name, share in SHARES.items()]
    return merged.where("nearest = 0").select("site_id", "day", "readings", "patients", *quantiles)
