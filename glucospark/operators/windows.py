"""Cutting each patient-day into non-overlapping (context, horizon) windows.

Readings are numbered within each (subject_id, day) by device time and cut into
buckets of ``L + H`` consecutive rows. Buckets restart every day and ignore time
gaps; a bucket survives only when it holds exactly ``L + H`` rows and no NULL
glucose value. The survivors become ``x`` (``L`` steps x 4 channels) and ``y``
(the ``H`` glucose values that follow).

Plan shape: the numbering window and the per-bucket aggregate share the
(subject_id, day) hash partitioning, so the whole job costs one shuffle. A
patient-day holds at most a few hundred readings (one every five minutes), so no
window partition or bucket grows with the size of the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HORIZON = 12
CHANNELS = ["cgm", "basal", "meal_bolus", "bolus"]
READING_ORDER = ["ts", "record_id", "upload_ts"]

WINDOW_KEY = ["subject_id", "day", "window_idx"]
DAY_WINDOWS = (
    "subject_id bigint, day date, "
    "windows array<struct<window_idx bigint, start_ts timestamp_ntz, x array<array<double>>, y array<double>>>"
)


def number_readings(clean: DataFrame) -> DataFrame:
    """Add ``reading_num`` = 1, 2, ... per (subject_id, day) in device-time order.

    Ties on device time are broken by record_id, then upload_ts; rows equal in
    all of these are identical copies, so their order does not matter. A NULL
    subject forms its own partition. Without a record id, ties are broken by the
    values of the readings.
    """
    order = READING_ORDER if "record_id" in clean.columns else ["ts", *CHANNELS]
    w = Window.partitionBy("subject_id", "day").orderBy(*order)
    return clean.withColumn("reading_num", F.row_number().over(w).cast("long"))


def assign_windows(numbered: DataFrame, context_steps: int, horizon: int = HORIZON) -> DataFrame:
    """Add ``window_idx``, ``step`` and ``is_context`` from the reading number."""
    size = context_steps + horizon
    pos = F.col("reading_num") - 1
    return numbered.select(
        "*",
        F.floor(pos / size).cast("long").alias("window_idx"),
        F.pmod(pos, F.lit(size)).cast("int").alias("step"),
    ).withColumn("is_context", F.col("step") < context_steps)


def complete_windows(clean: DataFrame, context_steps: int, horizon: int = HORIZON) -> DataFrame:
    """One row per complete window with its readings as structs ordered by step."""
    size = context_steps + horizon
    stepped = assign_windows(number_readings(clean), context_steps, horizon)
    reading = F.struct(
        "step", "ts", *[F.col(c) for c in CHANNELS]
    )
    grouped = stepped.groupBy(*WINDOW_KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("cgm").alias("_n_cgm"),
        F.collect_list(reading).alias("_readings"),
    )
    return grouped.filter(
        (F.col("n_rows") == size) & (F.col("_n_cgm") == size)
    ).select(*WINDOW_KEY, F.array_sort("_readings").alias("readings"), "n_rows")


def windows_to_sequences(windows: DataFrame, context_steps: int, horizon: int = HORIZON) -> DataFrame:
    """Turn ordered window readings into ``start_ts``, ``x`` (L x 4) and ``y`` (H)."""
    readings = F.col("readings")
    x = F.transform(
        F.slice(readings, 1, context_steps),
        lambda r: F.array(*[r[c] for c in CHANNELS]),
    )
    y = F.transform(F.slice(readings, context_steps + 1, horizon), lambda r: r["cgm"])
    return windows.select(
        *WINDOW_KEY,
        readings[0]["ts"].alias("start_ts"),
        x.alias("x"),
        y.alias("y"),
    )


def readings_by_day(clean: DataFrame, *more_keys: str, more: tuple[str, ...] = ()) -> DataFrame:
    """All readings of each patient-day in one row, in order, with the columns ``more`` besides their values."""
    readings = F.array_sort(F.collect_list(F.struct(*READING_ORDER, *CHANNELS, *more)))
    return clean.groupBy("subject_id", "day", *more_keys).agg(readings.alias("readings"))


def windows_of_readings(context_steps: int, horizon: int = HORIZON) -> Column:
    """The complete windows of the ordered array ``readings`` of a patient-day."""
    size = context_steps + horizon

    def window(index):
        rows = F.slice("readings", index * size + 1, size)
        return F.struct(
            index.cast("long").alias("window_idx"),
            rows[0]["ts"].alias("start_ts"),
            F.transform(F.slice(rows, 1, context_steps), lambda r: F.array(*[r[c] for c in CHANNELS])).alias("x"),
            F.transform(F.slice(rows, context_steps + 1, horizon), lambda r: r["cgm"]).alias("y"),
        )

    full = F.floor(F.size("readings") / size).cast("int")
    indices = F.slice(F.sequence(F.lit(0), full), F.lit(1), full)
    measured = lambda w: F.forall(w["x"], lambda r: r[0].isNotNull()) & F.forall(w["y"], lambda v: v.isNotNull())
    return F.filter(F.transform(indices, window), measured)


def windows_by_day(clean: DataFrame, context_steps: int, horizon: int = HORIZON, *more_keys: str) -> DataFrame:
    """All complete windows of each patient-day in one row, which has an empty array where there are none."""
    days = readings_by_day(clean, *more_keys)
    return days.select("subject_id", "day", windows_of_readings(context_steps, horizon).alias("windows"))


def steps_to_sequences(steps: DataFrame) -> DataFrame:
    """One context matrix per window from a row per step, whatever the order of the rows."""
    rows = F.array_sort(F.collect_list(F.struct("step", F.array(*CHANNELS).alias("values"))))
    return steps.groupBy(*WINDOW_KEY, "split").agg(
        F.min_by("ts", "step").alias("start_ts"), F.transform(rows, lambda r: r["values"]).alias("x")
    )


def build_sequences(clean: DataFrame, context_steps: int, horizon: int = HORIZON) -> DataFrame:
    """Complete windows of clean readings as (key, start_ts, x, y)."""
    return windows_to_sequences(complete_windows(clean, context_steps, horizon), context_steps, horizon)
