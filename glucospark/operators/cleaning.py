"""Row-level cleaning of the raw device log.

All operators here are narrow (no shuffle) except ``dedupe_records``, which
aggregates by ``record_id`` with a map-side partial aggregate, so even a record
sent thousands of times costs one row per map task before the exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glucospark.functions.device_time import parse_device_time, reject_reason

DOSE_SOURCES = {
    "basal": "basal_deliv_prev",
    "meal_bolus": "meal_bolus",
    "bolus": "bolus_deliv_prev",
}


def zero_if_missing(c: Column | str) -> Column:
    """Dose value with NULL and NaN read as 0 (a missing dose means none delivered)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isNull() | F.isnan(col), F.lit(0.0)).otherwise(col)


def with_device_time(raw: DataFrame, text_col: str = "device_dt_tm", out_col: str = "ts") -> DataFrame:
    """Add the parsed device time; NULL where the text is not a valid device time."""
    return raw.withColumn(out_col, parse_device_time(text_col))


def clean_readings(raw: DataFrame) -> DataFrame:
    """Typed, validated readings: valid device time parsed, day derived, doses filled.

    Rows whose device time is invalid are dropped (see ``timestamp_rejects`` for
    them); repeated rows are kept; a NULL glucose value stays NULL so that it can
    void its window later.
    """
    return clean_parsed(with_device_time(raw.select(
        "record_id", "upload_ts", "pt_id", "device_dt_tm", "cgm_val",
        *DOSE_SOURCES.values(),
    )))


def clean_parsed(parsed: DataFrame) -> DataFrame:
    """``clean_readings`` for a log that already carries the parsed ``ts``; record id and upload time may be absent."""
    return parsed.filter(F.col("ts").isNotNull()).select(
        *(c for c in ("record_id", "upload_ts") if c in parsed.columns),
        F.col("pt_id").alias("subject_id"),
        "ts",
        F.to_date("ts").alias("day"),
        F.col("cgm_val").alias("cgm"),
        *[zero_if_missing(src).alias(name) for name, src in DOSE_SOURCES.items()],
    )


def timestamp_rejects(raw: DataFrame) -> DataFrame:
    """Rows whose device time fails validation, with the reason, so none vanish silently."""
    parsed = with_device_time(raw.select("record_id", "pt_id", "device_dt_tm", "upload_ts"))
    return (
        parsed.withColumn("reason", reject_reason("device_dt_tm", "ts"))
        .filter(F.col("reason").isNotNull())
        .select("record_id", "pt_id", "device_dt_tm", "upload_ts", "reason")
    )


def valid_row_counts(raw: DataFrame) -> DataFrame:
    """One row: valid, total and rejected device-log rows, in a single scan."""
    valid = parse_device_time("device_dt_tm").isNotNull()
    return raw.select("device_dt_tm").agg(
        F.count_if(valid).alias("valid_rows"),
        F.count(F.lit(1)).alias("total_rows"),
    ).withColumn("rejected_rows", F.col("total_rows") - F.col("valid_rows"))


def first_valid_timestamps(raw: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` valid rows with the smallest device time (ties: record_id, upload_ts).

    ``orderBy(...).limit(n)`` plans as a top-k: each task keeps its own best
    ``n`` rows, so only ``n`` rows per task reach the final merge.
    """
    parsed = with_device_time(raw.select("record_id", "pt_id", "device_dt_tm", "upload_ts"))
    top = parsed.filter(F.col("ts").isNotNull()).orderBy("ts", "record_id", "upload_ts").limit(n)
    return top.select(
        F.row_number().over(_single_ordered_window()).cast("int").alias("rank"),
        "record_id", "pt_id", "device_dt_tm", "ts",
    )


def _single_ordered_window():
    from pyspark.sql import Window

    # Applied to at most n rows after the top-k, so one partition is fine.
    return Window.orderBy("ts", "record_id", "upload_ts")


def bronze_readings(raw: DataFrame) -> DataFrame:
    """Bronze layer: relevant raw columns, rows missing a required value dropped.

    Values are unchanged: the device time is not parsed or trimmed and dose
    NULLs stay NULL.
    """
    return raw.select(
        "record_id", "pt_id", "device_dt_tm", "cgm_val",
        "basal_deliv_prev", "meal_bolus", "bolus_deliv_prev", "upload_ts",
    ).dropna(subset=["pt_id", "device_dt_tm", "cgm_val"])


def dedupe_records(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Current state of the log: one row per record_id, the latest upload winning.

    Rows equal in (record_id, upload_ts) are identical copies, so the row with
    the greatest upload_ts is well defined. ``max_by`` is a declarative
    aggregate: Spark combines it map-side, so exact repeats and hot record ids
    shrink before the shuffle.
    """
    cols = columns or raw.columns
    payload = [c for c in cols if c != "record_id"]
    latest = (
        raw.filter(F.col("record_id").isNotNull())
        .groupBy("record_id")
        .agg(F.max_by(F.struct(*payload), F.col("upload_ts")).alias("r"))
    )
    return latest.select("record_id", *[F.col(f"r.{c}").alias(c) for c in payload]).select(*cols)
