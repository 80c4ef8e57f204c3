"""Incremental jobs: apply the device log one upload day at a time.

The rows uploaded on one calendar day (by ``upload_ts``) form a batch. Each batch adds
one version to an append-only table; earlier versions are never rewritten, a job that
stops resumes with the first batch that is missing, and applying a batch again changes
nothing.

* ``merge_device_log_upserts`` keeps the current record of every ``record_id``.
* ``incremental_window_refresh`` keeps the 60-step windows: a version lists the
  patient-days that its batch touched, each with all its windows, and replaces these
  days in earlier versions.
* ``site_glucose_profile`` keeps summaries of each site's days, which are merged on reading.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glucospark.operators import cleaning, site_profiles, windows
from glucospark.operators.versions import VersionedTable, apply_batches, column_types, latest_per_key
from glucospark.plans.readings import DEDUPE_DEVICE_RECORDS_SQL
from glucospark.plans.windowing import SEQUENCES_60_SQL
from glucospark.session import materialize, new_table_path
from glucospark.sources import tables

MERGE_DEVICE_LOG_UPSERTS_SQL = DEDUPE_DEVICE_RECORDS_SQL

INCREMENTAL_WINDOW_REFRESH_SQL = f"""
SELECT subject_id, day, window_idx, start_ts, x, y FROM ({SEQUENCES_60_SQL}) AS s
"""


def upload_day() -> F.Column:
    return F.to_date("upload_ts").cast("string")


def staged_by_upload_day(log: DataFrame) -> tuple[DataFrame, list[str]]:
    """The log with a folder for each upload day (``batch``), and the days; only these reach the driver."""
    staged = materialize(log.withColumn("batch", upload_day()), "uploads", partition_by=["batch"])
    return staged, sorted(r.batch for r in staged.select("batch").distinct().collect())


def merge_device_log_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated device log keyed by record_id, kept current by one upload day at a time."""
    log = tables.device_log(spark, data_dir).where("record_id IS NOT NULL")
    staged, days = staged_by_upload_day(log)
    table = VersionedTable(spark, new_table_path(spark, "curated-log"))
    apply_batches(table, days, partial(changed_records, staged))
    return current_records(table, log)


def changed_records(staged: DataFrame, batch: str) -> DataFrame:
    """The latest upload of each record within one batch."""
    return cleaning.dedupe_records(staged.where(F.col("batch") == batch).drop("batch"))


def current_records(table: VersionedTable, log: DataFrame) -> DataFrame:
    return latest_per_key(table.read(column_types(log)), ["record_id"], ["upload_ts"]).select(*log.columns)


def incremental_window_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """60-step windows kept current by one upload day at a time."""
    clean = cleaning.clean_readings(tables.device_log(spark, data_dir))
    received = materialize(clean.withColumn("batch", upload_day()), "received-readings", partition_by=["day"])
    table = VersionedTable(spark, new_table_path(spark, "window-table"))
    refresh_windows(table, received)
    return current_windows(table)


def refresh_windows(table: VersionedTable, received: DataFrame, upto: str | None = None) -> int:
    """Apply the batches of ``received`` (clean readings with ``batch``) that the table lacks, ``upto`` one if given.

    Only days that gain readings are read; naming them lets the scan skip all others.
    """
    done = table.versions()
    if upto is not None:
        received = received.where(F.col("batch") <= upto)
    gaining = received.where(~F.col("batch").isin(done)).select("day").distinct().collect()
    so_far = received.where(F.col("day").isin([r.day for r in gaining]))
    return len(table.append_each(rebuilt_days(so_far, done)))


def rebuilt_days(received: DataFrame, done: list[str]) -> DataFrame:
    """``version, subject_id, day, windows``: for each batch not ``done``, the patient-days that gain readings by it.

    Their windows come from all readings received up to that batch. Readings are
    shuffled once for all batches; neighbouring days share a task, so that a batch is
    written by few of them.
    """
    days = windows.readings_by_day(received.repartitionByRange("day", "subject_id"), more=("batch",))
    batches = F.array_except(F.array_distinct("readings.batch"), F.lit(done).cast("array<string>"))
    versions = days.select("subject_id", "day", "readings", F.explode(batches).alias("version"))
    so_far = versions.withColumn("readings", F.filter("readings", lambda r: r["batch"] <= F.col("version")))
    return so_far.select("version", "subject_id", "day", windows.windows_of_readings(60).alias("windows"))


def current_windows(table: VersionedTable) -> DataFrame:
    """The windows of each patient-day's latest version."""
    days = latest_per_key(table.read(windows.DAY_WINDOWS), ["subject_id", "day"], ["version"])
    return days.select("subject_id", "day", F.inline("windows"))


def update_summaries(table: VersionedTable, log: DataFrame) -> list[str]:
    """Add the summaries of all upload days that the table lacks; returns these days."""
    missing = log.withColumn("batch", upload_day()).where(~F.col("batch").isin(table.versions()))
    readings = cleaning.with_device_time(missing).where("ts IS NOT NULL").select(
        "batch", "site_id", F.to_date("ts").alias("day"), F.col("pt_id").alias("subject_id"), F.col("cgm_val").alias("cgm")
    )
    return table.append_each(site_profiles.daily_summaries(readings))


def site_glucose_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-week glucose profile of every site for each day, from the summaries of all upload days."""
    table = VersionedTable(spark, new_table_path(spark, "site-summaries"), column="batch")
    update_summaries(table, tables.device_log(spark, data_dir))
    return site_profiles.site_profiles(table.read(site_profiles.SUMMARY))
