"""Jobs over the raw device log: validation, cleaning, bronze and current state.

Each job takes a session and the folder holding the tables and returns a
DataFrame. The ``*_SQL`` constants state the same results in plain SQL over
tables registered under their own names; tests run them in DuckDB as an
independent check of the Spark plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from glucospark.operators import cleaning
from glucospark.session import materialize
from glucospark.sources import tables

# Device-time validity and parsing, shared by the SQL statements below.
VALID_TS_SQL = (
    r"CASE WHEN regexp_full_match(device_dt_tm, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2} [AP]M') "
    r"THEN try_strptime(device_dt_tm, '%m/%d/%Y %I:%M:%S %p') END"
)

CLEAN_READINGS_SQL = f"""
SELECT record_id, upload_ts, pt_id AS subject_id, ts, CAST(ts AS DATE) AS day, cgm_val AS cgm,
       CASE WHEN basal_deliv_prev IS NULL OR isnan(basal_deliv_prev) THEN 0.0 ELSE basal_deliv_prev END AS basal,
       CASE WHEN meal_bolus IS NULL OR isnan(meal_bolus) THEN 0.0 ELSE meal_bolus END AS meal_bolus,
       CASE WHEN bolus_deliv_prev IS NULL OR isnan(bolus_deliv_prev) THEN 0.0 ELSE bolus_deliv_prev END AS bolus
FROM (SELECT *, {VALID_TS_SQL} AS ts FROM device_log) AS parsed
WHERE ts IS NOT NULL
"""

VALID_ROW_COUNT_SQL = f"""
SELECT count(*) FILTER (WHERE ts IS NOT NULL) AS valid_rows, count(*) AS total_rows,
       count(*) - count(*) FILTER (WHERE ts IS NOT NULL) AS rejected_rows
FROM (SELECT {VALID_TS_SQL} AS ts FROM device_log) AS parsed
"""

FIRST_VALID_TIMESTAMPS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY ts, record_id, upload_ts) AS INTEGER) AS rank,
       record_id, pt_id, device_dt_tm, ts
FROM (SELECT *, {VALID_TS_SQL} AS ts FROM device_log) AS parsed
WHERE ts IS NOT NULL
ORDER BY ts, record_id, upload_ts
LIMIT 5
"""

TIMESTAMP_REJECTS_SQL = f"""
SELECT record_id, pt_id, device_dt_tm, upload_ts,
       CASE WHEN device_dt_tm IS NULL THEN 'null'
            WHEN NOT regexp_full_match(device_dt_tm, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}} \\d{{1,2}}:\\d{{2}}:\\d{{2}} [AP]M') THEN 'pattern'
            ELSE 'calendar' END AS reason
FROM (SELECT *, {VALID_TS_SQL} AS ts FROM device_log) AS parsed
WHERE ts IS NULL
"""

BRONZE_READINGS_SQL = """
SELECT record_id, pt_id, device_dt_tm, cgm_val, basal_deliv_prev, meal_bolus, bolus_deliv_prev, upload_ts
FROM device_log
WHERE pt_id IS NOT NULL AND device_dt_tm IS NOT NULL AND cgm_val IS NOT NULL
"""

DEDUPE_DEVICE_RECORDS_SQL = """
SELECT DISTINCT ON (record_id) record_id, pt_id, site_id, device_dt_tm, cgm_val, basal_deliv_prev,
       meal_bolus, bolus_deliv_prev, dev_serial, note, upload_ts
FROM device_log
WHERE record_id IS NOT NULL
ORDER BY record_id, upload_ts DESC
"""


def raw_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.device_log(spark, data_dir)


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid device readings, typed, with the day derived and doses filled."""
    return cleaning.clean_readings(raw_log(spark, data_dir))


def valid_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid, total and rejected row counts of the device log."""
    return cleaning.valid_row_counts(raw_log(spark, data_dir))


def first_valid_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five earliest valid device times."""
    return cleaning.first_valid_timestamps(raw_log(spark, data_dir), 5)


def timestamp_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with invalid device times and why, written as a quarantine table."""
    return materialize(cleaning.timestamp_rejects(raw_log(spark, data_dir)), "timestamp_rejects")


def bronze_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze layer of the device log, written as a table."""
    return materialize(cleaning.bronze_readings(raw_log(spark, data_dir)), "bronze_readings")


def dedupe_device_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record_id with its latest upload."""
    return cleaning.dedupe_records(raw_log(spark, data_dir))
