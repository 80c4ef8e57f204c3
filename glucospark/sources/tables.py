"""Readers for the trial tables stored as Parquet, one file or folder per table.

Every reader selects its columns by name, so Parquet column pruning keeps scans
narrow, and Spark's filter pushdown reaches the files for any later filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DEVICE_LOG_COLUMNS = [
    "record_id",
    "pt_id",
    "site_id",
    "device_dt_tm",
    "cgm_val",
    "basal_deliv_prev",
    "meal_bolus",
    "bolus_deliv_prev",
    "dev_serial",
    "note",
    "upload_ts",
]

PATIENT_COLUMNS = [
    "pt_id",
    "site_id",
    "enroll_date",
    "age_years",
    "sex",
    "arm",
    "weight_kg",
    "onset_year",
]

SITE_COLUMNS = ["site_id", "site_name", "region", "time_zone", "activated_date"]

CONTEXT_FILE_COLUMNS = ["file_id", "path", "received_ts", "content"]

FORECAST_LOG_COLUMNS = [
    "forecast_id",
    "pt_id",
    "issued_ts",
    "variant",
    "context_steps",
    "predicted_cgm",
    "model_version",
    "created_ts",
]


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


def device_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "device_log", DEVICE_LOG_COLUMNS)


def patients(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "patients", PATIENT_COLUMNS)


def sites(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sites", SITE_COLUMNS)


def context_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "context_files", CONTEXT_FILE_COLUMNS)


def forecast_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "forecast_log", FORECAST_LOG_COLUMNS)


def table_state(spark: SparkSession, data_dir: str, name: str) -> tuple[int, int]:
    """Size and time of the last change of a table, which differ once rows have arrived."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.getContentSummary(path).getLength(), files.getFileStatus(path).getModificationTime()
