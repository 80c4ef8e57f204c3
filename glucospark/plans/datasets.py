"""The raw-log job: validate, clean, window, split in time order, write the dataset.

``prepare_split_dataset`` is the backbone that most other jobs read. Its plan:

1. scan the log with only the seven needed columns;
2. parse device times and fill doses (narrow);
3. number readings per patient-day and collect complete windows (one shuffle);
4. write the windows to the shared folder (cuts lineage, survives lost executors);
5. order the narrow key table globally by range partitioning and fix the split
   boundaries (no single-partition sort, the windows themselves never move);
6. write the sequences partitioned by ``split`` so readers of one split prune
   the others at the file level.

Prepared datasets are memoised per (application, state of the log, context length)
so that jobs run in one session share one written copy.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from glucospark.operators import cleaning, split as splitting, windows
from glucospark.session import new_table_path
from glucospark.sources import tables

log = logging.getLogger("glucospark")

RAW_COLUMNS = [
    "record_id", "pt_id", "device_dt_tm", "cgm_val",
    "basal_deliv_prev", "meal_bolus", "bolus_deliv_prev", "upload_ts",
]

SEQUENCE_SCHEMA = (
    "subject_id bigint, day date, window_idx bigint, start_ts timestamp_ntz, "
    "x array<array<double>>, y array<double>, split string"
)


@dataclass
class PreparedDataset:
    context_steps: int
    horizon: int
    path: str
    sequences: DataFrame  # key, start_ts, x, y, split
    windows: DataFrame  # key, readings (L + H structs ordered by step), n_rows
    positions: DataFrame  # key, start_ts, order_pos, split
    split_expr: Column  # the split of a row carrying start_ts and the window key
    valid_rows: int
    total_rows: int
    n_train: int
    n_val: int
    n_test: int

    def split(self, name: str) -> DataFrame:
        return self.sequences.filter(F.col("split") == name)

    def summary(self) -> dict:
        return {
            "context_steps": self.context_steps,
            "windows": {"train": self.n_train, "val": self.n_val, "test": self.n_test},
            "x_shape": [self.context_steps, len(windows.CHANNELS)],
            "y_len": self.horizon,
            "valid_rows": self.valid_rows,
            "total_rows": self.total_rows,
        }


def read_sequences(spark: SparkSession, path: str, split: str | None = None) -> DataFrame:
    """A sequence dataset written earlier, in this or another session; all splits unless one is named."""
    sequences = spark.read.schema(SEQUENCE_SCHEMA).parquet(path)
    return sequences if split is None else sequences.where(F.col("split") == split)


def prepare_split_dataset(
    spark: SparkSession,
    raw: DataFrame,
    context_steps: int,
    horizon: int = windows.HORIZON,
    out_path: str | None = None,
) -> PreparedDataset:
    """Raw device log to the split sequence dataset, written as Parquet."""
    observed = Observation(f"raw_log_{context_steps}")
    valid = F.col("ts").isNotNull()
    parsed = cleaning.with_device_time(raw.select(*(c for c in RAW_COLUMNS if c in raw.columns))).observe(
        observed, F.count(F.lit(1)).alias("total_rows"), F.count_if(valid).alias("valid_rows")
    )
    clean = cleaning.clean_parsed(parsed)
    complete = windows.complete_windows(clean, context_steps, horizon)

    staged_path = new_table_path(spark, f"windows_{context_steps}")
    complete.write.parquet(staged_path)
    # Spark reports no observation for a plan without rows.
    counts = {} if raw.isEmpty() else observed.get
    staged = spark.read.schema(complete.schema).parquet(staged_path)
    seqs = windows.windows_to_sequences(staged, context_steps, horizon)

    ts = splitting.temporal_split(seqs)
    path = out_path or new_table_path(spark, f"sequences_{context_steps}")
    seqs.withColumn("split", ts.split_expr).write.partitionBy("split").parquet(path)
    sequences = read_sequences(spark, path)

    prepared = PreparedDataset(
        context_steps, horizon, path, sequences, staged, ts.positions, ts.split_expr,
        int(counts.get("valid_rows", 0)), int(counts.get("total_rows", 0)),
        ts.n_train, ts.n_val, ts.n_test,
    )
    log.info("prepared sequence dataset %s", prepared.summary())
    return prepared


_PREPARED: dict[tuple, PreparedDataset] = {}


def prepared_dataset(spark: SparkSession, data_dir: str, context_steps: int) -> PreparedDataset:
    """The prepared dataset for ``data_dir``'s device log, built once per session and state of the log."""
    state = tables.table_state(spark, data_dir, "device_log")
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), state, context_steps)
    if key not in _PREPARED:
        raw = tables.read_table(spark, data_dir, "device_log", RAW_COLUMNS)
        _PREPARED[key] = prepare_split_dataset(spark, raw, context_steps)
    return _PREPARED[key]
