"""Jobs over uploaded prediction-request files (``.npy`` context windows)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glucospark.session import materialize
from glucospark.sources import npy, tables

LATEST_CONTEXT_PER_PATH_SQL = """
SELECT path, arg_max(file_id, (received_ts, file_id)) AS file_id, max(received_ts) AS received_ts,
       arg_max(octet_length(content), (received_ts, file_id)) AS content_bytes,
       count(DISTINCT file_id) AS versions
FROM context_files GROUP BY path
"""


def decode_context_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every uploaded file decoded to a 60 x 4 matrix, or flagged with an error."""
    files = tables.context_files(spark, data_dir)
    return npy.decode_context_files(files).select("file_id", "path", "received_ts", "x", "error")


def validate_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded files counted by validation outcome."""
    decoded = decode_context_files(spark, data_dir)
    return decoded.groupBy(npy.error_outcome().alias("outcome")).agg(
        F.count(F.lit(1)).alias("files"), F.count_distinct("file_id").alias("distinct_files")
    )


def latest_context_catalogue(files: DataFrame) -> DataFrame:
    """One row per path: its newest upload (ties: larger file_id) and version count."""
    newest = F.struct("received_ts", "file_id")
    return files.groupBy("path").agg(
        F.max_by(F.struct("file_id", "received_ts", F.length("content").cast("long").alias("n")), newest).alias("r"),
        F.count_distinct("file_id").alias("versions"),
    ).select(
        "path",
        F.col("r.file_id").alias("file_id"),
        F.col("r.received_ts").alias("received_ts"),
        F.col("r.n").alias("content_bytes"),
        "versions",
    )


def latest_context_per_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue of context files keyed by path, written as a table."""
    files = tables.context_files(spark, data_dir)
    return materialize(latest_context_catalogue(files), "context_catalogue")
