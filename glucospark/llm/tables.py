"""Reading the corpus tables, and small helpers the operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows of a few numbers up to which a side is broadcast (some 30 MB); a larger side is joined by a shuffle.
BROADCAST_ROWS = 1_000_000


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored_order() -> list[Column]:
    """What sorts the rows of a table just read from Parquet files as they were written.

    Spark deals files to tasks by size, so the order of partitions says nothing. Files
    that Spark wrote go by the number in their names, which may outgrow its five digits.
    """
    file = F.col("_metadata.file_path")
    return [F.regexp_extract(file, r"part-(\d+)-[^/]*$", 1).try_cast("long"), F.length(file), file, F.col("_metadata.row_index")]


def broadcast_if_small(df: DataFrame, weight: Column | None = None) -> DataFrame:
    """Mark a materialized ``df`` for broadcasting only if it has at most ``BROADCAST_ROWS`` rows.

    ``weight`` counts a row as several, where it holds an array.
    """
    rows = df.agg(F.sum(weight if weight is not None else F.lit(1))).first()[0] or 0
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def utf8(text: str | None) -> bytes:
    """The UTF-8 bytes of a text; a null text is an empty one."""
    return (text or "").encode("utf-8")
