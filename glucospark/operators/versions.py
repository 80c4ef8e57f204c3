"""Tables that only grow: each batch adds a version, and no file is ever rewritten.

A version is written to a hidden folder and then renamed to ``version=<name>`` in the
table's folder. It is there as a whole or not at all, whatever fails in between, and
the versions that exist are the record of the batches applied. The current state of a
table follows on reading: for each key, the row that is greatest in some order, which
ends with the version where a later batch replaces an earlier one.

Renaming a folder is one step on HDFS and local file systems. Names of versions sort
in the order in which they were added.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glucospark.operators.profiles import TASKS_PER_SPLIT


class VersionedTable:
    """A folder of versions; ``column`` names the folders, and ``format`` is any file format Spark writes."""

    def __init__(self, spark: SparkSession, path: str, column: str = "version", format: str = "parquet"):
        self.spark, self.path, self.column, self.format = spark, path.rstrip("/"), column, format
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._files = self._hadoop.Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def versions(self) -> list[str]:
        folder = self._hadoop.Path(self.path)
        if not self._files.exists(folder):
            return []
        names = [entry.getPath().getName() for entry in self._files.listStatus(folder)]
        return sorted(name.partition("=")[2] for name in names if name.startswith(f"{self.column}="))

    def write(self, rows: DataFrame) -> str:
        """Write rows where no reader sees them, and return the place for ``add``."""
        hidden = f"{self.path}/_new-{uuid.uuid4().hex}"
        rows.write.format(self.format).save(hidden)
        return hidden

    def add(self, version: str, written: str) -> None:
        """Make written rows visible as a version, unless it is there already."""
        place = self._hadoop.Path(f"{self.path}/{self.column}={version}")
        if not self._files.exists(place) and not self._files.rename(self._hadoop.Path(written), place):
            raise OSError(f"could not add version {version} to {self.path}")

    def append(self, version: str, rows: DataFrame) -> None:
        """Add a version; one that exists stays as it is, so a batch may be applied again."""
        if version not in self.versions():
            self.add(version, self.write(rows))

    def append_each(self, rows: DataFrame) -> list[str]:
        """Add a version for each value of the version column in ``rows``, written by one job.

        Values that have a version already are left out; returns those that are new.
        """
        hidden = f"{self.path}/_new-{uuid.uuid4().hex}"
        missing = rows.where(~F.col(self.column).isin(self.versions()))
        missing.write.format(self.format).partitionBy(self.column).save(hidden)
        folders = [entry.getPath().getName() for entry in self._files.listStatus(self._hadoop.Path(hidden))]
        new = sorted(name.partition("=")[2] for name in folders if name.startswith(f"{self.column}="))
        for version in new:
            self.add(version, f"{hidden}/{self.column}={version}")
        return new

    def read(self, columns: str) -> DataFrame:
        """All rows of all versions, with the version's name as a column; ``columns`` are those of the rows and their types."""
        whole = f"{columns}, {self.column} string"
        if not self.versions():
            return self.spark.createDataFrame([], whole)
        return self.spark.read.format(self.format).schema(whole).load(self.path)


def column_types(df: DataFrame) -> str:
    """The columns of ``df`` as ``VersionedTable.read`` takes them."""
    return ", ".join(f"{name} {kind}" for name, kind in df.dtypes)


def latest_per_key(df: DataFrame, key_cols: list[str], order_cols: list[str]) -> DataFrame:
    """Per key, the row greatest in ``order_cols`` (an aggregate, no sort), for a ``df`` just read from files.

    Where nearly every row has a key of its own, all rows are shuffled, so they are dealt to more tasks
    the larger the table is.
    """
    payload = [c for c in df.columns if c not in key_cols]
    dealt = df.repartition(max(1, TASKS_PER_SPLIT * df.rdd.getNumPartitions()), *key_cols)
    best = dealt.groupBy(*key_cols).agg(F.max_by(F.struct(*payload), F.struct(*order_cols)).alias("_r"))
    return best.select(*key_cols, *[F.col(f"_r.{c}").alias(c) for c in payload]).select(*df.columns)


def apply_batches(table: VersionedTable, batches: Iterable[str], rows_of: Callable[[str], DataFrame], at_once: int = 8) -> int:
    """Add a version for each batch the table lacks, in order; returns how many were added.

    ``rows_of`` gives a batch's version from the batches up to it, never from the table,
    so a few can be written side by side. They still become visible one by one in
    order: after a stop, the table holds all batches up to some point and none beyond.
    """
    done = set(table.versions())
    pending = [b for b in sorted(batches) if b not in done]
    with ThreadPoolExecutor(at_once) as pool:
        for at in range(0, len(pending), at_once):
            group = pending[at : at + at_once]
            for batch, written in zip(group, pool.map(lambda b: table.write(rows_of(b)), group)):
                table.add(batch, written)
    return len(pending)
