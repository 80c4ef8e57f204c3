"""Session helpers: building a session and locating the shared working folder.

Jobs that persist intermediate or final tables write them below the folder the
cluster names in ``spark.checkpoint.dir``. That folder is shared by all
executors, so a written table survives the loss of any executor. A folder of our
own is created only when the setting is absent and Spark runs in local mode (as
in tests); on a cluster the setting is required.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession


def build_session(
    master: str = "local[*]",
    app_name: str = "glucospark",
    shuffle_partitions: int = 8,
    extra_conf: dict | None = None,
) -> SparkSession:
    """Return a session with the settings the jobs assume.

    Adaptive execution is on so that shuffle partitions are coalesced or split
    at run time, and the session time zone is irrelevant to the results because
    device times are parsed as zone-less ``timestamp_ntz`` values.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables: the session's checkpoint folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="glucospark-"))
    return sc.getCheckpointDir().rstrip("/")


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path below the shared folder for a table called ``name``."""
    return f"{work_dir(spark)}/glucospark/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and return the table read back.

    This cuts the lineage: later stages read the written files instead of
    recomputing upstream shuffles, and the files outlive lost executors.
    """
    spark = df.sparkSession
    path = new_table_path(spark, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers.

    Jobs with Python stages run functions from this package on executors. A zip
    of the package is written to a temporary folder of the driver once per
    application and handed to ``addPyFile``, which copies it to every executor
    whatever storage the shared folder lies in.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="glucospark-code-")), "glucospark.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(root):
            for name in files:
                if name.endswith((".py", ".sql", ".txt")):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.join("glucospark", os.path.relpath(full, root)))
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
