"""Reader for the raw device export: delimited text with a header line in every file.

Spark's CSV reader binds columns by position and takes their names from one file, so
files with differing columns would be misread. This reader finds the header line of
each file, reads all files of one header together with a schema of exactly its
columns, picks the wanted ones by name and puts the groups together. There is one
group for each different header, whatever the number of files and columns.
"""

from __future__ import annotations

import re
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The export's columns the jobs use, and their types.
RAW_TEXT_SCHEMA = {
    "record_id": "bigint",
    "pt_id": "bigint",
    "device_dt_tm": "string",
    "cgm_val": "double",
    "basal_deliv_prev": "double",
    "meal_bolus": "double",
    "bolus_deliv_prev": "double",
}


def first_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file, header``: the first line of each text file under ``path`` that isn't empty.

    Only the line at a file's lowest row number counts, so no later line can pass for a
    header whatever it says. A partial aggregate leaves one line for each task and file.
    """
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("at"))
    numbered = lines.where(F.trim("value") != "").withColumn("row", F.monotonically_increasing_id())
    return numbered.groupBy("file").agg(F.min_by("value", F.struct("at", "row")).alias("header"))


def read_device_log_text(
    spark: SparkSession,
    path: str,
    sep: str = "|",
    columns: dict[str, str] | None = None,
    names: dict[str, str] | None = None,
) -> DataFrame:
    """Read delimited device exports under ``path`` into typed columns selected by name.

    ``columns`` maps the wanted columns to their types; ``names`` gives the export's own
    name of a column where it differs, as in ``{"device_dt_tm": "DeviceDtTm"}``. Columns
    that a file lacks, empty fields and numbers that cannot be read are NULL. The header
    is the first line of each file and must name the device time; a file whose first
    line doesn't raises ``ValueError``.
    """
    wanted = columns or RAW_TEXT_SCHEMA
    theirs = {column: (names or {}).get(column, column) for column in wanted}
    time_column = theirs.get("device_dt_tm", next(iter(theirs.values())))
    fields = F.split(F.regexp_replace("header", '[\\r"]', ""), re.escape(sep))
    headers = first_lines(spark, path).groupBy(fields.alias("fields")).agg(F.collect_list("file").alias("files")).collect()
    if unnamed := [h.files[0] for h in headers if time_column not in h.fields]:
        raise ValueError(f"the first line of {unnamed[0]} has no column {time_column!r}")

    def read(header: list[str], files: list[str]) -> DataFrame:
        places = {name: f"c{i}" for i, name in reversed(list(enumerate(header)))}
        schema = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(header))])
        rows = spark.read.csv(
            [unquote(f) for f in files], schema=schema, sep=sep, header=True, multiLine=True,
            ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
        )
        return rows.select(
            *((F.col(places[theirs[c]]) if theirs[c] in places else F.lit(None)).try_cast(kind).alias(c) for c, kind in wanted.items())
        )

    if not headers:
        return spark.createDataFrame([], ", ".join(f"{c} {kind}" for c, kind in wanted.items()))
    return reduce(DataFrame.unionAll, [read(h.fields, h.files) for h in headers])
