"""Exact global ordering without a single-partition sort.

``row_number()`` over an unpartitioned window moves every row to one task. For
exact positions in a total order we instead range-partition on the full sort key
(Spark samples the key, so even a value shared by a third of the rows is split
across partitions on the tie-breaking columns), number rows inside each range,
and add the sizes of the preceding ranges. Only one count per range reaches the
driver, and the number of ranges is chosen from the row count, so that list is
bounded by ``rows / rows_per_range``.

The numbered key table is checkpointed to the shared checkpoint folder so that
the per-range counts and the positions are computed from one fixed assignment
of rows to ranges, even if executors are lost and tasks rerun.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glucospark.session import work_dir

ROWS_PER_RANGE = 4_000_000


def with_global_position(
    df: DataFrame,
    order_cols: list[Column],
    out_col: str = "pos",
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Add ``out_col``: the 1-based position of each row in ``order_cols`` order.

    ``order_cols`` must be a total order (ties only between identical rows).
    """
    work_dir(df.sparkSession)  # make sure a reliable checkpoint folder is set
    n = df.count()
    ranges = max(1, math.ceil(n / rows_per_range))
    ranged = df.repartitionByRange(ranges, *order_cols).withColumn("_range", F.spark_partition_id())
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_range").orderBy(*order_cols))
    ).checkpoint(eager=True)
    sizes = dict(local.groupBy("_range").agg(F.max("_local").alias("c")).collect())
    offsets, running = [], 0
    for r in range(max(sizes, default=-1) + 1):
        offsets.append(running)
        running += sizes.get(r, 0)
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets] or [F.lit(0).cast("long")]),
                          F.col("_range") + 1)
    return local.withColumn(out_col, (offset + F.col("_local")).cast("long")).drop("_range", "_local")
