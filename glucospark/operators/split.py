"""Time-ordered train / validation / test split and per-epoch training batches.

Windows are ordered by (start_ts, subject_id with NULL first, day, window_idx).
Of ``n`` windows the first ``floor(0.8 n)`` are train, the next ``floor(0.1 n)``
validation and the rest test. Sizes depend only on ``n``.

Exact positions come from ``with_global_position`` on the narrow key table.
The heavy window table is never joined back: the split of a window follows from
comparing its sort key with the two boundary keys, a per-row expression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glucospark.operators.ordering import with_global_position

SPLITS = ["train", "val", "test"]


def split_sizes(n: int, train_tenths: int = 8, val_tenths: int = 1) -> tuple[int, int, int]:
    """(train, val, test) sizes: floor(0.8 n), floor(0.1 n) and the rest, in integers."""
    n_train = n * train_tenths // 10
    n_val = n * val_tenths // 10
    return n_train, n_val, n - n_train - n_val


def split_order() -> list[Column]:
    return [
        F.col("start_ts").asc(),
        F.col("subject_id").asc_nulls_first(),
        F.col("day").asc(),
        F.col("window_idx").asc(),
    ]


def _sort_key() -> Column:
    """The split order as one comparable struct (NULL subject sorts first)."""
    return F.struct(
        F.col("start_ts"),
        F.col("subject_id").isNotNull(),
        F.coalesce(F.col("subject_id"), F.lit(0).cast("long")),
        F.col("day"),
        F.col("window_idx"),
    )


def _key_literal(row) -> Column:
    return F.struct(
        F.lit(row["start_ts"].isoformat(sep=" ")).cast("timestamp_ntz"),
        F.lit(row["subject_id"] is not None),
        F.lit(row["subject_id"] if row["subject_id"] is not None else 0).cast("long"),
        F.lit(row["day"].isoformat()).cast("date"),
        F.lit(row["window_idx"]).cast("long"),
    )


@dataclass
class TemporalSplit:
    """Window positions plus the boundary keys that decide each window's split."""

    positions: DataFrame  # key, start_ts, order_pos, split
    n_train: int
    n_val: int
    n_test: int
    split_expr: Column  # evaluates to the split of a window row


def temporal_split(windows: DataFrame) -> TemporalSplit:
    keys = windows.select("subject_id", "day", "window_idx", "start_ts")
    positioned = with_global_position(keys, split_order(), out_col="order_pos")
    n = positioned.count()
    n_train, n_val, n_test = split_sizes(n)
    by_pos = F.col("order_pos")
    positions = positioned.withColumn(
        "split",
        F.when(by_pos <= n_train, "train").when(by_pos <= n_train + n_val, "val").otherwise("test"),
    ).select("subject_id", "day", "window_idx", "start_ts", "order_pos", "split")

    marks = [p for p in (n_train, n_train + n_val) if p > 0]
    bounds = {r["order_pos"]: r for r in positioned.filter(by_pos.isin(marks)).collect()} if marks else {}
    expr = F.lit("test")
    if n_train + n_val > 0:
        expr = F.when(_sort_key() <= _key_literal(bounds[n_train + n_val]), F.lit("val")).otherwise(expr)
    if n_train > 0:
        expr = F.when(_sort_key() <= _key_literal(bounds[n_train]), F.lit("train")).otherwise(expr)
    return TemporalSplit(positions, n_train, n_val, n_test, expr)


def epoch_batches(
    positions: DataFrame,
    n_train: int,
    n_val: int,
    epochs: int = 3,
    seed: int = 42,
    batch_size: int = 64,
) -> DataFrame:
    """Batch numbers per epoch: train reshuffled every epoch, val and test in split order.

    The shuffle order is ``xxhash64(key, seed, epoch)`` with the key as tie-breaker,
    so it differs between epochs and repeats for the same seed and epoch.
    Train rows are replicated once per epoch with ``explode`` (no join).
    """
    key = ["subject_id", "day", "window_idx"]
    train = positions.filter(F.col("split") == "train").select(
        *key, "split", F.explode(F.sequence(F.lit(1), F.lit(epochs))).alias("epoch")
    )
    shuffle_key = F.xxhash64(*[F.col(k) for k in key], F.lit(seed), F.col("epoch"))
    ordered = with_global_position(
        train.withColumn("_h", shuffle_key),
        [F.col("epoch"), F.col("_h"), *[F.col(k).asc_nulls_first() for k in key]],
        out_col="_pos",
    )
    in_epoch = F.col("_pos") - (F.col("epoch") - 1) * F.lit(n_train) - 1
    train_batches = ordered.select(
        F.col("epoch").cast("int"), *key, "split", F.floor(in_epoch / batch_size).cast("long").alias("batch")
    )
    start = F.when(F.col("split") == "val", F.lit(n_train)).otherwise(F.lit(n_train + n_val))
    held_out = positions.filter(F.col("split") != "train").select(
        F.lit(0).alias("epoch"), *key, "split",
        F.floor((F.col("order_pos") - start - 1) / batch_size).cast("long").alias("batch"),
    )
    return train_batches.unionByName(held_out)
