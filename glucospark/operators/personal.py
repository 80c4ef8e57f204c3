"""A forecaster for every subject, which starts from the one fitted to all.

A subject's own weights minimise the mean squared error over its windows plus
``CLOSENESS`` times the squared distance from the weights of all subjects. Subjects with
little to tell thus keep the common forecaster.

All fits follow from sums over windows. The windows are dealt to tasks in the order of
subjects, and a task adds up one subject at a time, so neither the number of subjects
nor the windows of one of them need to fit in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glucospark.operators.linear import LinearForecaster, WindowSums, fit_weights, products_of_values
from glucospark.operators.ordering import with_global_position
from glucospark.operators.sums import matrix
from glucospark.session import ship_package

CLOSENESS = 10.0
#: ``personal`` and ``unseen`` hold a row for each horizon: an intercept and the weights of the raw context, in mg/dL.
MODELS = "subject_id bigint, personal array<array<double>>, unseen array<array<double>>"


def subject_splits(windows: DataFrame) -> DataFrame:
    """``windows`` with ``part``: the first 80 % of a subject's windows are ``train``, the last 10 % or more ``test``.

    The windows between them are left out, and so are those without a subject, or of one that lacks either part.
    """
    windows, key = windows.where("subject_id IS NOT NULL"), F.struct("start_ts", "window_idx")
    ordered = with_global_position(windows.select("subject_id", "start_ts", "window_idx"), [F.col(c) for c in ("subject_id", "start_ts", "window_idx")])
    sizes = ordered.groupBy("subject_id").agg(F.min("pos").alias("first"), F.count("*").alias("n"))
    place = F.col("pos") - F.col("first")
    train, unused = F.expr("n * 8 div 10"), F.expr("n div 10")
    bounds = ordered.join(sizes, "subject_id").groupBy("subject_id").agg(
        F.max(F.when(place < train, key)).alias("last_train"), F.min(F.when(place >= train + unused, key)).alias("first_test")
    )
    part = F.when(key <= F.col("last_train"), "train").when(key >= F.col("first_test"), "test")
    both = bounds.where("last_train IS NOT NULL AND first_test IS NOT NULL")
    return windows.join(both, "subject_id").withColumn("part", part).where("part IS NOT NULL").drop("last_train", "first_test")


def _added_by_subject(batches: Iterator[pa.RecordBatch], measure) -> Iterator[tuple[int, np.ndarray]]:
    """``subject, sum`` of what ``measure`` makes of each run of rows, from batches sorted by subject."""
    current, total = None, None
    for batch in batches:
        subjects = batch.column(0).to_numpy()
        starts = np.flatnonzero(np.append(True, subjects[1:] != subjects[:-1])) if len(subjects) else []
        for start, end in zip(starts, [*starts[1:], len(subjects)]):
            found = measure(*(matrix(c.slice(start, end - start)) for c in batch.columns[1:]))
            if subjects[start] != current:
                if total is not None:
                    yield current, total
                current, total = int(subjects[start]), found
            else:
                total = total + found
    if total is not None:
        yield current, total


def fit_personal(train: DataFrame, everyone: WindowSums, pooled: LinearForecaster) -> DataFrame:
    """``MODELS`` of all subjects in ``train``, over which ``everyone`` holds the sums.

    ``unseen`` is fitted like ``pooled``, but without the subject's own windows; it is null if there are no others.
    """
    upper = np.triu_indices(1 + len(everyone.mean))  # products are the same in either order

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for subject, sums in _added_by_subject(batches, products_of_values):
            half = sums.reshape(1 + len(everyone.mean), -1)[upper]
            yield pa.RecordBatch.from_pydict({"subject_id": pa.array([subject], pa.int64()), "sums": [half]})

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("subject_id", pa.int64()), *((c, pa.list_(pa.list_(pa.float64()))) for c in ("personal", "unseen"))])
        for subject, half in _added_by_subject(batches, lambda sums: sums.sum(axis=0)):
            sums = np.zeros((1 + len(everyone.mean),) * 2)
            sums[upper] = half
            own = WindowSums.of(sums + np.triu(sums, 1).T, everyone.context_steps)
            others = everyone.without(own)
            personal = fit_weights(own, pooled.features, CLOSENESS, pooled.weights).raw_weights().tolist()
            unseen = fit_weights(others, pooled.features).raw_weights().tolist() if others else None
            yield pa.RecordBatch.from_pylist([{"subject_id": subject, "personal": personal, "unseen": unseen}], schema)

    ship_package(train.sparkSession)
    dealt = train.select("subject_id", F.flatten("x").alias("x"), "y", "start_ts").repartitionByRange("subject_id", "start_ts")
    sums = dealt.sortWithinPartitions("subject_id").drop("start_ts").mapInArrow(summed, "subject_id bigint, sums array<double>")
    return sums.repartition("subject_id").sortWithinPartitions("subject_id").mapInArrow(fitted, MODELS)
