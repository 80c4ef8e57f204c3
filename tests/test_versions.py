"""Tables of versions, and incremental jobs that stop between any two steps."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from glucospark.operators import windows
from glucospark.operators.versions import VersionedTable, apply_batches, latest_per_key
from glucospark.plans import incremental
from glucospark.session import new_table_path


def test_unfinished_versions_are_not_there(spark):
    table = VersionedTable(spark, new_table_path(spark, "versions"))
    rows = lambda *values: spark.createDataFrame([(k, v) for k, v in values], "k long, v string")
    assert table.read("k long, v string").isEmpty()
    table.append("a", rows((1, "old"), (2, "kept")))
    table.append("a", rows((1, "applied again")))
    table.write(rows((1, "never added")))
    table.append("b", rows((1, "new")))
    latest = latest_per_key(table.read("k long, v string"), ["k"], ["version"])
    assert {(r.k, r.v, r.version) for r in latest.collect()} == {(1, "new", "b"), (2, "kept", "a")}


def test_batches_go_on_after_a_failure(spark):
    table = VersionedTable(spark, new_table_path(spark, "batches"), format="json")

    def rows(batch, fails=None):
        if batch == fails:
            raise RuntimeError("made up for the test")
        return spark.createDataFrame([(batch,)], "name string")

    with pytest.raises(RuntimeError):
        apply_batches(table, "cabd", lambda b: rows(b, "c"), at_once=1)
    assert table.versions() == ["a", "b"]
    assert apply_batches(table, "cabd", rows) == 2 and apply_batches(table, "cabd", rows) == 0
    assert sorted((r.name, r.version) for r in table.read("name string").collect()) == [(n, n) for n in "abcd"]


def test_windows_follow_late_uploads(spark):
    """A late reading shifts its day's windows; a day whose windows vanish has none left."""
    start = dt.datetime(2021, 5, 1)
    reading = lambda i, batch, subject, cgm=100.0: (i, start, subject, start + dt.timedelta(minutes=5 * i), start.date(), cgm, 0.0, 0.0, 0.0, batch)
    rows = [reading(i, "1", s) for i in range(1, 74) for s in (None, 7)] + [reading(i, "2", 8) for i in range(72)] + [reading(0, "3", None, None)]
    schema = (
        "record_id long, upload_ts timestamp_ntz, subject_id long, ts timestamp_ntz, day date, cgm double, "
        "basal double, meal_bolus double, bolus double, batch string"
    )
    received = spark.createDataFrame(rows, schema)
    table = VersionedTable(spark, new_table_path(spark, "windows"))
    subjects = lambda: {r.subject_id for r in incremental.current_windows(table).collect()}
    assert incremental.refresh_windows(table, received, upto="1") == 1 and subjects() == {None, 7}
    assert incremental.refresh_windows(table, received) == 2 and subjects() == {7, 8}
    touched = table.read(windows.DAY_WINDOWS).where(F.col("version") == "3").collect()
    assert [(r.subject_id, r.windows) for r in touched] == [(None, [])]
