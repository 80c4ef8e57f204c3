"""Text exports with foreign or many columns, time zones, line breaks and an empty log."""

import pytest
from pyspark.sql import functions as F

from glucospark.functions.device_time import parse_device_time, start_of_hour
from glucospark.plans.datasets import RAW_COLUMNS, prepare_split_dataset
from glucospark.sources import tables
from glucospark.sources.text_log import read_device_log_text

NAMES = {"pt_id": "PtID", "device_dt_tm": "DeviceDtTm", "cgm_val": "CGMVal"}


def test_text_export_with_foreign_header_and_many_columns(spark, tmp_path):
    extra = [f"x{i}" for i in range(70)]
    (tmp_path / "a.txt").write_text("|".join([*extra, "PtID", "DeviceDtTm", "CGMVal"]) + "\n" + "|".join(["0"] * 70 + ["7", "3/7/2021 2:21:18 AM", "101"]) + "\n")
    (tmp_path / "b c.txt").write_text("CGMVal|DeviceDtTm|PtID\nbad|3/7/2021 2:26:18 AM|8\n")
    rows = read_device_log_text(spark, str(tmp_path), names=NAMES).orderBy("pt_id").collect()
    assert [(r.pt_id, r.device_dt_tm, r.cgm_val, r.meal_bolus) for r in rows] == [
        (7, "3/7/2021 2:21:18 AM", 101.0, None), (8, "3/7/2021 2:26:18 AM", None, None)
    ]
    with pytest.raises(ValueError):
        read_device_log_text(spark, str(tmp_path))


def test_only_the_first_line_is_a_header(spark, tmp_path):
    (tmp_path / "log.txt").write_text("pt_id|device_dt_tm|note\n1|3/7/2021 2:21:18 AM|device_dt_tm\npt_id|device_dt_tm|note\n")
    rows = read_device_log_text(spark, str(tmp_path)).collect()
    assert sorted((r.pt_id is None, r.device_dt_tm) for r in rows) == [(False, "3/7/2021 2:21:18 AM"), (True, "device_dt_tm")]


def test_times_ignore_zone_and_reject_line_breaks(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("3/14/2021 2:30:00 AM",), ("1/2/2020 3:04:05 PM\n",)], "t string")
        hours = [r[0] for r in df.select(start_of_hour(parse_device_time("t")).cast("string")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert hours == ["2021-03-14 02:00:00", None]


def test_empty_log_gives_an_empty_dataset(spark, sf0001):
    raw = tables.read_table(spark, sf0001, "device_log", RAW_COLUMNS).where(F.lit(False))
    prepared = prepare_split_dataset(spark, raw, 60)
    assert prepared.sequences.count() == 0 and "split" in prepared.sequences.columns
    assert prepared.summary()["total_rows"] == 0
