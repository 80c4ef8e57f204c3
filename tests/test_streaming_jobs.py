"""Late arrivals in the streaming jobs."""

import datetime as dt

import numpy as np
from glucospark.operators.cleaning import clean_readings
from glucospark.streaming import jobs


def test_late_forecast_counts_and_copies_do_not(spark, tmp_path):
    start = dt.datetime(2021, 5, 1, 12)
    forecast = lambda i, created: (i, 1, "base", 60, start, [100.0] * 12, created)
    schema = "forecast_id long, pt_id long, variant string, context_steps int, issued_ts timestamp_ntz, predicted_cgm array<double>, created_ts timestamp_ntz"
    measured = spark.createDataFrame(
        [(1, start + dt.timedelta(minutes=5 * (i + 1)), 110.0) for i in range(12)], "pt_id long, ts timestamp_ntz, actual double"
    )
    folder, sums, checkpoint = (str(tmp_path / n) for n in ("in", "sums", "checkpoint"))
    for row in (forecast(1, start + dt.timedelta(days=3)), forecast(2, start), forecast(1, start + dt.timedelta(days=3))):
        spark.createDataFrame([row], schema).write.mode("append").parquet(folder)
        stream = spark.readStream.schema(schema).parquet(folder)
        jobs.forecast_accuracy(stream, measured, sums, checkpoint).awaitTermination()
    result = jobs.accuracy_from_partials(spark.read.parquet(sums)).first()
    assert (result.pairs, result.mae) == (24, 10.0)


LOG = (
    "record_id long, pt_id long, device_dt_tm string, cgm_val double, basal_deliv_prev double, meal_bolus double, "
    "bolus_deliv_prev double, upload_ts timestamp_ntz"
)
