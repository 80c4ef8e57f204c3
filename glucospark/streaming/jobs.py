"""Structured Streaming jobs over arriving device records, forecasts and context files.

Every job takes a streaming DataFrame, writes to a durable sink and keeps its
progress in a checkpoint folder, so a stopped query restarted on the same
checkpoint continues without losing or repeating rows:

* ``ingest_device_log``   - the log as it arrives, read by record_id (latest upload wins);
* ``hourly_site_counts``  - streaming aggregation state, changed counts per micro-batch;
* ``latest_readings``     - per-patient state of the newest valid reading;
* ``next_hour_forecasts`` - per-patient state of the latest readings, forecasts that change;
* ``route_timestamp_rejects`` - valid rows and quarantined rows to two file sinks;
* ``forecast_accuracy``   - de-duplicated forecasts joined to a static readings
  table, summed per micro-batch into an idempotent per-batch partials table;
* ``score_contexts``      - decode and score uploaded context files, append sink;
* ``complete_windows``    - windows of patient-days closed by the event-time watermark.

``foreachBatch`` sinks are idempotent per batch id (a version that is there already, or
an overwrite of the batch's own folder), which together with the checkpoint gives
exactly-once results. Tables of versions only grow; no micro-batch reads or rewrites them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from glucospark.functions.device_time import event_time, parse_device_time, reject_reason, start_of_hour
from glucospark.operators import cleaning, evaluation, windows
from glucospark.operators.linear import LinearForecaster
from glucospark.operators.versions import VersionedTable
from glucospark.session import ship_package
from glucospark.sources import npy

AVAILABLE_NOW = {"availableNow": True}
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def _start(writer, checkpoint: str, trigger: dict | None):
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).start()


def _versions(table: VersionedTable):
    """A sink that adds one version for each micro-batch; one that is replayed adds nothing."""
    return lambda batch, batch_id: table.append(f"{batch_id:012d}", batch)


def ingest_device_log(stream: DataFrame, table: VersionedTable, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep a bronze copy of the log; ``latest_per_key`` reads one row per record_id from it."""
    rows = stream.filter(F.col("record_id").isNotNull())
    return _start(rows.writeStream.foreachBatch(_versions(table)), checkpoint, trigger)


def hourly_site_counts(stream: DataFrame, table: VersionedTable, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Running valid-row and glucose-reading counts per site and device hour, late rows included."""
    valid = stream.select("site_id", "cgm_val", parse_device_time("device_dt_tm").alias("ts")).filter(
        F.col("ts").isNotNull()
    )
    counts = valid.groupBy("site_id", start_of_hour("ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("rows"), F.count("cgm_val").alias("readings")
    )
    return _start(counts.writeStream.outputMode("update").foreachBatch(_versions(table)), checkpoint, trigger)


def latest_readings(stream: DataFrame, table: VersionedTable, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Each patient's newest valid glucose reading; late uploads of older readings never win."""
    valid = stream.select(
        "pt_id", "record_id", "upload_ts", F.col("cgm_val").alias("cgm"),
        parse_device_time("device_dt_tm").alias("ts"),
    ).filter(F.col("ts").isNotNull() & F.col("cgm").isNotNull() & F.col("pt_id").isNotNull())
    order = F.struct("ts", "upload_ts", "record_id")
    newest = valid.groupBy("pt_id").agg(F.max_by(F.struct("ts", "cgm", "record_id", "upload_ts"), order).alias("r"))
    flat = newest.select("pt_id", "r.ts", "r.cgm", "r.record_id", "r.upload_ts")
    return _start(flat.writeStream.outputMode("update").foreachBatch(_versions(table)), checkpoint, trigger)


class LatestReadings(StatefulProcessor):
    """Keeps each patient's latest readings as state, and passes them on whenever they change.

    State has no time limit: patients who pause for weeks go on from where they stopped.
    """

    READING = "ts timestamp_ntz, record_id bigint, upload_ts timestamp_ntz, cgm double, basal double, meal_bolus double, bolus double"

    def __init__(self, context_steps: int):
        self.context_steps = context_steps

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.latest = handle.getListState("latest", self.READING)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in self.READING.split(", ")]
        order = names[:3]
        known = pd.DataFrame(list(self.latest.get()), columns=names)
        arrived = pd.concat([part[names] for part in rows])
        both = pd.concat([known, arrived]) if len(known) else arrived
        latest = both.sort_values(order, kind="stable").tail(self.context_steps).reset_index(drop=True)
        if latest.equals(known):
            return
        self.latest.put(list(latest.itertuples(index=False, name=None)))
        if len(latest) == self.context_steps:
            x = latest[names[3:]].to_numpy(float).tolist()
            yield pd.DataFrame({"subject_id": [key[0]], "issued_ts": [latest["ts"].iloc[-1]], "x": [x]})

    def close(self) -> None:
        pass


def next_hour_forecasts(
    stream: DataFrame, model: LinearForecaster, table: VersionedTable, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """A new forecast for every patient whose latest readings a micro-batch changes.

    State lives in RocksDB on the executors, so it may outgrow their memory.
    """
    spark = stream.sparkSession
    ship_package(spark)
    readings = cleaning.clean_readings(stream).where("subject_id IS NOT NULL AND cgm IS NOT NULL")
    contexts = readings.groupBy("subject_id").transformWithStateInPandas(
        LatestReadings(model.context_steps), "subject_id bigint, issued_ts timestamp_ntz, x array<array<double>>", "Update", "None"
    )
    forecasts = contexts.select("subject_id", "issued_ts", model.forecast("x").alias("predicted_cgm"))
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        return _start(forecasts.writeStream.outputMode("update").foreachBatch(_versions(table)), checkpoint, trigger)
    finally:
        spark.conf.set(STATE_STORE, before)


def route_timestamp_rejects(
    stream: DataFrame, valid_path: str, quarantine_path: str, checkpoint_root: str, trigger: dict | None = None
) -> list[StreamingQuery]:
    """Valid rows continue to the clean sink; rows with invalid device times go to quarantine."""
    parsed = stream.withColumn("ts", parse_device_time("device_dt_tm"))
    clean = cleaning.clean_parsed(parsed)
    rejects = parsed.withColumn("reason", reject_reason("device_dt_tm", "ts")).filter(
        F.col("reason").isNotNull()
    ).select("record_id", "pt_id", "device_dt_tm", "upload_ts", "reason")
    return [
        _start(clean.writeStream.format("parquet").option("path", valid_path), f"{checkpoint_root}/valid", trigger),
        _start(rejects.writeStream.format("parquet").option("path", quarantine_path), f"{checkpoint_root}/quarantine",
               trigger),
    ]


def forecast_accuracy(
    stream: DataFrame,
    measured: DataFrame,
    partials_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Per micro-batch error sums of newly arrived forecasts, one partials folder per batch.

    Each ``forecast_id`` counts once, however late it or its copies arrive. The ids
    seen stay in the state store, so a long-running stream should keep its state in
    RocksDB (``spark.sql.streaming.stateStore.providerClass``).
    """
    distinct = stream.dropDuplicates(["forecast_id"])
    ok = distinct.filter(evaluation.forecast_status() == "ok")
    fc = ok.select(
        "forecast_id", "pt_id", "variant", "context_steps", "issued_ts",
        F.posexplode("predicted_cgm").alias("i", "predicted"),
    ).withColumn(
        "target_ts",
        F.timestamp_add("MINUTE", (F.col("i") + 1) * evaluation.STEP_MINUTES, F.col("issued_ts")),
    )
    pairs = fc.join(measured.withColumnRenamed("ts", "target_ts"), ["pt_id", "target_ts"], "inner")

    def write(batch: DataFrame, batch_id: int) -> None:
        diff = F.col("actual") - F.col("predicted")
        sums = batch.groupBy("variant", "context_steps").agg(
            F.count(F.lit(1)).alias("pairs"),
            F.sum(F.abs(diff)).alias("abs_sum"),
            F.sum(diff * diff).alias("sq_sum"),
            F.sum(F.abs(diff / (F.col("actual") + F.lit(1e-8)))).alias("ape_sum"),
        )
        sums.write.mode("overwrite").parquet(f"{partials_path}/batch={batch_id}")

    return _start(pairs.writeStream.foreachBatch(write), checkpoint, trigger)


def accuracy_from_partials(partials: DataFrame) -> DataFrame:
    """MAE, RMSE and APE per variant and context length from per-batch sums."""
    agg = partials.groupBy("variant", "context_steps").agg(
        F.sum("pairs").alias("pairs"), F.sum("abs_sum").alias("a"), F.sum("sq_sum").alias("s"),
        F.sum("ape_sum").alias("p"),
    )
    return agg.select(
        "variant", "context_steps", "pairs",
        (F.col("a") / F.col("pairs")).alias("mae"),
        F.sqrt(F.col("s") / F.col("pairs")).alias("rmse"),
        (F.lit(100.0) * F.col("p") / F.col("pairs")).alias("ape"),
    )


def score_contexts(
    stream: DataFrame, model: LinearForecaster, sink_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Decode and score context files as they arrive; one output row per distinct file_id, late files included."""
    decoded = npy.decode_context_files(stream.dropDuplicates(["file_id"]))
    scored = decoded.select("file_id", "path", model.forecast("x").alias("predicted_cgm"), "error")
    return _start(scored.writeStream.format("parquet").option("path", sink_path), checkpoint, trigger)


def complete_windows(
    stream: DataFrame,
    sink_path: str,
    checkpoint: str,
    context_steps: int = 60,
    horizon: int = 12,
    watermark: str = "41 days",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Emit a patient-day's complete windows once the watermark closes that day.

    Readings are grouped per (subject, device day) in an append-mode aggregation
    keyed by a one-day event-time window; when the watermark passes the day,
    its readings are sorted by (ts, record_id, upload_ts), cut into buckets of
    ``context_steps + horizon`` and complete buckets become (x, y). Readings
    arriving after the watermark has closed their day are dropped; the default
    leaves time for uploads that are forty days late.
    """
    parsed = stream.withColumn("ts", parse_device_time("device_dt_tm"))
    clean = cleaning.clean_parsed(parsed).withColumn("_event", event_time("ts")).withWatermark("_event", watermark)
    days = windows.windows_by_day(clean, context_steps, horizon, F.window("_event", "1 day"))
    out = days.select("subject_id", "day", F.inline("windows"))
    return _start(out.writeStream.outputMode("append").format("parquet").option("path", sink_path), checkpoint, trigger)
