"""Jobs that number, window, split and summarise readings.

All of them read the prepared sequence dataset (see ``datasets``) or the clean
readings, so the expensive windowing shuffle runs once per session and context
length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glucospark.functions.metrics import error_aggregates
from glucospark.operators import cleaning, split as splitting, windows
from glucospark.plans.datasets import prepared_dataset
from glucospark.plans.readings import CLEAN_READINGS_SQL, VALID_TS_SQL
from glucospark.sources import tables

KEY = windows.WINDOW_KEY
PUBLISHED_CONTEXTS = [30, 60, 120]

DAILY_READING_NUMBERS_SQL = f"""
SELECT record_id, subject_id, day, ts, cgm,
       row_number() OVER (PARTITION BY subject_id, day ORDER BY ts, record_id, upload_ts) AS reading_num
FROM ({CLEAN_READINGS_SQL}) AS clean
"""

WINDOW_ASSIGNMENT_SQL = f"""
SELECT record_id, subject_id, day, ts, reading_num, (reading_num - 1) // 72 AS window_idx,
       CAST((reading_num - 1) % 72 AS INTEGER) AS step, (reading_num - 1) % 72 < 60 AS is_context
FROM (
  SELECT *, row_number() OVER (PARTITION BY subject_id, day ORDER BY ts, record_id, upload_ts) AS reading_num
  FROM ({CLEAN_READINGS_SQL}) AS clean
) AS numbered
"""


def _sequences_sql(context_steps: int) -> str:
    size = context_steps + 12
    return f"""
WITH stepped AS (
  SELECT *, (n - 1) // {size} AS window_idx, CAST((n - 1) % {size} AS INTEGER) AS step
  FROM (SELECT *, row_number() OVER (PARTITION BY subject_id, day ORDER BY ts, record_id, upload_ts) AS n
        FROM ({CLEAN_READINGS_SQL}) AS clean) AS numbered
), complete AS (
  SELECT subject_id, day, window_idx,
         list({{'step': step, 'ts': ts, 'cgm': cgm, 'basal': basal, 'meal_bolus': meal_bolus, 'bolus': bolus}}
              ORDER BY step) AS r
  FROM stepped GROUP BY subject_id, day, window_idx
  HAVING count(*) = {size} AND count(cgm) = {size}
), seq AS (
  SELECT subject_id, day, window_idx, r[1].ts AS start_ts,
         [[e.cgm, e.basal, e.meal_bolus, e.bolus] FOR e IN r[1:{context_steps}]] AS x,
         [e.cgm FOR e IN r[{context_steps + 1}:{size}]] AS y
  FROM complete
), ordered AS (
  SELECT *, row_number() OVER (ORDER BY start_ts, subject_id NULLS FIRST, day, window_idx) AS order_pos,
         count(*) OVER () AS n
  FROM seq
)
SELECT subject_id, day, window_idx, start_ts, x, y, order_pos,
       CASE WHEN order_pos <= n * 8 // 10 THEN 'train'
            WHEN order_pos <= n * 8 // 10 + n // 10 THEN 'val' ELSE 'test' END AS split
FROM ordered
"""


COMPLETE_WINDOWS_SQL = f"""
WITH stepped AS (
  SELECT *, (n - 1) // 72 AS window_idx, CAST((n - 1) % 72 AS INTEGER) AS step
  FROM (SELECT *, row_number() OVER (PARTITION BY subject_id, day ORDER BY ts, record_id, upload_ts) AS n
        FROM ({CLEAN_READINGS_SQL}) AS clean) AS numbered
)
SELECT subject_id, day, window_idx,
       list({{'step': step, 'ts': ts, 'cgm': cgm, 'basal': basal, 'meal_bolus': meal_bolus, 'bolus': bolus}}
            ORDER BY step) AS readings,
       count(*) AS n_rows
FROM stepped GROUP BY subject_id, day, window_idx
HAVING count(*) = 72 AND count(cgm) = 72
"""

SEQUENCES_120_SQL = _sequences_sql(120)
SEQUENCES_60_SQL = _sequences_sql(60)
SEQUENCES_30_SQL = _sequences_sql(30)

PREPARE_SPLIT_DATASET_SQL = f"SELECT * EXCLUDE (order_pos) FROM ({SEQUENCES_120_SQL}) AS s"
PREPARE_SPLIT_DATASET_60_SQL = f"SELECT * EXCLUDE (order_pos) FROM ({SEQUENCES_60_SQL}) AS s"
PREPARE_SPLIT_DATASET_30_SQL = f"SELECT * EXCLUDE (order_pos) FROM ({SEQUENCES_30_SQL}) AS s"

TEMPORAL_SPLIT_SQL = f"""
SELECT subject_id, day, window_idx, start_ts, order_pos, split FROM ({SEQUENCES_60_SQL}) AS s
"""

LAST_VALUE_BASELINE_SQL = f"""
WITH pairs AS (
  SELECT split, subject_id, day, window_idx, x[60][1] AS predicted, unnest(y) AS actual
  FROM ({SEQUENCES_60_SQL}) AS s
)
SELECT coalesce(split, 'all') AS split, count(DISTINCT (subject_id, day, window_idx)) AS windows,
       count(*) AS pairs, avg(abs(actual - predicted)) AS mae,
       sqrt(avg((actual - predicted) * (actual - predicted))) AS rmse,
       100 * avg(abs((actual - predicted) / (actual + 1e-8))) AS ape
FROM pairs GROUP BY ROLLUP (split)
"""

SEQUENCE_STEPS_LONG_SQL = f"""
WITH s AS ({SEQUENCES_60_SQL}),
stepped AS (
  SELECT subject_id, day, window_idx, split, unnest(range(0, 60)) AS step, x FROM s
)
SELECT st.subject_id, st.day, st.window_idx, st.split, CAST(st.step AS INTEGER) AS step,
       w.ts, st.x[st.step + 1][1] AS cgm, st.x[st.step + 1][2] AS basal,
       st.x[st.step + 1][3] AS meal_bolus, st.x[st.step + 1][4] AS bolus
FROM stepped st
JOIN ({WINDOW_ASSIGNMENT_SQL}) AS w
  ON st.subject_id IS NOT DISTINCT FROM w.subject_id AND st.day = w.day
 AND st.window_idx = w.window_idx AND st.step = w.step
"""

SEQUENCES_FROM_STEPS_SQL = f"""
SELECT subject_id, day, window_idx, split, start_ts, x FROM ({SEQUENCES_60_SQL}) AS s
"""

SPLIT_SUMMARY_SQL = f"""
WITH counts AS (
  SELECT 30 AS context_steps, split FROM ({SEQUENCES_30_SQL}) AS a
  UNION ALL SELECT 60, split FROM ({SEQUENCES_60_SQL}) AS b
  UNION ALL SELECT 120, split FROM ({SEQUENCES_120_SQL}) AS c
), grid AS (
  SELECT * FROM (VALUES (30), (60), (120)) AS l(context_steps),
                (VALUES ('train'), ('val'), ('test')) AS s(split)
)
SELECT CAST(g.context_steps AS INTEGER) AS context_steps, g.split, count(c.split) AS windows,
       CAST(g.context_steps AS INTEGER) AS x_rows, 4 AS x_channels, 12 AS y_len
FROM grid g LEFT JOIN counts c ON g.context_steps = c.context_steps AND g.split = c.split
GROUP BY g.context_steps, g.split
"""

WINDOW_YIELD_BY_PATIENT_SQL = f"""
WITH clean AS ({CLEAN_READINGS_SQL}),
per_subject AS (SELECT subject_id, count(*) AS clean_readings FROM clean GROUP BY subject_id),
wins AS (
  SELECT 30 AS context_steps, subject_id FROM ({SEQUENCES_30_SQL}) AS a
  UNION ALL SELECT 60, subject_id FROM ({SEQUENCES_60_SQL}) AS b
  UNION ALL SELECT 120, subject_id FROM ({SEQUENCES_120_SQL}) AS c
), per_l AS (SELECT context_steps, subject_id, count(*) AS windows FROM wins GROUP BY ALL)
SELECT p.subject_id, CAST(l.context_steps AS INTEGER) AS context_steps, p.clean_readings,
       coalesce(w.windows, 0) AS windows,
       p.clean_readings - coalesce(w.windows, 0) * (l.context_steps + 12) AS unused_readings
FROM per_subject p CROSS JOIN (VALUES (30), (60), (120)) AS l(context_steps)
LEFT JOIN per_l w ON w.subject_id IS NOT DISTINCT FROM p.subject_id AND w.context_steps = l.context_steps
"""

DATA_QUALITY_BY_PATIENT_SQL = f"""
WITH raw AS (SELECT pt_id, cgm_val, {VALID_TS_SQL} AS ts FROM device_log),
per AS (
  SELECT pt_id, count(*) AS raw_rows, count(*) FILTER (WHERE ts IS NULL) AS bad_time_rows,
         count(*) FILTER (WHERE ts IS NOT NULL AND cgm_val IS NULL) AS null_cgm_rows
  FROM raw GROUP BY pt_id
), wins AS (SELECT subject_id, 72 * count(*) AS windowed_rows FROM ({SEQUENCES_60_SQL}) AS s GROUP BY subject_id)
SELECT p.pt_id, p.raw_rows, p.bad_time_rows, p.null_cgm_rows, coalesce(w.windowed_rows, 0) AS windowed_rows,
       p.raw_rows - p.bad_time_rows - coalesce(w.windowed_rows, 0) AS unused_rows
FROM per p LEFT JOIN wins w ON w.subject_id IS NOT DISTINCT FROM p.pt_id
"""

WINDOWS_SPANNING_GAPS_SQL = f"""
WITH s AS ({SEQUENCES_60_SQL}),
w AS (SELECT subject_id, day, window_idx, list(ts ORDER BY step) AS t FROM ({WINDOW_ASSIGNMENT_SQL}) AS a
      GROUP BY subject_id, day, window_idx),
d AS (
  SELECT s.subject_id, s.day, s.window_idx, s.split, w.t,
         [date_diff('second', w.t[i], w.t[i + 1]) / 60.0 FOR i IN range(1, 72)] AS steps
  FROM s JOIN w ON s.subject_id IS NOT DISTINCT FROM w.subject_id AND s.day = w.day AND s.window_idx = w.window_idx
)
SELECT subject_id, day, window_idx, split, date_diff('second', t[1], t[72]) / 60.0 AS span_minutes,
       list_max(steps) AS max_step_minutes, list_max(steps) > 7.5 OR list_contains(steps, 0.0) AS has_gap
FROM d
"""

EPOCH_HELD_OUT_BATCHES_SQL = f"""
SELECT 0 AS epoch, subject_id, day, window_idx, split,
       (order_pos - CASE WHEN split = 'val' THEN n * 8 // 10 ELSE n * 8 // 10 + n // 10 END - 1) // 64 AS batch
FROM (SELECT *, count(*) OVER () AS n FROM ({SEQUENCES_60_SQL}) AS s) AS t
WHERE split <> 'train'
"""


def daily_reading_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid reading's position 1, 2, ... within its patient-day."""
    clean = cleaning.clean_readings(tables.device_log(spark, data_dir))
    return windows.number_readings(clean).select("record_id", "subject_id", "day", "ts", "cgm", "reading_num")


def window_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window index and step of every numbered reading for a 60-step context."""
    clean = cleaning.clean_readings(tables.device_log(spark, data_dir))
    stepped = windows.assign_windows(windows.number_readings(clean), 60)
    return stepped.select("record_id", "subject_id", "day", "ts", "reading_num", "window_idx", "step", "is_context")


def complete_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete 72-reading windows (60 context + 12 horizon) with their readings."""
    return prepared_dataset(spark, data_dir, 60).windows


def _split_dataset(spark: SparkSession, data_dir: str, context_steps: int) -> DataFrame:
    return prepared_dataset(spark, data_dir, context_steps).sequences.select(
        *KEY, "start_ts", "x", "y", "split"
    )


def prepare_split_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The split sequence dataset for a 120-step (10 hour) context."""
    return _split_dataset(spark, data_dir, 120)


def prepare_split_dataset_60(spark: SparkSession, data_dir: str) -> DataFrame:
    """The split sequence dataset for a 60-step (5 hour) context."""
    return _split_dataset(spark, data_dir, 60)


def prepare_split_dataset_30(spark: SparkSession, data_dir: str) -> DataFrame:
    """The split sequence dataset for a 30-step (2.5 hour) context."""
    return _split_dataset(spark, data_dir, 30)


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position and split of every 60-step window in start-time order."""
    return prepared_dataset(spark, data_dir, 60).positions


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window counts and tensor shapes per split for 30, 60 and 120-step contexts."""
    rows = []
    for steps in PUBLISHED_CONTEXTS:
        p = prepared_dataset(spark, data_dir, steps)
        for name, n in zip(splitting.SPLITS, (p.n_train, p.n_val, p.n_test)):
            rows.append((steps, name, n, steps, len(windows.CHANNELS), p.horizon))
    return spark.createDataFrame(
        rows,
        "context_steps int, split string, windows bigint, x_rows int, x_channels int, y_len int",
    )


def sequence_steps_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per 60-step window and context step, with the step's time and channels."""
    p = prepared_dataset(spark, data_dir, 60)
    with_split = p.windows.withColumn("start_ts", F.col("readings")[0]["ts"]).withColumn("split", p.split_expr)
    steps = with_split.select(*KEY, "split", F.inline("readings"))
    return steps.filter(F.col("step") < 60).select(
        *KEY, "split", "step", "ts", *windows.CHANNELS
    )


def sequences_from_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The long step table turned back into one matrix per window."""
    return windows.steps_to_sequences(sequence_steps_long(spark, data_dir))


def last_value_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of repeating the last context glucose over the next hour, per split and overall."""
    seqs = prepared_dataset(spark, data_dir, 60).sequences
    pairs = seqs.select(
        "split",
        F.col("x")[59][0].alias("predicted"),
        F.explode("y").alias("actual"),
    )
    agg = pairs.rollup("split").agg(*error_aggregates())
    return agg.select(
        F.coalesce("split", F.lit("all")).alias("split"),
        (F.col("pairs") / 12).cast("long").alias("windows"),
        "pairs", "mae", "rmse", "ape",
    )


def window_yield_by_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows per subject for each context length and the readings left unused."""
    clean = cleaning.clean_readings(tables.device_log(spark, data_dir))
    per_subject = clean.groupBy("subject_id").agg(F.count(F.lit(1)).alias("clean_readings"))
    per_context = per_subject.select(
        "subject_id", "clean_readings",
        F.explode(F.array(*[F.lit(s) for s in PUBLISHED_CONTEXTS])).alias("context_steps"),
    )
    counts = None
    for steps in PUBLISHED_CONTEXTS:
        c = prepared_dataset(spark, data_dir, steps).sequences.groupBy("subject_id").agg(
            F.count(F.lit(1)).alias("windows")
        ).withColumn("context_steps", F.lit(steps))
        counts = c if counts is None else counts.unionByName(c)
    joined = per_context.alias("p").join(
        counts.alias("w"),
        F.col("p.subject_id").eqNullSafe(F.col("w.subject_id"))
        & (F.col("p.context_steps") == F.col("w.context_steps")),
        "left",
    )
    n_windows = F.coalesce(F.col("w.windows"), F.lit(0)).cast("long")
    return joined.select(
        F.col("p.subject_id").alias("subject_id"),
        F.col("p.context_steps").cast("int").alias("context_steps"),
        "clean_readings",
        n_windows.alias("windows"),
        (F.col("clean_readings") - n_windows * (F.col("p.context_steps") + 12)).alias("unused_readings"),
    )


def windows_spanning_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag 60-step windows whose 72 readings are not evenly five minutes apart."""
    p = prepared_dataset(spark, data_dir, 60)
    times = F.transform("readings", lambda r: r["ts"])
    w = p.windows.withColumn("start_ts", F.col("readings")[0]["ts"]).withColumn("split", p.split_expr)
    w = w.withColumn("_t", times)
    steps = F.transform(
        F.sequence(F.lit(1), F.size("_t") - 1),
        lambda i: F.timestamp_diff("SECOND", F.col("_t")[i - 1], F.col("_t")[i]) / 60.0,
    )
    w = w.withColumn("_d", steps)
    max_step = F.array_max("_d")
    return w.select(
        *KEY, "split",
        (F.timestamp_diff("SECOND", F.col("_t")[0], F.element_at("_t", -1)) / 60.0).alias("span_minutes"),
        max_step.alias("max_step_minutes"),
        ((max_step > 7.5) | F.exists("_d", lambda d: d == 0)).alias("has_gap"),
    )


def data_quality_by_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per patient: raw rows, rows lost to bad times or NULL glucose, rows used in windows."""
    raw = cleaning.with_device_time(tables.read_table(spark, data_dir, "device_log", ["pt_id", "device_dt_tm", "cgm_val"]))
    valid = F.col("ts").isNotNull()
    per = raw.groupBy("pt_id").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(~valid).alias("bad_time_rows"),
        F.count_if(valid & F.col("cgm_val").isNull()).alias("null_cgm_rows"),
    )
    wins = prepared_dataset(spark, data_dir, 60).sequences.groupBy("subject_id").agg(
        (F.count(F.lit(1)) * 72).alias("windowed_rows")
    )
    joined = per.join(wins, per["pt_id"].eqNullSafe(wins["subject_id"]), "left")
    windowed = F.coalesce("windowed_rows", F.lit(0)).cast("long")
    return joined.select(
        "pt_id", "raw_rows", "bad_time_rows", "null_cgm_rows", windowed.alias("windowed_rows"),
        (F.col("raw_rows") - F.col("bad_time_rows") - windowed).alias("unused_rows"),
    )


def epoch_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-epoch batch numbers of the 60-step windows (train reshuffled each epoch)."""
    p = prepared_dataset(spark, data_dir, 60)
    return splitting.epoch_batches(p.positions, p.n_train, p.n_val, epochs=3, seed=42, batch_size=64)
