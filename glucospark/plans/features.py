"""Feature jobs: insulin on board, scalers, PCA and the per-variant feature matrices.

Fitted statistics come from the training split of the 60-step dataset only and
are memoised per session so that the jobs below share one fit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glucospark.operators import cleaning, insulin
from glucospark.operators.features import (
    CHANNEL_NAMES,
    VARIANTS,
    FeaturePipeline,
    FeaturePipelineModel,
    with_iob,
)
from glucospark.operators.windows import READING_ORDER, WINDOW_KEY
from glucospark.plans.datasets import prepared_dataset
from glucospark.plans.readings import CLEAN_READINGS_SQL
from glucospark.plans.windowing import SEQUENCES_60_SQL
from glucospark.sources import tables

KEY = WINDOW_KEY

INSULIN_ON_BOARD_SERIES_SQL = f"""
WITH b AS (
  SELECT *, meal_bolus + bolus AS total_bolus,
         row_number() OVER (PARTITION BY subject_id ORDER BY ts, record_id, upload_ts) - 1 AS t
  FROM ({CLEAN_READINGS_SQL}) AS clean
)
SELECT record_id, subject_id, ts, total_bolus,
       ((48 - t) * sum(total_bolus) OVER w + sum(t * total_bolus) OVER w) / 48 AS iob
FROM b
WINDOW w AS (PARTITION BY subject_id ORDER BY ts, record_id, upload_ts ROWS BETWEEN 47 PRECEDING AND CURRENT ROW)
"""

PATIENT_DAY_TIMELINE_SQL = f"""
WITH b AS (
  SELECT *, meal_bolus + bolus AS total_bolus,
         row_number() OVER (PARTITION BY subject_id ORDER BY ts, record_id, upload_ts) - 1 AS t
  FROM ({CLEAN_READINGS_SQL}) AS clean
), i AS (
  SELECT *, ((48 - t) * sum(total_bolus) OVER w + sum(t * total_bolus) OVER w) / 48 AS iob
  FROM b
  WINDOW w AS (PARTITION BY subject_id ORDER BY ts, record_id, upload_ts ROWS BETWEEN 47 PRECEDING AND CURRENT ROW)
)
SELECT subject_id, day, ts, 'cgm' AS series, cgm AS value FROM i WHERE cgm IS NOT NULL
UNION ALL SELECT subject_id, day, ts, 'iob', iob FROM i
UNION ALL SELECT subject_id, day, ts, 'basal', basal FROM i WHERE basal <> 0
UNION ALL SELECT subject_id, day, ts, 'meal_bolus', meal_bolus FROM i WHERE meal_bolus <> 0
UNION ALL SELECT subject_id, day, ts, 'bolus', bolus FROM i WHERE bolus <> 0
"""

SEQUENCES_WITH_IOB_SQL = f"""
WITH s AS ({SEQUENCES_60_SQL}),
steps AS (SELECT subject_id, day, window_idx, split, y, x, unnest(range(0, 60)) AS t FROM s),
v AS (SELECT *, x[t + 1] AS r, x[t + 1][3] + x[t + 1][4] AS b FROM steps),
i AS (
  SELECT *, ((48 - t) * sum(b) OVER w + sum(t * b) OVER w) / 48 AS iob FROM v
  WINDOW w AS (PARTITION BY subject_id, day, window_idx ORDER BY t ROWS BETWEEN 47 PRECEDING AND CURRENT ROW)
)
SELECT subject_id, day, window_idx, split, list(list_append(r, iob) ORDER BY t) AS x5, any_value(y) AS y
FROM i GROUP BY subject_id, day, window_idx, split
"""

_TRAIN_STEPS_SQL = f"""
SELECT unnest(x) AS s FROM ({SEQUENCES_60_SQL}) AS q WHERE split = 'train'
"""

CHANNEL_SCALER_STATS_SQL = f"""
WITH steps AS ({_TRAIN_STEPS_SQL}),
long AS (
  SELECT c.channel, c.name, s[c.channel + 1] AS v
  FROM steps CROSS JOIN (VALUES (0, 'cgm'), (1, 'basal'), (2, 'meal_bolus'), (3, 'bolus')) AS c(channel, name)
)
SELECT CAST(channel AS INTEGER) AS channel, name, avg(v) AS mean,
       CASE WHEN stddev_pop(v) = 0 THEN 1.0 ELSE stddev_pop(v) END AS scale, count(*) AS n
FROM long GROUP BY channel, name
"""

TARGET_SCALER_STATS_SQL = f"""
SELECT avg(v) AS mean, CASE WHEN stddev_pop(v) = 0 THEN 1.0 ELSE stddev_pop(v) END AS scale, count(*) AS n
FROM (SELECT unnest(y) AS v FROM ({SEQUENCES_60_SQL}) AS q WHERE split = 'train') AS t
"""

SCALED_CONTEXTS_SQL = f"""
WITH st AS (
  SELECT avg(s[1]) AS m1, avg(s[2]) AS m2, avg(s[3]) AS m3, avg(s[4]) AS m4,
         CASE WHEN stddev_pop(s[1]) = 0 THEN 1.0 ELSE stddev_pop(s[1]) END AS d1,
         CASE WHEN stddev_pop(s[2]) = 0 THEN 1.0 ELSE stddev_pop(s[2]) END AS d2,
         CASE WHEN stddev_pop(s[3]) = 0 THEN 1.0 ELSE stddev_pop(s[3]) END AS d3,
         CASE WHEN stddev_pop(s[4]) = 0 THEN 1.0 ELSE stddev_pop(s[4]) END AS d4
  FROM ({_TRAIN_STEPS_SQL}) AS steps
)
SELECT subject_id, day, window_idx, split,
       [[(r[1] - m1) / d1, (r[2] - m2) / d2, (r[3] - m3) / d3, (r[4] - m4) / d4] FOR r IN x] AS xs
FROM ({SEQUENCES_60_SQL}) AS q CROSS JOIN st
"""

SCALED_TARGETS_SQL = f"""
WITH st AS ({TARGET_SCALER_STATS_SQL})
SELECT subject_id, day, window_idx, split,
       [(v - st.mean) / st.scale FOR v IN y] AS ys,
       [((v - st.mean) / st.scale) * st.scale + st.mean FOR v IN y] AS y_back
FROM ({SEQUENCES_60_SQL}) AS q CROSS JOIN st
"""

SCALED_L1_LOSS_SQL = f"""
WITH st AS ({TARGET_SCALER_STATS_SQL}),
pairs AS (SELECT split, x[60][1] AS f, unnest(y) AS a FROM ({SEQUENCES_60_SQL}) AS q)
SELECT split, count(*) AS pairs, avg(abs((a - st.mean) / st.scale - (f - st.mean) / st.scale)) AS loss
FROM pairs CROSS JOIN st GROUP BY split
"""


_FITTED: dict[tuple, FeaturePipelineModel] = {}


def fitted_pipeline(spark: SparkSession, data_dir: str, variant: str, context_steps: int = 60) -> FeaturePipelineModel:
    """The variant's feature statistics fitted on the training split, memoised per session."""
    dataset = prepared_dataset(spark, data_dir, context_steps)
    key = (dataset.path, variant)
    if key not in _FITTED:
        fitted = [model for (path, _), model in _FITTED.items() if path == dataset.path]
        _FITTED[key] = FeaturePipeline(variant).fit(dataset.split("train"), fitted=fitted)
    return _FITTED[key]


def insulin_on_board_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous insulin on board per patient across days."""
    clean = cleaning.clean_readings(tables.device_log(spark, data_dir))
    with_dose = clean.withColumn("total_bolus", insulin.total_bolus("meal_bolus", "bolus"))
    iob = insulin.insulin_on_board(with_dose, "total_bolus", ["subject_id"], READING_ORDER)
    return iob.select("record_id", "subject_id", "ts", "total_bolus", "iob")


def patient_day_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form glucose, doses and IOB per reading: the table behind daily plots."""
    clean = cleaning.clean_readings(tables.device_log(spark, data_dir))
    with_dose = clean.withColumn("total_bolus", insulin.total_bolus("meal_bolus", "bolus"))
    iob = insulin.insulin_on_board(with_dose, "total_bolus", ["subject_id"], READING_ORDER)
    series = F.explode(F.array(
        F.struct(F.lit("cgm").alias("series"), F.col("cgm").alias("value")),
        *[
            F.struct(F.lit(name).alias("series"), F.col(name).alias("value"))
            for name in ("iob", "basal", "meal_bolus", "bolus")
        ],
    )).alias("p")
    long = iob.select("subject_id", "day", "ts", series).select("subject_id", "day", "ts", "p.series", "p.value")
    keep = (
        ((F.col("series") == "cgm") & F.col("value").isNotNull())
        | (F.col("series") == "iob")
        | (F.col("series").isin("basal", "meal_bolus", "bolus") & (F.col("value") != 0))
    )
    return long.filter(keep)


def sequences_with_iob(spark: SparkSession, data_dir: str) -> DataFrame:
    """60-step windows with in-window insulin on board as a fifth channel."""
    seqs = prepared_dataset(spark, data_dir, 60).sequences
    return seqs.select(*KEY, "split", with_iob("x").alias("x5"), "y")


def channel_scaler_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-channel mean and population scale fitted on training context steps."""
    m = fitted_pipeline(spark, data_dir, "base").channel_scaler
    rows = [(c, CHANNEL_NAMES[c], m.mean[c], m.scale[c], m.n) for c in range(len(m.mean))]
    return spark.createDataFrame(rows, "channel int, name string, mean double, scale double, n bigint")


def scaled_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every window's context standardised with the training scaler."""
    m = fitted_pipeline(spark, data_dir, "base").channel_scaler
    seqs = prepared_dataset(spark, data_dir, 60).sequences
    return seqs.select(*KEY, "split", m.transform_col("x").alias("xs"))


def target_scaler_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population scale of all training horizon values."""
    t = fitted_pipeline(spark, data_dir, "base").target_scaler
    return spark.createDataFrame([(t.mean, t.scale, t.n)], "mean double, scale double, n bigint")


def scaled_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled targets of every window and their round trip back to mg/dL."""
    t = fitted_pipeline(spark, data_dir, "base").target_scaler
    seqs = prepared_dataset(spark, data_dir, 60).sequences
    scaled = seqs.select(*KEY, "split", t.transform_col("y").alias("ys"))
    return scaled.withColumn("y_back", t.inverse_col("ys"))


def channel_pca_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Principal components of the scaled channels for the pca and rope_iob_pca variants."""
    rows = []
    for variant in ("pca", "rope_iob_pca"):
        p = fitted_pipeline(spark, data_dir, variant).pca
        for j, comp in enumerate(p.components):
            rows.append((variant, j + 1, comp, p.explained_variance[j], p.mean))
    return spark.createDataFrame(
        rows,
        "variant string, component int, loadings array<double>, explained_variance double, mean array<double>",
    )


def pca_projected_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every window's scaled context projected on the two fitted components."""
    m = fitted_pipeline(spark, data_dir, "pca")
    seqs = prepared_dataset(spark, data_dir, 60).sequences
    return seqs.select(*KEY, "split", m.features_col("x").alias("xp"))


def variant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready features and scaled targets of every window for all five variants.

    Windows are read once; variants share insulin on board and scaled channels.
    """
    models = {variant: fitted_pipeline(spark, data_dir, variant) for variant in VARIANTS}
    base, iob = models["base"], models["iob"]
    seqs = prepared_dataset(spark, data_dir, 60).sequences.select(*KEY, "split", "x", with_iob("x").alias("x5"), base.target_scaler.transform_col("y").alias("ys"))
    scaled = seqs.select(*KEY, "split", "ys", base.channel_scaler.transform_col("x").alias("s4"), iob.channel_scaler.transform_col("x5").alias("s5"))

    def features(model: FeaturePipelineModel) -> Column:
        channels = F.col("s5" if model.spec.iob else "s4")
        return model.pca.transform_col(channels) if model.pca else channels

    each = [F.struct(F.lit(v).alias("variant"), F.lit(m.spec.width).alias("width"), features(m).alias("features")) for v, m in models.items()]
    return scaled.select(*KEY, "split", "ys", F.inline(F.array(*each))).select("variant", *KEY, "split", "width", "features", "ys")


def scaled_l1_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training loss (scaled MAE) of the last-value forecast on each split."""
    t = fitted_pipeline(spark, data_dir, "base").target_scaler
    seqs = prepared_dataset(spark, data_dir, 60).sequences
    pairs = seqs.select("split", F.col("x")[59][0].alias("f"), F.explode("y").alias("a"))

    def z(c):
        return (F.col(c) - F.lit(t.mean)) / F.lit(t.scale)

    return pairs.groupBy("split").agg(
        F.count(F.lit(1)).alias("pairs"), F.avg(F.abs(z("a") - z("f"))).alias("loss")
    )

