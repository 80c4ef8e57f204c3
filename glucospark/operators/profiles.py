"""Cohort, site and data-quality profiles of the device log.

Every profile aggregates the large log first (map-side partial aggregation) and
only then joins the small per-patient or per-site results with the roster
tables, so no join ever sees raw readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glucospark.functions.device_time import parse_device_time

#: Tasks that share the rows of one split of a scanned table where every row may be a group.
TASKS_PER_SPLIT = 4


def lower_median(c: str) -> Column:
    """The lower middle value (exact): ``percentile_disc(0.5)``."""
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {c})")


def strip_blanks(c: Column | str) -> Column:
    """Remove surrounding white space."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def clean_with_site(raw: DataFrame) -> DataFrame:
    """Clean readings that keep their row's site_id.

    Rows equal in (record_id, upload_ts) are identical copies, so the site of a
    clean reading is the site of its own device-log row: no join is needed.
    """
    parsed = raw.select(
        "record_id", "upload_ts", "site_id", F.col("pt_id").alias("subject_id"),
        F.col("cgm_val").alias("cgm"), parse_device_time("device_dt_tm").alias("ts"),
    )
    return parsed.filter(F.col("ts").isNotNull()).withColumn("day", F.to_date("ts"))


def readings_per_patient(clean: DataFrame) -> DataFrame:
    return clean.groupBy("subject_id").agg(
        F.count("cgm").alias("readings"),
        F.count(F.lit(1)).alias("rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_distinct("day").alias("days"),
    )


def count_distribution(per_patient: DataFrame, width: int = 1000) -> DataFrame:
    """Histogram of readings per patient in buckets of ``width`` plus cohort figures."""
    cohort = per_patient.agg(
        F.count(F.lit(1)).alias("patients_total"),
        F.min("readings").alias("min_readings"),
        F.max("readings").alias("max_readings"),
        lower_median("readings").alias("median_readings"),
    ).first()
    buckets = per_patient.groupBy(F.floor(F.col("readings") / width).cast("int").alias("bucket")).agg(
        F.count(F.lit(1)).alias("patients")
    )
    return buckets.select(
        "bucket",
        (F.col("bucket") * width).cast("long").alias("lower"),
        "patients",
        F.lit(cohort["patients_total"]).cast("long").alias("patients_total"),
        F.lit(cohort["min_readings"]).cast("long").alias("min_readings"),
        F.lit(cohort["max_readings"]).cast("long").alias("max_readings"),
        F.lit(cohort["median_readings"]).cast("long").alias("median_readings"),
    )


def orphan_readings(raw: DataFrame, patients: DataFrame) -> DataFrame:
    """Device-log pt_id values with no roster row, plus the NULL pt_id if present."""
    # Few records remain to be grouped. NULL keys never match, so a NULL pt_id survives the anti join.
    orphans = raw.join(patients.select("pt_id"), "pt_id", "left_anti")
    return orphans.groupBy("pt_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("record_id").alias("distinct_records"),
        F.min("upload_ts").alias("first_upload"),
        F.max("upload_ts").alias("last_upload"),
    )


def enrollment_coverage(raw: DataFrame, patients: DataFrame) -> DataFrame:
    records = raw.groupBy("pt_id").agg(F.count(F.lit(1)).alias("records"))
    clean = clean_with_site(raw)
    valid = clean.groupBy("subject_id").agg(
        F.count("cgm").alias("valid_readings"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    roster = patients.select("pt_id", "site_id", strip_blanks("arm").alias("arm"))
    joined = roster.join(records, "pt_id", "left").join(
        valid, roster["pt_id"] == valid["subject_id"], "left"
    )
    n_records = F.coalesce("records", F.lit(0)).cast("long")
    return joined.select(
        "pt_id", "site_id", "arm",
        n_records.alias("records"),
        F.coalesce("valid_readings", F.lit(0)).cast("long").alias("valid_readings"),
        "first_day", "last_day",
        (n_records > 0).alias("has_data"),
    )


def duplicate_readings(raw: DataFrame) -> DataFrame:
    """Groups of rows that share a patient and device time.

    Nearly every row is a group of its own, so tasks hold about as many groups as they
    get rows. Rows are dealt once, to more tasks the larger the log is; sets of the few
    values of a group, unlike distinct counts, need no second shuffle.
    """
    timed = raw.select("pt_id", "device_dt_tm", "record_id", "cgm_val").filter(F.col("device_dt_tm").isNotNull())
    dealt = timed.repartition(TASKS_PER_SPLIT * timed.rdd.getNumPartitions(), "pt_id", "device_dt_tm")
    grouped = dealt.groupBy("pt_id", "device_dt_tm").agg(
        F.count(F.lit(1)).alias("rows"),
        F.size(F.collect_set("record_id")).cast("long").alias("distinct_record_ids"),
        F.size(F.collect_set(F.col("cgm_val") + F.lit(0.0))).cast("long").alias("distinct_cgm"),  # -0.0 becomes 0.0
    )
    kind = (
        F.when(F.col("distinct_cgm") > 1, "corrected")
        .when(F.col("distinct_record_ids") > 1, "reupload")
        .otherwise("repeat")
    )
    return grouped.filter(F.col("rows") > 1).withColumn("kind", kind)


def late_uploads(raw: DataFrame, sites: DataFrame, late_hours: float = 72.0) -> DataFrame:
    clean = clean_with_site(raw)
    delay = F.timestamp_diff("SECOND", F.col("ts"), F.col("upload_ts")) / 3600.0
    per_site = clean.withColumn("delay_hours", delay).groupBy("site_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("delay_hours") > late_hours).alias("late_readings"),
        F.max("delay_hours").alias("max_delay_hours"),
    )
    named = per_site.join(sites.select("site_id", "site_name"), "site_id", "left")
    return named.select(
        "site_id", "site_name", "readings", "late_readings",
        (F.col("late_readings") / F.col("readings")).alias("late_share"),
        "max_delay_hours",
    )


def clock_collisions(current: DataFrame) -> DataFrame:
    """Patient readings that share one device time but carry different glucose values."""
    valid = current.select("pt_id", "cgm_val", parse_device_time("device_dt_tm").alias("ts")).filter(
        F.col("ts").isNotNull()
    )
    grouped = valid.groupBy("pt_id", "ts").agg(
        F.count(F.lit(1)).alias("records"),
        F.array_sort(F.collect_set("cgm_val")).alias("cgm_values"),
    )
    return grouped.filter(F.size("cgm_values") >= 2)


def cohort_profile(raw: DataFrame, patients: DataFrame, sites: DataFrame) -> DataFrame:
    clean = clean_with_site(raw).filter(F.col("cgm").isNotNull())
    per_subject = clean.groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("cgm").alias("cgm_sum")
    )
    roster = patients.select("pt_id", "site_id", strip_blanks("arm").alias("arm"), "age_years")
    joined = roster.join(per_subject, roster["pt_id"] == per_subject["subject_id"], "left")
    grouped = joined.groupBy("site_id", "arm").agg(
        F.count(F.lit(1)).alias("patients"),
        F.count_if(F.col("n") > 0).alias("patients_with_data"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("readings"),
        (F.sum("cgm_sum") / F.sum("n")).alias("mean_cgm"),
        lower_median("age_years").cast("int").alias("median_age"),
    )
    named = grouped.join(sites.select("site_id", "site_name", "region"), "site_id", "left")
    return named.select(
        "site_id", "arm", "site_name", "region", "patients", "patients_with_data",
        "readings", "mean_cgm", "median_age",
    )


def site_daily(raw: DataFrame) -> DataFrame:
    clean = clean_with_site(raw)
    return clean.groupBy("site_id", "day").agg(
        F.count_distinct("subject_id").alias("patients"),
        F.count("cgm").alias("readings"),
        F.avg("cgm").alias("mean_cgm"),
        F.min("cgm").alias("min_cgm"),
        F.max("cgm").alias("max_cgm"),
    )


def normalised_patients(patients: DataFrame) -> DataFrame:
    sex = F.upper(strip_blanks("sex"))
    return patients.select(
        "pt_id", "site_id",
        F.when(sex == "", F.lit(None).cast("string")).otherwise(sex).alias("sex"),
        strip_blanks("arm").alias("arm"),
        "age_years", "weight_kg",
    )


def distinct_patients_per_day(clean: DataFrame) -> DataFrame:
    """Distinct reporting patients per day, counted in two aggregation steps.

    Grouping by (day, subject) first and counting per day second is exact and
    scales like any aggregation (the intermediate has one row per patient-day),
    so small days are exact and large days need no sketch error budget.
    """
    valid = clean.filter(F.col("cgm").isNotNull() & F.col("subject_id").isNotNull())
    per_patient_day = valid.groupBy("day", "subject_id").agg(F.count(F.lit(1)).alias("n"))
    return per_patient_day.groupBy("day").agg(
        F.count(F.lit(1)).alias("patients"), F.sum("n").cast("long").alias("readings")
    )


def quantiles_by_site(raw: DataFrame, probs: list[float], accuracy: int = 10000) -> DataFrame:
    clean = clean_with_site(raw).filter(F.col("cgm").isNotNull())
    agg = clean.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("cgm", probs, accuracy).alias("q"),
    )
    names = [f"p{int(round(p * 100)):02d}" for p in probs]
    return agg.select("site_id", "readings", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def readings_deciles(per_patient: DataFrame, accuracy: int = 10000) -> DataFrame:
    probs = [round(0.1 * i, 1) for i in range(1, 10)]
    known = per_patient.filter(F.col("subject_id").isNotNull())
    agg = known.agg(
        F.count(F.lit(1)).alias("patients"),
        F.percentile_approx("readings", probs, accuracy).alias("v"),
    )
    return agg.select(
        F.posexplode("v").alias("i", "value"), "patients"
    ).select(
        F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("i") + 1).alias("q"),
        F.col("value").cast("long").alias("value"),
        "patients",
    )
