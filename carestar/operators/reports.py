"""Reports over the admission model.

Each report takes the admissions table joined to its names and patient
attributes (``admissions``), with bills when the report needs them, and is
a single scan + partial/final aggregation; ordered reports sort only the
aggregated rows. Groups with no rows are absent, never zero-filled.

Column vocabulary of the input: patient_id, hospital_id, doctor_id,
insurance_provider_id, hospital_name, doctor_name, provider_name,
admission_date, admission_type, room_num, discharge_date, medication,
test_result, billing_amount, patient_name, age, gender, blood_type,
medical_condition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestar.functions.columns import (
    EMERGENCY,
    age_band,
    decimal_mean,
    decimal_total,
    is_emergency,
    mean_stay,
    percent_of_rows,
    rows,
    share_percent,
    stay_days,
    weekday_name_padded,
)
from carestar.functions.sqltext import exact_int_mean, exact_mean, exact_share, rate, rounded_total
from carestar.operators.normalize import MODEL_CTES


def _desc_then(df: DataFrame, measure: str, *keys: str) -> DataFrame:
    """Descending by ``measure`` (nulls first), ties settled by the group keys."""
    return df.orderBy(F.col(measure).desc_nulls_first(), *[F.col(k).asc_nulls_last() for k in keys])


# ------------------------------------------------------------- demographics


def age_distribution(admissions: DataFrame) -> DataFrame:
    """Admissions per age band of the patient, count descending."""
    out = admissions.groupBy(age_band("age").alias("age_group")).agg(rows().alias("admissions"))
    return _desc_then(out, "admissions", "age_group")


def gender_distribution(patient: DataFrame) -> DataFrame:
    """Patient rows per gender as delivered (null its own group), count descending."""
    out = patient.groupBy("gender").agg(rows().alias("patients"))
    return _desc_then(out, "patients", "gender")


def blood_type_distribution(patient: DataFrame) -> DataFrame:
    """Patient rows per blood type and their percentage of all patients (2 places)."""
    counts = patient.groupBy("blood_type").agg(rows().alias("blood_type_count"))
    total = patient.agg(rows()).scalar()
    out = counts.select(
        "blood_type",
        F.col("blood_type_count").cast("bigint"),
        share_percent("blood_type_count", total, 2).alias("blood_type_percentage"),
    )
    return _desc_then(out, "blood_type_count", "blood_type")


def condition_prevalence(patient: DataFrame) -> DataFrame:
    """Patient rows per medical condition as delivered, count descending."""
    out = patient.groupBy("medical_condition").agg(rows().alias("patients"))
    return _desc_then(out, "patients", "medical_condition")


# --------------------------------------------------------------- emergencies


def emergency_rate(admissions: DataFrame, kind: str = EMERGENCY) -> DataFrame:
    """Percentage of all admissions that are emergencies; null on no admissions."""
    return admissions.agg(percent_of_rows(is_emergency(kind=kind)).alias("emergency_admission_rate"))


def emergency_rate_by_gender(admissions: DataFrame, kind: str = EMERGENCY) -> DataFrame:
    return admissions.groupBy("gender").agg(percent_of_rows(is_emergency(kind=kind)).alias("emergency_rate"))


def emergency_rate_by_age(admissions: DataFrame, kind: str = EMERGENCY) -> DataFrame:
    """Emergency percentage within each age band, rate descending."""
    out = admissions.groupBy(age_band("age").alias("age_group")).agg(
        percent_of_rows(is_emergency(kind=kind)).alias("emergency_rate")
    )
    return _desc_then(out, "emergency_rate", "age_group")


def emergency_volume_by_age(admissions: DataFrame, kind: str = EMERGENCY) -> DataFrame:
    out = (
        admissions.where(is_emergency(kind=kind))
        .groupBy(age_band("age").alias("age_group"))
        .agg(rows().alias("emergency_admissions"))
    )
    return _desc_then(out, "emergency_admissions", "age_group")


def emergency_rate_by_condition(admissions: DataFrame, kind: str = EMERGENCY) -> DataFrame:
    out = admissions.groupBy("medical_condition").agg(
        percent_of_rows(is_emergency(kind=kind)).alias("emergency_rate")
    )
    return _desc_then(out, "emergency_rate", "medical_condition")


def emergency_by_month(admissions: DataFrame, kind: str = EMERGENCY) -> DataFrame:
    """Emergencies per calendar month, years pooled (null date is its own row)."""
    out = (
        admissions.where(is_emergency(kind=kind))
        .groupBy(F.month("admission_date").alias("admission_month"))
        .agg(rows().alias("emergency_admission_volume"))
    )
    return _desc_then(out, "emergency_admission_volume", "admission_month")


def emergency_by_weekday(admissions: DataFrame, kind: str = EMERGENCY) -> DataFrame:
    """Emergencies per lower-case weekday name padded to nine characters."""
    out = (
        admissions.where(is_emergency(kind=kind))
        .groupBy(weekday_name_padded("admission_date").alias("day_of_the_week"))
        .agg(rows().alias("emergency_admissions"))
    )
    return _desc_then(out, "emergency_admissions", "day_of_the_week")


def emergency_by_provider(admissions: DataFrame, kind: str = EMERGENCY) -> DataFrame:
    out = (
        admissions.where(is_emergency(kind=kind))
        .groupBy("provider_name")
        .agg(rows().alias("emergency_admissions"))
    )
    return _desc_then(out, "emergency_admissions", "provider_name")


def emergency_trend_by_year_month(admissions: DataFrame, kind: str = EMERGENCY) -> DataFrame:
    """Admissions, emergencies and emergency rate per calendar year and month."""
    out = (
        admissions.where(F.col("admission_date").isNotNull())
        .groupBy(F.year("admission_date").alias("year"), F.month("admission_date").alias("month"))
        .agg(
            rows().alias("admissions"),
            F.count_if(is_emergency(kind=kind)).alias("emergencies"),
            percent_of_rows(is_emergency(kind=kind)).alias("emergency_rate"),
        )
    )
    return out.orderBy("year", "month")


# ------------------------------------------------------------ length of stay


def length_of_stay_by_type(admissions: DataFrame) -> DataFrame:
    out = admissions.groupBy("admission_type").agg(mean_stay(stay_days()).alias("avg_stay_days"))
    return _desc_then(out, "avg_stay_days", "admission_type")


def overall_length_of_stay(admissions: DataFrame) -> DataFrame:
    return admissions.agg(mean_stay(stay_days()).alias("avg_stay_days"))


# ------------------------------------------------------------------- billing

BILL = "billing_amount"


def _positive(df: DataFrame) -> DataFrame:
    return df.where(F.col(BILL) > 0)


def revenue_by_admission_type(billed: DataFrame) -> DataFrame:
    """Mean and total bill per admission type, negative and zero bills included."""
    out = billed.groupBy("admission_type").agg(
        decimal_mean(BILL, 2).alias("average_bill_amount"),
        decimal_total(BILL, 2).alias("total_revenue"),
    )
    return _desc_then(out, "total_revenue", "admission_type")


def avg_billing_by_hospital(billed: DataFrame) -> DataFrame:
    """Mean positive bill per hospital."""
    out = _positive(billed).groupBy("hospital_name").agg(decimal_mean(BILL, 2).alias("avg_billing"))
    return _desc_then(out, "avg_billing", "hospital_name")


def negative_billing_count(billed: DataFrame) -> DataFrame:
    return billed.agg(F.count_if(F.col(BILL) < 0).cast("bigint").alias("neg_billing_count"))


def negative_billing_by_provider(billed: DataFrame) -> DataFrame:
    out = billed.where(F.col(BILL) < 0).groupBy("provider_name").agg(rows().alias("neg_billing_count"))
    return _desc_then(out, "neg_billing_count", "provider_name")


def provider_billing_distribution(billed: DataFrame) -> DataFrame:
    """Count, total and mean of positive bills per payer."""
    out = _positive(billed).groupBy(F.col("insurance_provider_id").alias("id"), "provider_name").agg(
        rows().alias("admissions"),
        decimal_total(BILL, 2).alias("total_billed"),
        decimal_mean(BILL, 2).alias("average_bill"),
    )
    return _desc_then(out, "total_billed", "provider_name")


def condition_billing(billed: DataFrame, condition: str = "Cancer") -> DataFrame:
    """Count and mean positive bill of one condition's admissions; (0, null) if none."""
    return (
        _positive(billed)
        .where(F.col("medical_condition") == F.lit(condition))
        .agg(rows().cast("bigint").alias("cancer_patient_volume"), decimal_mean(BILL, 2).alias("average_bills"))
    )


def billing_anomaly_summary(billed: DataFrame, low: float = 100) -> DataFrame:
    """Negative bills, the lowest bill, and positive bills below ``low``."""
    b = F.col(BILL)
    return billed.agg(
        F.count_if(b < 0).cast("bigint").alias("negative_bills"),
        F.min(b).alias("lowest_bill"),
        F.count_if((b > 0) & (b < F.lit(low))).cast("bigint").alias("low_bills"),
    )


def clean_billing_average(billed: DataFrame) -> DataFrame:
    """Global mean bill before and after leaving out non-positive bills."""
    b = F.col(BILL)
    return billed.agg(
        decimal_mean(b, 2).alias("avg_all_bills"),
        decimal_mean(F.when(b > 0, b), 2).alias("avg_positive_bills"),
    )


# -------------------------------------------------------------------- payers


def payer_mix(admissions: DataFrame) -> DataFrame:
    counts = admissions.groupBy("provider_name").agg(rows().alias("admissions"))
    total = admissions.agg(rows()).scalar()
    out = counts.select(
        "provider_name", "admissions", share_percent("admissions", total, 2).alias("admission_percentage")
    )
    return _desc_then(out, "admissions", "provider_name")


def payer_scorecard(billed: DataFrame) -> DataFrame:
    """Volume, stay and billing per (payer, admission type)."""
    b = F.col(BILL)
    return billed.groupBy("provider_name", "admission_type").agg(
        rows().alias("admissions"),
        mean_stay(stay_days()).alias("avg_stay_days"),
        decimal_total(b, 2).alias("total_billed"),
        decimal_mean(F.when(b > 0, b), 2).alias("avg_positive_bill"),
    )


# ------------------------------------------------------------------- doctors


def doctor_caseload(admissions: DataFrame) -> DataFrame:
    out = admissions.groupBy(F.col("doctor_id").alias("id"), "doctor_name").agg(rows().alias("treated_cases"))
    return _desc_then(out, "treated_cases", "doctor_name")


def top_doctors(billed: DataFrame, k: int = 10) -> DataFrame:
    """Doctors whose caseload rank is at most ``k``; ties share a rank, so more than k rows may return.

    The rank is global, but the filter on a literal ``k`` lets Spark prune
    each partition to its local top before the single-partition window.
    """
    per_doctor = billed.groupBy(F.col("doctor_id").alias("id"), "doctor_name").agg(
        rows().alias("treated_cases"),
        decimal_total(BILL, 2).alias("doctor_total_revenue"),
        decimal_mean(BILL, 2).alias("average_revenue_per_case"),
    )
    ranked = per_doctor.withColumn(
        "doctor_rank", F.rank().over(Window.orderBy(F.col("treated_cases").desc())).cast("bigint")
    )
    return ranked.where(F.col("doctor_rank") <= k).orderBy("doctor_rank", "doctor_name")


def bottom_doctors(billed: DataFrame) -> DataFrame:
    """Every doctor with a positive bill, by positive-billed cases then revenue ascending."""
    out = _positive(billed).groupBy(F.col("doctor_id").alias("id"), "doctor_name").agg(
        rows().alias("treated_cases"),
        decimal_total(BILL, 2).alias("doctor_total_revenue"),
        decimal_mean(BILL, 2).alias("average_revenue_per_case"),
    )
    return out.orderBy(
        F.col("treated_cases").asc_nulls_last(),
        F.col("doctor_total_revenue").asc_nulls_last(),
        F.col("doctor_name").asc_nulls_last(),
    )


def top_doctors_per_hospital(admissions: DataFrame, k: int = 3) -> DataFrame:
    """Within each hospital, doctors ranked in the top ``k`` by caseload, ties included.

    The window is partitioned by hospital over per-(hospital, doctor) counts,
    so even the busiest hospital holds one row per doctor, not per admission.
    """
    pairs = admissions.groupBy("hospital_name", "doctor_name").agg(rows().alias("treated_cases"))
    w = Window.partitionBy("hospital_name").orderBy(F.col("treated_cases").desc())
    ranked = pairs.withColumn("doctor_rank", F.rank().over(w).cast("bigint"))
    return ranked.where(F.col("doctor_rank") <= k)


# ---------------------------------------------------------------- crosstabs


def condition_gender_crosstab(admissions: DataFrame) -> DataFrame:
    """Admissions per (gender, condition) and the gender's share of the condition (1 place)."""
    cells = admissions.groupBy("gender", "medical_condition").agg(rows().alias("volume"))
    # One row per (gender, condition) cell, so the window holds a handful of rows per condition.
    total = F.sum("volume").over(Window.partitionBy("medical_condition"))
    out = cells.select("gender", "medical_condition", "volume", share_percent("volume", total, 1).alias("gender_percentage"))
    return out.orderBy(F.col("medical_condition").asc_nulls_last(), F.col("gender").asc_nulls_last())


def condition_test_result_crosstab(admissions: DataFrame) -> DataFrame:
    """Admissions per (condition, test result) and the result's share within the condition."""
    cells = admissions.groupBy("medical_condition", "test_result").agg(rows().alias("admissions"))
    total = F.sum("admissions").over(Window.partitionBy("medical_condition"))
    return cells.select("medical_condition", "test_result", "admissions", share_percent("admissions", total, 2).alias("share"))


# ---------------------------------------------------------------- hospitals


def hospital_scorecard(billed: DataFrame) -> DataFrame:
    """Volume, emergency share, stay, doctors and billing per hospital."""
    b = F.col(BILL)
    return billed.groupBy("hospital_name").agg(
        rows().alias("admissions"),
        percent_of_rows(is_emergency()).alias("emergency_rate"),
        mean_stay(stay_days()).alias("avg_stay_days"),
        F.count_distinct("doctor_name").alias("distinct_doctors"),
        decimal_total(b, 2).alias("total_billed"),
        decimal_mean(F.when(b > 0, b), 2).alias("avg_positive_bill"),
        F.count_if(b < 0).cast("bigint").alias("negative_bills"),
    )


# ------------------------------------------------------------ reference SQL
# DuckDB statements stating what each report returns, over the landed tables.

_EMERGENCY_SQL = "admission_type = 'Emergency'"
_BAND_SQL = "CASE WHEN age <= 17 THEN 'Pediatric' WHEN age BETWEEN 18 AND 64 THEN 'Adult' ELSE 'Older Adult' END"
_STAY_SQL = "date_diff('day', admission_date, discharge_date)"
_BILL_MEAN = exact_mean("billing_amount", 5, 2)
_POSITIVE_MEAN = exact_mean("CASE WHEN billing_amount > 0 THEN billing_amount END", 5, 2)

AGE_DISTRIBUTION_SQL = MODEL_CTES + f"SELECT {_BAND_SQL} AS age_group, count(*) AS admissions FROM pa GROUP BY 1"

GENDER_DISTRIBUTION_SQL = MODEL_CTES + "SELECT gender, count(*) AS patients FROM patient GROUP BY 1"

BLOOD_TYPE_DISTRIBUTION_SQL = MODEL_CTES + f"""SELECT blood_type, count(*) AS blood_type_count,
  {exact_share('count(*)', '(SELECT count(*) FROM patient)', 2)} AS blood_type_percentage
FROM patient GROUP BY 1"""

CONDITION_PREVALENCE_SQL = MODEL_CTES + "SELECT medical_condition, count(*) AS patients FROM patient GROUP BY 1"

EMERGENCY_RATE_SQL = MODEL_CTES + f"SELECT {rate(_EMERGENCY_SQL)} AS emergency_admission_rate FROM fact"

EMERGENCY_RATE_BY_GENDER_SQL = MODEL_CTES + f"SELECT gender, {rate(_EMERGENCY_SQL)} AS emergency_rate FROM pa GROUP BY 1"

EMERGENCY_RATE_BY_AGE_SQL = MODEL_CTES + f"SELECT {_BAND_SQL} AS age_group, {rate(_EMERGENCY_SQL)} AS emergency_rate FROM pa GROUP BY 1"

EMERGENCY_VOLUME_BY_AGE_SQL = MODEL_CTES + (
    f"SELECT {_BAND_SQL} AS age_group, count(*) AS emergency_admissions FROM pa WHERE {_EMERGENCY_SQL} GROUP BY 1"
)

EMERGENCY_RATE_BY_CONDITION_SQL = MODEL_CTES + (
    f"SELECT medical_condition, {rate(_EMERGENCY_SQL)} AS emergency_rate FROM pa GROUP BY 1"
)

LENGTH_OF_STAY_BY_TYPE_SQL = MODEL_CTES + (
    f"SELECT admission_type, {exact_int_mean(_STAY_SQL)} AS avg_stay_days FROM fact GROUP BY 1"
)

OVERALL_LENGTH_OF_STAY_SQL = MODEL_CTES + f"SELECT {exact_int_mean(_STAY_SQL)} AS avg_stay_days FROM fact"

REVENUE_BY_ADMISSION_TYPE_SQL = MODEL_CTES + f"""SELECT admission_type, {_BILL_MEAN} AS average_bill_amount,
  {rounded_total('billing_amount')} AS total_revenue
FROM billed GROUP BY 1"""

EMERGENCY_BY_MONTH_SQL = MODEL_CTES + (
    "SELECT CAST(month(admission_date) AS INTEGER) AS admission_month, count(*) AS emergency_admission_volume "
    f"FROM fact WHERE {_EMERGENCY_SQL} GROUP BY 1"
)

EMERGENCY_BY_WEEKDAY_SQL = MODEL_CTES + (
    "SELECT rpad(lower(strftime(admission_date, '%A')), 9, ' ') AS day_of_the_week, count(*) AS emergency_admissions "
    f"FROM fact WHERE {_EMERGENCY_SQL} GROUP BY 1"
)

EMERGENCY_BY_PROVIDER_SQL = MODEL_CTES + (
    f"SELECT provider_name, count(*) AS emergency_admissions FROM fact WHERE {_EMERGENCY_SQL} GROUP BY 1"
)

AVG_BILLING_BY_HOSPITAL_SQL = MODEL_CTES + (
    f"SELECT hospital_name, {_BILL_MEAN} AS avg_billing FROM billed WHERE billing_amount > 0 GROUP BY 1"
)

NEGATIVE_BILLING_COUNT_SQL = MODEL_CTES + "SELECT count(*) FILTER (WHERE billing_amount < 0) AS neg_billing_count FROM billed"

NEGATIVE_BILLING_BY_PROVIDER_SQL = MODEL_CTES + (
    "SELECT provider_name, count(*) AS neg_billing_count FROM billed WHERE billing_amount < 0 GROUP BY 1"
)

DOCTOR_CASELOAD_SQL = MODEL_CTES + """SELECT d.id, f.doctor_name, count(*) AS treated_cases
FROM fact f JOIN doctors d ON f.doctor_name = d.doctor_name GROUP BY 1, 2"""

TOP_DOCTORS_SQL = MODEL_CTES + f"""SELECT * FROM (
  SELECT d.id, b.doctor_name, count(*) AS treated_cases,
    {rounded_total('billing_amount')} AS doctor_total_revenue,
    {_BILL_MEAN} AS average_revenue_per_case,
    rank() OVER (ORDER BY count(*) DESC) AS doctor_rank
  FROM billed b JOIN doctors d ON b.doctor_name = d.doctor_name GROUP BY 1, 2)
WHERE doctor_rank <= 10"""

BOTTOM_DOCTORS_SQL = MODEL_CTES + f"""SELECT d.id, b.doctor_name, count(*) AS treated_cases,
  {rounded_total('billing_amount')} AS doctor_total_revenue, {_BILL_MEAN} AS average_revenue_per_case
FROM billed b JOIN doctors d ON b.doctor_name = d.doctor_name WHERE billing_amount > 0 GROUP BY 1, 2"""

PROVIDER_BILLING_DISTRIBUTION_SQL = MODEL_CTES + f"""SELECT i.id, b.provider_name, count(*) AS admissions,
  {rounded_total('billing_amount')} AS total_billed, {_BILL_MEAN} AS average_bill
FROM billed b JOIN insurance_provider i ON b.provider_name = i.provider_name WHERE billing_amount > 0 GROUP BY 1, 2"""

CONDITION_GENDER_CROSSTAB_SQL = MODEL_CTES + f"""SELECT gender, medical_condition, volume,
  {exact_share('volume', 'sum(volume) OVER (PARTITION BY medical_condition)', 1)} AS gender_percentage
FROM (SELECT gender, medical_condition, count(*) AS volume FROM pa GROUP BY 1, 2)"""

CONDITION_BILLING_SQL = MODEL_CTES + f"""SELECT count(*) AS cancer_patient_volume, {_BILL_MEAN} AS average_bills
FROM pa WHERE medical_condition = 'Cancer' AND billing_amount > 0"""

BILLING_ANOMALY_SUMMARY_SQL = MODEL_CTES + """SELECT count(*) FILTER (WHERE billing_amount < 0) AS negative_bills,
  min(billing_amount) AS lowest_bill, count(*) FILTER (WHERE billing_amount > 0 AND billing_amount < 100) AS low_bills
FROM billed"""

CLEAN_BILLING_AVERAGE_SQL = MODEL_CTES + f"SELECT {_BILL_MEAN} AS avg_all_bills, {_POSITIVE_MEAN} AS avg_positive_bills FROM billed"

PAYER_MIX_SQL = MODEL_CTES + f"""SELECT provider_name, count(*) AS admissions,
  {exact_share('count(*)', '(SELECT count(*) FROM fact)', 2)} AS admission_percentage
FROM fact GROUP BY 1"""

EMERGENCY_TREND_BY_YEAR_MONTH_SQL = MODEL_CTES + f"""SELECT CAST(year(admission_date) AS INTEGER) AS year,
  CAST(month(admission_date) AS INTEGER) AS month, count(*) AS admissions,
  count(*) FILTER (WHERE {_EMERGENCY_SQL}) AS emergencies, {rate(_EMERGENCY_SQL)} AS emergency_rate
FROM fact WHERE admission_date IS NOT NULL GROUP BY 1, 2"""

HOSPITAL_SCORECARD_SQL = MODEL_CTES + f"""SELECT hospital_name, count(*) AS admissions,
  {rate(_EMERGENCY_SQL)} AS emergency_rate, {exact_int_mean(_STAY_SQL)} AS avg_stay_days,
  count(DISTINCT doctor_name) AS distinct_doctors, {rounded_total('billing_amount')} AS total_billed,
  {_POSITIVE_MEAN} AS avg_positive_bill, count(*) FILTER (WHERE billing_amount < 0) AS negative_bills
FROM billed GROUP BY 1"""

PAYER_SCORECARD_SQL = MODEL_CTES + f"""SELECT provider_name, admission_type, count(*) AS admissions,
  {exact_int_mean(_STAY_SQL)} AS avg_stay_days, {rounded_total('billing_amount')} AS total_billed,
  {_POSITIVE_MEAN} AS avg_positive_bill
FROM billed GROUP BY 1, 2"""

TOP_DOCTORS_PER_HOSPITAL_SQL = MODEL_CTES + """SELECT * FROM (
  SELECT hospital_name, doctor_name, count(*) AS treated_cases,
    rank() OVER (PARTITION BY hospital_name ORDER BY count(*) DESC) AS doctor_rank
  FROM fact GROUP BY 1, 2)
WHERE doctor_rank <= 3"""

CONDITION_TEST_RESULT_CROSSTAB_SQL = MODEL_CTES + f"""SELECT medical_condition, test_result, admissions,
  {exact_share('admissions', 'sum(admissions) OVER (PARTITION BY medical_condition)', 2)} AS share
FROM (SELECT medical_condition, test_result, count(*) AS admissions FROM pa GROUP BY 1, 2)"""

DAILY_CENSUS_SQL = MODEL_CTES + """SELECT hospital_name, CAST(day AS DATE) AS day, count(*) AS in_house
FROM (SELECT hospital_name, unnest(generate_series(admission_date,
        greatest(discharge_date - INTERVAL 1 DAY, admission_date), INTERVAL 1 DAY)) AS day
      FROM fact WHERE admission_date IS NOT NULL AND discharge_date IS NOT NULL AND discharge_date >= admission_date)
GROUP BY 1, 2"""
