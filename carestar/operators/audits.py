"""Load audits and data-quality checks over landed records and the model."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.functions.columns import epoch_day_start_seconds, rows, stay_days
from carestar.operators.normalize import JOIN_VALUES, MODEL_CTES, identity_patients
from carestar.session import materialize, new_run_dir
from carestar.sources.landed import split_repeats

SECONDS_PER_DAY = 86400


def _count_row(label_col: str, label: str, df: DataFrame, value_col: str = "row_count") -> DataFrame:
    return df.agg(rows().cast("bigint").alias(value_col)).select(F.lit(label).alias(label_col), value_col)


def row_counts(raw: DataFrame, records: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of the landed records, distinct records and each model table."""
    parts = [_count_row("table_name", "admission_records", raw), _count_row("table_name", "records", records)]
    parts += [_count_row("table_name", name, df) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def reconcile_distinct_providers(admissions: DataFrame, records: DataFrame) -> DataFrame:
    """Distinct payers used by the fact against distinct payer names in the records."""
    fact = admissions.agg(F.count_distinct("provider_name")).scalar()
    raw = records.agg(F.count_distinct("insurance_provider")).scalar()
    return admissions.sparkSession.range(1).select(
        fact.cast("bigint").alias("fact_providers"), raw.cast("bigint").alias("raw_providers")
    )


def duplicate_patient_admissions(admissions: DataFrame) -> DataFrame:
    """Patient ids with more than one admission."""
    return (
        admissions.groupBy("patient_id")
        .agg(rows().cast("bigint").alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def missing_fields(df: DataFrame, columns: list[str]) -> DataFrame:
    """Whole rows where any of ``columns`` is null."""
    return df.where(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns]))


def reconcile_billing_totals(billed: DataFrame, records: DataFrame) -> DataFrame:
    """Exact billing totals of the fact and of the source records."""
    fact = billed.agg(F.sum("billing_amount")).scalar()
    source = records.agg(F.sum("billing_amount")).scalar()
    return billed.sparkSession.range(1).select(
        fact.cast("decimal(38,5)").alias("sum_admission"), source.cast("decimal(38,5)").alias("sum_hd")
    )


def preview(df: DataFrame, columns: list[str] | None = None, n: int = 10, order_by: list[str] | None = None) -> DataFrame:
    """A small repeatable sample for a person to eyeball (a top-n by ``order_by``)."""
    cols = columns or df.columns
    ordered = df.orderBy(*(order_by or cols))
    return ordered.limit(n).select(*cols)


# ------------------------------------------------------------ record audits

PROFILE_COLUMNS = [
    "name",
    "age",
    "gender",
    "blood_type",
    "medical_condition",
    "date_of_admission",
    "doctor",
    "hospital",
    "insurance_provider",
    "billing_amount",
    "room_number",
    "admission_type",
    "discharge_date",
    "medication",
    "test_results",
]


def column_profile(raw_records: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per column: nulls, exact distinct non-null values, shortest and longest text.

    Columns are unpivoted into (column, value) rows and counted per value
    first, so each distinct value is shuffled once per map task rather than
    expanding the table once per distinct aggregate.
    """
    columns = columns or PROFILE_COLUMNS
    types = dict(raw_records.dtypes)
    long = raw_records.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(c).cast("string").alias("value"),
                        F.lit(types[c] == "string").alias("is_text"),
                    )
                    for c in columns
                ]
            )
        ).alias("cell")
    ).select("cell.*")
    per_value = long.groupBy("column_name", "is_text", "value").agg(rows().alias("n"))
    text_len = F.when(F.col("is_text"), F.length("value"))
    return per_value.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_count"),
        F.count("value").cast("bigint").alias("distinct_count"),
        F.min(text_len).cast("int").alias("min_length"),
        F.max(text_len).cast("int").alias("max_length"),
    )


# Expected values of the coded columns, matched exactly.
CODED_DOMAINS = {
    "gender": ["Male", "Female"],
    "blood_type": ["A+", "A-", "B+", "B-", "AB+", "AB-", "O+", "O-"],
    "medical_condition": ["Arthritis", "Asthma", "Cancer", "Diabetes", "Hypertension", "Obesity"],
    "admission_type": ["Emergency", "Elective", "Urgent"],
    "test_results": ["Normal", "Abnormal", "Inconclusive"],
}


def category_value_audit(records: DataFrame, domains: dict[str, list[str]] | None = None) -> DataFrame:
    """Non-null values of coded columns outside their domain, with record counts."""
    domains = domains or CODED_DOMAINS
    cells = records.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(c).alias("value"),
                        (~F.col(c).isin(*allowed)).alias("outside"),
                    )
                    for c, allowed in domains.items()
                ]
            )
        ).alias("cell")
    ).select("cell.*")
    return (
        cells.where(F.col("value").isNotNull() & F.col("outside"))
        .groupBy("column_name", "value")
        .agg(rows().cast("bigint").alias("records"))
    )


def unpivot_counts(df: DataFrame, checks: list[tuple[str, Column]], label: str, value: str) -> DataFrame:
    """Rows that meet each named condition, one row per condition, in one pass."""
    agg = df.agg(*[F.count_if(cond).cast("bigint").alias(f"c{i}") for i, (_, cond) in enumerate(checks)])
    return agg.select(
        F.explode(
            F.array(*[F.struct(F.lit(name).alias(label), F.col(f"c{i}").alias(value)) for i, (name, _) in enumerate(checks)])
        ).alias("r")
    ).select("r.*")


def date_sanity_audit(records: DataFrame) -> DataFrame:
    """Records with missing or implausible dates and ages, per issue (zeros included)."""
    adm, dis = F.col("admission_date"), F.col("discharge_date")
    stay = stay_days()
    landed = F.unix_micros("landed_at")
    checks = [
        ("missing_admission_date", adm.isNull()),
        ("missing_discharge_date", dis.isNull()),
        ("discharge_before_admission", stay < 0),
        ("same_day_discharge", stay == 0),
        ("stay_over_365_days", stay > 365),
        ("landed_before_admission", landed < epoch_day_start_seconds(adm) * F.lit(1_000_000)),
        ("age_out_of_range", (F.col("age") < 0) | (F.col("age") > 120)),
        ("missing_age", F.col("age").isNull()),
    ]
    return unpivot_counts(records, checks, "issue", "records")


def repeat_delivery_audit(raw: DataFrame) -> DataFrame:
    """record_ids delivered more than once, how often, and whether the copies are identical."""
    whole_row = F.struct(*[F.col(c) for c in raw.columns])
    _, repeated = split_repeats(raw)
    return (
        repeated.groupBy("record_id")
        .agg(rows().cast("bigint").alias("deliveries"), F.count_distinct(whole_row).alias("_versions"))
        .where(F.col("deliveries") > 1)
        .select("record_id", "deliveries", (F.col("_versions") == 1).alias("identical"))
    )


def content_duplicate_records(raw_records: DataFrame) -> DataFrame:
    """Records whose content (all but record_id and landed_at) is shared with another record.

    Contents are compared by 128 bits of their SHA-256, so only these and the
    ids are shuffled, once for both the groups and the rows matched back to them.
    """
    content = F.to_json(F.struct(*[c for c in raw_records.columns if c not in ("record_id", "landed_at")]))
    digest = F.substring(F.unhex(F.sha2(content, 256)), 1, 16)
    rows_by_content = raw_records.select("record_id", digest.alias("_content")).repartition("_content")
    groups = (
        rows_by_content.groupBy("_content")
        .agg(rows().cast("bigint").alias("group_size"), F.min("record_id").alias("group_id"))
        .where(F.col("group_size") > 1)
    )
    return rows_by_content.join(groups, "_content").select("record_id", "group_id", "group_size")


def fanout_audit(records: DataFrame, patient: DataFrame) -> DataFrame:
    """Records that yield zero or several admissions through identity matching.

    admissions_created = distinct candidates the record yields = the number
    of patients sharing its identity when all join values are present.
    identity_records = records sharing its exact (name, age, gender).
    """
    ident = ["name", "age", "gender"]
    usable = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in JOIN_VALUES])
    # Whether the other join values are there is all that the count needs of them.
    records = records.select("record_id", *ident, usable.alias("_usable")).repartition(*ident)
    complete_identity = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in ident])
    sizes = (
        identity_patients(patient)
        .groupBy(*ident)
        .agg(rows().cast("bigint").alias("_patients"))
    )
    rec_sizes = records.where(complete_identity).groupBy(*ident).agg(rows().cast("bigint").alias("_records"))
    out = (
        records.join(sizes, ident, "left")
        .join(rec_sizes, ident, "left")
        .select(
            "record_id",
            F.when(F.col("_usable"), F.coalesce("_patients", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("admissions_created"),
            F.when(complete_identity, F.coalesce("_records", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("identity_records"),
        )
    )
    return out.where(F.col("admissions_created") != 1)


QUARANTINE_REASONS = [
    "null_name",
    "null_age",
    "null_gender",
    "null_hospital",
    "null_doctor",
    "null_payer",
    "bad_date",
    "too_long",
]


def quarantine_reasons(records: DataFrame, max_len: int = 255) -> Column:
    """Array of the reasons a record cannot become an admission, in a fixed order."""
    too_long = reduce(
        lambda a, b: a | b,
        [F.coalesce(F.length(c) > max_len, F.lit(False)) for c in ("name", "hospital", "doctor", "medication")],
    )
    tests = [
        F.col("name").isNull(),
        F.col("age").isNull(),
        F.col("gender").isNull(),
        F.col("hospital").isNull(),
        F.col("doctor").isNull(),
        F.col("insurance_provider").isNull(),
        F.col("admission_date").isNull(),
        too_long,
    ]
    tagged = F.array(*[F.when(t, F.lit(r)) for r, t in zip(QUARANTINE_REASONS, tests)])
    return F.filter(tagged, lambda x: x.isNotNull())


def split_quarantine(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loadable records, quarantine rows of record_id and reasons); every record lands in exactly one."""
    tagged = records.withColumn("_reasons", quarantine_reasons(records))
    loadable = tagged.where(F.size("_reasons") == 0).drop("_reasons")
    quarantine = tagged.where(F.size("_reasons") > 0).select("record_id", F.col("_reasons").alias("reasons"))
    return loadable, quarantine


def late_arrival_report(records: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per admission (year, month): records, those landing late after discharge, and the longest delay."""
    ref_day = F.coalesce("discharge_date", "admission_date")
    delay_s = F.unix_micros("landed_at") / F.lit(1_000_000) - epoch_day_start_seconds(ref_day)
    return (
        records.where(F.col("admission_date").isNotNull())
        .groupBy(F.year("admission_date").alias("year"), F.month("admission_date").alias("month"))
        .agg(
            rows().cast("bigint").alias("records"),
            F.count_if(delay_s > F.lit(late_after_days * SECONDS_PER_DAY)).cast("bigint").alias("late_records"),
            F.max(F.floor(delay_s / F.lit(SECONDS_PER_DAY))).cast("int").alias("max_delay_days"),
        )
    )


def _stored(statistics: DataFrame) -> DataFrame:
    """Group statistics written and read back: Spark then knows their size and needn't shuffle the records to join them."""
    return materialize(statistics, new_run_dir(statistics.sparkSession, "statistics"))


def billing_outliers_by_condition(records: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Bills more than ``threshold`` population standard deviations from their condition's mean."""
    usable = records.where(F.col("billing_amount").isNotNull() & F.col("medical_condition").isNotNull())
    stats = usable.groupBy("medical_condition").agg(
        F.avg(F.col("billing_amount").cast("double")).alias("_mean"),
        F.stddev_pop(F.col("billing_amount").cast("double")).alias("_sd"),
    )
    z = (F.col("billing_amount").cast("double") - F.col("_mean")) / F.col("_sd")
    return (
        usable.join(_stored(stats), "medical_condition")
        .where(F.col("_sd") > 0)
        .select("record_id", "medical_condition", "billing_amount", z.alias("z_score"))
        .where(F.abs("z_score") > threshold)
    )



def length_of_stay_outliers(records: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Stays more than ``threshold`` population standard deviations from their (condition, type) mean.

    Only records with both dates, a condition and a type count; groups whose
    stays are all equal flag nothing. Group statistics are one partial and
    final aggregate, joined back to the records.
    """
    keys = ["medical_condition", "admission_type"]
    usable = records.where(
        F.col("admission_date").isNotNull()
        & F.col("discharge_date").isNotNull()
        & F.col("medical_condition").isNotNull()
        & F.col("admission_type").isNotNull()
    ).withColumn("stay_days", stay_days())
    stats = usable.groupBy(*keys).agg(
        F.avg(F.col("stay_days").cast("double")).alias("_mean"),
        F.stddev_pop(F.col("stay_days").cast("double")).alias("_sd"),
    )
    z = (F.col("stay_days").cast("double") - F.col("_mean")) / F.col("_sd")
    return (
        usable.join(_stored(stats), keys)
        .where(F.col("_sd") > 0)
        .select("record_id", *keys, F.col("stay_days").cast("int").alias("stay_days"), z.alias("z_score"))
        .where(F.abs("z_score") > threshold)
    )


def payer_registry_drift(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Delivered payer names that match a registered one but for case and white space.

    One row per delivered name and registry row; ``is_registered`` tells
    whether the delivered spelling is itself registered. ``records`` has one
    row per record_id.
    """
    same = lambda name: F.lower(F.regexp_replace(name, r"(?U)\s+", ""))
    delivered = (
        records.where(F.col("insurance_provider").isNotNull())
        .groupBy(F.col("insurance_provider").alias("delivered_name"))
        .agg(F.count(F.lit(1)).alias("records"))
    )
    exact = registry.select(F.col("provider_name").alias("delivered_name")).distinct().withColumn("_exact", F.lit(True))
    known = registry.select(F.col("id").alias("provider_id"), "provider_name")
    return (
        delivered.join(known, same("delivered_name") == same("provider_name"))
        .where("delivered_name != provider_name")
        .join(exact, "delivered_name", "left")
        .select(
            "delivered_name", "provider_id", "provider_name", "records", F.coalesce("_exact", F.lit(False)).alias("is_registered")
        )
    )


# ------------------------------------------------------------ reference SQL
# DuckDB statements stating what each audit returns, over the landed tables.

ROW_COUNTS_SQL = MODEL_CTES + """SELECT 'admission_records' AS table_name, count(*) AS row_count FROM admission_records
UNION ALL SELECT 'records', count(*) FROM records
UNION ALL SELECT 'hospital', count(*) FROM hospital
UNION ALL SELECT 'doctors', count(*) FROM doctors
UNION ALL SELECT 'insurance_provider', count(*) FROM insurance_provider
UNION ALL SELECT 'patient', count(*) FROM patient
UNION ALL SELECT 'admission', count(*) FROM fact"""

RECONCILE_DISTINCT_PROVIDERS_SQL = MODEL_CTES + """SELECT
  (SELECT count(DISTINCT provider_name) FROM fact) AS fact_providers,
  (SELECT count(DISTINCT insurance_provider) FROM records) AS raw_providers"""

DUPLICATE_PATIENT_ADMISSIONS_SQL = MODEL_CTES + (
    "SELECT patient_id, count(*) AS occurrences FROM fact GROUP BY 1 HAVING count(*) > 1"
)

MISSING_PROVIDER_FIELDS_SQL = "SELECT id, provider_name FROM payer_registry WHERE id IS NULL OR provider_name IS NULL"

RECONCILE_BILLING_TOTALS_SQL = MODEL_CTES + """SELECT
  CAST((SELECT sum(billing_amount) FROM billed) AS DECIMAL(38,5)) AS sum_admission,
  CAST((SELECT sum(billing_amount) FROM records) AS DECIMAL(38,5)) AS sum_hd"""

_TEXT_COLUMNS = {
    "name", "gender", "blood_type", "medical_condition", "date_of_admission", "doctor", "hospital",
    "insurance_provider", "admission_type", "discharge_date", "medication", "test_results",
}

COLUMN_PROFILE_SQL = "WITH rd AS (SELECT DISTINCT * FROM admission_records)\n" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, count(DISTINCT {c}) AS distinct_count, "
    + (
        f"CAST(min(length({c})) AS INTEGER) AS min_length, CAST(max(length({c})) AS INTEGER) AS max_length"
        if c in _TEXT_COLUMNS
        else "CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length"
    )
    + " FROM rd"
    for c in PROFILE_COLUMNS
)

CATEGORY_VALUE_AUDIT_SQL = MODEL_CTES + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS records FROM records "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN ({', '.join(repr(v) for v in allowed)}) GROUP BY 2"
    for c, allowed in CODED_DOMAINS.items()
)

_DAY_US = "date_diff('day', DATE '1970-01-01', {d}) * 86400000000"

DATE_SANITY_AUDIT_SQL = MODEL_CTES + "\nUNION ALL ".join(
    f"SELECT '{issue}' AS issue, count(*) FILTER (WHERE {cond}) AS records FROM records"
    for issue, cond in [
        ("missing_admission_date", "admission_date IS NULL"),
        ("missing_discharge_date", "discharge_date IS NULL"),
        ("discharge_before_admission", "discharge_date < admission_date"),
        ("same_day_discharge", "discharge_date = admission_date"),
        ("stay_over_365_days", "date_diff('day', admission_date, discharge_date) > 365"),
        ("landed_before_admission", "epoch_us(landed_at) < " + _DAY_US.format(d="admission_date")),
        ("age_out_of_range", "age < 0 OR age > 120"),
        ("missing_age", "age IS NULL"),
    ]
)

REPEAT_DELIVERY_AUDIT_SQL = """WITH per AS (
  SELECT record_id, count(*) AS deliveries FROM admission_records GROUP BY 1 HAVING count(*) > 1),
versions AS (
  SELECT record_id, count(*) AS v FROM (SELECT DISTINCT * FROM admission_records) GROUP BY 1)
SELECT p.record_id, p.deliveries, v.v = 1 AS identical FROM per p JOIN versions v USING (record_id)"""

_CONTENT = ", ".join(c for c in PROFILE_COLUMNS)

CONTENT_DUPLICATE_RECORDS_SQL = f"""WITH rd AS (SELECT DISTINCT * FROM admission_records)
SELECT record_id, group_id, group_size FROM (
  SELECT record_id, min(record_id) OVER (PARTITION BY {_CONTENT}) AS group_id,
    count(*) OVER (PARTITION BY {_CONTENT}) AS group_size
  FROM rd)
WHERE group_size > 1"""

FANOUT_AUDIT_SQL = MODEL_CTES + """, ident AS (
  SELECT name, age, gender, count(*) AS n FROM records
  WHERE name IS NOT NULL AND age IS NOT NULL AND gender IS NOT NULL GROUP BY 1, 2, 3)
SELECT record_id, admissions_created, identity_records FROM (
  SELECT r.record_id,
    CASE WHEN r.hospital IS NOT NULL AND r.doctor IS NOT NULL AND r.insurance_provider IS NOT NULL
      THEN coalesce(i.n, 0) ELSE 0 END AS admissions_created,
    coalesce(i.n, 0) AS identity_records
  FROM records r LEFT JOIN ident i ON r.name = i.name AND r.age = i.age AND r.gender = i.gender)
WHERE admissions_created <> 1"""

QUARANTINE_INVALID_RECORDS_SQL = MODEL_CTES + """SELECT record_id, string_split(reasons, ',') AS reasons FROM (
  SELECT record_id, concat_ws(',',
    CASE WHEN name IS NULL THEN 'null_name' END,
    CASE WHEN age IS NULL THEN 'null_age' END,
    CASE WHEN gender IS NULL THEN 'null_gender' END,
    CASE WHEN hospital IS NULL THEN 'null_hospital' END,
    CASE WHEN doctor IS NULL THEN 'null_doctor' END,
    CASE WHEN insurance_provider IS NULL THEN 'null_payer' END,
    CASE WHEN admission_date IS NULL THEN 'bad_date' END,
    CASE WHEN coalesce(length(name) > 255, false) OR coalesce(length(hospital) > 255, false)
      OR coalesce(length(doctor) > 255, false) OR coalesce(length(medication) > 255, false) THEN 'too_long' END
  ) AS reasons FROM records)
WHERE reasons <> ''"""

LATE_ARRIVAL_REPORT_SQL = MODEL_CTES + """, delays AS (
  SELECT admission_date,
    epoch(landed_at) - date_diff('day', DATE '1970-01-01', coalesce(discharge_date, admission_date)) * 86400 AS delay_s
  FROM records WHERE admission_date IS NOT NULL)
SELECT CAST(year(admission_date) AS INTEGER) AS year, CAST(month(admission_date) AS INTEGER) AS month,
  count(*) AS records, count(*) FILTER (WHERE delay_s > 7 * 86400) AS late_records,
  CAST(max(floor(delay_s / 86400)) AS INTEGER) AS max_delay_days
FROM delays GROUP BY 1, 2"""

BILLING_OUTLIERS_BY_CONDITION_SQL = MODEL_CTES + """, usable AS (
  SELECT record_id, medical_condition, billing_amount FROM records
  WHERE billing_amount IS NOT NULL AND medical_condition IS NOT NULL),
stats AS (
  SELECT medical_condition, avg(CAST(billing_amount AS DOUBLE)) AS m, stddev_pop(CAST(billing_amount AS DOUBLE)) AS sd
  FROM usable GROUP BY 1)
SELECT record_id, medical_condition, billing_amount, z_score FROM (
  SELECT u.record_id, u.medical_condition, u.billing_amount, (CAST(u.billing_amount AS DOUBLE) - s.m) / s.sd AS z_score
  FROM usable u JOIN stats s USING (medical_condition) WHERE s.sd > 0)
WHERE abs(z_score) > 3"""

LENGTH_OF_STAY_OUTLIERS_SQL = MODEL_CTES + """, usable AS (
  SELECT record_id, medical_condition, admission_type,
    CAST(date_diff('day', admission_date, discharge_date) AS INTEGER) AS stay_days
  FROM records WHERE admission_date IS NOT NULL AND discharge_date IS NOT NULL
    AND medical_condition IS NOT NULL AND admission_type IS NOT NULL),
stats AS (
  SELECT medical_condition, admission_type, avg(CAST(stay_days AS DOUBLE)) AS m,
    stddev_pop(CAST(stay_days AS DOUBLE)) AS sd
  FROM usable GROUP BY 1, 2)
SELECT record_id, medical_condition, admission_type, stay_days, z_score FROM (
  SELECT u.record_id, u.medical_condition, u.admission_type, u.stay_days,
    (CAST(u.stay_days AS DOUBLE) - s.m) / s.sd AS z_score
  FROM usable u JOIN stats s USING (medical_condition, admission_type) WHERE s.sd > 0)
WHERE abs(z_score) > 3"""

PAYER_REGISTRY_DRIFT_SQL = MODEL_CTES + """, delivered AS (
  SELECT insurance_provider AS delivered_name, count(*) AS records,
    lower(regexp_replace(insurance_provider, '[\\s\\x{0B}\\x{85}\\p{Z}]+', '', 'g')) AS folded
  FROM records WHERE insurance_provider IS NOT NULL GROUP BY 1)
SELECT delivered_name, id AS provider_id, provider_name, records,
  delivered_name IN (SELECT provider_name FROM payer_registry) AS is_registered
FROM delivered JOIN payer_registry ON folded = lower(regexp_replace(provider_name, '[\\s\\x{0B}\\x{85}\\p{Z}]+', '', 'g'))
WHERE delivered_name <> provider_name"""
