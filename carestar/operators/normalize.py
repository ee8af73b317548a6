"""Flat records to a star schema: hospital, doctors, insurance_provider, patient, admission.

Names are compared exactly as delivered (case, spaces, punctuation and
accents all matter). Dimension ids are dense ranks of the name in binary
order; patient ids are record ids; admission ids are dense ranks of the
admission's ten columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar import schemas
from carestar.operators.keys import assign_surrogate_keys

# Record columns that must be present for a record to become an admission.
JOIN_VALUES = ["name", "age", "gender", "hospital", "doctor", "insurance_provider"]
IDENTITY = ["name", "age", "gender"]


def distinct_names(records: DataFrame, source: str, name_col: str) -> DataFrame:
    """Distinct non-null values of one record column, renamed."""
    return records.where(F.col(source).isNotNull()).select(F.col(source).alias(name_col)).distinct()


def _name_dim(records: DataFrame, source: str, name_col: str) -> DataFrame:
    names = distinct_names(records, source, name_col)
    return assign_surrogate_keys(names, [name_col]).select("id", name_col)


def build_hospital_dim(records: DataFrame) -> DataFrame:
    """One row per distinct non-null hospital name, with a dense repeatable id."""
    return _name_dim(records, "hospital", "hospital_name")


def build_doctor_dim(records: DataFrame) -> DataFrame:
    """One row per distinct non-null doctor name; namesakes are one doctor."""
    return _name_dim(records, "doctor", "doctor_name")


def build_provider_dim(records: DataFrame) -> DataFrame:
    """One row per distinct non-null payer name."""
    return _name_dim(records, "insurance_provider", "provider_name")


def new_names(existing: DataFrame, records: DataFrame, source: str, name_col: str) -> DataFrame:
    """Names of a record column that a table of names lacks, numbered after its largest id.

    Names are compared exactly, and repeats within the records count once.
    """
    names = distinct_names(records, source, name_col).join(existing.select(name_col), name_col, "left_anti")
    # A single scalar.
    top = existing.agg(F.max("id")).first()[0]
    return assign_surrogate_keys(names, [name_col], start=int(top or 0) + 1).select("id", name_col)


def upsert_provider_dim(existing: DataFrame, records: DataFrame) -> DataFrame:
    """Existing payers unchanged, plus the payers of the records that they lack.

    Running it again on its own output adds nothing.
    """
    added = new_names(existing, records, "insurance_provider", "provider_name")
    return existing.select("id", "provider_name").unionByName(added)


def build_patient_dim(records: DataFrame) -> DataFrame:
    """One row per named record (not per person); id is the record id. No deduplication."""
    return records.where(F.col("name").isNotNull()).select(
        F.col("record_id").alias("id"),
        F.col("name").alias("patient_name"),
        "age",
        "gender",
        "blood_type",
        "medical_condition",
    )


def named_visits(records: DataFrame) -> DataFrame:
    """(Identity, visit) rows of the records that can become admissions, repeats included."""
    usable = records
    for c in JOIN_VALUES:
        usable = usable.where(F.col(c).isNotNull())
    return usable.select(
        *IDENTITY,
        F.col("hospital").alias("hospital_name"),
        F.col("doctor").alias("doctor_name"),
        F.col("insurance_provider").alias("provider_name"),
        "admission_date",
        "admission_type",
        F.col("room_number").alias("room_num"),
        "discharge_date",
        "medication",
        F.col("test_results").alias("test_result"),
    )


def _distinct_by_identity(visits: DataFrame) -> DataFrame:
    """Distinct visits, dealt by identity so that the join to patients needs no further shuffle."""
    return visits.repartition(*IDENTITY).distinct()


def distinct_visits(records: DataFrame) -> DataFrame:
    """Distinct (identity, visit) rows of the records that can become admissions."""
    return _distinct_by_identity(named_visits(records))


def identity_patients(patient: DataFrame) -> DataFrame:
    """Patients keyed by identity; those with a null identity part never match."""
    return patient.where(F.col("age").isNotNull() & F.col("gender").isNotNull()).select(
        F.col("id").alias("patient_id"),
        F.col("patient_name").alias("name"),
        "age",
        "gender",
    )


def admission_candidates(visits: DataFrame, patients: DataFrame) -> DataFrame:
    """Pair every visit with every patient of the same identity, in natural form.

    Visits are made distinct per identity first, so the join is m patients by
    v visits rather than m by m records. A patient id fixes its identity, so
    the pairs are already distinct in all ten columns.
    """
    return visits.join(patients, IDENTITY, "inner").select(*schemas.ADMISSION_NATURAL_KEY)


def build_admission_natural(records: DataFrame, patient: DataFrame | None = None) -> DataFrame:
    """Distinct admissions with names instead of dimension ids; billing not included."""
    patient = patient if patient is not None else build_patient_dim(records)
    return admission_candidates(distinct_visits(records), identity_patients(patient))


def resolve_dimension_ids(
    natural: DataFrame, hospital: DataFrame, doctors: DataFrame, providers: DataFrame
) -> DataFrame:
    """Swap the three names for their dimension ids (inner joins on exact names)."""
    h = hospital.select(F.col("id").alias("hospital_id"), "hospital_name")
    d = doctors.select(F.col("id").alias("doctor_id"), "doctor_name")
    p = providers.select(F.col("id").alias("insurance_provider_id"), "provider_name")
    return natural.join(h, "hospital_name").join(p, "provider_name").join(d, "doctor_name")


ADMISSION_ID_ORDER = [
    "patient_id",
    "hospital_id",
    "doctor_id",
    "insurance_provider_id",
    "admission_date",
    "admission_type",
    "room_num",
    "discharge_date",
    "medication",
    "test_result",
]


def number_admissions(keyed: DataFrame, start: int = 1) -> DataFrame:
    """Give each admission a dense id and shape it as the admission table (billing null)."""
    numbered = assign_surrogate_keys(keyed.select(*ADMISSION_ID_ORDER), ADMISSION_ID_ORDER, start=start)
    return numbered.select(
        *[
            F.lit(None).cast(schemas.FACT_BILL_TYPE).alias(f.name)
            if f.name == "billing_amount"
            else F.col(f.name).cast(f.dataType)
            for f in schemas.ADMISSION.fields
        ]
    )


def keyed_visits(records: DataFrame, hospital: DataFrame, doctors: DataFrame, providers: DataFrame) -> DataFrame:
    """(Identity, visit) rows with ids instead of names, repeats included."""
    keyed = resolve_dimension_ids(named_visits(records), hospital, doctors, providers)
    return keyed.select(*IDENTITY, *ADMISSION_ID_ORDER[1:])


def build_admission_fact(
    records: DataFrame,
    patient: DataFrame,
    hospital: DataFrame,
    doctors: DataFrame,
    providers: DataFrame,
) -> DataFrame:
    """The admission table with surrogate ids of patient, hospital, doctor and payer.

    Names give way to ids before visits meet patients, so that the rows that
    are shuffled and multiplied stay narrow. Repeated records change nothing.
    """
    visits = _distinct_by_identity(keyed_visits(records, hospital, doctors, providers))
    return number_admissions(visits.join(identity_patients(patient), IDENTITY))


def admissions_with_names(
    admission: DataFrame, hospital: DataFrame, doctors: DataFrame, providers: DataFrame
) -> DataFrame:
    """The admission table joined back through its ids to the three names, those of the longest table first."""
    h = hospital.select(F.col("id").alias("hospital_id"), "hospital_name")
    d = doctors.select(F.col("id").alias("doctor_id"), "doctor_name")
    p = providers.select(F.col("id").alias("insurance_provider_id"), "provider_name")
    return admission.join(d, "doctor_id").join(h, "hospital_id").join(p, "insurance_provider_id")


# ------------------------------------------------------------ reference SQL
# DuckDB statements over the landed tables that define the model's rows; the
# report SQL elsewhere starts from these.

RECORDS_CTE = """records AS (
  SELECT DISTINCT record_id, landed_at, name, age, gender, blood_type, medical_condition,
    CAST(strptime(date_of_admission, '%Y-%m-%d') AS DATE) AS admission_date,
    doctor, hospital, insurance_provider, billing_amount, room_number, admission_type,
    CAST(strptime(discharge_date, '%Y-%m-%d') AS DATE) AS discharge_date,
    medication, test_results
  FROM admission_records)"""

PATIENT_CTE = """patient AS (
  SELECT record_id AS id, name AS patient_name, age, gender, blood_type, medical_condition
  FROM records WHERE name IS NOT NULL)"""

FACT_CTE = """fact AS (
  SELECT DISTINCT p.id AS patient_id, r.hospital AS hospital_name, r.doctor AS doctor_name,
    r.insurance_provider AS provider_name, r.admission_date, r.admission_type,
    r.room_number AS room_num, r.discharge_date, r.medication, r.test_results AS test_result
  FROM records r
  JOIN patient p ON r.name = p.patient_name AND r.age = p.age AND r.gender = p.gender
  WHERE r.hospital IS NOT NULL AND r.doctor IS NOT NULL AND r.insurance_provider IS NOT NULL)"""

STAGE_CTE = """stage AS (
  SELECT id, max(new_billing_amount) AS clean_amount FROM billing_reimport GROUP BY id)"""

BILLED_CTE = """billed AS (
  SELECT f.*, CAST(round(s.clean_amount, 5) AS DECIMAL(12,5)) AS billing_amount
  FROM fact f LEFT JOIN stage s ON f.patient_id = s.id)"""

PA_CTE = """pa AS (
  SELECT b.*, p.patient_name, p.age, p.gender, p.blood_type, p.medical_condition
  FROM billed b JOIN patient p ON b.patient_id = p.id)"""

DIMS_CTE = """hospital AS (
  SELECT row_number() OVER (ORDER BY hospital_name) AS id, hospital_name
  FROM (SELECT DISTINCT hospital AS hospital_name FROM records WHERE hospital IS NOT NULL)),
doctors AS (
  SELECT row_number() OVER (ORDER BY doctor_name) AS id, doctor_name
  FROM (SELECT DISTINCT doctor AS doctor_name FROM records WHERE doctor IS NOT NULL)),
insurance_provider AS (
  SELECT row_number() OVER (ORDER BY provider_name) AS id, provider_name
  FROM (SELECT DISTINCT insurance_provider AS provider_name FROM records WHERE insurance_provider IS NOT NULL))"""

MODEL_CTES = "WITH " + ",\n".join([RECORDS_CTE, PATIENT_CTE, FACT_CTE, STAGE_CTE, BILLED_CTE, PA_CTE, DIMS_CTE]) + "\n"

NATURAL_COLUMNS_SQL = (
    "patient_id, hospital_name, doctor_name, provider_name, admission_date, admission_type, "
    "room_num, discharge_date, medication, test_result"
)

INGEST_ADMISSION_RECORDS_SQL = MODEL_CTES + "SELECT * FROM records"

BUILD_PATIENT_DIM_SQL = MODEL_CTES + "SELECT * FROM patient"

BUILD_ADMISSION_FACT_SQL = MODEL_CTES + "SELECT * FROM fact"

BUILD_STAR_SCHEMA_SQL = MODEL_CTES + (
    f"SELECT {NATURAL_COLUMNS_SQL}, patient_name, age, gender, blood_type, medical_condition, "
    "CAST(NULL AS DECIMAL(12,5)) AS billing_amount FROM pa"
)

