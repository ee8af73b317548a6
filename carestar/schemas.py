"""Declared schemas of the landed inputs and of the star-schema model.

Nothing is inferred: every reader passes one of these, so a drifted export
fails loudly instead of silently changing a column type.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw admission export, in file order. Dates arrive as yyyy-MM-dd text.
ADMISSION_RECORDS = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("blood_type", T.StringType()),
        T.StructField("medical_condition", T.StringType()),
        T.StructField("date_of_admission", T.StringType()),
        T.StructField("doctor", T.StringType()),
        T.StructField("hospital", T.StringType()),
        T.StructField("insurance_provider", T.StringType()),
        T.StructField("billing_amount", T.DecimalType(18, 5)),
        T.StructField("room_number", T.IntegerType()),
        T.StructField("admission_type", T.StringType()),
        T.StructField("discharge_date", T.StringType()),
        T.StructField("medication", T.StringType()),
        T.StructField("test_results", T.StringType()),
    ]
)

# Re-imported bills; the id refers to a patient record, may repeat or be null.
BILLING_REIMPORT = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("new_billing_amount", T.DecimalType(38, 18)),
    ]
)

# Payers registered before a load.
PAYER_REGISTRY = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("provider_name", T.StringType()),
    ]
)

# Typed record table: one row per record_id, both dates parsed.
RECORDS = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("blood_type", T.StringType()),
        T.StructField("medical_condition", T.StringType()),
        T.StructField("admission_date", T.DateType()),
        T.StructField("doctor", T.StringType()),
        T.StructField("hospital", T.StringType()),
        T.StructField("insurance_provider", T.StringType()),
        T.StructField("billing_amount", T.DecimalType(18, 5)),
        T.StructField("room_number", T.IntegerType()),
        T.StructField("admission_type", T.StringType()),
        T.StructField("discharge_date", T.DateType()),
        T.StructField("medication", T.StringType()),
        T.StructField("test_results", T.StringType()),
    ]
)

HOSPITAL = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("hospital_name", T.StringType())]
)
DOCTORS = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("doctor_name", T.StringType())]
)
INSURANCE_PROVIDER = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("provider_name", T.StringType())]
)
PATIENT = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("patient_name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("blood_type", T.StringType()),
        T.StructField("medical_condition", T.StringType()),
    ]
)
FACT_BILL_TYPE = T.DecimalType(12, 5)
ADMISSION = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("patient_id", T.LongType()),
        T.StructField("hospital_id", T.LongType()),
        T.StructField("doctor_id", T.LongType()),
        T.StructField("insurance_provider_id", T.LongType()),
        T.StructField("admission_date", T.DateType()),
        T.StructField("admission_type", T.StringType()),
        T.StructField("room_num", T.IntegerType()),
        T.StructField("billing_amount", FACT_BILL_TYPE),
        T.StructField("discharge_date", T.DateType()),
        T.StructField("medication", T.StringType()),
        T.StructField("test_result", T.StringType()),
    ]
)

MODEL_SCHEMAS = {
    "hospital": HOSPITAL,
    "doctors": DOCTORS,
    "insurance_provider": INSURANCE_PROVIDER,
    "patient": PATIENT,
    "admission": ADMISSION,
}

# The ten columns that make one admission distinct, in natural (name) form.
ADMISSION_NATURAL_KEY = [
    "patient_id",
    "hospital_name",
    "doctor_name",
    "provider_name",
    "admission_date",
    "admission_type",
    "room_num",
    "discharge_date",
    "medication",
    "test_result",
]

# Column-length limits of the model's text columns (characters).
MAX_LENGTHS = {
    "patient": {"patient_name": 255, "gender": 25, "blood_type": 10, "medical_condition": 255},
    "hospital": {"hospital_name": 255},
    "doctors": {"doctor_name": 255},
    "insurance_provider": {"provider_name": 255},
    "admission": {"admission_type": 55, "medication": 255},
}
