"""Cleaning and billing repair, each a pure DataFrame -> DataFrame step."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar import schemas
from carestar.functions.columns import title_case
from carestar.operators.normalize import MODEL_CTES, NATURAL_COLUMNS_SQL


def clean_patient_names(patient: DataFrame, column: str = "patient_name") -> DataFrame:
    """Title-case every patient name (idempotent; input case does not matter).

    Run it only after the admission fact is built: the fact matches patients
    on names exactly as delivered.
    """
    return patient.withColumn(column, title_case(column))


def clear_billing(df: DataFrame, column: str = "billing_amount") -> DataFrame:
    """Set a column to null, keeping its declared type."""
    dtype = df.schema[column].dataType
    return df.withColumn(column, F.lit(None).cast(dtype))


def retype_billing(df: DataFrame, column: str = "billing_amount", precision: int = 15, scale: int = 2) -> DataFrame:
    """Round a decimal column half away from zero into ``decimal(precision, scale)``.

    An amount that does not fit fails the job rather than turning null,
    whatever the session's ANSI setting.
    """
    target = f"decimal({precision},{scale})"
    rounded = F.round(F.col(column), scale)
    converted = F.try_cast(rounded, target) if hasattr(F, "try_cast") else rounded.try_cast(target)
    overflow = rounded.isNotNull() & converted.isNull()
    message = F.concat(F.lit(f"{column} does not fit {target}: "), F.col(column).cast("string"))
    return df.withColumn(column, F.when(overflow, F.raise_error(message).cast(target)).otherwise(converted))


def dedupe_billing_import(billing: DataFrame) -> DataFrame:
    """One row per id (null ids form one group) with the largest non-null amount.

    ``max`` is computed map-side first, so a hot id never funnels its rows
    through one task.
    """
    return billing.groupBy("id").agg(F.max("new_billing_amount").alias("clean_amount"))


def fact_bill(amount) -> F.Column:
    """Round a staged amount half away from zero into the fact's ``decimal(12,5)``; a larger one fails the job.

    Apply it after joining the amounts to their records: those that match none must not fail anything.
    """
    rounded = F.round(amount, 5)
    too_large = F.raise_error(F.concat(F.lit("bill does not fit the admission table: "), rounded.cast("string")))
    return F.when(F.abs(rounded) >= 10_000_000, too_large.cast(schemas.FACT_BILL_TYPE)).otherwise(
        rounded.cast(schemas.FACT_BILL_TYPE)
    )


def backfill_billing(admissions: DataFrame, staged: DataFrame, key: str = "patient_id") -> DataFrame:
    """Replace each admission's bill with the staged amount of its patient id.

    A matched admission takes the staged value even when it is null; an
    unmatched one gets null; staged ids with no admission are ignored. The
    staged side has one row per id, so no admission is added or lost.
    """
    stage = staged.where(F.col("id").isNotNull()).select(
        F.col("id").alias("_stage_id"), F.col("clean_amount").alias("_new_bill")
    )
    joined = admissions.join(stage, F.col(key) == F.col("_stage_id"), "left")
    return joined.withColumn("billing_amount", fact_bill(F.col("_new_bill"))).drop("_stage_id", "_new_bill")


def repair_summary(billed: DataFrame, billing: DataFrame, key: str = "patient_id") -> DataFrame:
    """How the re-import matched: admissions billed and unbilled, import rows and ids, total."""
    adm = billed.agg(
        F.count(F.lit(1)).alias("admissions"),
        F.count("billing_amount").alias("billed_admissions"),
        F.sum("billing_amount").cast("decimal(38,5)").alias("total_billed"),
    )
    ids = billing.where(F.col("id").isNotNull()).select("id").distinct()
    patients = billed.select(F.col(key).alias("id")).distinct()
    unmatched = ids.join(patients, "id", "left_anti")
    import_rows = billing.agg(F.count(F.lit(1))).scalar()
    import_ids = ids.agg(F.count(F.lit(1))).scalar()
    unmatched_ids = unmatched.agg(F.count(F.lit(1))).scalar()
    return adm.select(
        F.col("admissions").cast("bigint"),
        F.col("billed_admissions").cast("bigint"),
        (F.col("admissions") - F.col("billed_admissions")).cast("bigint").alias("unbilled_admissions"),
        import_rows.cast("bigint").alias("import_rows"),
        import_ids.cast("bigint").alias("import_ids"),
        unmatched_ids.cast("bigint").alias("unmatched_import_ids"),
        "total_billed",
    )


def bill_change_audit(records: DataFrame, billing: DataFrame) -> DataFrame:
    """Per re-imported patient record: the landed bill, the re-imported bill and the change.

    The re-import is reduced to its largest amount per id first, then joined
    to the records on record_id; ids without a record are left out.
    direction is 'raised', 'lowered', 'unchanged', or 'missing' when either
    bill is null.
    """
    staged = dedupe_billing_import(billing).where(F.col("id").isNotNull())
    joined = records.select("record_id", F.col("billing_amount").alias("old_bill")).join(
        staged.select(F.col("id").alias("record_id"), "clean_amount"), "record_id"
    )
    joined = joined.withColumn("new_bill", fact_bill(F.col("clean_amount")))
    change = (F.col("new_bill") - F.col("old_bill")).cast("decimal(19,5)")
    direction = (
        F.when(F.col("old_bill").isNull() | F.col("new_bill").isNull(), "missing")
        .when(change > 0, "raised")
        .when(change < 0, "lowered")
        .otherwise("unchanged")
    )
    return joined.select("record_id", "old_bill", "new_bill", change.alias("change"), direction.alias("direction"))


# ------------------------------------------------------------ reference SQL
# DuckDB statements stating what each cleaning step returns.

CLEAR_BILLING_SQL = MODEL_CTES + "SELECT record_id, CAST(NULL AS DECIMAL(18,5)) AS billing_amount FROM records"

RETYPE_BILLING_SQL = MODEL_CTES + (
    "SELECT record_id, CAST(round(billing_amount, 2) AS DECIMAL(15,2)) AS billing_amount FROM records"
)

DEDUPE_BILLING_IMPORT_SQL = "SELECT id, max(new_billing_amount) AS clean_amount FROM billing_reimport GROUP BY id"

BACKFILL_BILLING_SQL = MODEL_CTES + f"SELECT {NATURAL_COLUMNS_SQL}, billing_amount FROM billed"

REPAIR_BILLING_SQL = MODEL_CTES + """SELECT count(*) AS admissions, count(billing_amount) AS billed_admissions,
  count(*) - count(billing_amount) AS unbilled_admissions,
  (SELECT count(*) FROM billing_reimport) AS import_rows,
  (SELECT count(DISTINCT id) FROM billing_reimport) AS import_ids,
  (SELECT count(*) FROM (SELECT DISTINCT id FROM billing_reimport
     WHERE id IS NOT NULL AND id NOT IN (SELECT patient_id FROM fact))) AS unmatched_import_ids,
  CAST(sum(billing_amount) AS DECIMAL(38,5)) AS total_billed
FROM billed"""

BILL_CHANGE_AUDIT_SQL = MODEL_CTES + """SELECT record_id, old_bill, new_bill, change,
  CASE WHEN old_bill IS NULL OR new_bill IS NULL THEN 'missing' WHEN change > 0 THEN 'raised'
       WHEN change < 0 THEN 'lowered' ELSE 'unchanged' END AS direction
FROM (
  SELECT r.record_id, r.billing_amount AS old_bill, CAST(round(s.clean_amount, 5) AS DECIMAL(12,5)) AS new_bill,
    CAST(CAST(round(s.clean_amount, 5) AS DECIMAL(12,5)) - r.billing_amount AS DECIMAL(19,5)) AS change
  FROM records r JOIN stage s ON r.record_id = s.id)"""
