"""Admission measures for every combination of the report dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.functions.columns import age_band, is_emergency, rows, stay_days
from carestar.operators.normalize import MODEL_CTES

DIMENSIONS = ["age_group", "gender", "medical_condition", "admission_type", "provider_name"]
MEASURES = ["admissions", "emergency_admissions", "stays", "stay_days", "bills", "total_billed"]


def admission_metrics_cube(billed: DataFrame) -> DataFrame:
    """Admissions, emergencies, stays and bills per combination of values, for each subset of ``DIMENSIONS``.

    ``grouped_by`` names the subset, as a null dimension may also be a null
    value. Admissions are counted once per full combination; all subsets are
    summed from those few rows.
    """
    cells = (
        billed.withColumn("age_group", age_band("age"))
        .groupBy(*DIMENSIONS)
        .agg(
            rows().alias("admissions"),
            F.count_if(is_emergency()).alias("emergency_admissions"),
            F.count(stay_days()).alias("stays"),
            F.sum(stay_days()).alias("stay_days"),
            F.count("billing_amount").alias("bills"),
            F.sum("billing_amount").cast("decimal(38,5)").alias("total_billed"),
        )
    )
    used = F.concat_ws(",", *[F.when(F.grouping(d) == 0, F.lit(d)) for d in DIMENSIONS])
    types = dict.fromkeys(MEASURES, "bigint") | {"total_billed": "decimal(38,5)"}
    sums = [F.coalesce(F.sum(m), F.lit(0)).cast(t).alias(m) for m, t in types.items()]
    # An empty table still has a grand total in SQL; here no row stands for no admission.
    return cells.cube(*DIMENSIONS).agg(used.alias("grouped_by"), *sums).where("admissions > 0").select("grouped_by", *DIMENSIONS, *MEASURES)


# The same result in DuckDB, over the landed tables.
ADMISSION_METRICS_CUBE_SQL = MODEL_CTES + """, a AS (
  SELECT *, CASE WHEN age <= 17 THEN 'Pediatric' WHEN age BETWEEN 18 AND 64 THEN 'Adult' ELSE 'Older Adult' END AS age_group FROM pa)
SELECT concat_ws(',', """ + ", ".join(f"CASE WHEN grouping({d}) = 0 THEN '{d}' END" for d in DIMENSIONS) + f""") AS grouped_by,
  {', '.join(DIMENSIONS)}, count(*) AS admissions,
  count(*) FILTER (WHERE admission_type = 'Emergency') AS emergency_admissions,
  count(discharge_date - admission_date) AS stays,
  CAST(coalesce(sum(date_diff('day', admission_date, discharge_date)), 0) AS BIGINT) AS stay_days,
  count(billing_amount) AS bills, CAST(coalesce(sum(billing_amount), 0) AS DECIMAL(38,5)) AS total_billed
FROM a GROUP BY CUBE ({', '.join(DIMENSIONS)})"""
