"""Admissions for outside analysts, without anyone to be found in them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.functions.columns import age_band, rows, stay_days
from carestar.operators.analytics import linkage_key
from carestar.operators.coding import standard_code, standard_sql
from carestar.operators.normalize import MODEL_CTES

GROUP = ["age_group", "gender", "blood_type", "admission_year"]


def deidentified_admissions(records: DataFrame, persons: int = 5) -> tuple[DataFrame, DataFrame]:
    """The extract, and how many records were released and held back.

    A record is released if its group of age band, gender, blood type and year
    holds at least ``persons`` different people by name; case and spacing make
    no other person, and a missing name is none. Codes that spell no standard
    value are null. Records without an admission date are left out of both.
    """
    coded = records.where("admission_date IS NOT NULL").select(
        age_band("age").alias("age_group"),
        standard_code("gender").alias("gender"),
        standard_code("blood_type").alias("blood_type"),
        F.year("admission_date").alias("admission_year"),
        *[standard_code(c).alias(c) for c in ("medical_condition", "admission_type", "test_results")],
        stay_days().alias("stay_days"),
        F.round(F.col("billing_amount") / 1000).cast("bigint").alias("billed_thousands"),
        linkage_key("name").alias("_person"),
    )
    # Names are made distinct before they are counted, so a large group is spread over many tasks.
    sizes = coded.groupBy(*GROUP, "_person").agg(rows().alias("n")).groupBy(*GROUP).agg(F.count("_person").alias("persons"), F.sum("n").alias("n"))
    released = sizes.where(F.col("persons") >= persons).select(*[F.col(c).alias(f"_{c}") for c in GROUP])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in GROUP])
    extract = coded.join(released, same, "left_semi").drop("_person")
    out = F.col("persons") >= persons
    count = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    return extract, sizes.agg(count(out).alias("released"), count(~out).alias("held_back"))


# The extract in DuckDB, over the landed records.
DEIDENTIFIED_ADMISSION_EXTRACT_SQL = MODEL_CTES + f""", c AS (
  SELECT CASE WHEN age <= 17 THEN 'Pediatric' WHEN age BETWEEN 18 AND 64 THEN 'Adult' ELSE 'Older Adult' END AS age_group,
    {standard_sql('gender')} AS gender, {standard_sql('blood_type')} AS blood_type, CAST(year(admission_date) AS INTEGER) AS admission_year,
    {standard_sql('medical_condition')} AS medical_condition, {standard_sql('admission_type')} AS admission_type,
    {standard_sql('test_results')} AS test_results,
    CAST(date_diff('day', admission_date, discharge_date) AS INTEGER) AS stay_days,
    CAST(sign(billing_amount) * floor(abs(billing_amount) / 1000 + 0.5) AS BIGINT) AS billed_thousands,
    lower(trim(regexp_replace(name, '[\\s\\p{{Z}}]+', ' ', 'g'))) AS person
  FROM records WHERE admission_date IS NOT NULL),
s AS (
  SELECT age_group, gender, blood_type, admission_year FROM c GROUP BY ALL HAVING count(DISTINCT person) >= 5)
SELECT c.* EXCLUDE (person) FROM c JOIN s ON c.age_group = s.age_group AND c.gender IS NOT DISTINCT FROM s.gender
  AND c.blood_type IS NOT DISTINCT FROM s.blood_type AND c.admission_year = s.admission_year"""
