"""Visits of real persons: records that were entered twice count once, and a person's visits are numbered."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestar.functions.columns import rows
from carestar.operators.analytics import patient_record_linkage
from carestar.operators.normalize import MODEL_CTES


def build_person_visit_fact(records: DataFrame) -> DataFrame:
    """One row per visit: all record columns, entries, person_id, visit_number, days_since_discharge.

    Records that differ in nothing but record_id and landed_at are one visit,
    under the smallest record_id and the first landing. ``person_id`` is the
    cluster of ``patient_record_linkage``; a visit without name, age or gender
    is a person of its own. ``days_since_discharge`` counts from the latest
    discharge of the person's visits before, and is negative where stays overlap.
    """
    content = [c for c in records.columns if c not in ("record_id", "landed_at")]
    visits = records.groupBy(*content).agg(
        F.min("record_id").alias("record_id"), F.min("landed_at").alias("landed_at"), rows().alias("entries")
    )
    persons = patient_record_linkage(records).select("record_id", F.col("cluster_id").alias("person_id"))
    # Rows of a window over a person are read in order and not held, so a common name only takes time.
    in_order = Window.partitionBy("person_id").orderBy(F.col("admission_date").asc_nulls_last(), "record_id")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    return (
        visits.join(persons, "record_id", "left")
        .withColumn("person_id", F.coalesce("person_id", "record_id"))
        .withColumn("visit_number", F.row_number().over(in_order).cast("bigint"))
        .withColumn("days_since_discharge", F.datediff("admission_date", F.max("discharge_date").over(before)))
        .select("record_id", "person_id", "entries", "visit_number", "days_since_discharge", "landed_at", *content)
    )


def persons_of_visits(visits: DataFrame) -> DataFrame:
    """One row per person: how often they came, from when to when, and as whom they were last entered."""
    last = F.max_by(F.struct("name", "age", "gender", "blood_type"), "visit_number").alias("last")
    return (
        visits.groupBy("person_id")
        .agg(
            rows().alias("visits"),
            F.min("admission_date").alias("first_admission"),
            F.max("admission_date").alias("last_admission"),
            F.max("discharge_date").alias("last_discharge"),
            last,
        )
        .select("person_id", "last.*", "visits", "first_admission", "last_admission", "last_discharge")
    )


# The persons of the records in DuckDB: p (record_id, person_id), after the model's tables.
PERSONS_CTE = """k AS (
  SELECT *, lower(trim(regexp_replace(name, '[\\s\\p{Z}]+', ' ', 'g'))) AS kn, lower(trim(regexp_replace(gender, '[\\s\\p{Z}]+', ' ', 'g'))) AS kg
  FROM records WHERE name IS NOT NULL AND age IS NOT NULL AND gender IS NOT NULL),
s AS (SELECT record_id, kn, kg, age, age - lag(age) OVER w > 1 AS starts FROM k WINDOW w AS (PARTITION BY kn, kg ORDER BY age, record_id)),
g AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY kn, kg ORDER BY age, record_id) AS run FROM s),
p AS (SELECT record_id, min(record_id) OVER (PARTITION BY kn, kg, run) AS person_id FROM g)"""

# The same result in DuckDB, over the landed records.
BUILD_PERSON_VISIT_FACT_SQL = MODEL_CTES + ", " + PERSONS_CTE + """,
v AS (
  SELECT min(record_id) AS record_id, count(*) AS entries, admission_date, discharge_date FROM records
  GROUP BY name, age, gender, blood_type, medical_condition, admission_date, doctor, hospital, insurance_provider,
    billing_amount, room_number, admission_type, discharge_date, medication, test_results),
o AS (SELECT v.*, coalesce(p.person_id, v.record_id) AS person_id FROM v LEFT JOIN p USING (record_id))
SELECT record_id, person_id, entries, row_number() OVER w AS visit_number,
  CAST(date_diff('day', max(discharge_date) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), admission_date) AS INTEGER)
    AS days_since_discharge
FROM o WINDOW w AS (PARTITION BY person_id ORDER BY admission_date NULLS LAST, record_id)"""
