"""Deletion of stays past their retention date, from the landed tables and the model alike."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.functions.columns import rows
from carestar.operators import normalize
from carestar.plans import model as model_plan
from carestar.plans.catalogue import NAMES
from carestar.plans.model import StarModel
from carestar.session import materialize, read_text, write_text_atomically
from carestar.sources import landed


def _all_before(cutoff: str, *dates: F.Column) -> F.Column:
    return F.coalesce(F.greatest(*dates) < F.lit(cutoff).cast("date"), F.lit(False))


def expired(cutoff: str) -> F.Column:
    """Whether a landed record has a date, and none on or after ``cutoff``."""
    return _all_before(cutoff, landed.strict_date("date_of_admission"), landed.strict_date("discharge_date"))


def purge_expired_records(raw: DataFrame, billing: DataFrame, model: StarModel, out: str, cutoff: str = "2020-01-01") -> DataFrame:
    """Write all seven tables without what expired before ``cutoff`` under ``out``; count their rows before and after.

    With a record go its repeated deliveries, its re-imported bills, its patient
    and visits, and hospitals, doctors and payers that nothing else names. Rows
    that stay keep their ids. Nothing is written for readers unless every
    reference holds. Pass later deliveries through :func:`still_retained`.
    """
    kept = raw.where(~expired(cutoff))
    gone = raw.where(expired(cutoff)).select(F.col("record_id").alias("id")).distinct()
    records = landed.type_records(kept)  # repeated deliveries add no names
    names = {
        table: getattr(model, table).join(normalize.distinct_names(records, source, name), name, "left_semi")
        for table, (source, name) in NAMES.items()
    }
    patient = model.patient.join(gone, "id", "left_anti")
    # A patient's admissions include those of other records of the same person. All records of a visit have its dates, so these tell if it goes.
    visits = model.admission.where(~_all_before(cutoff, F.col("admission_date"), F.col("discharge_date")))
    admission = visits.join(gone.withColumnRenamed("id", "patient_id"), "patient_id", "left_anti")

    # Written once, as the checks read them several times.
    left = names | {"patient": patient, "admission": admission}
    purged = StarModel(**{name: materialize(df, os.path.join(out, "work", name)) for name, df in left.items()})
    model_plan.assert_keys_valid(model_plan.validate_constraints(purged))
    before = {"admission_records": raw, "billing_reimport": billing} | model.tables()
    after = {"admission_records": kept, "billing_reimport": billing.join(gone, "id", "left_anti")} | purged.tables()
    written = {
        name: materialize(rows_left.select(before[name].columns), os.path.join(out, f"{name}.parquet")) for name, rows_left in after.items()
    }
    write_text_atomically(raw.sparkSession, os.path.join(out, "retained_from"), cutoff)
    count = lambda df, name: df.agg(rows().alias(name))
    return reduce(
        DataFrame.unionByName,
        [
            count(before[name], "rows_before")
            .join(count(written[name], "rows_after"))  # one row each
            .select(F.lit(name).alias("table_name"), "rows_before", "rows_after")
            for name in before
        ],
    )


def still_retained(delivered: DataFrame, purged: str) -> DataFrame:
    """Newly delivered records without those that the purge written under ``purged`` would delete again."""
    return delivered.where(~expired(read_text(delivered.sparkSession, os.path.join(purged, "retained_from"))))


# The same result in DuckDB, over the landed tables.
PURGE_EXPIRED_RECORDS_SQL = normalize.MODEL_CTES + """,
x AS (SELECT record_id FROM records WHERE greatest(admission_date, discharge_date) < DATE '2020-01-01'),
k AS (SELECT * FROM records WHERE record_id NOT IN (FROM x)),
kp AS (SELECT * FROM patient WHERE id NOT IN (FROM x)),
kf AS (
  SELECT DISTINCT p.id, r.hospital, r.doctor, r.insurance_provider, r.admission_date, r.admission_type, r.room_number, r.discharge_date,
    r.medication, r.test_results
  FROM k r JOIN kp p ON r.name = p.patient_name AND r.age = p.age AND r.gender = p.gender
  WHERE r.hospital IS NOT NULL AND r.doctor IS NOT NULL AND r.insurance_provider IS NOT NULL)
SELECT 'admission_records' AS table_name, count(*) AS rows_before, count(*) FILTER (WHERE record_id NOT IN (FROM x)) AS rows_after FROM admission_records
UNION ALL SELECT 'billing_reimport', count(*), count(*) FILTER (WHERE id IS NULL OR id NOT IN (FROM x)) FROM billing_reimport
UNION ALL SELECT 'hospital', (SELECT count(*) FROM hospital), count(DISTINCT hospital) FROM k
UNION ALL SELECT 'doctors', (SELECT count(*) FROM doctors), count(DISTINCT doctor) FROM k
UNION ALL SELECT 'insurance_provider', (SELECT count(*) FROM insurance_provider), count(DISTINCT insurance_provider) FROM k
UNION ALL SELECT 'patient', (SELECT count(*) FROM patient), count(*) FROM kp
UNION ALL SELECT 'admission', (SELECT count(*) FROM fact), count(*) FROM kf"""
