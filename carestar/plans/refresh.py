"""Whole-model runs: full refresh and reset-and-reload of the patient side."""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.operators import analytics, audits, case_mix, cleaning, coding, completion, cube, normalize, reports, significance
from carestar.plans import model as model_plan
from carestar.plans.catalogue import ModelCatalogue
from carestar.session import materialize
from carestar.sources import landed

# Reports written by a full refresh: name -> (function, input). "admissions"
# have names, patient attributes and bills; "records" are the typed records.
REFRESH_REPORTS = {
    "age_distribution": (reports.age_distribution, "admissions"),
    "gender_distribution": (reports.gender_distribution, "patient"),
    "blood_type_distribution": (reports.blood_type_distribution, "patient"),
    "condition_prevalence": (reports.condition_prevalence, "patient"),
    "emergency_rate": (reports.emergency_rate, "admissions"),
    "emergency_rate_by_gender": (reports.emergency_rate_by_gender, "admissions"),
    "emergency_rate_by_age": (reports.emergency_rate_by_age, "admissions"),
    "emergency_volume_by_age": (reports.emergency_volume_by_age, "admissions"),
    "emergency_rate_by_condition": (reports.emergency_rate_by_condition, "admissions"),
    "length_of_stay_by_type": (reports.length_of_stay_by_type, "admissions"),
    "revenue_by_admission_type": (reports.revenue_by_admission_type, "admissions"),
    "emergency_by_month": (reports.emergency_by_month, "admissions"),
    "emergency_by_weekday": (reports.emergency_by_weekday, "admissions"),
    "emergency_by_provider": (reports.emergency_by_provider, "admissions"),
    "avg_billing_by_hospital": (reports.avg_billing_by_hospital, "admissions"),
    "negative_billing_count": (reports.negative_billing_count, "admissions"),
    "negative_billing_by_provider": (reports.negative_billing_by_provider, "admissions"),
    "doctor_caseload": (reports.doctor_caseload, "admissions"),
    "top_doctors": (reports.top_doctors, "admissions"),
    "bottom_doctors": (reports.bottom_doctors, "admissions"),
    "provider_billing_distribution": (reports.provider_billing_distribution, "admissions"),
    "condition_gender_crosstab": (reports.condition_gender_crosstab, "admissions"),
    "condition_billing": (reports.condition_billing, "admissions"),
    "billing_anomaly_summary": (reports.billing_anomaly_summary, "admissions"),
    "clean_billing_average": (reports.clean_billing_average, "admissions"),
    "payer_mix": (reports.payer_mix, "admissions"),
    "overall_length_of_stay": (reports.overall_length_of_stay, "admissions"),
    "emergency_trend_by_year_month": (reports.emergency_trend_by_year_month, "admissions"),
    "hospital_scorecard": (reports.hospital_scorecard, "admissions"),
    "payer_scorecard": (reports.payer_scorecard, "admissions"),
    "top_doctors_per_hospital": (reports.top_doctors_per_hospital, "admissions"),
    "condition_test_result_crosstab": (reports.condition_test_result_crosstab, "admissions"),
    "daily_census": (analytics.daily_census, "admissions"),
    "duplicate_patient_admissions": (audits.duplicate_patient_admissions, "admissions"),
    "category_value_audit": (audits.category_value_audit, "records"),
    "date_sanity_audit": (audits.date_sanity_audit, "records"),
    "late_arrival_report": (audits.late_arrival_report, "records"),
    "billing_outliers_by_condition": (audits.billing_outliers_by_condition, "records"),
    "length_of_stay_outliers": (audits.length_of_stay_outliers, "records"),
    "readmissions_within_30_days": (analytics.readmissions_within_30_days, "records"),
    "room_overlap_conflicts": (analytics.room_overlap_conflicts, "records"),
    "billing_completion_triangle": (completion.billing_completion_triangle, "records"),
    "admission_metrics_cube": (cube.admission_metrics_cube, "admissions"),
    "hospital_case_mix_comparison": (case_mix.hospital_case_mix_comparison, "admissions"),
    "emergency_rate_significance": (significance.emergency_rate_significance, "coded"),
    "column_profile": (audits.column_profile, "delivered"),
    "content_duplicate_records": (audits.content_duplicate_records, "delivered"),
    "repeat_delivery_audit": (audits.repeat_delivery_audit, "landed"),
}

# Reports that compare several inputs.
REFRESH_COMPARISONS = {
    "row_counts": (audits.row_counts, ("landed", "records", "tables")),
    "reconcile_distinct_providers": (audits.reconcile_distinct_providers, ("admissions", "records")),
    "reconcile_billing_totals": (audits.reconcile_billing_totals, ("admissions", "records")),
    "fanout_audit": (audits.fanout_audit, ("records", "delivered_patient")),
    "uniformity_claim_tests": (significance.uniformity_claim_tests, ("coded", "staged")),
}


def full_refresh(raw: DataFrame, billing: DataFrame, root: str) -> DataFrame:
    """Load, normalize, clean names, backfill bills, validate, write the reports, publish.

    Everything goes to a new run folder, which is published (see
    :class:`carestar.plans.catalogue.ModelCatalogue`) only after every table and
    report is written, so readers never see two runs mixed. A key violation
    fails the run before any report is written or anything published.
    Returns the row count of each model table as written.
    """
    run_dir = os.path.join(root, f"run-{uuid.uuid4().hex[:12]}")
    records = materialize(landed.ingest_records(raw), os.path.join(run_dir, "work", "records"))
    built = model_plan.build_model(records, os.path.join(run_dir, "work", "model"))
    patient = cleaning.clean_patient_names(built.patient)
    staged = cleaning.dedupe_billing_import(billing)
    admission = cleaning.backfill_billing(cleaning.clear_billing(built.admission), staged)
    final = model_plan.write_star_schema(
        built.replace(patient=patient, admission=admission), os.path.join(run_dir, "tables")
    )
    validation = materialize(
        model_plan.validate_constraints(final), os.path.join(run_dir, "reports", "validate_constraints")
    )
    model_plan.assert_keys_valid(validation)

    inputs = {
        "admissions": materialize(model_plan.admissions_joined(final), os.path.join(run_dir, "work", "admissions")),
        "patient": final.patient,
        "delivered_patient": built.patient,
        "tables": final.tables(),
        "records": records,
        "coded": coding.standardize_codes(records),
        "staged": staged,
        "landed": raw,
        "delivered": landed.as_delivered(records),
    }
    every = {name: (fn, (source,)) for name, (fn, source) in REFRESH_REPORTS.items()} | REFRESH_COMPARISONS
    for name, (fn, sources) in every.items():
        fn(*[inputs[s] for s in sources]).write.parquet(os.path.join(run_dir, "reports", name))

    run = os.path.basename(run_dir)
    ModelCatalogue(raw.sparkSession, root).commit({name: f"{run}/tables/{name}" for name in model_plan.MODEL_TABLES}, run)
    counts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in final.tables().items()
    ]
    return reduce(DataFrame.unionByName, counts)


def _changed(before: DataFrame, after: DataFrame) -> F.Column:
    """Whether any (id, row) pair differs between two versions of a table."""
    cols = before.columns
    diff = before.select(*cols).exceptAll(after.select(*cols)).union(after.select(*cols).exceptAll(before.select(*cols)))
    return diff.agg((F.count(F.lit(1)) > 0).alias("changed")).scalar()


def reset_and_reload(records: DataFrame, built: model_plan.StarModel, out: str) -> DataFrame:
    """Empty patient and its dependant (admission), reload both from all records.

    hospital, doctors and insurance_provider are left as they are, ids
    included. The new patient and admission tables are written as a fresh
    snapshot, so no row of the old admission table survives.
    """
    patient = normalize.build_patient_dim(records)
    patient = materialize(model_plan.conform(patient, "patient"), os.path.join(out, "patient"))
    admission = normalize.build_admission_fact(
        records, patient, built.hospital, built.doctors, built.insurance_provider
    )
    admission = materialize(model_plan.conform(admission, "admission"), os.path.join(out, "admission"))
    after = built.replace(patient=patient, admission=admission)
    rows = []
    for name, df in after.tables().items():
        rows.append(
            df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
                F.lit(name).alias("table_name"),
                "row_count",
                _changed(built.tables()[name], df).alias("ids_changed"),
            )
        )
    return reduce(DataFrame.unionByName, rows)
