"""Runnable jobs: each takes a SparkSession and the folder holding the landed tables.

The folder holds ``admission_records.parquet``, ``billing_reimport.parquet``
and ``payer_registry.parquet``. The model is built once per session and
folder (see :func:`carestar.plans.model.model_store`) and reused by every
report. Given a folder with a published model instead
(:class:`carestar.plans.catalogue.ModelCatalogue`), reports on patients and
admissions read its newest version. Jobs that publish tables write them under the session's shared
scratch folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import hashlib
import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar import schemas
from carestar.operators import (
    analytics,
    audits,
    case_mix,
    cleaning,
    coding,
    completion,
    cube,
    deidentified,
    drift,
    forecast,
    keys,
    learning,
    masters,
    normalize,
    odds,
    persons,
    reports,
    significance,
    sketches,
    visits,
)
from carestar.plans import model as model_plan
from carestar.plans import refresh, retention
from carestar.plans.catalogue import ModelCatalogue, PublishedStore, published_store
from carestar.session import materialize, shared_dir
from carestar.sources import landed


def _store(spark: SparkSession, data_dir: str) -> model_plan.ModelStore | PublishedStore:
    """The tables behind the reports: those published in ``data_dir``, if it is a catalogue, else built from its landed ones."""
    return published_store(spark, data_dir) or model_plan.model_store(spark, data_dir)


def _out(store: model_plan.ModelStore, name: str) -> str:
    """A new folder for each call, so that results returned earlier stay readable."""
    return os.path.join(store.scratch, "outputs", f"{name}-{uuid.uuid4().hex[:12]}")


def _natural(df: DataFrame) -> DataFrame:
    return df.select(*schemas.ADMISSION_NATURAL_KEY)


# ------------------------------------------------------------- load & model


def ingest_admission_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed record table, one row per record_id, written and read back."""
    store = _store(spark, data_dir)
    return materialize(landed.ingest_records(store.raw), _out(store, "records"))


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, validate and write the five tables; return admissions read back through their ids."""
    store = _store(spark, data_dir)
    built = store.model
    model_plan.assert_keys_valid(model_plan.validate_constraints(built))
    written = model_plan.write_star_schema(built, _out(store, "star"))
    return model_plan.admissions_joined(written).select(
        *schemas.ADMISSION_NATURAL_KEY,
        "patient_name",
        "age",
        "gender",
        "blood_type",
        "medical_condition",
        "billing_amount",
    )


def repair_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every bill from the re-import, write the new admission snapshot, report the match."""
    store = _store(spark, data_dir)
    wiped = cleaning.clear_billing(store.model.admission)
    staged = cleaning.dedupe_billing_import(store.billing)
    billed = materialize(cleaning.backfill_billing(wiped, staged), _out(store, "admission_billed"))
    return cleaning.repair_summary(billed, store.billing)


def published_root(spark: SparkSession, data_dir: str) -> str:
    """Where the runs over ``data_dir`` are published, the same in every session with this shared folder."""
    return os.path.join(shared_dir(spark), "published", hashlib.sha256(data_dir.encode()).hexdigest()[:16])


def full_refresh_run(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild everything from the landed tables and publish it in place of the run before.

    Later sessions run reports over that folder, or read it with :class:`carestar.plans.catalogue.ModelCatalogue`.
    """
    store = _store(spark, data_dir)
    return refresh.full_refresh(store.raw, store.billing, root or published_root(spark, data_dir))


def publish_model_versions(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Publish the records landed before 2024, then a reset of the patients, then all records; count what each version holds.

    The versions stay in ``root``; each call adds three.
    """
    store = _store(spark, data_dir)
    catalogue = ModelCatalogue(spark, root or published_root(spark, data_dir) + "-versions")
    before_2024 = F.unix_micros("landed_at") < 1_704_067_200_000_000
    records, delivered = store.typed_records, landed.type_records(store.raw)
    first = f"tables/first-{uuid.uuid4().hex[:12]}"
    model_plan.build_model(records.where(before_2024), os.path.join(catalogue.root, first), delivered.where(before_2024))
    published = [
        catalogue.publish({name: f"{first}/{name}" for name in model_plan.MODEL_TABLES}),
        catalogue.reset("patient"),
        catalogue.load(records, delivered),
    ]
    counts = [
        rows.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(i).alias("version"), F.lit(name).alias("table_name"), "row_count")
        for i, version in enumerate(published, 1)
        for name, rows in catalogue.read(version).tables().items()
    ]
    return reduce(DataFrame.unionByName, counts)


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense ids 1..n for the distinct hospital names."""
    store = _store(spark, data_dir)
    names = normalize.distinct_names(store.records, "hospital", "hospital_name")
    return keys.assign_surrogate_keys(names, ["hospital_name"]).select("hospital_name", "id")


def build_hospital_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return _store(spark, data_dir).model.hospital


def build_doctor_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return _store(spark, data_dir).model.doctors


def build_patient_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return _store(spark, data_dir).model.patient


def upsert_provider_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry payers plus unseen record payers; the updated table is written and read back."""
    store = _store(spark, data_dir)
    updated = normalize.upsert_provider_dim(store.registry, store.records)
    return materialize(updated, _out(store, "insurance_provider_upserted"))


def build_admission_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return _natural(_store(spark, data_dir).admissions)


def validate_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_plan.validate_constraints(_store(spark, data_dir).model)


def reset_and_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _store(spark, data_dir)
    return refresh.reset_and_reload(store.records, store.model, _out(store, "reload"))


# ------------------------------------------------------------------ audits


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _store(spark, data_dir)
    return audits.row_counts(store.raw, store.records, store.model.tables())


def reconcile_distinct_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _store(spark, data_dir)
    return audits.reconcile_distinct_providers(store.admissions, store.records)


def duplicate_patient_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.duplicate_patient_admissions(_store(spark, data_dir).admissions)


def missing_provider_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _store(spark, data_dir)
    payers = normalize.upsert_provider_dim(store.registry, store.records)
    return audits.missing_fields(payers, ["id", "provider_name"])


def reconcile_billing_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _store(spark, data_dir)
    return audits.reconcile_billing_totals(store.billed, store.records)


def preview_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = [*schemas.ADMISSION_NATURAL_KEY, "billing_amount"]
    return audits.preview(_store(spark, data_dir).billed, cols, 10, order_by=["id"])


# ---------------------------------------------------------------- cleaning


def clean_patient_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title-cased patient names; the model (and so the fact) is built from the names as delivered first."""
    built = _store(spark, data_dir).model
    return cleaning.clean_patient_names(built.patient).select("id", "patient_name")


def clear_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clear_billing(_store(spark, data_dir).records).select("record_id", "billing_amount")


def retype_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.retype_billing(_store(spark, data_dir).records).select("record_id", "billing_amount")


def dedupe_billing_import(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.dedupe_billing_import(_store(spark, data_dir).billing)


def backfill_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admissions with bills from the de-duplicated re-import, written as a new snapshot."""
    store = _store(spark, data_dir)
    billed = store.billed.select(*schemas.ADMISSION_NATURAL_KEY, "billing_amount")
    return materialize(billed, _out(store, "admission_backfilled"))


def bill_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed against re-imported bill per patient record, with the change."""
    store = _store(spark, data_dir)
    return cleaning.bill_change_audit(store.typed_records, store.billing)


# ----------------------------------------------------------------- reports


def age_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.age_distribution(_store(spark, data_dir).admissions)


def gender_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.gender_distribution(_store(spark, data_dir).model.patient)


def blood_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.blood_type_distribution(_store(spark, data_dir).model.patient)


def condition_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.condition_prevalence(_store(spark, data_dir).model.patient)


def emergency_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.emergency_rate(_store(spark, data_dir).admissions)


def emergency_rate_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.emergency_rate_by_gender(_store(spark, data_dir).admissions)


def emergency_rate_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.emergency_rate_by_age(_store(spark, data_dir).admissions)


def emergency_volume_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.emergency_volume_by_age(_store(spark, data_dir).admissions)


def emergency_rate_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.emergency_rate_by_condition(_store(spark, data_dir).admissions)


def length_of_stay_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.length_of_stay_by_type(_store(spark, data_dir).admissions)


def revenue_by_admission_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_by_admission_type(_store(spark, data_dir).billed)


def emergency_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.emergency_by_month(_store(spark, data_dir).admissions)


def emergency_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.emergency_by_weekday(_store(spark, data_dir).admissions)


def emergency_by_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.emergency_by_provider(_store(spark, data_dir).admissions)


def avg_billing_by_hospital(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.avg_billing_by_hospital(_store(spark, data_dir).billed)


def negative_billing_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.negative_billing_count(_store(spark, data_dir).billed)


def negative_billing_by_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.negative_billing_by_provider(_store(spark, data_dir).billed)


def doctor_caseload(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.doctor_caseload(_store(spark, data_dir).admissions)


def top_doctors(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_doctors(_store(spark, data_dir).billed)


def bottom_doctors(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.bottom_doctors(_store(spark, data_dir).billed)


def provider_billing_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.provider_billing_distribution(_store(spark, data_dir).billed)


def condition_gender_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.condition_gender_crosstab(_store(spark, data_dir).admissions)


def condition_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.condition_billing(_store(spark, data_dir).billed)


def billing_anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.billing_anomaly_summary(_store(spark, data_dir).billed)


def clean_billing_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.clean_billing_average(_store(spark, data_dir).billed)


def payer_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.payer_mix(_store(spark, data_dir).admissions)


def overall_length_of_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.overall_length_of_stay(_store(spark, data_dir).admissions)


def emergency_trend_by_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.emergency_trend_by_year_month(_store(spark, data_dir).admissions)


def hospital_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hospital_scorecard(_store(spark, data_dir).billed)


def payer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.payer_scorecard(_store(spark, data_dir).billed)


def top_doctors_per_hospital(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_doctors_per_hospital(_store(spark, data_dir).admissions)


def condition_test_result_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.condition_test_result_crosstab(_store(spark, data_dir).admissions)


def admission_metrics_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return cube.admission_metrics_cube(_store(spark, data_dir).billed)


def hospital_case_mix_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return case_mix.hospital_case_mix_comparison(_store(spark, data_dir).billed)


def billing_completion_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    return completion.billing_completion_triangle(_store(spark, data_dir).records)


# -------------------------------------------------------- record analytics


def build_person_visit_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the visits with all record columns, and a table of their persons; return how visits follow each other."""
    store = _store(spark, data_dir)
    written = store.person_visits
    materialize(visits.persons_of_visits(written), _out(store, "persons"))
    return written.select("record_id", "person_id", "entries", "visit_number", "days_since_discharge")


def build_person_history_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the condition and payer of each person over time."""
    store = _store(spark, data_dir)
    return materialize(persons.build_person_history_dim(store.records), _out(store, "person_history"))


def cost_concentration_by_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """What share of all bills falls on the costliest persons."""
    store = _store(spark, data_dir)
    return persons.cost_concentration_by_person(store.person_visits, store.billing)


def time_to_readmission_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many discharged patients of each condition are still without a readmission after so many days."""
    return persons.time_to_readmission_curve(_store(spark, data_dir).person_visits)


def build_hospital_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the table from delivered hospital names to master names."""
    store = _store(spark, data_dir)
    return materialize(masters.build_hospital_master(store.records), _out(store, "hospital_master"))


def feed_drift_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """How differently each landing month fills the coded columns."""
    return drift.feed_drift_monitor(_store(spark, data_dir).records)


def adjusted_emergency_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """What age, gender, condition and payer each do to the odds of an emergency, the others held equal."""
    return odds.adjusted_emergency_odds(coding.standardize_codes(_store(spark, data_dir).records))


def purge_expired_records(spark: SparkSession, data_dir: str, cutoff: str = "2020-01-01") -> DataFrame:
    """Write the landed tables and the model without stays that ended before ``cutoff``; count what is left."""
    store = _store(spark, data_dir)
    return retention.purge_expired_records(store.raw, store.billing, store.model, _out(store, "retained"), cutoff)


def deidentified_admission_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the extract and a report of how many records it holds back; return the extract."""
    store = _store(spark, data_dir)
    extract, held_back = deidentified.deidentified_admissions(store.records)
    materialize(held_back, _out(store, "held_back_records"))
    return materialize(extract, _out(store, "deidentified_admissions"))


def readmissions_within_30_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.readmissions_within_30_days(_store(spark, data_dir).records)


def daily_census(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.daily_census(_store(spark, data_dir).admissions)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.column_profile(landed.distinct_raw_records(_store(spark, data_dir).raw))


def category_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.category_value_audit(_store(spark, data_dir).records)


def date_sanity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.date_sanity_audit(_store(spark, data_dir).records)


def repeat_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.repeat_delivery_audit(_store(spark, data_dir).raw)


def content_duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.content_duplicate_records(landed.distinct_raw_records(_store(spark, data_dir).raw))


def fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _store(spark, data_dir)
    return audits.fanout_audit(store.records, store.model.patient)


def room_overlap_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.room_overlap_conflicts(_store(spark, data_dir).records)


def billing_outliers_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.billing_outliers_by_condition(_store(spark, data_dir).records)


def length_of_stay_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.length_of_stay_outliers(_store(spark, data_dir).records)


def quarantine_invalid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write loadable records and the quarantine as two tables; return the quarantine."""
    store = _store(spark, data_dir)
    loadable, quarantine = audits.split_quarantine(store.records)
    materialize(loadable, _out(store, "loadable_records"))
    return materialize(quarantine, _out(store, "quarantine"))


def standardize_coded_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write records with standard codes and the list of replaced values; return the codes of each record."""
    store = _store(spark, data_dir)
    materialize(coding.replaced_codes(store.records), _out(store, "replaced_codes"))
    coded = materialize(coding.standardize_codes(store.records), _out(store, "coded_records"))
    return coded.select("record_id", *audits.CODED_DOMAINS, "unresolved")


def emergency_rate_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the emergency rate differs by age group, gender, condition or payer beyond chance."""
    return significance.emergency_rate_significance(coding.standardize_codes(_store(spark, data_dir).records))


def uniformity_claim_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether gender, billing errors, stays and bills differ between groups beyond chance."""
    store = _store(spark, data_dir)
    return significance.uniformity_claim_tests(coding.standardize_codes(store.records), cleaning.dedupe_billing_import(store.billing))


def payer_registry_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payer names that differ from a registered one only in case or spacing."""
    store = _store(spark, data_dir)
    return audits.payer_registry_drift(store.records, store.registry)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.late_arrival_report(_store(spark, data_dir).records)


def patient_record_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.patient_record_linkage(_store(spark, data_dir).records)


# ----------------------------------------------------------------- sketches


def approx_distinct_patients_by_hospital(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_identities(_store(spark, data_dir).records)


def approx_bill_quantiles_by_payer(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_bill_quantiles(_store(spark, data_dir).billed)


def approx_heavy_hitter_doctors(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_heavy_hitters(_store(spark, data_dir).admissions, "doctor_name")


# ----------------------------------------------------------------- learning


def emergency_admission_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _store(spark, data_dir)
    _, scored = learning.train_emergency_classifier(store.records, _out(store, "models/emergency"))
    return scored


def test_result_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _store(spark, data_dir)
    _, scored = learning.train_test_result_classifier(store.records, _out(store, "models/test_result"))
    return scored


def length_of_stay_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _store(spark, data_dir)
    _, scored = learning.train_stay_regressor(store.records, _out(store, "models/stay"))
    return scored


def emergency_staffing_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emergency admissions of each hospital in each month of 2024, from what was known before."""
    store = _store(spark, data_dir)
    return forecast.forecast_emergencies(*forecast.train_emergency_forecast(store.records, _out(store, "models/emergency_forecast")))


def billing_anomaly_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.billing_anomaly_scores(_store(spark, data_dir).billed).orderBy(F.col("anomaly_score").desc_nulls_last(), "id")


def hospital_cost_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _store(spark, data_dir)
    return learning.hospital_cost_clusters(store.billed, model_path=_out(store, "models/hospital_segments"))
