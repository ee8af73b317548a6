"""Laws of the person reports, the hospital names, the feed monitor, the odds and the purge, on odd rows too."""

import datetime

import numpy as np
import pytest
from conftest import assert_same_rows
from pyspark.sql import functions as F

from carestar import jobs
from carestar.operators import cleaning, drift, masters, odds, persons
from carestar.plans import model as model_plan
from carestar.plans import retention


@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.build_hospital_master, masters.BUILD_HOSPITAL_MASTER_SQL),
        (jobs.feed_drift_monitor, drift.FEED_DRIFT_MONITOR_SQL),
        (jobs.build_person_history_dim, persons.BUILD_PERSON_HISTORY_DIM_SQL),
        (jobs.cost_concentration_by_person, persons.COST_CONCENTRATION_BY_PERSON_SQL),
        (jobs.time_to_readmission_curve, persons.TIME_TO_READMISSION_CURVE_SQL),
        (jobs.purge_expired_records, retention.PURGE_EXPIRED_RECORDS_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", ""),
)
def test_odd_rows_match_sql(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


def test_readmission_on_the_day_of_discharge(spark):
    day = lambda d: datetime.date(2024, 1, d)
    stays = [
        (1, 1, day(1), day(1)),  # leaves on the day of admission, back on the same day
        (1, 2, day(1), day(4)),  # back after three days
        (1, 3, day(7), None),
        (2, 1, day(2), day(5)),  # never back: followed for five days
        (3, 1, day(10), day(9)),  # ends before it begins; the last admission of all
    ]
    visits = spark.createDataFrame(stays, "person_id bigint, visit_number bigint, admission_date date, discharge_date date")
    got = persons.time_to_readmission_curve(visits.withColumn("medical_condition", F.lit("asthma"))).orderBy("days").collect()
    assert [tuple(r) for r in got] == [("Asthma", 0, 3, 1, pytest.approx(2 / 3)), ("Asthma", 3, 2, 1, pytest.approx(1 / 3))]


def test_history_keeps_values_that_a_later_record_leaves_out(spark, small_dir):
    day = lambda d: datetime.date(2024, 1, d)
    rows = [
        (1, day(1), "CANCER", "Civica  Care"),
        (2, day(3), None, "civica care"),
        (3, day(5), "Asthma", None),
        (4, day(5), "Obesity", None),
    ]
    records = spark.createDataFrame(rows, "record_id bigint, admission_date date, medical_condition string, insurance_provider string")
    records = records.withColumns({"name": F.lit("Ann Lee"), "age": F.lit(40), "gender": F.lit("Female")})
    got = persons.build_person_history_dim(records).orderBy("valid_from").collect()
    assert [tuple(r) for r in got] == [(1, day(1), day(4), "Cancer", "civica care"), (1, day(5), None, "Obesity", "civica care")]


def test_odds_without_emergencies_are_null(spark, small_dir):
    records = model_plan.model_store(spark, small_dir).records.withColumn("admission_type", F.lit("Urgent"))
    rows = odds.adjusted_emergency_odds(records).collect()
    assert rows and all(r.odds_ratio is None and r.standard_error is None for r in rows)


def test_a_purge_is_the_model_of_what_remains_and_lasts(spark, small_dir, tmp_path):
    store = model_plan.model_store(spark, small_dir)
    first = str(tmp_path / "first")
    counts = retention.purge_expired_records(store.raw, store.billing, store.model, first, "2021-06-01").collect()
    assert all(r.rows_after <= r.rows_before for r in counts) and any(r.rows_after < r.rows_before for r in counts)

    table = lambda name: spark.read.parquet(f"{first}/{name}.parquet")
    purged = model_plan.StarModel(**{name: table(name) for name in model_plan.MODEL_TABLES})
    rebuilt = model_plan.build_model(retention.landed.ingest_records(table("admission_records")))
    no_ids = lambda m: model_plan.admissions_joined(m).drop("id", "hospital_id", "doctor_id", "insurance_provider_id")
    want = no_ids(rebuilt)
    assert no_ids(purged).select(want.columns).exceptAll(want).isEmpty() and want.exceptAll(no_ids(purged).select(want.columns)).isEmpty()
    for name, rows in purged.tables().items():
        assert rows.exceptAll(store.model.tables()[name]).isEmpty(), f"{name} changed rows that stay"

    again = retention.purge_expired_records(table("admission_records"), table("billing_reimport"), purged, str(tmp_path / "again"), "2021-06-01")
    assert all(r.rows_after == r.rows_before for r in again.collect())
    assert retention.still_retained(store.raw, first).count() == table("admission_records").count()


def test_nothing_is_written_if_a_reference_is_broken(spark, small_dir, tmp_path):
    store = model_plan.model_store(spark, small_dir)
    twice = store.model.replace(hospital=store.model.hospital.union(store.model.hospital))
    with pytest.raises(model_plan.ConstraintViolation):
        retention.purge_expired_records(store.raw, store.billing, twice, str(tmp_path), "2021-06-01")
    assert not list(tmp_path.glob("*.parquet"))


def test_rows_are_not_written_before_a_report_chooses_its_columns(spark, small_dir):
    store = model_plan.model_store(spark, small_dir)
    for name in ("admissions", "billed"):
        assert not [f for f in getattr(store, name).inputFiles() if f"/{name}/" in f]


def test_bills_are_compared_without_writing_the_records(spark, small_dir, tmp_path):
    store = model_plan.ModelStore(spark, small_dir, str(tmp_path))
    assert cleaning.bill_change_audit(store.typed_records, store.billing).count() > 0
    assert not list(tmp_path.iterdir())


def test_a_purge_writes_no_second_copy_of_the_records(spark, small_dir, tmp_path):
    store = model_plan.model_store(spark, small_dir)
    retention.purge_expired_records(store.raw, store.billing, store.model, str(tmp_path), "2021-06-01")
    assert (tmp_path / "admission_records.parquet").exists() and not (tmp_path / "work" / "records").exists()
