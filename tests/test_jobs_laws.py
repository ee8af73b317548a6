"""Jobs without a SQL statement of their result, checked by their laws on the sf0.01 tables."""

import math

import duckdb
import pytest
from pyspark.sql import functions as F

from carestar import jobs
from carestar.functions.columns import title_case

from conftest import duck_for


def test_dimensions_hold_each_distinct_name_once(spark, sf_dir):
    con = duck_for(sf_dir)
    for job, col, source in [
        (jobs.build_hospital_dim, "hospital_name", "hospital"),
        (jobs.build_doctor_dim, "doctor_name", "doctor"),
    ]:
        dim = job(spark, sf_dir)
        rows = dim.collect()
        names = [r[col] for r in rows]
        want = {r[0] for r in con.execute(f"SELECT DISTINCT {source} FROM admission_records WHERE {source} IS NOT NULL").fetchall()}
        assert len(names) == len(set(names)) and set(names) == want
        ids = [r.id for r in rows]
        assert len(set(ids)) == len(ids) and min(ids) > 0


def test_assigned_keys_are_one_to_n_and_repeatable(spark, sf_dir):
    a = {r.hospital_name: r.id for r in jobs.assign_surrogate_keys(spark, sf_dir).collect()}
    b = {r.hospital_name: r.id for r in jobs.assign_surrogate_keys(spark, sf_dir).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(1, len(a) + 1))


def test_upsert_provider_against_registry(spark, sf_dir):
    con = duck_for(sf_dir)
    registry = dict(con.execute("SELECT provider_name, id FROM payer_registry").fetchall())
    rows = {r.provider_name: r.id for r in jobs.upsert_provider_dim(spark, sf_dir).collect()}
    raw = {r[0] for r in con.execute("SELECT DISTINCT insurance_provider FROM admission_records WHERE insurance_provider IS NOT NULL").fetchall()}
    assert set(rows) == set(registry) | raw
    assert all(rows[k] == v for k, v in registry.items())
    assert all(rows[k] > max(registry.values()) for k in set(rows) - set(registry))
    assert len(set(rows.values())) == len(rows)


def test_clean_names_title_case_every_patient(spark, sf_dir):
    out = jobs.clean_patient_names(spark, sf_dir)
    patients = jobs.build_patient_dim(spark, sf_dir)
    assert out.count() == patients.count()
    again = out.select("id", title_case("patient_name").alias("patient_name"))
    assert again.exceptAll(out).count() == 0


def test_preview_is_ten_distinct_admissions(spark, sf_dir):
    rows = jobs.preview_admissions(spark, sf_dir).collect()
    assert len(rows) == 10 and len(set(rows)) == 10
    billed = jobs.backfill_billing(spark, sf_dir)
    assert spark.createDataFrame(rows, billed.schema).exceptAll(billed).count() == 0


def test_full_refresh_is_repeatable(spark, sf_dir):
    a = sorted(map(tuple, jobs.full_refresh_run(spark, sf_dir).collect()))
    b = sorted(map(tuple, jobs.full_refresh_run(spark, sf_dir).collect()))
    assert a == b and {t for t, _ in a} == {"hospital", "doctors", "insurance_provider", "patient", "admission"}


def test_reset_and_reload_counts_match_a_fresh_build(spark, sf_dir):
    out = {r.table_name: (r.row_count, r.ids_changed) for r in jobs.reset_and_reload(spark, sf_dir).collect()}
    fresh = {r.table_name: r.row_count for r in jobs.row_counts(spark, sf_dir).collect()}
    for t in ("hospital", "doctors", "insurance_provider", "patient", "admission"):
        assert out[t][0] == fresh[t]
    assert not out["hospital"][1] and not out["doctors"][1] and not out["insurance_provider"][1]


def test_approx_distinct_identities_within_error(spark, sf_dir):
    con = duck_for(sf_dir)
    exact = dict(
        con.execute(
            "SELECT hospital, count(DISTINCT (name, age, gender)) FROM (SELECT DISTINCT * FROM admission_records) "
            "WHERE hospital IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    got = {r.hospital: r.estimated_identities for r in jobs.approx_distinct_patients_by_hospital(spark, sf_dir).collect()}
    assert set(got) == set(exact)
    within = sum(1 for h, n in exact.items() if abs(got[h] - n) <= 0.05 * n)
    assert within >= 0.95 * len(exact)


def test_approx_quantiles_have_small_rank_error(spark, sf_dir):
    billed = jobs.backfill_billing(spark, sf_dir).where(F.col("billing_amount") > 0)
    per_payer = {}
    for r in billed.select("provider_name", F.col("billing_amount").cast("double").alias("b")).collect():
        per_payer.setdefault(r.provider_name, []).append(r.b)
    for r in jobs.approx_bill_quantiles_by_payer(spark, sf_dir).collect():
        bills = sorted(per_payer[r.provider_name])
        n = len(bills)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, b in enumerate(bills) if b == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_heavy_hitter_doctors_against_exact_counts(spark, sf_dir):
    fact = jobs.build_admission_fact(spark, sf_dir)
    n = fact.count()
    exact = {r.doctor_name: r.c for r in fact.groupBy("doctor_name").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r.doctor_name: r.estimated_cases for r in jobs.approx_heavy_hitter_doctors(spark, sf_dir).collect()}
    assert all(name in got for name, c in exact.items() if c >= 0.005 * n)
    assert all(exact[name] >= 0.004 * n and abs(v - exact[name]) <= 0.001 * n for name, v in got.items())


def _holdout_labels(spark, sf_dir, column):
    recs = jobs.ingest_admission_records(spark, sf_dir)
    return recs.where((F.col("record_id") % 5) == 0).select("record_id", column), recs.where((F.col("record_id") % 5) != 0)


def test_emergency_classifier_beats_constant_log_loss(spark, sf_dir):
    holdout, train = _holdout_labels(spark, sf_dir, "admission_type")
    share = train.where(F.col("admission_type").isNotNull()).agg(F.avg((F.col("admission_type") == "Emergency").cast("double"))).first()[0]
    scored = jobs.emergency_admission_classifier(spark, sf_dir).join(holdout.where(F.col("admission_type").isNotNull()), "record_id")
    y = (F.col("admission_type") == "Emergency").cast("double")
    p = F.least(F.greatest(F.col("p_emergency"), F.lit(1e-15)), F.lit(1 - 1e-15))
    model_loss = scored.agg(F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p)))).first()[0]
    base_loss = scored.agg(F.avg(-(y * math.log(share) + (1 - y) * math.log(1 - share)))).first()[0]
    assert scored.where((F.col("p_emergency") < 0) | (F.col("p_emergency") > 1)).count() == 0
    assert model_loss <= base_loss


def test_stay_regressor_close_to_median_baseline(spark, sf_dir):
    recs = jobs.ingest_admission_records(spark, sf_dir)
    stay = F.datediff("discharge_date", "admission_date")
    target = recs.select("record_id", stay.alias("y")).where(F.col("y").between(0, 365))
    median = target.where((F.col("record_id") % 5) != 0).approxQuantile("y", [0.5], 0.0)[0]
    scored = jobs.length_of_stay_regressor(spark, sf_dir).join(target.where((F.col("record_id") % 5) == 0), "record_id")
    mae = scored.agg(F.avg(F.abs(F.col("predicted_stay_days") - F.col("y")))).first()[0]
    base = scored.agg(F.avg(F.abs(F.lit(median) - F.col("y")))).first()[0]
    assert scored.where(F.col("predicted_stay_days") < 0).count() == 0
    assert mae <= 1.02 * base


def test_open_ended_outputs_cover_their_inputs(spark, sf_dir):
    scores = jobs.billing_anomaly_scorer(spark, sf_dir)
    billed = jobs.backfill_billing(spark, sf_dir).where(F.col("billing_amount").isNotNull())
    assert scores.count() == billed.count()
    segments = jobs.hospital_cost_clusters(spark, sf_dir)
    hospitals = jobs.build_admission_fact(spark, sf_dir).select("hospital_name").distinct().count()
    assert segments.count() == hospitals
    assert segments.select("segment").distinct().count() <= 4


@pytest.mark.parametrize("name", ["readmissions_within_30_days", "patient_record_linkage", "daily_census"])
def test_analytics_jobs_run_on_odd_rows(spark, odd_dir, name):
    getattr(jobs, name)(spark, odd_dir).count()


def test_duckdb_available():
    assert duckdb.sql("SELECT 1").fetchall() == [(1,)]
