"""Laws of the cube, the visits, the extract and the claim tests, on odd rows too."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from carestar import jobs
from carestar.operators import cleaning, cube, deidentified, visits
from carestar.operators.significance import statistic_tail, uniformity_claim_tests
from carestar.plans.model import model_store


def test_cube_agrees_with_the_single_reports(spark, small_dir):
    rows = jobs.admission_metrics_cube(spark, small_dir).cache()
    by = lambda d: {r[d]: r for r in rows.where(F.col("grouped_by") == d).collect()}
    assert {k: r.admissions for k, r in by("age_group").items()} == dict(map(tuple, jobs.age_distribution(spark, small_dir).collect()))
    payers = {r.provider_name: r.admissions for r in jobs.payer_mix(spark, small_dir).collect()}
    assert {k: r.admissions for k, r in by("provider_name").items()} == payers
    totals = rows.groupBy("grouped_by").agg(*[F.sum(m) for m in cube.MEASURES]).drop("grouped_by").distinct()
    assert totals.count() == 1 and rows.select("grouped_by").distinct().count() == 32


def test_tail_of_the_f_distribution():
    """Against simulated ratios of mean squares, and a printed table's value."""
    rng = np.random.default_rng(2)
    squares = lambda df: (rng.standard_normal((200_000, df)) ** 2).mean(axis=1)
    for df1, df2, f in ((2, 30, 3.3), (4, 7, 1.0), (1, 10, 0.2)):
        assert statistic_tail(f, df1, df2) == pytest.approx((squares(df1) / squares(df2) >= f).mean(), abs=0.005)
    assert statistic_tail(4.965, 1, 10) == pytest.approx(0.05, abs=1e-4)


def test_undefined_claim_tests_are_null(spark, small_dir):
    store = model_store(spark, small_dir)
    for row in uniformity_claim_tests(store.records.limit(0), cleaning.dedupe_billing_import(store.billing)).collect():
        assert row[1:] == (0, None, None, None, None, None)


def test_spelling_releases_nothing_more(spark, small_dir):
    records = model_store(spark, small_dir).records.where("name IS NOT NULL")
    # Made up: one person under many spellings, alone in a group.
    lone = records.limit(6).withColumns({"name": F.expr("if(record_id % 2 = 0, ' Ann  Odd', 'ANN odd ')"), "age": F.lit(3), "admission_date": F.lit("1999-01-01").cast("date")})
    extract, counts = deidentified.deidentified_admissions(records.unionByName(lone))
    assert extract.where("admission_year = 1999").isEmpty() and counts.first().held_back >= 6


def test_forecast_is_no_worse_than_the_plain_average(spark, sf_dir):
    got = jobs.emergency_staffing_forecast(spark, sf_dir)
    emergencies = model_store(spark, sf_dir).records.where("admission_type = 'Emergency' AND hospital IS NOT NULL")
    known = emergencies.where("admission_date < '2024-01-01' AND landed_at < '2024-01-01'").groupBy("hospital").agg((F.count("*") / 60).alias("level"))
    truth = emergencies.where("year(admission_date) = 2024").groupBy("hospital", F.trunc("admission_date", "month").alias("month")).agg(F.count("*").alias("n"))
    both = got.join(known, "hospital").join(truth, ["hospital", "month"], "left").fillna(0, ["n"])
    error = lambda c: F.sqrt(F.avg(F.pow(F.col(c) - F.col("n"), F.lit(2))))
    ours, plain, least, n = both.agg(error("forecast"), error("level"), F.min("forecast"), F.count("*")).first()
    assert ours <= 1.05 * plain and least >= 0 and n == got.count() == 12 * known.count()
