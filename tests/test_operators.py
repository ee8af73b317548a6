"""Operator tests on small rows built here, including odd values, checked by laws or brute force.

All names, dates and amounts below are made up for the tests.
"""

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import Row

from carestar import schemas
from carestar.functions.columns import title_case
from carestar.operators import analytics, audits, cleaning, keys, normalize, sketches
from carestar.plans import model as model_plan
from carestar.sources import landed


def _records(spark, rows):
    """Typed records from dicts; missing columns are null."""
    cols = schemas.RECORDS.fieldNames()
    data = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(data, schemas.RECORDS)


def _title_case_brute(s):
    out, start = [], True
    for ch in s:
        if ch.isalnum():
            out.append(ch.upper() if start else ch.lower())
            start = False
        else:
            out.append(ch)
            start = True
    return "".join(out)


def test_title_case_matches_brute_force_and_is_idempotent(spark):
    names = ["kaRA dOrmi", "O'BRIEN park-lee", "  élodie  ", "ÅSA öberg", "x2y ab3c", "", "a'b'c", "MC-DONALD, jr."]
    df = spark.createDataFrame([(n,) for n in names] + [(None,)], "n string")
    got = [r[0] for r in df.select(title_case("n")).collect()]
    assert got[:-1] == [_title_case_brute(n) for n in names]
    assert got[-1] is None
    twice = [r[0] for r in df.select(title_case(title_case("n"))).collect()]
    assert twice == got


def test_surrogate_keys_are_dense_and_independent_of_partitioning(spark):
    names = [f"name {i % 97:03d}-{i}" for i in range(500)] + ["Zed ", "zed", "Zed,"]
    df = spark.createDataFrame([(n,) for n in names], "hospital_name string")
    a = {r.hospital_name: r.id for r in keys.assign_surrogate_keys(df.repartition(7), ["hospital_name"], partitions=3).collect()}
    b = {r.hospital_name: r.id for r in keys.assign_surrogate_keys(df.coalesce(1), ["hospital_name"], partitions=11).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(1, len(names) + 1))


def test_numbered_rows_are_not_shuffled_again(spark):
    df = spark.createDataFrame([(f"name {i}",) for i in range(50)], "hospital_name string")
    plan = keys.assign_surrogate_keys(df, ["hospital_name"], partitions=3)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Window" not in plan


def test_whole_record_audits_shuffle_few_columns(spark, capsys):
    stay = {"name": "Ann", "age": 40, "gender": "Female", "admission_date": dt.date(2020, 1, 1), "hospital": "H"}
    records = _records(spark, [stay | {"record_id": i, "room_number": i // 2, "discharge_date": dt.date(2020, 1, 9)} for i in range(1, 6)])
    shared = audits.content_duplicate_records(landed.as_delivered(records))
    assert sorted(map(tuple, shared.collect())) == [(2, 2, 2), (3, 2, 2), (4, 4, 2), (5, 4, 2)]
    census = analytics.daily_census(records.withColumnRenamed("hospital", "hospital_name"))
    assert {r.day.day: r.in_house for r in census.collect()} == dict.fromkeys(range(1, 9), 5)
    for report, most in ((shared, 3), (audits.fanout_audit(records, normalize.build_patient_dim(records)), 5)):
        report.explain("formatted")
        widths = [int(n) for n in re.findall(r"\) Exchange.*\nInput \[(\d+)\]", capsys.readouterr().out)]
        assert widths and max(widths) <= most


def test_records_in_landed_form_equal_what_was_delivered(spark):
    day = dt.date(2020, 2, 29)
    row = {"record_id": 1, "name": "Ann", "date_of_admission": "2020-02-29", "landed_at": dt.datetime(2020, 3, 1), "billing_amount": Decimal("1.50000")}
    data = [tuple((row | {"record_id": i}).get(c) for c in schemas.ADMISSION_RECORDS.fieldNames()) for i in (1, 2, 2)]
    records = landed.ingest_records(spark.createDataFrame(data, schemas.ADMISSION_RECORDS))
    assert sorted((r.record_id, r.admission_date) for r in records.collect()) == [(1, day), (2, day)]
    assert sorted(map(tuple, landed.as_delivered(records).collect()), key=lambda r: r[0]) == data[:2]


def test_repeated_deliveries_change_no_table(spark):
    day = dt.date(2020, 1, 1)
    stay = {"age": 40, "gender": "Female", "hospital": "H", "doctor": "D", "insurance_provider": "P", "admission_date": day}
    records = _records(spark, [{**stay, "record_id": i, "name": f"Ann {i}"} for i in range(4)])
    once, twice = model_plan.build_model(records), model_plan.build_model(records, delivered=records.union(records))
    for name, rows in once.tables().items():
        assert sorted(rows.collect()) == sorted(twice.tables()[name].collect())
    assert once.admission.count() == 4


def test_upsert_provider_keeps_ids_and_is_idempotent(spark):
    existing = spark.createDataFrame([(3, "Payer A"), (9, "payer b")], schemas.PAYER_REGISTRY)
    recs = _records(spark, [{"record_id": i, "insurance_provider": p} for i, p in enumerate(["Payer A", "payer A", "Payer B", "Payer B", None])])
    once = normalize.upsert_provider_dim(existing, recs)
    rows = {r.provider_name: r.id for r in once.collect()}
    assert rows["Payer A"] == 3 and rows["payer b"] == 9
    assert set(rows) == {"Payer A", "payer b", "payer A", "Payer B"}
    assert min(rows["payer A"], rows["Payer B"]) > 9
    twice = normalize.upsert_provider_dim(once, recs)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_fact_fans_out_and_drops_missing_join_values(spark):
    d1, d2 = dt.date(2020, 1, 1), dt.date(2020, 2, 1)
    base = {"name": "Ann Lee", "age": 40, "gender": "Female", "hospital": "H", "doctor": "D", "insurance_provider": "P"}
    rows = [
        {**base, "record_id": 1, "admission_date": d1},
        {**base, "record_id": 2, "admission_date": d2},
        {**base, "record_id": 3, "admission_date": d2},  # same visit content as record 2
        {**base, "record_id": 4, "admission_date": d1, "doctor": None},  # no doctor: no admission
        {**base, "record_id": 5, "name": "ann lee", "admission_date": d1},  # other identity by case
    ]
    fact = normalize.build_admission_natural(_records(spark, rows))
    pairs = sorted((r.patient_id, r.admission_date) for r in fact.collect())
    # identity "Ann Lee"/40/Female has patients 1..4 and visits {d1, d2}
    expected = sorted([(p, d) for p in (1, 2, 3, 4) for d in (d1, d2)] + [(5, d1)])
    assert pairs == expected


def test_strict_dates_fail_on_bad_text(spark):
    good = spark.createDataFrame([("2024-02-29",), (None,)], "d string")
    assert [r[0] for r in good.select(landed.strict_date("d")).collect()] == [dt.date(2024, 2, 29), None]
    for bad in ["2024-02-30", "2024", "24-01-01", "2024-1-5"]:
        df = spark.createDataFrame([(bad,)], "d string")
        with pytest.raises(Exception):
            df.select(landed.strict_date("d")).collect()


def test_retype_rounds_half_away_and_fails_on_overflow(spark):
    df = spark.createDataFrame(
        [(1, Decimal("1.00500")), (2, Decimal("-1.00500")), (3, None), (4, Decimal("2.00499"))],
        "record_id bigint, billing_amount decimal(18,5)",
    )
    got = {r.record_id: r.billing_amount for r in cleaning.retype_billing(df).collect()}
    assert got == {1: Decimal("1.01"), 2: Decimal("-1.01"), 3: None, 4: Decimal("2.00")}
    big = spark.createDataFrame([(1, Decimal("9999999999999.99999"))], "record_id bigint, billing_amount decimal(18,5)")
    with pytest.raises(Exception):
        cleaning.retype_billing(big).collect()


def test_backfill_takes_largest_bill_and_keeps_rows(spark):
    adm = spark.createDataFrame(
        [(1, "a", None), (1, "b", None), (2, "c", Decimal("5.00000")), (3, "d", None)],
        "patient_id bigint, tag string, billing_amount decimal(12,5)",
    )
    bills = spark.createDataFrame(
        [(1, Decimal("10.000004")), (1, Decimal("12.000005")), (1, None), (2, None), (None, Decimal("99")), (7, Decimal("1"))],
        schemas.BILLING_REIMPORT,
    )
    out = cleaning.backfill_billing(adm, cleaning.dedupe_billing_import(bills))
    got = sorted((r.tag, r.billing_amount) for r in out.collect())
    assert got == [("a", Decimal("12.00001")), ("b", Decimal("12.00001")), ("c", None), ("d", None)]
    again = cleaning.backfill_billing(out, cleaning.dedupe_billing_import(bills))
    assert sorted((r.tag, r.billing_amount) for r in again.collect()) == got


def _clusters_brute(rows):
    """Union-find over all pairs of (record_id, key name, key gender, age)."""
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a in rows:
        for b in rows:
            if a[1] == b[1] and a[2] == b[2] and abs(a[3] - b[3]) <= 1:
                parent[find(a[0])] = find(b[0])
    groups = {}
    for r in rows:
        groups.setdefault(find(r[0]), []).append(r[0])
    return {m: (min(g), len(g)) for g in groups.values() for m in g}


def test_linkage_matches_union_find(spark):
    raw = [
        (1, "Ann  Lee", 40, "Female"), (2, " ann lee ", 41, "female"), (3, "ANN LEE", 42, "Female "),
        (4, "Ann Lee", 44, "Female"), (5, "Ann Lee", 45, "Male"), (6, "Bo\tKim", 30, "Male"),
        (7, "bo kim", 30, "male"), (8, "Élan", 20, "F"), (9, "élan", 21, "F"), (10, "Elan", 20, "F"),
    ]
    recs = _records(spark, [{"record_id": i, "name": n, "age": a, "gender": g} for i, n, a, g in raw])
    got = {r.record_id: (r.cluster_id, r.cluster_size) for r in analytics.patient_record_linkage(recs).collect()}

    def key(s):
        return " ".join(s.split()).lower()

    assert got == _clusters_brute([(i, key(n), key(g), a) for i, n, a, g in raw])


def test_heavy_hitters_bounds(spark):
    items = ["hot"] * 600 + ["warm"] * 60 + [f"cold{i}" for i in range(9340)]
    df = spark.createDataFrame([(x,) for x in items], "doctor_name string").repartition(5)
    got = {r.doctor_name: r.estimated_cases for r in sketches.approx_heavy_hitters(df, "doctor_name").collect()}
    n = len(items)
    assert "hot" in got and "warm" in got
    assert abs(got["hot"] - 600) <= 0.001 * n and abs(got["warm"] - 60) <= 0.001 * n
    assert not any(k.startswith("cold") for k in got)


def test_room_overlaps_match_brute_force(spark):
    base = dt.date(2021, 1, 1)
    stays = [(i, "H", 100 + i % 3, base + dt.timedelta(days=(i * 7) % 90), (i * 5) % 40) for i in range(1, 60)]
    rows = [
        {"record_id": i, "hospital": h, "room_number": r, "admission_date": a, "discharge_date": a + dt.timedelta(days=s)}
        for i, h, r, a, s in stays
    ]
    got = sorted(tuple(r) for r in analytics.room_overlap_conflicts(_records(spark, rows), bucket_days=10).collect())
    want = []
    for x in rows:
        for y in rows:
            if x["record_id"] < y["record_id"] and x["room_number"] == y["room_number"]:
                lo = max(x["admission_date"], y["admission_date"])
                hi = min(x["discharge_date"], y["discharge_date"])
                if lo <= hi:
                    want.append((x["record_id"], y["record_id"], "H", x["room_number"], (hi - lo).days + 1))
    assert got == sorted(want)


def test_daily_census_total_equals_stays(spark):
    rows = [
        Row(hospital_name="H", admission_date=dt.date(2022, 1, 1), discharge_date=dt.date(2022, 1, 4)),
        Row(hospital_name="H", admission_date=dt.date(2022, 1, 2), discharge_date=dt.date(2022, 1, 2)),
        Row(hospital_name="H", admission_date=dt.date(2022, 1, 5), discharge_date=dt.date(2022, 1, 3)),
        Row(hospital_name="G", admission_date=None, discharge_date=dt.date(2022, 1, 3)),
    ]
    df = spark.createDataFrame(rows)
    got = {(r.hospital_name, r.day): r.in_house for r in analytics.daily_census(df).collect()}
    assert got == {("H", dt.date(2022, 1, 1)): 1, ("H", dt.date(2022, 1, 2)): 2, ("H", dt.date(2022, 1, 3)): 1}


def test_title_case_twice_changes_nothing_for_dotted_capitals(spark):
    from carestar.functions.columns import title_case

    once, twice = spark.createDataFrame([("\u0130SMA\u0130L o'neil",)], "t string").select(title_case("t").alias("t")).select("t", title_case("t")).first()
    assert once == twice == "\u0130smai\u0307l O'Neil"


def test_reports_sort_nulls_and_ties(spark):
    from carestar.operators import reports

    patients = spark.createDataFrame([("B",), ("A",), (None,), ("C",), ("C",)], "gender string")
    assert [r.gender for r in reports.gender_distribution(patients).collect()] == ["C", "A", "B", None]


def test_missing_fields_of_a_damaged_table(spark):
    from carestar.operators import audits

    payers = spark.createDataFrame([(1, "Payer"), (None, "No id"), (3, None)], "id bigint, provider_name string")
    assert {tuple(r) for r in audits.missing_fields(payers, ["id", "provider_name"]).collect()} == {(None, "No id"), (3, None)}
