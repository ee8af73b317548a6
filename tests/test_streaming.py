"""Streams and the incremental loader: batching, restarts and late copies do not change results."""

import datetime as dt
import os
import shutil
import tempfile
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq


from carestar import schemas, streaming_jobs
from carestar.operators import cleaning, normalize
from carestar.plans.incremental import _VISIT_SCHEMA, IncrementalAdmissionLoader, landed_at_boundaries
from carestar.sources import landed
from carestar.streaming import billing, records


def _raw_rows():
    """Made-up landed rows: two identities, a repeated delivery landing a year later, odd values."""
    t0 = dt.datetime(2023, 1, 1, 8, 0, 0)
    base = dict(name="Ann Lee", age=40, gender="Female", blood_type="A+", medical_condition="Asthma",
                doctor="Dr One", hospital="North", insurance_provider="Payer", billing_amount=Decimal("100.00000"),
                room_number=101, admission_type="Emergency", medication="Mirafen", test_results="Normal")
    rows = []
    for i in range(12):
        day = dt.date(2023, 1, 1) + dt.timedelta(days=3 * i)
        r = dict(base, record_id=i + 1, landed_at=t0 + dt.timedelta(days=3 * i + (40 if i % 4 == 0 else 1)),
                 date_of_admission=day.isoformat(), discharge_date=(day + dt.timedelta(days=2)).isoformat())
        if i % 3 == 1:
            r.update(name="Bo Kim", age=30, gender="Male", admission_type="emergency ")
        if i == 7:
            r.update(doctor=None)
        rows.append(r)
    copy = dict(rows[2], landed_at=rows[2]["landed_at"])  # repeated delivery of record 3
    return rows, copy


_ARROW_TYPES = {
    "record_id": pa.int64(), "landed_at": pa.timestamp("us", tz="UTC"), "age": pa.int32(),
    "billing_amount": pa.decimal128(18, 5), "room_number": pa.int32(),
    "id": pa.int64(), "new_billing_amount": pa.decimal128(38, 18),
}


def _write(folder, name, rows, schema):
    """One Parquet file as a source system would drop it into the landing folder."""
    fields = [pa.field(c, _ARROW_TYPES.get(c, pa.string())) for c in schema.fieldNames()]
    data = {c: [r.get(c) for r in rows] for c in schema.fieldNames()}
    if "landed_at" in data:
        data["landed_at"] = [t.replace(tzinfo=dt.timezone.utc) for t in data["landed_at"]]
    pq.write_table(pa.table(data, schema=pa.schema(fields)), os.path.join(folder, name))


def _landing(with_second: bool = True):
    land = tempfile.mkdtemp(prefix="landing-")
    rows, copy = _raw_rows()
    _write(land, "admission_records_a.parquet", rows[:6], schemas.ADMISSION_RECORDS)
    if with_second:
        _write(land, "admission_records_b.parquet", rows[6:] + [copy], schemas.ADMISSION_RECORDS)
    return land, rows + [copy]


def _all_raw(spark, rows):
    cols = schemas.ADMISSION_RECORDS.fieldNames()
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schemas.ADMISSION_RECORDS)


def test_record_stream_restart_equals_batch_ingest(spark):
    land, rows = _landing(with_second=False)
    out = tempfile.mkdtemp(prefix="stream-out-")
    table, ckpt = os.path.join(out, "t"), os.path.join(out, "ck")
    records.run_record_ingest(records.read_record_stream(spark, land), table, ckpt)
    rest = _raw_rows()
    _write(land, "admission_records_b.parquet", rest[0][6:] + [rest[1]], schemas.ADMISSION_RECORDS)
    records.run_record_ingest(records.read_record_stream(spark, land), table, ckpt)  # restart
    records.run_record_ingest(records.read_record_stream(spark, land), table, ckpt)  # nothing new
    got = spark.read.schema(schemas.RECORDS).parquet(table)
    want = landed.ingest_records(_all_raw(spark, rows))
    assert got.count() == 12
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_emergency_arrival_counts(spark):
    land, rows = _landing()
    out = tempfile.mkdtemp(prefix="arrivals-")
    counts = records.emergency_arrivals(records.read_record_stream(spark, land))
    records.run_update_log(counts, os.path.join(out, "log"), os.path.join(out, "ck"))
    log = spark.read.schema("admission_date date, on_time bigint, late bigint, batch_id bigint").parquet(os.path.join(out, "log"))
    got = {r.admission_date: (r.on_time, r.late) for r in records.latest_per_key(log, ["admission_date"]).collect()}
    want = {}
    for r in rows[:12]:
        if r["admission_type"] != "Emergency":
            continue
        day = dt.date.fromisoformat(r["date_of_admission"])
        late = r["landed_at"] > dt.datetime.combine(day, dt.time()) + dt.timedelta(days=30)
        on, lt = want.get(day, (0, 0))
        want[day] = (on + (not late), lt + late)
    assert got == want


def test_bill_merge_is_order_independent(spark):
    adm = spark.createDataFrame(
        [(1, "a", None), (1, "b", None), (2, "c", None), (3, "d", None)],
        "patient_id bigint, tag string, billing_amount decimal(12,5)",
    )
    bills = [(1, Decimal("5")), (1, Decimal("9.123456")), (2, None), (None, Decimal("7")), (8, Decimal("1")), (1, Decimal("9.123456"))]
    results = []
    for order in (bills, list(reversed(bills))):
        land = tempfile.mkdtemp(prefix="bills-")
        for i, row in enumerate(order):
            _write(land, f"billing_reimport_{i}.parquet", [dict(zip(["id", "new_billing_amount"], row))], schemas.BILLING_REIMPORT)
        out = tempfile.mkdtemp(prefix="bill-log-")
        billing.run_bill_merge(billing.read_billing_stream(spark, land), os.path.join(out, "log"), os.path.join(out, "ck"))
        merged = billing.apply_bills(adm, billing.merged_bills(spark, os.path.join(out, "log")))
        results.append(sorted(map(tuple, billing.bills_per_patient(merged).collect())))
    batch = cleaning.backfill_billing(adm, cleaning.dedupe_billing_import(spark.createDataFrame(bills, schemas.BILLING_REIMPORT)))
    assert results[0] == results[1] == sorted(map(tuple, billing.bills_per_patient(batch).collect()))


def test_incremental_load_equals_one_build_for_any_cut_and_restart(spark):
    rows, copy = _raw_rows()
    raw = _all_raw(spark, rows + [copy])
    want = normalize.build_admission_natural(landed.ingest_records(raw))
    for batches in (1, 3):
        root = tempfile.mkdtemp(prefix="incremental-")
        bounds = landed_at_boundaries(raw, batches)
        IncrementalAdmissionLoader(spark, root).run(raw, bounds[:1])
        loader = IncrementalAdmissionLoader(spark, root)
        loader.run(raw, bounds)
        loader.run(raw, bounds)  # a rerun after completion adds nothing
        got = loader.admissions_natural()
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
        ids = loader.table("admission", schemas.ADMISSION).select("id")
        assert ids.distinct().count() == ids.count()


def test_incremental_load_keeps_visits_by_id_and_keys_those_kept_by_name(spark):
    rows, copy = _raw_rows()
    raw = _all_raw(spark, rows + [copy, dict(rows[0], landed_at=rows[11]["landed_at"])])  # both were loaded before
    want = normalize.build_admission_natural(landed.ingest_records(_all_raw(spark, rows)))
    first, bounds = tempfile.mkdtemp(prefix="incremental-"), landed_at_boundaries(raw, 2)
    IncrementalAdmissionLoader(spark, first).run(raw.where("record_id < 6"), bounds[:1])
    without_ids = os.path.join(tempfile.mkdtemp(prefix="incremental-"), "copy")
    shutil.copytree(first, without_ids, ignore=shutil.ignore_patterns("keyed_visits"))
    for root in (first, without_ids):
        loader = IncrementalAdmissionLoader(spark, root)
        loader.run(raw, bounds)
        assert sorted(map(tuple, loader.admissions_natural().collect())) == sorted(map(tuple, want.collect()))
        assert loader.table("keyed_visits", _VISIT_SCHEMA).where("doctor_id IS NOT NULL").count() == 11


def test_incremental_load_takes_late_records_in_a_later_session(spark):
    rows, _ = _raw_rows()
    rows = sorted(rows, key=lambda r: r["landed_at"])
    land, root = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="incremental-")
    os.mkdir(os.path.join(land, "admission_records.parquet"))
    _write(land, "admission_records.parquet/first.parquet", rows[3:], schemas.ADMISSION_RECORDS)
    before = streaming_jobs.incremental_admission_load(spark, land, root).collect()
    _write(land, "admission_records.parquet/late.parquet", rows[:3], schemas.ADMISSION_RECORDS)  # landed before the mark
    after = streaming_jobs.incremental_admission_load(spark.newSession(), land, root).collect()
    want = normalize.build_admission_natural(landed.ingest_records(_all_raw(spark, rows)))
    assert sorted(map(tuple, after)) == sorted(map(tuple, want.collect())) and len(after) > len(before)
