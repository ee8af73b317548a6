"""Jobs on changing folders: part files, new data, repeated calls, restarts and bills that fit no admission."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from carestar import jobs, streaming_jobs
from carestar.functions.columns import title_case
from carestar.operators.cleaning import backfill_billing
from carestar.sources import landed

TABLES = ("admission_records", "billing_reimport", "payer_registry")


@pytest.fixture()
def folder(spark, small_dir):
    """The landed tables as folders of part files."""
    target = tempfile.mkdtemp(prefix="landed-")
    for table in TABLES:
        spark.read.parquet(f"{small_dir}/{table}.parquet").repartition(3).write.parquet(f"{target}/{table}.parquet")
    return target


@pytest.mark.parametrize(
    "job",
    [
        streaming_jobs.admission_stream_ingest,
        streaming_jobs.emergency_arrivals_by_day_stream,
        streaming_jobs.billing_reimport_merge,
    ],
)
def test_streams_read_part_files_like_a_single_file(spark, small_dir, folder, job):
    parts, single = job(spark, folder), job(spark, small_dir)
    assert parts.count() > 0
    assert parts.exceptAll(single).isEmpty() and single.exceptAll(parts).isEmpty()


def test_new_records_show_and_earlier_results_stay(spark, folder):
    count = lambda df: {r.table_name: r.row_count for r in df.collect()}["admission_records"]
    first = jobs.ingest_admission_records(spark, folder)
    before, rows = count(jobs.row_counts(spark, folder)), first.count()
    path = f"{folder}/admission_records.parquet"
    spark.read.parquet(path).limit(7).withColumn("record_id", F.col("record_id") + 10**9).write.mode("append").parquet(path)
    second = jobs.ingest_admission_records(spark, folder)
    assert count(jobs.row_counts(spark, folder)) == before + 7
    assert first.count() == rows < second.count()


def test_a_stream_goes_on_where_it_stopped(spark, folder):
    root = os.path.join(tempfile.mkdtemp(prefix="stream-"), "root")
    before = streaming_jobs.admission_stream_ingest(spark, folder, root).count()
    path = f"{folder}/admission_records.parquet"
    spark.read.parquet(path).limit(1).withColumn("record_id", F.lit(10**9).cast("bigint")).write.mode("append").parquet(path)
    assert streaming_jobs.admission_stream_ingest(spark, folder, root).count() == before + 1


def test_only_bills_with_an_admission_must_fit(spark):
    admissions = spark.createDataFrame([(1, None)], "patient_id bigint, billing_amount decimal(12,5)")
    staged = spark.sql("SELECT * FROM VALUES (1L, 5.5BD), (2L, 20000000BD) AS t(id, clean_amount)")
    assert [float(r.billing_amount) for r in backfill_billing(admissions, staged).collect()] == [5.5]
    with pytest.raises(Exception, match="bill does not fit"):
        backfill_billing(admissions.withColumn("patient_id", F.lit(2).cast("bigint")), staged).collect()


def test_title_case_is_stable_for_letters_with_two_letter_capitals(spark):
    once = spark.createDataFrame([("ßeta o'neil",), ("ﬁn ELY",)], "name string").select(title_case("name").alias("name"))
    twice = once.select(title_case("name"))
    assert [r[0] for r in once.collect()] == [r[0] for r in twice.collect()]


def test_reordered_csv_columns_are_not_swapped(spark, small_dir):
    target = os.path.join(tempfile.mkdtemp(prefix="csv-"), "records")
    rows = spark.read.parquet(f"{small_dir}/admission_records.parquet").limit(3)
    names = [c for c in rows.columns if c not in ("doctor", "hospital")]
    rows.select(*names, "hospital", "doctor").coalesce(1).write.option("header", True).csv(target)
    with pytest.raises(Exception, match="(?i)header"):
        landed.read_admission_records(spark, target, "csv").collect()
