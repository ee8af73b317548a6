"""Runnable streaming and incremental jobs over a folder of landed tables.

Each job runs its stream to the end of the data present (``availableNow``),
then returns the table the stream maintains, read back as a batch DataFrame.
Progress and output live in ``root``: called again with the same one, a job
takes up only files that it has not finished yet. Without it, each call starts
anew in a folder under the shared scratch folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from carestar import schemas
from carestar.plans import incremental
from carestar.plans.model import model_store
from carestar.session import new_run_dir
from carestar.sources import landed
from carestar.streaming import billing, records


def admission_stream_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream landed records into the typed record table, one row per record_id."""
    run = root or new_run_dir(spark, "stream-ingest")
    table = os.path.join(run, "records")
    stream = records.read_record_stream(spark, data_dir)
    records.run_record_ingest(stream, table, os.path.join(run, "checkpoint"))
    return spark.read.schema(schemas.RECORDS).parquet(table)


def emergency_arrivals_by_day_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Streaming on-time and late emergency counts per admission day."""
    run = root or new_run_dir(spark, "stream-arrivals")
    log = os.path.join(run, "updates")
    counts = records.emergency_arrivals(records.read_record_stream(spark, data_dir))
    records.run_update_log(counts, log, os.path.join(run, "checkpoint"))
    written = spark.read.schema("admission_date date, on_time bigint, late bigint, batch_id bigint").parquet(log)
    return records.latest_per_key(written, ["admission_date"])


def billing_reimport_merge(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream re-imported bills into the admission table; one row per billed patient id."""
    run = root or new_run_dir(spark, "stream-bills")
    log = os.path.join(run, "bill_log")
    billing.run_bill_merge(billing.read_billing_stream(spark, data_dir), log, os.path.join(run, "checkpoint"))
    admissions = model_store(spark, data_dir).model.admission
    merged = billing.apply_bills(admissions, billing.merged_bills(spark, log))
    merged.write.mode("overwrite").parquet(os.path.join(run, "admission"))
    table = spark.read.parquet(os.path.join(run, "admission"))
    return billing.bills_per_patient(table)


def incremental_admission_load(spark: SparkSession, data_dir: str, root: str | None = None, batches: int = 4) -> DataFrame:
    """Load the records in landed_at batches and return the admissions so far.

    A later call with the same ``root``, in any session, goes on after the last
    committed batch and also takes records that landed late.
    """
    raw = landed.read_admission_records(spark, landed.table_path(data_dir, "admission_records"))
    loader = incremental.IncrementalAdmissionLoader(spark, root or new_run_dir(spark, "incremental"))
    loader.run(raw, incremental.landed_at_boundaries(raw, batches))
    return loader.admissions_natural()
