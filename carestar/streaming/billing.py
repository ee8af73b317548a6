"""Merge re-imported bills into admissions as they arrive.

The largest amount per patient record wins, and ``max`` is commutative and
idempotent: each micro-batch writes its per-id maxima to its own folder, and
readers take the maximum over all folders. Arrival order, batching and
replays after a restart cannot change the result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar import schemas
from carestar.operators.cleaning import fact_bill
from carestar.operators.normalize import MODEL_CTES
from carestar.sources.landed import read_table_stream


def read_billing_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    return read_table_stream(spark, folder, "billing_reimport", schemas.BILLING_REIMPORT, files_per_batch)


def _write_batch_maxima(log_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        maxima = batch.where(F.col("id").isNotNull()).groupBy("id").agg(
            F.max("new_billing_amount").alias("clean_amount")
        )
        maxima.write.mode("overwrite").parquet(os.path.join(log_path, f"batch_id={batch_id}"))

    return write


def run_bill_merge(stream: DataFrame, log_path: str, checkpoint: str, available_now: bool = True) -> None:
    writer = stream.writeStream.foreachBatch(_write_batch_maxima(log_path)).option("checkpointLocation", checkpoint)
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    query.awaitTermination()


def merged_bills(spark: SparkSession, log_path: str) -> DataFrame:
    """(id, clean_amount): the largest amount per id over every merged batch."""
    log = spark.read.schema(
        "id bigint, clean_amount decimal(38,18), batch_id bigint"
    ).parquet(log_path)
    return log.groupBy("id").agg(F.max("clean_amount").alias("clean_amount"))


def apply_bills(admissions: DataFrame, bills: DataFrame) -> DataFrame:
    """Admissions with the merged bill of their patient id (null when none arrived)."""
    b = bills.withColumnRenamed("id", "patient_id")
    joined = admissions.drop("billing_amount").join(b, "patient_id", "left")
    return joined.withColumn("billing_amount", fact_bill(F.col("clean_amount"))).drop("clean_amount")


def bills_per_patient(billed: DataFrame) -> DataFrame:
    """One row per patient id: its admissions and the bill they all carry."""
    return billed.groupBy("patient_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("admissions"),
        F.max("billing_amount").cast(schemas.FACT_BILL_TYPE).alias("billing_amount"),
    )


# ------------------------------------------------------------ reference SQL
# The merged result stated over the whole re-import at once.

BILLING_REIMPORT_MERGE_SQL = MODEL_CTES + (
    "SELECT patient_id, count(*) AS admissions, max(billing_amount) AS billing_amount FROM billed GROUP BY 1"
)
