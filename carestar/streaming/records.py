"""Structured Streaming over landed admission records.

Sources are folders of Parquet files arriving over time. Progress lives in a
checkpoint folder, so a stopped query restarts where it left off: the file
sink and the ``foreachBatch`` writers below are idempotent per batch id.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar import schemas
from carestar.functions.columns import epoch_day_start_seconds, is_emergency
from carestar.operators.normalize import MODEL_CTES
from carestar.sources.landed import read_table_stream, type_records

SECONDS_PER_DAY = 86400


def read_record_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed records as an unbounded stream, with the declared schema."""
    return read_table_stream(spark, folder, "admission_records", schemas.ADMISSION_RECORDS, files_per_batch)


def first_deliveries(stream: DataFrame) -> DataFrame:
    """Drop repeated deliveries across the whole stream.

    Every record_id seen is kept in the state store, because a copy may land
    long after its first delivery; no watermark can bound that. On a large
    cluster use the RocksDB state store provider so the keys live off-heap.
    """
    return stream.dropDuplicates(["record_id"])


def run_record_ingest(stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> None:
    """Append typed, first-delivery records to a Parquet table (exactly once via the sink log)."""
    typed = type_records(first_deliveries(stream))
    writer = (
        typed.writeStream.format("parquet")
        .outputMode("append")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
    )
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    query.awaitTermination()


def emergency_arrivals(stream: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Running on-time and late emergency counts per admission day.

    A record is late when it lands more than ``late_after_days`` after 00:00
    UTC of its admission day. Late records are counted apart, never dropped.
    """
    # Copies of a record are equal, so only the ids of emergencies need remembering.
    typed = type_records(first_deliveries(stream.where(is_emergency()))).where(F.col("admission_date").isNotNull())
    limit_us = (epoch_day_start_seconds("admission_date") + F.lit(late_after_days * SECONDS_PER_DAY)) * F.lit(
        1_000_000
    )
    late = F.unix_micros("landed_at") > limit_us
    return typed.groupBy("admission_date").agg(
        F.sum(F.when(late, 0).otherwise(1)).cast("bigint").alias("on_time"),
        F.sum(F.when(late, 1).otherwise(0)).cast("bigint").alias("late"),
    )


def _batch_writer(log_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Overwriting the batch's own folder makes a replayed batch harmless.
        batch.write.mode("overwrite").parquet(os.path.join(log_path, f"batch_id={batch_id}"))

    return write


def run_update_log(updates: DataFrame, log_path: str, checkpoint: str, available_now: bool = True) -> None:
    """Write each micro-batch's updated rows to ``log_path/batch_id=N``."""
    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(_batch_writer(log_path))
        .option("checkpointLocation", checkpoint)
    )
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    query.awaitTermination()


def latest_per_key(log: DataFrame, keys: list[str], order: str = "batch_id") -> DataFrame:
    """For each key, the row written by the latest batch."""
    values = [c for c in log.columns if c not in (*keys, order)]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(order)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


# ------------------------------------------------------------ reference SQL
# The final tables these streams maintain, stated over the whole landed table.

ADMISSION_STREAM_INGEST_SQL = MODEL_CTES + "SELECT * FROM records"

EMERGENCY_ARRIVALS_BY_DAY_STREAM_SQL = MODEL_CTES + """SELECT admission_date,
  count(*) FILTER (WHERE epoch_us(landed_at) <= (date_diff('day', DATE '1970-01-01', admission_date) + 30) * 86400000000) AS on_time,
  count(*) FILTER (WHERE epoch_us(landed_at) > (date_diff('day', DATE '1970-01-01', admission_date) + 30) * 86400000000) AS late
FROM records WHERE admission_type = 'Emergency' AND admission_date IS NOT NULL GROUP BY 1"""
