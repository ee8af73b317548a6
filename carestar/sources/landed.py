"""Readers for the landed inputs and the typed record table.

Every reader declares its schema. Parquet and CSV are supported; CSV needs a
header row with the declared column names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar import schemas
from carestar.session import is_folder, materialize, new_run_dir

DATE_FORMAT = "yyyy-MM-dd"
_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _read(spark: SparkSession, path: str, schema, fmt: str) -> DataFrame:
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "csv":
        return reader.option("header", True).option("enforceSchema", False).option("mode", "FAILFAST").csv(path)
    raise ValueError(f"unsupported format: {fmt}")


def table_path(data_dir: str, table: str) -> str:
    """Path of a named Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{table}.parquet")


def read_table_stream(
    spark: SparkSession, data_dir: str, table: str, schema, files_per_batch: int | None = None
) -> DataFrame:
    """A table of a data folder as an unbounded stream of its files.

    Streams ``<table>.parquet`` if that is a folder of part files, else every
    file of ``data_dir`` whose name starts with the table's. All files present
    make one batch unless ``files_per_batch`` limits it.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(data_dir, table)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}*.parquet").parquet(data_dir)


def read_admission_records(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Landed admission records exactly as delivered, repeats included."""
    return _read(spark, path, schemas.ADMISSION_RECORDS, fmt)


def read_billing_reimport(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Re-imported bills, staged with ``decimal(38,18)`` so no cents are lost."""
    return _read(spark, path, schemas.BILLING_REIMPORT, fmt)


def read_payer_registry(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return _read(spark, path, schemas.PAYER_REGISTRY, fmt)


def strict_date(column: str, fmt: str = DATE_FORMAT) -> Column:
    """Parse ``yyyy-MM-dd`` text; null stays null, anything unparsable fails the job.

    The failure is raised inside the task with ``raise_error``, so it does not
    depend on the session's ANSI setting.
    """
    raw = F.col(column)
    parsed = F.try_to_date(raw, fmt)
    bad = raw.isNotNull() & (parsed.isNull() | ~raw.rlike(_DATE_SHAPE))
    message = F.concat(F.lit(f"unparsable date in {column}: "), raw)
    return F.when(bad, F.raise_error(message).cast("date")).otherwise(parsed)


def split_repeats(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows whose record_id comes once, rows whose record_id comes several times).

    Only ids are shuffled to tell them apart. The repeated ones are written and
    read back, so Spark knows how few they are and needn't shuffle the rows to join them.
    """
    ids = raw.groupBy(F.col("record_id").alias("_id")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_id")
    repeated = materialize(ids, new_run_dir(raw.sparkSession, "repeated"))
    same = F.col("record_id").eqNullSafe(F.col("_id"))
    return raw.join(repeated, same, "left_anti"), raw.join(repeated, same, "left_semi")


def collapse_repeats(raw: DataFrame) -> DataFrame:
    """One row per record_id.

    Rows sharing a record_id are whole-row copies, so any one may stand for
    the group. Few are repeated, and only those are shuffled whole.
    """
    once, repeated = split_repeats(raw)
    return once.unionByName(repeated.dropDuplicates(["record_id"]))


def type_records(raw: DataFrame) -> DataFrame:
    """Project landed rows onto the typed record schema (dates parsed strictly)."""
    return raw.select(
        "record_id",
        "landed_at",
        "name",
        "age",
        "gender",
        "blood_type",
        "medical_condition",
        strict_date("date_of_admission").alias("admission_date"),
        "doctor",
        "hospital",
        "insurance_provider",
        "billing_amount",
        "room_number",
        "admission_type",
        strict_date("discharge_date").alias("discharge_date"),
        "medication",
        "test_results",
    )


def ingest_records(raw: DataFrame) -> DataFrame:
    """Typed record table: repeats collapsed, text kept as delivered."""
    return type_records(collapse_repeats(raw))


def distinct_raw_records(raw: DataFrame) -> DataFrame:
    """Landed rows, one per record_id, still in the landed (text date) form."""
    return collapse_repeats(raw)


def as_delivered(records: DataFrame) -> DataFrame:
    """Typed records in the landed form again; strict parsing leaves one text for each date."""
    texts = {"date_of_admission": "admission_date", "discharge_date": "discharge_date"}
    return records.select(
        *[F.col(texts.get(f.name, f.name)).cast(f.dataType).alias(f.name) for f in schemas.ADMISSION_RECORDS.fields]
    )
