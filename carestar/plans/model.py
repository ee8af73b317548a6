"""The star-schema model: build, validate, write, refresh.

The model is built once per input and materialized as Parquet in the shared
scratch folder; every report reads those files (column-pruned) instead of
re-running the normalization.
"""

from __future__ import annotations

import os
import threading
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar import schemas
from carestar.operators import cleaning, normalize, visits
from carestar.operators.audits import unpivot_counts
from carestar.session import file_versions, materialize, new_run_dir
from carestar.sources import landed

MODEL_TABLES = ["hospital", "doctors", "insurance_provider", "patient", "admission"]


@dataclass
class StarModel:
    hospital: DataFrame
    doctors: DataFrame
    insurance_provider: DataFrame
    patient: DataFrame
    admission: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in MODEL_TABLES}

    def replace(self, **tables: DataFrame) -> "StarModel":
        merged = self.tables()
        merged.update(tables)
        return StarModel(**merged)


def conform(df: DataFrame, table: str) -> DataFrame:
    """Cast and order columns to the declared schema of a model table."""
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schemas.MODEL_SCHEMAS[table].fields])


def build_model(records: DataFrame, scratch: str | None = None, delivered: DataFrame | None = None) -> StarModel:
    """Normalize typed records into the five model tables, materialized under ``scratch``.

    ``delivered`` may hold the same records with repeated deliveries. Names and
    admissions are distinct anyway, so they are then taken from there and only
    patients need the records collapsed.
    """
    spark = records.sparkSession
    delivered = records if delivered is None else delivered
    scratch = scratch or new_run_dir(spark, "model")

    def keep(df: DataFrame, name: str) -> DataFrame:
        return materialize(conform(df, name), os.path.join(scratch, name))

    hospital = keep(normalize.build_hospital_dim(delivered), "hospital")
    doctors = keep(normalize.build_doctor_dim(delivered), "doctors")
    providers = keep(normalize.build_provider_dim(delivered), "insurance_provider")
    patient = keep(normalize.build_patient_dim(records), "patient")
    admission = keep(
        normalize.build_admission_fact(delivered, patient, hospital, doctors, providers), "admission"
    )
    return StarModel(hospital, doctors, providers, patient, admission)


# ---------------------------------------------------------------- validation

KEY_RULE_PREFIXES = ("pk:", "unique:", "fk:")

FOREIGN_KEYS = {
    "patient_id": "patient",
    "hospital_id": "hospital",
    "doctor_id": "doctors",
    "insurance_provider_id": "insurance_provider",
}
_UNIQUE_NAMES = {"hospital": "hospital_name", "insurance_provider": "provider_name"}
_NOT_NULL_NAMES = {
    "hospital": "hospital_name",
    "doctors": "doctor_name",
    "insurance_provider": "provider_name",
}


def _rows(table: str, rule: str, violations) -> DataFrame:
    return violations.select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.col("v").cast("bigint").alias("violations")
    )


def _shared_rows(df: DataFrame, column: str, count_null: bool) -> DataFrame:
    """Rows whose ``column`` value is shared by another row (or null, if ``count_null``)."""
    groups = df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    bad = F.col("n") > 1
    if count_null:
        bad = bad | F.col(column).isNull()
    else:
        bad = bad & F.col(column).isNotNull()
    return groups.agg(F.coalesce(F.sum(F.when(bad, F.col("n"))), F.lit(0)).alias("v"))


def validate_constraints(model: StarModel) -> DataFrame:
    """Violations per (table_name, rule): keys, unique and required names, references, lengths.

    Zero counts are included. A null foreign key is valid; lengths count
    characters.
    """
    tables = model.tables()
    parts: list[DataFrame] = []
    for name, df in tables.items():
        parts.append(_rows(name, "pk:id", _shared_rows(df, "id", count_null=True)))
    for name, column in _UNIQUE_NAMES.items():
        parts.append(_rows(name, f"unique:{column}", _shared_rows(tables[name], column, count_null=False)))
    for name, df in tables.items():
        checks = []
        if name in _NOT_NULL_NAMES:
            c = _NOT_NULL_NAMES[name]
            checks.append((f"not_null:{c}", F.col(c).isNull()))
        for c, limit in schemas.MAX_LENGTHS.get(name, {}).items():
            checks.append((f"max_len:{c}", F.length(c) > limit))
        if checks:
            counts = unpivot_counts(df, checks, "rule", "violations")
            parts.append(counts.select(F.lit(name).alias("table_name"), "rule", "violations"))
    admission = tables["admission"]
    for fk, target in FOREIGN_KEYS.items():
        used = admission.where(F.col(fk).isNotNull()).groupBy(fk).agg(F.count(F.lit(1)).alias("n"))
        dangling = used.join(tables[target].select(F.col("id").alias(fk)), fk, "left_anti")
        parts.append(_rows("admission", f"fk:{fk}", dangling.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("v"))))
    return reduce(DataFrame.unionByName, parts)


class ConstraintViolation(RuntimeError):
    pass


def assert_keys_valid(report: DataFrame) -> None:
    """Fail if any primary, unique or foreign key rule has a violation."""
    bad = report.where(
        reduce(lambda a, b: a | b, [F.col("rule").startswith(p) for p in KEY_RULE_PREFIXES])
        & (F.col("violations") > 0)
    ).collect()  # at most one row per rule: bounded
    if bad:
        detail = ", ".join(f"{r.table_name}.{r.rule}={r.violations}" for r in bad)
        raise ConstraintViolation(f"key violations: {detail}")


# ------------------------------------------------------------------- writing


def write_star_schema(model: StarModel, path: str, mode: str = "overwrite") -> StarModel:
    """Write the five typed tables under ``path`` and return them read back."""
    spark = model.admission.sparkSession
    out = {}
    for name, df in model.tables().items():
        target = os.path.join(path, name)
        conform(df, name).write.mode(mode).parquet(target)
        out[name] = spark.read.schema(schemas.MODEL_SCHEMAS[name]).parquet(target)
    return StarModel(**out)


def admissions_joined(model: StarModel) -> DataFrame:
    """Every admission joined through its ids to its names and its patient's attributes.

    Cheaper to join anew for the few columns of a report than to write out whole.
    """
    p = model.patient.select(
        F.col("id").alias("patient_id"), "patient_name", "age", "gender", "blood_type", "medical_condition"
    )
    # Names come last: rows that are shuffled to their patients hold ids instead.
    return normalize.admissions_with_names(
        model.admission.join(p, "patient_id"), model.hospital, model.doctors, model.insurance_provider
    )


# --------------------------------------------------------- per-input reuse


@dataclass
class ModelStore:
    """Lazily built, materialized tables for one input folder in one session."""

    spark: SparkSession
    data_dir: str
    scratch: str
    _cache: dict = field(default_factory=dict)
    _lock: threading.RLock = field(default_factory=threading.RLock)

    def _get(self, key: str, build):
        with self._lock:
            if key not in self._cache:
                self._cache[key] = build()
            return self._cache[key]

    @property
    def raw(self) -> DataFrame:
        return landed.read_admission_records(
            self.spark, landed.table_path(self.data_dir, "admission_records")
        )

    @property
    def billing(self) -> DataFrame:
        return landed.read_billing_reimport(self.spark, landed.table_path(self.data_dir, "billing_reimport"))

    @property
    def registry(self) -> DataFrame:
        return landed.read_payer_registry(self.spark, landed.table_path(self.data_dir, "payer_registry"))

    @property
    def records(self) -> DataFrame:
        """Typed records, one per record_id."""
        return self._get(
            "records",
            lambda: materialize(landed.ingest_records(self.raw), os.path.join(self.scratch, "records")),
        )

    @property
    def typed_records(self) -> DataFrame:
        """The same records for a query that reads few columns once: only these are moved, and nothing is written."""
        if "records" in self._cache:
            return self.records

        def build():
            # An unparsable date fails the query in whatever record it stands, used or not.
            landed.type_records(self.raw).agg(F.count("admission_date"), F.count("discharge_date")).collect()
            return landed.ingest_records(self.raw)

        return self._get("typed_records", build)

    @property
    def model(self) -> StarModel:
        def build():
            scratch = os.path.join(self.scratch, "model")
            if "records" in self._cache:
                return build_model(self.records, scratch)
            return build_model(self.typed_records, scratch, landed.type_records(self.raw))

        return self._get("model", build)

    @property
    def admissions(self) -> DataFrame:
        """Admissions with names and patient attributes; billing null."""
        return self._get("admissions", lambda: admissions_joined(self.model))

    @property
    def billed(self) -> DataFrame:
        """Admissions with names and patient attributes, bills backfilled from the re-import."""
        return self._get(
            "billed", lambda: cleaning.backfill_billing(self.admissions, cleaning.dedupe_billing_import(self.billing))
        )

    @property
    def person_visits(self) -> DataFrame:
        """Visits of real persons, with all record columns."""
        return self._get(
            "person_visits",
            lambda: materialize(visits.build_person_visit_fact(self.records), os.path.join(self.scratch, "person_visits")),
        )


_STORES: dict[tuple, ModelStore] = {}
_STORES_LOCK = threading.Lock()


def model_store(spark: SparkSession, data_dir: str) -> ModelStore:
    """The shared :class:`ModelStore` of this session for the tables that ``data_dir`` holds now.

    New, changed or removed files start a new store.
    """
    tables = ("admission_records", "billing_reimport", "payer_registry")
    files = tuple(file_versions(spark, landed.table_path(data_dir, t)) for t in tables)
    key = (spark.sparkContext.applicationId, data_dir, files)
    with _STORES_LOCK:
        if key not in _STORES:
            _STORES[key] = ModelStore(spark, data_dir, new_run_dir(spark, "store"))
        return _STORES[key]


# ------------------------------------------------------------ reference SQL
# DuckDB statements for the model-level checks over the landed tables.

_LENGTH_RULES = [
    ("patient", "patient_name", 255, "patient"),
    ("patient", "gender", 25, "patient"),
    ("patient", "blood_type", 10, "patient"),
    ("patient", "medical_condition", 255, "patient"),
    ("hospital", "hospital_name", 255, "hospital"),
    ("doctors", "doctor_name", 255, "doctors"),
    ("insurance_provider", "provider_name", 255, "insurance_provider"),
    ("admission", "admission_type", 55, "fact"),
    ("admission", "medication", 255, "fact"),
]

VALIDATE_CONSTRAINTS_SQL = normalize.MODEL_CTES + "\nUNION ALL ".join(
    [f"SELECT '{t}' AS table_name, 'pk:id' AS rule, CAST(0 AS BIGINT) AS violations" for t in MODEL_TABLES]
    + [
        "SELECT 'hospital', 'unique:hospital_name', CAST(0 AS BIGINT)",
        "SELECT 'insurance_provider', 'unique:provider_name', CAST(0 AS BIGINT)",
        "SELECT 'hospital', 'not_null:hospital_name', CAST(0 AS BIGINT)",
        "SELECT 'doctors', 'not_null:doctor_name', CAST(0 AS BIGINT)",
        "SELECT 'insurance_provider', 'not_null:provider_name', CAST(0 AS BIGINT)",
    ]
    + [f"SELECT 'admission', 'fk:{fk}', CAST(0 AS BIGINT)" for fk in FOREIGN_KEYS]
    + [
        f"SELECT '{t}', 'max_len:{c}', CAST(count(*) FILTER (WHERE length({c}) > {n}) AS BIGINT) FROM {src}"
        for t, c, n, src in _LENGTH_RULES
    ]
)

FULL_REFRESH_RUN_SQL = normalize.MODEL_CTES + """SELECT 'hospital' AS table_name, count(*) AS row_count FROM hospital
UNION ALL SELECT 'doctors', count(*) FROM doctors
UNION ALL SELECT 'insurance_provider', count(*) FROM insurance_provider
UNION ALL SELECT 'patient', count(*) FROM patient
UNION ALL SELECT 'admission', count(*) FROM fact"""
