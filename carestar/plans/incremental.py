"""Incremental loading of newly landed records into the star schema.

Batches are cut by landed_at; a record that arrives after its batch is taken
by the next one. Every table is append-only: batch ``n`` writes
its new rows to ``tables/<name>/batch=n`` (overwriting only that folder, so a
replay after a crash is harmless) and then commits ``_commits/<n>.json``
holding the high-water mark. Readers see only committed batches. A restart
resumes after the last commit, and existing ids never change.

Admissions of a batch are the pairs (visit, patient) of one identity that
did not exist before: those whose visit or patient is new. Over all batches
this is exactly the set a single build over all records gives. Earlier visits
are kept with ids instead of names, as every batch shuffles them.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carestar import schemas
from carestar.operators import normalize
from carestar.operators.normalize import MODEL_CTES
from carestar.session import list_names, materialize, new_run_dir, path_exists, read_text, write_text_atomically
from carestar.sources import landed

TABLES = {
    "hospital": schemas.HOSPITAL,
    "doctors": schemas.DOCTORS,
    "insurance_provider": schemas.INSURANCE_PROVIDER,
    "patient": schemas.PATIENT,
    "admission": schemas.ADMISSION,
}
_DIMS = [("hospital", "hospital", "hospital_name"), ("doctors", "doctor", "doctor_name"), ("insurance_provider", "insurance_provider", "provider_name")]
_VISIT_SCHEMA = (
    "name string, age int, gender string, hospital_id bigint, doctor_id bigint, insurance_provider_id bigint, "
    "admission_date date, admission_type string, room_num int, discharge_date date, medication string, test_result string"
)


@dataclass
class Commit:
    batch: int
    high_water: int | None  # landed_at in microseconds since the epoch


class IncrementalAdmissionLoader:
    """Append-only loader with a durable high-water mark under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.commits = os.path.join(root, "_commits")

    # ------------------------------------------------------------ state

    def last_commit(self) -> Commit:
        done = sorted(f for f in list_names(self.spark, self.commits) if f.endswith(".json") and not f.startswith("."))
        if not done:
            return Commit(-1, None)
        data = json.loads(read_text(self.spark, os.path.join(self.commits, done[-1])))
        return Commit(int(data["batch"]), data["high_water"])

    def _commit(self, commit: Commit) -> None:
        text = json.dumps({"batch": commit.batch, "high_water": commit.high_water})
        write_text_atomically(self.spark, os.path.join(self.commits, f"{commit.batch:010d}.json"), text)

    def _path(self, name: str, batch: int | None = None) -> str:
        base = os.path.join(self.root, "tables", name)
        return base if batch is None else os.path.join(base, f"batch={batch}")

    def table(self, name: str, schema) -> DataFrame:
        """Committed rows of a table (empty before the first commit)."""
        last = self.last_commit().batch
        if isinstance(schema, str):
            full = f"{schema}, batch int"
        else:
            full = T.StructType([*schema.fields, T.StructField("batch", T.IntegerType())])
        path = self._path(name)
        if last < 0 or not path_exists(self.spark, path):
            return self.spark.createDataFrame([], full).drop("batch")
        df = self.spark.read.schema(full).parquet(path)
        return df.where(F.col("batch") <= last).drop("batch")

    def _tables(self) -> dict[str, DataFrame]:
        out = {name: self.table(name, T.StructType(list(schema.fields))) for name, schema in TABLES.items()}
        out["keyed_visits"] = self.table("keyed_visits", _VISIT_SCHEMA)
        out["records"] = self.table("records", T.StructType(list(schemas.RECORDS.fields)))
        return out

    @staticmethod
    def _next_id(df: DataFrame) -> int:
        top = df.agg(F.max("id")).first()[0]  # one scalar
        return (int(top) if top is not None else 0) + 1

    # ------------------------------------------------------------ loading

    def unseen(self, raw: DataFrame, upper: int) -> DataFrame:
        """Landed rows up to ``upper`` whose record is not loaded yet, however early they landed.

        Rows beyond the high-water mark are new unless delivered again, the others are loaded unless they
        came late. Only ids are shuffled to find these exceptions, which are few.
        """
        landed_at, mark = F.unix_micros("landed_at"), self.last_commit().high_water
        due = raw.where(landed_at <= F.lit(upper))
        if mark is None:
            return due
        loaded = self.table("records", T.StructType(list(schemas.RECORDS.fields))).select("record_id")
        new, old = due.where(landed_at > F.lit(mark)), due.where(landed_at <= F.lit(mark))
        ids = lambda rows, how: materialize(
            rows.select("record_id").join(loaded, "record_id", how).distinct(), new_run_dir(self.spark, "exceptions")
        )
        again, late = ids(new, "left_semi"), ids(old, "left_anti")
        return new.join(again, "record_id", "left_anti").unionByName(old.join(late, "record_id", "left_semi"))

    def load_batch(self, raw: DataFrame, upper: int) -> Commit:
        """Load all records landed up to ``upper`` that no batch has loaded as the next one."""
        last = self.last_commit()
        n = last.batch + 1
        old = self._tables()
        self._write(landed.ingest_records(self.unseen(raw, upper)), "records", n)
        fresh = self.spark.read.schema(schemas.RECORDS).parquet(self._path("records", n))

        dims = {}
        for table, source, name_col in _DIMS:
            added = normalize.new_names(old[table], fresh, source, name_col)
            self._write(added, table, n)
            dims[table] = old[table].unionByName(added)

        new_patients = normalize.build_patient_dim(fresh)
        self._write(new_patients, "patient", n)

        keyed = lambda records: normalize.keyed_visits(records, dims["hospital"], dims["doctors"], dims["insurance_provider"])
        if n and old["keyed_visits"].isEmpty():  # earlier versions of this loader kept visits by name
            self._write(keyed(old["records"]), "keyed_visits", last.batch)
            old["keyed_visits"] = self.table("keyed_visits", _VISIT_SCHEMA)
        self._write(keyed(fresh), "keyed_visits", n)
        new_visits = self.spark.read.schema(_VISIT_SCHEMA).parquet(self._path("keyed_visits", n))
        pairs = new_pairs(old["keyed_visits"], new_visits, old["patient"], new_patients)
        admissions = normalize.number_admissions(pairs, start=self._next_id(old["admission"]))
        self._write(admissions, "admission", n)

        commit = Commit(n, max(upper, last.high_water or upper))
        self._commit(commit)
        return commit

    def _write(self, df: DataFrame, name: str, batch: int) -> None:
        df.write.mode("overwrite").parquet(self._path(name, batch))

    def run(self, raw: DataFrame, boundaries: list[int]) -> Commit:
        """Load every batch whose upper bound lies beyond the committed high-water mark, then records that came late."""
        commit = self.last_commit()
        for upper in boundaries:
            if commit.high_water is None or upper > commit.high_water:
                commit = self.load_batch(raw, upper)
        if boundaries and not self.unseen(raw, boundaries[-1]).isEmpty():
            commit = self.load_batch(raw, boundaries[-1])
        return commit

    def admissions_natural(self) -> DataFrame:
        t = self._tables()
        return normalize.admissions_with_names(
            t["admission"], t["hospital"], t["doctors"], t["insurance_provider"]
        ).select(*schemas.ADMISSION_NATURAL_KEY)


def new_pairs(old_visits: DataFrame, new_visits: DataFrame, old_patients: DataFrame, new_patients: DataFrame) -> DataFrame:
    """Pairs of a distinct visit and a patient of its identity, of which one at least is new.

    A visit that repeats an old one is not new.
    """
    def tagged(old: DataFrame, new: DataFrame, tag: str) -> DataFrame:
        return old.withColumn(tag, F.lit(False)).unionByName(new.withColumn(tag, F.lit(True)))

    visits = tagged(old_visits, new_visits, "_new").repartition(*normalize.IDENTITY)
    visits = visits.groupBy(*new_visits.columns).agg(F.bool_and("_new").alias("_new_visit"))
    patients = tagged(*map(normalize.identity_patients, (old_patients, new_patients)), "_new_patient")
    return visits.join(patients, normalize.IDENTITY).where("_new_visit OR _new_patient")


def landed_at_boundaries(raw: DataFrame, batches: int) -> list[int]:
    """Upper landed_at bounds (epoch microseconds) of ``batches`` roughly equal batches.

    Cut points come from an approximate quantile summary; the last bound is
    the largest landed_at, so every record falls in some batch. No records, no bounds.
    """
    micros = raw.select(F.unix_micros("landed_at").cast("double").alias("t"))
    cuts = micros.approxQuantile("t", [i / batches for i in range(1, batches)], 0.001) if batches > 1 else []
    top = raw.agg(F.max(F.unix_micros("landed_at"))).first()[0]
    return [] if top is None else sorted({int(c) for c in cuts if c < top} | {int(top)})


# The final admissions stated over all records at once.
INCREMENTAL_ADMISSION_LOAD_SQL = MODEL_CTES + "SELECT * FROM fact"
