"""Published versions of the star schema: the tables that reports and later sessions read.

A version is a small file under ``_versions`` that names the folder of each
table. It is written last and never changed, so readers see whole versions
only, and earlier ones stay readable. Versions share the tables that didn't
change between them.
"""

from __future__ import annotations

import json
import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from carestar import schemas
from carestar.operators import normalize
from carestar.plans import model as model_plan
from carestar.plans.model import FOREIGN_KEYS, MODEL_TABLES, StarModel
from carestar.session import list_names, materialize, read_text, write_text_atomically

#: Record column and name column of the tables that hold names.
NAMES = {
    "hospital": ("hospital", "hospital_name"),
    "doctors": ("doctor", "doctor_name"),
    "insurance_provider": ("insurance_provider", "provider_name"),
}


@dataclass(frozen=True)
class ModelCatalogue:
    """The versions under ``root``, a folder that every reader can reach."""

    spark: SparkSession
    root: str

    def versions(self) -> list[int]:
        """Numbers of the published versions, oldest first."""
        names = list_names(self.spark, os.path.join(self.root, "_versions"))
        return sorted(int(n.removesuffix(".json")) for n in names if n.endswith(".json") and not n.startswith("."))

    def entry(self, version: int | None = None) -> dict | None:
        """What a version consists of; the newest unless one is named, None before the first."""
        known = self.versions()
        if version is None and not known:
            return None
        if version is not None and version not in known:
            raise KeyError(f"version {version} was never published under {self.root}")
        number = known[-1] if version is None else version
        return json.loads(read_text(self.spark, self._file(number)))

    def read(self, version: int | None = None) -> StarModel | None:
        """The tables of a version; the newest unless one is named, None before the first."""
        entry = self.entry(version)
        return entry and self._tables(entry["tables"])

    def commit(self, tables: dict[str, str], run: str | None = None) -> int:
        """Make a new version of the table folders ``tables`` (paths under the root) and return its number.

        ``run`` names the folder of the run that wrote it, if that holds more than the tables.
        """
        number = max(self.versions(), default=0) + 1
        write_text_atomically(self.spark, self._file(number), json.dumps({"tables": tables, "run": run}))
        return number

    def publish(self, changed: dict[str, DataFrame | str]) -> int:
        """Publish new contents of some tables, with the others as they are in the newest version.

        Contents are rows, or the path under the root of a folder that holds them.
        Fails and publishes nothing if a key of the new version is violated.
        """
        entry = self.entry()
        tables = dict(entry["tables"]) if entry else {}
        for name, rows in changed.items():
            tables[name] = rows if isinstance(rows, str) else self._write(name, rows)
        missing = set(MODEL_TABLES) - set(tables)
        if missing:
            raise ValueError(f"the first version needs every table; missing: {', '.join(sorted(missing))}")
        model_plan.assert_keys_valid(model_plan.validate_constraints(self._tables(tables)))
        return self.commit(tables)

    def reset(self, table: str) -> int:
        """Publish a version in which ``table``, and every table that refers to it, is empty."""
        now = self._newest()
        emptied = {table} | ({"admission"} if table in FOREIGN_KEYS.values() else set())
        return self.publish({name: rows.limit(0) for name, rows in now.tables().items() if name in emptied})

    def load(self, records: DataFrame, delivered: DataFrame | None = None) -> int:
        """Publish the newest version with all of ``records`` loaded.

        Names that a table lacks are added after its largest id; names and ids
        that it has stay. Patients and admissions are rebuilt from the records.
        ``delivered`` may hold the same records with repeated deliveries, see
        :func:`carestar.plans.model.build_model`.
        """
        now, changed = self._newest(), {}
        delivered = records if delivered is None else delivered
        for table, (source, name) in NAMES.items():
            added = normalize.new_names(getattr(now, table), delivered, source, name)
            if not added.isEmpty():
                changed[table] = self._write(table, getattr(now, table).unionByName(added))
        changed["patient"] = self._write("patient", normalize.build_patient_dim(records))
        new = now.replace(**{name: self._table(name, folder) for name, folder in changed.items()})
        admission = normalize.build_admission_fact(delivered, new.patient, new.hospital, new.doctors, new.insurance_provider)
        return self.publish(changed | {"admission": admission})

    def _newest(self) -> StarModel:
        now = self.read()
        if now is None:
            raise LookupError(f"nothing is published under {self.root} yet")
        return now

    def _file(self, version: int) -> str:
        return os.path.join(self.root, "_versions", f"{version:010d}.json")

    def _tables(self, folders: dict[str, str]) -> StarModel:
        return StarModel(**{name: self._table(name, folders[name]) for name in MODEL_TABLES})

    def _table(self, name: str, folder: str) -> DataFrame:
        return self.spark.read.schema(schemas.MODEL_SCHEMAS[name]).parquet(os.path.join(self.root, folder))

    def _write(self, name: str, rows: DataFrame) -> str:
        """Write rows of a table to a new folder and return its path under the root."""
        folder = f"tables/{name}/{uuid.uuid4().hex[:12]}"
        materialize(model_plan.conform(rows, name), os.path.join(self.root, folder))
        return folder


class PublishedStore:
    """The newest version of a catalogue, as the tables that reports ask for."""

    def __init__(self, catalogue: ModelCatalogue):
        self.model = catalogue.read()
        self.admissions = self.billed = model_plan.admissions_joined(self.model)

    def __getattr__(self, name: str) -> DataFrame:
        raise LookupError(f"a published model has no {name.replace('_', ' ')}; run this over the landed tables")


def published_store(spark: SparkSession, folder: str) -> PublishedStore | None:
    """The tables published under ``folder``, or None if it is no catalogue."""
    catalogue = ModelCatalogue(spark, folder)
    return PublishedStore(catalogue) if catalogue.versions() else None
