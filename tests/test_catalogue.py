"""Published versions: shared, pinned, reset for every reader, and never broken."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from carestar import jobs
from carestar.plans.catalogue import ModelCatalogue
from carestar.plans.model import MODEL_TABLES, ConstraintViolation, build_model, model_store


@pytest.fixture(scope="module")
def published(spark, small_dir):
    root = tempfile.mkdtemp(prefix="versions-")
    counts = {(r.version, r.table_name): r.row_count for r in jobs.publish_model_versions(spark, small_dir, root).collect()}
    return root, counts


def test_a_load_a_reset_and_a_reload(spark, small_dir, published):
    root, counts = published
    fresh = {name: rows.count() for name, rows in model_store(spark, small_dir).model.tables().items()}
    assert {name: counts[3, name] for name in MODEL_TABLES} == fresh
    assert counts[2, "patient"] == counts[2, "admission"] == 0 < counts[1, "admission"]
    assert all(counts[1, name] == counts[2, name] > 0 for name in ("hospital", "doctors", "insurance_provider"))
    catalogue = ModelCatalogue(spark, root)
    assert catalogue.entry(1)["tables"]["hospital"] == catalogue.entry(2)["tables"]["hospital"]
    assert catalogue.read(1).patient.count() == counts[1, "patient"]
    before, after = (catalogue.read(v).hospital for v in (1, 3))
    assert before.exceptAll(after).isEmpty()  # names keep their ids
    with pytest.raises(KeyError, match="version 9"):
        catalogue.read(9)


def test_a_version_s_rows_are_written_once(published):
    assert len(os.listdir(os.path.join(published[0], "tables", "patient"))) == 2  # the reset and the load; the first version has its own folder


def test_reports_of_another_session_read_the_newest_version(spark, small_dir, published):
    other, root = spark.newSession(), tempfile.mkdtemp(prefix="versions-")
    catalogue = ModelCatalogue(spark, root)
    catalogue.publish(build_model(model_store(spark, small_dir).records).tables())
    assert jobs.payer_mix(other, root).collect() == jobs.payer_mix(spark, small_dir).collect()
    catalogue.reset("insurance_provider")
    assert catalogue.read().insurance_provider.isEmpty() and not catalogue.read().patient.isEmpty()
    assert jobs.payer_mix(other, root).count() == 0
    assert jobs.emergency_rate(other, root).first()[0] is None
    with pytest.raises(LookupError, match="landed tables"):
        jobs.late_arrival_report(other, root)


def test_a_broken_version_is_not_published(spark, small_dir, published):
    catalogue = ModelCatalogue(spark, published[0])
    newest = catalogue.versions()
    with pytest.raises(ConstraintViolation, match="fk:patient_id"):
        catalogue.publish({"patient": catalogue.read().patient.where(F.col("id") % 2 == 0)})
    assert catalogue.versions() == newest
    with pytest.raises(ValueError, match="missing: admission"):
        ModelCatalogue(spark, tempfile.mkdtemp()).publish({"hospital": catalogue.read().hospital})
