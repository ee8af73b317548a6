"""Published runs, standard codes and tests of significance."""

import tempfile

import pytest

from carestar import jobs
from carestar.operators import cleaning
from carestar.plans.catalogue import ModelCatalogue
from carestar.plans.model import ConstraintViolation, model_store


def test_a_run_replaces_the_one_before_unless_keys_are_broken(spark, small_dir, monkeypatch):
    root = tempfile.mkdtemp(prefix="published-")
    catalogue = ModelCatalogue(spark, root)
    assert catalogue.read() is None
    counts = {r.table_name: r.row_count for r in jobs.full_refresh_run(spark, small_dir, root).collect()}
    first = catalogue.entry()
    assert {name: t.count() for name, t in catalogue.read().tables().items()} == counts
    monkeypatch.setattr(cleaning, "clean_patient_names", lambda patient: patient.union(patient))
    with pytest.raises(ConstraintViolation, match="patient.pk:id"):
        jobs.full_refresh_run(spark, small_dir, root)
    assert catalogue.entry() == first and catalogue.versions() == [1]


def test_significance_of_nothing_is_null(spark, small_dir):
    from carestar.operators.significance import emergency_rate_significance

    for row in emergency_rate_significance(model_store(spark, small_dir).records.limit(0)).collect():
        assert (row.records, row.groups, row.chi_square, row.p_value) == (0, 0, None, None)
