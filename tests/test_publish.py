"""Publishing the star schema, reconciling it, and the layer summary."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from claimlens.jobs.tables import table_summary
from claimlens.plans.layers import Layers
from claimlens.plans.publish import ReconciliationError, StarTables, export_star, read_star, reconcile, require_passed
from claimlens.sources.storage import Workspace


@pytest.fixture(scope="module")
def published(spark, data_dir):
    ws = Workspace.fresh(spark, "publish-test")
    lay = Layers.from_folder(spark, os.path.join(data_dir, "sf0.001"), workspace=ws)
    st = StarTables(lay)
    report = export_star(st, ws)
    return lay, st, read_star(ws, list(st.tables())), report


def test_export_counts_every_table(published):
    _, st, tables, report = published
    counts = {r["table_name"]: r["row_count"] for r in report.collect()}
    assert set(counts) == set(st.tables())
    for name, df in tables.items():
        assert counts[name] == df.count()


def test_reconciliation_passes_and_fails(published):
    lay, _, tables, _ = published
    report = reconcile(lay, tables)
    assert report.count() == 11
    assert require_passed(report).filter(~F.col("passed")).count() == 0
    broken = dict(tables, fact_provider_year=tables["fact_provider_year"].limit(1))
    with pytest.raises(ReconciliationError):
        require_passed(reconcile(lay, broken))


def test_layer_summary_years(published):
    lay = published[0]
    row = table_summary({"provider_year": lay.provider_year}).first()
    assert row["table_name"] == "provider_year" and row["row_count"] == lay.provider_year.count()
    assert row["years_loaded"] == sorted(row["years_loaded"]) and len(row["years_loaded"]) == 6
