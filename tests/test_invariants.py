"""Invariants over a real small folder: conservation, shares, subsets and filter reach."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from claimlens.plans import measures
from claimlens.plans import star as S
from claimlens.plans.layers import Layers
from claimlens.plans.publish import StarTables
from claimlens.sources.storage import Workspace


@pytest.fixture(scope="module")
def star(spark, data_dir):
    lay = Layers.from_folder(spark, os.path.join(data_dir, "sf0.01"), workspace=Workspace.fresh(spark, "inv"),
                             materialize={"provider_year", "provider_benchmark", "provider_outlier"})
    return StarTables(lay)


def _total(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_payment_is_conserved(star):
    lay = star.layers
    lines = _total(lay.silver, "est_total_medicare_payment")
    assert _total(lay.provider_year, "provider_total_medicare_payment") == pytest.approx(lines)
    assert _total(star.fact_provider_year, "provider_total_medicare_payment") == pytest.approx(lines)
    assert _total(lay.procedure_year, "total_medicare_payment") == pytest.approx(lines)


def test_shares_sum_to_one(star):
    for df, col in ((star.layers.specialty_year, "specialty_share_of_national_spend"),
                    (star.layers.state_year, "state_share_of_national_spend")):
        for r in df.groupBy("source_year").agg(F.sum(col).alias("s")).collect():
            assert r["s"] == pytest.approx(1.0)


def test_outliers_are_reliable_benchmark_rows(star):
    lay = star.layers
    out = lay.provider_outlier.select("rendering_npi", "source_year")
    reliable = lay.provider_benchmark.filter("benchmark_reliable").select("rendering_npi", "source_year")
    assert out.count() > 0 and out.exceptAll(reliable).count() == 0


def test_every_line_survives_cleaning(star):
    assert star.layers.silver.count() == star.layers.bronze.count()


def test_slicer_filter_reach(star):
    tables = star.tables()
    m = {"pay": F.sum("est_total_medicare_payment")}
    all_lines = S.star_slice(tables, "fact_provider_service_year", m).first()["pay"]
    # Geography is not related to service lines, so a state filter leaves them whole.
    sliced = S.star_slice(tables, "fact_provider_service_year", m, filters={"dim_geography.state": ["CA"]})
    assert sliced.first()["pay"] == pytest.approx(all_lines)
    pm = measures.provider_measures()
    ca = S.star_slice(tables, "fact_provider_year", {"p": pm["Total Medicare Payments"]},
                      filters={"dim_geography.state": ["CA"]}).first()["p"]
    direct = _total(star.fact_provider_year.filter(F.col("provider_state") == "CA"), "provider_total_medicare_payment")
    assert ca == pytest.approx(direct)


def test_region_rollup_adds_up(star):
    g = S.geography_rollup(star.layers.state_year, star.layers.regions)
    totals = {r["source_year"]: r["total_payment"] for r in g.filter("level = 3").collect()}
    states = {r["source_year"]: r["s"] for r in g.filter("level = 0").groupBy("source_year")
              .agg(F.sum("total_payment").alias("s")).collect()}
    assert totals.keys() == states.keys()
    for y in totals:
        assert totals[y] == pytest.approx(states[y])


def test_catalogue_measures_match_the_measure_tables(star):
    cat = measures.measure_catalogue()
    tables = star.tables()
    assert sum(len(m) for m in cat.values()) == 45  # plus the two calendar changes of calendar_yoy
    spec = S.star_slice(tables, "fact_specialty_year", cat["fact_specialty_year"], by=["provider_specialty"])
    direct = {r["provider_specialty"]: r for r in measures.specialty_measures(star.layers.specialty_year).collect()}
    for r in spec.collect():
        d = direct[r["provider_specialty"]]
        assert r["Specialty Total Payments"] == pytest.approx(d["specialty_total_payments"])
        assert r["Specialty Payment per Provider"] == pytest.approx(d["payment_per_provider"])
    proc = S.star_slice(tables, "fact_procedure_year", cat["fact_procedure_year"],
                        filters={"dim_year.year": [2023]}).first()
    assert proc["Procedure Total Payments"] == pytest.approx(
        _total(star.layers.procedure_year.filter(F.col("source_year") == 2023), "total_medicare_payment"))
