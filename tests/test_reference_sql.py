"""Each layer, measure and report plan against its reference SQL on the
adversarial test tables (nulls, repeated rows, repeated keys) and a regular
small folder."""

from __future__ import annotations

import os

import pytest

from claimlens.plans import costs, history, measures, peers, quality, reports
from claimlens.plans import reference_sql as R
from claimlens.plans import star as S
from claimlens.plans import modeling as M
from claimlens.plans.layers import Layers
from claimlens.plans.publish import StarTables
from claimlens.sources.manifest import file_manifest
from claimlens.plans.revisions import revision_diff
from claimlens.sources.storage import Workspace
from tests.compare import compare, duckdb_over

FOLDERS = ("odd", "sf0.001")

CASES = {
    "silver_service_lines": (lambda L, st: L.silver.drop("ingested_at"), R.SILVER_SERVICE_LINES_SQL),
    "bronze_load": (lambda L, st: L.bronze.drop("ingested_at"), R.BRONZE_LOAD_SQL),
    "provider_year": (lambda L, st: L.provider_year, R.PROVIDER_YEAR_SQL),
    "provider_service_year": (lambda L, st: L.provider_service_year, R.PROVIDER_SERVICE_YEAR_SQL),
    "specialty_year": (lambda L, st: L.specialty_year, R.SPECIALTY_YEAR_SQL),
    "state_year": (lambda L, st: L.state_year, R.STATE_YEAR_SQL),
    "procedure_year": (lambda L, st: L.procedure_year, R.PROCEDURE_YEAR_SQL),
    "procedure_specialty_mix": (lambda L, st: L.procedure_specialty_mix, R.PROCEDURE_SPECIALTY_MIX_SQL),
    "provider_benchmark": (lambda L, st: L.provider_benchmark, R.PROVIDER_BENCHMARK_SQL),
    "provider_outlier": (lambda L, st: L.provider_outlier, R.PROVIDER_OUTLIER_SQL),
    "grain_duplicates": (lambda L, st: quality.grain_duplicates(L.silver), R.GRAIN_DUPLICATES_SQL),
    "rows_by_year": (lambda L, st: quality.rows_by_year(L.bronze, L.silver), R.ROWS_BY_YEAR_SQL),
    "missingness": (lambda L, st: quality.missingness(L.silver), R.MISSINGNESS_SQL),
    "suppression_rate": (lambda L, st: quality.suppression_rate(L.silver), R.SUPPRESSION_RATE_SQL),
    "file_manifest": (lambda L, st: file_manifest(L.landing, L.catalog), R.FILE_MANIFEST_SQL),
    "core_totals": (lambda L, st: measures.core_totals(st.fact_provider_year), R.CORE_TOTALS_SQL),
    "core_ratios": (lambda L, st: measures.core_ratios(st.fact_provider_year), R.CORE_RATIOS_SQL),
    "calendar_yoy": (lambda L, st: measures.calendar_yoy(st.fact_provider_year), R.CALENDAR_YOY_SQL),
    "benchmark_measures": (lambda L, st: measures.benchmark_measures(st.fact_provider_year), R.BENCHMARK_MEASURES_SQL),
    "outlier_measures": (lambda L, st: measures.outlier_measures(st.fact_provider_year), R.OUTLIER_MEASURES_SQL),
    "specialty_measures": (lambda L, st: measures.specialty_measures(L.specialty_year), R.SPECIALTY_MEASURES_SQL),
    "state_measures": (lambda L, st: measures.state_measures(L.state_year), R.STATE_MEASURES_SQL),
    "procedure_measures": (lambda L, st: measures.procedure_measures(L.procedure_year), R.PROCEDURE_MEASURES_SQL),
    "service_line_measures": (lambda L, st: measures.service_line_measures(L.provider_service_year),
                              R.SERVICE_LINE_MEASURES_SQL),
    "procedure_mix_measures": (lambda L, st: measures.procedure_mix_measures(L.procedure_specialty_mix),
                               R.PROCEDURE_MIX_MEASURES_SQL),
    "payment_features": (lambda L, st: M.payment_features(L.provider_year, L.provider_benchmark),
                         R.PAYMENT_FEATURES_SQL),
    "high_cost_features": (lambda L, st: M.high_cost_features(L.provider_year, L.provider_benchmark),
                           R.HIGH_COST_FEATURES_SQL),
    "benchmark_coverage": (lambda L, st: quality.benchmark_coverage(L.provider_benchmark), R.BENCHMARK_COVERAGE_SQL),
    "method_agreement": (lambda L, st: quality.method_agreement(L.provider_outlier), R.METHOD_AGREEMENT_SQL),
    "payment_trend": (lambda L, st: reports.payment_trend(L.provider_year, L.specialty_year, L.state_year,
                                                          L.procedure_year), R.PAYMENT_TREND_SQL),
    "top_specialties": (lambda L, st: reports.top_specialties(L.provider_year), R.TOP_SPECIALTIES_SQL),
    "top_states": (lambda L, st: reports.top_states(L.provider_year), R.TOP_STATES_SQL),
    "top_procedures": (lambda L, st: reports.top_procedures(L.procedure_year, st.dim_hcpcs), R.TOP_PROCEDURES_SQL),
    "provider_procedure_mix": (lambda L, st: reports.provider_procedure_mix(L.provider_service_year, st.dim_hcpcs),
                               R.PROVIDER_PROCEDURE_MIX_SQL),
    "provider_detail": (lambda L, st: reports.provider_detail(st.fact_provider_year, st.dim_provider),
                        R.PROVIDER_DETAIL_SQL),
    "peer_comparison": (lambda L, st: reports.peer_comparison(st.fact_provider_year), R.PEER_COMPARISON_SQL),
    "outlier_explorer": (lambda L, st: reports.outlier_explorer(L.provider_outlier, st.dim_provider),
                         R.OUTLIER_EXPLORER_SQL),
    "specialty_ranking": (lambda L, st: reports.specialty_ranking(L.specialty_year), R.SPECIALTY_RANKING_SQL),
    "state_detail": (lambda L, st: reports.state_detail(L.state_year, L.regions), R.STATE_DETAIL_SQL),
    "procedure_detail": (lambda L, st: reports.procedure_detail(L.procedure_year, st.dim_hcpcs),
                         R.PROCEDURE_DETAIL_SQL),
    "procedure_by_state": (lambda L, st: reports.procedure_by_state(L.provider_service_year, st.dim_provider,
                                                                    L.regions), R.PROCEDURE_BY_STATE_SQL),
    "provider_trajectory": (lambda L, st: reports.provider_trajectory(st.fact_provider_year), R.PROVIDER_TRAJECTORY_SQL),
    "peer_cell_sizes": (lambda L, st: peers.peer_cell_sizes(L.provider_year), R.PEER_CELL_SIZES_SQL),
    "unparsed_values": (lambda L, st: quality.unparsed_values(L.bronze), R.UNPARSED_VALUES_SQL),
    "release_revision_diff": (lambda L, st: revision_diff(L.landing, "phys_svc_2021_rel1.csv", "phys_svc_2021_rel2.csv"),
                              R.RELEASE_REVISION_DIFF_SQL),
    "mix_adjusted_cost": (lambda L, st: costs.mix_adjusted_cost(L.silver), R.MIX_ADJUSTED_COST_SQL),
    "payment_growth_drivers": (lambda L, st: costs.payment_growth_drivers(L.procedure_totals), R.PAYMENT_GROWTH_DRIVERS_SQL),
    "geographic_cost_drivers": (lambda L, st: costs.geographic_cost_drivers(L.silver), R.GEOGRAPHIC_COST_DRIVERS_SQL),
    "provider_attribute_history": (lambda L, st: history.attribute_history(L.provider_year), R.PROVIDER_ATTRIBUTE_HISTORY_SQL),
    "dim_year": (lambda L, st: st.dim_year, R.DIM_YEAR_SQL),
    "dim_specialty": (lambda L, st: st.dim_specialty, R.DIM_SPECIALTY_SQL),
    "dim_geography": (lambda L, st: st.dim_geography, R.DIM_GEOGRAPHY_SQL),
    "dim_provider": (lambda L, st: st.dim_provider, R.DIM_PROVIDER_SQL),
    "dim_hcpcs": (lambda L, st: st.dim_hcpcs, R.DIM_HCPCS_SQL),
    "dim_place_of_service": (lambda L, st: st.dim_place_of_service, R.DIM_PLACE_OF_SERVICE_SQL),
    "fact_provider_year": (lambda L, st: st.fact_provider_year, R.FACT_PROVIDER_YEAR_SQL),
    "geography_rollup": (lambda L, st: S.geography_rollup(L.state_year, L.regions), R.GEOGRAPHY_ROLLUP_SQL),
    "payment_histogram": (lambda L, st: quality.payment_histogram(L.provider_year), R.PAYMENT_HISTOGRAM_SQL),
}

_BUILT: dict[str, tuple] = {}


def _layers(spark, data_dir, folder):
    if folder not in _BUILT:
        path = os.path.join(data_dir, folder)
        if not os.path.exists(path):
            path = os.path.join(os.path.dirname(data_dir.rstrip("/")), folder)
        lay = Layers.from_folder(spark, path, workspace=Workspace.fresh(spark, "test"),
                                 materialize={"silver_service_lines", "provider_year", "provider_benchmark",
                                              "provider_outlier", "procedure_year"})
        _BUILT[folder] = (lay, StarTables(lay), duckdb_over(path))
    return _BUILT[folder]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, folder, name):
    lay, st, con = _layers(spark, data_dir, folder)
    build, sql = CASES[name]
    df = build(lay, st)
    got = df.collect()
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    problems = compare(got, df.columns, res.fetchall(), cols)
    assert not problems, "\n".join(problems)
