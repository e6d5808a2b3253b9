"""Star-schema, measure and report jobs, publishing and the end-to-end refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimlens.jobs import models as model_jobs
from claimlens.jobs.tables import ALL_TABLES
from claimlens.plans import measures as MS
from claimlens.plans import quality, reports
from claimlens.plans import star as S
from claimlens.plans.layers import Layers
from claimlens.plans.publish import StarTables, export_star, read_star, reconcile, require_passed
from claimlens.sources.storage import LastingTables, Workspace, passing_tables


def _star(spark: SparkSession, folder: str, with_models: bool = False) -> StarTables:
    lay = Layers.from_folder(spark, folder, materialize={"provider_year", "provider_benchmark", "procedure_year",
                                                                  "procedure_totals"})
    if not with_models:
        return StarTables(lay)
    run = model_jobs.model_run(spark, folder, lay=lay)
    return StarTables(lay, run.table("model_predictions"), run.table("model_metrics"))


def dim_year(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder).dim_year


def dim_specialty(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder).dim_specialty


def dim_geography(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder).dim_geography


def dim_provider(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder).dim_provider


def dim_hcpcs(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder).dim_hcpcs


def dim_place_of_service(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder).dim_place_of_service


def fact_provider_year(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder).fact_provider_year


def colocated_provider_facts(spark: SparkSession, folder: str) -> DataFrame:
    """The provider-year fact, joined without a shuffle from totals and benchmark stored in matching buckets.

    Worth its extra write where many reports join the two tables again.
    """
    lay = Layers.from_folder(spark, folder, materialize={"provider_year"})
    rows, grain = lay.provider_year, ["rendering_npi", "source_year"]
    store = Workspace.fresh(spark, "colocated")
    with passing_tables(spark):
        totals = store.write_bucketed(rows, "provider_year", grain)
        benchmark = store.write_bucketed(lay.provider_benchmark, "provider_benchmark", grain)
    return S.fact_provider_year(totals, benchmark)


def _fact(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder).fact_provider_year


def core_totals(spark: SparkSession, folder: str) -> DataFrame:
    return MS.core_totals(_star(spark, folder).layers.provider_year)


def core_ratios(spark: SparkSession, folder: str) -> DataFrame:
    return MS.core_ratios(_star(spark, folder).layers.provider_year)


def calendar_yoy(spark: SparkSession, folder: str) -> DataFrame:
    return MS.calendar_yoy(_star(spark, folder).layers.provider_year)


def benchmark_measures(spark: SparkSession, folder: str) -> DataFrame:
    return MS.benchmark_measures(_fact(spark, folder))


def outlier_measures(spark: SparkSession, folder: str) -> DataFrame:
    return MS.outlier_measures(_fact(spark, folder))


def specialty_measures(spark: SparkSession, folder: str) -> DataFrame:
    return MS.specialty_measures(_star(spark, folder).layers.specialty_totals)


def state_measures(spark: SparkSession, folder: str) -> DataFrame:
    return MS.state_measures(_star(spark, folder).layers.state_year)


def procedure_measures(spark: SparkSession, folder: str) -> DataFrame:
    return MS.procedure_measures(_star(spark, folder).layers.procedure_totals)


def service_line_measures(spark: SparkSession, folder: str) -> DataFrame:
    return MS.service_line_measures(_star(spark, folder).layers.provider_service_year)


def procedure_mix_measures(spark: SparkSession, folder: str) -> DataFrame:
    return MS.procedure_mix_measures(_star(spark, folder).layers.procedure_specialty_mix)


def prediction_measures(spark: SparkSession, folder: str) -> DataFrame:
    return MS.prediction_measures(model_jobs.model_run(spark, folder).table("model_predictions"))


def model_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return MS.model_scorecard(model_jobs.model_run(spark, folder).table("model_metrics"))


def payment_trend(spark: SparkSession, folder: str) -> DataFrame:
    lay = _star(spark, folder).layers
    return reports.payment_trend(lay.provider_year, lay.specialty_totals, lay.state_year, lay.procedure_totals)


def top_specialties(spark: SparkSession, folder: str, year: int | None = None, k: int = 15) -> DataFrame:
    return reports.top_specialties(_star(spark, folder).layers.provider_year, year, k)


def top_states(spark: SparkSession, folder: str, year: int | None = None, k: int = 15) -> DataFrame:
    return reports.top_states(_star(spark, folder).layers.provider_year, year, k)


def top_procedures(spark: SparkSession, folder: str, k: int = 15) -> DataFrame:
    st = _star(spark, folder)
    return reports.top_procedures(st.layers.procedure_totals, st.dim_hcpcs, k)


def provider_procedure_mix(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    st = _star(spark, folder)
    return reports.provider_procedure_mix(st.layers.provider_service_year, st.dim_hcpcs, k)


def provider_detail(spark: SparkSession, folder: str) -> DataFrame:
    st = _star(spark, folder)
    return reports.provider_detail(st.fact_provider_year, st.dim_provider)


def peer_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return reports.peer_comparison(_fact(spark, folder))


def provider_trajectory(spark: SparkSession, folder: str) -> DataFrame:
    """Payment, peer rank and run of high-cost years of every provider, year by year."""
    return reports.provider_trajectory(_fact(spark, folder))


def outlier_explorer(spark: SparkSession, folder: str) -> DataFrame:
    st = _star(spark, folder)
    return reports.outlier_explorer(st.layers.provider_outlier, st.dim_provider)


def specialty_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return reports.specialty_ranking(_star(spark, folder).layers.specialty_year)


def state_detail(spark: SparkSession, folder: str) -> DataFrame:
    lay = _star(spark, folder).layers
    return reports.state_detail(lay.state_year, lay.regions)


def procedure_detail(spark: SparkSession, folder: str) -> DataFrame:
    st = _star(spark, folder)
    return reports.procedure_detail(st.layers.procedure_totals, st.dim_hcpcs)


def procedure_by_state(spark: SparkSession, folder: str) -> DataFrame:
    st = _star(spark, folder)
    return reports.procedure_by_state(st.layers.provider_service_year, st.dim_provider, st.layers.regions)


def prediction_detail(spark: SparkSession, folder: str) -> DataFrame:
    st = _star(spark, folder)
    return reports.prediction_detail(model_jobs.model_run(spark, folder, lay=st.layers).table("model_predictions"),
                                     st.dim_provider)


def payment_histogram(spark: SparkSession, folder: str, year: int | None = None, bins: int = 60) -> DataFrame:
    return quality.payment_histogram(_star(spark, folder).layers.provider_year, year, bins)


def rank_histogram(spark: SparkSession, folder: str, bins: int = 50) -> DataFrame:
    return quality.rank_histogram(_star(spark, folder).layers.provider_benchmark, bins)


def robust_z_histogram(spark: SparkSession, folder: str, bins: int = 80) -> DataFrame:
    return quality.robust_z_histogram(_star(spark, folder).layers.provider_benchmark, bins)


def benchmark_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return quality.benchmark_coverage(_star(spark, folder).layers.provider_benchmark)


def specialty_box_stats(spark: SparkSession, folder: str, year: int | None = None, k: int = 10) -> DataFrame:
    lay = _star(spark, folder).layers
    return quality.specialty_box_stats(lay.provider_year, lay.specialty_totals, year, k)


def method_agreement(spark: SparkSession, folder: str) -> DataFrame:
    return quality.method_agreement(_star(spark, folder).layers.provider_outlier)


def geography_rollup(spark: SparkSession, folder: str) -> DataFrame:
    lay = _star(spark, folder).layers
    return S.geography_rollup(lay.state_year, lay.regions)


def star_slice(spark: SparkSession, folder: str, fact: str = "fact_provider_year",
               measures: list[str] | None = None, by: list[str] | None = None,
               filters: dict[str, list] | None = None) -> DataFrame:
    """Slice a star table by dimension attributes.

    The provider fact shows payments by region and year by default; any other
    table shows all its measures, by year where it has one.
    """
    st = _star(spark, folder, with_models=fact in ("fact_model_predictions", "dim_model_metrics"))
    catalogue = MS.measure_catalogue()[fact]
    if fact == "fact_provider_year":
        names = measures or ["Total Medicare Payments", "Provider Count", "Payment per Beneficiary",
                             "High-Cost Provider Count"]
        by = by or ["dim_geography.census_region", "dim_year.year"]
    else:
        names = measures or list(catalogue)
        by = by or (["dim_year.year"] if fact in S.RELATIONSHIPS["dim_year"][1] else [])
    return S.star_slice(st, fact, {n: catalogue[n] for n in names}, by, filters)


def _published(spark: SparkSession, folder: str, ws: LastingTables):
    lay = Layers.from_folder(spark, folder, workspace=ws,
                                    materialize={"silver_service_lines", "provider_year", "provider_benchmark",
                                                 "provider_outlier"})
    run = model_jobs.find_model_run(spark, folder)
    st = StarTables(lay, run.table("model_predictions") if run else None,
                    run.table("model_metrics") if run else None)
    export_star(st, ws)
    published = read_star(ws, list(st.tables()))
    return lay, published, ws.read("star_export_report")


def star_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write every dimension and fact (model tables only if a model run exists); report row counts."""
    ws = LastingTables.lasting(spark, "published", folder)
    return _published(spark, folder, ws)[2]


def reconcile_export(spark: SparkSession, folder: str) -> DataFrame:
    """Publish, compare published tables with their sources, write the report, fail on any mismatch."""
    ws = LastingTables.lasting(spark, "published", folder)
    lay, published, _ = _published(spark, folder, ws)
    report = ws.write(reconcile(lay, published), "reconciliation_report")
    return require_passed(report)


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Raw load, layer rebuild, model run, star publish and reconciliation, each replacing its outputs."""
    from claimlens.jobs.ingest import bronze_load

    ws = LastingTables.lasting(spark, "tables", folder)
    source = Layers.from_folder(spark, folder)
    lay = Layers(spark, source.landing, source.catalog, source.regions, workspace=ws,
                 raw=bronze_load(spark, folder), materialize=set(ALL_TABLES))
    run = model_jobs.new_model_run(spark, folder, lay)
    st = StarTables(lay, run.table("model_predictions"), run.table("model_metrics"))
    export_star(st, ws)
    published = read_star(ws, list(st.tables()))
    report = ws.write(reconcile(lay, published), "reconciliation_report")
    return require_passed(report)
