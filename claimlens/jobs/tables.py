"""Jobs that build the cleaned layer and the aggregated tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.plans import costs, gold, history, peers, similarity
from claimlens.plans.layers import Layers
from claimlens.sources.storage import LastingTables, Workspace

ALL_TABLES = ("silver_service_lines", "provider_year", "provider_service_year", "specialty_year", "state_year",
              "procedure_year", "procedure_specialty_mix", "provider_benchmark", "provider_outlier")


def layers(spark: SparkSession, folder: str, **kwargs) -> Layers:
    return Layers.from_folder(spark, folder, **kwargs)


def silver_service_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned layer, written partitioned by year and returned as written."""
    return layers(spark, folder, materialize={"silver_service_lines"}).silver


def provider_year(spark: SparkSession, folder: str) -> DataFrame:
    """Provider-year table, written partitioned by year."""
    return layers(spark, folder).provider_year


def provider_service_year(spark: SparkSession, folder: str) -> DataFrame:
    return layers(spark, folder, materialize=set()).provider_service_year


def specialty_year(spark: SparkSession, folder: str) -> DataFrame:
    return layers(spark, folder).specialty_year


def state_year(spark: SparkSession, folder: str) -> DataFrame:
    return layers(spark, folder).state_year


def procedure_year(spark: SparkSession, folder: str) -> DataFrame:
    return layers(spark, folder, materialize=set()).procedure_year


def procedure_specialty_mix(spark: SparkSession, folder: str) -> DataFrame:
    return layers(spark, folder, materialize=set()).procedure_specialty_mix


def provider_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Same-specialty, same-year peer benchmark, written."""
    return layers(spark, folder).provider_benchmark


def provider_outlier(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged high-cost provider-years, written."""
    return layers(spark, folder, materialize={"provider_year", "provider_benchmark", "provider_outlier"}
                  ).provider_outlier


def peer_cell_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every specialty and year peer cell, to show the cells left without statistics."""
    return peers.peer_cell_sizes(layers(spark, folder, materialize=set()).provider_year)


def peer_gate_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark with practice state, not specialty, as the peer key."""
    return layers(spark, folder, peer_key="provider_state").provider_benchmark


def mix_adjusted_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Each provider's yearly payments against the national price of the same services."""
    return costs.mix_adjusted_cost(layers(spark, folder, materialize=set()).silver)


def payment_growth_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Each procedure's yearly payment change by volume, price, and entry or exit."""
    return costs.payment_growth_drivers(layers(spark, folder, materialize={"procedure_totals"}).procedure_totals)


def geographic_cost_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Each state's cost against the nation, by payment rates and by utilization."""
    return costs.geographic_cost_drivers(layers(spark, folder, materialize=set()).silver)


def provider_attribute_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every provider's attributes with the years they were valid, written; ``attributes_in`` looks up one year."""
    past = history.attribute_history(layers(spark, folder, materialize=set()).provider_year)
    return Workspace.fresh(spark, "history").write(past, "provider_attribute_history")


def similar_practices(spark: SparkSession, folder: str) -> DataFrame:
    """The providers most like each one by procedure mix in the latest year, and its cost against theirs."""
    space = Workspace.fresh(spark, "similar")
    lines = space.write(layers(spark, folder, materialize=set()).latest_lines, "latest_lines")
    return similarity.similar_practices(lines, gold.provider_year(lines), space)


def table_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and sorted distinct years per table, as one union of one-row aggregates."""
    out = None
    for name, df in tables.items():
        t = df.agg(F.count(F.lit(1)).alias("row_count"),
                   F.sort_array(F.collect_set(F.col("source_year").cast("int"))).alias("years_loaded")
                   ).select(F.lit(name).alias("table_name"), "row_count", "years_loaded")
        out = t if out is None else out.unionByName(t)
    return out


def build_all(lay: Layers) -> dict[str, DataFrame]:
    """The cleaned layer and the eight aggregated tables by name, each written where the layer set says so."""
    return {name: lay.silver if name == "silver_service_lines" else getattr(lay, name) for name in ALL_TABLES}


def build_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the cleaned layer and the eight aggregated tables; report rows and years per table."""
    lay = layers(spark, folder, materialize=set(ALL_TABLES), workspace=LastingTables.lasting(spark, "tables", folder))
    return table_summary(build_all(lay))
