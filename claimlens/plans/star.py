"""Star schema: dimensions and facts for dashboards, and a generic slicer.

Dimensions are keyed on natural keys.  ``star_slice`` filters a fact through
its related dimensions (semi joins, so a filter never multiplies rows),
labels it with dimension attributes (left joins, so unmatched keys stay in
the totals as a NULL member) and evaluates named measures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.plans.peers import flag_columns


def _latest_known(history: Column, col: str) -> Column:
    """From a group's (source_year, ...) history, ``col`` of the latest year in which it is non-null."""
    known = F.filter(history, lambda h: h[col].isNotNull())
    return F.array_max(F.transform(known, lambda h: F.struct(h["source_year"].alias("y"), h[col].alias("v"))))["v"]


def _latest_attributes(df: DataFrame, key: str, cols: dict[str, str]) -> DataFrame:
    """Per key, each column's latest non-null value (output name -> input column).

    Rows are unique per (key, year), so a key's history holds at most one
    entry per year; collecting it is a bounded, hash-based aggregate, where
    ``max_by`` on text would force a sort-based one.
    """
    hist = df.groupBy(key).agg(
        F.collect_list(F.struct("source_year", *set(cols.values()))).alias("_h"),
        F.min("source_year").alias("first_observed_year"),
        F.max("source_year").alias("last_observed_year"))
    return hist.select(key, *[_latest_known(F.col("_h"), c).alias(name) for name, c in cols.items()],
                       "first_observed_year", "last_observed_year")


def dim_year(py: DataFrame) -> DataFrame:
    return (py.select(F.col("source_year").alias("year")).distinct()
            .select("year", F.col("year").cast("string").alias("year_label")))


def dim_specialty(py: DataFrame) -> DataFrame:
    return (py.filter(F.col("provider_specialty").isNotNull())
            .select(F.col("provider_specialty").alias("specialty")).distinct())


def dim_geography(py: DataFrame, regions: DataFrame) -> DataFrame:
    """Lookup rows for states seen in provider-years; unknown codes get no row."""
    seen = py.filter(F.col("provider_state").isNotNull()).select(
        F.col("provider_state").alias("state_code")).distinct()
    return (regions.join(seen, "state_code", "left_semi")
            .select(F.col("state_code").alias("state"), "state_name", "census_region", "census_division"))


PROVIDER_ATTRIBUTES = ("provider_name", "provider_entity_type", "provider_specialty", "provider_state",
                       "provider_zip5", "provider_ruca_code", "provider_ruca_desc")


def dim_provider(py: DataFrame) -> DataFrame:
    """Per provider: each attribute from its latest year with a value; first and last year."""
    cols = {c: c for c in PROVIDER_ATTRIBUTES}
    cols["is_medicare_participating_latest"] = "is_medicare_participating"
    return _latest_attributes(py, "rendering_npi", cols)


def dim_hcpcs(procedure_year: DataFrame) -> DataFrame:
    """Per procedure code: latest non-null description and drug flag."""
    cols = {"hcpcs_description": "hcpcs_description", "is_drug_code": "is_drug_code"}
    return _latest_attributes(procedure_year, "hcpcs_code", cols).drop("first_observed_year",
                                                                       "last_observed_year")


def dim_place_of_service(service_lines: DataFrame) -> DataFrame:
    return (service_lines.filter(F.col("place_of_service").isNotNull())
            .select("place_of_service").distinct())


FACT_COLUMNS: tuple[str, ...] = (
    "rendering_npi", "source_year", "provider_specialty", "provider_state", "distinct_hcpcs_codes",
    "service_line_count", "provider_total_beneficiaries", "provider_total_services",
    "provider_total_medicare_payment", "provider_total_submitted_charge", "provider_total_allowed_amount",
    "payment_per_service", "services_per_beneficiary", "payment_per_beneficiary",
    "payment_to_allowed_ratio", "yoy_payment_change", "yoy_payment_pct_change", "yoy_services_change",
    "yoy_services_pct_change", "peer_group_size", "benchmark_reliable",
    "specialty_median_payment_per_beneficiary", "specialty_p90_payment_per_beneficiary",
    "percentile_rank_payment_per_beneficiary", "relative_cost_ratio_beneficiary",
    "robust_z_payment_per_beneficiary", "is_high_cost_outlier", "outlier_methods_triggered_count",
)


def fact_provider_year(py: DataFrame, bench: DataFrame) -> DataFrame:
    """Provider-year totals with benchmark and outlier status.

    Outlier status is a narrow projection of the benchmark row (the outlier
    table is its flagged subset), so one left join on the grain carries both.
    """
    keys = ["rendering_npi", "source_year"]
    f_pct, f_iqr, f_z = flag_columns()
    tripped = F.coalesce(F.col("benchmark_reliable") & (f_pct | f_iqr | f_z), F.lit(False))
    b = bench.select(*keys, "peer_group_size", "benchmark_reliable",
                     "specialty_median_payment_per_beneficiary", "specialty_p90_payment_per_beneficiary",
                     "percentile_rank_payment_per_beneficiary", "relative_cost_ratio_beneficiary",
                     "robust_z_payment_per_beneficiary", tripped.alias("_outlier"),
                     (f_pct.cast("int") + f_iqr.cast("int") + f_z.cast("int")).alias("_methods"))
    joined = py.join(b, keys, "left")
    return joined.select(
        *FACT_COLUMNS[:-2],
        F.coalesce(F.col("_outlier"), F.lit(False)).alias("is_high_cost_outlier"),
        F.coalesce(F.when(F.col("_outlier"), F.col("_methods")), F.lit(0)).alias("outlier_methods_triggered_count"),
    )


# Dimension -> (dimension key, {fact: fact key}) for the active relationships.
RELATIONSHIPS: dict[str, tuple[str, dict[str, str]]] = {
    "dim_year": ("year", {f: "source_year" for f in (
        "fact_provider_year", "fact_provider_service_year", "fact_specialty_year", "fact_state_year",
        "fact_procedure_year", "fact_procedure_specialty_mix", "fact_model_predictions")}),
    "dim_specialty": ("specialty", {f: "provider_specialty" for f in (
        "fact_provider_year", "fact_specialty_year", "fact_procedure_specialty_mix")}),
    "dim_geography": ("state", {f: "provider_state" for f in ("fact_provider_year", "fact_state_year")}),
    "dim_provider": ("rendering_npi", {f: "rendering_npi" for f in (
        "fact_provider_year", "fact_provider_service_year", "fact_model_predictions")}),
    "dim_hcpcs": ("hcpcs_code", {f: "hcpcs_code" for f in (
        "fact_provider_service_year", "fact_procedure_year", "fact_procedure_specialty_mix")}),
    "dim_place_of_service": ("place_of_service", {"fact_provider_service_year": "place_of_service"}),
}


def star_slice(star, fact: str, measures: dict[str, Column],
               by: list[str] | None = None, filters: dict[str, list] | None = None) -> DataFrame:
    """Filter and group a fact by dimension attributes, then evaluate measures.

    ``star`` maps table names to DataFrames (a dict, or anything indexable by name).

    ``by`` and ``filters`` name attributes as ``"dim_name.column"`` or a plain
    fact column.  A filter on a dimension unrelated to the fact leaves the fact
    unfiltered, as a dashboard slicer does.  Grouping by an attribute of an
    unrelated dimension is an error.
    """
    df = star[fact]
    for attr, values in (filters or {}).items():
        if "." not in attr:
            df = df.filter(F.col(attr).isin(values))
            continue
        dim, col = attr.split(".", 1)
        key, facts = RELATIONSHIPS[dim]
        if fact not in facts:
            continue
        keep = star[dim].filter(F.col(col).isin(values)).select(F.col(key).alias(facts[fact])).distinct()
        df = df.join(keep, facts[fact], "left_semi")
    group_cols = []
    for attr in by or []:
        if "." not in attr:
            group_cols.append(attr)
            continue
        dim, col = attr.split(".", 1)
        key, facts = RELATIONSHIPS[dim]
        if fact not in facts:
            raise ValueError(f"{dim} does not filter {fact}")
        label = star[dim].select(F.col(key).alias(facts[fact]), F.col(col).alias(attr.replace(".", "__")))
        df = df.join(label, facts[fact], "left")
        group_cols.append(attr.replace(".", "__"))
    agg = [m.alias(name) for name, m in measures.items()]
    return df.groupBy(*group_cols).agg(*agg) if group_cols else df.agg(*agg)


def geography_rollup(state_year: DataFrame, regions: DataFrame) -> DataFrame:
    """State payments summed up the region > division > state hierarchy, per year."""
    labelled = state_year.join(
        regions.withColumnRenamed("state_code", "provider_state"), "provider_state", "left")
    hierarchy = ["census_region", "census_division", "state_name"]
    sets = [hierarchy, hierarchy[:2], hierarchy[:1], []]
    grouped = labelled.groupingSets([["source_year", *s] for s in sets], "source_year", *hierarchy)
    out = grouped.agg(
        (F.grouping("census_region") + F.grouping("census_division") + F.grouping("state_name"))
        .cast("int").alias("level"),
        F.sum("state_total_medicare_payment").alias("total_payment"),
        F.sum("provider_count").alias("provider_count"),
    )
    return out.select("source_year", *hierarchy, "level", "total_payment", "provider_count")
