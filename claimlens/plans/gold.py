"""Aggregated tables built from the cleaned layer.

Grains: provider-year, latest-year service lines, specialty-year, state-year,
procedure-year and the latest-year procedure-by-specialty mix.  Aggregations
use Spark's partial (map-side) aggregation, so a hot key is pre-reduced in
every task before the shuffle; medians use the exact, skew-safe order
statistics operator instead of a per-group buffer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.functions import safe_divide
from claimlens.operators.change import period_change, share_of_total
from claimlens.operators.joins import join_on_keys
from claimlens.operators.positions import exact_quantiles

PROVIDER_YEAR_COLUMNS: tuple[str, ...] = (
    "rendering_npi", "source_year", "provider_name", "provider_entity_type", "provider_specialty",
    "provider_state", "provider_zip5", "provider_ruca_code", "provider_ruca_desc",
    "is_medicare_participating", "distinct_hcpcs_codes", "service_line_count",
    "provider_total_beneficiaries", "provider_total_services", "provider_total_medicare_payment",
    "provider_total_submitted_charge", "provider_total_allowed_amount",
    "provider_avg_payment_per_service_line", "payment_per_service", "services_per_beneficiary",
    "payment_per_beneficiary", "payment_to_allowed_ratio", "n_near_suppression_lines",
    "yoy_payment_change", "yoy_payment_pct_change", "yoy_services_change", "yoy_services_pct_change",
)


def smallest_value(col: str) -> Column:
    """Smallest non-null value of a column that repeats within each group.

    Taken from the group's set of distinct values, which stays tiny because the
    value repeats.  Spark hashes these sets for a task's first groups and sorts
    the task's rows beyond ``spark.sql.objectHashAggregate.sortBased.fallbackThreshold``
    groups; ``min`` on text always sorts.
    """
    return F.array_min(F.collect_set(F.col(col)))


def provider_year(silver: DataFrame) -> DataFrame:
    """One row per (provider, year): attributes, totals, ratios and change.

    Attributes repeat on every line of a provider-year; the smallest non-null
    value is taken, which is deterministic whatever the line order.  Distinct
    codes are counted as the size of the provider-year's code set, which the
    code domain bounds, so the rollup needs one shuffle instead of the two of a
    distinct aggregate.  Change is against the provider's previous observed year.
    """
    c = F.col
    rolled = silver.groupBy("rendering_npi", "source_year").agg(
        smallest_value("provider_last_or_org_name").alias("provider_name"),
        smallest_value("provider_entity_type").alias("provider_entity_type"),
        smallest_value("provider_specialty").alias("provider_specialty"),
        smallest_value("provider_state").alias("provider_state"),
        smallest_value("provider_zip5").alias("provider_zip5"),
        F.min("provider_ruca_code").alias("provider_ruca_code"),
        smallest_value("provider_ruca_desc").alias("provider_ruca_desc"),
        F.min("is_medicare_participating").alias("is_medicare_participating"),
        F.size(F.collect_set("hcpcs_code")).cast("bigint").alias("distinct_hcpcs_codes"),
        F.count(F.lit(1)).alias("service_line_count"),
        F.sum(c("total_beneficiaries").cast("bigint")).alias("provider_total_beneficiaries"),
        F.sum(c("total_services").cast("bigint")).alias("provider_total_services"),
        F.sum("est_total_medicare_payment").alias("provider_total_medicare_payment"),
        F.sum(c("total_services") * c("avg_submitted_charge")).alias("provider_total_submitted_charge"),
        F.sum(c("total_services") * c("avg_medicare_allowed_amt")).alias("provider_total_allowed_amount"),
        F.avg("avg_medicare_payment_amt").alias("provider_avg_payment_per_service_line"),
        F.count_if(c("is_near_suppression_threshold")).alias("n_near_suppression_lines"),
    )
    return with_ratios_and_change(rolled)


def with_ratios_and_change(rolled: DataFrame) -> DataFrame:
    """Complete rolled-up provider-years by their ratios and the change from each provider's year before."""
    with_ratios = rolled.select(
        "*",
        safe_divide("provider_total_medicare_payment", "provider_total_services").alias("payment_per_service"),
        safe_divide("provider_total_services", "provider_total_beneficiaries").alias("services_per_beneficiary"),
        safe_divide("provider_total_medicare_payment", "provider_total_beneficiaries")
        .alias("payment_per_beneficiary"),
        safe_divide("provider_total_medicare_payment", "provider_total_allowed_amount")
        .alias("payment_to_allowed_ratio"),
    )
    changed = period_change(with_ratios, ["rendering_npi"], "source_year", {
        "provider_total_medicare_payment": ("yoy_payment_change", "yoy_payment_pct_change"),
        "provider_total_services": ("yoy_services_change", "yoy_services_pct_change"),
    })
    return changed.select(*PROVIDER_YEAR_COLUMNS)


SERVICE_LINE_COLUMNS: tuple[str, ...] = (
    "rendering_npi", "source_year", "hcpcs_code", "hcpcs_description", "is_drug_code",
    "place_of_service", "total_beneficiaries", "total_services", "total_bene_day_services",
    "avg_submitted_charge", "avg_medicare_allowed_amt", "avg_medicare_payment_amt",
    "avg_medicare_standardized_amt", "est_total_medicare_payment", "is_near_suppression_threshold",
)


def provider_service_year(latest_lines: DataFrame) -> DataFrame:
    """Every cleaned line of the single latest data year, repeats kept."""
    return latest_lines.select(*SERVICE_LINE_COLUMNS)


def _medians(df: DataFrame, keys: list[str], metrics: dict[str, str]) -> DataFrame:
    """Exact medians of several metrics per group, from one stacked sort."""
    stack = ", ".join(f"'{name}', `{col}`" for name, col in metrics.items())
    long = df.select(*keys, F.expr(f"stack({len(metrics)}, {stack}) as (_metric, _x)"))
    q = exact_quantiles(long, ["_metric", *keys], "_x", {"_median": 0.5})
    return q.groupBy(*keys).pivot("_metric", list(metrics)).agg(F.first("_median"))


def specialty_totals(py: DataFrame) -> DataFrame:
    """Per (specialty, year): providers, totals and the share of the year's spend, without medians."""
    keys = ["provider_specialty", "source_year"]
    totals = py.filter(F.col("provider_specialty").isNotNull()).groupBy(*keys).agg(
        F.count("rendering_npi").alias("provider_count"),  # one row per provider and year
        F.sum("provider_total_beneficiaries").alias("specialty_total_beneficiary_lines"),
        F.sum("provider_total_services").alias("specialty_total_services"),
        F.sum("provider_total_medicare_payment").alias("specialty_total_medicare_payment"),
        F.avg("payment_per_beneficiary").alias("specialty_avg_payment_per_beneficiary"),
    )
    return totals.withColumn("specialty_share_of_national_spend",
                             share_of_total("specialty_total_medicare_payment", ["source_year"]))


def specialty_year(py: DataFrame) -> DataFrame:
    """One row per (specialty, year) over provider-years with a specialty."""
    keys = ["provider_specialty", "source_year"]
    base = py.filter(F.col("provider_specialty").isNotNull())
    totals = specialty_totals(py)
    medians = _medians(base, keys, {
        "specialty_median_payment_per_beneficiary": "payment_per_beneficiary",
        "specialty_median_payment_per_service": "payment_per_service",
    })
    joined = join_on_keys(totals, medians, keys, "left")
    shaped = joined.select(
        *keys, "provider_count", "specialty_total_beneficiary_lines", "specialty_total_services",
        "specialty_total_medicare_payment", "specialty_avg_payment_per_beneficiary",
        "specialty_median_payment_per_beneficiary", "specialty_median_payment_per_service",
        safe_divide("specialty_total_medicare_payment", "provider_count").alias("payment_per_provider"),
        safe_divide("specialty_total_services", "provider_count").alias("services_per_provider"),
        "specialty_share_of_national_spend",
    )
    return period_change(shaped, ["provider_specialty"], "source_year", {
        "specialty_total_medicare_payment": ("yoy_payment_change", "yoy_payment_pct_change"),
    })


def state_year(py: DataFrame) -> DataFrame:
    """One row per (practice state, year); blank and NULL states are left out."""
    keys = ["provider_state", "source_year"]
    base = py.filter(F.col("provider_state").isNotNull() & (F.col("provider_state") != ""))
    totals = base.groupBy(*keys).agg(
        F.count("rendering_npi").alias("provider_count"),  # one row per provider and year
        F.sum("provider_total_beneficiaries").alias("state_total_beneficiary_lines"),
        F.sum("provider_total_services").alias("state_total_services"),
        F.sum("provider_total_medicare_payment").alias("state_total_medicare_payment"),
    )
    shaped = totals.select(
        *keys, "provider_count", "state_total_beneficiary_lines", "state_total_services",
        "state_total_medicare_payment",
        safe_divide("state_total_medicare_payment", "provider_count").alias("payment_per_provider"),
        safe_divide("state_total_medicare_payment", "state_total_beneficiary_lines")
        .alias("payment_per_beneficiary"),
        share_of_total("state_total_medicare_payment", ["source_year"]).alias("state_share_of_national_spend"),
    )
    return period_change(shaped, ["provider_state"], "source_year", {
        "state_total_medicare_payment": ("yoy_payment_change", "yoy_payment_pct_change"),
    })


def procedure_totals(silver: DataFrame) -> DataFrame:
    """Per (procedure code, year): texts, providers and totals, without the median and its sort."""
    return silver.groupBy("hcpcs_code", "source_year").agg(
        F.min("hcpcs_description").alias("hcpcs_description"),
        F.min("is_drug_code").alias("is_drug_code"),
        F.countDistinct("rendering_npi").alias("provider_count"),
        F.sum(F.col("total_services").cast("bigint")).alias("total_services"),
        F.sum(F.col("total_beneficiaries").cast("bigint")).alias("total_beneficiary_lines"),
        F.sum("est_total_medicare_payment").alias("total_medicare_payment"),
        F.avg("avg_medicare_payment_amt").alias("avg_payment_per_service"))


def procedure_year(silver: DataFrame) -> DataFrame:
    """One row per (procedure code, year) over all cleaned lines.

    The mean and median are unweighted over the lines' average payment.  One
    code can hold a large share of all lines; its median comes from counts per
    distinct payment, so neither texts nor repeated payments are sorted.
    """
    keys = ["hcpcs_code", "source_year"]
    medians = exact_quantiles(silver, keys, "avg_medicare_payment_amt", {"median_payment_per_service": 0.5})
    shaped = join_on_keys(procedure_totals(silver), medians, keys).select(
        "hcpcs_code", "hcpcs_description", "is_drug_code", "source_year", "provider_count",
        "total_services", "total_beneficiary_lines", "total_medicare_payment", "avg_payment_per_service",
        "median_payment_per_service")
    return period_change(shaped, ["hcpcs_code"], "source_year", {
        "total_medicare_payment": ("yoy_payment_change", "yoy_payment_pct_change"),
    })


def procedure_specialty_mix(latest_lines: DataFrame) -> DataFrame:
    """Latest-year lines per (procedure code, line-level specialty); NULL specialty kept."""
    return (latest_lines
            .groupBy("hcpcs_code", "provider_specialty")
            .agg(F.max("source_year").alias("source_year"),
                 F.countDistinct("rendering_npi").alias("provider_count"),
                 F.sum(F.col("total_services").cast("bigint")).alias("total_services"),
                 F.sum("est_total_medicare_payment").alias("total_medicare_payment")))
