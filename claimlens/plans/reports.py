"""Result sets behind the dashboard's charts and tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions import safe_divide
from claimlens.operators.joins import sized
from claimlens.operators.ranking import top_k, top_k_per_group


def year_or_latest(df: DataFrame, year: int | None) -> DataFrame:
    """Rows of ``year``, or of the table's largest year when ``year`` is None."""
    if year is not None:
        return df.filter(F.col("source_year") == F.lit(year))
    # A scalar subquery, so a year-partitioned table is pruned to one partition.
    return df.filter(F.col("source_year") == df.select(F.max("source_year")).scalar())


def payment_trend(py: DataFrame, specialty_year: DataFrame, state_year: DataFrame,
                  procedure_year: DataFrame) -> DataFrame:
    parts = [("provider", py, "provider_total_medicare_payment"),
             ("specialty", specialty_year, "specialty_total_medicare_payment"),
             ("state", state_year, "state_total_medicare_payment"),
             ("procedure", procedure_year, "total_medicare_payment")]
    out = None
    for name, df, col in parts:
        t = df.groupBy("source_year").agg(F.sum(col).alias("total_payment")).select(
            F.lit(name).alias("fact"), "source_year", "total_payment")
        out = t if out is None else out.unionByName(t)
    return out


def top_specialties(py: DataFrame, year: int | None = None, k: int = 15) -> DataFrame:
    t = (year_or_latest(py, year).filter(F.col("provider_specialty").isNotNull())
         .groupBy("provider_specialty").agg(F.sum("provider_total_medicare_payment").alias("total_payment")))
    return top_k(t, [F.col("total_payment").desc_nulls_last(), F.col("provider_specialty").asc()], k)


def top_states(py: DataFrame, year: int | None = None, k: int = 15) -> DataFrame:
    t = (year_or_latest(py, year).filter(F.col("provider_state").isNotNull())
         .groupBy("provider_state").agg(F.sum("provider_total_medicare_payment").alias("total_payment")))
    return top_k(t, [F.col("total_payment").desc_nulls_last(), F.col("provider_state").asc()], k)


def _with_latest_description(df: DataFrame, dim_hcpcs: DataFrame) -> DataFrame:
    d = sized(dim_hcpcs.select("hcpcs_code", F.col("hcpcs_description").alias("_desc")))
    return df.drop("hcpcs_description").join(d, "hcpcs_code", "left").withColumnRenamed(
        "_desc", "hcpcs_description")


def top_procedures(procedure_year: DataFrame, dim_hcpcs: DataFrame, k: int = 15) -> DataFrame:
    """Highest-paid descriptions; codes sharing a text merge under their latest text."""
    t = (_with_latest_description(procedure_year, dim_hcpcs).groupBy("hcpcs_description")
         .agg(F.sum("total_medicare_payment").alias("total_payment")))
    return top_k(t, [F.col("total_payment").desc_nulls_last(), F.col("hcpcs_description").asc_nulls_first()], k)


def provider_procedure_mix(service_lines: DataFrame, dim_hcpcs: DataFrame, k: int = 10) -> DataFrame:
    t = (_with_latest_description(service_lines, dim_hcpcs)
         .groupBy("rendering_npi", "hcpcs_description")
         .agg(F.sum("est_total_medicare_payment").alias("total_payment")))
    ranked = top_k_per_group(t, ["rendering_npi"], [F.col("total_payment").desc_nulls_last(),
                                                    F.col("hcpcs_description").asc_nulls_first()], k)
    return ranked.select("rendering_npi", "rank", "hcpcs_description", "total_payment")


def provider_detail(fact: DataFrame, dim_provider: DataFrame) -> DataFrame:
    names = dim_provider.select("rendering_npi", "provider_name")
    j = fact.join(names, "rendering_npi", "left")
    return j.select(
        "rendering_npi", "source_year", "provider_name", "provider_specialty", "provider_state",
        F.col("provider_total_medicare_payment").alias("total_payments"),
        F.col("provider_total_services").alias("total_services"),
        F.col("provider_total_beneficiaries").alias("total_beneficiary_lines"),
        safe_divide("provider_total_medicare_payment", "provider_total_services").alias("payment_per_service"),
        safe_divide("provider_total_medicare_payment", "provider_total_beneficiaries")
        .alias("payment_per_beneficiary"),
        F.col("percentile_rank_payment_per_beneficiary").alias("percentile_rank"),
        F.col("relative_cost_ratio_beneficiary").alias("relative_cost_ratio"),
    )


def peer_comparison(fact: DataFrame) -> DataFrame:
    return fact.groupBy("rendering_npi", "is_high_cost_outlier").agg(
        safe_divide(F.sum("provider_total_medicare_payment"), F.sum("provider_total_beneficiaries"))
        .alias("payment_per_beneficiary"),
        F.avg("percentile_rank_payment_per_beneficiary").alias("avg_percentile_rank"),
        F.avg("relative_cost_ratio_beneficiary").alias("avg_relative_cost_ratio"),
    )


def provider_trajectory(fact: DataFrame) -> DataFrame:
    """Each provider's payment and peer rank by year, with the length of the current run of high-cost years.

    Runs count observed years only; a provider has one row per year, so windows stay small.
    """
    years = Window.partitionBy("rendering_npi")
    so_far = years.orderBy("source_year").rowsBetween(Window.unboundedPreceding, 0)
    high = F.coalesce("is_high_cost_outlier", F.lit(False))
    counted = fact.select(
        "rendering_npi", "source_year", "provider_total_medicare_payment", "percentile_rank_payment_per_beneficiary",
        "is_high_cost_outlier", F.count(F.lit(1)).over(years).alias("observed_years"),
        F.count_if(high).over(years).alias("high_cost_years"), F.count_if(high).over(so_far).alias("_high_so_far"))
    before_run = F.max(F.when(~high, F.col("_high_so_far"))).over(so_far)
    return counted.withColumn("high_cost_run", F.col("_high_so_far") - F.coalesce(before_run, F.lit(0))).drop("_high_so_far")


def outlier_explorer(outlier: DataFrame, dim_provider: DataFrame) -> DataFrame:
    names = dim_provider.select("rendering_npi", "provider_name")
    j = outlier.join(names, "rendering_npi", "left")
    return j.select(
        "rendering_npi", "source_year", "provider_name", "provider_specialty", "provider_state",
        "payment_per_beneficiary", "specialty_median_payment_per_beneficiary",
        "relative_cost_ratio_beneficiary", "percentile_rank_payment_per_beneficiary",
        "robust_z_payment_per_beneficiary", "methods_triggered_count",
    ).orderBy(F.col("robust_z_payment_per_beneficiary").desc_nulls_last(),
              F.col("relative_cost_ratio_beneficiary").desc_nulls_last(),
              "rendering_npi", "source_year")


def specialty_ranking(specialty_year: DataFrame) -> DataFrame:
    return specialty_year.select(
        "provider_specialty", "source_year",
        F.col("specialty_total_medicare_payment").alias("total_payments"), "provider_count",
        F.col("specialty_total_services").alias("total_services"),
        F.col("specialty_total_beneficiary_lines").alias("total_beneficiary_lines"),
        F.col("specialty_share_of_national_spend").alias("share_of_national_spend"),
        "payment_per_provider",
        F.col("specialty_median_payment_per_service").alias("median_payment_per_service"),
    ).orderBy(F.col("total_payments").desc_nulls_last(), "provider_specialty", "source_year")


def state_detail(state_year: DataFrame, regions: DataFrame) -> DataFrame:
    lookup = regions.select(F.col("state_code").alias("provider_state"), "state_name", "census_region")
    return state_year.join(lookup, "provider_state", "left").select(
        "provider_state", "state_name", "census_region", "source_year",
        F.col("state_total_medicare_payment").alias("total_payments"), "provider_count",
        F.col("state_share_of_national_spend").alias("share_of_national_spend"),
        "payment_per_provider", "payment_per_beneficiary")


def procedure_detail(procedure_year: DataFrame, dim_hcpcs: DataFrame) -> DataFrame:
    t = procedure_year.groupBy("hcpcs_code").agg(
        F.sum("total_medicare_payment").alias("total_payments"),
        F.sum("total_services").alias("total_services"),
        F.sum("provider_count").alias("provider_count"))
    d = dim_hcpcs.select("hcpcs_code", "hcpcs_description")
    return t.join(d, "hcpcs_code", "left").select(
        "hcpcs_code", "hcpcs_description", "total_payments", "total_services", "provider_count",
        safe_divide("total_payments", "total_services").alias("payment_per_service"))


def procedure_by_state(service_lines: DataFrame, dim_provider: DataFrame, regions: DataFrame) -> DataFrame:
    """Latest-year line payments by code and the provider's latest known state."""
    states = dim_provider.select("rendering_npi", "provider_state")
    t = (service_lines.join(states, "rendering_npi", "left")
         .groupBy("hcpcs_code", "provider_state")
         .agg(F.sum("est_total_medicare_payment").alias("total_payment")))
    lookup = regions.select(F.col("state_code").alias("provider_state"), "state_name")
    return t.join(lookup, "provider_state", "left").select(
        "hcpcs_code", "provider_state", "state_name", "total_payment")


def prediction_detail(predictions: DataFrame, dim_provider: DataFrame) -> DataFrame:
    names = dim_provider.select("rendering_npi", "provider_name")
    return predictions.join(names, "rendering_npi", "left").select(
        "rendering_npi", "source_year", "model", "provider_name", "actual_value", "predicted_value",
        "predicted_probability")
