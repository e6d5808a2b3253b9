"""Dashboard measures as Spark aggregates.

Each measure is a named aggregate ``Column`` usable with ``star_slice``; the
functions below evaluate the standard groupings.  Non-additive measures keep
their definitions: summed yearly distinct counts, means of shares and
medians, and ratios of totals (never averages of row ratios).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.functions import safe_divide
from claimlens.plans.peers import METHODOLOGY_DISCLAIMER

MODEL_PAYMENT = "model1_payment_regressor"
MODEL_HIGH_COST = "model2_high_cost_classifier"
SCORECARD = {"mae": "MAE", "rmse": "RMSE", "r2": "R2", "precision": "PRECISION", "recall": "RECALL",
             "f1": "F1", "roc_auc": "ROC AUC", "pr_auc": "PR AUC"}


def _sum(c: str) -> Column:
    return F.sum(F.col(c))


def provider_measures() -> dict[str, Column]:
    """Measures over the provider-year fact."""
    pay, npi = _sum("provider_total_medicare_payment"), F.count_distinct("rendering_npi")
    benes, services = _sum("provider_total_beneficiaries"), _sum("provider_total_services")
    return {
        "Total Medicare Payments": pay,
        "Provider Count": npi,
        "Total Services": services,
        "Total Beneficiary Service-Lines": benes,
        "Total Submitted Charges": _sum("provider_total_submitted_charge"),
        "Total Allowed Amount": _sum("provider_total_allowed_amount"),
        "Payment per Provider": safe_divide(pay, npi),
        "Payment per Beneficiary": safe_divide(pay, benes),
        "Payment per Service": safe_divide(pay, services),
        "Payment to Allowed Ratio": safe_divide(pay, _sum("provider_total_allowed_amount")),
        "Specialty Median Payment per Beneficiary": F.avg("specialty_median_payment_per_beneficiary"),
        "Specialty Percentile Rank": F.avg("percentile_rank_payment_per_beneficiary"),
        "Relative Cost Ratio": F.avg("relative_cost_ratio_beneficiary"),
        "Robust Z-Score": F.avg("robust_z_payment_per_beneficiary"),
        "Benchmarkable Provider Count": F.count_distinct(F.when(F.col("benchmark_reliable"), F.col("rendering_npi"))),
        "High-Cost Provider Count": F.count_distinct(F.when(F.col("is_high_cost_outlier"), F.col("rendering_npi"))),
    }


def measure_catalogue() -> dict[str, dict[str, Column]]:
    """Every named aggregate dashboard measure, by the star table it aggregates.

    The two year-over-year measures compare each year with the calendar year
    before, which a single grouped aggregate cannot express; ``calendar_yoy``
    evaluates them.
    """
    spec_pay, spec_n = _sum("specialty_total_medicare_payment"), _sum("provider_count")
    state_pay = _sum("state_total_medicare_payment")
    proc_pay, proc_svc = _sum("total_medicare_payment"), _sum("total_services")
    is1, is2 = F.col("model") == MODEL_PAYMENT, F.col("model") == MODEL_HIGH_COST
    return {
        "fact_provider_year": {
            **provider_measures(),
            "High-Cost Provider Rate": safe_divide(
                provider_measures()["High-Cost Provider Count"], provider_measures()["Benchmarkable Provider Count"]),
            "Outlier Methodology Disclaimer": F.max(F.lit(METHODOLOGY_DISCLAIMER)),
        },
        "fact_specialty_year": {
            "Specialty Total Payments": spec_pay,
            "Specialty Provider Count": spec_n,
            "Specialty Share of National Spend": F.avg("specialty_share_of_national_spend"),
            "Specialty Payment per Provider": safe_divide(spec_pay, spec_n),
        },
        "fact_state_year": {
            "State Total Payments": state_pay,
            "State Provider Count": _sum("provider_count"),
            "State Share of National Spend": F.avg("state_share_of_national_spend"),
            "State Payment per Provider": safe_divide(state_pay, _sum("provider_count")),
        },
        "fact_procedure_year": {
            "Procedure Total Payments": proc_pay,
            "Procedure Total Services": proc_svc,
            "Procedure Provider Count": _sum("provider_count"),
            "Procedure Payment per Service": safe_divide(proc_pay, proc_svc),
        },
        "fact_provider_service_year": {
            "Service-Line Payments": _sum("est_total_medicare_payment"),
            "Service-Line Volume": F.sum(F.col("total_services").cast("bigint")),
            "Distinct Procedures Billed": F.count_distinct("hcpcs_code"),
        },
        "fact_procedure_specialty_mix": {
            "Procedure-Specialty Payments": _sum("total_medicare_payment"),
        },
        "fact_model_predictions": {
            "Model 1 Avg Predicted Payment": F.avg(F.when(is1, F.col("predicted_value"))),
            "Model 1 Avg Actual Payment": F.avg(F.when(is1, F.col("actual_value"))),
            "Model 2 Avg Predicted Probability": F.avg(F.when(is2, F.col("predicted_probability"))),
        },
        "dim_model_metrics": {f"Model Metric {label}": F.max(F.when(F.col("metric") == label, F.col("value")))
                              for label in SCORECARD.values()},
    }


def core_totals(fact: DataFrame) -> DataFrame:
    return fact.groupBy("source_year").agg(
        _sum("provider_total_medicare_payment").alias("total_medicare_payments"),
        F.count_distinct("rendering_npi").alias("provider_count"),
        _sum("provider_total_services").alias("total_services"),
        _sum("provider_total_beneficiaries").alias("total_beneficiary_lines"),
        _sum("provider_total_submitted_charge").alias("total_submitted_charges"),
        _sum("provider_total_allowed_amount").alias("total_allowed_amount"),
    )


def core_ratios(fact: DataFrame) -> DataFrame:
    t = core_totals(fact)
    return t.select(
        "source_year",
        safe_divide("total_medicare_payments", "provider_count").alias("payment_per_provider"),
        safe_divide("total_medicare_payments", "total_beneficiary_lines").alias("payment_per_beneficiary"),
        safe_divide("total_medicare_payments", "total_services").alias("payment_per_service"),
        safe_divide("total_medicare_payments", "total_allowed_amount").alias("payment_to_allowed_ratio"),
    )


def calendar_yoy(fact: DataFrame) -> DataFrame:
    """Change against calendar year - 1; a gap year is never bridged."""
    t = fact.groupBy("source_year").agg(_sum("provider_total_medicare_payment").alias("pay"),
                                        _sum("provider_total_services").alias("svc"))
    prev = t.select((F.col("source_year") + 1).alias("source_year"),
                    F.col("pay").alias("prev_pay"), F.col("svc").alias("prev_svc"))
    j = t.join(prev, "source_year", "left")
    return j.select(
        "source_year",
        safe_divide(F.col("pay") - F.col("prev_pay"), F.col("prev_pay")).alias("yoy_payment_pct_change"),
        safe_divide(F.col("svc") - F.col("prev_svc"), F.col("prev_svc")).alias("yoy_services_pct_change"),
    )


def benchmark_measures(fact: DataFrame) -> DataFrame:
    return (fact.filter(F.col("provider_specialty").isNotNull())
            .groupBy("provider_specialty", "source_year").agg(
                F.avg("specialty_median_payment_per_beneficiary").alias("avg_specialty_median_ppb"),
                F.avg("percentile_rank_payment_per_beneficiary").alias("avg_percentile_rank"),
                F.avg("relative_cost_ratio_beneficiary").alias("avg_relative_cost_ratio"),
                F.avg("robust_z_payment_per_beneficiary").alias("avg_robust_z")))


def outlier_measures(fact: DataFrame) -> DataFrame:
    m = provider_measures()
    t = fact.groupBy("source_year").agg(
        m["Benchmarkable Provider Count"].alias("benchmarkable_provider_count"),
        m["High-Cost Provider Count"].alias("high_cost_provider_count"))
    return t.select(
        "*",
        safe_divide("high_cost_provider_count", "benchmarkable_provider_count").alias("high_cost_provider_rate"),
        F.lit(METHODOLOGY_DISCLAIMER).alias("disclaimer"),
    )


def _group_measures(df: DataFrame, key: str, pay: str, share: str, prefix: str) -> DataFrame:
    t = df.groupBy(key).agg(
        _sum(pay).alias(f"{prefix}_total_payments"),
        _sum("provider_count").alias(f"{prefix}_provider_count"),
        F.avg(share).alias("share_of_national_spend"),
    )
    return t.select("*", safe_divide(f"{prefix}_total_payments", f"{prefix}_provider_count")
                    .alias("payment_per_provider"))


def specialty_measures(specialty_year: DataFrame) -> DataFrame:
    return _group_measures(specialty_year, "provider_specialty", "specialty_total_medicare_payment",
                           "specialty_share_of_national_spend", "specialty")


def state_measures(state_year: DataFrame) -> DataFrame:
    return _group_measures(state_year, "provider_state", "state_total_medicare_payment",
                           "state_share_of_national_spend", "state")


def procedure_measures(procedure_year: DataFrame) -> DataFrame:
    t = procedure_year.groupBy("hcpcs_code").agg(
        _sum("total_medicare_payment").alias("procedure_total_payments"),
        _sum("total_services").alias("procedure_total_services"),
        _sum("provider_count").alias("procedure_provider_count"))
    return t.select("*", safe_divide("procedure_total_payments", "procedure_total_services")
                    .alias("payment_per_service"))


def service_line_measures(service_lines: DataFrame) -> DataFrame:
    return service_lines.agg(
        _sum("est_total_medicare_payment").alias("service_line_payments"),
        F.sum(F.col("total_services").cast("bigint")).alias("service_line_volume"),
        F.count_distinct("hcpcs_code").alias("distinct_procedures_billed"))


def procedure_mix_measures(mix: DataFrame) -> DataFrame:
    return mix.groupBy("provider_specialty").agg(
        _sum("total_medicare_payment").alias("procedure_specialty_payments"))


def prediction_measures(predictions: DataFrame) -> DataFrame:
    is1 = F.col("model") == MODEL_PAYMENT
    is2 = F.col("model") == MODEL_HIGH_COST
    return predictions.groupBy("source_year").agg(
        F.avg(F.when(is1, F.col("predicted_value"))).alias("model1_avg_predicted"),
        F.avg(F.when(is1, F.col("actual_value"))).alias("model1_avg_actual"),
        F.avg(F.when(is2, F.col("predicted_probability"))).alias("model2_avg_probability"))




def model_scorecard(metrics: DataFrame) -> DataFrame:
    """The eight metric rows as one row of eight columns."""
    return metrics.agg(*[F.max(F.when(F.col("metric") == label, F.col("value"))).alias(name)
                         for name, label in SCORECARD.items()])
