"""Providers judged by their whole practice instead of by what they are paid.

``multivariate_outliers`` finds provider-years whose practice profile is unusual
among peers of the same specialty and year.  No payment enters, so it can be
compared with the three methods that look at payments alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.operators.isolation import SCORE, isolation_scores
from claimlens.plans.peers import outlier_flags
from claimlens.plans.silver import ENTITY_LABELS
from claimlens.plans.star import fact_provider_year

KEY = ["rendering_npi", "source_year"]
MISSING = -1.0  # below every valid value
UNUSUAL = 0.6
METHODS = ("flag_percentile_method", "flag_iqr_method", "flag_robust_z_method")


def practice_profiles(features: DataFrame) -> DataFrame:
    """The practice profile as numbers; amounts on a log scale, since a few providers are far larger than all others."""
    amounts = ("distinct_hcpcs_codes", "service_line_count", "services_per_beneficiary")
    kind = F.col("provider_entity_type")
    profile = {**{c: F.log1p(F.col(c)) for c in amounts},
               "provider_ruca_code": F.col("provider_ruca_code").cast("double"),
               "is_medicare_participating": F.col("is_medicare_participating").cast("double"),
               "provider_entity_type": F.when(kind == ENTITY_LABELS["O"], 1.0).when(kind == ENTITY_LABELS["I"], 0.0)}
    return features.select(*KEY, "provider_specialty", *[F.coalesce(v, F.lit(MISSING)).alias(c) for c, v in profile.items()])


def multivariate_outliers(features: DataFrame, py: DataFrame, bench: DataFrame, cutoff: float = UNUSUAL) -> DataFrame:
    """Every row of the high-cost feature frame with its score, its flag and its payment-based outlier status."""
    profiles = practice_profiles(features)
    scores = isolation_scores(profiles, ["provider_specialty", "source_year"], [*KEY, "provider_specialty"],
                              [c for c in profiles.columns if c not in (*KEY, "provider_specialty")])
    status = fact_provider_year(py, bench).select(*KEY, "is_high_cost_outlier", "outlier_methods_triggered_count")
    return scores.join(status, KEY, "left").select(
        *KEY, "provider_specialty", SCORE, (F.col(SCORE) >= cutoff).alias("flag_multivariate_method"),
        "is_high_cost_outlier", "outlier_methods_triggered_count")


def multivariate_agreement(outliers: DataFrame, bench: DataFrame) -> DataFrame:
    """For each payment-based method: rows that it and the profile flag together, alone, or not at all."""
    flags = outliers.select(*KEY, "flag_multivariate_method").join(outlier_flags(bench).select(*KEY, *METHODS), KEY)
    each = F.inline(F.array(*[F.struct(F.lit(m).alias("method"), F.coalesce(m, F.lit(False)).alias("by_payment")) for m in METHODS]))
    unusual, by_payment = F.col("flag_multivariate_method"), F.col("by_payment")
    return flags.select("flag_multivariate_method", each).groupBy("method").agg(
        F.count_if(unusual & by_payment).alias("both"), F.count_if(unusual & ~by_payment).alias("profile_only"),
        F.count_if(~unusual & by_payment).alias("payment_only"), F.count_if(~unusual & ~by_payment).alias("neither"))
