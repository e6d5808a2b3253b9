"""Provider-year totals that can be kept up to date one release file at a time.

Every release file has its own partial totals, stored by file.  Merging them
gives the provider-year table, so a new or corrected file costs the reading of
that file and of the totals, never of other files' lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.plans.gold import smallest_value, with_ratios_and_change

KEYS = ["rendering_npi", "source_year"]
TEXTS = {"provider_last_or_org_name": "provider_name"} | {c: c for c in (
    "provider_entity_type", "provider_specialty", "provider_state", "provider_zip5", "provider_ruca_desc")}
SMALLEST = [*TEXTS.values(), "provider_ruca_code", "is_medicare_participating"]
SUMMED = ["service_line_count", "provider_total_beneficiaries", "provider_total_services", "provider_total_medicare_payment",
          "provider_total_submitted_charge", "provider_total_allowed_amount", "n_near_suppression_lines"]


def partial_totals(silver: DataFrame) -> DataFrame:
    """Mergeable totals per release file, provider and year; the distinct codes are kept as a set."""
    services = F.col("total_services")
    return silver.groupBy("source_file", *KEYS).agg(
        *[smallest_value(c).alias(name) for c, name in TEXTS.items()],
        F.min("provider_ruca_code").alias("provider_ruca_code"),
        F.min("is_medicare_participating").alias("is_medicare_participating"),
        F.collect_set("hcpcs_code").alias("codes"),
        F.count(F.lit(1)).alias("service_line_count"),
        F.sum(F.col("total_beneficiaries").cast("bigint")).alias("provider_total_beneficiaries"),
        F.sum(services.cast("bigint")).alias("provider_total_services"),
        F.sum("est_total_medicare_payment").alias("provider_total_medicare_payment"),
        F.sum(services * F.col("avg_submitted_charge")).alias("provider_total_submitted_charge"),
        F.sum(services * F.col("avg_medicare_allowed_amt")).alias("provider_total_allowed_amount"),
        F.count_if("is_near_suppression_threshold").alias("n_near_suppression_lines"),
        F.sum("avg_medicare_payment_amt").alias("line_payments"),
        F.count("avg_medicare_payment_amt").alias("lines_with_payment"))


def merged_provider_year(partials: DataFrame) -> DataFrame:
    """The provider-year table from the partial totals of all files."""
    rolled = partials.groupBy(*KEYS).agg(
        *[F.min(c).alias(c) for c in SMALLEST],
        F.size(F.array_distinct(F.flatten(F.collect_list("codes")))).cast("bigint").alias("distinct_hcpcs_codes"),
        *[F.sum(c).alias(c) for c in SUMMED],
        F.try_divide(F.sum("line_payments"), F.sum("lines_with_payment")).alias("provider_avg_payment_per_service_line"))
    return with_ratios_and_change(rolled)


def _same(field: T.StructField, payment: Column) -> Column:
    """Whether a column kept its value, apart from the rounding of sums taken in another order."""
    new, old = F.col(f"n.{field.name}"), F.col(f"o.{field.name}")
    if not isinstance(field.dataType, T.DoubleType):
        return new.eqNullSafe(old)
    scale = F.greatest(F.abs(new), F.abs(old), F.abs(payment) if field.name == "yoy_payment_change" else F.lit(1.0))
    return new.eqNullSafe(old) | F.coalesce(F.abs(new - old) <= 1e-9 * scale, F.lit(False))


def with_change(updated: DataFrame, before: DataFrame) -> DataFrame:
    """Rows of an updated provider-year table, marked ``added``, ``changed`` or ``unchanged``."""
    values = [f for f in updated.schema.fields if f.name not in KEYS]
    same = F.lit(True)
    for field in values:
        same = same & _same(field, F.col("n.provider_total_medicare_payment"))
    keys = [F.col(f"n.{k}") == F.col(f"o.{k}") for k in KEYS]
    change = F.when(F.col("o.rendering_npi").isNull(), "added").when(same, "unchanged").otherwise("changed")
    return updated.alias("n").join(before.alias("o"), keys, "left").select("n.*", change.alias("change"))
