"""Provider attributes with the years in which they were valid.

A provider moves, changes its name or its specialty.  The history keeps one row
per run of years with equal attributes, so payments of any year can be grouped
by the place and specialty of that time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ATTRIBUTES = ("provider_name", "provider_entity_type", "provider_specialty", "provider_state", "provider_zip5",
              "provider_ruca_code", "provider_ruca_desc", "is_medicare_participating")


def attribute_history(py: DataFrame) -> DataFrame:
    """One row per provider and longest run of observed years with equal attributes.

    A year without a row doesn't end a run; an interval lasts until the next one
    starts.  All steps work on one partitioning by provider, so rows are shuffled once.
    """
    provider = Window.partitionBy("rendering_npi")
    in_order = provider.orderBy("source_year")
    attributes = F.struct(*ATTRIBUTES)
    starts = (F.row_number().over(in_order) == 1) | ~attributes.eqNullSafe(F.lag(attributes).over(in_order))
    runs = py.select("rendering_npi", "source_year", *ATTRIBUTES, "provider_total_medicare_payment", starts.cast("int").alias("_starts")).withColumn(
        "_run", F.sum("_starts").over(in_order))
    intervals = runs.groupBy("rendering_npi", "_run", *ATTRIBUTES).agg(
        F.min("source_year").alias("valid_from"), F.count(F.lit(1)).alias("observed_years"),
        F.sum("provider_total_medicare_payment").alias("total_medicare_payment"))
    dated = intervals.withColumn("valid_to", F.lead("valid_from").over(provider.orderBy("valid_from")) - 1)
    return dated.select("rendering_npi", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), *ATTRIBUTES,
                        "observed_years", "total_medicare_payment")


def valid_in(year: Column | int) -> Column:
    """Whether a history row's interval holds ``year``."""
    return (F.col("valid_from") <= year) & (F.col("valid_to").isNull() | (F.col("valid_to") >= year))


def attributes_in(history: DataFrame, year: int) -> DataFrame:
    """Every provider known by ``year`` with its attributes of that year."""
    return history.where(valid_in(year)).select("rendering_npi", *ATTRIBUTES)


def with_attributes(facts: DataFrame, history: DataFrame) -> DataFrame:
    """Facts of providers and years with the attributes of that time; years before the first known one get NULLs."""
    intervals = history.select("rendering_npi", "valid_from", "valid_to", *ATTRIBUTES)
    found = facts.drop(*ATTRIBUTES).alias("f").join(
        intervals.withColumnRenamed("rendering_npi", "_npi"), (F.col("f.rendering_npi") == F.col("_npi")) & valid_in(F.col("f.source_year")), "left")
    return found.drop("_npi", "valid_from", "valid_to")
