"""Data-quality checks and the distributions the analysis notebooks plot."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions import parse_count, parse_double, safe_divide
from claimlens.operators.histogram import equal_width_histogram
from claimlens.operators.joins import join_on_keys
from claimlens.operators.positions import exact_quantiles
from claimlens.operators.ranking import top_k
from claimlens.plans.reports import year_or_latest


def rows_by_year(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    b = bronze.groupBy("source_year").agg(F.count(F.lit(1)).alias("bronze_rows"))
    s = silver.groupBy("source_year").agg(F.count(F.lit(1)).alias("silver_rows"),
                                          F.count_distinct("rendering_npi").alias("distinct_providers"))
    return b.join(s, "source_year", "left").select(
        "source_year", "bronze_rows", F.coalesce("silver_rows", F.lit(0)).alias("silver_rows"),
        F.coalesce("distinct_providers", F.lit(0)).alias("distinct_providers"))


def missingness(silver: DataFrame) -> DataFrame:
    c = F.col
    return silver.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(c("provider_specialty").isNull()).alias("null_specialty"),
        F.count_if(c("provider_state").isNull() | (c("provider_state") == "")).alias("null_or_empty_state"),
        F.count_if(c("total_beneficiaries").isNull()).alias("null_beneficiaries"),
        F.count_if(c("avg_medicare_payment_amt").isNull()).alias("null_payment"),
    )


def suppression_rate(silver: DataFrame) -> DataFrame:
    t = silver.groupBy("source_year").agg(
        F.count_if(F.coalesce(F.col("is_near_suppression_threshold"), F.lit(False))).alias("flagged_lines"),
        F.count(F.lit(1)).alias("total_lines"))
    # Exact decimal arithmetic so the half-up rounding is not disturbed by binary fractions.
    pct = F.round(F.col("flagged_lines").cast("decimal(20,0)") * F.lit(100)
                  / F.col("total_lines").cast("decimal(20,0)"), 2)
    return t.select("source_year", "flagged_lines", "total_lines", pct.cast("double").alias("pct_flagged"))


#: Delivered columns that become numbers, with the parser of the cleaned layer.
PARSED_COLUMNS = {
    "Tot_Benes": parse_count, "Tot_Srvcs": parse_count, "Tot_Bene_Day_Srvcs": parse_count,
    "Rndrng_Prvdr_RUCA": parse_double, "Avg_Sbmtd_Chrg": parse_double, "Avg_Mdcr_Alowd_Amt": parse_double,
    "Avg_Mdcr_Pymt_Amt": parse_double, "Avg_Mdcr_Stdzd_Amt": parse_double,
}


def unparsed_values(bronze: DataFrame) -> DataFrame:
    """Per year, column and delivered text: lines whose text is there but gave no number."""
    unread = [F.when(F.col(c).isNotNull() & parse(c).isNull(),
                     F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")))
              for c, parse in PARSED_COLUMNS.items()]
    found = bronze.select("source_year", F.explode(F.array_compact(F.array(*unread))).alias("v"))
    return (found.select("source_year", "v.*").groupBy("source_year", "column_name", "raw_value")
            .agg(F.count(F.lit(1)).alias("line_count")))


GRAIN = ["rendering_npi", "hcpcs_code", "place_of_service", "source_year"]


def grain_duplicates(silver: DataFrame) -> DataFrame:
    """Grain keys held by more than one cleaned line; nothing is removed."""
    return (silver.groupBy(*GRAIN).agg(F.count(F.lit(1)).alias("line_count"))
            .filter(F.col("line_count") > 1))


def payment_histogram(py: DataFrame, year: int | None = None, bins: int = 60) -> DataFrame:
    pos = year_or_latest(py, year).filter(F.col("provider_total_medicare_payment") > 0)
    return equal_width_histogram(
        pos.select(F.log10("provider_total_medicare_payment").alias("v")), "v", bins)


def _reliable(bench: DataFrame) -> DataFrame:
    return bench.filter(F.col("benchmark_reliable"))


def rank_histogram(bench: DataFrame, bins: int = 50) -> DataFrame:
    return equal_width_histogram(_reliable(bench), "percentile_rank_payment_per_beneficiary", bins)


def robust_z_histogram(bench: DataFrame, bins: int = 80, low: float = -5.0, high: float = 20.0) -> DataFrame:
    z = F.col("robust_z_payment_per_beneficiary")
    return equal_width_histogram(_reliable(bench).filter(z.between(low, high)),
                                 "robust_z_payment_per_beneficiary", bins)


def benchmark_coverage(bench: DataFrame) -> DataFrame:
    t = bench.groupBy("benchmark_reliable").agg(F.count(F.lit(1)).alias("row_count"))
    return t.select("benchmark_reliable", "row_count",
                    (F.lit(100.0) * F.col("row_count") / F.sum("row_count").over(Window.partitionBy()))
                    .alias("pct"))


def specialty_box_stats(py: DataFrame, specialty_year: DataFrame, year: int | None = None,
                        k: int = 10, low: float = 0.0, high: float = 2000.0) -> DataFrame:
    """Box-plot statistics of payment per beneficiary for the k largest specialties of a year."""
    sy = year_or_latest(specialty_year, year)
    largest = top_k(sy.select("provider_specialty", "source_year", "provider_count"),
                    [F.col("provider_count").desc(), F.col("provider_specialty").asc()], k)
    chosen = F.broadcast(largest.select("provider_specialty", "source_year"))  # at most k rows
    ppb = F.col("payment_per_beneficiary")
    vals = (py.join(chosen, ["provider_specialty", "source_year"], "left_semi")
            .filter(ppb.between(low, high)).select("provider_specialty", ppb.alias("v")))
    q = exact_quantiles(vals, ["provider_specialty"], "v", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    q = F.broadcast(q)  # one row per chosen specialty
    iqr = F.col("q3") - F.col("q1")
    w = join_on_keys(vals, q, ["provider_specialty"]).groupBy("provider_specialty").agg(
        F.count(F.lit(1)).alias("n"), F.max("q1").alias("q1"), F.max("median").alias("median"),
        F.max("q3").alias("q3"),
        F.min(F.when(F.col("v") >= F.col("q1") - 1.5 * iqr, F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= F.col("q3") + 1.5 * iqr, F.col("v"))).alias("upper_whisker"))
    ranked = top_k(w, [F.col("median").asc_nulls_last(), F.col("provider_specialty").asc()], k)
    return ranked.select("rank", "provider_specialty", "n", "q1", "median", "q3",
                         "lower_whisker", "upper_whisker")


def method_agreement(outlier: DataFrame) -> DataFrame:
    return (outlier.groupBy("methods_triggered_count").agg(F.count(F.lit(1)).alias("row_count"))
            .orderBy(F.col("methods_triggered_count").asc_nulls_first()))


def class_balance(features: DataFrame, label: str = "is_high_cost_p90") -> DataFrame:
    t = features.groupBy(label).agg(F.count(F.lit(1)).alias("row_count"))
    return t.select(label, "row_count",
                    safe_divide(F.col("row_count"), F.sum("row_count").over(Window.partitionBy())).alias("share"))

