"""Peer benchmarking and statistical cost outliers.

Each provider-year is compared with the providers of its peer cell (by
default the same specialty in the same year) on payment per beneficiary and
payment per service: exact quartiles and P90, percent rank, cost ratio to the
peer median and a robust z-score built on the median absolute deviation.
Cells smaller than ``min_peers`` keep their rows with NULL statistics.

Both metrics are stacked into one long frame so a single range-partitioned
sort ranks them, and a second sort over |x - median| yields the MAD.  A large
cell is spread over many tasks by those sorts; per-cell statistics are a
small table joined back after a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.operators.joins import join_on_keys, sized
from claimlens.operators.positions import (
    GROUP_ROWS,
    group_mad,
    group_quantiles,
    ordered_positions,
    percent_rank,
)

MIN_PEERS = 30
ROBUST_Z_SCALE = 0.6745  # Iglewicz and Hoaglin (1993) modified z-score constant
PERCENTILE_CUT = 0.90
IQR_K = 1.5
ROBUST_Z_CUT = 3.5
METHODOLOGY_DISCLAIMER = (
    "Statistical outliers represent unusual utilization or cost patterns relative to peer providers "
    "and do not by themselves indicate fraud, waste, abuse, or improper billing."
)

BENCHMARK_COLUMNS: tuple[str, ...] = (
    "rendering_npi", "source_year", "provider_specialty", "provider_state", "payment_per_beneficiary",
    "payment_per_service", "peer_group_size", "benchmark_reliable",
    "specialty_median_payment_per_beneficiary", "specialty_p25_payment_per_beneficiary",
    "specialty_p75_payment_per_beneficiary", "specialty_iqr_payment_per_beneficiary",
    "specialty_p90_payment_per_beneficiary", "percentile_rank_payment_per_beneficiary",
    "relative_cost_ratio_beneficiary", "robust_z_payment_per_beneficiary",
    "specialty_median_payment_per_service", "specialty_iqr_payment_per_service",
    "specialty_p90_payment_per_service", "percentile_rank_payment_per_service",
    "relative_cost_ratio_service", "robust_z_payment_per_service",
)

OUTLIER_COLUMNS: tuple[str, ...] = (
    "rendering_npi", "source_year", "provider_specialty", "provider_state", "peer_group_size",
    "payment_per_beneficiary", "specialty_median_payment_per_beneficiary",
    "percentile_rank_payment_per_beneficiary", "relative_cost_ratio_beneficiary",
    "robust_z_payment_per_beneficiary", "flag_percentile_method", "flag_iqr_method",
    "flag_robust_z_method", "methods_triggered_count", "is_high_cost_outlier", "methodology_disclaimer",
)

_METRICS = {"ppb": "payment_per_beneficiary", "pps": "payment_per_service"}


def peer_rows(py: DataFrame, peer_key: str) -> DataFrame:
    """Provider-years that enter a peer cell: a known peer key and positive payment per beneficiary."""
    known = F.col(peer_key).isNotNull()
    if peer_key == "provider_state":
        known = known & (F.col(peer_key) != "")
    return py.filter(known & (F.col("payment_per_beneficiary") > 0))


def _relative(x: Column, median: Column, ok: Column) -> Column:
    return F.when(ok & (median > 0), F.try_divide(x, median))


def _robust_z(x: Column, median: Column, mad: Column, ok: Column) -> Column:
    return F.when(ok & (mad > 0), F.lit(ROBUST_Z_SCALE) * (x - median) / mad)


def peer_cell_sizes(py: DataFrame, peer_key: str = "provider_specialty", min_peers: int = MIN_PEERS) -> DataFrame:
    """Per (peer_key, year) cell: its provider-years and whether they are enough for peer statistics."""
    cells = peer_rows(py, peer_key).groupBy(peer_key, "source_year").agg(F.count(F.lit(1)).alias("peer_group_size"))
    return cells.withColumn("benchmark_reliable", F.col("peer_group_size") >= min_peers)


def provider_benchmark(py: DataFrame, peer_key: str = "provider_specialty",
                       min_peers: int = MIN_PEERS) -> DataFrame:
    """Benchmark every peer-eligible provider-year against its (peer_key, year) cell."""
    cell = ["_metric", peer_key, "source_year"]
    peers = peer_rows(py, peer_key).select(
        "rendering_npi", "source_year", "provider_specialty", "provider_state",
        "payment_per_beneficiary", "payment_per_service")
    stack = ", ".join(f"'{k}', `{v}`" for k, v in _METRICS.items())
    long = peers.select("*", F.expr(f"stack({len(_METRICS)}, {stack}) as (_metric, _x)"))

    pos = ordered_positions(long, cell, "_x")
    quant = sized(group_quantiles(pos, cell, "_x", {"_p25": 0.25, "_median": 0.5, "_p75": 0.75, "_p90": 0.9}))
    mad = group_mad(pos, cell, "_x", quant, "_median")
    stats = sized(join_on_keys(quant.drop(GROUP_ROWS), mad, cell, "left"))

    ranked = join_on_keys(pos.select(*long.columns, GROUP_ROWS, percent_rank().alias("_rank")),
                          stats, cell, "left")
    ok = F.col(GROUP_ROWS) >= min_peers
    x, med = F.col("_x"), F.col("_median")
    per_metric = ranked.select(
        "rendering_npi", "source_year", "provider_specialty", "provider_state",
        "payment_per_beneficiary", "payment_per_service", "_metric",
        F.col(GROUP_ROWS).alias("peer_group_size"),
        F.when(ok, med).alias("_median"),
        F.when(ok, F.col("_p25")).alias("_p25"),
        F.when(ok, F.col("_p75")).alias("_p75"),
        F.when(ok, F.col("_p75") - F.col("_p25")).alias("_iqr"),
        F.when(ok, F.col("_p90")).alias("_p90"),
        F.when(ok, F.col("_rank")).alias("_rank"),
        _relative(x, med, ok).alias("_ratio"),
        _robust_z(x, med, F.col("_mad"), ok).alias("_z"),
    )

    def pick(metric: str, col: str) -> Column:
        return F.max(F.when(F.col("_metric") == metric, F.col(col)))

    # Specialty and state are fixed per provider-year, so they group rather than aggregate:
    # text aggregate buffers would force a sort-based aggregate over every stacked row.
    wide = per_metric.groupBy("rendering_npi", "source_year", "provider_specialty", "provider_state").agg(
        F.max("payment_per_beneficiary").alias("payment_per_beneficiary"),
        F.max("payment_per_service").alias("payment_per_service"),
        F.max("peer_group_size").alias("peer_group_size"),
        pick("ppb", "_median").alias("specialty_median_payment_per_beneficiary"),
        pick("ppb", "_p25").alias("specialty_p25_payment_per_beneficiary"),
        pick("ppb", "_p75").alias("specialty_p75_payment_per_beneficiary"),
        pick("ppb", "_iqr").alias("specialty_iqr_payment_per_beneficiary"),
        pick("ppb", "_p90").alias("specialty_p90_payment_per_beneficiary"),
        pick("ppb", "_rank").alias("percentile_rank_payment_per_beneficiary"),
        pick("ppb", "_ratio").alias("relative_cost_ratio_beneficiary"),
        pick("ppb", "_z").alias("robust_z_payment_per_beneficiary"),
        pick("pps", "_median").alias("specialty_median_payment_per_service"),
        pick("pps", "_iqr").alias("specialty_iqr_payment_per_service"),
        pick("pps", "_p90").alias("specialty_p90_payment_per_service"),
        pick("pps", "_rank").alias("percentile_rank_payment_per_service"),
        pick("pps", "_ratio").alias("relative_cost_ratio_service"),
        pick("pps", "_z").alias("robust_z_payment_per_service"),
    )
    return wide.select(
        *BENCHMARK_COLUMNS[:7],
        (F.col("peer_group_size") >= min_peers).alias("benchmark_reliable"),
        *BENCHMARK_COLUMNS[8:],
    ).select(*BENCHMARK_COLUMNS)


def flag_columns() -> tuple[Column, Column, Column]:
    """The percentile, IQR and robust-z screening flags over benchmark columns.

    The percentile flag tests the rank, not the P90 value, so ties at the top
    are not all flagged.  A NULL z-score (zero MAD) leaves its flag NULL.
    """
    rank = F.col("percentile_rank_payment_per_beneficiary")
    ppb = F.col("payment_per_beneficiary")
    f_pct = rank >= F.lit(PERCENTILE_CUT)
    f_iqr = ppb > F.col("specialty_p75_payment_per_beneficiary") + F.lit(IQR_K) * F.col(
        "specialty_iqr_payment_per_beneficiary")
    f_z = F.col("robust_z_payment_per_beneficiary") > F.lit(ROBUST_Z_CUT)
    return f_pct, f_iqr, f_z


def outlier_flags(bench: DataFrame) -> DataFrame:
    """Reliable benchmark rows with the three screening flags and their count (NULL if a flag is NULL)."""
    f_pct, f_iqr, f_z = flag_columns()
    return bench.filter(F.col("benchmark_reliable")).select(
        "*",
        f_pct.alias("flag_percentile_method"),
        f_iqr.alias("flag_iqr_method"),
        f_z.alias("flag_robust_z_method"),
        (f_pct.cast("int") + f_iqr.cast("int") + f_z.cast("int")).alias("methods_triggered_count"),
    )


def provider_outlier(bench: DataFrame) -> DataFrame:
    """Reliable provider-years tripping at least one method, with the disclaimer."""
    flagged = outlier_flags(bench)
    tripped = F.col("flag_percentile_method") | F.col("flag_iqr_method") | F.col("flag_robust_z_method")
    return flagged.filter(tripped).select(
        *OUTLIER_COLUMNS[:14],
        F.lit(True).alias("is_high_cost_outlier"),
        F.lit(METHODOLOGY_DISCLAIMER).alias("methodology_disclaimer"),
    )


QUANTILES = {"p25": 0.25, "median": 0.5, "p75": 0.75, "p90": 0.9}
#: Size of a stored summary; its rank error is about 2.3 / SUMMARY_SIZE ** 0.9, a quarter of a percent.
SUMMARY_SIZE = 2000


def peer_summaries(bench: DataFrame) -> DataFrame:
    """One mergeable quantile summary per specialty and year, for each payment measure.

    A summary takes some kilobytes whatever the size of its cell, and a new year only adds new ones.
    """
    return bench.groupBy("provider_specialty", "source_year").agg(
        F.count(F.lit(1)).alias("peer_group_size"),
        *[F.kll_sketch_agg_double(F.col(c), SUMMARY_SIZE).alias(c) for c in _METRICS.values()])


def approximate_quantiles(summaries: DataFrame, min_peers: int = MIN_PEERS) -> DataFrame:
    """Approximate peer quantiles per specialty and year, and per specialty over all its years (NULL year).

    The all-years rows come from merged summaries, never from the provider-years.
    """
    merged = summaries.groupBy("provider_specialty").agg(
        F.lit(None).cast("int").alias("source_year"), F.sum("peer_group_size").alias("peer_group_size"),
        *[F.kll_merge_agg_double(c, SUMMARY_SIZE).alias(c) for c in _METRICS.values()])
    rows = summaries.unionByName(merged)

    def quantile(measure: str, p: float) -> Column:
        known = (F.col("peer_group_size") >= min_peers) & (F.kll_sketch_get_n_double(measure) > 0)
        return F.when(known, F.kll_sketch_get_quantile_double(measure, F.lit(p)))

    return rows.select("provider_specialty", "source_year", "peer_group_size",
                       *[quantile(m, p).alias(f"{name}_{m}") for m in _METRICS.values() for name, p in QUANTILES.items()])
