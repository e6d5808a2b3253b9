"""Equal-width histograms over the observed range, empty bins included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def equal_width_histogram(df: DataFrame, value: str, bins: int) -> DataFrame:
    """Counts of ``value`` in ``bins`` equal bins spanning its observed [min, max].

    bin = floor((v - lo) / (hi - lo) * bins), the maximum going to the last bin;
    every value is in bin 0 when hi = lo.  NULL values are ignored.  The range
    is one aggregate row, used as scalar subqueries and expanded into the bin
    table by ``sequence``; counts are a pre-aggregated group-by on the bin number.
    """
    vals = df.select(F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    rng = vals.agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    lo, hi = rng.select("_lo").scalar(), rng.select("_hi").scalar()
    raw_bin = F.floor((F.col("_v") - lo) / (hi - lo) * F.lit(bins))
    binned = vals.select(
        F.when(hi == lo, F.lit(0)).otherwise(F.least(raw_bin, F.lit(bins - 1))).cast("int").alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("row_count"))
    table = rng.filter(F.col("_lo").isNotNull()).select(
        "_lo", "_hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    span = F.col("_hi") - F.col("_lo")
    return (table.join(counts, "bin", "left")
            .select("bin",
                    (F.col("_lo") + F.col("bin") * span / F.lit(bins)).alias("bin_lower"),
                    (F.col("_lo") + (F.col("bin") + 1) * span / F.lit(bins)).alias("bin_upper"),
                    F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count")))
