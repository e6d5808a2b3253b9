"""Column profiles: summary statistics, modes and pairwise correlation."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.operators.joins import join_on_keys
from claimlens.operators.positions import exact_quantiles

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def describe(df: DataFrame) -> DataFrame:
    """One row per column of ``df``.

    Numeric columns: count, mean, sample standard deviation, min, exact
    quartiles (linear interpolation) and max.  Text and boolean columns:
    count, distinct values, mode (most frequent, ties to the smallest) and its
    frequency.  Columns are unpivoted into long form so each statistic is one
    grouped aggregate over all columns at once; quartiles use the skew-safe
    order statistics, since each column is a single group.
    """
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, _NUMERIC)]
    other = [f.name for f in df.schema.fields if f.name not in numeric]
    parts = []
    if numeric:
        long = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x")) for c in numeric
        ])).alias("_s")).select("_s.column_name", "_s.x")
        moments = long.groupBy("column_name").agg(
            F.count("x").alias("count"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("stddev"),
            F.min("x").alias("min"), F.max("x").alias("max"))
        quart = exact_quantiles(long, ["column_name"], "x", {"p25": 0.25, "p50": 0.5, "p75": 0.75})
        num = join_on_keys(moments, quart.select("column_name", "p25", "p50", "p75"), ["column_name"], "left")
        parts.append(num.select(
            "column_name", "count", "mean",
            F.when(F.col("count") >= 2, F.col("stddev")).alias("stddev"),
            "min", "p25", "p50", "p75", "max",
            F.lit(None).cast("bigint").alias("distinct_count"), F.lit(None).cast("string").alias("mode"),
            F.lit(None).cast("bigint").alias("freq")))
    if other:
        long = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in other
        ])).alias("_s")).select("_s.column_name", "_s.v")
        freq = long.filter(F.col("v").isNotNull()).groupBy("column_name", "v").agg(
            F.count(F.lit(1)).alias("n"))
        modes = freq.groupBy("column_name").agg(
            F.sum("n").alias("count"), F.count(F.lit(1)).alias("distinct_count"),
            F.min_by(F.col("v"), F.struct((-F.col("n")).alias("neg"), F.col("v"))).alias("mode"),
            F.max("n").alias("freq"))
        names = df.sparkSession.range(1).select(
            F.explode(F.array(*[F.lit(c) for c in other])).alias("column_name"))
        txt = join_on_keys(names, modes, ["column_name"], "left")
        nulls = [F.lit(None).cast("double").alias(c) for c in ("mean", "stddev", "min", "p25", "p50", "p75", "max")]
        parts.append(txt.select(
            "column_name", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"), *nulls,
            F.coalesce(F.col("distinct_count"), F.lit(0)).cast("bigint").alias("distinct_count"),
            "mode", F.col("freq").cast("bigint").alias("freq")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over pairwise-complete rows.

    Built from co-moment aggregates in a single pass, so constant columns give
    NULL instead of an error; NULL also when fewer than two complete rows.
    """
    x = {c: F.col(c).cast("double") for c in columns}
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        aggs += [F.regr_count(x[b], x[a]).alias(f"n{i}"), F.regr_sxy(x[b], x[a]).alias(f"sxy{i}"),
                 F.regr_sxx(x[b], x[a]).alias(f"sxx{i}"), F.regr_syy(x[b], x[a]).alias(f"syy{i}")]
    row = df.agg(*aggs)
    index = {p: i for i, p in enumerate(pairs)}
    entries = []
    for a, b in product(columns, columns):
        i = index.get((a, b), index.get((b, a)))
        n, sxy, sxx, syy = (F.col(f"{s}{i}") for s in ("n", "sxy", "sxx", "syy"))
        corr = F.when((n >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))
        if a == b:
            corr = F.when((n >= 2) & (sxx > 0), F.lit(1.0))
        entries.append(F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"),
                                corr.cast("double").alias("correlation")))
    return row.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")
