"""Top-k selections with deterministic tie-breaks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``rank``.

    ``orderBy().limit()`` plans as a distributed take-ordered: each task keeps
    its own k best rows, so only k rows per task reach the final merge.
    """
    best = df.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "*")


def top_k_per_group(df: DataFrame, keys: list[str], order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, ranked 1..k."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.select("*", F.row_number().over(w).cast("int").alias("rank"))
            .filter(F.col("rank") <= k))
