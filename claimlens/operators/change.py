"""Period-over-period change and share-of-total windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions import safe_divide


def period_change(df: DataFrame, keys: list[str], order: str,
                  changes: dict[str, tuple[str, str]]) -> DataFrame:
    """Add change against the group's previous observed period.

    ``changes`` maps a value column to (change column, percent-change column):
    change = current - previous; percent = current / previous - 1.  Both are
    NULL on a group's first row; the percentage is also NULL when previous is 0.
    All changes share one window, so one sort serves them.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    cols = []
    for value, (change, pct) in changes.items():
        prev = F.lag(F.col(value)).over(w)
        cols.append((F.col(value) - prev).alias(change))
        cols.append((safe_divide(F.col(value), prev) - F.lit(1.0)).alias(pct))
    return df.select("*", *cols)


def share_of_total(value: str, by: list[str]) -> Column:
    """value / sum(value) over the ``by`` partition, NULL when that sum is 0."""
    return safe_divide(F.col(value), F.sum(F.col(value)).over(Window.partitionBy(*by)))
