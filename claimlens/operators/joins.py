"""Join helpers that leave the choice between broadcast and shuffle to Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.sources.storage import passing_table


def sized(df: DataFrame) -> DataFrame:
    """Write a derived lookup table and read it back, so that Spark knows its size.

    Spark then broadcasts it below ``spark.sql.autoBroadcastJoinThreshold`` bytes and
    shuffles it above.  A table read from files has a known size already.
    """
    return passing_table(df)


def join_on_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join where NULL keys match NULL keys, keeping the left key columns once.

    The right side's keys are renamed first, so the join also works when both
    sides derive from the same DataFrame.
    """
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"__r_{k}"))
        cond = c if cond is None else cond & c
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"__r_{k}" for k in keys])
