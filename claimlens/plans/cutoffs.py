"""Choice of a classifier's probability cutoff on a validation year, and what it brings.

Every distinct score is a candidate.  Scores are reduced to one row each before
they are ordered, so the choice is exact at any number of scored rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.functions import safe_divide
from claimlens.operators.curves import score_counts
from claimlens.plans.modeling import PROBABILITY_CUT

COUNTS = ("true_positives", "false_positives", "false_negatives", "true_negatives")


def _rates(tp: Column, fp: Column, fn: Column) -> list[Column]:
    """Precision, recall and F1; 0 where nothing is predicted or nothing is positive."""
    rates = {"precision": (tp, tp + fp), "recall": (tp, tp + fn), "f1": (2 * tp, 2 * tp + fp + fn)}
    return [F.coalesce(safe_divide(a, b), F.lit(0.0)).alias(name) for name, (a, b) in rates.items()]


def cutoff_candidates(scored: DataFrame) -> DataFrame:
    """Precision, recall and F1 for each distinct score as the cutoff."""
    counts = score_counts(scored, "predicted_probability", "actual_value")
    positives = counts.select(F.sum("pos")).scalar()
    tp = F.col("cum_pos")
    return counts.select(F.col("threshold").alias("cutoff"), *_rates(tp, F.col("cum_neg"), positives - tp))


def best_cutoff(candidates: DataFrame) -> DataFrame:
    """The candidate with the highest F1, the greatest cutoff among equals, as one row."""
    return candidates.orderBy(F.desc("f1"), F.desc("cutoff")).limit(1)


def cutoff_results(scored: DataFrame, tuned: float) -> DataFrame:
    """Counts and rates per year at the default and at the tuned cutoff."""
    cutoffs = {"default": PROBABILITY_CUT, "tuned": tuned}
    actual = F.col("actual_value") == 1

    def counts(kind: str) -> list[Column]:
        chosen = F.col("predicted_probability") >= F.lit(cutoffs[kind])
        cells = (actual & chosen, ~actual & chosen, actual & ~chosen, ~actual & ~chosen)
        return [F.count_if(cell).alias(f"{kind}_{name}") for name, cell in zip(COUNTS, cells)]

    wide = scored.groupBy("source_year").agg(*[c for kind in cutoffs for c in counts(kind)])
    rows = F.inline(F.array(*[F.struct(F.lit(kind).alias("cutoff_kind"), F.lit(value).alias("cutoff"),
                                       *[F.col(f"{kind}_{name}").alias(name) for name in COUNTS])
                              for kind, value in cutoffs.items()]))
    return wide.select("source_year", rows).select("*", *_rates(*map(F.col, COUNTS[:3])))
