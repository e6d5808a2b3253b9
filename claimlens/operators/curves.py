"""Binary classifier evaluation: confusion counts, ROC curve, ROC AUC and
step-wise average precision, all as distributed aggregates.

Scores are first reduced to one row per distinct score (positives and
negatives), then ordered by a range-partitioned sort with running totals, so
no task ever holds all scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.functions import safe_divide
from claimlens.operators.positions import running_totals


def score_counts(df: DataFrame, score: str, label: str) -> DataFrame:
    """Per distinct score: positives, negatives and running totals from the highest score down."""
    per = df.groupBy(F.col(score).alias("threshold")).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("bigint").alias("pos"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("bigint").alias("neg"))
    return running_totals(per, [F.col("threshold").desc_nulls_last()], ["pos", "neg"])


def roc_points(df: DataFrame, score: str, label: str) -> DataFrame:
    """(threshold, fpr, tpr): a first point at (0, 0), then one per distinct score, highest first."""
    counts = score_counts(df, score, label)
    p = counts.select(F.sum("pos")).scalar()
    n = counts.select(F.sum("neg")).scalar()
    pts = counts.select(F.col("threshold").cast("double").alias("threshold"),
                        safe_divide(F.col("cum_neg"), n).alias("fpr"),
                        safe_divide(F.col("cum_pos"), p).alias("tpr"))
    start = df.sparkSession.range(1).select(F.lit(None).cast("double").alias("threshold"),
                                            F.when(n > 0, F.lit(0.0)).alias("fpr"),
                                            F.when(p > 0, F.lit(0.0)).alias("tpr"))
    return start.unionByName(pts)


def roc_auc(df: DataFrame, score: str, label: str) -> DataFrame:
    """Trapezoid area under the ROC points, as one aggregate over distinct scores."""
    c = score_counts(df, score, label)
    p = c.select(F.sum("pos")).scalar()
    n = c.select(F.sum("neg")).scalar()
    area = F.sum(F.col("neg") * (F.lit(2) * F.col("cum_pos") - F.col("pos")))
    return c.agg(F.when((p > 0) & (n > 0), area / (F.lit(2.0) * p * n)).alias("roc_auc"))


def average_precision(df: DataFrame, score: str, label: str) -> DataFrame:
    """Sum over distinct scores of (recall step) x precision; NULL without positives."""
    c = score_counts(df, score, label)
    p = c.select(F.sum("pos")).scalar()
    ap = F.sum(F.col("pos") / F.lit(1.0) * F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg")))
    return c.agg(F.when(p > 0, ap / p).alias("average_precision"))


def confusion_counts(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Four rows (actual, predicted) in {0,1}^2 with counts; empty cells are 0."""
    aggs = [F.count_if((F.col(actual) == a) & (F.col(predicted) == b)).alias(f"c{a}{b}")
            for a in (0, 1) for b in (0, 1)]
    row = df.agg(*aggs)
    cells = [F.struct(F.lit(a).alias("actual_label"), F.lit(b).alias("predicted_label"),
                      F.col(f"c{a}{b}").alias("row_count")) for a in (0, 1) for b in (0, 1)]
    return row.select(F.explode(F.array(*cells)).alias("_c")).select("_c.*")


def precision_recall_f1(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    a, p = F.col(actual) == 1, F.col(predicted) == 1
    t = df.agg(F.count_if(a & p).alias("tp"), F.count_if(~a & p).alias("fp"),
               F.count_if(a & ~p).alias("fn"), F.count(F.lit(1)).alias("rows"), F.count_if(a).alias("pos"))
    prec = F.coalesce(safe_divide("tp", F.col("tp") + F.col("fp")), F.lit(0.0))
    rec = F.coalesce(safe_divide("tp", F.col("tp") + F.col("fn")), F.lit(0.0))
    f1 = F.coalesce(safe_divide(F.lit(2.0) * prec * rec, prec + rec), F.lit(0.0))
    return t.select(prec.alias("precision"), rec.alias("recall"), f1.alias("f1"),
                    safe_divide("pos", "rows").alias("positive_rate"))
